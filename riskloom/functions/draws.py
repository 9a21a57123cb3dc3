"""Deterministic random values derived from a seed, a salt and the row key.

``rand(seed)`` depends on partitioning and row order, so task retries and reruns can produce
different values. Hashing the key gives each row the same value wherever it is computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from riskloom.functions.syntax import column_list, sql_literal

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator keyed on the ``keys`` columns. Different salts give independent values."""

    keys: Sequence[str]
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "Random draws need at least one key column, such as row_id."
            )

    def bits(self, salt: str) -> str:
        """Generate 64 random bits as a signed integer."""
        return f"xxhash64(xxhash64({self.seed}L, {sql_literal(salt)}), {column_list(self.keys)})"

    def uniform(self, salt: str) -> str:
        """Sample uniformly from the open interval (0, 1)."""
        return f"((shiftrightunsigned({self.bits(salt)}, 12) + 0.5D) / {sql_literal(2.0**52)})"

    def normal(self, salt: str, mean: float, stddev: float) -> str:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = f"sqrt(-2 * ln({self.uniform(f'{salt} radius')}))"
        return f"({sql_literal(mean)} + {sql_literal(stddev)} * {radius} * {self._cosine(salt)})"

    def symmetric_beta(self, salt: str, shape: float) -> str:
        """Sample from Beta(shape, shape) using Ulrich's polar method (1984). Requires ``shape`` > 1/2."""
        exponent = sql_literal(2 / (2 * shape - 1))
        radius = f"sqrt(1 - pow({self.uniform(f'{salt} radius')}, {exponent}))"
        return f"((1 + {radius} * {self._cosine(salt)}) / 2)"

    def _cosine(self, salt: str) -> str:
        return f"cos(2 * pi() * {self.uniform(f'{salt} angle')})"
