"""A blocked Bloom filter in Spark SQL, used to skip expensive steps for rows with no matching key.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, 2007). The filter is therefore built with a
``bit_or`` that tasks pre-aggregate, and probed with one broadcast join, without Python UDFs or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.session import stage

# Four keys per word at five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
WORDS_PER_PAGE = 64
MAX_FILTER_BYTES = 2**25


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys with occasional false positives and no false negatives."""

    keys: tuple[str, ...]
    n_words: int
    n_bits: int
    pages: DataFrame

    @classmethod
    def of(
        cls,
        members: DataFrame,
        keys: Sequence[str],
        count: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter on the ``keys`` columns of ``members``, sized for about ``count`` rows.

        Nulls are treated as ordinary values. The filter uses two bytes per key, up to ``max_bytes``.
        Beyond that, each key sets fewer bits and the false positive rate rises.
        """
        n_words = max(min(math.ceil(count / KEYS_PER_WORD), max_bytes // 8), 1)
        n_bits = min(
            max(int(64 * n_words / max(count, 1) * math.log(2)), 1), BITS_PER_KEY
        )
        bit_positions = project(
            members, [], **_bit_position_exprs(keys, n_words, n_bits)
        )
        words = aggregate(bit_positions, ["_page", "_slot"], bits="bit_or(_mask)")
        sparse_pages = aggregate(
            words, ["_page"], held="map_from_entries(collect_list(struct(_slot, bits)))"
        )
        dense_expr = f"transform(sequence(0, {WORDS_PER_PAGE - 1}), slot -> coalesce(held[slot], 0L))"
        return cls(
            tuple(keys),
            n_words,
            n_bits,
            stage(project(sparse_pages, ["_page"], _words=dense_expr)),
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if the row's key is definitely not in the filter."""
        position_exprs = _bit_position_exprs(self.keys, self.n_words, self.n_bits)
        probed = with_columns(df, **position_exprs).join(
            broadcast(self.pages), "_page", "left"
        )
        return project(
            probed, df.columns, **{output_col: "(_words[_slot] & _mask) <=> _mask"}
        )


def _bit_position_exprs(
    keys: Sequence[str], n_words: int, n_bits: int
) -> dict[str, str]:
    """Build SQL for a key's word position and bitmask, which are taken from separate bits of one hash."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({hash_expr}, {6 * BITS_PER_KEY}) % {n_words}"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * bit}) & 63))"
        for bit in range(n_bits)
    )
    return {
        "_page": f"({word_index}) div {WORDS_PER_PAGE}",
        "_slot": f"int(({word_index}) % {WORDS_PER_PAGE})",
        "_mask": " | ".join(bit_exprs),
    }
