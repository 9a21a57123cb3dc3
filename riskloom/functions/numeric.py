"""Numeric expressions with consistent null handling and rounding."""

from __future__ import annotations

from riskloom.functions.syntax import array_of, sql_literal


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_probability(value: str) -> str:
    """Check whether the value is in [0, 1]."""
    return f"({value} >= 0 AND {value} <= 1)"


def probability(value: str) -> str:
    """Replace values outside [0, 1] with null."""
    return f"if({is_probability(value)}, {value}, NULL)"


def clip(value: str, low: float, high: float | None = None) -> str:
    """Clip the value to a range. Nulls are preserved explicitly because ``greatest`` skips them."""
    return f"if(isnull({value}), NULL, least(greatest({value}, {sql_literal(low)}), {sql_literal(high)}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def mean_ignoring_nulls(values: list[str]) -> str:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    non_null = f"array_compact({array_of(values)})"
    return f"try_divide(aggregate({non_null}, 0D, (_sum, _value) -> _sum + _value), size({non_null}))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def logit(prob: str, eps: float = 1e-6) -> str:
    """Convert a probability to log-odds after clipping it to ``[eps, 1 - eps]``."""
    clipped = clip(prob, eps, 1 - eps)
    return f"ln({clipped} / (1 - {clipped}))"


def round_half_even(value: str, decimals: int) -> str:
    """Match NumPy rounding: scale, round to the nearest integer with ties to even, and scale back."""
    scale = sql_literal(10.0**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def format_one_decimal(value: str) -> str:
    """Format to one decimal place, rounding the double's exact value half to even."""
    return f"format_number({value}, '0.0')"


def format_plain_number(value: str) -> str:
    """Format a number, omitting the decimals for whole numbers even when they are stored as doubles."""
    return f"if({value} = try_cast({value} AS bigint), string(try_cast({value} AS bigint)), string({value}))"
