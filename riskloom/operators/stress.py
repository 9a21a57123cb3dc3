"""Stress-test scenarios that simulate a sicker cohort by scaling up clinical counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.columns import past_column_name
from riskloom.functions.draws import KeyedRandom
from riskloom.functions.numeric import clip
from riskloom.functions.syntax import sql_literal
from riskloom.operators.features import split_halves, trajectory
from riskloom.operators.frames import require_columns, with_columns

# Scale factor for each stressed metric, and the standard deviation of the multiplicative noise.
STRESS_FACTORS: Mapping[str, float] = {
    "chronic_condition_count": 1.6,
    "condition_count": 1.5,
    "medication_count": 1.7,
    "clinical_burden": 1.6,
    "encounter_count": 1.4,
    "healthcare_utilization": 1.5,
}
STRESS_NOISE = 0.05


def _round_count_expr(value: str) -> str:
    return f"bigint({clip(f'rint({value})', 0.0)})"


def stress_table(
    df: DataFrame, rng: KeyedRandom, factors: Mapping[str, float] = STRESS_FACTORS
) -> DataFrame:
    """Scale yearly counts with noise, regenerate half-year counts and trends, and tag rows ``drifted``.

    Ratios, labels and all other columns are unchanged.
    """
    require_columns(df, map(past_column_name, factors), "The stress test")
    scaled_exprs = {}
    for metric, factor in factors.items():
        noise = rng.normal(f"stress of {metric}", 1.0, STRESS_NOISE)
        scaled_exprs[past_column_name(metric)] = (
            f"{past_column_name(metric)} * {sql_literal(factor)} * {noise}"
        )
    rounded_exprs = {name: _round_count_expr(name) for name in scaled_exprs}
    stressed = with_columns(
        with_columns(df, **scaled_exprs), **rounded_exprs, data_split="'drifted'"
    )
    return trajectory(
        split_halves(stressed, rng, factors, "stressed second half"), factors
    )


def scale_counts(
    imputed_df: DataFrame, factors: Mapping[str, float] = STRESS_FACTORS
) -> DataFrame:
    """Scale imputed yearly and second-half counts by the same factor, without noise."""
    yearly_exprs, half_year_exprs = {}, {}
    for metric, factor in factors.items():
        total = past_column_name(metric)
        second_half = f"least({total}, {_round_count_expr(f'past_b_{metric} * {sql_literal(factor)}')})"
        yearly_exprs[total] = _round_count_expr(f"{total} * {sql_literal(factor)}")
        half_year_exprs[f"past_a_{metric}"] = f"{total} - {second_half}"
        half_year_exprs[f"past_b_{metric}"] = second_half
    return trajectory(
        with_columns(with_columns(imputed_df, **yearly_exprs), **half_year_exprs),
        factors,
    )
