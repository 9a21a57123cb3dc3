"""Exact quantiles, summary statistics and ranks for many columns at once.

All results are derived from a histogram with one row per column and distinct value. Equal values are
aggregated before the shuffle, and order statistics are computed from running totals, so no task has
to hold a column's values in memory the way ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.columns import ROW_KEY_COLUMNS
from riskloom.functions.numeric import finite_or_null, is_finite
from riskloom.functions.syntax import (
    array_of,
    constant_array,
    double_array,
    sql_literal,
    quote_identifier,
)
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import BROADCAST_ROWS, salted_left_join
from riskloom.operators.ordered import running_totals
from riskloom.session import checkpoint, row_count

EACH_ROW_ONCE: Mapping[str, str] = {"n": "1L"}


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``_position`` and ``_value`` rows, keeping all input columns."""
    return df.selectExpr(
        "*", f"posexplode({double_array(columns)}) AS (_position, _value)"
    )


def column_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression for the name of the column at ``_position``."""
    return f"{constant_array(columns, 'string')}[_position]"


def value_histogram(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weights: Mapping[str, str] = EACH_ROW_ONCE,
    keep_missing: bool = False,
) -> DataFrame:
    """Sum the named weights per group, ``feature`` and ``value``, and checkpoint the result.

    Missing values are dropped, or grouped under a null value if ``keep_missing`` is set.
    """
    values = unpivot_columns(df, columns)
    if keep_missing:
        values = with_columns(values, _value=finite_or_null("_value"))
    else:
        values = values.where(is_finite("_value"))
    sum_exprs = {name: f"sum({weight})" for name, weight in weights.items()}
    histogram = aggregate(values, [*by, "_position", "_value"], **sum_exprs)
    return checkpoint(
        project(
            histogram,
            [*by, *sum_exprs],
            feature=column_name_expr(columns),
            value="_value",
        )
    )


def cumulative_histogram(
    histogram: DataFrame, by: Sequence[str] = (), counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Add running and grand totals of ``counts`` per group and feature, ordered by value."""
    weights = {name: quote_identifier(name) for name in counts}
    return running_totals(histogram, [*by, "feature"], ["value"], weights)


def quantiles(
    cumulative: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    count_column: str = "n",
    **extra_aggs: str,
) -> DataFrame:
    """Compute a ``quantiles`` array per group and feature from a cumulative histogram.

    Quantile q is linearly interpolated at position q * (n - 1) in the sorted values, using the same
    arithmetic as NumPy. ``extra_aggs`` are computed in the same pass.
    """
    running = quote_identifier(f"{count_column}_running")
    total = quote_identifier(f"{count_column}_total")

    def order_statistics_expr(rounding: str) -> str:
        return array_of(
            f"min(if({running} > {rounding}({sql_literal(float(q))} * ({total} - 1)), value, NULL))"
            for q in probabilities
        )

    keys = [*by, "feature"]
    bounds = aggregate(
        cumulative,
        keys,
        _low=order_statistics_expr("floor"),
        _high=order_statistics_expr("ceil"),
        _n=f"max({total})",
        **extra_aggs,
    )
    fractions = array_of(
        f"({sql_literal(float(q))} * (_n - 1)) % 1" for q in probabilities
    )
    delta = "(_high[_i] - _low[_i])"
    interpolation_expr = (
        f"if(_t < 0.5, _low[_i] + {delta} * _t, _high[_i] - {delta} * (1 - _t))"
    )
    quantiles_expr = (
        f"if(_n > 0, transform({fractions}, (_t, _i) -> {interpolation_expr}), NULL)"
    )
    return project(bounds, [*keys, *extra_aggs], quantiles=quantiles_expr)


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's non-missing values; ``None`` if it has none."""
    medians_df = quantiles(
        cumulative_histogram(value_histogram(df, columns)), [], [0.5]
    )
    median_by_feature = dict(medians_df.selectExpr("feature", "quantiles[0]").collect())
    return {name: median_by_feature.get(name) for name in columns}


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Summarise each group's non-missing values: count, mean, sample standard deviation, min, quartiles and max.

    ``weight`` is a SQL expression for each row's frequency weight. Features with no values are omitted.
    """
    histogram = value_histogram(df, columns, by, {"n": weight})
    cumulative = cumulative_histogram(
        with_columns(histogram, mass="n * value"), by, ["n", "mass"]
    )
    sum_of_squares = "sum(n * pow(value - mass_total / n_total, 2))"
    summary = quantiles(
        cumulative,
        by,
        [0, 0.25, 0.5, 0.75, 1],
        value_count="sum(n)",
        mean_value="sum(mass) / sum(n)",
        std_value=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
    )
    quantile_columns = ("min_value", "q1", "median_value", "q3", "max_value")
    return with_columns(
        summary, **{name: f"quantiles[{i}]" for i, name in enumerate(quantile_columns)}
    ).drop("quantiles")


def percentile_rank(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add percentile ranks, where ``columns`` maps each input column to its output column.

    Ranks ascend from 1, are averaged over ties, and are divided by the number of non-missing values.
    Missing values get a null rank. Low-cardinality columns such as counts share a single broadcast
    lookup; high-cardinality columns use a salted shuffle join.
    """
    histogram = value_histogram(df, list(columns))
    ranks = project(
        cumulative_histogram(histogram),
        ["feature"],
        _value="value",
        rank="(n_running - (n - 1) / 2) / n_total",
    )
    join_ranks = (
        _join_ranks_broadcast
        if row_count(histogram) <= BROADCAST_ROWS
        else _join_ranks_per_column
    )
    return project(join_ranks(df, ranks, columns), [*df.columns, *columns.values()])


def _join_ranks_broadcast(
    df: DataFrame, ranks: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    ranks_expr = array_of(
        f"max(if(feature = {sql_literal(column)}, rank, NULL))" for column in columns
    )
    lookup = broadcast(checkpoint(aggregate(ranks, ["_value"], _ranks=ranks_expr)))
    for position, (column, output_column) in enumerate(columns.items()):
        joined = with_columns(df, _value=f"double({quote_identifier(column)})").join(
            lookup, "_value", "left"
        )
        df = with_columns(joined, **{output_column: f"_ranks[{position}]"}).drop(
            "_ranks"
        )
    return df


def _join_ranks_per_column(
    df: DataFrame, ranks: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    ranks = checkpoint(ranks)
    cardinalities = dict(ranks.groupBy("feature").count().collect())
    needs_checkpoint = False
    for column, output_column in sorted(
        columns.items(), key=lambda item: -cardinalities.get(item[0], 0)
    ):
        lookup = project(
            ranks.where(f"feature = {sql_literal(column)}"),
            ["_value"],
            **{output_column: "rank"},
        )
        df = with_columns(df, _value=f"double({quote_identifier(column)})")
        if cardinalities.get(column, 0) <= BROADCAST_ROWS:
            df = df.join(broadcast(lookup), "_value", "left")
        else:
            df = salted_left_join(
                checkpoint(df) if needs_checkpoint else df,
                lookup,
                ["_value"],
                ROW_KEY_COLUMNS,
            )
            needs_checkpoint = True
    return df
