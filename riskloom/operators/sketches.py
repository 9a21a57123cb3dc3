"""Sketch-based approximations for tables where the shuffle for exact ranking is too expensive.

Quantiles come from KLL sketches (Karnin, Lang and Liberty, 2016) and distinct counts from
HyperLogLog. Both are mergeable, so each task sketches its own rows and only the sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.syntax import (
    array_of,
    column_list,
    constant_array,
    quote_identifier,
)
from riskloom.operators.distributions import column_name_expr
from riskloom.operators.frames import (
    aggregate,
    alias_expressions,
    project,
    create_literal_df,
    with_columns,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordered import search_sorted

# KLL sketch sizes, with rank errors below 0.02% and 0.08% respectively at 99% confidence.
FINE_SKETCH_SIZE = 16_384
COARSE_SKETCH_SIZE = 4096

# Sketches are merged in two stages, so that no task receives one from every input partition.
MERGE_GROUPS = 256

MAX_BROADCAST_GRIDS = 10_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def quantile_grids(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    sketch_size: int = FINE_SKETCH_SIZE,
) -> DataFrame:
    """Return the exact ``value_count`` and a ``grid`` of approximate quantiles per group and ``feature``.

    Quantiles are observed values, non-decreasing in probability. The grid is null if there are no values.
    """
    sketches = array_of(
        f"kll_sketch_agg_double(double({finite_or_null(quote_identifier(name))}), {sketch_size})"
        for name in columns
    )
    salted = with_columns(df, _merge_group=f"spark_partition_id() % {MERGE_GROUPS}")
    partial_sketches = aggregate(
        salted, [*by, "_merge_group"], _sketches=sketches
    ).selectExpr(
        *map(quote_identifier, by), "posexplode(_sketches) AS (_position, _sketch)"
    )
    merged = aggregate(
        partial_sketches,
        [*by, "_position"],
        _sketch=f"kll_merge_agg_double(_sketch, {sketch_size})",
    )
    count = "kll_sketch_get_n_double(_sketch)"
    quantiles = f"kll_sketch_get_quantile_double(_sketch, {array_of(f'{q!r}D' for q in probabilities)})"
    return project(
        merged,
        by,
        feature=column_name_expr(columns),
        value_count=count,
        grid=f"if({count} > 0, {quantiles}, NULL)",
    )


def _midpoints(num_bins: int) -> list[float]:
    """Return bin midpoints on [0, 1], whose equally weighted quantiles match a CDF within half a bin."""
    return [(i + 0.5) / num_bins for i in range(num_bins)]


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of every column in one pass."""
    grids = quantile_grids(
        df, columns, [percentile / 100 for percentile in percentiles]
    )
    features = create_literal_df(df.sparkSession, zip(columns), "feature string")
    exploded = features.join(broadcast(grids), "feature", "left").selectExpr(
        "*", f"posexplode({constant_array(percentiles, 'int')}) AS (step, percentile)"
    )
    return project(
        exploded,
        ["feature", "percentile"],
        value_count="coalesce(value_count, 0)",
        estimate="grid[step]",
    )


def approx_percentile_rank(
    df: DataFrame,
    population: DataFrame,
    column: str,
    output: str,
    num_quantiles: int = 511,
) -> DataFrame:
    """Estimate the fraction of ``population`` below each value of ``df``, counting ties as one half."""
    grid_row = (
        quantile_grids(population, [column], _midpoints(num_quantiles))
        .where("value_count > 0")
        .first()
    )
    if grid_row is None:
        return with_columns(df, **{output: "double(NULL)"})
    values = with_columns(
        df, _value=f"double({finite_or_null(quote_identifier(column))})"
    )
    with_lower_bound = search_sorted(values, "_value", grid_row.grid, "_below")
    with_bounds = search_sorted(
        with_lower_bound, "_value", grid_row.grid, "_through", side="right"
    )
    rank = f"if(isnull(_value), NULL, (_below + _through) / {2 * num_quantiles})"
    return project(with_bounds, df.columns, **{output: rank})


def approx_ks(
    baseline: DataFrame,
    batches: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    num_quantiles: int = 500,
) -> DataFrame:
    """Estimate the KS statistic of every column between ``baseline`` and each group of ``batches``.

    Each side is approximated by ``num_quantiles`` equally weighted quantiles, so the error is at most
    ``1 / num_quantiles`` plus the error of the two sketches, regardless of ties.
    """
    probabilities = _midpoints(num_quantiles)
    baseline_grids = quantile_grids(baseline, columns, probabilities).selectExpr(
        "feature", "value_count AS baseline_count", "grid AS baseline_grid"
    )
    batch_grids = quantile_grids(
        batches, columns, probabilities, by, COARSE_SKETCH_SIZE
    )
    # Scan both grids in value order, evaluating the CDF difference only after each run of tied values.
    points = """sort_array(concat(transform(baseline_grid, _v -> struct(_v AS at, 1 AS step)),
                                  transform(grid, _v -> struct(_v AS at, -1 AS step))))"""
    max_rank_diff = f"""aggregate(
        {points},
        struct(double(NULL) AS at, 0 AS lead, 0 AS widest),
        (_walk, _point) -> struct(
            _point.at AS at,
            _walk.lead + _point.step AS lead,
            if(_point.at > _walk.at, greatest(_walk.widest, abs(_walk.lead)), _walk.widest) AS widest),
        _walk -> _walk.widest)"""
    return project(
        batch_grids.join(broadcast(baseline_grids), "feature", "left"),
        [*by, "feature"],
        baseline_count="coalesce(baseline_count, 0)",
        batch_count="value_count",
        ks_estimate=f"{max_rank_diff} / {num_quantiles}",
    )


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], search_depth: int = 8
) -> DataFrame:
    """Estimate each group's ROC AUC from binned counts, with a guaranteed ``error_bound``.

    The bins are the ``2^search_depth - 1`` quantiles of the group's negatives and the intervals between
    them. Only pairs in the same interval have an unknown order, and they count as one half. The bound
    is the worst-case error, computed from the exact counts; it is about ``2^-(search_depth + 1)``.
    """
    num_quantiles = 2**search_depth - 1
    grids = quantile_grids(
        scores.where("label = 0"),
        ["prob"],
        _midpoints(num_quantiles),
        by,
        COARSE_SKETCH_SIZE,
    )
    indexed = with_columns(
        lookup_join(scores, grids.select(*by, "grid"), by, MAX_BROADCAST_GRIDS),
        below="0",
    )
    for stride in (2**depth for depth in reversed(range(search_depth))):
        indexed = with_columns(
            indexed,
            below=f"below | if(get(grid, below | {stride - 1}) < prob, {stride}, 0)",
        )
    bin_counts = aggregate(
        with_columns(indexed, cell="2 * below + if(get(grid, below) = prob, 1, 0)"),
        [*by, "cell"],
        hits="count_if(label = 1)",
        misses="count_if(label = 0)",
        in_doubt="min(prob) < max(prob)",
    )
    ranked = with_columns(
        bin_counts,
        beaten=f"sum(misses) OVER (PARTITION BY {column_list(by)} ORDER BY cell) - misses / 2",
    )
    pair_count = "double(sum(hits)) * sum(misses)"
    return aggregate(
        ranked,
        by,
        positives="sum(hits)",
        negatives="sum(misses)",
        auc_estimate=f"try_divide(sum(hits * beaten), {pair_count})",
        error_bound=f"try_divide(sum(if(in_doubt, hits * (misses / 2), 0)), {pair_count})",
    )


def approx_distinct_cube(
    df: DataFrame, column: str, dimensions: Sequence[str], output: str
) -> DataFrame:
    """Estimate the distinct non-null count of ``column`` over a cube of string dimensions.

    Rows are sketched once at the finest grain and subtotals merge those sketches, which avoids double
    counting. Null dimension values are labelled ``unknown``, and rolled-up dimensions ``all``.
    """
    base_sketches = aggregate(
        df.where(f"isnotnull({quote_identifier(column)})").fillna(
            "unknown", list(dimensions)
        ),
        dimensions,
        n="count(*)",
        sketch=f"hll_sketch_agg(xxhash64({quote_identifier(column)}), {HLL_PRECISION})",
    )
    agg_exprs = {
        "row_count": "sum(n)",
        output: "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return (
        base_sketches.cube(*dimensions)
        .agg(*map(expr, alias_expressions(agg_exprs)))
        .fillna("all", list(dimensions))
    )
