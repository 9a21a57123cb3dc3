"""Drift between a baseline and later batches: population stability and Kolmogorov-Smirnov.

The population stability index (PSI) bins a feature by the distinct deciles of its baseline. Bins
include their lower edge and the outer two are unbounded. A feature with a single bin, or a batch with
fewer than two distinct values, has a PSI of 0; the KS statistic still detects drift in these cases.
Missing values are excluded from both metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.statistics import drift_status, ks_p_value, psi_term
from riskloom.functions.syntax import (
    array_of,
    constant_array,
    sql_literal,
    quote_identifier,
)
from riskloom.operators.distributions import (
    column_name_expr,
    unpivot_columns,
    cumulative_histogram,
    quantiles,
    value_histogram,
)
from riskloom.operators.frames import (
    aggregate,
    project,
    require_columns,
    create_literal_df,
    stack,
    union_all,
    with_columns,
)
from riskloom.operators.joins import lookup_join

PSI_BINS = 10


def _inner_edges(
    cumulative: DataFrame, by: Sequence[str], bins: int, **extra_aggs: str
) -> DataFrame:
    """Compute the finite bin ``edges`` from the ``baseline`` counts of a cumulative histogram."""
    probabilities = [min(i * (1 / bins), 1.0) for i in range(bins + 1)]
    distinct_edges = "array_distinct(coalesce(quantiles, array()))"
    inner_edges = f"slice({distinct_edges}, 2, greatest(size({distinct_edges}) - 2, 0))"
    return project(
        quantiles(cumulative, by, probabilities, "baseline", **extra_aggs),
        [*by, "feature", *extra_aggs],
        edges=inner_edges,
    )


def _bin_index_expr(value: str, edges: str, bins: int) -> str:
    when_clauses = (
        f"WHEN {value} >= get({edges}, {i - 1}) THEN {i}"
        for i in range(bins - 1, 0, -1)
    )
    return f"CASE {' '.join(when_clauses)} ELSE 0 END"


def _assign_bins(
    histogram: DataFrame, edges: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    # Without grouping keys there is only one row of edges per feature, so broadcasting is always safe.
    joined = (
        lookup_join(histogram, edges, [*by, "feature"])
        if by
        else histogram.join(broadcast(edges), "feature")
    )
    return with_columns(joined, bin=_bin_index_expr("value", "edges", bins))


def _bin_counts_expr(count_column: str, bins: int) -> str:
    return array_of(f"sum(if(bin = {i}, {count_column}, 0))" for i in range(bins))


def _varies(count_column: str) -> str:
    observed_value = f"if({count_column} > 0, value, NULL)"
    return f"min({observed_value}) < max({observed_value})"


def _bin_proportions_expr(bin_counts: str) -> str:
    total_expr = f"aggregate({bin_counts}, 0L, (_sum, _n) -> _sum + _n)"
    return f"transform({bin_counts}, _count -> try_divide(_count, {total_expr}))"


def _psi_terms_expr(baseline_bins: str, batch_bins: str) -> str:
    term = psi_term("_before", "_after")
    return f"zip_with({_bin_proportions_expr(baseline_bins)}, {_bin_proportions_expr(batch_bins)}, (_before, _after) -> {term})"


def _with_psi(binned: DataFrame) -> DataFrame:
    """Add ``psi`` and ``status``, computed from ``baseline_bins``, ``batch_bins``, ``edges`` and ``varies``."""
    total_expr = f"aggregate({_psi_terms_expr('baseline_bins', 'batch_bins')}, 0D, (_psi, _t) -> _psi + _t)"
    psi_df = with_columns(
        binned, psi=f"if(varies AND size(edges) > 0, {total_expr}, 0D)"
    )
    return with_columns(psi_df, status=drift_status("psi"))


def compare_distributions(
    df: DataFrame,
    columns: Sequence[str],
    baseline_predicate: str,
    batch_predicates: Mapping[str, str],
    by: Sequence[str] = (),
    bins: int = PSI_BINS,
) -> DataFrame:
    """Compare each column's distribution between the baseline and each named batch, selected by SQL predicates.

    All columns, batches and metrics share one scan and one histogram. The result has one row per
    group, non-empty ``feature`` and ``batch``, with the row count, mean and bin counts of both samples,
    plus ``edges``, ``psi``, ``status``, ``ks_stat`` and ``ks_pvalue``.
    """
    batch_aliases = {name: f"batch_{i}" for i, name in enumerate(batch_predicates)}
    predicates = {"baseline": baseline_predicate} | {
        batch_aliases[name]: predicate for name, predicate in batch_predicates.items()
    }
    filtered = df.where(
        " OR ".join(f"({predicate})" for predicate in predicates.values())
    )
    flagged = with_columns(
        filtered,
        **{
            f"_{sample}": f"if({predicate}, 1, 0)"
            for sample, predicate in predicates.items()
        },
    )
    histogram = value_histogram(
        flagged, columns, by, {sample: f"_{sample}" for sample in predicates}
    )

    def ecdf_expr(sample: str) -> str:
        return f"try_divide({sample}_running, {sample}_total)"

    ks_exprs = {
        f"{sample}_gap": f"max(abs({ecdf_expr('baseline')} - {ecdf_expr(sample)}))"
        for sample in batch_aliases.values()
    }
    edges = _inner_edges(
        cumulative_histogram(histogram, by, list(predicates)), by, bins, **ks_exprs
    )

    def summary_exprs(sample: str) -> dict[str, str]:
        return {
            f"{sample}_rows": f"sum({sample})",
            f"{sample}_mean": f"try_divide(sum({sample} * value), sum({sample}))",
            f"{sample}_bins": _bin_counts_expr(sample, bins),
            f"{sample}_varies": _varies(sample),
        }

    keys = [*by, "feature", "edges"]
    summary = aggregate(
        _assign_bins(histogram, edges, by, bins),
        [*keys, *ks_exprs],
        **{
            name: sql
            for sample in predicates
            for name, sql in summary_exprs(sample).items()
        },
    )
    batch_exprs = {
        name: {
            "batch_rows": f"{sample}_rows",
            "batch_mean": f"{sample}_mean",
            "batch_bins": f"{sample}_bins",
            "varies": f"{sample}_varies",
            "ks_stat": f"{sample}_gap",
        }
        for name, sample in batch_aliases.items()
    }
    stacked = stack(
        summary,
        [*keys, "baseline_rows", "baseline_mean", "baseline_bins"],
        "batch",
        batch_exprs,
    )
    return with_columns(
        _with_psi(stacked),
        ks_pvalue=ks_p_value("ks_stat", "baseline_rows", "batch_rows"),
    )


def compare_tables(
    baseline: DataFrame,
    batches: Mapping[str, DataFrame],
    columns: Sequence[str],
    bins: int = PSI_BINS,
) -> DataFrame:
    """Run :func:`compare_distributions` on separate tables, returning one row per batch and column."""
    tables = [baseline, *batches.values()]
    for table in tables:
        require_columns(table, columns, "The drift check")
    cast_exprs = {name: f"double({quote_identifier(name)})" for name in columns}
    combined = union_all(
        project(table, [], **cast_exprs, _table=str(i))
        for i, table in enumerate(tables)
    )
    batch_predicates = {
        name: f"_table = {i}" for i, name in enumerate(batches, start=1)
    }
    comparison = compare_distributions(
        combined, columns, "_table = 0", batch_predicates, bins=bins
    )
    expected_keys = create_literal_df(
        baseline.sparkSession, product(batches, columns), "batch string, feature string"
    )
    return expected_keys.join(
        broadcast(comparison), ["batch", "feature"], "left"
    ).fillna({"psi": 0.0, "status": "STABLE", "baseline_rows": 0, "batch_rows": 0})


def psi_bins(
    comparison: DataFrame, keep_columns: Sequence[str] = ("feature",)
) -> DataFrame:
    """Return each bin's contribution to the PSI, skipping comparisons whose PSI is 0 by definition."""
    eligible = comparison.where("varies AND size(edges) > 0")
    terms = (
        f"slice({_psi_terms_expr('baseline_bins', 'batch_bins')}, 1, size(edges) + 1)"
    )
    return project(
        eligible.selectExpr("*", f"posexplode({terms}) AS (bin, term)"),
        keep_columns,
        bin_no="bin + 1",
        low_edge="get(edges, bin - 1)",
        high_edge="get(edges, bin)",
        baseline_rows="baseline_bins[bin]",
        batch_rows="batch_bins[bin]",
        contribution="term",
    )


def drift_verdict(comparison: DataFrame) -> DataFrame:
    """Count each batch's features by status; drift is detected if any of them is critical."""
    return aggregate(
        comparison,
        ["batch"],
        **{
            f"{status.lower()}_features": f"count_if(status = '{status}')"
            for status in ("CRITICAL", "WARNING", "STABLE")
        },
        drift_detected="bool_or(status = 'CRITICAL')",
        worst_feature="min_by(feature, struct(-psi, feature))",
        worst_psi="max(psi)",
    )


def prediction_drift(comparison: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Pivot a comparison of ``<outcome>_prob`` columns to one row per outcome."""
    metrics = {"mean_prob": "batch_mean", "psi": "psi", "ks_pvalue": "ks_pvalue"}
    return aggregate(
        with_columns(comparison, outcome="regexp_replace(feature, '_prob$', '')"),
        ["outcome"],
        train_mean_prob="max(baseline_mean)",
        **{
            f"{batch}_{name}": f"max(if(batch = {sql_literal(batch)}, {column}, NULL))"
            for batch in batches
            for name, column in metrics.items()
        },
    )


def ks_test(df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Run the two-sample KS test on each named pair of columns.

    ``gap_value`` is the smallest value at which the empirical CDFs differ most. Differences are
    compared as exact integers, so floating-point error cannot affect tie-breaking.
    """
    samples = {
        sample: {
            name: f"double({quote_identifier(pair[i])})"
            for name, pair in column_pairs.items()
        }
        for i, sample in enumerate(("first", "second"))
    }
    weights = {sample: f"if(_side = '{sample}', 1, 0)" for sample in samples}
    histogram = value_histogram(
        stack(df, [], "_side", samples), list(column_pairs), weights=weights
    )
    ecdf_diffs = with_columns(
        cumulative_histogram(histogram, counts=list(samples)),
        gap="""abs(cast(first_running AS decimal(18)) * cast(second_total AS decimal(18))
                 - cast(second_running AS decimal(18)) * cast(first_total AS decimal(18)))""",
    )
    ks_stats = aggregate(
        ecdf_diffs,
        ["feature"],
        first_count="max(first_total)",
        second_count="max(second_total)",
        ks_stat="try_divide(double(max(gap)), double(max(first_total)) * max(second_total))",
        gap_value="max_by(value, struct(gap, -value))",
    )
    expected_keys = create_literal_df(
        df.sparkSession, zip(column_pairs), "feature string"
    )
    return with_columns(
        expected_keys.join(broadcast(ks_stats), "feature", "left").fillna(
            0, ["first_count", "second_count"]
        ),
        gap_value="if(isnull(ks_stat), NULL, gap_value)",
        ks_pvalue=ks_p_value("ks_stat", "first_count", "second_count"),
    )


@dataclass(frozen=True)
class BaselineBins:
    """The inner bin edges and bin counts of each feature in a baseline.

    Allows PSI to be computed from bin counts alone for any number of batches, including streaming data.
    """

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    counts: Sequence[Sequence[int]]
    bins: int

    @classmethod
    def fit(
        cls, baseline: DataFrame, features: Sequence[str], bins: int = PSI_BINS
    ) -> BaselineBins:
        """Bin each feature by its exact quantiles and count the baseline's values per bin."""
        histogram = value_histogram(baseline, features, weights={"baseline": "1L"})
        edges = _inner_edges(
            cumulative_histogram(histogram, counts=["baseline"]), [], bins
        )
        bin_counts = aggregate(
            _assign_bins(histogram, edges, [], bins),
            ["feature", "edges"],
            counts=_bin_counts_expr("baseline", bins),
        )
        bins_by_feature = {
            row.feature: (row.edges, row.counts) for row in bin_counts.collect()
        }
        edges_and_counts = [
            bins_by_feature.get(name, ([], [0] * bins)) for name in features
        ]
        return cls(features, *zip(*edges_and_counts), bins)

    def tally(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count values per batch, feature and bin in a single aggregation. ``by`` identifies the batch."""
        values = with_columns(
            unpivot_columns(df, self.features),
            _value=finite_or_null("_value"),
            edges=self._edges_here,
        )
        return aggregate(
            with_columns(values, bin=_bin_index_expr("_value", "edges", self.bins)),
            [*by, "_position", "bin"],
            n="count(_value)",
            low="min(_value)",
            high="max(_value)",
        )

    def rate(self, bin_counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute ``value_count``, ``psi`` and ``status`` per batch and feature from the output of :meth:`tally`."""
        batch_stats = aggregate(
            bin_counts,
            [*by, "_position"],
            value_count="sum(n)",
            batch_bins=_bin_counts_expr("n", self.bins),
            varies="min(low) < max(high)",
        )
        binned = with_columns(
            batch_stats,
            feature=column_name_expr(self.features),
            edges=self._edges_here,
            baseline_bins=f"{constant_array(self.counts, 'array<bigint>')}[_position]",
        )
        return _with_psi(binned).select(*by, "feature", "value_count", "psi", "status")

    @property
    def _edges_here(self) -> str:
        return f"{constant_array(self.edges, 'array<double>')}[_position]"
