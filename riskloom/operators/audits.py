"""Data profiling, data quality and target leakage checks.

Where accepted, ``weight`` is a SQL expression for the frequency weight: the number of rows each row represents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, try_divide

from riskloom.columns import (
    COHORT_ROLES,
    ROW_KEY_COLUMNS,
    TREND_METRICS,
    ColumnRoles,
    current,
    get_numeric_columns,
    past_column_name,
)
from riskloom.functions.numeric import finite_or_null, is_finite
from riskloom.functions.syntax import array_of, sql_literal, quote_identifier
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.distributions import (
    column_name_expr,
    unpivot_columns,
    cumulative_histogram,
    describe,
    quantiles,
    value_histogram,
)
from riskloom.operators.features import change_and_growth
from riskloom.operators.frames import (
    aggregate,
    alias_expressions,
    project,
    create_literal_df,
    stack,
    with_columns,
)
from riskloom.operators.ordered import top_k
from riskloom.session import checkpoint

SPLITS = ("train", "validation", "test")

# Leakage heuristics: a target correlation threshold and column name patterns.
MAX_CORRELATION = 0.90
LEAKING_PREFIX = "current_"
PREFIXES_TO_REVIEW = ("change_", "growth_")
SUSPICIOUS_WORDS = ("future", "risk_score", "prob")

GROWTH_TOLERANCE = 1e-9


def column_profile(
    df: DataFrame, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Return each column's data type and its row, missing and exact distinct counts, or nulls if it doesn't exist."""
    dtypes = dict(df.dtypes)
    existing_columns = [name for name in columns if name in dtypes]
    columns_df = create_literal_df(
        df.sparkSession,
        [(name, name in dtypes, dtypes.get(name)) for name in columns],
        "column_name string, is_found boolean, data_type string",
    )
    # Use one struct field per data type so all columns share a shuffle without being cast to string.
    field_by_type = {
        dtype: f"_slot_{i}"
        for i, dtype in enumerate(sorted({"int", *map(dtypes.get, existing_columns)}))
    }
    cleaned_df = nullify_non_finite(
        project(df, existing_columns, _weight=weight), existing_columns
    )

    def to_struct_expr(name: str) -> str:
        fields = {
            field: quote_identifier(name) if dtype == dtypes[name] else "NULL"
            for dtype, field in field_by_type.items()
        }
        return f"struct({', '.join(alias_expressions(fields))})"

    struct_ddl = ", ".join(
        f"{field}: {dtype}" for dtype, field in field_by_type.items()
    )
    cells_expr = f"cast({array_of(map(to_struct_expr, existing_columns))} AS array<struct<{struct_ddl}>>)"
    unpivoted_df = cleaned_df.selectExpr(
        "_weight", f"posexplode({cells_expr}) AS (_position, _cell)"
    ).select("_weight", "_position", "_cell.*")
    is_missing = " AND ".join(f"isnull({field})" for field in field_by_type.values())
    count_exprs = {
        "row_count": "sum(n)",
        "missing_count": f"sum(if({is_missing}, n, 0))",
        "distinct_count": f"count_if(NOT ({is_missing}))",
    }
    value_counts_df = aggregate(
        unpivoted_df, ["_position", *field_by_type.values()], n="sum(_weight)"
    )
    profile_df = project(
        aggregate(value_counts_df, ["_position"], **count_exprs),
        count_exprs,
        column_name=column_name_expr(existing_columns),
    )
    return with_columns(
        columns_df.join(broadcast(profile_df), "column_name", "left"),
        **{name: f"if(is_found, coalesce({name}, 0), NULL)" for name in count_exprs},
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    weight: str = "1L",
    drop_null: bool = False,
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``row_count``, any ``extra_aggs`` and ``share`` for each distinct combination of values."""
    if drop_null:
        df = df.where(
            " AND ".join(f"isnotnull({quote_identifier(name)})" for name in columns)
        )
    counts_df = checkpoint(
        aggregate(df, columns, row_count=f"sum({weight})", **extra_aggs)
    )
    total = counts_df.selectExpr("sum(row_count)").scalar()
    return counts_df.withColumn("share", try_divide("row_count", total))


def class_balance(
    df: DataFrame, targets: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, shares and the balancing positive class weight for each binary target and group."""
    labels_df = stack(
        df,
        by,
        "target",
        {name: {"_label": f"int({quote_identifier(name)})"} for name in targets},
    )
    negatives = "count_if(_label = 0)"
    positives = "count_if(_label = 1)"
    return aggregate(
        labels_df,
        ["target", *by],
        negatives=negatives,
        positives=positives,
        negative_share=f"{negatives} / count(*)",
        positive_share=f"{positives} / count(*)",
        positive_weight=f"{negatives} / greatest({positives}, 1)",
    )


def group_means(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Average the non-missing values of each column per group."""
    mean_exprs = {
        name: f"""try_divide(sum({weight} * double({finite_or_null(quote_identifier(name))})),
                             sum(if({is_finite(quote_identifier(name))}, {weight}, 0)))"""
        for name in columns
    }
    return aggregate(df, by, **mean_exprs)


def _fill_missing_summary_rows(summary_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return keys_df.join(broadcast(summary_df), keys_df.columns, "left").fillna(
        {"value_count": 0}
    )


def describe_features(
    df: DataFrame, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute exact summary statistics for each column. Columns with no values get a count of 0."""
    keys_df = create_literal_df(df.sparkSession, zip(columns), "feature string")
    return _fill_missing_summary_rows(describe(df, columns, weight=weight), keys_df)


def label_separation(
    df: DataFrame, label: str, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute summary statistics for each column, grouped by a binary label."""
    labelled_df = with_columns(
        df.where(f"{quote_identifier(label)} IN (0, 1)"),
        label=f"int({quote_identifier(label)})",
    )
    keys_df = create_literal_df(
        df.sparkSession, product(columns, (0, 1)), "feature string, label int"
    )
    return _fill_missing_summary_rows(
        describe(labelled_df, columns, ["label"], weight), keys_df
    ).select(
        "feature",
        "label",
        "value_count",
        "mean_value",
        "median_value",
        "min_value",
        "max_value",
    )


def target_correlation(
    df: DataFrame, target: str, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute each column's absolute Pearson correlation with a class label, using pairwise-complete rows.

    The result is null if either variable is constant. Spark's numerically stable moment aggregates don't
    support weights, so moments are computed per class and weight (both low-cardinality) and then pooled.
    """
    unpivoted_df = unpivot_columns(
        with_columns(df, _target=f"double({quote_identifier(target)})", _weight=weight),
        columns,
    )
    moments_df = aggregate(
        unpivoted_df.where(f"{is_finite('_value')} AND {is_finite('_target')}"),
        ["_position", "_target", "_weight"],
        n="sum(_weight)",
        mean="avg(_value)",
        variance="var_pop(_value)",
        low="min(_value)",
        high="max(_value)",
    )
    window = "OVER (PARTITION BY _position)"
    centered_df = with_columns(
        moments_df,
        dx=f"mean - sum(n * mean) {window} / sum(n) {window}",
        dy=f"_target - sum(n * _target) {window} / sum(n) {window}",
    )
    has_variance = "min(low) < max(high) AND min(_target) < max(_target)"
    pearson = "try_divide(sum(n * dx * dy), sqrt(sum(n * (variance + dx * dx)) * sum(n * dy * dy)))"
    pooled_df = aggregate(
        centered_df,
        ["_position"],
        pair_count="sum(n)",
        abs_corr=f"if({has_variance}, abs({pearson}), NULL)",
    )
    correlations_df = project(
        pooled_df, ["pair_count", "abs_corr"], column_name=column_name_expr(columns)
    )
    keys_df = create_literal_df(df.sparkSession, zip(columns), "column_name string")
    return keys_df.join(broadcast(correlations_df), "column_name", "left").fillna(
        {"pair_count": 0}
    )


def top_correlations(correlations_df: DataFrame, k: int = 20) -> DataFrame:
    """Rank the top ``k`` absolute correlations, with nulls last and ties broken by column name."""
    return top_k(
        correlations_df, ["abs_corr DESC NULLS LAST", "column_name"], k, "corr_rank"
    ).select("column_name", "corr_rank", "pair_count", "abs_corr")


def leakage_findings(
    df: DataFrame, target: str, roles: ColumnRoles = COHORT_ROLES
) -> DataFrame:
    """Check each column for target leakage by correlation and name pattern, and report its role."""

    def check_column_name(column: str) -> tuple[str, str, bool, bool, bool]:
        name = column.lower()
        is_suspicious = name != target.lower() and any(
            word in name for word in SUSPICIOUS_WORDS
        )
        return (
            column,
            roles.with_target(target).role(column),
            name.startswith(LEAKING_PREFIX),
            name.startswith(PREFIXES_TO_REVIEW),
            is_suspicious,
        )

    flags = ("structural_leak", "needs_review", "suspicious_name")
    name_checks_df = create_literal_df(
        df.sparkSession,
        [
            check_column_name(column)
            for column in df.columns
            if column not in ROW_KEY_COLUMNS
        ],
        f"column_name string, role string, {', '.join(f'{flag} boolean' for flag in flags)}",
    )
    numeric_columns = [
        name
        for name in get_numeric_columns(df)
        if name not in (*ROW_KEY_COLUMNS, target)
    ]
    joined_df = name_checks_df.join(
        broadcast(target_correlation(df, target, numeric_columns)),
        "column_name",
        "left",
    )
    high_corr = (
        f"coalesce(abs_corr > {sql_literal(MAX_CORRELATION)}, false) AS high_corr"
    )
    return joined_df.selectExpr("column_name", "role", "abs_corr", high_corr, *flags)


def period_change(
    df: DataFrame, measures: Iterable[str], weight: str = "1L"
) -> DataFrame:
    """Summarise the year-over-year change in each measure, skipping measures that lack either year's column.

    Rows with a missing difference still count towards the denominator of the percentages.
    """
    diff_exprs = {
        measure: f"double({current(measure)}) - {past_column_name(measure)}"
        for measure in measures
        if {past_column_name(measure), current(measure)} <= set(df.columns)
    }
    histogram_df = value_histogram(
        with_columns(df, **diff_exprs),
        list(diff_exprs),
        weights={"n": weight},
        keep_missing=True,
    )
    percent_exprs = {
        f"percent_{name}": f"100 * sum(if(value {comparison} 0, n, 0)) / sum(n)"
        for name, comparison in {"up": ">", "equal": "=", "down": "<"}.items()
    }
    cumulative_df = cumulative_histogram(
        with_columns(histogram_df, known="if(isnull(value), 0, n)"), counts=["known"]
    )
    summary_df = quantiles(
        cumulative_df,
        [],
        [0.5],
        "known",
        mean_change="try_divide(sum(value * n), sum(known))",
        **percent_exprs,
    ).selectExpr(
        "feature AS measure",
        "mean_change",
        "quantiles[0] AS median_change",
        *percent_exprs,
    )
    keys_df = create_literal_df(df.sparkSession, zip(diff_exprs), "measure string")
    return keys_df.join(broadcast(summary_df), "measure", "left")


def duplicate_key_stats(df: DataFrame, key: str, weight: str = "1L") -> DataFrame:
    """Count distinct keys, duplicated keys and the maximum rows per key, ignoring null keys."""
    key_counts_df = aggregate(
        df.where(f"isnotnull({quote_identifier(key)})"), [key], n=f"sum({weight})"
    )
    return aggregate(
        key_counts_df,
        [],
        distinct_keys="count(*)",
        repeated_keys="count_if(n > 1)",
        max_rows_per_key="max(n)",
    )


def audit_trend_consistency(
    df: DataFrame, measures: Iterable[str] = TREND_METRICS
) -> DataFrame:
    """Count rows whose total, change or growth doesn't match the value recomputed from the prior year's two halves."""
    exprs_by_measure = {
        measure: {
            "a": f"past_a_{measure}",
            "b": f"past_b_{measure}",
            "total": past_column_name(measure),
            "change": f"change_{measure}",
            "growth": f"growth_{measure}",
        }
        for measure in measures
    }
    is_complete = " AND ".join(map(is_finite, ("a", "b", "total", "change", "growth")))
    expected_change, expected_growth = change_and_growth("a", "b")
    growth_matches = (
        f"abs(growth - {expected_growth}) <= {sql_literal(GROWTH_TOLERANCE)}"
    )
    return aggregate(
        with_columns(
            stack(df, [], "measure", exprs_by_measure),
            checked=f"({is_complete}) IS TRUE",
        ),
        ["measure"],
        checked_rows="count_if(checked)",
        skipped_rows="count_if(NOT checked)",
        sum_mismatches="count_if(checked AND a + b <> total)",
        change_mismatches=f"count_if(checked AND change <> {expected_change})",
        growth_mismatches=f"count_if(checked AND ({growth_matches}) IS NOT TRUE)",
    )


def split_overlap(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """Count patients and rows, grouped by the combination of splits each patient appears in."""
    patient_counts_df = aggregate(
        df.where(f"isnotnull({quote_identifier(key)})"),
        [key],
        n="count(*)",
        **{split: f"count_if(data_split = '{split}')" for split in SPLITS},
    )
    used_splits = ", ".join(f"if({split} > 0, '{split}', NULL)" for split in SPLITS)
    return aggregate(
        with_columns(patient_counts_df, splits=f"concat_ws('+', {used_splits})"),
        ["splits"],
        patients="count(*)",
        **{f"{split}_rows": f"sum({split})" for split in SPLITS},
        max_rows_per_patient="max(n)",
    )
