"""Jobs that audit tables before model training."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.columns import (
    CLINICAL_COLUMNS,
    ROW_KEY_COLUMNS,
    current,
    get_numeric_columns,
)
from riskloom.functions.numeric import round_half_even
from riskloom.functions.syntax import quote_identifier
from riskloom.operators import audits
from riskloom.operators.crosstabs import crosstab_share
from riskloom.operators.frames import (
    aggregate,
    project,
    create_literal_df,
    with_columns,
)
from riskloom.operators.labels import binarize_label, attach_weighted_labels
from riskloom.operators.ordered import sort_rows
from riskloom.session import concurrently, stage
from riskloom.sources.tables import OutputFolder, read_table

# Columns and metrics checked by the temporal audit.
STRUCTURAL_COLUMNS = (
    "patient_id",
    "snapshot_date",
    "history_window_months",
    "data_split",
    "label",
)
CLINICAL_FEATURES = (*CLINICAL_COLUMNS, current("clinical_burden"))
COMPARED_MEASURES = (
    "encounter_count",
    "condition_count",
    "medication_count",
    "procedure_count",
    "observation_count",
)

HEADLINE_SCHEMA = """row_count bigint, positive_rows bigint, patients bigint,
    repeated_patients bigint, max_rows_per_patient bigint, top_column string, top_abs_corr double"""


def load_rated_snapshots(
    spark: SparkSession, snapshots_path: str, ratings_path: str
) -> DataFrame:
    """Read snapshots with their rating as ``label`` and the joined row count as the weight ``copies``."""
    ratings = read_table(spark, ratings_path, ["patient_id", "label"])
    return attach_weighted_labels(read_table(spark, snapshots_path), ratings)


def load_labelled_snapshots(
    spark: SparkSession, snapshots_path: str, ratings_path: str
) -> DataFrame:
    """Like :func:`load_rated_snapshots`, with ``label`` 1 for a high rating and 0 otherwise."""
    return with_columns(
        load_rated_snapshots(spark, snapshots_path, ratings_path),
        label=binarize_label("label"),
    )


def label_correlations(labelled: DataFrame) -> DataFrame:
    """Rank the numeric snapshot columns that are most correlated with the label."""
    columns = [
        name
        for name in get_numeric_columns(labelled)
        if name not in (*ROW_KEY_COLUMNS, "label", "copies")
    ]
    return audits.top_correlations(
        audits.target_correlation(labelled, "label", columns, "copies")
    )


def _write_reports(
    spark: SparkSession,
    out: OutputFolder,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    write_tasks = [
        lambda name=name: out.write_report(name, report_builders[name]())
        for name in report_builders
    ]
    return dict(zip(report_builders, concurrently(spark, write_tasks)))


def _round_changes(changes: DataFrame) -> DataFrame:
    decimals = {
        name: 2 if name.startswith("percent_") else 3
        for name in get_numeric_columns(changes)
    }
    return with_columns(
        changes, **{name: round_half_even(name, d) for name, d in decimals.items()}
    )


def audit_time_structure(
    spark: SparkSession, snapshots_path: str, ratings_path: str, output_dir: str
) -> DataFrame:
    """Audit labelled snapshots for temporal structure, duplicate patients and label leakage.

    Writes the reports ``columns``, ``clinical_features``, ``label_separation``, ``label_correlations``,
    ``period_change`` and ``patient_structure``, and writes and returns the one-row ``headline`` summary.
    Missing optional columns are reported as not found.
    """
    out = OutputFolder(output_dir)
    snapshots = load_labelled_snapshots(spark, snapshots_path, ratings_path)
    audit_columns = {*STRUCTURAL_COLUMNS, *get_numeric_columns(snapshots)} - set(
        ROW_KEY_COLUMNS
    )
    labelled = stage(
        project(
            snapshots, [name for name in snapshots.columns if name in audit_columns]
        )
    )
    clinical_columns = [name for name in CLINICAL_FEATURES if name in labelled.columns]
    profile_columns = [*STRUCTURAL_COLUMNS, *CLINICAL_FEATURES]
    reports = _write_reports(
        spark,
        out,
        {
            "columns": lambda: audits.column_profile(
                labelled, profile_columns, "copies"
            ),
            "clinical_features": lambda: audits.describe_features(
                labelled, clinical_columns, "copies"
            ),
            "label_separation": lambda: audits.label_separation(
                labelled, "label", clinical_columns, "copies"
            ),
            "label_correlations": lambda: label_correlations(labelled),
            "period_change": lambda: _round_changes(
                audits.period_change(labelled, COMPARED_MEASURES, "copies")
            ),
            "patient_structure": lambda: audits.duplicate_key_stats(
                labelled, "patient_id", "copies"
            ),
        },
    )
    row_counts = aggregate(
        labelled,
        [],
        n="coalesce(sum(copies), 0)",
        high="coalesce(sum(copies * label), 0)",
    )
    top_corr_df = reports["label_correlations"].where(
        "corr_rank = 1 AND isnotnull(abs_corr)"
    )
    top_corr = top_corr_df.select("column_name", "abs_corr").first() or (None, None)
    summary_row = (
        *row_counts.first(),
        *reports["patient_structure"].first(),
        *top_corr,
    )
    return out.write_report(
        "headline", create_literal_df(spark, [summary_row], HEADLINE_SCHEMA)
    )


def audit_leakage(
    spark: SparkSession,
    cohort_path: str,
    output_dir: str,
    target: str = "future_target",
) -> DataFrame:
    """Check every column of a model-ready table for target leakage.

    Writes and returns the report ``leakage_findings``, and writes ``target_distribution``,
    ``target_by_split`` and ``final_features``.
    """
    out = OutputFolder(output_dir)
    cohort = read_table(spark, cohort_path)
    findings = _write_reports(
        spark,
        out,
        {
            "leakage_findings": lambda: audits.leakage_findings(cohort, target),
            "target_distribution": lambda: audits.value_counts(
                cohort, [target]
            ).orderBy(desc("row_count")),
            "target_by_split": lambda: audits.class_balance(
                cohort, [target], ["data_split"]
            ),
        },
    )["leakage_findings"]
    out.write_report(
        "final_features", findings.where("role = 'feature'").select("column_name")
    )
    return findings


def cross_tabulate(
    spark: SparkSession,
    table_path: str,
    rows: Sequence[str],
    column: str,
    output_dir: str,
) -> DataFrame:
    """Compute the distribution of ``column`` values within each group defined by ``rows``.

    Writes and returns the CSV table ``crosstab``, sorted by group, with proportions rounded to 4 decimals.
    """
    crosstab = crosstab_share(
        read_table(spark, table_path, [*rows, column]), rows, column
    )
    rounded_exprs = {
        name: round_half_even(quote_identifier(name), 4)
        for name in crosstab.columns[len(rows) + 1 :]
    }
    return OutputFolder(output_dir).write_csv(
        "crosstab", sort_rows(with_columns(crosstab, **rounded_exprs), rows)
    )
