"""Data quality audits for the raw snapshots and the training cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import audits
from riskloom.operators.crosstabs import crosstab_share
from riskloom.operators.labels import RATINGS, audit_label_join
from riskloom.plans.audits import (
    CLINICAL_FEATURES,
    COMPARED_MEASURES,
    audit_leakage,
    audit_time_structure,
    label_correlations,
    load_labelled_snapshots,
    load_rated_snapshots,
)
from riskloom.plans.dataset import TARGETS
from riskloom.queries.inputs import load, table_paths
from riskloom.session import new_temp_path
from riskloom.sources.tables import report_name, table_path

RAW_TABLES = ("patient_snapshots", "risk_labels")


def _load_labelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_snapshots(spark, *table_paths(data_dir, *RAW_TABLES))


def temporal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the labelled snapshots and summarize row counts, repeated patients and the top label correlation."""
    return audit_time_structure(
        spark,
        *table_paths(data_dir, *RAW_TABLES),
        new_temp_path(spark, "temporal-audit"),
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cohort column for future target leakage, using its correlation and its name."""
    return audit_leakage(
        spark,
        table_path(data_dir, "training_cohort"),
        new_temp_path(spark, "leakage-audit"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, missing count and distinct count of each raw column and the expected split column."""
    snapshots = load(spark, data_dir, "patient_snapshots")
    return audits.column_profile(
        snapshots, list(dict.fromkeys([*snapshots.columns, "data_split"]))
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows and distinct patients per raw rating value, including unrated rows."""
    rated = load_rated_snapshots(spark, *table_paths(data_dir, *RAW_TABLES))
    return audits.value_counts(
        rated, ["label"], "copies", patients="count(DISTINCT patient_id)"
    )


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate both targets by split, with the class weight that training would use."""
    return audits.class_balance(
        load(spark, data_dir, "training_cohort"), TARGETS, ["data_split"]
    )


def rating_shares_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's share of snapshots per county. The remainder have a missing or misspelt rating."""
    rated = load_rated_snapshots(spark, *table_paths(data_dir, *RAW_TABLES))
    shares = crosstab_share(
        rated, ["county_fips"], "label", RATINGS, weight="copies", drop_null=False
    )
    return shares.toDF(
        "county_fips",
        "row_count",
        *(report_name(rating, "share") for rating in RATINGS),
    )


def describe_clinical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the clinical features in the labelled snapshots."""
    return audits.describe_features(
        _load_labelled_snapshots(spark, data_dir), CLINICAL_FEATURES, "copies"
    )


def label_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clinical feature statistics between high-risk snapshots and all other snapshots."""
    return audits.label_separation(
        _load_labelled_snapshots(spark, data_dir), "label", CLINICAL_FEATURES, "copies"
    )


def clinical_means_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the clinical features per raw rating value, to help map misspelt ratings to valid ones."""
    rated = load_rated_snapshots(spark, *table_paths(data_dir, *RAW_TABLES))
    return audits.group_means(rated, ["label"], CLINICAL_FEATURES, "copies")


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 raw numeric columns by absolute correlation with the high-risk label."""
    return label_correlations(_load_labelled_snapshots(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five count metrics between the past and current year to verify that the periods differ."""
    return audits.period_change(
        _load_labelled_snapshots(spark, data_dir), COMPARED_MEASURES, "copies"
    )


def trend_provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the cohort's trend features are consistent with the counts of the two past half-years."""
    return audits.audit_trend_consistency(load(spark, data_dir, "training_cohort"))


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per combination of splits to detect overlap caused by row-level splitting."""
    return audits.split_overlap(load(spark, data_dir, "training_cohort"))


def label_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with unmatched rows, fan-out or conflicting labels in the label join."""
    return audit_label_join(*(load(spark, data_dir, name) for name in RAW_TABLES))
