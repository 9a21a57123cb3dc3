"""Queries that measure feature and prediction drift against the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    COHORT_ROLES,
    KEY_FEATURES,
    COUNT_METRICS,
    OUTCOME_LABELS,
    current,
    past_column_name,
)
from riskloom.functions.numeric import round_half_even
from riskloom.operators import drift
from riskloom.operators.cleaning import filter_split
from riskloom.operators.frames import project, with_columns
from riskloom.plans.drift import (
    check_drift,
    explain_drift,
    report_feature_drift,
    report_prediction_drift,
)
from riskloom.queries.inputs import (
    load_feed_with_month,
    load,
    table_paths,
    load_score_log,
)
from riskloom.session import new_temp_path

# Filter predicates for the score log's baseline and its single comparison batch.
LOG_BASELINE = "data_split = 'train'"
LOG_BATCHES = {"drifted": "data_split = 'drifted'"}


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift metrics and status for each model feature in the test split and the monitoring feed."""
    cohort_path, feed_path = table_paths(data_dir, "training_cohort", "monitor_feed")
    return report_feature_drift(
        spark, cohort_path, new_temp_path(spark, "drift"), feed_path
    )


def prediction_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the future-risk model's scores on the test split and the feed with its training scores."""
    cohort_path, feed_path = table_paths(data_dir, "training_cohort", "monitor_feed")
    return report_prediction_drift(
        spark, cohort_path, data_dir, new_temp_path(spark, "drift"), feed_path
    )


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full drift check and report whether drift is detected in the test split and in the feed."""
    cohort_path, feed_path = table_paths(data_dir, "training_cohort", "monitor_feed")
    return check_drift(
        spark, cohort_path, data_dir, new_temp_path(spark, "drift"), feed_path
    )


def explain_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their contribution to each model's log-odds shift from the training split to the feed."""
    input_paths = table_paths(data_dir, "training_cohort", "monitor_feed")
    return explain_drift(spark, *input_paths, [data_dir], new_temp_path(spark, "drift"))


def psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bin PSI contributions for the logged key features and scores, to locate distribution shifts."""
    columns = [*KEY_FEATURES, *(f"{outcome}_prob" for outcome in OUTCOME_LABELS)]
    return drift.psi_bins(
        drift.compare_distributions(
            load_score_log(spark, data_dir), columns, LOG_BASELINE, LOG_BATCHES
        )
    )


def county_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each county's logged scores against that county's training baseline."""
    scores = project(
        load_score_log(spark, data_dir).where("isnotnull(county_fips)"),
        ["county_fips", "data_split"],
        **{outcome: f"{outcome}_prob" for outcome in OUTCOME_LABELS},
    )
    drift_stats = drift.compare_distributions(
        scores, list(OUTCOME_LABELS), LOG_BASELINE, LOG_BATCHES, ["county_fips"]
    )
    return drift_stats.where("baseline_rows > 0 AND batch_rows > 0").selectExpr(
        "feature AS outcome",
        "county_fips",
        "baseline_rows",
        "batch_rows",
        "psi",
        "ks_stat",
        "status",
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample KS test on each count metric, comparing the past year with the current year."""
    column_pairs = {
        measure: (past_column_name(measure), current(measure))
        for measure in COUNT_METRICS
    }
    return drift.ks_test(
        load(spark, data_dir, "patient_snapshots"), column_pairs
    ).selectExpr(
        "feature AS measure",
        "first_count AS past_count",
        "second_count AS current_count",
        "ks_stat",
        "bigint(gap_value) AS gap_value",
        f"{round_half_even('ks_pvalue', 6)} AS ks_pvalue",
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly PSI and the first month in which its drift was critical."""
    train_df = filter_split(load(spark, data_dir, "training_cohort"), "train")
    features = COHORT_ROLES.features(train_df)
    bins = drift.BaselineBins.fit(train_df, features)
    psi_df = bins.rate(
        bins.tally(load_feed_with_month(spark, data_dir, features), ["month_start"]),
        ["month_start"],
    )
    first_critical_expr = (
        "min(if(status = 'CRITICAL', month_start, NULL)) OVER (PARTITION BY feature)"
    )
    return with_columns(psi_df, first_critical_month=first_critical_expr)
