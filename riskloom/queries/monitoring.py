"""Patient-level monitoring and alert queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import alerts, histories
from riskloom.operators.baselines import baseline_stats
from riskloom.operators.cleaning import filter_split
from riskloom.plans.monitoring import monitor, update_baseline
from riskloom.queries.inputs import table_paths, load_score_log
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path

SNAPSHOT = ("patient_id", "snapshot_date")


def _load_flagged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = load_score_log(spark, data_dir)
    return alerts.flag_alerts(
        score_log, baseline_stats(filter_split(score_log, "train"))
    )


def monitor_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cohort and the feed, and report their outliers, risk spikes and critical risks."""
    cohort_path, feed_path = table_paths(data_dir, "training_cohort", "monitor_feed")
    return monitor(
        spark, cohort_path, [data_dir], new_temp_path(spark, "monitoring"), feed_path
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged clinical values that are z-score outliers relative to the training baseline."""
    score_log = load_score_log(spark, data_dir)
    outliers = alerts.zscore_outliers(
        score_log,
        baseline_stats(filter_split(score_log, "train")),
        ["row_id", *SNAPSHOT],
    )
    return outliers.select(
        "row_id",
        "feature",
        *SNAPSHOT,
        "feature_value",
        "baseline_mean",
        "baseline_std",
        "z_score",
    )


def risk_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each patient's logged risk scores between consecutive snapshots."""
    spikes = alerts.risk_spikes(load_score_log(spark, data_dir), ["row_id", *SNAPSHOT])
    return spikes.select(
        "row_id",
        "outcome",
        *SNAPSHOT,
        "previous_row_id",
        "previous_prob",
        "prob",
        "jump",
    )


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable alert for each logged row with a probability above the critical threshold."""
    critical_df = alerts.flag_critical(load_score_log(spark, data_dir)).where(
        "is_critical_alert"
    )
    return critical_df.select(
        "row_id",
        *SNAPSHOT,
        "current_risk_prob",
        "future_prob",
        "critical_alert_details",
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audited rows and alerts by type for each split of the score log."""
    return alerts.alert_summary(_load_flagged_log(spark, data_dir), ["data_split"])


def alert_outcome_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each combination of alerts is followed by high utilization."""
    return alerts.alert_yield(_load_flagged_log(spark, data_dir), "future_target")


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's consecutive critical snapshots into episodes, so sustained risk counts as one case."""
    return histories.critical_episodes(load_score_log(spark, data_dir))


def incremental_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative outlier baseline statistics after each monthly load of training rows."""
    return update_baseline(
        spark,
        table_path(data_dir, "scored_snapshots"),
        new_temp_path(spark, "baseline"),
    )
