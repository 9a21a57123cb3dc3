"""Queries that run a streaming job until all available input is processed, then return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries.inputs import table_paths
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path
from riskloom.streaming import feed, live, score_log


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming snapshot exactly once with both models, and flag critical risks."""
    feed_path = table_path(data_dir, "monitor_feed")
    return feed.score_stream(
        spark, feed_path, [data_dir], new_temp_path(spark, "stream")
    ).result()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming snapshot that is an outlier relative to the training baseline."""
    input_paths = table_paths(data_dir, "monitor_feed", "training_cohort")
    return feed.alert_on_outliers(
        spark, *input_paths, new_temp_path(spark, "stream")
    ).result()


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the quarterly drift status of the key features from the feed."""
    input_paths = table_paths(data_dir, "monitor_feed", "training_cohort")
    return feed.track_feature_drift(
        spark, *input_paths, new_temp_path(spark, "stream")
    ).result()


def stream_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalized outlier, spike and critical alerts from the feed, evicting state for inactive patients."""
    input_paths = table_paths(data_dir, "monitor_feed", "training_cohort")
    return live.monitor_live(
        spark, *input_paths, [data_dir], new_temp_path(spark, "stream")
    ).result()


def stream_risk_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain spike alerts over the score stream, updating them when rows arrive out of order."""
    log_path = table_path(data_dir, "scored_snapshots")
    return score_log.maintain_spike_alerts(
        spark, log_path, new_temp_path(spark, "stream")
    ).result()


def stream_weekly_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly counts of scored, critical, unscored and late snapshots per county."""
    log_path = table_path(data_dir, "scored_snapshots")
    return score_log.count_weekly_alerts(
        spark, log_path, new_temp_path(spark, "stream")
    ).result()


def stream_risk_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of each patient's latest scores and risk profile."""
    log_path = table_path(data_dir, "scored_snapshots")
    return score_log.maintain_registry(
        spark, log_path, new_temp_path(spark, "stream")
    ).result()


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly confusion matrix counts and loss metrics as labelled scores arrive."""
    log_path = table_path(data_dir, "scored_snapshots")
    return score_log.track_model_quality(
        spark, log_path, new_temp_path(spark, "stream")
    ).result()
