"""Loaders for the standard input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import deduplicate_feed, nullify_invalid_probabilities
from riskloom.operators.frames import with_columns
from riskloom.sources.tables import read_table, table_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return read_table(spark, table_path(data_dir, table_name))


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the named tables in the data directory."""
    return [table_path(data_dir, name) for name in table_names]


def load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log, replacing probabilities outside [0, 1] with null."""
    return nullify_invalid_probabilities(load(spark, data_dir, "scored_snapshots"))


def load_feed_with_month(
    spark: SparkSession, data_dir: str, features: list[str]
) -> DataFrame:
    """Read and deduplicate feed rows with a non-null date, adding the first day of the month as ``month_start``."""
    feed = load(spark, data_dir, "monitor_feed").where("isnotnull(snapshot_date)")
    return with_columns(
        deduplicate_feed(feed, features), month_start="trunc(snapshot_date, 'month')"
    )
