"""Streaming jobs over the monitoring feed, an at-least-once source of prepared snapshots.

These jobs accept arbitrarily late data, so their deduplication state retains every emitted row ID. Large
feeds therefore need the RocksDB state store, which ``build_session`` configures. Numeric types come from
the existing files; use ``column_types`` to declare them if the source directory starts empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.columns import KEY_FEATURES
from riskloom.models.scoring import score
from riskloom.models.store import load_models
from riskloom.operators.alerts import DEFAULT_RULES, AlertRules, flag_outliers
from riskloom.operators.baselines import FeatureBaseline, baseline_stats
from riskloom.operators.cleaning import deduplicate_feed, filter_split
from riskloom.operators.drift import BaselineBins
from riskloom.operators.frames import project
from riskloom.sources.batches import KeyedTable
from riskloom.sources.schemas import feed_types
from riskloom.sources.tables import read_table
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    append_to_table,
    load_or_compute,
    read_stream,
    stream_writer,
    upsert_stateful,
)

ID_COLUMNS = ("row_id", "patient_id", "snapshot_date")
DRIFT_SCHEMA = (
    "quarter_start date, feature string, value_count bigint, psi double, status string"
)


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows by ``row_id`` within each Arrow batch.

    Unlike batch deduplication, streaming deduplication has no partial aggregation before the shuffle,
    so a heavily redelivered row would otherwise overload one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(
                np.unique(batch["row_id"].to_numpy(), return_index=True)[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def score_stream(
    spark: SparkSession,
    feed_path: str,
    model_dirs: Sequence[str],
    output_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
    column_types: str | None = None,
) -> StreamJob:
    """Score incoming snapshots, flag critical risks, and append the deduplicated results to ``scores``."""
    bundles = load_models(spark, *model_dirs)
    rules = replace(rules, outcomes=[bundle.outcome for bundle in bundles])
    features = [name for bundle in bundles for name in bundle.features]
    scored_df = score(
        read_stream(spark, feed_path, feed_types(features), pace, column_types), bundles
    )
    output_df = project(
        scored_df,
        [*ID_COLUMNS, *rules.probabilities],
        is_critical_alert=rules.is_critical,
    )
    return append_to_table(
        deduplicate_feed(deduplicate_arrow_batches(output_df)),
        output_dir,
        "scores",
        pace,
    )


def get_or_create_baseline(
    spark: SparkSession, cohort_path: str, output_dir: str
) -> list[FeatureBaseline]:
    """Load the saved outlier baseline, or compute it from the cohort's training split on the first run."""

    def fit_baseline() -> list[FeatureBaseline]:
        return baseline_stats(filter_split(read_table(spark, cohort_path), "train"))

    return [
        FeatureBaseline(*stats)
        for stats in load_or_compute(
            spark, output_dir, "outlier_baseline", fit_baseline
        )
    ]


def alert_on_outliers(
    spark: SparkSession,
    feed_path: str,
    cohort_path: str,
    output_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
    column_types: str | None = None,
) -> StreamJob:
    """Detect outliers against the training baseline and append deduplicated alerts to ``outlier_alerts``."""
    baseline = get_or_create_baseline(spark, cohort_path, output_dir)
    feed_df = read_stream(
        spark,
        feed_path,
        feed_types(stats.feature for stats in baseline),
        pace,
        column_types,
    )
    outliers_df = flag_outliers(feed_df, baseline, rules).where("is_outlier")
    alerts_df = outliers_df.select(*ID_COLUMNS, "outlier_count", "outlier_details")
    return append_to_table(
        deduplicate_feed(deduplicate_arrow_batches(alerts_df)),
        output_dir,
        "outlier_alerts",
        pace,
    )


def track_feature_drift(
    spark: SparkSession,
    feed_path: str,
    cohort_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    column_types: str | None = None,
) -> StreamJob:
    """Upsert the quarterly PSI of each key feature into ``feature_drift``.

    The bins are fitted once on the training split when the stream first starts, so the aggregation
    state is only a few counts per quarter and feature.
    """

    def fit_bins() -> dict:
        return asdict(
            BaselineBins.fit(
                filter_split(read_table(spark, cohort_path), "train"), KEY_FEATURES
            )
        )

    bins = BaselineBins(
        **load_or_compute(spark, output_dir, "drift_baseline", fit_bins)
    )
    df = read_stream(
        spark, feed_path, feed_types(KEY_FEATURES), pace, column_types
    ).where("isnotnull(snapshot_date)")
    features_df = project(
        df, ["row_id", *KEY_FEATURES], quarter_start="trunc(snapshot_date, 'quarter')"
    )
    bin_counts_df = bins.tally(
        deduplicate_feed(deduplicate_arrow_batches(features_df)), ["quarter_start"]
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/feature_drift",
        StructType.fromDDL(DRIFT_SCHEMA),
        ["quarter_start", "feature"],
    )

    def upsert_drift(counts_df: DataFrame, batch_id: int) -> None:
        upsert_stateful(table, bins.rate(counts_df, ["quarter_start"]), batch_id)

    writer = stream_writer(bin_counts_df, output_dir, "feature_drift", pace).outputMode(
        "complete"
    )
    return StreamJob(writer.foreachBatch(upsert_drift).start(), table.read)
