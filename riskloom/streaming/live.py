"""End-to-end patient monitoring as a long-running streaming job with bounded state."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.dates import day_nulls_last
from riskloom.functions.syntax import sql_literal
from riskloom.models.scoring import score
from riskloom.models.store import load_models
from riskloom.operators.alerts import (
    DEFAULT_RULES,
    DETAIL_COLUMNS,
    FLAG_COLUMNS,
    AlertRules,
    alert_report,
    flag_alerts_with_previous_scores,
    get_history_sort_keys,
)
from riskloom.operators.frames import project, with_columns
from riskloom.operators.joins import salted_left_join
from riskloom.operators.ordered import latest_rows, with_previous
from riskloom.session import cached
from riskloom.sources import files
from riskloom.sources.batches import BatchLog, BucketedLog
from riskloom.sources.schemas import feed_types
from riskloom.streaming.feed import (
    ID_COLUMNS,
    get_or_create_baseline,
    deduplicate_arrow_batches,
)
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    read_stream,
    stream_writer,
)

SECONDS_PER_DAY = 86_400


def monitor_live(
    spark: SparkSession,
    feed_path: str,
    cohort_path: str,
    model_dirs: Sequence[str],
    output_dir: str,
    idle_days: int = 180,
    redelivery_days: int = 30,
    rules: AlertRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
    column_types: str | None = None,
) -> StreamJob:
    """Append outlier, spike and critical alerts to ``alerts`` in the micro-batch where each row arrives.

    Alerts are append-only. ``patients`` stores only each patient's latest snapshot, so an out-of-order
    snapshot can be flagged as an outlier or critical but never as a spike. A patient's state expires
    once the feed's ``received_at`` is ``idle_days`` past their last arrival.

    Rows are never dropped for being late. They are deduplicated by row id for ``redelivery_days`` of
    processing time after first being seen, so a redelivery within that window raises no alert.
    """
    bundles = load_models(spark, *model_dirs)
    rules = replace(rules, outcomes=[bundle.outcome for bundle in bundles])
    baseline = get_or_create_baseline(spark, cohort_path, output_dir)
    monitored_features = [stats.feature for stats in baseline]
    features = [
        *monitored_features,
        *(name for bundle in bundles for name in bundle.features),
    ]
    scored = score(
        read_stream(spark, feed_path, feed_types(features), pace, column_types), bundles
    )
    state_columns = [*ID_COLUMNS, "received_at", *rules.probabilities]
    feed = (
        with_columns(
            deduplicate_arrow_batches(
                scored.select(*state_columns, *monitored_features)
            ),
            seen_at="current_timestamp()",
        )
        .withWatermark("seen_at", f"{redelivery_days} days")
        .dropDuplicatesWithinWatermark(["row_id"])
    )
    patient_schema = project(scored, state_columns, batch="0L").schema
    patients = BucketedLog(
        spark, f"{output_dir}/patients", patient_schema, "patient_id", spread="row_id"
    )
    alerts = BatchLog(spark, f"{output_dir}/alerts", _alert_schema(scored, rules))

    def get_active_state(stored_state: DataFrame, feed_time: int | None) -> DataFrame:
        is_idle = f"unix_seconds(received_at) < bigint({sql_literal(feed_time)}) - {idle_days * SECONDS_PER_DAY}"
        return latest_rows(stored_state, ["patient_id"], ["batch"]).where(
            f"({is_idle}) IS NOT TRUE"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_rows:
            row_count, max_received_at = new_rows.selectExpr(
                "count(*)", "max(unix_seconds(received_at))"
            ).first()
            previous_time, current_time = _advance_clock(
                spark, output_dir, batch_id, max_received_at
            )
            updates = project(
                new_rows.where("isnotnull(patient_id)"),
                state_columns,
                batch=f"{batch_id}L",
            )
            patient_ids = updates.select("patient_id").distinct()
            stored_state = patients.look_up(patient_ids, batch_id).join(
                patient_ids, "patient_id", "left_semi"
            )
            with cached(get_active_state(stored_state, previous_time)) as state:
                if row_count:
                    lagged = _with_previous_scores(new_rows, state, rules)
                    alerts.append(
                        alert_report(
                            flag_alerts_with_previous_scores(lagged, baseline, rules),
                            rules,
                        ),
                        batch_id,
                    )
                patients.append(
                    _latest_snapshots(updates, state),
                    batch_id,
                    lambda merged: get_active_state(merged, current_time),
                )

    return StreamJob(
        stream_writer(feed, output_dir, "alerts", pace)
        .foreachBatch(process_batch)
        .start(),
        alerts.read,
    )


def _advance_clock(
    spark: SparkSession, output_dir: str, batch_id: int, max_received_at: int | None
) -> tuple[int | None, ...]:
    """Checkpoint the feed time and return its values before and after this batch. Idempotent on replay."""
    previous_time = json.loads(
        files.read_text_file(
            spark, f"{output_dir}/_progress/clock-{(batch_id - 1) % 2}.json"
        )
        or "null"
    )
    current_time = previous_time if max_received_at is None else max_received_at
    files.write_note(
        spark,
        f"{output_dir}/_progress/clock-{batch_id % 2}.json",
        json.dumps(current_time),
    )
    return previous_time, current_time


def _alert_schema(scored: DataFrame, rules: AlertRules) -> StructType:
    schema = scored.select(*ID_COLUMNS, *rules.probabilities).schema
    for flag_column, detail_column in zip(FLAG_COLUMNS, DETAIL_COLUMNS):
        schema = schema.add(flag_column, "boolean").add(detail_column, "string")
    return schema


def _with_previous_scores(
    new_rows: DataFrame, state: DataFrame, rules: AlertRules
) -> DataFrame:
    """Add each new row's previous scores from the same batch, falling back to the stored snapshot."""
    sort_key = f"struct({day_nulls_last('snapshot_date')} AS day, row_id)"
    stored_scores = project(
        state,
        ["patient_id"],
        _place=sort_key,
        **{f"_{prob}": prob for prob in rules.probabilities},
    )
    joined = salted_left_join(
        new_rows, stored_scores, ["patient_id"], spread=["row_id"]
    )
    flagged = with_columns(joined, is_stale=f"({sort_key} <= _place) IS TRUE")
    lagged = with_previous(
        flagged,
        ["patient_id", "is_stale"],
        get_history_sort_keys(flagged),
        rules.probabilities,
    )
    return with_columns(
        lagged,
        **{
            f"previous_{prob}": f"if(is_stale, NULL, coalesce(previous_{prob}, _{prob}))"
            for prob in rules.probabilities
        },
    )


def _latest_snapshots(updates: DataFrame, state: DataFrame) -> DataFrame:
    """Return the latest snapshot and last arrival time for each patient in the batch."""
    aggregates = {"last_arrival": "max(received_at)", "last_batch": "max(batch)"}
    latest = latest_rows(
        updates.unionByName(state),
        ["patient_id"],
        get_history_sort_keys(state),
        **aggregates,
    )
    return with_columns(latest, received_at="last_arrival", batch="last_batch")
