"""Streaming jobs over an external scoring service's log. Late rows are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.dates import day_nulls_last, utc_date
from riskloom.functions.risk import PROBABILITY, risk_profile
from riskloom.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    flag_spikes,
    get_history_sort_keys,
)
from riskloom.operators.cleaning import nullify_invalid_probabilities
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.histories import latest_scores
from riskloom.operators.joins import lookup_join
from riskloom.operators.metrics import additive_metrics, labelled_scores
from riskloom.operators.ordered import latest_rows, with_previous
from riskloom.session import cached
from riskloom.sources.batches import BucketedLog, KeyedTable
from riskloom.sources.schemas import SCORE_LOG_TYPES
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    read_stream,
    stream_writer,
    upsert_to_table,
)

# A snapshot is late if it arrives more than this many days after its date.
LATE_THRESHOLD_DAYS = 7

SPIKE_SCHEMA = """row_id bigint, patient_id string, snapshot_date date, previous_row_id bigint,
    risk_spike_details string"""


def _read_scores(spark: SparkSession, log_path: str, pace: TriggerConfig) -> DataFrame:
    return nullify_invalid_probabilities(
        read_stream(spark, log_path, SCORE_LOG_TYPES, pace)
    )


def count_weekly_alerts(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain total, critical, unscored and late row counts per week and county in ``weekly_counts``."""
    dated_scores = _read_scores(spark, log_path, pace).where("isnotnull(snapshot_date)")
    keys = ["week_start", "county_fips"]
    counts = aggregate(
        with_columns(dated_scores, week_start="trunc(snapshot_date, 'week')"),
        keys,
        row_count="count(*)",
        critical_rows=f"count_if({rules.is_critical})",
        unscored_rows=f"count_if({' OR '.join(f'isnull({prob})' for prob in rules.probabilities)})",
        late_rows=f"count_if(datediff({utc_date('received_at')}, snapshot_date) > {LATE_THRESHOLD_DAYS})",
    )
    return upsert_to_table(counts, keys, output_dir, "weekly_counts", pace)


def track_model_quality(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain confusion counts, Brier score and log loss per outcome and month in ``model_quality``."""
    dated_scores = _read_scores(spark, log_path, pace).where("isnotnull(snapshot_date)")
    scores = labelled_scores(
        with_columns(dated_scores, month_start="trunc(snapshot_date, 'month')"),
        ["month_start"],
    )
    keys = ["outcome", "month_start"]
    return upsert_to_table(
        aggregate(scores, keys, **additive_metrics()),
        keys,
        output_dir,
        "model_quality",
        pace,
    )


def maintain_registry(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain each patient's latest scores, risk profile and snapshot count in ``registry``."""
    columns = [
        "patient_id",
        "row_id",
        "snapshot_date",
        "current_risk_prob",
        "future_prob",
    ]
    latest = latest_scores(
        _read_scores(spark, log_path, pace).select(columns),
        ["future_prob"],
        seen="count(*)",
    )
    registry = project(
        latest,
        columns,
        risk_profile=risk_profile("current_risk_prob", "future_prob", PROBABILITY),
        snapshots_seen="seen",
    )
    return upsert_to_table(registry, ["patient_id"], output_dir, "registry", pace)


def maintain_spike_alerts(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    rules: AlertRules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Keep ``spike_alerts`` consistent with each patient's full history, even if rows arrive out of order.

    Histories are stored in the ``history`` table because one patient's rows may not fit in one task's
    state; each batch reads only its own patients' buckets. A new row can only change its own spike flag
    and that of the next row, so only those alerts are inserted, updated or deleted.
    """
    patient_rows = _read_scores(spark, log_path, pace).where("isnotnull(patient_id)")
    scores = patient_rows.select(
        "row_id", "patient_id", "snapshot_date", *rules.probabilities
    )
    history = BucketedLog(
        spark, f"{output_dir}/history", scores.schema, "patient_id", spread="row_id"
    )
    alerts = KeyedTable(
        spark,
        f"{output_dir}/spike_alerts",
        StructType.fromDDL(SPIKE_SCHEMA),
        ["row_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_rows, cached(
            _with_candidate_neighbours(new_rows, history, batch_id)
        ) as candidates:
            lag_columns = ["row_id", "is_new", *rules.probabilities]
            lagged = with_previous(
                candidates,
                ["patient_id"],
                get_history_sort_keys(candidates),
                lag_columns,
            )
            alert_changes = flag_spikes(lagged, rules).where(
                "if(is_new, is_risk_spike, previous_is_new)"
            )
            alerts.upsert(alert_changes, batch_id, removed="NOT is_risk_spike")
            history.append(new_rows, batch_id)

    writer = stream_writer(scores, output_dir, "spike_alerts", pace)
    return StreamJob(writer.foreachBatch(process_batch).start(), alerts.read)


def _with_candidate_neighbours(
    new_rows: DataFrame, history: BucketedLog, batch_id: int
) -> DataFrame:
    """Union the new rows, flagged ``is_new``, with the history rows that may be adjacent to them.

    Candidates are a patient's rows on or after the date of their earliest new row, plus the last one before it.
    Earlier history is aggregated away before the shuffle, regardless of its length.
    """
    flagged = with_columns(new_rows, is_new="true")
    if batch_id == 0:
        return flagged
    day = day_nulls_last("snapshot_date")
    earliest_days = aggregate(new_rows, ["patient_id"], oldest_arrival=f"min({day})")
    history_rows = lookup_join(
        history.look_up(new_rows, batch_id),
        earliest_days,
        ["patient_id"],
        spread=["row_id"],
    )
    group_key = f"if({day} >= oldest_arrival, row_id, NULL)"
    keyed_history = project(
        history_rows.where("isnotnull(oldest_arrival)"),
        new_rows.columns,
        slot=group_key,
    )
    neighbours = latest_rows(
        keyed_history, ["patient_id", "slot"], get_history_sort_keys(keyed_history)
    )
    return flagged.unionByName(project(neighbours, new_rows.columns, is_new="false"))
