"""Check that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.models.bundle import ModelBundle
from riskloom.models.store import save_models
from riskloom.models.trees import Forest, Node
from riskloom.queries import monitoring_sql, streams, streams_sql
from riskloom.sources import batches
from riskloom.sources.tables import table_path
from riskloom.streaming import feed, live, score_log
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    load_or_compute,
    read_stream,
)
from tests.helpers import assert_same_rows, rows, run_sql

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Each entry is (streaming job, source table, extra input, SQL for the expected batch result).
JOBS = {
    "scores": (
        feed.score_stream,
        "monitor_feed",
        "models",
        streams_sql.STREAM_SCORE_FEED,
    ),
    "outliers": (
        feed.alert_on_outliers,
        "monitor_feed",
        "cohort",
        streams_sql.STREAM_OUTLIER_ALERTS,
    ),
    "drift": (
        feed.track_feature_drift,
        "monitor_feed",
        "cohort",
        streams_sql.STREAM_FEATURE_DRIFT,
    ),
    "spikes": (
        score_log.maintain_spike_alerts,
        "scored_snapshots",
        None,
        streams_sql.STREAM_RISK_SPIKES,
    ),
    "weekly": (
        score_log.count_weekly_alerts,
        "scored_snapshots",
        None,
        streams_sql.STREAM_WEEKLY_ALERT_COUNTS,
    ),
    "registry": (
        score_log.maintain_registry,
        "scored_snapshots",
        None,
        streams_sql.STREAM_RISK_REGISTRY,
    ),
    "quality": (
        score_log.track_model_quality,
        "scored_snapshots",
        None,
        streams_sql.STREAM_MODEL_QUALITY,
    ),
}


def _write_input_file(input_dir: Path, table: pa.Table) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def _delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after a write, so that Spark replays the batch."""
    last_commit = max(
        output_dir.glob("_progress/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, small_data_dir, tmp_path, name
):
    job, source, extra_input, sql = JOBS[name]
    extra_args = {
        "models": [[small_data_dir]],
        "cohort": [table_path(small_data_dir, "training_cohort")],
        None: [],
    }
    table = pq.read_table(table_path(small_data_dir, source))
    first_indices, second_indices, third_indices = np.array_split(
        np.random.default_rng(0).permutation(table.num_rows), 3
    )
    duplicate_indices = first_indices if source == "monitor_feed" else first_indices[:0]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run_job():
        return job(
            spark,
            str(input_dir),
            *extra_args[extra_input],
            str(output_dir),
            pace=ONE_FILE_PER_BATCH,
        ).result()

    _write_input_file(input_dir, table.take(first_indices))
    run_job()
    _delete_last_commit(output_dir)
    _write_input_file(input_dir, table.take(second_indices))
    _write_input_file(
        input_dir, table.take(np.concatenate([third_indices, duplicate_indices]))
    )
    assert_same_rows(run_job(), run_sql(sql, small_data_dir))


def test_small_batch_reads_only_a_fraction_of_history(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "ROWS_PER_BUCKET", 150)
    table = pq.read_table(table_path(data_dir, "scored_snapshots"))
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    patient_ids = table["patient_id"].to_pandas()
    held_out_index = patient_ids[
        patient_ids.map(patient_ids.value_counts()) == 3
    ].index[0]
    for indices in [
        *np.array_split(shuffled_indices[shuffled_indices != held_out_index], 19),
        [held_out_index],
    ]:
        _write_input_file(tmp_path / "inbox", table.take(indices))

    original_look_up = batches.BucketedLog.look_up
    lookup_results = []

    def look_up_spy(*args):
        lookup_results.append(original_look_up(*args))
        return lookup_results[-1]

    monkeypatch.setattr(batches.BucketedLog, "look_up", look_up_spy)
    job = score_log.maintain_spike_alerts(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/output", pace=ONE_FILE_PER_BATCH
    )
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_RISK_SPIKES, data_dir))
    assert len(lookup_results) == 19 and lookup_results[-1].count() < table.num_rows / 5
    assert len(list((tmp_path / "output" / "history").iterdir())) == 6


def test_read_stream_uses_numeric_types_from_files_or_explicit_schema(spark, tmp_path):
    default_types = {"a": "bigint", "b": "bigint"}
    assert read_stream(
        spark, str(tmp_path), default_types, AVAILABLE_NOW, "b double"
    ).dtypes == [("a", "bigint"), ("b", "double")]
    _write_input_file(tmp_path, pa.table({"a": [1.5], "b": [2], "other": [3]}))
    assert read_stream(spark, str(tmp_path), default_types, AVAILABLE_NOW).dtypes == [
        ("a", "double"),
        ("b", "bigint"),
    ]


def test_arrow_batches_are_deduplicated_before_shuffle(spark):
    input_df = spark.range(0, 9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS row_id"
    )
    counts_df = feed.deduplicate_arrow_batches(input_df).selectExpr(
        "count_if(row_id = -1)", "count(DISTINCT row_id)"
    )
    assert tuple(counts_df.first()) == (2, 6001)


def test_baseline_is_computed_only_on_first_start(spark, tmp_path):
    assert load_or_compute(spark, str(tmp_path), "baseline", lambda: (0.1, None)) == [
        0.1,
        None,
    ]
    assert load_or_compute(
        spark, str(tmp_path), "baseline", lambda: "changed since"
    ) == [0.1, None]


def test_stream_reports_missing_required_columns(spark, small_data_dir, tmp_path):
    with pytest.raises(ValueError, match="future_prob"):
        score_log.track_model_quality(
            spark, table_path(small_data_dir, "monitor_feed"), str(tmp_path)
        )


def test_live_monitor_matches_batch_monitor_on_backlog(spark, small_data_dir):
    sql = f"SELECT * EXCLUDE (dataset) FROM ({monitoring_sql.MONITOR_PATIENTS}) WHERE dataset = 'drifted_dataset'"
    assert_same_rows(
        streams.stream_live_monitor(spark, small_data_dir), run_sql(sql, small_data_dir)
    )


def test_live_monitor_alerts_exactly_once_on_late_data(spark, data_dir, tmp_path):
    sorted_feed = pq.read_table(table_path(data_dir, "monitor_feed")).sort_by(
        "received_at"
    )
    oldest_batch, *newer_batches = np.array_split(np.arange(sorted_feed.num_rows), 4)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run_monitor(*index_batches):
        for indices in index_batches:
            _write_input_file(input_dir, sorted_feed.take(indices))
        inputs = str(input_dir), table_path(data_dir, "training_cohort"), [data_dir]
        return live.monitor_live(
            spark, *inputs, str(output_dir), pace=ONE_FILE_PER_BATCH
        ).result()

    run_monitor(*newer_batches)
    _delete_last_commit(output_dir)
    alerts_df = run_monitor(np.concatenate([oldest_batch, newer_batches[0]])).where(
        "is_outlier OR is_critical_alert"
    )
    sql = f"""SELECT row_id, outlier_details, critical_alert_details FROM ({monitoring_sql.MONITOR_PATIENTS})
              WHERE dataset = 'drifted_dataset' AND (is_outlier OR is_critical_alert)"""
    assert_same_rows(
        alerts_df.select("row_id", "outlier_details", "critical_alert_details"),
        run_sql(sql, data_dir),
    )


def test_live_monitor_keeps_state_across_batches_and_evicts_idle_patients(
    spark, tmp_path
):
    leaves = [Node(None, None, None, None, value, 1.0) for value in (-1.0, 1.0)]
    visits_tree = [Node("past_visits", 1.0, 1, 2, None, 2.0), *leaves]
    model = ModelBundle.of(
        "future", "future_target", {"past_visits": 0.0}, Forest([visits_tree])
    )
    save_models(spark, [model], f"{tmp_path}/model")
    pq.write_table(pa.table({"data_split": ["train"]}), tmp_path / "cohort.parquet")
    input_dir, low, high = tmp_path / "inbox", 0, 1
    input_dir.mkdir()

    def ingest_batch(arrival_day, *snapshots):
        received_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=arrival_day)
        records = [
            {
                "row_id": row_id,
                "received_at": received_at,
                "patient_id": patient_id,
                "snapshot_date": date(2025, 1, 1) + timedelta(days=snapshot_day),
                "past_visits": visits,
            }
            for row_id, patient_id, snapshot_day, visits in snapshots
        ]
        pq.write_table(pa.Table.from_pylist(records), tmp_path / "incoming")
        (tmp_path / "incoming").rename(input_dir / f"{arrival_day}.parquet")
        job.query.processAllAvailable()

    args = (
        str(input_dir),
        f"{tmp_path}/cohort.parquet",
        [f"{tmp_path}/model"],
        f"{tmp_path}/output",
    )
    job = live.monitor_live(
        spark, *args, idle_days=10, pace=TriggerConfig(interval="100 milliseconds")
    )
    try:
        ingest_batch(
            5, (1, "rising", 5, low), (2, "idle", 5, low), (3, "backdated", 5, low)
        )
        ingest_batch(20, (4, "rising", 20, high), (5, "backdated", 1, high))
        ingest_batch(
            21,
            (4, "rising", 20, high),
            (6, "idle", 21, high),
            (7, "backdated", 21, high),
        )
    finally:
        job.query.stop()
    assert rows(job.read().select("row_id", "risk_spike_details")) == [
        (n, "FUTURE jump: +46.2%") for n in (4, 7)
    ]
