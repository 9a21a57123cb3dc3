"""Tests for CSV parsing, read/write round trips and table recovery after a restart."""

import csv
import io
import re
from math import inf

import pytest
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from riskloom.operators.frames import create_literal_df
from riskloom.queries.inputs import load
from riskloom.sources import batches
from riskloom.sources.tables import read_table, report_name
from tests.helpers import rows

LINE_SCHEMA = "file_id long, line_no long, line_text string"


FIELD_TEXT = st.text(alphabet='a ,"\\ñ😀', max_size=6)


def test_read_csv_lowercases_column_names_keeps_codes_as_strings_and_adds_row_ids(
    spark, tmp_path
):
    path = tmp_path / "cohort.csv"
    path.write_text(
        "PATIENT_ID,COUNTY_FIPS,PAST_ENCOUNTER_COUNT_12M,SCC,LABEL\n7,00101,2.5,inf,1\n8,00103,,1.5,0\n"
    )
    df = read_table(spark, str(path))
    assert df.columns == [
        "patient_id",
        "county_fips",
        "past_encounter_count_12m",
        "scc",
        "label",
        "row_id",
    ]
    assert rows(df) == [("7", "00101", 2.5, inf, 1, 1), ("8", "00103", None, 1.5, 0, 2)]


def test_read_csv_supports_quoted_multiline_fields(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        'patient_id,note,label\na,"unsure,\nsee b",High\nb,,Low\n'
    )
    ratings_df = read_table(spark, f"{tmp_path}/ratings.csv")
    assert rows(ratings_df) == [
        ("a", "unsure,\nsee b", "High", 1),
        ("b", None, "Low", 2),
    ]


@pytest.mark.parametrize("columns", [["patient_id", "label"], ["label"]])
def test_read_csv_rejects_files_with_mismatched_column_order(spark, tmp_path, columns):
    (tmp_path / "1.csv").write_text("patient_id,label\na,High\n")
    (tmp_path / "2.csv").write_text("label,patient_id\nLow,b\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_table(spark, f"{tmp_path}/*.csv", columns).collect()


def test_report_name_includes_snake_case_label():
    assert (
        report_name("individual alerts", "Test Dataset")
        == "individual_alerts_test_dataset"
    )


def test_keyed_table_ignores_replayed_batches_and_partial_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "CHANGES_PER_SNAPSHOT", 2)
    schema = "key string, value int"
    table = batches.KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"]
    )
    assert table.read().isEmpty()
    expected, history = {}, []
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {None: 2, "b": 2}, {"a": -1}, {"c": 4}, {"a": 5, "b": -1}]
    ):
        partial_batch_dir = tmp_path / "changes" / f"batch-{batch_id:010d}"
        partial_batch_dir.mkdir(parents=True)
        # Simulate a partial file left by an interrupted write.
        (partial_batch_dir / "part-0.parquet").write_text("cut off")
        table.upsert(
            create_literal_df(spark, changes.items(), schema),
            batch_id,
            removed="value < 0",
        )
        table.upsert(create_literal_df(spark, [("replayed", 0)], schema), batch_id)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        history.append(expected)
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=3).collect()) == history[2]


def test_bucketed_log_lookup_finds_all_rows_after_compaction_replay_and_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "RUNS_PER_MERGE", 2)
    monkeypatch.setattr(batches, "ROWS_PER_BUCKET", 40)
    source_df = spark.range(0, 600, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS key"
    )

    def open_log():
        return batches.BucketedLog(
            spark, str(tmp_path), source_df.schema, "key", spread="id"
        )

    open_log().append(source_df.where("id < 100"), 0)
    log = open_log()
    for batch_id in range(6):
        log.append(source_df.where(f"id div 100 = {batch_id}"), batch_id)
    key_filter = "key IS NULL OR key = 7"
    for before_batch in (5, 6):
        result_df = open_log().look_up(source_df.where(key_filter), before_batch)
        assert rows(result_df.where(key_filter)) == rows(
            source_df.where(f"id < {100 * before_batch} AND ({key_filter})")
        )
    assert sorted(int(run_dir.name[-2:]) for run_dir in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
    ]
