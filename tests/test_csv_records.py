"""Tests for reading multiline CSV split into many blocks, checked against Python's csv module."""

import csv
import gzip
import io
import random
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from riskloom.operators.frames import create_literal_df
from riskloom.sources import records
from riskloom.sources.csv_tables import CSV_OPTIONS
from riskloom.sources.records import ends_inside, has_multiline_records
from riskloom.sources.tables import read_table
from tests.helpers import physical_plan, rows

# Synthetic note fragments that resemble delimiters, quotes, headers and complete records.
FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    '",',
    '\n"',
    "ñ😀",
    "\\",
    "#",
    "\nn,note,label\n",
    "7,x,Low",
]


@pytest.fixture
def in_small_blocks(spark):
    overrides = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    overrides["spark.sql.files.openCostInBytes"] = 0
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


def _generate_notes(seed, count):
    rng = random.Random(seed)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))), rng.choice(FRAGMENTS))
        for n in range(count)
    ]


def _write_csv(path, notes, **dialect):
    with open(path, "w", newline="") as file:
        csv.writer(file, **dialect).writerows([("N", "Note", "label"), *notes])
    return str(path)


def _count_started_jobs(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().nextJobId()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1), st.booleans())
def test_prefix_scan_matches_sequential_quote_state(transitions, starts_in_quotes):
    _, *expected = accumulate(
        transitions,
        lambda in_quotes, transition: transition[in_quotes],
        initial=starts_in_quotes,
    )
    assert ends_inside(*np.array(transitions).T, starts_in_quotes).tolist() == expected


@pytest.mark.usefixtures("in_small_blocks")
def test_preserves_rows_and_order_across_block_boundaries(spark, tmp_path):
    multi_block_record = (-1, 'line\n"quoted", more\n\n' * 120, "x" * 1500)
    parts = [
        _generate_notes(1, 60),
        [],
        [*_generate_notes(2, 20), multi_block_record, *_generate_notes(3, 20)],
        _generate_notes(4, 3),
    ]
    dialects = [{}, {}, {"lineterminator": "\n"}, {"quoting": csv.QUOTE_ALL}]
    for file_index, (notes, dialect) in enumerate(zip(parts, dialects)):
        _write_csv(tmp_path / f"{file_index}.csv", notes, **dialect)
    expected = [
        (n, note or None, label, row_id)
        for row_id, (n, note, label) in enumerate(sum(parts, []), start=1)
    ]
    assert rows(read_table(spark, f"{tmp_path}/*.csv"), "row_id") == expected


def test_parallel_read_of_large_file_matches_single_task_read(
    spark, tmp_path, monkeypatch
):
    staged_dfs, original_stage = [], records.stage
    monkeypatch.setattr(
        records,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    path = _write_csv(
        tmp_path / "large.csv",
        [(n, f'seen,\n"{n}"' * (n % 3) + "." * 400, n / 4) for n in range(30_000)],
    )
    actual_df = read_table(spark, path, number_rows=False)
    single_task_df = spark.read.options(
        **CSV_OPTIONS, multiLine=True, inferSchema=True
    ).csv(path)
    assert single_task_df.rdd.getNumPartitions() == 1 < len(staged_dfs[0].inputFiles())
    assert actual_df.dtypes == [("n", "int"), ("note", "string"), ("label", "double")]
    assert rows(actual_df) == rows(single_task_df)


@pytest.mark.usefixtures("in_small_blocks", "as_if_large")
def test_parses_unescaped_quotes_blank_lines_and_long_header_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "BROADCAST_BLOCKS", 0)
    header = '"' + "long\n" * 200 + '",b,c\n'
    text = (
        "\n"
        + header
        + '5" tall,"two\nlines",x\n\n\r\nsaid "no,"""",6"\n' * 40
        + 'no,"line\nend",here'
    )
    (tmp_path / "odd.csv").write_text(text, encoding="utf-8-sig", newline="")
    column_names, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    actual_df = read_table(spark, f"{tmp_path}/odd.csv")
    assert actual_df.columns == [*column_names, "row_id"]
    assert rows(actual_df, "row_id") == [
        (*fields, row_id) for row_id, fields in enumerate(expected, start=1)
    ]


def test_file_with_unescaped_quote_uses_native_splittable_reader(spark, tmp_path):
    (tmp_path / "sizes.csv").write_text('size,note\n5" tall,"a, ""b"""\n')
    assert not has_multiline_records(spark, f"{tmp_path}/sizes.csv")
    df = read_table(spark, f"{tmp_path}/sizes.csv", ["size", "note"])
    assert "FileScan csv" in physical_plan(df) and rows(df) == [('5" tall', 'a, "b"')]


def test_rejects_truncated_files_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "2.csv").write_text('b,a\n1,"never\nclosed\n')
    with pytest.raises(ValueError, match="2.csv ends inside a quoted field"):
        read_table(spark, f"{tmp_path}/*.csv")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="header does not conform"):
        read_table(spark, f"{tmp_path}/*.csv")


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_schema_selects_orders_and_casts_columns_by_name(spark, tmp_path, note):
    path = tmp_path / "visits.csv.gz"
    path.write_bytes(
        gzip.compress(f"CODE,note,Day,n\n007,{note},2024-02-29,3\n".encode())
    )
    df = read_table(
        spark, str(path), schema="N double, day date, code string, row_id bigint"
    )
    assert df.dtypes == [
        ("n", "double"),
        ("day", "date"),
        ("code", "string"),
        ("row_id", "bigint"),
    ]
    assert rows(df) == [(3.0, date(2024, 2, 29), "007", 1)]
    with pytest.raises(ValueError, match="lacks: age"):
        read_table(spark, str(path), schema="age int")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_table(spark, str(path), schema="note int").collect()


def test_explicit_schema_skips_inference_job(spark, tmp_path):
    (tmp_path / "delivery").write_text("a,b\n1,2\n")

    def count_read_jobs(**options):
        jobs_before = _count_started_jobs(spark)
        read_table(spark, f"{tmp_path}/delivery", ["a"], file_format="csv", **options)
        return _count_started_jobs(spark) - jobs_before

    assert [
        count_read_jobs(),
        count_read_jobs(schema="a int"),
        count_read_jobs(schema="a int", multiline=False),
    ] == [3, 2, 1]


def test_schema_applies_to_parquet(spark, tmp_path):
    create_literal_df(spark, [(1, 2, 3)], "a int, b int, c int").write.parquet(
        f"{tmp_path}/table"
    )
    assert rows(
        read_table(spark, f"{tmp_path}/table", schema="c string, a double")
    ) == [("3", 1.0)]
