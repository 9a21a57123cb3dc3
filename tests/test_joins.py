"""Tests for join operators. Salting must change only the partitioning, never the join result."""

import pytest

from riskloom.operators.frames import create_literal_df
from riskloom.operators.joins import lookup_join, null_safe_join, salted_left_join
from tests.helpers import assert_same_rows, physical_plan, rows


def _make_keyed_table(spark, key_counts, value_col):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return create_literal_df(
        spark,
        [(key, i % 25) for i, key in enumerate(keys)],
        f"key string, {value_col} int",
    )


@pytest.fixture
def without_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_null_keys_match(spark):
    joined_df = null_safe_join(
        _make_keyed_table(spark, {None: 1, "a": 1}, "x"),
        _make_keyed_table(spark, {None: 2}, "y"),
        ["key"],
        "left",
    )
    assert rows(joined_df) == [(None, 0, 0), (None, 0, 1), ("a", 1, None)]


@pytest.mark.usefixtures("as_if_large", "without_automatic_broadcasts")
def test_salted_join_matches_unsalted_join_with_skew_on_either_side(spark):
    left_df = _make_keyed_table(
        spark,
        {
            "hot left": 90,
            "hot right": 2,
            "both": 30,
            "unmatched": 40,
            None: 35,
            "rare": 1,
        },
        "x",
    )
    right_df = _make_keyed_table(
        spark,
        {"hot left": 2, "hot right": 300, "both": 30, None: 3, "unwanted": 50},
        "y",
    )
    salted_df = salted_left_join(left_df, right_df, ["key"], spread=["x", "y"])
    assert "_salt_left" in physical_plan(salted_df)
    assert_same_rows(salted_df, null_safe_join(left_df, right_df, ["key"], "left"))


@pytest.mark.usefixtures("without_automatic_broadcasts")
def test_lookup_join_broadcasts_only_within_row_limit(spark):
    left_df = spark.range(100)
    right_df = spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(left_df, right_df, ["id"], max_rows=10)
    )
    assert "BroadcastHashJoin" not in physical_plan(
        lookup_join(left_df, right_df, ["id"], max_rows=9)
    )
