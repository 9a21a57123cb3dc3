"""Tests that segmented operators match standard window functions while splitting large groups across segments."""

import bisect

import pytest

from riskloom.operators import ordered
from riskloom.operators.frames import create_literal_df
from tests.helpers import assert_same_rows, physical_plan, rows

ORDER = ["day", "id"]
WINDOW = "OVER (PARTITION BY who ORDER BY day, id)"


@pytest.fixture
def visits(spark):
    """Return skewed visits: a third share one patient and day, and some patient IDs are null or need escaping."""
    return spark.range(3000).selectExpr(
        "id",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL WHEN id % 5 = 0 THEN 'o\\'ñ "x"'
                ELSE string(id % 400) END AS who""",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN pmod(hash(id), 9) END AS day",
        "pmod(hash(id, 1), 4) AS weight",
    )


@pytest.mark.parametrize("size", [0, 1, 6, 8])
def test_search_sorted_matches_bisect(spark, size):
    sorted_values = [float(i // 2) for i in range(size)]
    df = create_literal_df(spark, [(i / 2,) for i in range(-1, 10)], "x double")
    left_index_df = ordered.search_sorted(df, "x", sorted_values, "left")
    for x, left_index, right_index in ordered.search_sorted(
        left_index_df, "x", sorted_values, "right", side="right"
    ).collect():
        assert (left_index, right_index) == (
            bisect.bisect_left(sorted_values, x),
            bisect.bisect_right(sorted_values, x),
        )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_match_window_sum(visits):
    expected_df = visits.selectExpr(
        "*",
        f"sum(weight) {WINDOW} AS w_running",
        "sum(weight) OVER (PARTITION BY who) AS w_total",
    )
    assert_same_rows(
        ordered.running_totals(visits, ["who"], ORDER, {"w": "weight"}), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_global_row_numbers_match_window_row_number(visits):
    expected_df = visits.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY who, -id)) AS n"
    )
    assert_same_rows(ordered.row_numbers(visits, [], ["who", "-id"], "n"), expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_with_previous_matches_window_lag_in_one_shuffle(visits):
    lagged_df = ordered.with_previous(visits, ["who"], ORDER, ["id"])
    assert physical_plan(lagged_df).count("Exchange") == 1
    assert_same_rows(
        lagged_df, visits.selectExpr("*", f"lag(id) {WINDOW} AS previous_id")
    )


def test_skewed_key_is_split_across_segments(spark):
    num_rows = 900_000
    visits_df = spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS who", "1 AS day"
    )
    segment_counts_df = (
        ordered.with_segments(visits_df, ["who"], ORDER)
        .where("who = 0")
        .groupBy("segment")
        .count()
    )
    assert max(size for _, size in segment_counts_df.collect()) < num_rows / 15


def test_latest_rows_returns_entire_latest_record(spark):
    df = create_literal_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), (None, 1, "only")],
        "who string, day int, note string",
    )
    latest_df = ordered.latest_rows(df, ["who"], ["day"], seen="count(*)")
    assert rows(latest_df) == [(None, 1, "only", 1), ("a", 2, None, 2)]


def test_top_k_is_applied_before_shuffle(visits):
    top_df = ordered.top_k(visits, ["id DESC"], 2, "place", by=["who"])
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    assert rows(top_df.where("who = 'hot'").select("place", "id")) == [
        (1, 2997),
        (2, 2994),
    ]
