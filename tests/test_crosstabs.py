"""Tests for crosstabs against hand-computed values and pandas."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.crosstabs import crosstab_share
from riskloom.operators.frames import create_literal_df
from riskloom.plans.audits import cross_tabulate
from riskloom.sources.tables import table_path
from tests.helpers import read_pandas, rows


@pytest.fixture(scope="module")
def ratings(spark):
    data = [
        ("n", "Low", 1),
        ("n", "Low", 2),
        ("n", "High", 1),
        ("n", None, 4),
        ("s", "high", 5),
        (None, "Low", 1),
    ]
    return create_literal_df(
        spark, data, "`St. area` string, rating string, copies long"
    )


def test_row_shares_sum_to_one_and_empty_cells_are_zero(ratings):
    crosstab_df = crosstab_share(ratings, ["St. area"], "rating", weight="copies")
    assert crosstab_df.columns == [
        "St. area",
        "row_count",
        "rating_High",
        "rating_Low",
        "rating_high__2",
    ]
    assert rows(crosstab_df, "row_count") == [
        ("n", 4, 0.25, 0.75, 0),
        ("s", 5, 0, 0, 1),
    ]


def test_explicit_levels_define_columns_and_nulls_can_be_kept(ratings):
    crosstab_df = crosstab_share(
        ratings, ["St. area"], "rating", ["Low", "Unseen"], drop_null=False
    )
    assert crosstab_df.columns[2:] == ["rating_Low", "rating_Unseen"]
    assert rows(crosstab_df, "rating_Low") == [
        ("s", 1, 0, 0),
        ("n", 4, 0.5, 0),
        (None, 1, 1, 0),
    ]


def test_sorts_numeric_levels_and_supports_multiple_or_no_group_columns(spark):
    visits_df = create_literal_df(
        spark,
        [("a", 1, 10), ("a", 1, 9), ("a", 2, 9), ("b", 1, -1)],
        "x string, y int, n int",
    )
    crosstab_df = crosstab_share(visits_df, ["x", "y"], "n")
    assert crosstab_df.columns[3:] == ["n_-1", "n_9", "n_10"]
    assert rows(crosstab_df, "x", "y") == [
        ("a", 1, 2, 0, 0.5, 0.5),
        ("a", 2, 1, 0, 1, 0),
        ("b", 1, 1, 1, 0, 0),
    ]
    assert rows(crosstab_share(visits_df, [], "x")) == [(4, 0.75, 0.25)]


def test_empty_input_returns_no_rows_and_high_cardinality_raises(ratings):
    assert crosstab_share(ratings.limit(0), ["copies"], "rating").collect() == []
    with pytest.raises(ValueError, match="more than 2 levels"):
        crosstab_share(ratings, ["copies"], "rating", max_columns=2)


def test_crosstab_job_matches_pandas(spark, data_dir, tmp_path):
    snapshots_path = table_path(data_dir, "patient_snapshots")
    snapshots = read_pandas(data_dir, "patient_snapshots")
    actual = cross_tabulate(
        spark, snapshots_path, ["county_fips"], "gender", str(tmp_path)
    ).toPandas()
    expected = pd.crosstab(
        snapshots.county_fips, snapshots.gender, normalize="index"
    ).round(4)
    assert expected.shape[1] > 2
    np.testing.assert_array_equal(
        actual.set_index("county_fips").loc[expected.index].iloc[:, 1:], expected
    )
