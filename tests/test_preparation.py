"""Tests for cleaning, encoding, label joins, randomized features and dataset splits."""

from math import floor, inf, nan, sqrt

import numpy as np
import pytest

from riskloom.columns import COHORT_ROLES, COUNT_METRICS, TREND_METRICS
from riskloom.operators import labels
from riskloom.operators.cleaning import filter_split
from riskloom.operators.frames import create_literal_df
from riskloom.operators.imputation import MedianImputer, fill_median
from riskloom.operators.stress import STRESS_FACTORS
from riskloom.queries import preparation
from riskloom.queries.inputs import load
from tests.helpers import read_pandas, rows


def assert_exact_split(splits):
    n, counts = len(splits), splits.value_counts()
    assert counts["train"] == floor(n * 0.70)
    assert counts["train"] + counts["validation"] == floor(n * 0.85)


def assert_first_half_is_representative(splits):
    assert (splits[: len(splits) // 2] == "train").mean() == pytest.approx(
        0.70, abs=3 / sqrt(len(splits))
    )


def test_filter_split_matches_exactly_unless_ignore_case_is_set(spark):
    df = create_literal_df(
        spark, zip(["test", "TEST", "test ", None]), "data_split string"
    )
    assert rows(filter_split(df, "test")) == [("test",)]
    assert rows(filter_split(df, "test", ignore_case=True)) == [("TEST",), ("test",)]


def test_cohort_feature_columns_match_model_features(spark, small_data_dir):
    cohort_df = load(spark, small_data_dir, "training_cohort")
    assert (
        COHORT_ROLES.features(cohort_df)
        == read_pandas(small_data_dir, "model_bundles").features[0].tolist()
    )


def test_all_missing_column_stays_null_or_uses_fallback_median(spark):
    df = create_literal_df(
        spark, [(1.0, nan), (inf, None), (4.0, -inf)], "x double, empty double"
    )
    assert rows(fill_median(df, df.columns)) == [(1, None), (2.5, None), (4, None)]
    assert MedianImputer(inputCols=df.columns).fit(df).medians == {"x": 2.5, "empty": 0}


@pytest.mark.usefixtures("as_if_large")
def test_attach_labels_assigns_unique_rating_numbers_per_snapshot(spark, monkeypatch):
    monkeypatch.setattr(labels, "COPIES_PER_BLOCK", 4)
    snapshots_df = create_literal_df(
        spark, [(1, "a"), (2, None), (3, "A")], "row_id long, patient_id string"
    )
    ratings = [("a", "High")] * 30 + [
        ("a", "high"),
        (None, "Very High"),
        ("unknown", "High"),
    ]
    joined_df = labels.attach_labels(
        snapshots_df,
        create_literal_df(spark, ratings, "patient_id string, label string"),
    )
    expected = [
        *((1, rating_no, 1) for rating_no in range(1, 31)),
        (1, 31, 0),
        (2, 1, 1),
        (3, 0, 0),
    ]
    assert rows(joined_df.select("row_id", "rating_no", "current_risk")) == expected


def test_half_year_counts_sum_to_total_and_match_expected_distribution(spark, data_dir):
    trends = preparation.half_year_trends(spark, data_dir).toPandas()
    assert len(trends) == len(COUNT_METRICS) * len(
        read_pandas(data_dir, "patient_snapshots")
    )
    np.testing.assert_array_equal(trends.half_a + trends.half_b, trends.total)
    change = (trends.half_b - trends.half_a).where(trends.measure.isin(TREND_METRICS))
    np.testing.assert_array_equal(trends.change, change)
    np.testing.assert_allclose(trends.growth, change / (trends.half_a + 1))
    share = (trends.half_b / trends.total)[trends.total >= 50]
    assert share.mean() == pytest.approx(0.5, abs=0.7 / sqrt(len(share)))
    assert share.std() == pytest.approx(0.1387, abs=0.001 + 0.5 / sqrt(len(share)))


def test_stratified_split_is_exact_and_independent_of_row_order(spark, data_dir):
    assignments = (
        preparation.stratified_split(spark, data_dir).toPandas().sort_values("row_id")
    )
    for _, splits in assignments.groupby("future_target").new_split:
        assert_exact_split(splits)
        assert_first_half_is_representative(splits)


def test_patient_level_split_assigns_each_patient_to_one_split(spark, data_dir):
    assignments = preparation.patient_level_split(spark, data_dir).toPandas()
    patients = (
        assignments.drop(columns="row_id").drop_duplicates().sort_values("patient_id")
    )
    cohort = read_pandas(data_dir, "training_cohort")
    assert sorted(assignments.row_id) == sorted(cohort.row_id)
    assert (
        patients.stratum.tolist()
        == cohort.groupby("patient_id", dropna=False).future_target.max().tolist()
    )
    for _, splits in patients.groupby("stratum").new_split:
        assert_exact_split(splits)
        assert_first_half_is_representative(splits)


def test_stress_cohort_scales_counts_by_stress_factors(spark, data_dir):
    stressed = preparation.stress_cohort(spark, data_dir).toPandas()
    np.testing.assert_array_equal(stressed.half_a + stressed.half_b, stressed.stressed)
    np.testing.assert_array_equal(stressed.stressed.isna(), stressed.original.isna())
    large_counts = stressed[stressed.original >= 20]
    noise = (
        large_counts.stressed
        / large_counts.original
        / large_counts.measure.map(STRESS_FACTORS)
    )
    assert [noise.mean(), noise.std()] == pytest.approx(
        [1, 0.05], abs=0.003 + 0.25 / sqrt(len(large_counts))
    )
    assert (large_counts.half_b / large_counts.stressed).mean() == pytest.approx(
        0.5, abs=0.7 / sqrt(len(large_counts))
    )
