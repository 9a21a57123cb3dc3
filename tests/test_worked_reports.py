"""Test reports against hand-computed results on small synthetic datasets with ties, nulls and boundary values."""

from datetime import UTC, date, datetime, timedelta
from math import inf, log, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.models.bundle import ModelBundle
from riskloom.models.store import load_model, save_models
from riskloom.models.trees import Forest, Node
from riskloom.queries import (
    audits,
    drift,
    monitoring,
    preparation,
    profiles,
    saved_models,
    score_quality,
)
from tests.helpers import rows

ENCOUNTER_COUNT_COLUMN = "past_encounter_count_12m"


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def approx_rows(*expected):
    return [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.fixture
def table(small_data_dir, tmp_path):
    """Provide a function that writes a standard table with only the given columns set and returns its directory."""

    def write_table(name, columns, *records):
        row_dicts = [
            {"row_id": row_id, **dict(zip(columns.split(), record))}
            for row_id, record in enumerate(records, 1)
        ]
        schema = pq.read_schema(f"{small_data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), tmp_path / f"{name}.parquet"
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def histories(table):
    return table(
        "scored_snapshots",
        "patient_id snapshot_date future_prob current_risk_prob county_fips census_tract_geoid",
        ("a", day(0), 0.1, 0.9, "2", "20"),
        ("a", day(0), 0.2, 1.0, "2", "20"),
        ("a", day(10), 0.8, 0.8, "2", "20"),
        ("a", day(12), -1.0, 0.85, "2", "20"),
        ("a", day(30), 0.5, 0.81, "1", "10"),
        ("b", day(0), 0.39, 1.5, None, None),
        ("b", day(4), 0.2, 0.6, None, None),
        ("b", None, 0.9, 0.9, "1", "10"),
        ("B", day(0), 0.5, 0.59, "1", "11"),
        (None, day(0), 0.9, 0.9, "1", "10"),
    )


@pytest.fixture
def scores(table):
    test = [
        (0.8, 1, "F"),
        (0.5, 1, "F"),
        (0.5, 0, "F"),
        (0.4, 0, None),
        (nan, 1, "F"),
        (0.9, None, "F"),
    ]
    validation = [(0.25, 1, "M"), (0.25, 0, "M"), (0.75, 1, "M"), (0.75, 0, "M")]
    records = [
        *((*row, "test") for row in test),
        *((*row, "validation") for row in validation),
        (0.1, 1, "F", "Test"),
    ]
    return table(
        "scored_snapshots", "future_prob future_target gender data_split", *records
    )


@pytest.fixture
def rated(table):
    ratings = [
        ("a", "High"),
        ("a", "high"),
        ("b", "Low"),
        ("b", "Low"),
        (None, "Very High"),
        ("gone", "Low"),
    ]
    table("risk_labels", "patient_id label", *ratings)
    snapshots = [("a", 1.0), ("a", 3.0), ("b", 10.0), ("c", inf), (None, 8.0)]
    return table(
        "patient_snapshots", "patient_id current_clinical_concept_density", *snapshots
    )


@pytest.fixture
def step_model(spark, small_data_dir, tmp_path):
    """Save a future-risk model that predicts 0.1 below seven encounters and 0.7 otherwise, with all medians at 5."""
    leaves = [
        Node(None, None, None, None, log(prob / (1 - prob)), 1.0) for prob in (0.1, 0.7)
    ]
    medians = dict.fromkeys(load_model(spark, small_data_dir, "future").features, 5.0)
    forest = Forest([[Node(ENCOUNTER_COUNT_COLUMN, 7.0, 1, 2, None, 2.0), *leaves]])
    save_models(
        spark,
        [ModelBundle.of("future", "future_target", medians, forest)],
        str(tmp_path),
    )


def test_risk_band_transitions_use_last_valid_row_per_date(spark, histories):
    assert rows(profiles.risk_band_transitions(spark, histories)) == [
        ("LOW", "LOW", 1, 0.5, 4),
        ("LOW", "VERY HIGH", 1, 0.5, 10),
        ("VERY HIGH", "MODERATE", 1, 1, 20),
    ]


def test_county_worklist_uses_latest_county_and_breaks_ties_by_id(
    spark, histories, monkeypatch
):
    top_ranked = [
        ("B", "1", 1, day(0), 0.5, "MODERATE"),
        ("b", None, 1, day(4), 0.2, "LOW"),
    ]
    runner_up = ("a", "1", 2, day(30), 0.5, "MODERATE")
    assert rows(profiles.county_worklist(spark, histories)) == sorted(
        [*top_ranked, runner_up]
    )
    monkeypatch.setattr(profiles, "WORKLIST_SIZE", 1)
    assert rows(profiles.county_worklist(spark, histories)) == top_ranked


def test_area_risk_rollup_counts_patients_at_or_above_threshold(spark, histories):
    assert rows(profiles.area_risk_rollup(spark, histories)) == approx_rows(
        ("all", "all", "all", 3, 2, 2, 1, 0.4),
        ("county", "1", "all", 2, 1, 2, 1, 0.5),
        ("county", "unknown", "all", 1, 1, 0, 0, 0.2),
        ("tract", "1", "10", 1, 1, 1, 1, 0.5),
        ("tract", "1", "11", 1, 0, 1, 0, 0.5),
        ("tract", "unknown", "unknown", 1, 1, 0, 0, 0.2),
    )


def test_critical_episode_ends_when_risk_equals_threshold(spark, histories):
    assert rows(monitoring.critical_episodes(spark, histories)) == [
        ("a", 1, day(0), day(0), 2, 1.0, False),
        ("a", 2, day(12), day(30), 2, 0.85, True),
    ]


def test_index_profiles_rank_ties_equally_and_treat_nulls_as_low_risk(spark, table):
    # Past percentile ranks 0.375, 0.375, 0.75 and 1 map to 22%, 22%, 92% and 99%. A later-period rank of 0.5 maps to exactly 50%.
    counts = [(0, 1), (0, 2), (5, 3), (9, None), (None, 4)]
    input_dir = table(
        "patient_snapshots",
        f"{ENCOUNTER_COUNT_COLUMN} current_encounter_count_12m",
        *counts,
    )
    assert rows(profiles.index_profile_counts(spark, input_dir)) == [
        ("LOW", "MODERATE", "CURRENT LOW RISK & HIGH FUTURE RISK", 1),
        ("LOW", "VERY LOW", "CURRENT LOW RISK & LOW FUTURE RISK", 1),
        ("VERY HIGH", "VERY HIGH", "CURRENT CRITICAL RISK & HIGH FUTURE RISK", 1),
        ("VERY HIGH", "VERY HIGH", "CURRENT CRITICAL RISK & LOW FUTURE RISK", 1),
        ("VERY HIGH", "VERY HIGH", "CURRENT LOW RISK & HIGH FUTURE RISK", 1),
    ]


def test_alert_yield_compares_each_combination_with_all_labelled_rows(spark, table):
    log_rows = [
        ("a", 0.1, 0),
        ("a", 0.9, 1),
        ("a", 0.9, None),
        (None, 0.1, 0),
        (None, 0.8, 1),
    ]
    input_dir = table(
        "scored_snapshots", "patient_id future_prob future_target", *log_rows
    )
    assert rows(monitoring.alert_outcome_yield(spark, input_dir)) == approx_rows(
        (False, False, False, 3, 3, 1 / 3, 2 / 3),
        (False, False, True, 1, 0, None, None),
        (False, True, True, 1, 1, 1, 2),
    )


def test_reliability_table_weights_calibration_error_by_row_count(spark, scores):
    calibration_error = (3 * (1.4 / 3 - 1 / 3) + 0.2) / 4
    assert rows(score_quality.reliability_table(spark, scores)) == approx_rows(
        ("future", "Test", "VERY LOW", 1, 0.1, 1, 0.9),
        ("future", "test", "MODERATE", 3, 1.4 / 3, 1 / 3, calibration_error),
        ("future", "test", "VERY HIGH", 1, 0.8, 1, calibration_error),
        ("future", "validation", "HIGH", 2, 0.75, 0.5, 0.25),
        ("future", "validation", "LOW", 2, 0.25, 0.5, 0.25),
    )


def test_threshold_curve_groups_tied_scores(spark, scores):
    assert rows(score_quality.threshold_curve(spark, scores)) == approx_rows(
        ("future", 0.4, 2, 2, 0.5, 1, 1, 2 / 3),
        ("future", 0.5, 2, 1, 2 / 3, 1, 0.5, 0.8),
        ("future", 0.8, 1, 0, 1, 0.5, 0, 2 / 3),
    )


def test_subgroup_performance_includes_null_groups_and_counts_auc_ties_as_half(
    spark, scores
):
    assert rows(score_quality.subgroup_performance(spark, scores)) == approx_rows(
        ("future", "county_fips", None, 4, 2, 1, 0.5, 0.7 / 4, 3.5 / 4),
        ("future", "gender", None, 1, 0, 0, 0, 0.16, None),
        ("future", "gender", "F", 3, 2, 1, 1, 0.54 / 3, 1.5 / 2),
    )


def test_uninformative_scores_are_calibrated_to_one_half(spark, scores):
    assert rows(score_quality.calibration_choice(spark, scores)) == approx_rows(
        ("current_risk", "isotonic", None, None, None, False),
        ("current_risk", "platt", None, None, None, False),
        ("current_risk", "raw", None, None, None, True),
        ("future", "isotonic", 0.25, 0.25, log(2), True),
        ("future", "platt", 0.25, 0.25, log(2), False),
        ("future", "raw", 0.3125, 0.7 / 4, -log(0.8 * 0.5 * 0.5 * 0.6) / 4, False),
    )


@pytest.mark.usefixtures("step_model")
def test_stress_impact_scales_imputed_counts_to_split_threshold(spark, table):
    # Five encounters scale to exactly seven (the split threshold), and four scale to six.
    cohort = [(4, "test"), (5, "test"), (None, "test"), (7, "test"), (5, "train")]
    assert rows(
        saved_models.stress_impact(
            spark,
            table("training_cohort", f"{ENCOUNTER_COUNT_COLUMN} data_split", *cohort),
        )
    ) == (
        approx_rows(
            ("future", "HIGH", "HIGH", 1, 0.7, 0.7),
            ("future", "VERY LOW", "HIGH", 2, 0.1, 0.7),
            ("future", "VERY LOW", "VERY LOW", 1, 0.1, 0.1),
        )
    )


@pytest.mark.usefixtures("step_model")
def test_model_decay_deduplicates_rows_and_requires_both_classes_for_auc(spark, table):
    table(
        "training_cohort",
        f"{ENCOUNTER_COUNT_COLUMN} future_target data_split",
        (0, 0, "test"),
        (9, 1, "test"),
        (9, 0, "train"),
    )
    january_rows = [
        (1, day(0), 9, 1),
        (1, day(0), 9, 1),
        (2, day(30), 9, 0),
        (3, day(30), 0, 0),
    ]
    other_rows = [(4, day(31), None, 1), (5, day(31), 9, None), (6, None, 9, 1)]
    input_dir = table(
        "monitor_feed",
        f"row_id snapshot_date {ENCOUNTER_COUNT_COLUMN} future_target",
        *january_rows,
        *other_rows,
    )
    assert rows(saved_models.monthly_model_decay(spark, input_dir)) == approx_rows(
        ("future", day(0), 3, 0.5, 1 / 3, 0.59 / 3, 0.75, 0.05, 1),
        ("future", day(31), 1, 0.1, 1, 0.81, None, 0.05, 1),
    )


def test_psi_bins_merge_duplicate_deciles_and_include_lower_edge(spark, table):
    baseline = [0] * 5 + [1] * 5 + [2]
    batch = [0, 1, 1, 9, None]
    records = [*((n, "train") for n in baseline), *((n, "drifted") for n in batch)]
    assert rows(
        drift.psi_bins(
            spark,
            table("scored_snapshots", f"{ENCOUNTER_COUNT_COLUMN} data_split", *records),
        )
    ) == approx_rows(
        (ENCOUNTER_COUNT_COLUMN, 1, None, 1, 5, 1, (1 / 4 - 5 / 11) * log(11 / 20)),
        (ENCOUNTER_COUNT_COLUMN, 2, 1, None, 6, 3, (3 / 4 - 6 / 11) * log(33 / 24)),
    )


def test_label_join_audit_reports_each_issue_type(spark, rated):
    assert rows(audits.label_join_audit(spark, rated)) == [
        ("a", "conflicting", 2, 2, 4),
        ("b", "repeated", 1, 2, 2),
        ("c", "no_label", 1, 0, 1),
        ("gone", "no_snapshot", 0, 1, 0),
    ]


def test_label_separation_counts_each_snapshot_once_per_rating(spark, rated):
    result_df = audits.label_separation(spark, rated)
    density_df = result_df.where("feature LIKE '%density'").drop("feature")
    assert rows(density_df) == [(0, 4, 6, 6.5, 1, 10), (1, 3, 4, 3, 1, 8)]
    assert {
        row[2:] for row in rows(result_df.where("feature NOT LIKE '%density'"))
    } == {(0, None, None, None, None)}


def test_clinical_means_group_by_raw_rating_and_skip_missing_values(spark, rated):
    means_df = audits.clinical_means_by_rating(spark, rated).select(
        "label", "current_clinical_concept_density"
    )
    assert rows(means_df) == [
        (None, None),
        ("High", 2),
        ("Low", 10),
        ("Very High", 8),
        ("high", 2),
    ]


def test_split_overlap_audit_lists_splits_in_canonical_order(spark, table):
    overlapping_rows = [
        ("a", "test"),
        ("a", "train"),
        ("a", "train"),
        ("b", "train"),
        ("b", "test"),
    ]
    input_dir = table(
        "training_cohort",
        "patient_id data_split",
        *overlapping_rows,
        ("a ", "validation"),
        (None, "test"),
    )
    assert rows(audits.split_overlap_audit(spark, input_dir)) == [
        ("train+test", 2, 3, 0, 2, 3),
        ("validation", 1, 0, 1, 0, 1),
    ]


def test_imputation_values_are_fitted_on_training_rows_only(spark, table):
    ratio_col = "past_medication_to_encounter_ratio"
    table(
        "training_cohort",
        f"{ratio_col} data_split",
        (1.0, "train"),
        (2.0, "train"),
        (inf, "train"),
        (99.0, "test"),
    )
    feed = [(1, nan, 3), (1, nan, 3), (2, -inf, 3), (3, None, None), (4, 7.0, 3)]
    imputed_df = preparation.impute_from_train(
        spark,
        table("monitor_feed", f"row_id {ratio_col} {ENCOUNTER_COUNT_COLUMN}", *feed),
    )
    assert rows(
        imputed_df.where(imputed_df.feature.isin(ratio_col, ENCOUNTER_COUNT_COLUMN))
    ) == [
        (1, ratio_col, "nan", 1.5),
        (2, ratio_col, "infinite", 1.5),
        (3, ENCOUNTER_COUNT_COLUMN, "null", 0),
        (3, ratio_col, "null", 1.5),
    ]


def test_incremental_baseline_accumulates_by_utc_month(spark, table):
    end_of_january = datetime(2024, 1, 31, 23, 59, tzinfo=UTC)
    march = datetime(2024, 3, 1, tzinfo=UTC)
    records = [
        (end_of_january, 1, "train"),
        (march, 3, "train"),
        (march, None, "train"),
        (march, 99, "test"),
    ]
    input_dir = table(
        "scored_snapshots", f"received_at {ENCOUNTER_COUNT_COLUMN} data_split", *records
    )
    result_df = monitoring.incremental_baseline(spark, input_dir)
    assert rows(
        result_df.where(result_df.feature == ENCOUNTER_COUNT_COLUMN)
    ) == approx_rows(
        (day(0), ENCOUNTER_COUNT_COLUMN, 1, 1, None),
        (day(60), ENCOUNTER_COUNT_COLUMN, 2, 2, sqrt(2)),
    )
    assert {
        row[2:]
        for row in rows(result_df.where(result_df.feature != ENCOUNTER_COUNT_COLUMN))
    } == {(0, None, None)}
