"""Training data preparation queries: end-to-end builds and individual steps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    COHORT_ROLES,
    COUNT_METRICS,
    OUTCOME_LABELS,
    PAST_COLUMNS,
    TREND_METRICS,
    past_column_name,
)
from riskloom.functions.draws import KeyedRandom
from riskloom.functions.numeric import is_finite
from riskloom.functions.syntax import array_of, quote_identifier
from riskloom.operators import features, labels, sampling
from riskloom.operators.cleaning import filter_split
from riskloom.operators.distributions import percentile_rank
from riskloom.operators.frames import project, stack
from riskloom.operators.imputation import fill_median
from riskloom.operators.preparation import DELIVERY_KEYS
from riskloom.operators.stress import STRESS_FACTORS
from riskloom.plans import dataset
from riskloom.plans.ingestion import ingest_extracts
from riskloom.queries.inputs import load, table_paths, load_score_log
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path

ROW_ID_DRAWS = KeyedRandom(["row_id"])
BOOTSTRAP_ROWS = 1500
MISSING_PAST_VALUES = " + ".join(
    f"if({is_finite(name)}, 0, 1)" for name in PAST_COLUMNS
)


def build_development_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich snapshots with ratings, half-year counts, three future outcomes and a stratified split."""
    input_paths = table_paths(data_dir, "patient_snapshots", "risk_labels")
    return dataset.build_development(
        spark, *input_paths, new_temp_path(spark, "development")
    ).select(
        "row_id",
        "patient_id",
        "snapshot_date",
        "label",
        "current_risk",
        *(outcome.index for outcome in features.FUTURE_OUTCOMES),
        "past_encounter_count_12m",
        "past_a_encounter_count",
        "past_b_encounter_count",
        *(outcome.label for outcome in features.FUTURE_OUTCOMES),
        "future_target",
        "data_split",
    )


def build_model_ready_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded and imputed training table and return summary columns for each row."""
    input_paths = table_paths(data_dir, "patient_snapshots", "risk_labels")
    cohort, encoder = dataset.build_dataset(
        spark, *input_paths, new_temp_path(spark, "dataset")
    )
    dummies_expr = array_of(["0", *map(quote_identifier, encoder.columns)])
    return cohort.selectExpr(
        "row_id",
        "patient_id",
        "snapshot_date",
        "county_fips",
        "history_window_months",
        "past_encounter_count_12m",
        "past_observation_count_12m",
        "past_medication_to_encounter_ratio",
        "past_condition_to_encounter_ratio",
        f"{len(COHORT_ROLES.features(cohort))} AS feature_count",
        f"aggregate({dummies_expr}, 0, (total, dummy) -> total + dummy) AS dummies_set",
        "current_risk",
        "future_target",
        "data_split",
    )


def prepare_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess ingested snapshots with a dataset build's saved artifacts and return summary columns for each row."""
    work_dir = new_temp_path(spark, "new-snapshots")
    _, encoder = dataset.build_dataset(
        spark, *table_paths(data_dir, "patient_snapshots", "risk_labels"), work_dir
    )
    ingest_extracts(spark, table_path(data_dir, "extract_lines"), work_dir)
    prepared = dataset.prepare_snapshots(
        spark, table_path(work_dir, "snapshots"), work_dir, work_dir
    )
    missing_counts = project(
        load(spark, work_dir, "snapshots"),
        DELIVERY_KEYS,
        missing_count=MISSING_PAST_VALUES,
    )
    return prepared.join(missing_counts, list(DELIVERY_KEYS)).selectExpr(
        *DELIVERY_KEYS,
        "patient_id",
        "snapshot_date",
        "past_encounter_count_12m",
        "past_observation_count_12m",
        "past_medication_to_encounter_ratio",
        *(
            f"{prefix}_observation_count"
            for prefix in ("past_a", "past_b", "change", "growth")
        ),
        "missing_count",
        f"{len(COHORT_ROLES.features(prepared.drop(*DELIVERY_KEYS)))} AS feature_count",
        *(
            f"{encoder.index_of(source)} AS {source}_index"
            for source in encoder.sources
        ),
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patient ratings onto the snapshots, replacing stale labels, and derive the binary target."""
    labelled = labels.attach_labels(
        load(spark, data_dir, "patient_snapshots"), load(spark, data_dir, "risk_labels")
    )
    return labelled.selectExpr(
        "row_id",
        "patient_id",
        "snapshot_date",
        "label",
        "rating_no > 0 AS is_matched",
        "current_risk",
    )


def fill_with_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing past-year feature values with global medians and count the missing values per row."""
    snapshots = load(spark, data_dir, "patient_snapshots")
    return fill_median(
        project(
            snapshots, ["row_id", *PAST_COLUMNS], missing_count=MISSING_PAST_VALUES
        ),
        PAST_COLUMNS,
    )


def impute_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feed values with training split medians and return one row per imputed value."""
    input_paths = table_paths(data_dir, "training_cohort", "monitor_feed")
    return dataset.impute_feed(spark, *input_paths, new_temp_path(spark, "impute"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode gender, state and county, and list the active dummy columns for each snapshot."""
    snapshots_path = table_path(data_dir, "patient_snapshots")
    encoded, encoder = dataset.encode_categories(
        spark, snapshots_path, new_temp_path(spark, "encode")
    )
    return encoder.set_dummies(encoded, ["row_id"])


def _half_year_cases(
    measures: Iterable[str], total_alias: str
) -> dict[str, dict[str, str]]:
    return {
        measure: {
            total_alias: past_column_name(measure),
            "half_a": f"past_a_{measure}",
            "half_b": f"past_b_{measure}",
            "change": f"change_{measure}" if measure in TREND_METRICS else "NULL",
            "growth": f"growth_{measure}" if measure in TREND_METRICS else "NULL",
        }
        for measure in measures
    }


def half_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each yearly count into two half-year counts and derive the change and growth features."""
    trends = features.trajectory(
        features.split_halves(load(spark, data_dir, "patient_snapshots"), ROW_ID_DRAWS)
    )
    return stack(
        trends, ["row_id"], "measure", _half_year_cases(COUNT_METRICS, "total")
    )


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile ranks of each row's two scores over the full score log."""
    rank_columns = {
        f"{outcome}_prob": f"{outcome}_percentile" for outcome in OUTCOME_LABELS
    }
    return percentile_rank(
        load_score_log(spark, data_dir).select("row_id", *rank_columns), rank_columns
    ).drop(*rank_columns)


def composite_risk_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the current-year counts into utilization, deterioration and escalation indexes."""
    risk_indexes = features.outcome_indexes(load(spark, data_dir, "patient_snapshots"))
    return risk_indexes.select(
        "row_id", *(outcome.index for outcome in features.FUTURE_OUTCOMES)
    )


def draw_future_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each risk index to a noisy probability and use it to sample the outcome label."""
    labelled = features.draw_labels(
        features.outcome_indexes(load(spark, data_dir, "patient_snapshots")),
        ROW_ID_DRAWS,
    )
    columns_by_outcome = {
        outcome.name: {
            "risk_index": outcome.index,
            "probability": outcome.probability,
            "label": outcome.label,
        }
        for outcome in features.FUTURE_OUTCOMES
    }
    return stack(labelled, ["row_id"], "outcome", columns_by_outcome)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the score log exactly 70/15/15, stratified by ``future_target``."""
    targets = load(spark, data_dir, "scored_snapshots").select(
        "row_id", "future_target"
    )
    return sampling.stratified_split(
        targets, "future_target", ROW_ID_DRAWS, "new_split"
    )


def patient_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cohort 70/15/15 by patient to prevent patient leakage between splits."""
    cohort = load(spark, data_dir, "training_cohort")
    split_df = sampling.grouped_split(
        cohort, "future_target", KeyedRandom(["patient_id"]), "new_split"
    )
    return split_df.select("row_id", "patient_id", "stratum", "new_split")


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of exactly 1,500 test rows, with replacement."""
    test_df = filter_split(load(spark, data_dir, "training_cohort"), "test")
    sample_df = sampling.bootstrap(test_df, BOOTSTRAP_ROWS, ["row_id"])
    return sample_df.select("draw_no", "row_id", "patient_id", "future_target")


def stress_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale up the test split's counts to simulate a higher-risk cohort and return the original and stressed values."""
    cohort_path = table_path(data_dir, "training_cohort")
    stressed = dataset.build_stressed_cohort(
        spark, cohort_path, new_temp_path(spark, "stress")
    )
    original_counts = project(
        filter_split(load(spark, data_dir, "training_cohort"), "test"),
        ["row_id"],
        **{
            f"original_{measure}": past_column_name(measure)
            for measure in STRESS_FACTORS
        },
    )
    columns_by_measure = {
        measure: {"original": f"original_{measure}", **fields}
        for measure, fields in _half_year_cases(STRESS_FACTORS, "stressed").items()
    }
    return stack(
        stressed.join(original_counts, "row_id"),
        ["row_id"],
        "measure",
        columns_by_measure,
    )
