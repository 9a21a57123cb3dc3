"""Queries that apply, calibrate, evaluate and explain the models saved in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import PROBABILITY, risk_band
from riskloom.functions.syntax import sql_literal
from riskloom.models.bundle import ModelBundle
from riskloom.models.explain import strongest_pushes, tree_shap
from riskloom.models.scoring import score, score_by_outcome
from riskloom.models.stopping import stopping_report
from riskloom.models.store import load_model, load_models, format_versioned_path
from riskloom.models.training import model_summary
from riskloom.operators.alerts import AlertRules
from riskloom.operators.cleaning import deduplicate_feed, filter_split
from riskloom.operators.frames import aggregate, project, union_all, with_columns
from riskloom.operators.imputation import MedianImputerModel
from riskloom.operators.stress import scale_counts
from riskloom.plans import releases, scoring
from riskloom.plans.calibration import calibrate_model
from riskloom.queries.inputs import load, table_paths
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path

FEATURES_PER_ALERT = 3


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' margin, raw and final probability, and prediction for each feed row."""
    feed_path = table_path(data_dir, "monitor_feed")
    return scoring.score_feed(
        spark, feed_path, [data_dir], new_temp_path(spark, "scoring")
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the saved models, recalibrate them on the cohort as a second version, and score the feed with both."""
    cohort_path, feed_path = table_paths(data_dir, "training_cohort", "monitor_feed")
    release_dir = new_temp_path(spark, "releases")
    releases.release_models(spark, [data_dir], release_dir)
    releases.recalibrate_models(spark, cohort_path, release_dir, release_dir)
    return releases.compare_models(
        spark,
        feed_path,
        format_versioned_path(release_dir, 1),
        format_versioned_path(release_dir, 2),
        release_dir,
    )


def evaluate_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved current-risk model on the test split."""
    cohort_path = table_path(data_dir, "training_cohort")
    output_dir = new_temp_path(spark, "evaluation")
    return scoring.evaluate_model(
        spark, cohort_path, data_dir, "current_risk", output_dir
    )


def saved_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved model's test metrics, calibration setting and number of boosting rounds."""
    bundles = load_models(spark, data_dir)
    test_df = filter_split(load(spark, data_dir, "training_cohort"), "test")
    return model_summary(score_by_outcome(test_df, bundles, []), bundles)


def calibrate_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Platt scaling to the saved current-risk model and return its calibrated test predictions."""
    cohort_path = table_path(data_dir, "training_cohort")
    output_dir = new_temp_path(spark, "calibration")
    return calibrate_model(
        spark, cohort_path, data_dir, "current_risk", output_dir
    ).predictions


def calibrate_future_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Platt scaling to the saved future-risk model and report test metrics before and after."""
    cohort_path = table_path(data_dir, "training_cohort")
    output_dir = new_temp_path(spark, "calibration")
    return calibrate_model(spark, cohort_path, data_dir, "future", output_dir).summary


def best_boosting_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's validation ROC AUC per boosting round and flag the early stopping point."""
    validation_df = filter_split(load(spark, data_dir, "training_cohort"), "validation")
    return stopping_report(validation_df, load_models(spark, data_dir))


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each test prediction of the future-risk model."""
    test_df = filter_split(load(spark, data_dir, "training_cohort"), "test")
    return tree_shap(test_df, load_model(spark, data_dir, "future"), ["row_id"])


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both models by their mean absolute SHAP value on the test split."""
    cohort_path = table_path(data_dir, "training_cohort")
    return scoring.explain_models(
        spark, cohort_path, [data_dir], new_temp_path(spark, "importance")
    )


def critical_alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing features for each critical future-risk score in the feed."""
    bundle = load_model(spark, data_dir, "future")
    critical_df = score(load(spark, data_dir, "monitor_feed"), [bundle]).where(
        AlertRules(["future"]).is_critical
    )
    passthrough_cols = ["row_id", "patient_id", "future_prob"]
    drivers_df = strongest_pushes(
        deduplicate_feed(critical_df, bundle.features),
        bundle,
        passthrough_cols,
        FEATURES_PER_ALERT,
        "driver_rank",
    )
    return drivers_df.select(
        "row_id",
        "driver_rank",
        *passthrough_cols[1:],
        "feature",
        "feature_value",
        "attribution",
    )


def _score_before_and_after_stress(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    prob_col = f"{bundle.outcome}_prob"
    baseline_df = project(score(df, [bundle]), bundle.features, prob_before=prob_col)
    stressed_df = score(
        scale_counts(MedianImputerModel.of(bundle.medians).transform(baseline_df)),
        [bundle],
    )
    return project(
        stressed_df,
        ["prob_before"],
        prob_after=prob_col,
        outcome=sql_literal(bundle.outcome),
    )


def stress_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows per model by risk level before and after scaling counts to simulate deterioration."""
    test_df = filter_split(load(spark, data_dir, "training_cohort"), "test")
    scores_df = union_all(
        _score_before_and_after_stress(test_df, bundle)
        for bundle in load_models(spark, data_dir)
    )
    level_exprs = {
        f"level_{stage}": risk_band(f"prob_{stage}", PROBABILITY)
        for stage in ("before", "after")
    }
    return aggregate(
        with_columns(scores_df, **level_exprs),
        ["outcome", *level_exprs],
        row_count="count(*)",
        mean_prob_before="avg(prob_before)",
        mean_prob_after="avg(prob_after)",
    )


def monthly_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models' monthly metrics on the labelled feed with their test metrics at release."""
    return scoring.track_model_decay(
        spark, *table_paths(data_dir, "training_cohort", "monitor_feed"), [data_dir]
    )
