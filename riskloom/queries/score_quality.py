"""Queries that evaluate the performance and calibration of scores logged by an external service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import OUTCOME_LABELS
from riskloom.models.calibration import fit_platt
from riskloom.models.training import SUMMARY_METRICS
from riskloom.operators import intervals, metrics
from riskloom.operators.cleaning import filter_split
from riskloom.operators.frames import create_literal_df, stack
from riskloom.plans.calibration import calibrate_score_log, compare_calibrations
from riskloom.queries.inputs import load
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path

SUBGROUP_DIMENSIONS = ("gender", "county_fips")


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    return metrics.labelled_scores(
        load(spark, data_dir, "scored_snapshots"), ["data_split", *passthrough_cols]
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibrator on each outcome's validation scores and apply it to the full score log."""
    return calibrate_score_log(
        spark,
        table_path(data_dir, "scored_snapshots"),
        new_temp_path(spark, "isotonic"),
    )


def platt_calibration_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate Platt calibrator per outcome and county on the validation scores."""
    validation_df = filter_split(
        _load_labelled_scores(spark, data_dir, "county_fips"), "validation"
    )
    return fit_platt(validation_df, ["outcome", "county_fips"])


def calibration_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between raw and isotonic scores, and compare both with Platt scaling on the test split."""
    return compare_calibrations(spark, table_path(data_dir, "scored_snapshots"))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification and probability metrics per outcome and split."""
    group_cols = ["outcome", "data_split"]
    metrics_df = metrics.classification_metrics(
        _load_labelled_scores(spark, data_dir), group_cols
    )
    return metrics_df.select(*group_cols, "row_count", *SUMMARY_METRICS, "log_loss")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves on the test split for threshold selection."""
    return metrics.threshold_curve(
        filter_split(_load_labelled_scores(spark, data_dir), "test"), ["outcome"]
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk by outcome, split and risk level."""
    return metrics.reliability(
        _load_labelled_scores(spark, data_dir), ["outcome", "data_split"]
    )


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics separately for each gender and each county."""
    test_df = filter_split(
        _load_labelled_scores(spark, data_dir, *SUBGROUP_DIMENSIONS), "test"
    )
    cases = {dimension: {"subgroup": dimension} for dimension in SUBGROUP_DIMENSIONS}
    group_cols = ["outcome", "dimension", "subgroup"]
    metrics_df = metrics.classification_metrics(
        stack(test_df, ["outcome", "prob", "label"], "dimension", cases), group_cols
    )
    return metrics_df.select(
        *group_cols,
        "row_count",
        "positives",
        "recall",
        "false_positive_rate",
        "brier",
        "roc_auc",
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each outcome's test ROC AUC."""
    ci_df = intervals.bootstrap_auc_interval(
        filter_split(_load_labelled_scores(spark, data_dir), "test"), ["outcome"]
    )
    outcomes_df = create_literal_df(spark, zip(OUTCOME_LABELS), "outcome string")
    return outcomes_df.join(ci_df, "outcome", "left").fillna({"row_count": 0})
