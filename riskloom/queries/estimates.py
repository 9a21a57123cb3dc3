"""Approximate queries with known error, for tables too large to rank exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import COHORT_ROLES
from riskloom.operators import sketches
from riskloom.operators.cleaning import filter_split
from riskloom.operators.frames import with_columns
from riskloom.operators.metrics import labelled_scores
from riskloom.queries.inputs import load_feed_with_month, load, load_score_log

PERCENTILES = (1, *range(10, 100, 10), 99)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles and the 1st and 99th percentiles of every raw feature in one pass."""
    snapshots = load(spark, data_dir, "patient_snapshots")
    features = [
        name for name in snapshots.columns if name.startswith(("past_", "current_"))
    ]
    return sketches.approx_percentiles(snapshots, features, PERCENTILES)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts over a county-by-year cube, without double counting in the totals."""
    snapshots = with_columns(
        load(spark, data_dir, "patient_snapshots"),
        snapshot_year="string(year(snapshot_date))",
    )
    return sketches.approx_distinct_cube(
        snapshots, "patient_id", ["county_fips", "snapshot_year"], "patients"
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each future-risk score in the drifted split against the training scores."""
    scores = load_score_log(spark, data_dir).where("isnotnull(future_prob)")
    batch_df = filter_split(scores, "drifted").select("row_id", "future_prob")
    return sketches.approx_percentile_rank(
        batch_df, filter_split(scores, "train"), "future_prob", "future_percentile"
    )


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate KS statistic against the training split for each model feature and feed month."""
    train_df = filter_split(load(spark, data_dir, "training_cohort"), "train")
    features = COHORT_ROLES.features(train_df)
    return sketches.approx_ks(
        train_df,
        load_feed_with_month(spark, data_dir, features),
        features,
        ["month_start"],
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score log's yearly ROC AUC with a guaranteed error bound, without ranking every score."""
    score_log = load(spark, data_dir, "scored_snapshots").where(
        "isnotnull(snapshot_date)"
    )
    scores = labelled_scores(
        with_columns(score_log, snapshot_year="year(snapshot_date)"), ["snapshot_year"]
    )
    return sketches.approx_roc_auc(scores, ["outcome", "snapshot_year"])
