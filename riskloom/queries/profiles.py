"""Queries for risk levels and profiles by patient and geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import aggregate
from riskloom.operators.histories import band_transitions, latest_scores, worklist
from riskloom.operators.profiles import area_rollup, assign_profiles, stand_in_risks
from riskloom.plans.risk_engine import profile_risks
from riskloom.queries.inputs import load, table_paths, load_score_log
from riskloom.session import new_temp_path
from riskloom.sources.tables import table_path

LEVELS_AND_PROFILE = ("current_risk_level", "future_risk_level", "risk_profile")
WORKLIST_SIZE = 100


def risk_engine_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine current and future predictions into risk levels and an overall profile per patient."""
    future_path, current_path = table_paths(
        data_dir, "future_predictions", "current_predictions"
    )
    return profile_risks(
        spark, future_path, new_temp_path(spark, "risk-engine"), current_path
    )


def risk_engine_future_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk engine without current predictions, and count rows and patients per profile."""
    future_path = table_path(data_dir, "future_predictions")
    profiles_df = profile_risks(spark, future_path, new_temp_path(spark, "risk-engine"))
    return aggregate(
        profiles_df,
        LEVELS_AND_PROFILE,
        row_count="count(*)",
        patients="count(DISTINCT patient_id)",
    )


def index_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw snapshots per risk level and profile, using utilization as a proxy for model scores."""
    profiles_df = assign_profiles(
        stand_in_risks(load(spark, data_dir, "patient_snapshots"))
    )
    return aggregate(profiles_df, LEVELS_AND_PROFILE, row_count="count(*)")


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count future-risk level transitions between consecutive snapshots of the same patient."""
    return band_transitions(load_score_log(spark, data_dir))


def county_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outreach list of the top 100 patients per county by latest future-risk score."""
    return worklist(load_score_log(spark, data_dir), "county_fips", WORKLIST_SIZE)


def area_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up patients' latest risk scores by census tract, by county and overall."""
    prob_cols = ["current_risk_prob", "future_prob"]
    scores_df = load_score_log(spark, data_dir).select(
        "row_id",
        "patient_id",
        "snapshot_date",
        "county_fips",
        "census_tract_geoid",
        *prob_cols,
    )
    return area_rollup(latest_scores(scores_df, prob_cols))
