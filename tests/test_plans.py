"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from riskloom.models.scoring import score
from riskloom.models.store import load_model
from riskloom.queries import audits, monitoring, preparation, profiles, saved_models
from riskloom.queries.inputs import load
from tests.helpers import physical_plan


def _scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        preparation.half_year_trends,
        preparation.stratified_split,
        preparation.fill_with_medians,
        preparation.composite_risk_indexes,
        monitoring.zscore_outliers,
        monitoring.critical_alerts,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_data_dir, query):
    assert not re.search(
        r"\bExchange|Python", physical_plan(query(spark, small_data_dir))
    )


def test_scoring_prunes_unused_features_and_evaluates_trees_once_in_jvm(
    spark, small_data_dir
):
    bundle = load_model(spark, small_data_dir, "future")
    critical_df = score(load(spark, small_data_dir, "monitor_feed"), [bundle]).where(
        "future_prob > 0.8"
    )
    plan = physical_plan(critical_df.select("row_id", "future_prob", "future_margin"))
    assert _scanned_columns(plan) == {"row_id", *bundle.forest.used_features}
    # One JVM UDF assembles the feature vector, and the other evaluates the trees.
    assert plan.count("UDF(") == 2
    assert not re.search("Exchange|Python", plan)


def test_split_filter_is_pushed_down_to_scan(spark, small_data_dir):
    assert "EqualTo(data_split,test)" in physical_plan(
        saved_models.shapley_attributions(spark, small_data_dir)
    )


def test_label_join_audit_prunes_note_columns(spark, small_data_dir):
    assert _scanned_columns(
        physical_plan(audits.label_join_audit(spark, small_data_dir))
    ) == {"patient_id", "label"}


def test_latest_rows_uses_partial_aggregation_before_shuffle(spark, small_data_dir):
    assert (
        "partial_max_by"
        in physical_plan(profiles.county_worklist(spark, small_data_dir)).split(
            "Exchange"
        )[-1]
    )
