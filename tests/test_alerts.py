"""Tests for alert thresholds and patient histories that span segment boundaries."""

from datetime import date

import pytest
from riskloom.operators import alerts
from riskloom.operators.frames import create_literal_df
from riskloom.queries import monitoring, monitoring_sql
from riskloom.queries.inputs import load
from tests.helpers import assert_same_rows, rows, run_sql

SCORED_SCHEMA = "row_id long, patient_id string, snapshot_date date, current_risk_prob double, future_prob double"


def test_critical_alert_requires_risk_above_threshold(spark):
    df = create_literal_df(
        spark, [(1, "a", None, 0.8, None), (2, "a", None, 0.85, 0.8125)], SCORED_SCHEMA
    )
    flagged_df = alerts.flag_critical(df).select(
        "is_critical_alert", "critical_alert_details"
    )
    assert rows(flagged_df) == [(False, ""), (True, "CURRENT_RISK=85.0%; FUTURE=81.2%")]


def test_spikes_compare_only_consecutive_snapshots_with_non_null_patient_id(spark):
    history = [
        (5, "a", date(2024, 1, 1), 0.0, 0.25),
        (4, "a", date(2024, 1, 2), None, 0.5),
        (3, "a", date(2024, 1, 3), 0.5, 0.125),
        (1, "a", None, 0.75, 0.625),
        (6, None, date(2024, 1, 1), 0.0, 0.0),
        (7, None, date(2024, 1, 2), 1.0, 1.0),
        (8, "b", date(2024, 1, 1), 0.0, 0.0),
        (9, "b", date(2024, 1, 1), 0.2, 0.2),
    ]
    flagged_df = alerts.flag_alerts(
        create_literal_df(spark, history, SCORED_SCHEMA), []
    ).where("is_risk_spike")
    assert rows(flagged_df.select("row_id", "risk_spike_details")) == [
        (1, "CURRENT_RISK jump: +25.0% & FUTURE jump: +50.0%"),
        (4, "FUTURE jump: +25.0%"),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["risk_spikes", "critical_episodes"])
def test_history_queries_match_sql_across_segment_boundaries(spark, data_dir, name):
    expected = run_sql(getattr(monitoring_sql, name.upper()), data_dir)
    assert_same_rows(getattr(monitoring, name)(spark, data_dir), expected)
