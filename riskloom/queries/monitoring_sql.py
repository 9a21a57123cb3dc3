"""DuckDB SQL for the patient alert queries."""

from riskloom.columns import KEY_FEATURES
from riskloom.queries.shared_sql import (
    ALERT_COLUMNS,
    FLAGGED_LOG,
    LOG,
    MONITORED,
    VALID_SCORES,
    unpivot_columns,
)

MONITOR_PATIENTS = f"WITH RECURSIVE {MONITORED} SELECT dataset, {ALERT_COLUMNS} FROM flagged WHERE is_alerted"

ZSCORE_OUTLIERS = f"""
WITH {FLAGGED_LOG}
SELECT row_id, feature, patient_id, snapshot_date, x::BIGINT AS feature_value, baseline_mean,
       baseline_std, z_score
FROM outliers JOIN log USING (row_id)
"""

RISK_SPIKES = f"""
WITH {VALID_SCORES}
SELECT row_id, outcome, patient_id, snapshot_date, lag(row_id) OVER history AS previous_row_id,
       lag(p) OVER history AS previous_prob, p AS prob, p - previous_prob AS jump
FROM by_outcome WHERE patient_id IS NOT NULL
WINDOW history AS (PARTITION BY outcome, patient_id ORDER BY snapshot_date NULLS LAST, row_id)
QUALIFY jump > 0.2::DOUBLE
"""

CRITICAL_ALERTS = f"""
WITH {FLAGGED_LOG}
SELECT row_id, patient_id, snapshot_date, current_risk_prob, future_prob, critical_alert_details
FROM flagged WHERE is_critical_alert
"""

ALERT_SUMMARY = f"""
WITH {FLAGGED_LOG}
SELECT data_split, count(*) AS audited_rows, count(*) FILTER (is_alerted) AS alerted_rows,
       count(*) FILTER (is_outlier) AS outlier_rows, count(*) FILTER (is_risk_spike) AS spike_rows,
       count(*) FILTER (is_critical_alert) AS critical_rows,
       count(DISTINCT patient_id) FILTER (is_alerted) AS alerted_patients
FROM flagged GROUP BY data_split
"""

ALERT_OUTCOME_YIELD = f"""
WITH {FLAGGED_LOG}
SELECT is_outlier, is_risk_spike, is_critical_alert, count(*) AS row_count,
       count(*) FILTER (future_target IN (0, 1)) AS labelled_rows,
       avg(future_target) FILTER (future_target IN (0, 1)) AS observed_rate,
       observed_rate / (SELECT nullif(avg(future_target), 0) FROM log WHERE future_target IN (0, 1)) AS lift
FROM flagged GROUP BY is_outlier, is_risk_spike, is_critical_alert
"""

CRITICAL_EPISODES = f"""
WITH {LOG},
marked AS (
    SELECT *, greatest(current_risk_prob, future_prob) AS peak, coalesce(peak > 0.8::DOUBLE, false) AS critical
    FROM log WHERE patient_id IS NOT NULL AND snapshot_date IS NOT NULL),
edges AS (
    SELECT *, critical AND NOT lag(critical, 1, false) OVER history AS starts,
           lead(row_id) OVER history IS NULL AS is_last
    FROM marked WINDOW history AS (PARTITION BY patient_id ORDER BY snapshot_date, row_id))
SELECT patient_id, episode_no, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS snapshots, max(peak) AS peak_prob, bool_or(is_last) AS is_open
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY patient_id ORDER BY snapshot_date, row_id)
                    AS episode_no
      FROM edges)
WHERE critical GROUP BY ALL
"""

INCREMENTAL_BASELINE = f"""
WITH loads AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start
    FROM scored_snapshots WHERE data_split = 'train')
SELECT DISTINCT ON (month_start, feature) month_start, feature, count(x) OVER so_far AS value_count,
       avg(x) OVER so_far AS baseline_mean, stddev_samp(x) OVER so_far AS baseline_std
FROM {unpivot_columns("loads", "month_start", KEY_FEATURES)}
WINDOW so_far AS (PARTITION BY feature ORDER BY month_start)
"""
