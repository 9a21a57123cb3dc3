"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from riskloom.columns import KEY_FEATURES
from riskloom.queries.shared_sql import (
    DRIFT,
    FEED,
    FLAGGED_LOG,
    LOG,
    LOG_LOSS,
    MONITORED,
    VALID_SCORES,
    unpivot_columns,
    profile,
)

STREAM_SCORE_FEED = f"""
WITH RECURSIVE {MONITORED}
SELECT row_id, patient_id, snapshot_date, current_risk_prob, future_prob, is_critical_alert
FROM flagged WHERE dataset = 'drifted_dataset'
"""

STREAM_OUTLIER_ALERTS = f"""
WITH RECURSIVE {MONITORED}
SELECT row_id, patient_id, snapshot_date, outlier_count, outlier_details
FROM flagged WHERE dataset = 'drifted_dataset' AND is_outlier
"""

STREAM_FEATURE_DRIFT = f"""
WITH {FEED},
quarters AS (SELECT *, date_trunc('quarter', snapshot_date)::DATE AS batch FROM feed WHERE batch IS NOT NULL),
baseline AS {unpivot_columns("training_cohort WHERE data_split = 'train'", "row_id", KEY_FEATURES)},
batches AS {unpivot_columns("quarters", "batch", KEY_FEATURES)}, {DRIFT}
SELECT batch AS quarter_start, feature, batch_rows AS value_count, psi, status FROM drift
"""

STREAM_RISK_SPIKES = f"""
WITH {FLAGGED_LOG}
SELECT row_id, patient_id, snapshot_date, previous_row_id, risk_spike_details FROM flagged WHERE is_risk_spike
"""

STREAM_WEEKLY_ALERT_COUNTS = f"""
WITH {LOG}
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, county_fips, count(*) AS row_count,
       count(*) FILTER (current_risk_prob > 0.8 OR future_prob > 0.8) AS critical_rows,
       count(*) FILTER (current_risk_prob IS NULL OR future_prob IS NULL) AS unscored_rows,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - snapshot_date > 7) AS late_rows
FROM log WHERE snapshot_date IS NOT NULL GROUP BY ALL
"""

STREAM_RISK_REGISTRY = f"""
WITH {LOG}
SELECT patient_id, row_id, snapshot_date, current_risk_prob, future_prob,
       {profile("current_risk_prob >= 0.6", "future_prob >= 0.5")} AS risk_profile,
       count(*) OVER (PARTITION BY patient_id) AS snapshots_seen
FROM log WHERE patient_id IS NOT NULL AND snapshot_date IS NOT NULL AND future_prob IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY snapshot_date DESC, row_id DESC) = 1
"""

STREAM_MODEL_QUALITY = f"""
WITH {VALID_SCORES}
SELECT outcome, date_trunc('month', snapshot_date)::DATE AS month_start,
       count(*) FILTER (p >= 0.5 AND y = 1) AS true_positives,
       count(*) FILTER (p >= 0.5 AND y = 0) AS false_positives,
       count(*) FILTER (p < 0.5 AND y = 0) AS true_negatives,
       count(*) FILTER (p < 0.5 AND y = 1) AS false_negatives,
       avg((p - y) ** 2) AS brier, avg({LOG_LOSS}) AS log_loss
FROM usable WHERE snapshot_date IS NOT NULL GROUP BY ALL
"""
