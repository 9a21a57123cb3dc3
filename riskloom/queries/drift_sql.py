"""DuckDB SQL for the drift queries."""

from riskloom.columns import KEY_FEATURES, COUNT_METRICS, current, past_column_name
from riskloom.queries.shared_sql import (
    DRIFT,
    FEED,
    LOG,
    MODEL_FEATURES,
    VALID_SCORES,
    unpivot_columns,
    kolmogorov_tail,
    model_scores,
)

_POPULATIONS = f"""{FEED},
populations AS (
    SELECT *, data_split AS batch FROM training_cohort WHERE data_split IN ('train', 'test')
    UNION ALL BY NAME SELECT *, 'drifted' AS batch FROM feed)"""

# Compares every other batch with the 'train' baseline. Requires a measured(batch, feature, x) CTE.
_DRIFT_VS_TRAIN = f"""baseline AS (SELECT feature, x FROM measured WHERE batch = 'train'),
batches AS (SELECT * FROM measured WHERE batch <> 'train'), {DRIFT}"""

_FEATURE_DRIFT = f"""{_POPULATIONS},
measured AS {unpivot_columns("populations", "batch", MODEL_FEATURES)}, {_DRIFT_VS_TRAIN}"""

FEATURE_DRIFT_REPORT = f"""
WITH {_FEATURE_DRIFT}
SELECT batch, feature, psi, ks_stat, round(ks_pvalue, 6) AS ks_pvalue, status FROM drift
"""

DRIFT_VERDICT = f"""
WITH {_FEATURE_DRIFT}
SELECT batch, (SELECT count(*) FROM populations p WHERE p.batch = drift.batch) AS batch_rows,
       count(*) FILTER (status = 'CRITICAL') AS critical_features,
       count(*) FILTER (status = 'WARNING') AS warning_features,
       count(*) FILTER (status = 'STABLE') AS stable_features, critical_features > 0 AS drift_detected,
       first(feature ORDER BY psi DESC, feature) AS worst_feature, max(psi) AS worst_psi
FROM drift GROUP BY batch
"""

PREDICTION_DRIFT_REPORT = f"""
WITH RECURSIVE {_POPULATIONS}, {model_scores("scores", "populations", "batch, row_id")},
measured AS (SELECT batch, outcome AS feature, final_prob AS x FROM scores WHERE outcome = 'future'),
{_DRIFT_VS_TRAIN}
SELECT 'future' AS outcome, (SELECT avg(x) FROM baseline) AS train_mean_prob,
       (SELECT avg(x) FROM batches WHERE batch = 'test') AS test_mean_prob,
       (SELECT psi FROM drift WHERE batch = 'test') AS test_psi,
       (SELECT ks_pvalue FROM drift WHERE batch = 'test') AS test_ks_pvalue,
       (SELECT avg(x) FROM batches WHERE batch = 'drifted') AS drifted_mean_prob,
       (SELECT psi FROM drift WHERE batch = 'drifted') AS drifted_psi,
       (SELECT ks_pvalue FROM drift WHERE batch = 'drifted') AS drifted_ks_pvalue
"""

PSI_BINS = f"""
WITH {LOG},
compared AS (SELECT *, data_split AS batch FROM log WHERE data_split IN ('train', 'drifted')),
measured AS {unpivot_columns("compared", "batch", [*KEY_FEATURES, "current_risk_prob", "future_prob"])},
{_DRIFT_VS_TRAIN}
SELECT feature, bin_no, low_edge, high_edge, baseline_rows, batch_rows, contribution FROM psi_bins
"""

COUNTY_SCORE_DRIFT = f"""
WITH {VALID_SCORES},
measured AS (
    SELECT data_split AS batch, [outcome, county_fips] AS feature, p AS x
    FROM by_outcome WHERE data_split IN ('train', 'drifted') AND county_fips IS NOT NULL),
{_DRIFT_VS_TRAIN}
SELECT feature[1] AS outcome, feature[2] AS county_fips, baseline_rows, batch_rows, psi, ks_stat, status
FROM drift WHERE baseline_rows > 0 AND batch_rows > 0
"""

KS_TWO_SAMPLE = f"""
WITH samples AS (
    SELECT regexp_extract(feature, '^[a-z]+_(.*)_12m', 1) AS measure, feature LIKE 'past%' AS is_past, x
    FROM {unpivot_columns("patient_snapshots", "row_id", [*map(past_column_name, COUNT_METRICS), *map(current, COUNT_METRICS)])}),
gaps AS (
    SELECT measure, x, count(x) FILTER (is_past) OVER whole AS n, count(x) FILTER (NOT is_past) OVER whole AS m,
           abs(count(x) FILTER (is_past) OVER upward * m - count(x) FILTER (NOT is_past) OVER upward * n) AS gap
    FROM samples WINDOW whole AS (PARTITION BY measure), upward AS (PARTITION BY measure ORDER BY x))
SELECT * EXCLUDE (scaled), round({kolmogorov_tail("scaled")}, 6) AS ks_pvalue
FROM (SELECT measure, n AS past_count, m AS current_count, max(gap) / nullif(n * m, 0) AS ks_stat,
             CASE WHEN n * m > 0 THEN first(x ORDER BY gap DESC, x)::BIGINT END AS gap_value,
             ks_stat * sqrt(n * m / (n + m)) AS scaled
      FROM gaps GROUP BY measure, n, m)
"""

MONTHLY_FEATURE_DRIFT = f"""
WITH {FEED},
months AS (SELECT *, date_trunc('month', snapshot_date)::DATE AS batch FROM feed WHERE batch IS NOT NULL),
baseline AS {unpivot_columns("training_cohort WHERE data_split = 'train'", "row_id", MODEL_FEATURES)},
batches AS {unpivot_columns("months", "batch", MODEL_FEATURES)}, {DRIFT}
SELECT batch AS month_start, feature, batch_rows AS value_count, psi, status,
       min(batch) FILTER (status = 'CRITICAL') OVER (PARTITION BY feature) AS first_critical_month
FROM drift
"""
