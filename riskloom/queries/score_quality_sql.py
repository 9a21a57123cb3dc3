"""DuckDB SQL for the queries that evaluate logged scores."""

from riskloom.queries.shared_sql import (
    ISOTONIC,
    LOG_LOSS,
    PLATT_PROB,
    VALID_SCORES,
    risk_level,
    platt,
    quality,
)

_VALIDATION = "usable WHERE data_split = 'validation'"

ISOTONIC_CALIBRATION = f"""
WITH RECURSIVE {VALID_SCORES}, {ISOTONIC}
SELECT outcome, row_id, p AS raw_prob, calibrated AS calibrated_prob FROM mapped
"""

PLATT_CALIBRATION_BY_COUNTY = f"""
WITH RECURSIVE {VALID_SCORES}, {platt(_VALIDATION, "outcome, county_fips")} SELECT * FROM platt
"""

CALIBRATION_CHOICE = f"""
WITH RECURSIVE {VALID_SCORES}, {ISOTONIC}, {platt(_VALIDATION, "outcome")},
measured AS (
    SELECT outcome, method, avg((p - y) ** 2) FILTER (data_split = 'validation') AS validation_brier,
           avg((p - y) ** 2) FILTER (data_split = 'test') AS test_brier,
           avg({LOG_LOSS}) FILTER (data_split = 'test' AND p IS NOT NULL) AS test_log_loss
    FROM (SELECT outcome, data_split, y, unnest(['raw', 'isotonic', 'platt']) AS method,
                 unnest([p, calibrated, {PLATT_PROB}]) AS p
          FROM mapped LEFT JOIN platt USING (outcome) WHERE y IN (0, 1))
    GROUP BY ALL)
SELECT *, method = CASE WHEN max(validation_brier) FILTER (method = 'isotonic') OVER (PARTITION BY outcome)
                           < max(validation_brier) FILTER (method = 'raw') OVER (PARTITION BY outcome)
                        THEN 'isotonic' ELSE 'raw' END AS is_chosen
FROM (SELECT outcome, unnest(['raw', 'isotonic', 'platt']) AS method
      FROM (SELECT unnest(['current_risk', 'future']) AS outcome))
LEFT JOIN measured USING (outcome, method)
"""

SCORE_METRICS = f"""
WITH {VALID_SCORES}
SELECT outcome, data_split, row_count, accuracy, precision, recall, f1, roc_auc, pr_auc, brier, log_loss
FROM {quality("usable", "outcome, data_split")}
"""

THRESHOLD_CURVE = f"""
WITH {VALID_SCORES}
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM (SELECT DISTINCT outcome, p AS threshold, (sum(y) OVER downward)::BIGINT AS true_positives,
             (sum(1 - y) OVER downward)::BIGINT AS false_positives, avg(y) OVER downward AS precision,
             coalesce(true_positives / nullif(sum(y) OVER whole, 0), 0) AS recall,
             coalesce(false_positives / nullif(sum(1 - y) OVER whole, 0), 0) AS false_positive_rate
      FROM usable WHERE data_split = 'test'
      WINDOW whole AS (PARTITION BY outcome), downward AS (PARTITION BY outcome ORDER BY p DESC))
"""

RELIABILITY_TABLE = f"""
WITH {VALID_SCORES}
SELECT *, sum(row_count * abs(mean_prob - observed_rate)) OVER whole / sum(row_count) OVER whole
              AS calibration_error
FROM (SELECT outcome, data_split, {risk_level("p")} AS risk_level, count(*) AS row_count,
             avg(p) AS mean_prob, avg(y) AS observed_rate
      FROM usable GROUP BY ALL)
WINDOW whole AS (PARTITION BY outcome, data_split)
"""

SUBGROUP_PERFORMANCE = f"""
WITH {VALID_SCORES},
subgroups AS (
    SELECT outcome, p, y, unnest(['gender', 'county_fips']) AS dimension,
           unnest([gender, county_fips]) AS subgroup
    FROM usable WHERE data_split = 'test')
SELECT outcome, dimension, subgroup, row_count, positives, recall, false_positive_rate, brier, roc_auc
FROM {quality("subgroups", "outcome, dimension, subgroup")}
"""
