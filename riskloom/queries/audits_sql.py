"""DuckDB SQL for the audit queries."""

from riskloom.columns import TREND_METRICS
from riskloom.plans.audits import CLINICAL_FEATURES, COMPARED_MEASURES
from riskloom.queries.shared_sql import JOINED, unpivot_columns

_CORRELATIONS = f"""correlations AS (
    SELECT feature AS column_name, count(x) AS pair_count, nullif(abs(corr(x, high)), 'nan') AS abs_corr
    FROM {unpivot_columns("joined", "high", "COLUMNS('^(history|past|current)_')")} GROUP BY ALL),
ranked AS (
    SELECT column_name, (row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, column_name))::INT AS corr_rank,
           pair_count, abs_corr
    FROM correlations)"""

TEMPORAL_AUDIT = f"""
WITH {JOINED}, {_CORRELATIONS},
strongest AS (SELECT * FROM ranked WHERE corr_rank = 1 AND abs_corr IS NOT NULL)
SELECT sum(n)::BIGINT AS row_count, sum(positives)::BIGINT AS positive_rows, count(patient_id) AS patients,
       count(patient_id) FILTER (n > 1) AS repeated_patients,
       max(n) FILTER (patient_id IS NOT NULL) AS max_rows_per_patient,
       (SELECT column_name FROM strongest) AS top_column, (SELECT abs_corr FROM strongest) AS top_abs_corr
FROM (SELECT patient_id, count(*) AS n, sum(high) AS positives FROM joined GROUP BY ALL)
"""

TOP_LABEL_CORRELATIONS = (
    f"WITH {JOINED}, {_CORRELATIONS} SELECT * FROM ranked WHERE corr_rank <= 20"
)

_NUMERIC_COHORT_COLUMNS = (
    "COLUMNS('^(history|past|change|growth|gender|state|current)_|^county_[^f]')"
)

LEAKAGE_AUDIT = f"""
SELECT column_name,
       CASE WHEN column_name IN ('patient_id', 'snapshot_date', 'history_window_months',
                                 'census_tract_geoid', 'county_fips', 'data_split') THEN 'metadata'
            WHEN column_name IN ('future_target', 'current_risk') THEN 'target'
            WHEN starts_with(column_name, 'current_') THEN 'excluded' ELSE 'feature' END AS role,
       abs_corr, coalesce(abs_corr > 0.9, false) AS high_corr,
       starts_with(column_name, 'current_') AS structural_leak,
       column_name SIMILAR TO '(change|growth)_.*' AS needs_review,
       column_name SIMILAR TO '.*(risk_score|prob|future).*' AND column_name <> 'future_target' AS suspicious_name
FROM (DESCRIBE training_cohort)
LEFT JOIN (SELECT feature AS column_name, nullif(abs(corr(x, future_target)), 'nan') AS abs_corr
           FROM {unpivot_columns("training_cohort", "future_target", _NUMERIC_COHORT_COLUMNS)} GROUP BY ALL)
  USING (column_name)
WHERE column_name <> 'row_id'
"""

COLUMN_PROFILE = """
SELECT column_name, true AS is_found,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
       count(*) AS row_count, count(*) - count(usable) AS missing_count,
       count(DISTINCT usable) AS distinct_count
FROM (SELECT column_name, column_type,
             CASE WHEN column_type <> 'DOUBLE' THEN text
                  WHEN isfinite(try_cast(text AS DOUBLE)) THEN (text::DOUBLE + 0)::VARCHAR END AS usable
      FROM (SELECT COLUMNS(*)::VARCHAR FROM patient_snapshots)
      UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
      JOIN (DESCRIBE patient_snapshots) USING (column_name))
GROUP BY ALL
UNION ALL SELECT 'data_split', false, NULL, NULL, NULL, NULL
"""

LABEL_DISTRIBUTION = f"""
WITH {JOINED}
SELECT label, count(*) AS row_count, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER () AS share
FROM joined GROUP BY label
"""

RATING_SHARES_BY_COUNTY = f"""
WITH {JOINED}
SELECT county_fips, count(*) AS row_count,
       count(*) FILTER (label = 'Very Low') / count(*) AS very_low_share,
       count(*) FILTER (label = 'Low') / count(*) AS low_share,
       count(*) FILTER (label = 'Moderate') / count(*) AS moderate_share,
       count(*) FILTER (label = 'High') / count(*) AS high_share,
       count(*) FILTER (label = 'Very High') / count(*) AS very_high_share
FROM joined GROUP BY county_fips
"""

CLASS_BALANCE_BY_SPLIT = """
SELECT target, data_split, count(*) FILTER (y = 0) AS negatives, count(*) FILTER (y = 1) AS positives,
       negatives / count(*) AS negative_share, positives / count(*) AS positive_share,
       negatives / greatest(positives, 1) AS positive_weight
FROM training_cohort UNPIVOT (y FOR target IN (future_target, current_risk))
GROUP BY target, data_split
"""

DESCRIBE_CLINICAL_FEATURES = f"""
WITH {JOINED}
SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM {unpivot_columns("joined", "high", CLINICAL_FEATURES)} GROUP BY feature
"""

LABEL_SEPARATION = f"""
WITH {JOINED}, both_labels AS (SELECT * FROM joined UNION ALL BY NAME SELECT unnest([0, 1]) AS high)
SELECT feature, high AS label, count(x) AS value_count, avg(x) AS mean_value, median(x) AS median_value,
       min(x) AS min_value, max(x) AS max_value
FROM {unpivot_columns("both_labels", "high", CLINICAL_FEATURES)} GROUP BY feature, high
"""

CLINICAL_MEANS_BY_RATING = f"""
WITH {JOINED}
SELECT label, {", ".join(f"avg({name}) FILTER (isfinite({name})) AS {name}" for name in CLINICAL_FEATURES)}
FROM joined GROUP BY label
"""

_DIFFERENCES = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, current_{measure}_12m - past_{measure}_12m AS d FROM joined"
    for measure in COMPARED_MEASURES
)

PERIOD_CHANGE = f"""
WITH {JOINED}
SELECT measure, avg(d) AS mean_change, median(d) AS median_change,
       100 * count(*) FILTER (d > 0) / count(*) AS percent_up,
       100 * count(*) FILTER (d = 0) / count(*) AS percent_equal,
       100 * count(*) FILTER (d < 0) / count(*) AS percent_down
FROM ({_DIFFERENCES}) GROUP BY measure
"""

_TRENDS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, past_a_{measure} AS a, past_b_{measure} AS b,
               past_{measure}_12m AS total, change_{measure} AS change, growth_{measure} AS growth,
               coalesce(isfinite(a + b + total + change + growth), false) AS checked
        FROM training_cohort""" for measure in TREND_METRICS
)

TREND_PROVENANCE_AUDIT = f"""
SELECT measure, count(*) FILTER (checked) AS checked_rows, count(*) FILTER (NOT checked) AS skipped_rows,
       count(*) FILTER (checked AND a + b <> total) AS sum_mismatches,
       count(*) FILTER (checked AND change <> b - a) AS change_mismatches,
       count(*) FILTER (checked AND (a = -1 OR abs(growth - (b - a) / (a + 1)) > 1e-9)) AS growth_mismatches
FROM ({_TRENDS}) GROUP BY measure
"""

SPLIT_OVERLAP_AUDIT = """
SELECT array_to_string([s FOR s IN ['train', 'validation', 'test'] IF s IN seen], '+') AS splits,
       count(*) AS patients, sum(len([s FOR s IN seen IF s = 'train']))::BIGINT AS train_rows,
       sum(len([s FOR s IN seen IF s = 'validation']))::BIGINT AS validation_rows,
       sum(len([s FOR s IN seen IF s = 'test']))::BIGINT AS test_rows, max(len(seen)) AS max_rows_per_patient
FROM (SELECT list(data_split) AS seen FROM training_cohort WHERE patient_id IS NOT NULL GROUP BY patient_id)
GROUP BY ALL
"""

LABEL_JOIN_AUDIT = """
SELECT patient_id,
       CASE WHEN snapshot_rows = 0 THEN 'no_snapshot' WHEN label_rows = 0 THEN 'no_label'
            WHEN kinds = 2 THEN 'conflicting' WHEN label_rows > 1 THEN 'repeated' END AS finding,
       snapshot_rows, label_rows, snapshot_rows * greatest(label_rows, 1) AS joined_rows
FROM (SELECT coalesce(s.patient_id, r.patient_id) AS patient_id, coalesce(s.n, 0) AS snapshot_rows,
             coalesce(r.n, 0) AS label_rows, kinds
      FROM (SELECT patient_id, count(*) AS n FROM patient_snapshots GROUP BY ALL) s
      FULL JOIN (SELECT patient_id, count(*) AS n,
                        count(DISTINCT coalesce(label IN ('High', 'Very High'), false)) AS kinds
                 FROM risk_labels GROUP BY ALL) r ON s.patient_id IS NOT DISTINCT FROM r.patient_id)
WHERE finding IS NOT NULL
"""
