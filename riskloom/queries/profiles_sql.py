"""DuckDB SQL for the risk profile queries."""

from riskloom.queries.shared_sql import (
    LOG,
    unpivot_columns,
    risk_level,
    percentile_rank,
    profile,
)

_LEVELS_AND_PROFILE = f"""{risk_level("current_risk_probability", 100)} AS current_risk_level,
    {risk_level("future_risk_probability", 100)} AS future_risk_level,
    {profile("current_risk_probability >= 60", "future_risk_probability >= 50")} AS risk_profile"""

_FUTURE_PERCENT = "if(isnan(future_target_calibrated_percent), NULL, future_target_calibrated_percent)"
_DATED_SCORES = "log WHERE patient_id IS NOT NULL AND snapshot_date IS NOT NULL AND future_prob IS NOT NULL"
_IS_LATEST = "row_number() OVER (PARTITION BY patient_id ORDER BY snapshot_date DESC, row_id DESC) = 1"

RISK_ENGINE_PROFILES = f"""
SELECT f.patient_id,
       if(isnan(current_risk_calibrated_percent), NULL, current_risk_calibrated_percent) AS current_risk_probability,
       {_FUTURE_PERCENT} AS future_risk_probability, {_LEVELS_AND_PROFILE}
FROM future_predictions f LEFT JOIN current_predictions c ON f.patient_id IS NOT DISTINCT FROM c.patient_id
"""

RISK_ENGINE_FUTURE_ONLY = f"""
SELECT {_LEVELS_AND_PROFILE}, count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM (SELECT patient_id, 0 AS current_risk_probability, {_FUTURE_PERCENT} AS future_risk_probability
      FROM future_predictions)
GROUP BY ALL
"""

_UTILIZATION = (
    "COLUMNS('^(past|current)_(encounter|inpatient|ed_visit|outpatient)_count')"
)

INDEX_PROFILE_COUNTS = f"""
SELECT {_LEVELS_AND_PROFILE}, count(*) AS row_count
FROM (SELECT 100 / (1 + exp(-(avg(rank) FILTER (feature LIKE 'past%') - 0.5) / 0.1)) AS current_risk_probability,
             100 / (1 + exp(-(avg(rank) FILTER (feature LIKE 'curr%') - 0.5) / 0.1)) AS future_risk_probability
      FROM (SELECT *, {percentile_rank("x", "feature")} AS rank
            FROM {unpivot_columns("patient_snapshots", "row_id", _UTILIZATION)})
      GROUP BY row_id)
GROUP BY ALL
"""

RISK_BAND_TRANSITIONS = f"""
WITH {LOG},
days AS (
    SELECT patient_id, snapshot_date, {risk_level("future_prob")} AS to_level FROM {_DATED_SCORES}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY patient_id, snapshot_date))
SELECT from_level, to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share, avg(gap) AS mean_days
FROM (SELECT to_level, lag(to_level) OVER history AS from_level,
             snapshot_date - lag(snapshot_date) OVER history AS gap
      FROM days WINDOW history AS (PARTITION BY patient_id ORDER BY snapshot_date))
WHERE from_level IS NOT NULL GROUP BY from_level, to_level
"""

COUNTY_WORKLIST = f"""
WITH {LOG}
SELECT patient_id, county_fips,
       (row_number() OVER (PARTITION BY county_fips ORDER BY future_prob DESC, patient_id))::INT AS list_rank,
       snapshot_date, future_prob, {risk_level("future_prob")} AS future_risk_level
FROM (SELECT * FROM {_DATED_SCORES} QUALIFY {_IS_LATEST})
QUALIFY list_rank <= 100
"""

AREA_RISK_ROLLUP = f"""
WITH {LOG},
latest AS (SELECT * FROM {_DATED_SCORES} AND current_risk_prob IS NOT NULL QUALIFY {_IS_LATEST})
SELECT area_level, coalesce(county, 'unknown') AS county_fips, coalesce(tract, 'unknown') AS census_tract_geoid,
       count(*) AS patients, count(*) FILTER (current_risk_prob >= 0.6) AS current_critical,
       count(*) FILTER (future_prob >= 0.5) AS future_high,
       count(*) FILTER (current_risk_prob >= 0.6 AND future_prob >= 0.5) AS both_high,
       avg(future_prob) AS mean_future_prob
FROM (SELECT current_risk_prob, future_prob, unnest(['tract', 'county', 'all']) AS area_level,
             unnest([county_fips, county_fips, 'all']) AS county,
             unnest([census_tract_geoid, 'all', 'all']) AS tract
      FROM latest)
GROUP BY ALL
"""
