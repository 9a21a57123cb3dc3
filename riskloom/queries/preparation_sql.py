"""DuckDB SQL for the data preparation queries that involve no random sampling."""

from riskloom.columns import COUNT_METRICS, PAST_COLUMNS, current
from riskloom.queries.shared_sql import (
    FEED,
    JOINED,
    LOG,
    MODEL_FEATURES,
    unpivot_columns,
    percentile_rank,
)

ATTACH_LABELS = f"""
WITH {JOINED}
SELECT row_id, patient_id, snapshot_date, label, is_matched, high AS current_risk FROM joined
"""

FILL_WITH_MEDIANS = f"""
SELECT row_id,
       {", ".join(f"max(filled) FILTER (feature = '{name}') AS {name}" for name in PAST_COLUMNS)},
       count(*) FILTER (x IS NULL)::INT AS missing_count
FROM (SELECT *, coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled
      FROM {unpivot_columns("patient_snapshots", "row_id", PAST_COLUMNS)})
GROUP BY row_id
"""

IMPUTE_FROM_TRAIN = f"""
WITH {FEED}
SELECT row_id, feature,
       CASE WHEN original IS NULL THEN 'null' WHEN isnan(original) THEN 'nan' ELSE 'infinite' END AS reason,
       coalesce(middle, 0) AS filled_value
FROM {unpivot_columns("feed", "row_id", MODEL_FEATURES)}
LEFT JOIN (SELECT feature, median(x) AS middle
           FROM {unpivot_columns("training_cohort WHERE data_split = 'train'", "row_id", MODEL_FEATURES)}
           GROUP BY feature) USING (feature)
WHERE x IS NULL
"""

ONE_HOT_CATEGORIES = """
SELECT row_id, source || '_' || level AS dummy_name,
       (dense_rank() OVER (ORDER BY list_position(['gender', 'state', 'county'], source), level) - 1)::INT
           AS dummy_index
FROM patient_snapshots UNPIVOT (level FOR source IN (gender, state, county))
"""

PERCENTILE_RANKS = f"""
WITH {LOG}
SELECT row_id, {percentile_rank("current_risk_prob", "true")} AS current_risk_percentile,
       {percentile_rank("future_prob", "true")} AS future_percentile
FROM log
"""

COMPOSITE_RISK_INDEXES = f"""
SELECT row_id,
       avg(rank) FILTER (feature SIMILAR TO 'current_(encounter|inpatient|ed_visit|outpatient).*') AS utilization_index,
       avg(rank) FILTER (feature SIMILAR TO 'current_(condition|chronic|clinical_burden).*') AS deterioration_index,
       avg(rank) FILTER (feature SIMILAR TO 'current_(medication|procedure|healthcare).*') AS escalation_index
FROM (SELECT *, {percentile_rank("x", "feature")} AS rank
      FROM {unpivot_columns("patient_snapshots", "row_id", map(current, COUNT_METRICS))})
GROUP BY row_id
"""
