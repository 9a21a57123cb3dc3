"""DuckDB SQL for the saved model queries, excluding the SHAP queries."""

from riskloom.operators.stress import STRESS_FACTORS
from riskloom.queries.shared_sql import (
    FEED,
    ISOTONIC,
    PLATT_PROB,
    risk_level,
    model_scores,
    platt,
    quality,
    tree_walk,
)

_LABEL = "CASE outcome WHEN 'future' THEN future_target ELSE current_risk END"

_COHORT = f"""{model_scores("scores", "training_cohort")},
cohort AS (SELECT *, {_LABEL} AS y FROM scores JOIN training_cohort USING (row_id))"""

_CALIBRATED = f"""{_COHORT},
raw AS (SELECT *, raw_prob AS p FROM cohort),
{platt("raw WHERE data_split = 'validation'", "outcome")},
calibrated AS (SELECT *, {PLATT_PROB} AS q FROM raw JOIN platt USING (outcome) WHERE data_split = 'test')"""

_TEST_QUALITY = quality(
    "(SELECT *, final_prob AS p FROM cohort WHERE data_split = 'test')", "outcome"
)

SCORE_SAVED_MODELS = f"""
WITH RECURSIVE {FEED}, {model_scores("scores", "feed")}
SELECT row_id, outcome, margin, raw_prob, final_prob, (final_prob >= 0.5)::INT AS prediction FROM scores
"""

COMPARE_MODEL_VERSIONS = f"""
WITH RECURSIVE {_COHORT}, {FEED}, {model_scores("feed_scores", "feed")},
usable AS (SELECT outcome, data_split, raw_prob AS p, y FROM cohort WHERE data_split = 'validation'),
by_outcome AS (FROM usable UNION ALL BY NAME SELECT outcome, row_id, raw_prob AS p, final_prob FROM feed_scores),
{ISOTONIC}
SELECT row_id, outcome, final_prob AS prob_before,
       if(avg((calibrated - y) ** 2) OVER own < avg((p - y) ** 2) OVER own, calibrated, p) AS prob_after
FROM mapped WINDOW own AS (PARTITION BY outcome) QUALIFY row_id IS NOT NULL
"""

EVALUATE_CURRENT_MODEL = f"""
WITH RECURSIVE {_COHORT}
SELECT outcome AS target, row_count AS test_rows, accuracy, precision, recall, f1, roc_auc, brier
FROM {_TEST_QUALITY} WHERE outcome = 'current_risk'
"""

SAVED_MODEL_SUMMARY = f"""
WITH RECURSIVE {_COHORT}
SELECT outcome, target_column AS target, accuracy, precision, recall, f1, roc_auc, pr_auc, brier,
       use_calibrated AS used_calibration, best_round
FROM model_bundles JOIN {_TEST_QUALITY} USING (outcome)
JOIN (SELECT outcome, max(round_no) AS best_round FROM model_trees GROUP BY ALL) USING (outcome)
"""

CALIBRATE_CURRENT_MODEL = f"""
WITH RECURSIVE {_CALIBRATED}
SELECT row_id, patient_id, p AS current_risk_original_prob, q AS current_risk_calibrated_prob,
       100 * q AS current_risk_calibrated_percent, (q >= 0.5)::INT AS current_risk_prediction
FROM calibrated WHERE outcome = 'current_risk'
"""

CALIBRATE_FUTURE_MODEL = f"""
WITH RECURSIVE {_CALIBRATED}
SELECT 'future_target' AS target, b.brier AS before_brier, a.brier AS after_brier,
       b.brier - a.brier AS brier_improvement, b.roc_auc AS before_roc_auc, a.roc_auc AS after_roc_auc,
       b.log_loss AS before_log_loss, a.log_loss AS after_log_loss,
       b.log_loss - a.log_loss AS log_loss_improvement
FROM {quality("calibrated", "outcome")} b
JOIN {quality("(SELECT outcome, y, q AS p FROM calibrated)", "outcome")} a USING (outcome)
WHERE outcome = 'future'
"""

BEST_BOOSTING_ROUND = f"""
WITH RECURSIVE {model_scores("scores", "training_cohort WHERE data_split = 'validation'")},
staged AS (
    SELECT outcome, round_no, {_LABEL} AS y,
           sum(leaf_value) OVER (PARTITION BY outcome, row_id ORDER BY round_no) AS p
    FROM scores_leaves JOIN training_cohort USING (row_id)),
trace AS (SELECT outcome, round_no, roc_auc FROM {quality("staged", "outcome, round_no")}),
walk AS (
    SELECT outcome, round_no, round_no AS best, roc_auc AS best_auc
    FROM trace WHERE round_no = 1 AND roc_auc IS NOT NULL
    UNION ALL
    SELECT t.outcome, t.round_no, CASE WHEN roc_auc > best_auc THEN t.round_no ELSE best END,
           greatest(roc_auc, best_auc)
    FROM walk w JOIN trace t ON t.outcome = w.outcome AND t.round_no = w.round_no + 1
    WHERE w.round_no - best < 30)
SELECT outcome, round_no, roc_auc AS validation_auc, coalesce(round_no <= last, false) AS is_reached,
       coalesce(round_no = kept, false) AS is_best
FROM trace
LEFT JOIN (SELECT outcome, max(round_no) AS last, max(best) AS kept FROM walk GROUP BY ALL) USING (outcome)
"""

_FACTORS = ", ".join(
    f"('{measure}', {factor}::DOUBLE)" for measure, factor in STRESS_FACTORS.items()
)

STRESS_IMPACT = f"""
WITH RECURSIVE {model_scores("calm", "training_cohort WHERE data_split = 'test'")},
inflated AS (
    SELECT t.row_id, t.outcome, measure, greatest(round_even(t.x * factor, 0), 0) AS total,
           least(greatest(round_even(h.x * factor, 0), 0), total) AS b, total - b AS a
    FROM (VALUES {_FACTORS}) factors(measure, factor)
    JOIN calm_filled t ON t.feature = 'past_' || measure || '_12m'
    JOIN calm_filled h ON h.feature = 'past_b_' || measure AND h.row_id = t.row_id AND h.outcome = t.outcome),
changed AS (
    SELECT row_id, outcome, unnest([total, a, b, b - a, (b - a) / (a + 1)]) AS stressed,
           format(unnest(['past_{{}}_12m', 'past_a_{{}}', 'past_b_{{}}', 'change_{{}}', 'growth_{{}}']), measure)
               AS feature
    FROM inflated),
sicker_filled AS (
    SELECT row_id, outcome, feature, coalesce(stressed, x) AS x
    FROM calm_filled LEFT JOIN changed USING (row_id, outcome, feature)),
{tree_walk("sicker", "sicker_filled", "row_id")}
SELECT outcome, {risk_level("calm.final_prob")} AS level_before, {risk_level("sicker.final_prob")} AS level_after,
       count(*) AS row_count, avg(calm.final_prob) AS mean_prob_before,
       avg(sicker.final_prob) AS mean_prob_after
FROM calm JOIN sicker USING (row_id, outcome) GROUP BY ALL
"""

MONTHLY_MODEL_DECAY = f"""
WITH RECURSIVE {_COHORT}, {FEED}, {model_scores("feed_scores", "feed")},
months AS (
    SELECT outcome, date_trunc('month', snapshot_date)::DATE AS month_start, final_prob AS p, {_LABEL} AS y
    FROM feed_scores JOIN feed USING (row_id) WHERE snapshot_date IS NOT NULL AND y IN (0, 1))
SELECT outcome, month_start, m.row_count, m.mean_prob, m.observed_rate, m.brier, m.roc_auc,
       t.brier AS test_brier, t.roc_auc AS test_roc_auc
FROM {quality("months", "outcome, month_start")} m LEFT JOIN {_TEST_QUALITY} t USING (outcome)
"""
