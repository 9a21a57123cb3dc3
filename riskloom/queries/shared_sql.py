"""DuckDB SQL fragments shared by multiple queries.

The SQL prioritizes readability, using full-table windows and joins, and serves as an independent reference
implementation for the Spark jobs. Most fragments are common table expressions (CTEs) for a ``WITH`` clause.
"""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.columns import KEY_FEATURES

MODEL_FEATURES = "COLUMNS('^(past|change|growth|gender|state)_|^county_[^f]')"

FEED = "feed AS (SELECT DISTINCT ON (row_id) * FROM monitor_feed)"

JOINED = """joined AS (
    SELECT s.* EXCLUDE (label), r.label, r.is_matched IS NOT NULL AS is_matched,
           CASE WHEN r.label IN ('High', 'Very High') THEN 1 ELSE 0 END AS high
    FROM patient_snapshots s
    LEFT JOIN (SELECT *, true AS is_matched FROM risk_labels) r
      ON s.patient_id IS NOT DISTINCT FROM r.patient_id)"""

# Parquet statistics ignore NaN, so DuckDB may skip a range check that would have excluded it.
LOG = """log AS (
    SELECT * REPLACE (
        if(isfinite(current_risk_prob) AND current_risk_prob BETWEEN 0 AND 1, current_risk_prob, NULL)
            AS current_risk_prob,
        if(isfinite(future_prob) AND future_prob BETWEEN 0 AND 1, future_prob, NULL) AS future_prob)
    FROM scored_snapshots)"""

VALID_SCORES = f"""{LOG},
by_outcome AS (
    SELECT *, 'current_risk' AS outcome, current_risk_prob AS p, current_risk AS y FROM log
    UNION ALL SELECT *, 'future', future_prob, future_target FROM log),
usable AS (SELECT * FROM by_outcome WHERE p IS NOT NULL AND y IN (0, 1))"""


def names(values: Iterable[str]) -> str:
    """Format strings as a DuckDB list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def unpivot_columns(source: str, id_cols: str, value_cols: str | Iterable[str]) -> str:
    """Build a subquery that unpivots columns into ``feature``, ``original`` and ``x`` (null unless finite)."""
    cols_expr = (
        value_cols if isinstance(value_cols, str) else f"COLUMNS({names(value_cols)})"
    )
    return f"""(
        SELECT {id_cols}, feature, original, CASE WHEN isfinite(original) THEN original END AS x
        FROM (SELECT {id_cols}, {cols_expr}::DOUBLE FROM {source})
        UNPIVOT INCLUDE NULLS (original FOR feature IN (COLUMNS(* EXCLUDE ({id_cols})))))"""


def percentile_rank(value: str, partition_by: str) -> str:
    """Build a percentile rank expression: the average rank divided by the partition's non-null count."""
    return f"""CASE WHEN {value} IS NOT NULL THEN
        (rank() OVER (PARTITION BY {partition_by} ORDER BY {value} NULLS LAST)
         + (count(*) OVER (PARTITION BY {partition_by}, {value}) - 1) / 2)
        / count({value}) OVER (PARTITION BY {partition_by}) END"""


def risk_level(risk: str, scale: int = 1) -> str:
    """Build an expression that maps a probability, or a percentage if ``scale`` is 100, to a risk level."""
    thresholds = [f"{step * scale / 5}::DOUBLE" for step in range(1, 5)]
    return f"""CASE WHEN {risk} < {thresholds[0]} THEN 'VERY LOW' WHEN {risk} < {thresholds[1]} THEN 'LOW'
        WHEN {risk} < {thresholds[2]} THEN 'MODERATE' WHEN {risk} < {thresholds[3]} THEN 'HIGH'
        ELSE 'VERY HIGH' END"""


def profile(is_current_critical: str, is_future_high: str) -> str:
    """Build an expression for the overall risk profile label."""
    return f"""CASE WHEN {is_current_critical} THEN 'CURRENT CRITICAL RISK' ELSE 'CURRENT LOW RISK' END
        || CASE WHEN {is_future_high} THEN ' & HIGH FUTURE RISK' ELSE ' & LOW FUTURE RISK' END"""


def model_scores(cte_name: str, source: str, id_cols: str = "row_id") -> str:
    """Build CTEs that score rows, unique on ``id_cols``, with both saved models. Requires ``WITH RECURSIVE``."""
    return f"""{cte_name}_filled AS (
    SELECT {id_cols}, outcome, feature, coalesce(x, median) AS x
    FROM {unpivot_columns(source, id_cols, MODEL_FEATURES)}
    JOIN (SELECT outcome, unnest(features) AS feature, unnest(medians) AS median FROM model_bundles)
      USING (feature)),
{tree_walk(cte_name, f"{cte_name}_filled", id_cols)}"""


def tree_walk(cte_name: str, imputed_source: str, id_cols: str) -> str:
    """Build the ``<cte_name>_leaves`` and ``<cte_name>`` (scores) CTEs from imputed features and saved trees."""
    qualified_id_cols = ", ".join(f"w.{key.strip()}" for key in id_cols.split(","))
    return f"""{cte_name}_nodes AS (SELECT outcome, round_no, unnest(nodes, recursive := true) FROM model_trees),
{cte_name}_walk AS (
    SELECT {id_cols}, outcome, round_no, 0 AS node
    FROM (SELECT DISTINCT {id_cols}, outcome FROM {imputed_source}) JOIN model_trees USING (outcome)
    UNION ALL
    SELECT {qualified_id_cols}, w.outcome, w.round_no, CASE WHEN x < threshold THEN left_node ELSE right_node END
    FROM {cte_name}_walk w JOIN {cte_name}_nodes USING (outcome, round_no, node)
    JOIN {imputed_source} USING ({id_cols}, outcome, feature)),
{cte_name}_leaves AS (
    SELECT {id_cols}, outcome, round_no, leaf_value
    FROM {cte_name}_walk JOIN {cte_name}_nodes USING (outcome, round_no, node) WHERE feature IS NULL),
{cte_name} AS (
    SELECT {id_cols}, outcome, base_margin + reached AS margin, 1 / (1 + exp(-margin)) AS raw_prob,
           len([knot FOR knot IN knot_x IF knot <= 1 / (1 + exp(-base_margin - reached))]) AS k,
           CASE WHEN NOT use_calibrated THEN raw_prob
                WHEN k = 0 THEN knot_y[1] WHEN k = len(knot_x) THEN knot_y[k]
                ELSE knot_y[k] + (knot_y[k + 1] - knot_y[k]) / (knot_x[k + 1] - knot_x[k])
                                 * (raw_prob - knot_x[k]) END AS final_prob
    FROM (SELECT {id_cols}, outcome, sum(leaf_value) AS reached FROM {cte_name}_leaves GROUP BY ALL)
    JOIN model_bundles USING (outcome))"""


LOG_LOSS = "-ln(least(greatest(CASE WHEN y = 1 THEN p ELSE 1 - p END, 2 ** -52), 1 - 2 ** -52))"


def quality(source: str, group_cols: str) -> str:
    """Build a subquery that computes evaluation metrics per group from probabilities ``p`` and labels ``y``."""
    return f"""(
    SELECT {group_cols}, count(*) AS row_count, sum(y)::BIGINT AS positives,
           avg(p) AS mean_prob, avg(y) AS observed_rate, avg(((p >= 0.5) = (y = 1))::INT) AS accuracy,
           coalesce(avg(y) FILTER (p >= 0.5), 0) AS precision,
           coalesce(avg((p >= 0.5)::INT) FILTER (y = 1), 0) AS recall,
           coalesce(avg((p >= 0.5)::INT) FILTER (y = 0), 0) AS false_positive_rate,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           (sum(y * mean_rank) - positives * (positives + 1) / 2)
               / nullif(positives * (row_count - positives), 0) AS roc_auc,
           avg(precision_here) FILTER (y = 1) AS pr_auc,
           avg((p - y) ** 2) AS brier, avg({LOG_LOSS}) AS log_loss
    FROM (SELECT {group_cols}, p, y,
                 (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
                 avg(y) OVER (PARTITION BY {group_cols} ORDER BY p DESC) AS precision_here
          FROM {source} WINDOW upward AS (PARTITION BY {group_cols} ORDER BY p))
    GROUP BY {group_cols})"""


def platt(source: str, group_cols: str) -> str:
    """Build the ``platt`` CTE, fitted per group on ``p`` and ``y`` in 25 Newton steps. Requires ``WITH RECURSIVE``."""
    return f"""platt_points AS (
    SELECT {group_cols}, dense_rank() OVER (ORDER BY {group_cols}) AS fit, y, {log_odds("p")} AS x FROM {source}),
newton AS (
    SELECT fit, 0 AS step, 0::DOUBLE AS a, 0::DOUBLE AS b
    FROM platt_points GROUP BY fit HAVING count(DISTINCT y) = 2
    UNION ALL
    SELECT fit, step + 1, a - (bb * ga - ab * gb) / (aa * bb - ab * ab),
           b - (aa * gb - ab * ga) / (aa * bb - ab * ab)
    FROM (SELECT fit, step, a, b, a + sum((q - y) * x) AS ga, sum(q - y) AS gb,
                 1 + sum(q * (1 - q) * x * x) AS aa, sum(q * (1 - q) * x) AS ab, sum(q * (1 - q)) AS bb
          FROM (SELECT *, 1 / (1 + exp(-a * x - b)) AS q
                FROM newton JOIN platt_points USING (fit) WHERE step < 25)
          GROUP BY fit, step, a, b)),
platt AS (
    SELECT {group_cols}, row_count, positives, a AS slope, b AS intercept
    FROM (SELECT {group_cols}, fit, count(*) AS row_count, sum(y)::BIGINT AS positives
          FROM platt_points GROUP BY ALL)
    LEFT JOIN (SELECT * FROM newton WHERE step = 25) USING (fit))"""


def log_odds(prob: str) -> str:
    """Build a log-odds expression, clipping the probability to avoid 0 and 1."""
    clipped = f"least(greatest({prob}, 1e-6), 1 - 1e-6)"
    return f"ln({clipped} / (1 - {clipped}))"


PLATT_PROB = f"1 / (1 + exp(-slope * {log_odds('p')} - intercept))"

# Fits each outcome on the validation rows of `usable`, then calibrates `by_outcome` to produce `mapped`.
# The isotonic fit is the slope of the lower convex hull of cumulative label sum against cumulative row count.
ISOTONIC = """points AS (
    SELECT outcome, p, sum(count(*)) OVER upward AS n, sum(sum(y)) OVER upward AS hits
    FROM usable WHERE data_split = 'validation' GROUP BY outcome, p
    WINDOW upward AS (PARTITION BY outcome ORDER BY p)),
hull AS (
    SELECT DISTINCT outcome, 0::HUGEINT AS n, 0::HUGEINT AS hits, NULL::DOUBLE AS fitted FROM points
    UNION ALL
    SELECT h.outcome, arg_min(v.n, (v.hits - h.hits) / (v.n - h.n)),
           arg_min(v.hits, (v.hits - h.hits) / (v.n - h.n)), min((v.hits - h.hits) / (v.n - h.n))
    FROM hull h JOIN points v ON v.outcome = h.outcome AND v.n > h.n GROUP BY h.outcome),
knots AS (SELECT v.outcome, p, fitted FROM points v ASOF JOIN hull h ON v.outcome = h.outcome AND v.n <= h.n),
mapped AS (
    SELECT s.*, CASE WHEN above.p > below.p
                     THEN below.fitted + (above.fitted - below.fitted) * (s.p - below.p) / (above.p - below.p)
                     ELSE coalesce(below.fitted, above.fitted) END AS calibrated
    FROM (SELECT * FROM by_outcome WHERE p IS NOT NULL) s
    ASOF LEFT JOIN knots below ON s.outcome = below.outcome AND s.p >= below.p
    ASOF LEFT JOIN knots above ON s.outcome = above.outcome AND s.p <= above.p)"""


def kolmogorov_tail(statistic: str) -> str:
    """Build an expression for the asymptotic two-sided Kolmogorov-Smirnov p-value, using the alternating series."""
    series = f"list_sum([2 * (-1) ** (k - 1) * exp(-2 * (k * {statistic}) ** 2) FOR k IN range(1, 200)])"
    return f"CASE WHEN {statistic} < 0.1 THEN 1 WHEN {series} < 1e-300 THEN 0 ELSE {series} END"


# Compares baseline(feature, x) with batches(batch, feature, x) to produce the `psi_bins` and `drift` CTEs.
DRIFT = f"""sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(x) AS n FROM baseline WHERE x IS NOT NULL GROUP BY ALL),
deciles AS (
    SELECT feature, i * 0.1::DOUBLE * (n - 1) AS h, h - floor(h) AS t,
           xs[floor(h)::BIGINT + 1] AS a, xs[ceil(h)::BIGINT + 1] AS b,
           CASE WHEN t < 0.5 THEN a + (b - a) * t ELSE b - (b - a) * (1 - t) END AS edge
    FROM (SELECT *, unnest(range(11)) AS i FROM sorted)),
bins AS (
    SELECT feature, (row_number() OVER upward)::INT AS bin_no,
           CASE WHEN lag(edge) OVER upward IS NOT NULL THEN edge END AS low_edge,
           CASE WHEN lead(edge, 2) OVER upward IS NOT NULL THEN lead(edge) OVER upward END AS high_edge
    FROM (SELECT DISTINCT feature, edge FROM deciles)
    WINDOW upward AS (PARTITION BY feature ORDER BY edge)
    QUALIFY lead(edge) OVER upward IS NOT NULL AND count(*) OVER (PARTITION BY feature) >= 3),
pooled AS (
    SELECT batch, feature, x, count(*) FILTER (is_base) AS in_base, count(*) FILTER (NOT is_base) AS in_batch
    FROM (SELECT batch, feature, x, false AS is_base FROM batches
          UNION ALL
          SELECT batch, feature, x, true
          FROM baseline JOIN (SELECT DISTINCT batch, feature FROM batches) USING (feature))
    WHERE x IS NOT NULL GROUP BY ALL),
sizes AS (
    SELECT batch, feature, sum(in_base)::BIGINT AS n, sum(in_batch)::BIGINT AS m,
           count(*) FILTER (in_batch > 0) AS distinct_values
    FROM pooled GROUP BY ALL),
psi_bins AS (
    SELECT s.batch, s.feature, bin_no, low_edge, high_edge,
           coalesce(sum(in_base), 0)::BIGINT AS baseline_rows, coalesce(sum(in_batch), 0)::BIGINT AS batch_rows,
           coalesce(nullif(baseline_rows, 0) / n, 1e-6) AS b, coalesce(nullif(batch_rows, 0) / m, 1e-6) AS c,
           (c - b) * ln(c / b) AS contribution
    FROM sizes s JOIN bins USING (feature)
    LEFT JOIN pooled v ON v.batch = s.batch AND v.feature = s.feature
     AND x >= coalesce(low_edge, '-inf'::DOUBLE) AND x < coalesce(high_edge, 'inf'::DOUBLE)
    WHERE distinct_values >= 2 GROUP BY s.batch, s.feature, bin_no, low_edge, high_edge, n, m),
gaps AS (
    SELECT batch, feature,
           abs(sum(in_base) OVER upward / nullif(n, 0) - sum(in_batch) OVER upward / nullif(m, 0)) AS gap
    FROM pooled JOIN sizes USING (batch, feature)
    WINDOW upward AS (PARTITION BY batch, feature ORDER BY x)),
drift AS (
    SELECT *, {kolmogorov_tail("scaled")} AS ks_pvalue,
           CASE WHEN psi > 0.25 THEN 'CRITICAL' WHEN psi > 0.10 THEN 'WARNING' ELSE 'STABLE' END AS status
    FROM (SELECT batch, feature, coalesce(n, 0) AS baseline_rows, coalesce(m, 0) AS batch_rows,
                 coalesce(total, 0) AS psi, ks_stat, ks_stat * sqrt(n * m / (n + m)) AS scaled
          FROM (SELECT DISTINCT batch, feature FROM batches)
          LEFT JOIN sizes USING (batch, feature)
          LEFT JOIN (SELECT batch, feature, sum(contribution) AS total FROM psi_bins GROUP BY ALL)
            USING (batch, feature)
          LEFT JOIN (SELECT batch, feature, max(gap) AS ks_stat FROM gaps GROUP BY ALL) USING (batch, feature)))"""


def alert_flags(scored_source: str, train_source: str) -> str:
    """Build the ``outliers`` and ``flagged`` CTEs. ``scored_source`` must be unique on dataset and row_id."""

    def build_details_expr(
        message_template: str, col_template: str, threshold: str, separator: str
    ) -> str:
        case_exprs = (
            f"CASE WHEN {col_template.format(outcome)} > {threshold}::DOUBLE "
            f"THEN printf('{outcome.upper()}{message_template}', 100 * {col_template.format(outcome)}) END"
            for outcome in ("current_risk", "future")
        )
        return f"concat_ws('{separator}', {', '.join(case_exprs)})"

    return f"""outliers AS (
    SELECT *, (x - baseline_mean) / nullif(baseline_std, 0) AS z_score
    FROM {unpivot_columns(scored_source, "dataset, row_id", KEY_FEATURES)}
    JOIN (SELECT feature, avg(x) AS baseline_mean, stddev_samp(x) AS baseline_std
          FROM {unpivot_columns(f"{train_source} WHERE data_split = 'train'", "row_id", KEY_FEATURES)} GROUP BY ALL)
      USING (feature)
    WHERE abs(z_score) > 3),
jumps AS (
    SELECT *, lag(row_id) OVER history AS previous_row_id,
           CASE WHEN patient_id IS NOT NULL
                THEN current_risk_prob - lag(current_risk_prob) OVER history END AS current_risk_jump,
           CASE WHEN patient_id IS NOT NULL THEN future_prob - lag(future_prob) OVER history END AS future_jump
    FROM {scored_source}
    WINDOW history AS (PARTITION BY dataset, patient_id ORDER BY snapshot_date NULLS LAST, row_id)),
flagged AS (
    SELECT *, coalesce(found, '') AS outlier_details, outlier_details <> '' AS is_outlier,
           {build_details_expr(" jump: +%.1f%%", "{}_jump", "0.2", " & ")} AS risk_spike_details,
           risk_spike_details <> '' AS is_risk_spike,
           {build_details_expr("=%.1f%%", "{}_prob", "0.8", "; ")} AS critical_alert_details,
           critical_alert_details <> '' AS is_critical_alert,
           is_outlier OR is_risk_spike OR is_critical_alert AS is_alerted
    FROM jumps
    LEFT JOIN (SELECT dataset, row_id, count(*)::INT AS outlier_count,
                      string_agg(printf('%s=%d (Z=%.1f)', feature, x::BIGINT, z_score), '; '
                                 ORDER BY list_position({names(KEY_FEATURES)}, feature)) AS found
               FROM outliers GROUP BY ALL) USING (dataset, row_id))"""


FLAGGED_LOG = f"""{LOG}, logged AS (SELECT *, 'log' AS dataset FROM log), {alert_flags("logged", "log")}"""

# Scores the cohort and the feed with both saved models and adds alert flags. Requires WITH RECURSIVE.
MONITORED = f"""{FEED},
datasets AS (
    SELECT *, 'test_dataset' AS dataset FROM training_cohort
    UNION ALL BY NAME SELECT *, 'drifted_dataset' AS dataset FROM feed),
{model_scores("scores", "datasets", "dataset, row_id")},
scored AS (
    SELECT * FROM datasets
    JOIN (SELECT dataset, row_id, max(final_prob) FILTER (outcome = 'current_risk') AS current_risk_prob,
                 max(final_prob) FILTER (outcome = 'future') AS future_prob
          FROM scores GROUP BY ALL) USING (dataset, row_id)),
{alert_flags("scored", "training_cohort")}"""

ALERT_COLUMNS = """row_id, patient_id, snapshot_date, current_risk_prob, future_prob, is_outlier,
    outlier_details, is_risk_spike, risk_spike_details, is_critical_alert, critical_alert_details"""
