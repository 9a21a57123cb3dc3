"""Exact binary classification metrics, computed for any number of groups at once.

The operators take DataFrames with the columns ``prob`` and ``label``. Ranking metrics aggregate to one
row per distinct score, so tied scores share a threshold and tied pairs count as one half.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import OUTCOME_LABELS
from riskloom.functions.numeric import is_probability, ratio_or_zero
from riskloom.functions.risk import PROBABILITY, risk_band
from riskloom.functions.statistics import log_loss_term
from riskloom.functions.syntax import column_list, sql_literal, quote_identifier
from riskloom.operators.frames import aggregate, project, stack, with_columns
from riskloom.operators.ordered import running_totals
from riskloom.session import checkpoint

# Probabilities at or above this threshold are predicted positive.
DECISION_THRESHOLD = 0.5

_ROC_AUC = """try_divide(sum(negatives * (positives_running - positives / 2)),
                         double(sum(positives)) * sum(negatives))"""
_PRECISION_AT_THRESHOLD = "positives_running / (positives_running + negatives_running)"


def prediction(prob: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Return a SQL expression that converts a probability to a 0/1 prediction."""
    return f"int({prob} >= {sql_literal(threshold)})"


def labelled_scores(
    score_log: DataFrame,
    id_columns: Sequence[str] = (),
    outcomes: Mapping[str, str] = OUTCOME_LABELS,
) -> DataFrame:
    """Unpivot a score log into ``outcome``, ``prob`` and ``label``, dropping invalid scores and labels."""
    exprs_by_outcome = {
        outcome: {
            "prob": quote_identifier(f"{outcome}_prob"),
            "label": quote_identifier(label),
        }
        for outcome, label in outcomes.items()
    }
    return stack(score_log, id_columns, "outcome", exprs_by_outcome).where(
        f"{is_probability('prob')} AND label IN (0, 1)"
    )


def score_histogram(
    scores: DataFrame, by: Sequence[str] = (), score: str = "prob"
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, and checkpoint the result."""
    counts = aggregate(
        scores.where("label IN (0, 1)"),
        [*by, score],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
    )
    return checkpoint(counts.withColumnRenamed(score, "score"))


def _cumulative_counts_desc(
    scores: DataFrame, by: Sequence[str], score: str = "prob"
) -> DataFrame:
    counts = {"positives": "positives", "negatives": "negatives"}
    return running_totals(score_histogram(scores, by, score), by, ["-score"], counts)


def additive_metrics(
    prob: str = "prob",
    positives: str = "label",
    negatives: str = "(1 - label)",
    threshold: float = DECISION_THRESHOLD,
) -> dict[str, str]:
    """Return SQL aggregates for metrics that need no ranking: confusion matrix, Brier score and log loss.

    By default each row is one observation; ``positives`` and ``negatives`` may also name count columns.
    """
    is_predicted_positive = f"{prob} >= {sql_literal(threshold)}"

    def mean_loss_expr(positive_loss: str, negative_loss: str) -> str:
        total = f"sum({positives} * {positive_loss} + {negatives} * {negative_loss})"
        return f"try_divide({total}, sum({positives} + {negatives}))"

    return {
        "true_positives": f"sum(if({is_predicted_positive}, {positives}, 0))",
        "false_positives": f"sum(if({is_predicted_positive}, {negatives}, 0))",
        "true_negatives": f"sum(if({is_predicted_positive}, 0, {negatives}))",
        "false_negatives": f"sum(if({is_predicted_positive}, 0, {positives}))",
        "brier": mean_loss_expr(f"pow(1 - {prob}, 2)", f"pow({prob}, 2)"),
        "log_loss": mean_loss_expr(log_loss_term(prob), log_loss_term(f"(1 - {prob})")),
    }


def classification_metrics(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute all classification metrics per group in one pass; select the columns you need.

    Rates with a zero denominator are 0. ``roc_auc`` needs both classes, and ``pr_auc``, the average
    precision, needs at least one positive; otherwise they are null.
    """
    metrics = aggregate(
        _cumulative_counts_desc(scores, by),
        by,
        row_count="coalesce(sum(positives + negatives), 0)",
        positives="coalesce(sum(positives), 0)",
        mean_prob="sum(score * (positives + negatives)) / sum(positives + negatives)",
        roc_auc=_ROC_AUC,
        pr_auc=f"try_divide(sum(positives * ({_PRECISION_AT_THRESHOLD})), sum(positives))",
        **additive_metrics("score", "positives", "negatives", threshold),
    )
    return with_columns(
        metrics,
        observed_rate="try_divide(positives, row_count)",
        accuracy=ratio_or_zero("true_positives + true_negatives", "row_count"),
        **_rates("positives", "row_count - positives"),
    )


def _rates(positives: str, negatives: str) -> dict[str, str]:
    predicted_positives = "true_positives + false_positives"
    return {
        "precision": ratio_or_zero("true_positives", predicted_positives),
        "recall": ratio_or_zero("true_positives", positives),
        "false_positive_rate": ratio_or_zero("false_positives", negatives),
        "f1": ratio_or_zero(
            "2 * true_positives", f"{predicted_positives} + {positives}"
        ),
    }


def roc_auc(
    scores: DataFrame, by: Sequence[str] = (), score: str = "prob"
) -> DataFrame:
    """Compute ROC AUC per group. Scores may be on any scale."""
    return aggregate(_cumulative_counts_desc(scores, by, score), by, roc_auc=_ROC_AUC)


def threshold_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and derived rates at each distinct probability threshold."""
    counts = project(
        _cumulative_counts_desc(scores, by),
        [*by, "positives_total", "negatives_total"],
        threshold="score",
        true_positives="positives_running",
        false_positives="negatives_running",
    )
    return project(
        counts,
        [*by, "threshold", "true_positives", "false_positives"],
        **_rates("positives_total", "negatives_total"),
    )


def reliability(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare predicted and observed risk per risk level, and add each group's expected calibration error."""
    level_stats = aggregate(
        with_columns(scores, risk_level=risk_band("prob", PROBABILITY)),
        [*by, "risk_level"],
        row_count="count(*)",
        mean_prob="avg(prob)",
        observed_rate="avg(label)",
    )
    window = f"OVER (PARTITION BY {column_list(by)})"
    weighted_error = f"sum(row_count * abs(mean_prob - observed_rate)) {window}"
    return with_columns(
        level_stats, calibration_error=f"{weighted_error} / sum(row_count) {window}"
    )


def compare_scores(
    scores: DataFrame, key: str, candidates: Mapping[str, str]
) -> DataFrame:
    """Evaluate several probability columns against the same ``label``, one row per candidate."""
    exprs_by_candidate = {
        name: {"prob": quote_identifier(column)} for name, column in candidates.items()
    }
    return classification_metrics(
        stack(scores, ["label"], key, exprs_by_candidate), [key]
    )


def calibration_summary(
    scores: DataFrame, raw_column: str, calibrated_column: str
) -> DataFrame:
    """Report Brier score, ROC AUC and log loss before and after calibration, in one row."""
    agg_exprs = {}
    for metric in ("brier", "roc_auc", "log_loss"):
        before, after = (
            f"max(if(stage = '{stage}', {metric}, NULL))"
            for stage in ("before", "after")
        )
        agg_exprs |= {f"before_{metric}": before, f"after_{metric}": after}
        if metric != "roc_auc":
            agg_exprs[f"{metric}_improvement"] = f"{before} - {after}"
    stage_metrics = compare_scores(
        scores, "stage", {"before": raw_column, "after": calibrated_column}
    )
    return aggregate(stage_metrics, [], **agg_exprs)
