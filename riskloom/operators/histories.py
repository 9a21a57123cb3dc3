"""Views of each patient's scores over time. Probabilities must be in [0, 1] or null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.risk import PROBABILITY, risk_band
from riskloom.operators.alerts import DEFAULT_RULES, AlertRules, get_history_sort_keys
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.ordered import latest_rows, row_numbers, running_totals, top_k
from riskloom.session import checkpoint


def _drop_incomplete_rows(
    scores: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    non_null_columns = ("patient_id", "snapshot_date", *required_columns)
    return scores.where(" AND ".join(f"isnotnull({name})" for name in non_null_columns))


def latest_scores(
    scores: DataFrame, required_columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the latest row per patient, ignoring rows with a null id, date or any of ``required_columns``."""
    return latest_rows(
        _drop_incomplete_rows(scores, required_columns),
        ["patient_id"],
        get_history_sort_keys(scores),
        **extra_aggs,
    )


def worklist(scores: DataFrame, area_column: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` patients per area, ranked by their latest future risk."""
    projected = scores.select(
        "row_id", "patient_id", "snapshot_date", "future_prob", area_column
    )
    ranked = top_k(
        latest_scores(projected, ["future_prob"]),
        ["future_prob DESC", "patient_id"],
        top_n,
        "list_rank",
        [area_column],
    )
    return project(
        ranked,
        ["patient_id", area_column, "list_rank", "snapshot_date", "future_prob"],
        future_risk_level=risk_band("future_prob", PROBABILITY),
    )


def band_transitions(scores: DataFrame, prob_column: str = "future_prob") -> DataFrame:
    """Count risk level transitions between each patient's consecutive snapshot dates.

    Rows are first deduplicated by patient and date, so the number of dates bounds each window partition.
    """
    daily_scores = aggregate(
        _drop_incomplete_rows(scores, [prob_column]),
        ["patient_id", "snapshot_date"],
        prob=f"max_by({prob_column}, row_id)",
    )
    window = "OVER (PARTITION BY patient_id ORDER BY snapshot_date)"
    transitions = with_columns(
        with_columns(daily_scores, to_level=risk_band("prob", PROBABILITY)),
        from_level=f"lag(to_level) {window}",
        days=f"datediff(snapshot_date, lag(snapshot_date) {window})",
    ).where("isnotnull(from_level)")
    summary = aggregate(
        transitions,
        ["from_level", "to_level"],
        transitions="count(*)",
        mean_days="avg(days)",
    )
    share_expr = (
        "transitions / sum(transitions) OVER (PARTITION BY from_level) AS share"
    )
    return summary.selectExpr(
        "from_level", "to_level", "transitions", share_expr, "mean_days"
    )


def critical_episodes(
    scores: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each patient's consecutive critical rows into numbered episodes.

    Uses gaps-and-islands grouping: critical rows with the same running count of non-critical rows form one episode.
    """
    non_critical_flag = {"calm": f"if({rules.is_critical}, 0, 1)"}
    cumulative = running_totals(
        _drop_incomplete_rows(scores),
        ["patient_id"],
        get_history_sort_keys(scores),
        non_critical_flag,
    )
    episode_aggs = {
        "start_date": "min(snapshot_date)",
        "end_date": "max(snapshot_date)",
        "snapshots": "count(*)",
        "peak_prob": f"max({rules.highest_probability})",
        "is_open": "bool_or(calm_running = calm_total)",
    }
    episodes = aggregate(
        cumulative.where(rules.is_critical),
        ["patient_id", "calm_running"],
        **episode_aggs,
    )
    numbered = row_numbers(
        checkpoint(episodes), ["patient_id"], ["calm_running"], "episode_no"
    )
    return numbered.select("patient_id", "episode_no", *episode_aggs)
