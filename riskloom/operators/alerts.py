"""Patient alerts for feature outliers, risk spikes and critical risk levels.

The operators read one ``<outcome>_prob`` column per outcome, which must be in [0, 1] or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.columns import OUTCOME_LABELS, get_row_key_columns
from riskloom.functions.dates import day_nulls_last
from riskloom.functions.numeric import format_one_decimal, format_plain_number
from riskloom.functions.syntax import array_of, sql_literal, quote_identifier
from riskloom.operators.baselines import FeatureBaseline
from riskloom.operators.frames import aggregate, project, stack, with_columns
from riskloom.operators.ordered import with_previous

FLAG_COLUMNS = ("is_outlier", "is_risk_spike", "is_critical_alert")
DETAIL_COLUMNS = ("outlier_details", "risk_spike_details", "critical_alert_details")
ANY_FLAG = " OR ".join(FLAG_COLUMNS)


@dataclass(frozen=True)
class AlertRules:
    """Outcomes to monitor, in the order they appear in alert details, and the thresholds that must be exceeded."""

    outcomes: Sequence[str] = tuple(OUTCOME_LABELS)
    z_score: float = 3.0
    jump: float = 0.20
    critical: float = 0.80

    @property
    def probabilities(self) -> list[str]:
        return [f"{outcome}_prob" for outcome in self.outcomes]

    @property
    def highest_probability(self) -> str:
        """SQL expression for the row's highest non-null probability."""
        return f"greatest({', '.join(self.probabilities)}, NULL)"

    @property
    def is_critical(self) -> str:
        """SQL predicate that is true if any non-null probability exceeds the critical threshold."""
        return f"coalesce({self.highest_probability} > {sql_literal(self.critical)}, false)"


DEFAULT_RULES = AlertRules()


def get_history_sort_keys(df: DataFrame) -> list[str]:
    """Return the sort keys for a patient's history: date (nulls last), then row key.

    Without a row key, ties are broken by future risk, then the other probabilities, the outlier flag
    and the split. This keeps the ordering independent of the table's physical layout.
    """
    prob_columns = sorted(
        name
        for name in df.columns
        if name.endswith("_prob") and not name.endswith("_raw_prob")
    )
    tiebreakers = dict.fromkeys(
        ["future_prob", *prob_columns, "is_outlier", "data_split"]
    )
    return [
        day_nulls_last("snapshot_date"),
        *(
            get_row_key_columns(df)
            or (name for name in tiebreakers if name in df.columns)
        ),
    ]


def _add_alert_flag(
    df: DataFrame, flag: str, separator: str, checks: Iterable[tuple[str, str]]
) -> DataFrame:
    """Set ``flag`` if any condition is true, and concatenate the matching messages into its details column."""
    checks = list(checks)
    message_exprs = (
        f"if({condition}, {message}, NULL)" for condition, message in checks
    )
    any_condition = " OR ".join(["false", *(condition for condition, _ in checks)])
    details = f"concat_ws({', '.join([sql_literal(separator), *message_exprs])})"
    return with_columns(
        df,
        **{
            flag: f"({any_condition}) IS TRUE",
            DETAIL_COLUMNS[FLAG_COLUMNS.index(flag)]: details,
        },
    )


def zscore_outliers(
    df: DataFrame,
    baseline: Sequence[FeatureBaseline],
    keep_columns: Sequence[str],
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per outlier value, with its z-score and baseline statistics."""
    exprs_by_feature = {
        stats.feature: {
            "feature_value": quote_identifier(stats.feature),
            "baseline_mean": f"double({sql_literal(stats.mean)})",
            "baseline_std": f"double({sql_literal(stats.std)})",
            "z_score": stats.z_score,
        }
        for stats in baseline
    }
    outliers_df = flag_outliers(df, baseline, rules).where("is_outlier")
    return stack(outliers_df, keep_columns, "feature", exprs_by_feature).where(
        f"abs(z_score) > {sql_literal(rules.z_score)}"
    )


def flag_outliers(
    df: DataFrame,
    baseline: Sequence[FeatureBaseline],
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``is_outlier``, ``outlier_details`` and ``outlier_count``."""
    feature_stats = [stats for stats in baseline if stats.feature in df.columns]
    threshold = sql_literal(rules.z_score)
    z_scores = (
        f"cast({array_of(stats.z_score for stats in feature_stats)} AS array<double>)"
    )
    formatted_values = array_of(
        f"concat({sql_literal(f'{s.feature}=')}, {format_plain_number(quote_identifier(s.feature))})"
        for s in feature_stats
    )
    message = f"if(abs(_z) > {threshold}, concat({formatted_values}[_i], ' (Z=', {format_one_decimal('_z')}, ')'), NULL)"
    return with_columns(
        df,
        is_outlier=f"({' OR '.join(['false', *(f'abs({s.z_score}) > {threshold}' for s in feature_stats)])}) IS TRUE",
        outlier_details=f"array_join(transform({z_scores}, (_z, _i) -> {message}), '; ')",
        outlier_count=f"size(filter({z_scores}, _z -> abs(_z) > {threshold}))",
    )


def with_previous_scores(
    scored_df: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Add the probabilities from the patient's previous row, plus ``previous_row_id`` if rows have IDs."""
    lag_columns = [*get_row_key_columns(scored_df)[:1], *rules.probabilities]
    return with_previous(
        scored_df, ["patient_id"], get_history_sort_keys(scored_df), lag_columns
    )


def risk_spikes(
    scored_df: DataFrame, keep_columns: Sequence[str], rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per risk spike with the previous and current probability, excluding null patient IDs."""
    lagged_df = with_previous_scores(scored_df.where("isnotnull(patient_id)"), rules)
    exprs_by_outcome = {
        outcome: {
            "previous_prob": f"previous_{prob}",
            "prob": prob,
            "jump": f"{prob} - previous_{prob}",
        }
        for outcome, prob in zip(rules.outcomes, rules.probabilities)
    }
    changes_df = stack(
        lagged_df, [*keep_columns, "previous_row_id"], "outcome", exprs_by_outcome
    )
    return changes_df.where(f"jump > {sql_literal(rules.jump)}")


def flag_spikes(lagged_df: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_risk_spike`` and ``risk_spike_details``. The input must include the previous scores."""
    checks = []
    for outcome, prob in zip(rules.outcomes, rules.probabilities):
        jump = f"({prob} - previous_{prob})"
        message = f"concat({sql_literal(f'{outcome.upper()} jump: +')}, {format_one_decimal(f'100 * {jump}')}, '%')"
        checks.append(
            (f"(isnotnull(patient_id) AND {jump} > {sql_literal(rules.jump)})", message)
        )
    return _add_alert_flag(lagged_df, "is_risk_spike", " & ", checks)


def flag_critical(scored_df: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_critical_alert`` and ``critical_alert_details``."""
    checks = [
        (
            f"{prob} > {sql_literal(rules.critical)}",
            f"concat({sql_literal(f'{outcome.upper()}=')}, {format_one_decimal(f'100 * {prob}')}, '%')",
        )
        for outcome, prob in zip(rules.outcomes, rules.probabilities)
    ]
    return _add_alert_flag(scored_df, "is_critical_alert", "; ", checks)


def flag_alerts_with_previous_scores(
    lagged_df: DataFrame,
    baseline: Sequence[FeatureBaseline],
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the outlier, spike and critical flags. The input must include the previous scores."""
    return flag_critical(
        flag_spikes(flag_outliers(lagged_df, baseline, rules), rules), rules
    )


def flag_alerts(
    scored_df: DataFrame,
    baseline: Sequence[FeatureBaseline],
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Add the outlier, spike and critical flags to every row of a table scan or checkpointed DataFrame."""
    lagged_df = with_previous_scores(flag_outliers(scored_df, baseline, rules), rules)
    return flag_critical(flag_spikes(lagged_df, rules), rules)


def alert_report(flagged_df: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Filter to rows with at least one alert and select the columns for the care team's report."""
    alert_columns = [
        name for pair in zip(FLAG_COLUMNS, DETAIL_COLUMNS) for name in pair
    ]
    id_columns = [*get_row_key_columns(flagged_df), "patient_id", "snapshot_date"]
    return flagged_df.where(ANY_FLAG).select(
        *id_columns, *rules.probabilities, *alert_columns
    )


def alert_summary(flagged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count audited rows, alerted rows, rows per alert type and distinct alerted patients."""
    return aggregate(
        flagged_df,
        by,
        audited_rows="count(*)",
        alerted_rows=f"count_if({ANY_FLAG})",
        outlier_rows="count_if(is_outlier)",
        spike_rows="count_if(is_risk_spike)",
        critical_rows="count_if(is_critical_alert)",
        alerted_patients=f"count(DISTINCT if({ANY_FLAG}, patient_id, NULL))",
    )


def alert_yield(flagged_df: DataFrame, label: str) -> DataFrame:
    """Compute the observed outcome rate and its lift over the overall rate for each combination of the three flags."""
    counts_df = aggregate(
        flagged_df,
        FLAG_COLUMNS,
        row_count="count(*)",
        labelled_rows=f"count_if({quote_identifier(label)} IN (0, 1))",
        positives=f"count_if({quote_identifier(label)} = 1)",
    )
    rate = "try_divide(positives, labelled_rows)"
    overall_rate = "try_divide(sum(positives) OVER (), sum(labelled_rows) OVER ())"
    return project(
        counts_df,
        [*FLAG_COLUMNS, "row_count", "labelled_rows"],
        observed_rate=rate,
        lift=f"try_divide({rate}, {overall_rate})",
    )
