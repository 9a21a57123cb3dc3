"""Column names for the patient tables and their modelling roles."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Metrics counted over a 12-month window.
COUNT_METRICS = (
    "encounter_count",
    "inpatient_count",
    "ed_visit_count",
    "outpatient_count",
    "condition_count",
    "chronic_condition_count",
    "medication_count",
    "procedure_count",
    "observation_count",
    "clinical_burden",
    "healthcare_utilization",
)

# No trend features are derived for individual encounter types.
ENCOUNTER_TYPE_METRICS = ("inpatient_count", "ed_visit_count", "outpatient_count")
TREND_METRICS = tuple(
    measure for measure in COUNT_METRICS if measure not in ENCOUNTER_TYPE_METRICS
)


def past_column_name(measure: str) -> str:
    """Return the name of the prior-year column for ``measure``."""
    return f"past_{measure}_12m"


def current(measure: str) -> str:
    """Return the name of the current-year column for ``measure``."""
    return f"current_{measure}_12m"


RATIO_COLUMNS = (
    "past_medication_to_encounter_ratio",
    "past_condition_to_encounter_ratio",
)
PAST_COLUMNS = (*map(past_column_name, COUNT_METRICS), *RATIO_COLUMNS)

# Features monitored for outliers, in the order they appear in alerts.
KEY_FEATURES = (
    "past_chronic_condition_count_12m",
    "past_condition_count_12m",
    "past_medication_count_12m",
    "past_clinical_burden_12m",
    "past_encounter_count_12m",
    "past_healthcare_utilization_12m",
)

# Optional clinical columns for the current year.
CLINICAL_COLUMNS = (
    "current_clinical_concept_count",
    "current_clinical_true_count",
    "current_clinical_observed_count",
    "current_clinical_concept_density",
)

CATEGORY_COLUMNS = ("gender", "state", "county")

METADATA_COLUMNS = (
    "patient_id",
    "snapshot_date",
    "history_window_months",
    "census_tract_geoid",
    "county_fips",
    "data_split",
)

# row_id identifies a source row; rating_no and draw_no distinguish copies made by the rating join and resampling.
ROW_KEY_COLUMNS = ("row_id", "rating_no", "draw_no")

# Maps each monitored outcome to its binary label column. The probability column is ``<outcome>_prob``.
OUTCOME_LABELS = {"current_risk": "current_risk", "future": "future_target"}


def get_row_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that form the row key of ``df``, or an empty list if ``row_id`` is missing."""
    return (
        [name for name in ROW_KEY_COLUMNS if name in df.columns]
        if "row_id" in df.columns
        else []
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df`` in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


@dataclass(frozen=True)
class ColumnRoles:
    """Classifies columns by name to determine which can be used as model features.

    Future outcomes are derived from the current year, so all columns describing or computed from
    that year are excluded by default to prevent target leakage.
    """

    metadata: tuple[str, ...] = (*ROW_KEY_COLUMNS, "received_at", *METADATA_COLUMNS)
    targets: tuple[str, ...] = (
        "future_target",
        "future_high_utilization",
        "future_clinical_deterioration",
        "future_healthcare_escalation",
        "current_risk",
    )
    excluded: tuple[str, ...] = (
        "utilization_index",
        "deterioration_index",
        "escalation_index",
    )
    excluded_prefixes: tuple[str, ...] = ("current_", "synthetic_future_")

    def with_target(self, target: str) -> ColumnRoles:
        """Return a copy with ``target`` added to the targets, so it cannot leak into the features."""
        return replace(self, targets=(*self.targets, target.lower()))

    def role(self, column: str) -> str:
        """Classify a column as ``metadata``, ``target``, ``excluded`` or ``feature`` (case-insensitive)."""
        name = column.lower()
        if name in self.metadata:
            return "metadata"
        if name in self.targets:
            return "target"
        if name in self.excluded or name.startswith(self.excluded_prefixes):
            return "excluded"
        return "feature"

    def features(self, df: DataFrame) -> list[str]:
        """Return the numeric feature columns of ``df`` in schema order."""
        return [
            name for name in get_numeric_columns(df) if self.role(name) == "feature"
        ]


COHORT_ROLES = ColumnRoles()
