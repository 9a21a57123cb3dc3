"""Column types for inputs that need an explicit schema: CSV files and streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskloom.columns import (
    CATEGORY_COLUMNS,
    CLINICAL_COLUMNS,
    KEY_FEATURES,
    COUNT_METRICS,
    PAST_COLUMNS,
    current,
)
from riskloom.functions.syntax import quote_identifier


def feature_types(features: Iterable[str]) -> dict[str, str]:
    """Infer types from feature names: double for rates, bigint for counts, and otherwise int (dummy variables)."""

    def infer_type(name: str) -> str:
        if name.startswith("growth_") or name.endswith(("_ratio", "_density")):
            return "double"
        return "bigint" if name.startswith(("past_", "current_", "change_")) else "int"

    return {name: infer_type(name) for name in features}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in types.items()
    )


# Schema of a raw input snapshot, before a row ID is assigned.
SNAPSHOT_TYPES = {
    "patient_id": "string",
    "snapshot_date": "date",
    "history_window_months": "int",
    "census_tract_geoid": "string",
    "county_fips": "string",
    **dict.fromkeys(CATEGORY_COLUMNS, "string"),
    **feature_types([*PAST_COLUMNS, *map(current, COUNT_METRICS), *CLINICAL_COLUMNS]),
    "label": "string",
}

# Identifying columns shared by the monitoring feed and the score log.
ARRIVAL_TYPES = {
    "row_id": "bigint",
    "received_at": "timestamp",
    "patient_id": "string",
    "snapshot_date": "date",
}

SCORE_LOG_TYPES = {
    **ARRIVAL_TYPES,
    "county_fips": "string",
    **feature_types(KEY_FEATURES),
    "current_risk_prob": "double",
    "future_prob": "double",
    "current_risk": "int",
    "future_target": "int",
}


def feed_types(features: Iterable[str]) -> dict[str, str]:
    """Return the monitoring feed's column types for a job that reads ``features``."""
    return {**ARRIVAL_TYPES, **feature_types(features)}
