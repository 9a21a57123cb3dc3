"""Quoting and escaping of identifiers and literals in SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote_identifier, names))


def sql_literal(value: str | float | None) -> str:
    """Format a string, finite number or None as a SQL literal. Floats get a ``D`` suffix to avoid decimal parsing."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark substitutes ${name} even inside quotes, so the dollar sign is escaped too.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    """Combine expressions into an array."""
    return f"array({', '.join(expressions)})"


def double_array(columns: Iterable[str]) -> str:
    """Combine numeric columns into an array of doubles."""
    return f"cast({array_of(f'double({quote_identifier(name)})' for name in columns)} AS array<double>)"


def constant_array(values: Iterable[object], element_type: str) -> str:
    """Encode values as a single array constant, which keeps query planning cheap regardless of length."""
    return f"from_json({sql_literal(json.dumps(list(values)))}, {sql_literal(f'array<{element_type}>')})"
