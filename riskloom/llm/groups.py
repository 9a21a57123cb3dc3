"""Salted joins that add group-level values to every row, even for heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.syntax import column_list
from riskloom.operators.frames import aggregate, project, with_columns

NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    spread: Sequence[str],
    having: str = "true",
    /,
    **aggregates: str,
) -> DataFrame:
    """Add aggregates grouped by the non-null keys ``by``, and keep the groups that satisfy ``having``.

    A window would shuffle each group to a single task. Instead, tasks pre-aggregate, and the results
    are joined back on the key and a salt derived from the ``spread`` columns; adaptive query execution
    handles any remaining skew. A bitmask tracks the salts each group uses, so a small group is not
    replicated to every salt bucket. ``df`` is read twice, so pass a scan or a staged table.
    """
    salted = _with_salt(df, spread)
    groups = aggregate(
        salted, by, **aggregates, _used="bit_or(shiftleft(1L, _salt))"
    ).where(having)
    used_salts = f"explode(filter(sequence(0, {NUM_SALT_BUCKETS - 1}), _bit -> getbit(_used, _bit) = 1))"
    return salted.join(
        project(groups, [*by, *aggregates], _salt=used_salts), [*by, "_salt"]
    ).drop("_salt")


def with_group_facts(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` (at most one row per group), salted as in :func:`with_group_aggregates`."""
    salted = _with_salt(df, spread)
    salted_lookup = salted.select(*by, "_salt").distinct().join(lookup_df, list(by))
    return salted.join(salted_lookup, [*by, "_salt"], "left").drop("_salt")


def _with_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    return with_columns(
        df, _salt=f"int(pmod(xxhash64({column_list(spread)}), {NUM_SALT_BUCKETS}))"
    )
