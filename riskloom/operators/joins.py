"""Null-safe equi-joins, with salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions.syntax import quote_identifier
from riskloom.operators.frames import aggregate, materialize_summary, project
from riskloom.session import checkpoint, row_count

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000

# A key gets one extra salt bucket per ROWS_PER_SALT rows, up to MAX_SALTS buckets. Any key outside
# the MAX_HOT_KEYS most frequent holds under 0.1% of the rows and is joined without salting.
ROWS_PER_SALT = 20_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 1024
PROBE_FRACTION = 0.01


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    if not on:
        raise ValueError("A join needs at least one key column.")
    right_aliases = {key: f"_right_{key}" for key in on}
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined.drop(*right_aliases.values())


def salted_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread: Sequence[str] = ()
) -> DataFrame:
    """Left-join two large tables, salting keys that are skewed on either side.

    Rows with a hot key are distributed across salt buckets, and matching rows are replicated to each bucket.
    The salt is a hash of the input partition ID and any ``spread`` columns present on that side, so it is
    stable across task retries. The result equals that of :func:`null_safe_join`. Detecting hot keys takes
    an extra pass over both sides' join keys, so inputs should be scans or checkpoints.
    """
    hot_keys = materialize_summary(_hot_keys(left, right, on))
    if hot_keys.isEmpty():
        return null_safe_join(left, right, on, "left")

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hash_inputs = [
            "spark_partition_id()",
            *(quote_identifier(c) for c in spread if c in df.columns),
        ]
        salt_expr = (
            f"int(pmod(xxhash64({', '.join(hash_inputs)}), coalesce(_{side}_salts, 1)))"
        )
        replicate_expr = f"explode(sequence(0, coalesce(_{other_side}_salts, 1) - 1))"
        return (
            null_safe_join(df, broadcast(hot_keys), on, "left")
            .selectExpr("*", f"{salt_expr} AS _salt_{side}")
            .selectExpr("*", f"{replicate_expr} AS _salt_{other_side}")
        )

    salt_columns = ["_salt_left", "_salt_right"]
    salted_right = project(
        add_salt_columns(right, "right", "left"),
        [*right.columns, *salt_columns],
        _matched="true",
    )
    joined = null_safe_join(
        add_salt_columns(left, "left", "right"),
        salted_right,
        [*on, *salt_columns],
        "left",
    )
    # A key that is hot on the right always matches in some salt bucket, so drop its unmatched replicas.
    return joined.where("_matched OR coalesce(_right_salts, 1) = 1").drop(
        "_matched", "_left_salts", "_right_salts", *salt_columns
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint and left-join ``lookup``, using a broadcast join up to ``max_rows`` and a salted join otherwise."""
    checkpointed = checkpoint(lookup)
    if row_count(checkpointed) <= max_rows:
        return null_safe_join(df, broadcast(checkpointed), on, "left")
    return salted_left_join(df, checkpointed, on, spread)


def _hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Detect hot keys from a sample and estimate the number of salt buckets each needs per side."""

    def salt_count_expr(side: str) -> str:
        estimated_rows = f"count_if(_side = '{side}') / {PROBE_FRACTION}"
        return f"int(least(1 + floor({estimated_rows} / {ROWS_PER_SALT}), {MAX_SALTS}))"

    keys = project(left, on, _side="'left'").unionByName(
        project(right, on, _side="'right'")
    )
    sampled_keys = keys.sample(PROBE_FRACTION, seed=0)
    return (
        aggregate(
            sampled_keys,
            on,
            _left_salts=salt_count_expr("left"),
            _right_salts=salt_count_expr("right"),
        )
        .where("_left_salts > 1 OR _right_salts > 1")
        .orderBy(expr("-_left_salts * _right_salts"))
        .limit(MAX_HOT_KEYS)
    )
