"""Order-dependent operators that handle data skew by splitting large groups across tasks.

A window sorts each group in a single task, and here one patient or one outcome may account for a
third of all rows or more. Rows are therefore range-partitioned into similarly sized segments using
sampled boundary keys. Windows run within segments, with a small correction across boundaries.
Sampling only affects how work is distributed: results are exact for any choice of boundaries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast

from riskloom.functions.draws import KeyedRandom
from riskloom.functions.syntax import (
    column_list,
    constant_array,
    sql_literal,
    quote_identifier,
)
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import null_safe_join
from riskloom.session import row_count

# Tables up to UNCUT_ROWS rows form one segment. Beyond that, the number of segments and their
# size both grow with the square root of the row count: 10^10 rows give about 3,000 segments.
UNCUT_ROWS = 20_000
SEGMENT_ROWS_PER_ROOT = 32
MAX_SEGMENTS = 32_768
SAMPLES_PER_SEGMENT = 16


def search_sorted(
    df: DataFrame,
    column: str,
    sorted_values: Sequence[object],
    output: str,
    side: str = "left",
) -> DataFrame:
    """Add the number of ``sorted_values`` (ascending) that are less than the value of ``column``.

    With ``side="right"`` equal values count too. A null value gives 0. The binary search uses one
    projection per iteration, which keeps it in generated code.
    """
    element_type = df.schema[column].dataType.simpleString()
    comparison = {"left": "<", "right": "<="}[side]
    index = quote_identifier(output)
    df = with_columns(df, **{output: "0"})
    for depth in reversed(range(len(sorted_values).bit_length())):
        pivots = constant_array(
            sorted_values[2**depth - 1 :: 2 ** (depth + 1)], element_type
        )
        step = f"shiftleft({index}, 1) | if(get({pivots}, {index}) {comparison} {quote_identifier(column)}, 1, 0)"
        # Ending with a generator stops Spark from inlining all the steps into a downstream filter.
        df = with_columns(df, **{output: step if depth else f"explode(array({step}))"})
    return df


@dataclass(frozen=True)
class _SegmentBoundaries:
    """Upper-bound sort keys of the segments, and a predicate for rows whose group contains a boundary."""

    sort_key: str
    keys: list[dict]
    in_cut_group: str

    def assign(self, df: DataFrame) -> DataFrame:
        return search_sorted(
            with_columns(df, _key=self.sort_key), "_key", self.keys, "_segment"
        )


def _find_segment_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> _SegmentBoundaries:
    sort_exprs = [*map(quote_identifier, by), *order]
    sort_key = (
        f"struct({', '.join(f'{expr} AS k{i}' for i, expr in enumerate(sort_exprs))})"
    )
    num_rows = row_count(df)
    if num_rows <= UNCUT_ROWS:
        return _SegmentBoundaries(sort_key, [], "false")

    num_segments = min(
        math.ceil(math.sqrt(num_rows) / SEGMENT_ROWS_PER_ROOT), MAX_SEGMENTS
    )
    fraction = sql_literal(num_segments * SAMPLES_PER_SEGMENT / num_rows)
    group_hash = f"xxhash64({column_list(by)})" if by else "0L"
    sample = project(df, [], _key=sort_key, _group=group_hash).where(
        f"{KeyedRandom(['_key']).uniform('segment cuts')} < {fraction}"
    )
    evenly_spaced = f"(_cut, _i) -> (_i + 1) % {SAMPLES_PER_SEGMENT} = 0"
    boundaries = aggregate(
        sample,
        [],
        cuts=f"filter(sort_array(collect_set(struct(_key, _group))), {evenly_spaced})",
    )
    keys, split_groups = boundaries.selectExpr(
        "to_json(cuts._key)", "array_distinct(cuts._group)"
    ).first()
    in_split_group = (
        f"{group_hash} IN ({', '.join(f'{hashed}L' for hashed in split_groups)})"
    )
    return _SegmentBoundaries(
        sort_key, json.loads(keys), in_split_group if split_groups else "false"
    )


def _segment_window_spec(by: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {column_list(['_segment', *by])} ORDER BY {', '.join(order)}"


def with_segments(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a ``segment`` ID that splits each group into small ranges and is non-decreasing in ``order``."""
    return (
        _find_segment_boundaries(df, by, order)
        .assign(df)
        .drop("_key")
        .withColumnRenamed("_segment", "segment")
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Add ``<name>_running`` and ``<name>_total`` for each non-null weight expression.

    The first is the group's cumulative sum, sorted ascending by the ``order`` expressions, which
    must be unique within a group; the second is the group total. ``df`` is read several times, so
    pass a scan or a checkpoint.
    """
    boundaries = _find_segment_boundaries(df, by, order)
    window = _segment_window_spec(by, order)
    frames = {
        "running": "ROWS UNBOUNDED PRECEDING",
        "total": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    }
    sum_specs = {
        f"{name}_{kind}": (name, frame)
        for name in weights
        for kind, frame in frames.items()
    }
    local_sums = with_columns(
        boundaries.assign(df).drop("_key"),
        **{
            out: f"sum({weights[name]}) OVER ({window} {frame})"
            for out, (name, frame) in sum_specs.items()
        },
    )
    if not boundaries.keys:
        return local_sums.drop("_segment")

    # Each boundary adds at most two subtotal rows, so fewer than 2 * MAX_SEGMENTS are broadcast.
    segment_totals = aggregate(
        boundaries.assign(df.where(boundaries.in_cut_group)),
        [*by, "_segment"],
        **{name: f"sum({weight})" for name, weight in weights.items()},
    )
    group_window = (
        f"{f'PARTITION BY {column_list(by)}' if by else ''} ORDER BY _segment"
    )
    segment_offsets = project(
        segment_totals,
        [*by, "_segment"],
        **{
            f"_{out}": f"sum({quote_identifier(name)}) OVER ({group_window} {frame}) - {quote_identifier(name)}"
            for out, (name, frame) in sum_specs.items()
        },
    )
    joined = null_safe_join(
        local_sums, broadcast(segment_offsets), [*by, "_segment"], "left"
    )
    return project(
        joined,
        df.columns,
        **{
            out: f"{quote_identifier(out)} + coalesce({quote_identifier(f'_{out}')}, 0)"
            for out in sum_specs
        },
    )


def row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output: str
) -> DataFrame:
    """Number the rows of each group from 1, sorted ascending by the ``order`` expressions."""
    numbered = running_totals(df, by, order, {"_row": "1L"})
    return project(numbered, df.columns, **{output: "_row_running"})


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the lag of each column within its group, in one shuffle.

    ``order`` lists ascending numeric, boolean or string expressions; tied rows in a group must have
    equal ``columns``. Every boundary is the key of an existing row, which is replicated into the next
    segment to supply its first lag value. ``df`` is read several times, so pass a scan or a checkpoint.
    """
    boundaries = _find_segment_boundaries(df, by, order)
    segmented = boundaries.assign(df)
    boundary_keys = constant_array(
        boundaries.keys, segmented.schema["_key"].dataType.simpleString()
    )
    is_boundary = f"_key <=> get({boundary_keys}, _segment)"
    replicated = segmented.selectExpr(
        "*", f"explode(if({is_boundary}, array(0, 1), array(0))) AS _lent"
    )
    window = _segment_window_spec(by, order)
    lagged = with_columns(
        with_columns(replicated.drop("_key"), _segment="_segment + _lent"),
        **{
            f"previous_{name}": f"lag({quote_identifier(name)}) OVER ({window})"
            for name in columns
        },
    )
    return lagged.where("_lent = 0").drop("_lent", "_segment")


def latest_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return each group's last row by ``order``, with any named aggregates over the whole group.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    payload = column_list(name for name in df.columns if name not in by)
    latest = f"max_by(struct({payload}), struct({', '.join(order)}))"
    aggregated = aggregate(df, by, _latest=latest, **agg_exprs)
    return project(aggregated.selectExpr("*", "_latest.*"), [*df.columns, *agg_exprs])


def top_k(
    df: DataFrame, order: Sequence[str], k: int, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with the row number in ``rank``.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so the size of a group
    does not matter.
    """
    partition_by = f"PARTITION BY {column_list(by)}" if by else ""
    ranked = with_columns(
        df, **{rank: f"row_number() OVER ({partition_by} ORDER BY {', '.join(order)})"}
    )
    return ranked.where(f"{quote_identifier(rank)} <= {k}")


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by ``keys``, nulls last. Put a unique key last to avoid skew from frequent values."""
    return df.orderBy(*(asc_nulls_last(quote_identifier(key)) for key in keys))
