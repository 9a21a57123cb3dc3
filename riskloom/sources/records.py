"""Parallel record boundary detection for CSV files with line breaks in quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside quotes. This module avoids that limit with speculative parsing:

1. Read the files as plain lines, in blocks. A line's state transition is whether it ends inside quotes, for
   each of the two start states. This is quote parity, except that a quote in an unquoted field is a literal.
2. Scan each block from both possible start states and store both results.
3. Run a prefix scan over one summary row per block to resolve its actual start state and record offset.
4. Pass single-line records through. Only the lines of multiline records are shuffled for reassembly.

The files are scanned once, so the result does not depend on how they are split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from riskloom.functions.syntax import sql_literal
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordered import running_totals
from riskloom.session import checkpoint, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match any number of complete fields followed by an unterminated quoted field.
_OPEN_FIELD = '"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD = sql_literal(
    rf'\A(?:(?:{_OPEN_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_FIELD}\z'
)

# Whether a line ends inside quotes when it starts outside them (OPENS) or inside them (STAYS_OPEN).
OPENS = f"""(contains(line, '"') AND line RLIKE {_ENDS_IN_OPEN_FIELD})"""
STAYS_OPEN = (
    f"""(NOT contains(line, '"') OR concat('"', line) RLIKE {_ENDS_IN_OPEN_FIELD})"""
)
HAS_CONTENT = f"line RLIKE {sql_literal(r'[^\x00-\x20]')}"

BLOCK = ["file", "block"]

# Per-line state for one assumed block start: the quote state at each end, and the block's running record count.
_STANDING = "struct<starts_inside: boolean, ends_inside: boolean, begun: bigint>"

# Broadcast up to this many block summaries (about 128 TB of CSV). Larger inputs use a shuffle join.
BROADCAST_BLOCKS = 1_000_000


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines, preserving any trailing carriage return because it is data inside quotes."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. Stops at the first match and does not parse fields."""
    return not _read_lines(spark, path).where(OPENS).isEmpty()


def ends_inside(
    opens: np.ndarray, stays_open: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether each line in a consecutive sequence ends inside quotes.

    A line either resets the quote state to a value independent of its start state, preserves it, or toggles
    it. The end state is therefore the state at the last reset XOR the parity of the toggles since then.
    """
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return (
        np.where(last_reset < 0, starts_inside, (opens ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )


def _compute_quote_states(lines: pa.StructArray, before: dict) -> pa.StructArray:
    """Compute the parser states of consecutive lines, given the state of the preceding line."""
    _, opens, stays_open, has_content = (
        field.to_numpy(zero_copy_only=False) for field in lines.flatten()
    )
    ends = ends_inside(opens, stays_open, before["ends_inside"])
    starts = np.append(before["ends_inside"], ends[:-1])
    record_counts = before["begun"] + np.cumsum(has_content & ~starts)
    return pa.StructArray.from_arrays(
        [starts, ends, record_counts], ["starts_inside", "ends_inside", "begun"]
    )


def _scan_quote_transitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Scan a task's blocks from both start states. Python receives three flags per line instead of its text."""
    block_id, carry = None, {}
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch.field(0)).run_ends.to_pylist()]
        ):
            if batch[start][0] != block_id:
                block_id = batch[start][0]
                carry = {
                    case: {"ends_inside": case == "if_inside", "begun": 0}
                    for case in ("if_outside", "if_inside")
                }
            states = pa.StructArray.from_arrays(
                [
                    _compute_quote_states(batch[start:end], state)
                    for state in carry.values()
                ],
                list(carry),
            )
            carry = states[-1].as_py()
            yield states


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Resolve whether each block ``starts_inside`` quotes and how many records start before it in its file."""
    summaries_df = aggregate(
        lines,
        BLOCK,
        opens="max_by(if_outside.ends_inside, serial)",
        stays_open="max_by(if_inside.ends_inside, serial)",
        records_if_outside="max(if_outside.begun)",
        records_if_inside="max(if_inside.begun)",
    )
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    toggles_df = with_columns(
        summaries_df, flips=f"count_if(opens AND NOT stays_open) {file_window}"
    )
    last_reset_expr = f"coalesce(last(if(opens = stays_open, int(opens) + flips, NULL), true) {file_window}, 0)"
    end_states_df = with_columns(
        toggles_df, ends_inside=f"({last_reset_expr} + flips) % 2 = 1"
    )
    start_states_df = with_columns(
        end_states_df, starts_inside=f"lag(ends_inside, 1, false) {file_window}"
    )
    counts_df = with_columns(
        start_states_df,
        records="if(starts_inside, records_if_inside, records_if_outside)",
    )
    return project(
        counts_df,
        [*BLOCK, "starts_inside", "records"],
        records_before=f"sum(records) {file_window} - records",
        is_cut_off=f"ends_inside AND isnull(lead(block) {file_window})",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw CSV ``record`` without its line terminator, with ``is_header`` marking file headers.

    Data records get a 1-based ``row_no``, ordered by file path and position in the file. Blank lines
    between records are skipped. Raises ``ValueError`` if a file ends inside a quoted field.
    """
    transitions = f"struct(xxhash64(file, block), {OPENS}, {STAYS_OPEN}, {HAS_CONTENT})"
    states = arrow_udf(
        _scan_quote_transitions, f"if_outside {_STANDING}, if_inside {_STANDING}"
    )(expr(transitions))
    scanned_df = _read_lines(spark, path).withColumns(
        {"serial": monotonically_increasing_id(), "ways": states}
    )
    lines_df = stage(scanned_df.select(*BLOCK, "serial", "line", "ways.*"))

    blocks_df = checkpoint(_resolve_block_states(lines_df))
    if truncated_block := blocks_df.where("is_cut_off").first():
        raise ValueError(f"{truncated_block.file} ends inside a quoted field.")
    header_count_expr = "int(records_before = 0 AND records > 0)"
    offsets_df = project(
        running_totals(
            blocks_df, [], BLOCK, {"rows": f"records - {header_count_expr}"}
        ),
        [*BLOCK, "starts_inside", "records_before"],
        row_shift="rows_running - records",
    )
    resolved_df = with_columns(
        lookup_join(lines_df, offsets_df, BLOCK, BROADCAST_BLOCKS, spread=["serial"]),
        standing="if(starts_inside, if_inside, if_outside)",
    )
    numbered_df = project(
        resolved_df.where(f"standing.starts_inside OR {HAS_CONTENT}"),
        [*BLOCK, "serial", "line"],
        is_header="records_before + standing.begun = 1",
        row_no="row_shift + standing.begun",
        is_whole="NOT (standing.starts_inside OR standing.ends_inside)",
    )
    record_keys = ["file", "is_header", "row_no"]
    sorted_lines = "sort_array(collect_list(struct(block, serial, line))).line"
    multiline_df = aggregate(
        numbered_df.where("NOT is_whole"),
        record_keys,
        line=rf"array_join({sorted_lines}, '\n')",
    )
    records_df = (
        numbered_df.where("is_whole")
        .select(*record_keys, "line")
        .union(stage(multiline_df))
    )
    return project(
        records_df,
        record_keys,
        record=r"if(endswith(line, '\r'), left(line, length(line) - 1), line)",
    )
