"""Spark SQL helpers for matching token sequences within a bounded edit distance.

``units`` holds a line's tokens, separated by single spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.syntax import array_of
from riskloom.operators.frames import project, union_all

# Flags in the two lowest bits of a block hash: which ends of the line may be edited without affecting the block.
OPEN_START, OPEN_END = 1, 2
BOTH_ENDS = OPEN_START | OPEN_END


def block_hashes(units: str, num_tokens: str, max_edits: int) -> str:
    """Build SQL for an array of block hashes. Any two lines within ``max_edits`` share at least one hash.

    Each line is split into ``max_edits + 1`` blocks, so at least one block is unedited. Blocks are
    generated at the widths for both the line's own length and that of its longest possible match.
    Inner blocks are also hashed at every offset the edits could have shifted them to.
    """
    num_blocks = max_edits + 1

    def hash_blocks(width: str) -> list[str]:
        def get_last_block(text: str) -> str:
            return f"substring_index({text}, ' ', -{width})"

        inner = [
            (
                get_last_block(
                    f"substring_index({units}, ' ', {block_number} * {width} + {shift})"
                ),
                BOTH_ENDS,
            )
            for block_number in range(2, num_blocks)
            for shift in range(-max_edits, max_edits + 1)
        ]
        outer = [
            (f"substring_index({units}, ' ', {width})", OPEN_END),
            (get_last_block(units), OPEN_START),
        ]
        return [
            f"(xxhash64({block}) & ~{BOTH_ENDS}) | {open_ends}"
            for block, open_ends in outer + inner
        ]

    base_hashes = hash_blocks(f"int({num_tokens} div {num_blocks})")
    wider_hashes = hash_blocks(f"int({num_tokens} div {num_blocks} + 1)")
    return f"if({num_tokens} % {num_blocks} = 0, {array_of(base_hashes)}, {array_of(base_hashes + wider_hashes)})"


def deletion_variants(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate all variants of each ``line`` with up to ``max_edits`` ``units`` deleted, subject to ``open_ends``.

    A deletion either leaves a gap, representing a substitution, or closes it by shifting later tokens left.
    Returns ``line``, the variant's ``key``, its number of ``closed`` gaps, and the remaining edit budget
    ``spare``. Two lines are within ``max_edits`` if and only if they share a key where one line's ``closed``
    is at most the other's ``spare``.

    A key is the XOR of the (token, position) hashes, so the cost per variant is independent of line length.
    """
    block_width = f"int(size(unit) div {max_edits + 1})"
    shift_deltas = (
        "transform(unit, (u, i) -> xxhash64(u, i - c) ^ xxhash64(u, i - c - 1))"
    )
    unedited_df = project(
        project(lines_df, ["line", "open_ends"], unit="split(units, ' ')"),
        ["line", "unit"],
        key="aggregate(transform(unit, (u, i) -> xxhash64(u, i)), 0L, (key, placed) -> key ^ placed)",
        closed="0",
        spare=str(max_edits),
        first=f"if((open_ends & {OPEN_START}) > 0, 0, {block_width})",
        last=f"size(unit) - 1 - if((open_ends & {OPEN_END}) > 0, 0, {block_width})",
        closing=f"transform(sequence(0, {max_edits - 1}), c -> {_suffix_xors(shift_deltas, 'size(unit)')})",
    )
    variant_dfs = [unedited_df]
    for _ in range(max_edits):
        variant_dfs.append(_expand_deletion_variants(variant_dfs[-1]))
    return union_all(df.select("line", "key", "closed", "spare") for df in variant_dfs)


def _expand_deletion_variants(variants_df: DataFrame) -> DataFrame:
    """Expand each variant with one more deletion at each position from ``first`` to ``last``.

    ``closing[c][i]`` is the XOR delta that shifts tokens from index i onwards left by one, after c earlier shifts.
    """
    gap_key = "key ^ xxhash64(unit[i], i - closed) ^ xxhash64(i - closed)"
    shifted_key = "key ^ closing[closed][i] ^ xxhash64(unit[i], i - closed - 1)"
    deletions = f"transform(sequence(first, last), i -> struct(i, {gap_key} AS with_gap, {shifted_key} AS closed_up))"
    exploded_df = (
        variants_df.where("first <= last")
        .selectExpr("*", f"inline({deletions}) AS (place, with_gap, closed_up)")
        .selectExpr("*", "posexplode(array(with_gap, closed_up)) AS (closes, next_key)")
    )
    return project(
        exploded_df,
        ["line", "unit", "last", "closing"],
        key="next_key",
        closed="closed + closes",
        spare="spare - 1",
        first="place + 1",
    )


def _suffix_xors(values: str, size: str) -> str:
    """Build SQL for the XOR of every suffix of an array, using a scan that doubles its stride at each step."""
    scan_step = "transform(sums, (own, place) -> own ^ coalesce(get(sums, place + shiftleft(1, step)), 0L))"
    return f"aggregate(sequence(0, int(log2({size}))), {values}, (sums, step) -> {scan_step})"


def within_edit_distance(a: str, b: str, max_edits: int) -> str:
    """Build SQL that checks whether two arrays are within ``max_edits``, in linear time (Ukkonen, 1985).

    Tracks the furthest position in ``a`` reachable on each diagonal of the edit distance matrix after each edit.
    """

    def extend_matches(frontier: str) -> str:
        suffixes = f"slice({a}, done + 1, size({a})), slice({b}, done + d - {max_edits} + 1, size({b}))"
        match_length = f"array_position(array_append(zip_with({suffixes}, (x, y) -> x <=> y), false), false) - 1"
        return f"transform({frontier}, (done, d) -> done + int({match_length}))"

    initial_frontier = extend_matches(
        f"transform(sequence(-{max_edits}, {max_edits}), d -> if(d = 0, 0, NULL))"
    )
    next_frontier = extend_matches(
        "transform(reach, (done, d) -> greatest(done + 1, get(reach, d - 1), get(reach, d + 1) + 1))"
    )
    final_frontier = f"aggregate(array_repeat(0, {max_edits}), {initial_frontier}, (reach, edit) -> {next_frontier})"
    return f"(get({final_frontier}, size({b}) - size({a}) + {max_edits}) >= size({a})) IS TRUE"
