"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired greedily:
the longest piece with the longest one that still fits. Shorter pieces are then placed using
best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size
depends only on the capacity. Each piece is then assigned a slot by its rank among pieces of the same
length. This is equivalent to packing the whole corpus at once, with no waste at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from riskloom.llm.chunks import TOKENISING_SLICE_BYTES, ChunkTokenizer
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.tasks import TEXT_EXPR, map_slices
from riskloom.operators.frames import (
    aggregate,
    project,
    create_literal_df,
    with_columns,
)
from riskloom.operators.ordered import row_numbers
from riskloom.session import stage

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ChunkTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into ``capacity``-sized pieces (the first may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids``, encoded as little-endian 32-bit integers.

    A null or empty text yields one piece containing only the end id. Every row is a separate document, even
    if it is a duplicate or has a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    rows = project(docs, [], doc_id="bigint(doc_id)", text=TEXT_EXPR)
    return map_slices(
        rows,
        partial(_split_into_pieces, tokenizer, capacity, end_id),
        PIECE_SCHEMA,
        TOKENISING_SLICE_BYTES,
    )


def _split_into_pieces(
    tokenizer: ChunkTokenizer, capacity: int, end_id: int, rows: pa.RecordBatch
) -> pa.RecordBatch:
    encoded = tokenizer.encode(rows["text"])
    ids = RaggedArray(
        np.insert(encoded.values, encoded.bounds[1:], end_id),
        sizes_to_offsets(encoded.sizes + 1),
    )
    n_pieces = -(-ids.sizes // capacity)
    first_lengths = RaggedArray(
        np.repeat(ids.sizes - (n_pieces - 1) * capacity, n_pieces),
        sizes_to_offsets(n_pieces),
    )
    doc_indices = first_lengths.owners
    piece_indices = first_lengths.positions
    lengths = np.where(piece_indices == 0, first_lengths.values, capacity)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_lengths.values + piece_indices * capacity - lengths,
            "length": lengths,
            "ids": RaggedArray(ids.values, sizes_to_offsets(lengths)).to_binary(),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and contiguous.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length
    are assigned slots in order of id and piece number; duplicate pieces each get their own slot.
    """
    rows = stage(
        project(
            pieces,
            ["doc_id", "piece", "length"],
            row="struct(*)",
            serial="monotonically_increasing_id()",
        )
    )
    validated_lengths = project(
        rows, [], length=f"if(length BETWEEN 1 AND {capacity}, length, NULL)"
    )
    histogram = dict(aggregate(validated_lengths, ["length"], n="count(*)").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    # Each length adds at most a few layouts, so the capacity bounds the number of slot rows.
    slots = create_literal_df(
        pieces.sparkSession, _slots(plan_layouts(histogram, capacity)), SLOT_SCHEMA
    )
    ranked = row_numbers(rows, ["length"], ["doc_id", "piece", "serial"], "rank")
    assigned = ranked.join(broadcast(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *(
            col("row")[name].alias(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        ),
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return with_columns(
        parts,
        ids="aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    ).drop("parts")


class SequenceLayout(NamedTuple):
    """A layout shared by a number of ``sequences``: ``runs`` of (length, piece count), with ``gap`` tokens unused."""

    gap: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(
        self, n_sequences: int, length: int, n_pieces: int = 1
    ) -> SequenceLayout:
        return SequenceLayout(
            self.gap - length * n_pieces, n_sequences, (*self.runs, (length, n_pieces))
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan the sequence layouts from a histogram of piece lengths."""
    layouts = sorted(
        _pair_large_pieces(
            {size: n for size, n in histogram.items() if 3 * size > capacity}, capacity
        )
    )
    for length in sorted(
        (size for size in histogram if 3 * size <= capacity), reverse=True
    ):
        _pack_best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_large_pieces(
    remaining: dict[int, int], capacity: int
) -> Iterator[SequenceLayout]:
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        layout = SequenceLayout(capacity, 0).extended(remaining[longest], longest)
        if n_candidates := bisect_right(
            lengths, layout.gap, hi=len(lengths) - (remaining[longest] == 1)
        ):
            best_fit = lengths[n_candidates - 1]
            n_pairs = (
                remaining[longest] // 2
                if best_fit == longest
                else min(remaining[longest], remaining[best_fit])
            )
            layout = layout.extended(n_pairs, best_fit)
        yield layout
        for length, _ in layout.runs:
            remaining[length] -= layout.sequences
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _pack_best_fit(
    layouts: list[SequenceLayout], length: int, n_pieces: int, capacity: int
) -> None:
    """Pack equal-length pieces by best fit, updating ``layouts`` in place and keeping it sorted by gap."""
    while n_pieces:
        index = bisect_left(layouts, (length,))
        is_new = index == len(layouts)
        best_fit = SequenceLayout(capacity, n_pieces) if is_new else layouts.pop(index)
        # A sequence remains the best fit after each piece is added, until it has no room for another.
        per_sequence = min(best_fit.gap // length, n_pieces)
        n_sequences = min(n_pieces // per_sequence, best_fit.sequences)
        insort(layouts, best_fit.extended(n_sequences, length, per_sequence))
        if not is_new and n_sequences < best_fit.sequences:
            insort(
                layouts, best_fit._replace(sequences=best_fit.sequences - n_sequences)
            )
        n_pieces -= n_sequences * per_sequence


def _slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run in each layout, assigning it a rank range among pieces of that length."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + layout.sequences * n_pieces
            yield length, first_rank, next_rank[
                length
            ], n_pieces, first_sequence, offset
            offset += length * n_pieces
        first_sequence += layout.sequences
