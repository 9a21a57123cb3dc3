"""Top-k retrieval within one index shard, using range maximum queries over its posting lists.

The sum of each query term's maximum impact in an interval is an upper bound on any document's score there.
Sparse tables (Bender and Farach-Colton, 2000) return those maxima in constant time. The search repeatedly
splits the intervals with the highest bounds at the document with the largest impact, and stops when no
bound reaches the current k-th best score. The result is exact.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets

# A table entry packs an impact into the high bits and the hashed document position into the low bits. Hashing
# makes a run of duplicates with tied impacts split near its middle instead of one document at a time.
POSITION_BITS = 24
POSITION_MASK = 2**POSITION_BITS - 1
HASH_MULTIPLIER = 0x9E3779
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**POSITION_BITS)

# All queries advance in lockstep, each splitting up to this many of its top intervals per step.
SPLITS_PER_STEP = 32

# A query's document range ``[start, end)``, its score upper bound and the position to split it at.
INTERVAL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("query", "start", "end", "bound", "pivot")]
)


class SparseTables:
    """Range maximum queries within rows of non-negative numbers. Rows must be sorted by descending length.

    Level j stores the maximum of every 2^j consecutive values, for rows of at least that length.
    """

    def __init__(self, rows: RaggedArray):
        levels, span = [rows.values], 1
        while end := rows.bounds[np.count_nonzero(rows.sizes >= 2 * span)]:
            levels.append(
                np.maximum(
                    levels[-1][: end - 2 * span + 1], levels[-1][span : end - span + 1]
                )
            )
            span *= 2
        self._entries = np.concatenate(levels)
        self._level_starts = sizes_to_offsets(list(map(len, levels)))

    def maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range of the flat values, or 0 if it is empty. Ranges must not span rows."""
        result = np.zeros(starts.shape, np.int64)
        non_empty = ends > starts
        starts, ends = starts[non_empty], ends[non_empty]
        levels = np.frexp(ends - starts)[1] - 1
        offsets = self._level_starts[levels]
        result[non_empty] = np.maximum(
            self._entries[offsets + starts],
            self._entries[offsets + ends - (1 << levels)],
        )
        return result


class ImpactLists:
    """Posting lists, longest first, with ascending document positions (``places``) and their score contributions."""

    def __init__(self, places: RaggedArray, impacts: np.ndarray, n_documents: int):
        self.n_documents = n_documents
        self._addresses = places.owners * n_documents + places.values
        hashed_positions = (
            places.values.astype(np.int64) * HASH_MULTIPLIER & POSITION_MASK
        )
        self._tables = SparseTables(
            places.holding(impacts << POSITION_BITS | hashed_positions)
        )

    def intervals(
        self, queries: RaggedArray, query_ids: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Compute score bounds for the intervals between consecutive ``edges``, which has one row per query id."""
        sizes = queries.sizes[query_ids]
        offsets = sizes_to_offsets(sizes)[:-1]
        list_ids = queries.values[
            np.arange(sizes.sum())
            + np.repeat(queries.bounds[query_ids] - offsets, sizes)
        ]
        postings = np.searchsorted(
            self._addresses,
            list_ids[:, None] * self.n_documents + edges.repeat(sizes, axis=0),
        )
        maxima = self._tables.maxima(postings[:, :-1], postings[:, 1:])
        result = np.empty((len(query_ids), edges.shape[1] - 1), INTERVAL_DTYPE)
        result["query"], result["start"], result["end"] = (
            query_ids[:, None],
            edges[:, :-1],
            edges[:, 1:],
        )
        result["bound"] = np.add.reduceat(maxima >> POSITION_BITS, offsets)
        result["pivot"] = (
            np.maximum.reduceat(maxima, offsets) & POSITION_MASK
        ) * HASH_MULTIPLIER_INVERSE & POSITION_MASK
        return result


def best_first_search(
    posting_lists: ImpactLists, queries: RaggedArray, top_scores: np.ndarray
) -> np.ndarray:
    """Score every document that could be in a query's top k. Each query is a row of posting list indices.

    ``top_scores`` holds each query's current top k scores in ascending order, initially zeros. It is updated
    in place, so results from one shard help prune the next. Returns the scored documents as
    intervals of length one whose bound is their score, including ties with the k-th best.
    """
    query_ids = np.flatnonzero(queries.sizes)
    frontier = posting_lists.intervals(
        queries, query_ids, np.tile([0, posting_lists.n_documents], (len(query_ids), 1))
    ).ravel()
    scored = [frontier[:0]]
    while len(frontier := prune_intervals(frontier, top_scores)):
        frontier, ranks = rank_intervals(frontier, frontier["start"])
        should_split = ranks < SPLITS_PER_STEP
        to_split = frontier[should_split]
        edges = np.column_stack(
            [
                to_split["start"],
                to_split["pivot"],
                to_split["pivot"] + 1,
                to_split["end"],
            ]
        )
        left, pivots, right = posting_lists.intervals(
            queries, to_split["query"], edges
        ).T

        new_scores = np.zeros((len(top_scores), SPLITS_PER_STEP), np.int64)
        new_scores[to_split["query"], ranks[should_split]] = pivots["bound"]
        top_scores[:] = np.sort(np.hstack([top_scores, new_scores]))[
            :, SPLITS_PER_STEP:
        ]
        scored.append(pivots.copy())
        frontier = np.concatenate([frontier[~should_split], left, right])
    return np.concatenate(scored)


def prune_intervals(intervals: np.ndarray, top_scores: np.ndarray) -> np.ndarray:
    """Return the intervals whose bound is positive and at least their query's k-th best score."""
    return intervals[
        intervals["bound"] >= np.maximum(top_scores[intervals["query"], 0], 1)
    ]


def rank_intervals(
    intervals: np.ndarray, tie_breaker: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intervals sorted by query and descending bound, and their zero-based ranks within each query."""
    sorted_intervals = intervals[
        np.lexsort((tie_breaker, -intervals["bound"], intervals["query"]))
    ]
    return (
        sorted_intervals,
        RaggedArray(
            sorted_intervals, sizes_to_offsets(np.bincount(sorted_intervals["query"]))
        ).positions,
    )
