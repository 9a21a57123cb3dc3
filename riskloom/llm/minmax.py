"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard verification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import record
from riskloom.llm.words import GOLDEN_GAMMA, WordSpans, mix64, window_hashes

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose Jaccard similarity over shingles of ``shingle_words`` words is at least ``min_percent``.

    Signatures are split into an even number of LSH ``bands``. Each band has as many rows as possible
    while keeping the false negative rate at or below ``max_miss`` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.bands < 2
            or self.bands % 2
        ):
            raise ValueError(
                "Shingles need a word, the percent lies in (0, 100], and bands come in pairs."
            )
        if self.miss_probability(1) > self.max_miss:
            raise ValueError(
                f"{self.bands} bands are too few for a similarity of {self.min_percent}%."
            )

    def miss_probability(self, band_rows: int) -> float:
        return (1 - (self.min_percent / 100) ** band_rows) ** self.bands

    @cached_property
    def band_rows(self) -> int:
        return max(
            rows
            for rows in range(1, MAX_BAND_ROWS + 1)
            if self.miss_probability(rows) <= self.max_miss
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words is one shingle."""
        word_hashes = WordSpans.between_spaces(pc.ascii_lower(texts)).hashes
        windows, is_shingle = window_hashes(word_hashes, self.shingle_words)
        is_shingle[word_hashes.bounds[:-1][word_hashes.sizes > 0]] = True
        return windows.where(is_shingle).distinct()

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        return self.shingle_sets(texts).to_lists()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return the signature matrix, with one column per set: its minima under each permutation, then its maxima.

        Two sets collide in a row with probability equal to their Jaccard similarity, and one pass
        over the shingles yields two rows. Each permutation multiplies odd 32-bit integers by an odd factor.
        """
        n_permutations = self.bands * self.band_rows // 2
        factors = _to_odd_uint32(
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        )
        shingles = _to_odd_uint32(sets.values)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        permuted = np.empty_like(shingles)
        min_hashes, max_hashes = extrema = np.zeros(
            (2, n_permutations, len(sets)), np.uint32
        )
        for row, factor in enumerate(factors):
            np.multiply(shingles, factor, out=permuted)
            min_hashes[row, non_empty] = np.minimum.reduceat(permuted, starts)
            max_hashes[row, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * n_permutations, len(sets))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set fingerprint, and LSH bucket for every band."""
        sets = self.shingle_sets(texts)
        bands = self.signatures(sets).reshape(self.bands, self.band_rows, len(sets))
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in range(self.band_rows):
            buckets = mix64(buckets ^ bands[:, row])
        return record(
            n_shingles=sets.sizes,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            buckets=RaggedArray(
                buckets.T.ravel(), np.arange(len(sets) + 1) * self.bands
            ).to_lists(),
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return edges from the tile's single pivot (``asks``) to nodes that match it by exact Jaccard similarity."""
        sets = RaggedArray.of_lists(tile["shingles"])
        nodes = tile["node"].to_numpy()
        [pivot] = np.flatnonzero(tile["asks"].to_numpy())
        pivot_set = np.sort(sets[pivot])
        overlap = sets.count(
            pivot_set.take(np.searchsorted(pivot_set, sets.values), mode="clip")
            == sets.values
        )
        is_similar = 100 * overlap >= self.min_percent * (
            sets.sizes + len(pivot_set) - overlap
        )
        matched_nodes = nodes[is_similar & (nodes != nodes[pivot])]
        return pa.table(
            {"a": np.full_like(matched_nodes, nodes[pivot]), "b": matched_nodes}
        )


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32) | 1
