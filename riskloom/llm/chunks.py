"""Chunked tokenisation with a per-worker cache of the token ids for each distinct chunk."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import iter_slices

# Larger slices have a higher proportion of duplicate chunks.
TOKENISING_SLICE_BYTES = 2**21

# Approximate cache limit per worker. The newer half is evicted, since frequent chunks tend to be cached first.
CACHE_BYTES = 20 * 2**20
ENTRIES = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})

# Batch size for encoding uncached chunks. Tokenizers need hundreds of bytes of memory per in-flight token.
PORTION_BYTES = 2**15

ID_TYPE = np.dtype("<i4")


class ChunkTokenizer(ABC):
    """Base class for tokenizers whose output is unaffected by splitting at safe boundaries, usually between words."""

    def __init__(self) -> None:
        self._cache = pa.record_batch([[], []], schema=ENTRIES)

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over ``data[1:]`` indicating whether the text can be split before each byte."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Return the token ids for each chunk as little-endian 32-bit integers."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        text = RaggedArray.of_bytes(texts)
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = self.cuts(text.values)
        is_boundary[text.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = RaggedArray(text.values, offsets).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._look_up(chunks.dictionary)
            .cast(pa.large_binary())
            .take(chunks.indices)
        )
        return RaggedArray(
            ids.values.view(ID_TYPE),
            ids.bounds[np.searchsorted(offsets, text.bounds)] // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids for distinct chunks, tokenising and caching any cache misses."""
        while self._cache.nbytes > CACHE_BYTES and len(self._cache):
            self._cache = self._cache[: len(self._cache) // 2]
        # Build the hash table on the chunks (the smaller side) and probe it with the cache entries.
        chunk_indices = (
            pc.index_in(self._cache["chunk"], value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._cache) + np.arange(len(misses))
        uncached_chunks = chunks.take(misses)
        batches = (
            uncached_chunks[batch_slice]
            for batch_slice in iter_slices(uncached_chunks, PORTION_BYTES)
        )
        encoded = (
            pa.record_batch(
                [batch, self.encode_chunks(batch.to_pylist())], schema=ENTRIES
            )
            for batch in batches
        )
        self._cache = pa.concat_batches([self._cache, *encoded])
        return self._cache["ids"].take(cache_indices)
