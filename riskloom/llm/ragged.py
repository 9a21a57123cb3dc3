"""Variable-length rows stored in one flat NumPy array, for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes in a string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow array of numeric lists. Null lists become empty rows and null elements become -1."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lists.flatten().fill_null(-1).to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def side_by_side(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the corresponding rows of the given arrays."""
        offsets = sum(array.bounds for array in arrays)
        values = np.empty(offsets[-1], arrays[0].values.dtype)
        write_offsets = offsets[:-1].copy()
        for array in arrays:
            values[
                np.arange(len(array.values))
                + np.repeat(write_offsets - array.bounds[:-1], array.sizes)
            ] = array.values
            write_offsets += array.sizes
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row offsets and the given values."""
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, ufunc: np.ufunc, dtype: type = np.int64) -> np.ndarray:
        """Reduce each row to a scalar, returning 0 for empty rows."""
        result = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return self.holding(mask).reduce(np.add)

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        np.not_equal(
            sorted_rows.values[1:], sorted_rows.values[:-1], out=is_run_start[1:-1]
        )
        is_run_start[self.bounds] = True
        run_offsets = np.flatnonzero(is_run_start)
        return RaggedArray(
            sorted_rows.values[run_offsets[:-1]],
            np.searchsorted(run_offsets, self.bounds),
        ), np.diff(run_offsets)

    def distinct(self) -> RaggedArray:
        return self.tally()[0]

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )
