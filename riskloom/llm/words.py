"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Words up to this length use vectorised hashing in 8-byte blocks; longer words are hashed individually.
LONG_WORD_BYTES = 48
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# (UTF-8 prefix, character length in bytes) for Latin-1, general and CJK punctuation.
MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


def byte_class(chars: str, non_ascii: bool = False) -> np.ndarray:
    """Build a boolean byte lookup table matching the given ASCII characters and, optionally, all non-ASCII bytes."""
    table = np.arange(256) >= (128 if non_ascii else 256)
    table[list(chars.encode())] = True
    return table


LETTER = byte_class(string.ascii_letters, non_ascii=True)
LETTER_OR_DIGIT = LETTER | byte_class(string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    for multiplier in SPLITMIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 29
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text as newline-terminated bytes, so that words cannot span adjacent texts."""
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def byte_class_mask(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes in a byte class, excluding common non-ASCII punctuation."""
    mask = table.take(data)
    for prefix, length in MULTIBYTE_PUNCTUATION:
        offsets = np.flatnonzero(data == prefix[0])
        offsets = offsets[data[offsets + len(prefix) - 1] == prefix[-1]]
        mask[offsets[:, None] + np.arange(length)] = False
    return mask


@dataclass(frozen=True)
class WordSpans:
    """Start and end offsets of each text's words in ``text.values``."""

    text: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
        text = to_terminated_bytes(texts)
        return cls._of_runs(
            text, (text.values != ord(" ")) & (text.values - ord("\t") > 4)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> WordSpans:
        """Split texts into runs of letters and digits."""
        text = to_terminated_bytes(texts)
        return cls._of_runs(text, byte_class_mask(text.values, LETTER_OR_DIGIT))

    @classmethod
    def _of_runs(cls, text: RaggedArray, word_mask: np.ndarray) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            text, RaggedArray(starts, np.searchsorted(starts, text.bounds)), ends
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts.values

    @cached_property
    def hashes(self) -> RaggedArray:
        return self.hashes_of_first(self.lengths)

    def hashes_of_first(self, lengths: np.ndarray) -> RaggedArray:
        """Hash a prefix of each word, with the prefix sizes in bytes given by ``lengths``."""
        starts = self.starts.values
        windows = sliding_uint64(self.text.values)
        hashes = mix64(
            (windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
            ^ (lengths.view(np.uint64) * GOLDEN_GAMMA)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    windows[starts[pending] + offset]
                    & LOW_BYTE_MASKS.take(remaining, mode="clip")
                )
            )
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.text.values[starts[idx] : starts[idx] + lengths[idx]]
            )
        return self.starts.holding(hashes)


def window_hashes(words: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return hashes of sliding ``width``-word windows and a mask of those not truncated by the end of the row."""
    combined = words.values.copy()
    is_complete = np.ones(len(combined), bool)
    for offset in range(1, width):
        is_complete[words.bounds[1:][words.sizes >= offset] - offset] = False
        combined *= GOLDEN_GAMMA
        combined[:-offset] += words.values[offset:] * is_complete[:-offset]
    return words.holding(mix64(combined)), is_complete


def ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words within each row."""
    windows, is_complete = window_hashes(words, width)
    return windows.where(is_complete)


def in_repeated_window(words: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the words covered by a ``width``-word n-gram that is duplicated within its row."""
    windows, is_complete = window_hashes(words, width)
    keys = windows.values + words.owners.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx + 1]] = True
    is_duplicate &= is_complete
    is_covered = is_duplicate.copy()
    for offset in range(1, width):
        is_covered[offset:] |= is_duplicate[:-offset]
    return is_covered


class Vocabulary:
    """Maps a fixed set of hashes to indices in ascending hash order."""

    SIEVE_BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.view(np.uint64))
        self._sieve = np.zeros(2**self.SIEVE_BITS, bool)
        self._sieve[self._slots(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.SIEVE_BITS)).view(np.int64)

    def present(self, rows: RaggedArray) -> RaggedArray:
        """Return the indices of the distinct in-vocabulary hashes in each row."""
        candidates = rows.where(self._sieve.take(self._slots(rows.values))).distinct()
        indices = np.searchsorted(self.hashes, candidates.values).astype(np.int32)
        return candidates.holding(indices).where(
            self.hashes.take(indices, mode="clip") == candidates.values
        )
