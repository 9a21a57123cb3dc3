"""Tests for the tokenised chunk cache."""

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import chunks
from tests.llm.corpora import generate_prose


class ByteTokenizer(chunks.ChunkTokenizer):
    """Tokenizer that uses each byte's value as its token id."""

    def __init__(self):
        super().__init__()
        self.seen = Counter()

    def cuts(self, data):
        return data[1:] == ord(" ")

    def encode_chunks(self, uncached_chunks):
        self.seen.update(uncached_chunks)
        return [
            np.frombuffer(chunk, np.uint8).astype(chunks.ID_TYPE).tobytes()
            for chunk in uncached_chunks
        ]


BATCHES = [
    [generate_prose(1), "", generate_prose(2)],
    [""],
    [generate_prose(2), generate_prose(3, 9000)],
    ["z" * 100_000, generate_prose(1)],
    [generate_prose(1)],
]


@pytest.mark.parametrize("cache_bytes", [0, 3000, chunks.CACHE_BYTES])
def test_token_ids_are_independent_of_cache_size(monkeypatch, cache_bytes):
    monkeypatch.setattr(chunks, "CACHE_BYTES", cache_bytes)
    tokenizer = pickle.loads(pickle.dumps(ByteTokenizer()))
    for texts in BATCHES:
        assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == [
            list(text.encode()) for text in texts
        ]


def test_cached_chunks_are_tokenised_only_once():
    tokenizer = ByteTokenizer()
    for texts in BATCHES:
        tokenizer.encode(pa.array(texts))
    assert set(tokenizer.seen.values()) == {1}
