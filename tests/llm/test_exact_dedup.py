"""Tests for block-based exact deduplication, compared with grouping by full text in Python."""

import hashlib
from collections import defaultdict
from itertools import product

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    empty_documents,
    edge_case_documents,
)

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def _brute_force_dedup(input_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in input_rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


def test_identities_distinguish_texts_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKETS", 1)
    monkeypatch.setattr(exact_dedup, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(exact_dedup, "MAX_FREQUENT", 2)
    short_texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    input_rows = list(
        enumerate(
            [*short_texts, "ABAB", "aÉb", "aéb", "AéB", "ab ", *["abababa"] * 130]
        )
    )
    actual = find_exact_duplicates(
        documents(spark, input_rows), block_bytes=2
    ).collect()
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(
        _brute_force_dedup(input_rows)
    )
    assert len({row.identity for row in actual}) == len(
        {row.text_sha256 for row in actual}
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark, "kept", "identity", "origin", "content")
    actual = find_exact_duplicates(docs, block_bytes=2**18).select(COLUMNS).collect()
    assert sorted_rows(actual) == sorted_rows(_brute_force_dedup(EDGE_CASE_ROWS))


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    input_rows = [
        (1, "same", "x"),
        (3, "SAME", "z"),
        (3, "SAME", "y"),
        (None, "same", "w"),
        (2, None, None),
    ]
    docs = documents(spark, input_rows, "doc_id long, text string, kept string")
    assert sorted_rows(drop_exact_duplicates(docs).collect()) == [
        (2, None, None),
        (3, "SAME", "y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(empty_documents(spark)).select(COLUMNS).collect() == []
