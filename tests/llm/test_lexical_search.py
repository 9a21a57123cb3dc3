"""Tests for BM25 search, compared with brute-force scoring of every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import lexical_search
from riskloom.llm.lexical_search import Bm25, LexicalIndex
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.range_maxima import ImpactLists, SparseTables, best_first_search
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    empty_documents,
    edge_case_documents,
    generate_prose,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, queries, k, scoring=Bm25()):
    docs = [
        (doc_id, Counter(_tokenize(text))) for doc_id, text in rows if _tokenize(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_tokens = sum(c.total() for _, c in docs)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(_tokenize(text))

    def score_document(terms, term_freqs):
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * term_freqs.total() * len(docs) // total_tokens
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + scoring.k1_tenths * length_norm)
            )
            for term in terms & term_freqs.keys()
        )

    results = []
    for item_id, terms in query_terms.items():
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in docs
            if (score := score_document(terms, term_freqs)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]
    return sorted_rows(results)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 50), min_size=1, max_size=20), min_size=1, max_size=5
    )
)
def test_sparse_tables_return_maximum_of_every_range(lists):
    lists.sort(key=len, reverse=True)
    ragged = RaggedArray(np.concatenate(lists), sizes_to_offsets(list(map(len, lists))))
    spans = zip(ragged.bounds, ragged.bounds[1:])
    ranges = [
        (a, b)
        for start, stop in spans
        for a in range(start, stop + 1)
        for b in range(a, stop + 1)
    ]
    actual = SparseTables(ragged).maxima(*np.array(ranges).T)
    assert actual.tolist() == [max(ragged.values[a:b], default=0) for a, b in ranges]


def _impact_lists(matrix):
    term_indices, doc_indices = np.nonzero(matrix)
    return ImpactLists(
        RaggedArray(doc_indices, sizes_to_offsets(np.bincount(term_indices))),
        matrix[term_indices, doc_indices],
        matrix.shape[1],
    )


def test_upper_bounds_prune_most_documents_and_preserve_top_k():
    rng = np.random.default_rng(0)
    term_probs = np.array([[0.6], [0.3], [0.05], [0.01]])
    matrix = (rng.random((4, 20_000)) < term_probs) * (
        rng.uniform(500, 1000, (4, 20_000)) * -np.log(term_probs)
    )
    matrix = matrix.astype(np.int64)
    top_scores = np.zeros((1, 10), np.int64)
    scored = best_first_search(
        _impact_lists(matrix), RaggedArray(np.arange(4), np.array([0, 4])), top_scores
    )
    assert top_scores[0].tolist() == sorted(matrix.sum(axis=0))[-10:]
    assert scored["bound"].tolist() == matrix.sum(axis=0)[scored["start"]].tolist()
    assert len(scored) < 1000


def test_range_of_duplicates_is_split_in_few_steps(monkeypatch):
    impact_lists = _impact_lists(np.full((1, 3200), 7))
    calls = []
    original_intervals = impact_lists.intervals
    monkeypatch.setattr(
        impact_lists,
        "intervals",
        lambda *args: calls.append(1) or original_intervals(*args),
    )
    scored = best_first_search(
        impact_lists,
        RaggedArray(np.arange(1), np.array([0, 1])),
        np.zeros((1, 5), np.int64),
    )
    assert sorted(scored["start"]) == list(range(3200)) and len(calls) < 200


@pytest.fixture(scope="module")
def skewed_rows():
    """Return documents with Zipf-distributed terms and random ids; a third are duplicates of one text."""
    rng, vocabulary = random.Random(2), words(2, 150)
    weights = [1 / rank for rank in range(1, 151)]
    texts = [
        " ".join(["Every", *rng.choices(vocabulary, weights, k=rng.randrange(60))])
        for _ in range(400)
    ]
    return list(zip(rng.sample(range(-50, 5000), 600), [*texts, *[texts[0]] * 200]))


@pytest.mark.parametrize(
    ("k", "scoring"), [(1, Bm25(0, 0)), (12, Bm25(20, 50)), (1500, Bm25(12, 100))]
)
def test_sharded_index_returns_exact_ranking_with_ties(spark, skewed_rows, k, scoring):
    queries = list(
        enumerate(
            [*(text[:70] for _, text in skewed_rows[:20]), "every EVERY", "unheard"]
        )
    )
    index = LexicalIndex.build(documents(spark, skewed_rows), shard_bytes=9000)
    actual = index.search(documents(spark, queries, ITEM_SCHEMA), k, scoring)
    assert sorted_rows(actual.collect()) == brute_force_search(
        skewed_rows, queries, k, scoring
    )


def test_saved_index_answers_queries_in_multiple_blocks(
    spark, skewed_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BLOCK_SIZE", 50)
    LexicalIndex.build(documents(spark, skewed_rows)).save(f"{tmp_path}/index")
    index = LexicalIndex.load(spark, f"{tmp_path}/index")
    schema = "item_id string, text string"
    queries = [(f"item {doc_id}", text[:70]) for doc_id, text in skewed_rows[:14]]
    actual = index.search(documents(spark, queries, schema), 3)
    assert sorted_rows(actual.collect()) == brute_force_search(skewed_rows, queries, 3)
    with pytest.raises(ValueError, match="distinct terms"):
        index.search(documents(spark, [("long", " ".join(words(1, 60)))], schema), 3)


def test_handles_edge_case_documents_and_queries(spark):
    queries = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, LONG_TEXT),
        (5, generate_prose(9)),
        (5, generate_prose(9)),
        (None, "漢字"),
        (None, "IT'S"),
    ]
    index = LexicalIndex.build(
        edge_case_documents(spark, "serial", "term", "shard", "score"), shard_bytes=100
    )
    actual = index.search(
        documents(spark, queries, ITEM_SCHEMA).selectExpr(
            "*", "1 AS term", "2 AS doc_id", "3 AS rank"
        ),
        6,
    )
    assert sorted_rows(actual.collect()) == brute_force_search(
        [row[:2] for row in EDGE_CASE_ROWS], queries, 6
    )


def test_empty_corpus_or_query_table_returns_no_rows(spark):
    assert (
        LexicalIndex.build(empty_documents(spark))
        .search(documents(spark, [(1, "word")], ITEM_SCHEMA), 3)
        .collect()
        == []
    )
    assert (
        LexicalIndex.build(documents(spark, [(1, "word")]))
        .search(documents(spark, [], ITEM_SCHEMA), 3)
        .collect()
        == []
    )
