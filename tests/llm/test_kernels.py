"""Tests for the batch kernels and solver against plain Python, and for the shared operator helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.llm import documents as corpus
from riskloom.llm.groups import with_group_aggregates
from riskloom.llm.linear import SparseRowMatrix, logistic_loss, minimise, sigmoid
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import iter_slices
from riskloom.llm.words import Vocabulary, WordSpans, ngrams
from riskloom.operators.frames import project
from tests.helpers import physical_plan, rows
from tests.llm.corpora import documents, numbered_documents

HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "abcdefgh",
    "x" * 47,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


def _to_lists(ragged):
    return [row.tolist() for row in ragged]


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    hashes = ngrams(
        WordSpans.between_spaces(pa.array(["skipped", *texts])[1:]).hashes, ngram_size
    )
    expected = [
        list(zip(*(text.encode().split()[i:] for i in range(ngram_size))))
        for text in texts
    ]
    assert hashes.sizes.tolist() == list(map(len, expected))
    flat_ngrams = sum(expected, [])
    assert (
        len(set(zip(flat_ngrams, hashes.values)))
        == len(set(flat_ngrams))
        == len(set(hashes.values))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6))
def test_ragged_rows_behave_like_lists(lists):
    ragged = RaggedArray.of_lists(pa.array(lists, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    assert [dict(zip(*row)) for row in zip(distinct, distinct.holding(counts))] == list(
        map(Counter, lists)
    )
    assert ragged.reduce(np.add).tolist() == list(map(sum, lists))
    concatenated = RaggedArray.side_by_side([ragged.where(ragged.values > 2), ragged])
    assert concatenated.to_lists().to_pylist() == [
        [x for x in row if x > 2] + row for row in lists
    ]


def test_alphanumeric_words_split_on_any_punctuation():
    actual, expected = WordSpans.alphanumeric(
        pa.array(["«été»—v2.0, “x”。y", "été v2 0 x y"])
    ).hashes
    assert actual.tolist() == expected.tolist()


def test_vocabulary_ignores_unknown_words():
    hashes = WordSpans.between_spaces(pa.array(["a b", "b c b", "", "c"])).hashes
    vocabulary = Vocabulary(hashes[0])
    b_index = int(hashes[0][1] > hashes[0][0])
    assert _to_lists(vocabulary.present(hashes)) == [[0, 1], [b_index], [], []]
    assert _to_lists(Vocabulary(hashes[2]).present(hashes)) == [[]] * 4


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", None, "dddd", "e"])
    assert [(part.start, part.stop) for part in iter_slices(texts, 4)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_solver_recovers_class_proportions_and_respects_lower_bounds():
    has_feature = RaggedArray.of_lists(pa.array([[0]] * 400 + [[]] * 399))
    targets = np.array([1] * 100 + [0] * 300 + [0.5] * 399)
    loss = logistic_loss(SparseRowMatrix(has_feature, 1), targets, l2=0)
    weight, bias = minimise(loss, np.zeros(2), tolerance=1e-12)
    assert sigmoid(np.array([weight + bias, bias])) == pytest.approx(
        [0.25, 0.5], abs=1e-4
    )
    weight, bias = minimise(
        loss, np.zeros(2), floor=np.array([0, -np.inf]), tolerance=1e-12
    )
    assert (weight, sigmoid(bias)) == pytest.approx((0, 0.375), abs=1e-4)


def test_group_aggregates_match_window_results_without_window_operator(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 2) AS key"
    )
    actual = with_group_aggregates(skewed_df, ["key"], ["id"], "n > 1", n="count(*)")
    expected = skewed_df.selectExpr(
        "key", "id", "count(*) OVER (PARTITION BY key) AS n"
    ).where("n > 1")
    assert rows(actual) == rows(expected)
    assert "Window" not in physical_plan(actual)


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
@pytest.mark.usefixtures("as_if_large")
def test_filters_documents_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    duplicates = [(1, "copy", f"{n:02}") for n in range(30)]
    input_rows = [*duplicates, (1, "drop", "x"), (None, "drop", "x"), (None, None, "x")]
    docs = documents(spark, input_rows, "doc_id long, text string, stays string")
    keep_flags = project(docs, [], **corpus.KEY, kept="text IS DISTINCT FROM 'drop'")
    assert rows(corpus.filter_kept_documents(docs, keep_flags)) == [
        (None, None, "x"),
        (1, "copy", "00"),
    ]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    docs = numbered_documents(spark, [str(n % 300) for n in range(900)] + [None])
    sample = corpus.sample_distinct_texts(docs, col("text"), 90, 10**6).collect()
    assert 10 < len(sample) == len(set(sample)) <= 90
    assert (
        corpus.sample_distinct_texts(
            docs.repartition(5), col("text"), 90, 10**6
        ).collect()
        == sample
    )
