"""Test token counts against the underlying tokenizer libraries run on unsplit texts."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models

from riskloom.llm import queries, token_counts
from riskloom.llm.token_counts import TokenCounter, balanced_batches, count_tokens
from tests.helpers import physical_plan, read_pandas
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sorted_rows,
    empty_documents,
    numbered_documents,
    edge_case_documents,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
TOKENIZER_FILES = [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]

# Edge cases at split boundaries: whitespace variants, contractions, special tokens and combining marks.
FRAGMENTS = [
    *"aZ7'.<|> \n\r\t\x0b\x1c\x00\x85\xa0  　́​▁éñΣ漢😀",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " and",
        "2024",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "</s>",
    ),
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=20,
)


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_counter(name):
    return TokenCounter.from_file(_path(name))


@cache
def load_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_splitting_preserves_token_counts(name, texts):
    assert load_counter(name).count(pa.array(texts)).to_pylist() == list(
        map(load_reference_counter(_path(name)), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_encoded_in_small_batches(name, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW_BYTES", 100_000)
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 100)
    counter = TokenCounter.from_file(_path(name))
    batch_sizes = []
    original_encoded_lengths = counter.encoded_lengths
    monkeypatch.setattr(
        counter,
        "encoded_lengths",
        lambda batch: batch_sizes.append(len("".join(batch)))
        or original_encoded_lengths(batch),
    )
    assert counter.count(pa.array([LONG_TEXT])).to_pylist() == [
        load_reference_counter(_path(name))(LONG_TEXT)
    ]
    assert max(batch_sizes) < 2 * token_counts.BATCH_BYTES < len(LONG_TEXT) / 10


def test_batches_are_balanced_by_bytes_not_row_count():
    pieces = ["x" * 50] * 4 + ["y"] * 110
    batches = [batch.to_pylist() for batch in balanced_batches(pa.array(pieces), 160)]
    assert [(len(batch), len("".join(batch))) for batch in batches] == [
        (4, 200),
        (110, 110),
    ]
    assert list(balanced_batches(pa.array([], pa.string()), 160)) == []


def test_preserves_multiword_tokens_and_ignores_saved_truncation_and_padding(tmp_path):
    # Two synthetic tokenizers: one merges across a space, and the other has an added multiword token.
    merging_tokenizer = Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    )
    phrase_tokenizer = Tokenizer.from_file(_path(BYTE_BPE_FILE))
    phrase_tokenizer.add_tokens([AddedToken("a a", rstrip=True)])
    for tokenizer, expected in (
        (merging_tokenizer, [1, 3]),
        (phrase_tokenizer, [1, 2]),
    ):
        tokenizer.enable_truncation(1)
        tokenizer.enable_padding(length=9)
        tokenizer.save(f"{tmp_path}/tokenizer.json")
        actual = TokenCounter.from_file(f"{tmp_path}/tokenizer.json").count(
            pa.array(["a a", "a a a a"])
        )
        assert actual.to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_for_each_edge_case_row(spark, name):
    counts_df = count_tokens(
        edge_case_documents(spark, "n_tokens", "n_bytes", "over_limit"),
        load_counter(name),
        limit=512,
    )
    texts = [(doc_id, text or "") for doc_id, text, _, _ in EDGE_CASE_ROWS]
    expected_counts = [load_reference_counter(_path(name))(text) for _, text in texts]
    expected = [
        (doc_id, len(text.encode()), n, n > 512, "extra")
        for (doc_id, text), n in zip(texts, expected_counts)
    ]
    actual = counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "`a.b`"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_over_limit_is_strict_and_special_token_counts_as_one(spark):
    counts_df = count_tokens(
        numbered_documents(spark, ["a b", "a b c", "a<|endoftext|>"]),
        load_counter(BYTE_BPE_FILE),
        limit=2,
    )
    assert [row[-2:] for row in counts_df.orderBy("doc_id").collect()] == [
        (2, False),
        (3, True),
        (2, False),
    ]
    assert (
        count_tokens(
            empty_documents(spark), load_counter(BYTE_BPE_FILE), limit=2
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_file():
    with pytest.raises(ValueError, match="no tokenizer file"):
        TokenCounter.from_file("ranks.txt")


def test_token_counts_query_matches_reference_without_shuffle(spark, data_dir):
    counts_df = queries.token_counts(spark, data_dir)
    docs = read_pandas(data_dir, "documents")
    expected = dict(
        zip(docs.doc_id, map(load_reference_counter(_path(BYTE_BPE_FILE)), docs.text))
    )
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected
    assert (
        "Exchange" not in physical_plan(counts_df)
        and physical_plan(counts_df).count("ArrowEvalPython") == 1
    )
