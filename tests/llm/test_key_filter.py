"""Tests for the join key Bloom filter and the operators that use it when attributes are too large to broadcast."""

import pytest

from riskloom.llm import documents as corpus
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.key_filter import BloomFilter
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.session import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_prose,
)


@pytest.mark.parametrize(
    ("max_bytes", "most_let_through"), [(2**20, 0.01), (4096, 0.3)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bytes, most_let_through
):
    bloom_filter = BloomFilter.of(spark.range(10_000), ["id"], 10_000, max_bytes)
    flagged = bloom_filter.mark(spark.range(110_000), "hit")
    true_positives, false_positives = flagged.selectExpr(
        "count_if(hit AND id < 10000)", "count_if(hit AND id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < most_let_through * 100_000
    assert (
        bloom_filter.pages.selectExpr("8 * sum(size(_words))").first()[0] <= max_bytes
    )


def test_null_keys_match_and_empty_filter_matches_nothing(spark):
    keys = documents(spark, [(None, None), (None, "a"), (1, None), (1, None)])
    for members, count in [(keys, 4), (keys.limit(0), 0)]:
        flagged = BloomFilter.of(members, keys.columns, count).mark(keys, "hit")
        assert sorted_rows(flagged.collect()) == sorted_rows(
            (*row, count > 0) for row in keys.collect()
        )


@pytest.mark.parametrize(
    "operator", [dedup_lines, drop_exact_duplicates, drop_near_duplicates]
)
def test_results_are_unchanged_when_broadcast_is_disabled(spark, monkeypatch, operator):
    duplicates = [
        (20 + n, generate_prose(n % 12) + " The end." * (n % 5 == 0), "xx", "c")
        for n in range(30)
    ]
    df = documents(
        spark,
        [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT] + duplicates,
        DOCUMENT_SCHEMA,
    )
    docs = stage(df.selectExpr("*", "1 AS may_match", "2 AS _page", "3 AS row"))
    expected = operator(docs).collect()
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    assert sorted_rows(operator(docs).collect()) == sorted_rows(expected)


def test_most_unmatched_documents_bypass_the_join(spark, monkeypatch):
    join_input_counts = []
    original_join = corpus.salted_left_join

    def counting_join(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(corpus, "salted_left_join", counting_join)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    attributes = docs.where("doc_id < 1000").selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "1 AS fact"
    )
    assert tuple(
        corpus.join_document_attributes(docs, attributes)
        .selectExpr("count(*)", "sum(fact)")
        .first()
    ) == (20_000, 1000)
    assert 1000 <= join_input_counts[0] < 1300
