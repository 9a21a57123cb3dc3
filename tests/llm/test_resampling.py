"""Test importance resampling against a reference implementation that featurises each document in full."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from riskloom.llm.resampling import ImportanceResampler
from riskloom.llm.segments import HashedNgrams, SegmentedCorpus
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    empty_documents,
    numbered_documents,
    edge_case_documents,
    generate_prose,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_features", "weight", "score", "rank")


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _buckets(text, features):
    tokens = _tokenize(text)
    return [
        zlib.crc32(b" ".join(tokens[start : start + width])) % features.buckets
        for width in range(features.min_words, features.max_words + 1)
        for start in range(len(tokens) - width + 1)
    ]


def brute_force_rank(rows, target_texts, resampler):
    features = resampler.features
    source_counts = Counter(
        bucket for _, text in rows for bucket in _buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in _buckets(text, features)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    scored_rows = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in _buckets(text, features)
        ]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        digest = hashlib.sha256(
            f"{resampler.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored_rows.append(
            [
                doc_id,
                len(_tokenize(text)),
                len(log_ratios),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in scored_rows if row[1] >= resampler.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: resampler.percent * len(eligible) // 100], start=1
    ):
        row[5] = rank
    return sorted_rows(scored_rows)


def _collect_ranked_rows(resampler, docs, target_docs):
    return sorted_rows(
        resampler.rank(docs, target_docs).select(*RESULT_COLUMNS).collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_words", "max_words"), [(1, 1), (1, 2), (2, 4)])
def test_ranking_matches_reference_with_duplicate_short_and_empty_lines(
    spark, min_words, max_words
):
    rng = random.Random(3)
    lines = [
        "",
        "--",
        "One",
        "ÉTÉ été",
        "a_b\r",
        *(" ".join(words(seed, seed)) for seed in range(1, 10)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(150)]
    resampler = ImportanceResampler(
        HashedNgrams(min_words, max_words, buckets=97), percent=30, min_words=10, seed=5
    )
    actual = _collect_ranked_rows(
        resampler,
        numbered_documents(spark, texts),
        numbered_documents(spark, texts[:7]),
    )
    assert actual == brute_force_rank(list(enumerate(texts)), texts[:7], resampler)


def test_duplicate_line_is_featurised_once(spark):
    corpus = SegmentedCorpus(
        numbered_documents(spark, [f"page {n}\nshared footer" for n in range(200)]),
        HashedNgrams(),
    )
    assert Counter(line.occurrences for line in corpus.lines.collect()) == {
        1: 200,
        200: 1,
    }
    assert sum(corpus.bucket_counts()) == 200 * (4 + 3)


def test_scores_every_edge_case_row(spark):
    resampler = ImportanceResampler(percent=80, min_words=1)
    target_texts = [generate_prose(6), None, ""]
    docs = edge_case_documents(spark, "serial", "line", "weight", "score", "rank")
    expected = brute_force_rank(
        [row[:2] for row in EDGE_CASE_ROWS], target_texts, resampler
    )
    assert (
        _collect_ranked_rows(resampler, docs, numbered_documents(spark, target_texts))
        == expected
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, "the same words") for doc_id in range(400)]
    resampler = ImportanceResampler(percent=100, min_words=3)
    expected = brute_force_rank(rows, [], resampler)
    assert len({row[4] for row in expected}) < len(rows)
    assert (
        _collect_ranked_rows(
            resampler, documents(spark, rows[::-1]), empty_documents(spark)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        ImportanceResampler()
        .rank(empty_documents(spark), numbered_documents(spark, ["some words"]))
        .collect()
        == []
    )


def test_sample_favours_target_distribution_and_leaves_rows_intact(spark):
    rng = random.Random(1)
    topics = [words(seed, 30) for seed in range(10)]
    texts = [" ".join(rng.choices(topics[n % 10], k=40)) for n in range(500)]
    sampled_df = ImportanceResampler(HashedNgrams(1, 1, 1000), percent=4).draw(
        numbered_documents(spark, texts), numbered_documents(spark, texts[::10])
    )
    rows = sampled_df.collect()
    assert len(rows) == 20 and all(texts[doc_id] == text for doc_id, text in rows)
    assert sum(doc_id % 10 == 0 for doc_id, _ in rows) >= 14


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="min_words"):
        HashedNgrams(min_words=2, max_words=1)
    with pytest.raises(ValueError, match="percent"):
        ImportanceResampler(percent=101)
