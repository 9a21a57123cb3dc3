"""Test the label model on simulated votes and the quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskloom.llm.documents import sample_distinct_texts
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.weak_labels import ABSTAIN, CLEAN, JUNK, LabelModel, compute_votes
from tests.llm.corpora import (
    LONG_TEXT,
    sorted_rows,
    empty_documents,
    numbered_documents,
    edge_case_documents,
    generate_prose,
)


def _generate_low_quality_text(seed):
    """Generate synthetic prose and corrupt it in one of three ways."""
    tokens = generate_prose(seed).split()
    corrupted_variants = [
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens[:15]] * 8,
        tokens[:2] * 60,
    ]
    return " ".join(corrupted_variants[seed % 3])


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        numbered_documents(
            spark,
            [
                *map(generate_prose, range(200)),
                *map(_generate_low_quality_text, range(200, 245)),
            ],
        )
    )


def test_em_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    junk_accuracy = np.array([0.9, 0.55, 0.7, 0.8, 0.6])
    clean_accuracy = np.array([0.95, 0.99, 0.7, 0.9, 0.85])
    is_junk = rng.random((100_000, 1)) < 0.25
    is_correct = rng.random((100_000, 5)) < np.where(
        is_junk, junk_accuracy, clean_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_junk == is_correct, JUNK, CLEAN),
    )
    model = LabelModel.from_votes(*np.unique(votes, axis=0, return_counts=True))
    assert model.junk_share == pytest.approx(0.25, abs=0.01)
    np.testing.assert_allclose(
        [model.accuracy_on_junk, model.accuracy_on_clean],
        [junk_accuracy, clean_accuracy],
        atol=0.02,
    )


def test_labellers_overlap_on_junk_and_abstain_on_short_texts():
    clean_votes, short_votes, *junk_votes = compute_votes(
        pa.array(
            [generate_prose(0), "Just two", *map(_generate_low_quality_text, range(3))]
        )
    ).tolist()
    assert JUNK not in clean_votes and set(short_votes) == {ABSTAIN}
    assert all(votes.count(JUNK) >= 3 for votes in junk_votes)


def test_classifies_held_out_texts_even_when_all_labellers_abstain(classifier):
    clean, junk = [*map(generate_prose, range(300, 340)), generate_prose(0, 6)], [
        *map(_generate_low_quality_text, range(340, 380)),
        "buy### it### now###",
    ]
    predictions = (
        classifier.score_texts(pa.array([*clean, *junk])).field("kept").to_pylist()
    )
    assert predictions == [True] * len(clean) + [False] * len(junk)


def test_detects_junk_at_end_of_long_text(classifier):
    scores = classifier.score_texts(
        pa.array(
            [
                f"{generate_prose(0, 3000)} {' '.join(map(_generate_low_quality_text, range(300)))}"
            ]
        )
    )
    assert scores.field("kept").to_pylist() == [False]


def test_keeps_all_rows_of_clean_corpus(spark):
    docs = numbered_documents(
        spark, [generate_prose(seed, 5 + seed) for seed in range(150)]
    )
    assert QualityClassifier.fit(docs, max_examples=100).keep(docs).count() == 150


def test_sample_size_ignores_duplicates_and_respects_both_limits(spark):
    docs = spark.range(100_000).selectExpr(
        "if(id < 2000, format_string('text %05d', id), 'the copied') AS text"
    )
    limit_cases = [(10_000, 2**24), (500, 2**24), (10_000, 1234)]
    assert [
        sample_distinct_texts(docs, col("text"), *limits).distinct().count()
        for limits in limit_cases
    ] == [2001, 500, 123]


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark, "score", "kept", "draw")
    classifier = QualityClassifier.fit(docs)
    scored_rows = classifier.score(docs).collect()
    assert [row.score for row in scored_rows if not (row.text or "").strip()] == [0] * 4
    assert all(
        row.kept
        for row in scored_rows
        if row.text in (LONG_TEXT, generate_prose(6), generate_prose(9))
    )
    kept_texts = {row.text for row in scored_rows if row.kept}
    expected = [row for row in docs.collect() if row.text in kept_texts]
    assert sorted_rows(classifier.keep(docs).collect()) == sorted_rows(expected)


def test_empty_input(spark):
    classifier = QualityClassifier.fit(empty_documents(spark))
    assert classifier.score(empty_documents(spark)).collect() == []
    assert classifier.score_texts(pa.array(["anything"])).to_pylist() == [
        {"score": 0.5, "kept": True}
    ]
