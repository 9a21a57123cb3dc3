"""Weakly supervised quality classifier that needs no manual labels.

A label model weights the votes of overlapping heuristics across the corpus. Its posteriors are the
soft targets for a logistic regression over hashed word, word-shape and repetition features, which also
scores texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.documents import sample_distinct_texts
from riskloom.llm.linear import SparseRowMatrix, logistic_loss, minimise, sigmoid
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import apply_arrow_kernel, record, with_struct_fields
from riskloom.llm.weak_labels import LabelModel, compute_votes
from riskloom.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    in_repeated_window,
    mix64,
    window_hashes,
)

FEATURE_BITS = 18
EXAMPLE_SCHEMA = "target double, features array<int>, shares array<float>"

# A word's shape preserves punctuation and maps other characters to a class: uppercase, lowercase or digit.
BYTE_SHAPE_TABLE = np.full(256, ord("a"), np.uint64)
BYTE_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
BYTE_SHAPE_TABLE[list(string.digits.encode())] = ord("0")
BYTE_SHAPE_TABLE[list(string.punctuation.encode())] = list(string.punctuation.encode())
SHAPE_LENGTH_BUCKETS = np.array([0, 1, 2, 2, 2, 3], np.uint64)


def _features(texts: pa.Array) -> list[RaggedArray]:
    """Return the hashed feature index of every word, with one array per feature group."""
    words = WordSpans.between_spaces(texts)
    hashes = words.hashes
    shapes = SHAPE_LENGTH_BUCKETS.take(words.lengths, mode="clip")
    for byte_offsets in (
        words.starts.values,
        np.maximum(words.ends - 2, words.starts.values),
        words.ends - 1,
    ):
        shapes = shapes << 8 | BYTE_SHAPE_TABLE.take(words.text.values[byte_offsets])
    shape_bigrams, _ = window_hashes(hashes.holding(shapes), 2)
    repeat_flags = in_repeated_window(hashes, 4).astype(np.uint64)
    feature_groups = (
        hashes.values,
        mix64(shapes),
        shape_bigrams.values,
        mix64(repeat_flags + GOLDEN_GAMMA),
    )
    return [
        hashes.holding((group >> (64 - FEATURE_BITS)).astype(np.int32))
        for group in feature_groups
    ]


def _build_examples(label_model: LabelModel, texts: pa.Array) -> pa.StructArray:
    feature_groups = _features(texts)
    features, counts = RaggedArray.side_by_side(feature_groups).tally()
    frequencies = features.holding(
        (counts / feature_groups[0].sizes[features.owners]).astype(np.float32)
    )
    target = label_model.probability_clean(compute_votes(texts))
    return record(
        target=target, features=features.to_lists(), shares=frequencies.to_lists()
    )


def _fit_scorer(
    l2: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the scorer in the task that holds the bounded sample, and yield only the weights and bias."""
    if sample_batches := list(batches):
        sample = pa.Table.from_batches(sample_batches)
        features = RaggedArray.of_lists(sample["features"])
        frequencies = RaggedArray.of_lists(sample["shares"])
        matrix = SparseRowMatrix(
            features.holding(features.values.astype(np.intp)),
            2**FEATURE_BITS,
            frequencies.values,
        )
        parameters = minimise(
            logistic_loss(matrix, sample["target"].to_numpy(), l2),
            np.zeros(matrix.width + 1),
        )
        yield pa.record_batch({"parameters": [parameters.astype(np.float32).tobytes()]})


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic model where the log-odds that a text is clean are the bias plus the mean feature weight per word."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 10_000,
        max_example_bytes: int = 2**24,
        l2: float = 0.02,
    ) -> QualityClassifier:
        """Fit the label model on all documents, and the scorer on a sample capped by row count and byte size.

        If the corpus is empty or has no low-quality text, the model keeps every text with at least one word.
        """
        label_model = LabelModel.fit(docs)
        example = apply_arrow_kernel(
            docs.sparkSession, partial(_build_examples, label_model), EXAMPLE_SCHEMA
        )
        sample = sample_distinct_texts(
            docs, example, max_examples, max_example_bytes
        ).select("value.*")
        model_rows = sample.mapInArrow(
            partial(_fit_scorer, l2), "parameters binary"
        ).collect()
        parameters = (
            np.frombuffer(model_rows[0].parameters, np.float32)
            if model_rows
            else np.zeros(2**FEATURE_BITS + 1)
        )
        return cls(label_model, parameters[:-1], float(parameters[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns ``score`` (the probability that the full text is clean) and ``kept``.

        Null texts and texts with no words score 0. The ``min_score`` threshold is inclusive. Rows are
        scored independently, so duplicate rows, null ids and empty tables pass through as they are.
        """
        return with_struct_fields(
            docs,
            apply_arrow_kernel(
                docs.sparkSession, self.score_texts, "score double, kept boolean"
            ),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` flags as ``kept``, with their columns unchanged."""
        return (
            self.score(docs.selectExpr("struct(*) AS row", "text"))
            .where("kept")
            .select("row.*")
        )

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        feature_groups = _features(texts)
        word_weights = feature_groups[0].holding(
            sum(self.weights.take(group.values) for group in feature_groups)
        )
        scores = sigmoid(
            self.bias
            + word_weights.reduce(np.add, np.float64)
            / np.maximum(word_weights.sizes, 1)
        ) * (word_weights.sizes > 0)
        return record(score=scores, kept=scores >= self.min_score)
