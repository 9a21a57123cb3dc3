"""A toxicity classifier regularised against identity-term bias.

Abuse often names its target, so a naive classifier learns to treat identity terms as toxic. To counter
this, labelled sentences with an identity term are paired with copies that name another group, and the
squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on binary word and prefix features, with sparse, non-negative weights.
An insult therefore contributes the same regardless of text length, and padding cannot lower the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, xxhash64

from riskloom.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from riskloom.llm.linear import (
    Objective,
    SparseRowMatrix,
    logistic_loss,
    minimise,
    sigmoid,
)
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.tasks import (
    TEXT_EXPR,
    apply_arrow_kernel,
    count_keys,
    map_slices,
    record,
    with_struct_fields,
)
from riskloom.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Vocabulary,
    WordSpans,
    mix64,
    sliding_uint64,
)
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.session import stage

PREFIX_BYTES = (4, 5, 6, 7)

# A feature is a candidate if its G statistic exceeds this chi-square critical value (p = 0.001).
MIN_CHI_SQUARE = 10.83

# Per-text losses and residuals are rounded to multiples of this step, so their sums do not depend on partitioning.
QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True)
class TrainingConfig:
    """Regularisation settings and the maximum number of labelled rows, which is the only training size limit."""

    max_examples: int = 200_000
    l1: float = 4.0
    l2: float = 0.3
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class CandidateFeatures(NamedTuple):
    """Features with their precision (fraction of matching texts that are toxic) and univariate log odds ratio."""

    vocabulary: Vocabulary
    precision: np.ndarray
    log_odds: np.ndarray


class SwapDeltas(NamedTuple):
    """Distinct feature deltas from identity-term swaps (1 = removed, -1 = added), with the pair count for each."""

    differences: SparseRowMatrix
    pairs: np.ndarray


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic model in which a text's toxicity logit is the bias plus the weights of the features present."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float
    min_score: float = 0.3

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityClassifier:
        """Train on ``docs`` joined to ``labels`` on ``doc_id``, using rows where ``toxic`` is 0 or 1.

        Other labels and null ids are ignored. An id with both labels is treated as toxic, and duplicate
        texts are counted once. Texts and sentences are never truncated. With no training examples,
        every text scores 0.
        """
        examples = _sample_labelled_examples(docs, labels, config.max_examples)
        n_examples, n_toxic = examples.selectExpr(
            "count(*)", "count_if(toxic = 1)"
        ).first()
        candidates = _select_candidate_features(examples, n_examples, n_toxic)
        if not n_examples:
            return cls(candidates.vocabulary, np.zeros(0), -np.inf)

        swap_deltas = _compute_swap_deltas(
            examples, candidates.vocabulary, config.identity_terms
        )
        with _distributed_log_loss(examples, candidates.vocabulary) as log_loss:
            parameters = _fit_weights(
                log_loss, n_examples, swap_deltas, candidates, config
            )
        is_active = parameters[:-1] > 0
        return cls(
            Vocabulary(candidates.vocabulary.hashes[is_active]),
            parameters[:-1][is_active],
            float(parameters[-1]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the full text's toxicity probability) and ``predicted``, replacing columns with those names.

        ``predicted`` is 1 when ``score >= min_score``. Null or empty texts get the lowest score, from the
        bias alone. Rows are processed independently, so duplicate rows, null ids and empty DataFrames are
        passed through.
        """
        return with_struct_fields(
            docs,
            apply_arrow_kernel(
                docs.sparkSession, self.score_texts, "score double, predicted int"
            ),
        )

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        feature_matrix = SparseRowMatrix(
            self.vocabulary.present(_features(texts)), len(self.vocabulary)
        )
        scores = sigmoid(self.bias + feature_matrix.times(self.weights))
        return record(
            score=scores, predicted=(scores >= self.min_score).astype(np.int32)
        )


def _word_features(texts: pa.Array) -> RaggedArray:
    """Return hashes of each text's lower-cased words and word prefixes, one per occurrence."""
    words = WordSpans.alphanumeric(pc.utf8_lower(texts))
    leading_bytes = words.starts.holding(
        sliding_uint64(words.text.values)[words.starts.values]
    )
    feature_arrays = [words.hashes]
    for prefix_length in PREFIX_BYTES:
        longer_words = leading_bytes.where(words.lengths > prefix_length)
        feature_arrays.append(
            longer_words.holding(
                mix64(
                    (longer_words.values & LOW_BYTE_MASKS[prefix_length]) + GOLDEN_GAMMA
                )
            )
        )
    return RaggedArray.side_by_side(feature_arrays)


def _features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct word features, plus the bitwise complement of those that occur more than once."""
    distinct, counts = _word_features(texts).tally()
    return RaggedArray.side_by_side(
        [distinct, distinct.holding(~distinct.values).where(counts > 1)]
    )


def _feature_keys(texts: pa.Array) -> np.ndarray:
    return _features(texts).values


def _count_swap_deltas(
    swaps: IdentityTermSwapper, numbers: dict[int, int], sentences: pa.RecordBatch
) -> pa.RecordBatch:
    """Count swaps, grouped by the feature indices they remove and add. ``numbers`` maps feature hashes to indices."""
    delta_counts = Counter()
    for changes in swaps.changes(sentences["text"]):
        removed, added = [], []
        for feature, count_before, count_after in changes:
            for key, min_count in ((feature, 1), (~feature % 2**64, 2)):
                if key in numbers and (count_before >= min_count) != (
                    count_after >= min_count
                ):
                    (removed if count_before >= min_count else added).append(
                        numbers[key]
                    )
        delta_counts[tuple(sorted(removed)), tuple(sorted(added))] += 1
    schema = pa.schema(
        {
            "lost": pa.list_(pa.int32()),
            "gained": pa.list_(pa.int32()),
            "pairs": pa.int64(),
        }
    )
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, (*delta, n))) for delta, n in delta_counts.items()],
        schema,
    )


def _block(vocabulary: Vocabulary, examples: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise the features and labels of a batch of examples into a single row."""
    feature_indices = vocabulary.present(_features(examples["text"]))
    arrays = {
        "features": feature_indices.values,
        "bounds": feature_indices.bounds,
        "toxic": examples["toxic"].to_numpy(),
    }
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _block_loss(parameters: np.ndarray, block: Row) -> np.ndarray:
    """Return a block's log loss, followed by its gradient with respect to the weights and the bias."""
    feature_indices = RaggedArray(
        np.frombuffer(block.features, np.int32), np.frombuffer(block.bounds, np.int64)
    )
    feature_matrix = SparseRowMatrix(feature_indices, len(parameters) - 1)
    targets = np.frombuffer(block.toxic, np.int32)
    logits = feature_matrix.times(parameters[:-1]) + parameters[-1]
    unrounded = np.array(
        [np.logaddexp(0, logits) - targets * logits, sigmoid(logits) - targets]
    )
    losses, residuals = np.rint(unrounded / QUANTIZATION_STEP) * QUANTIZATION_STEP
    return np.concatenate(
        [[losses.sum()], feature_matrix.transposed_times(residuals), [residuals.sum()]]
    )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the distinct labelled texts for up to ``max_examples`` ids, few enough to broadcast their labels."""
    valid_labels = project(labels, ["doc_id"], toxic="int(toxic)").where(
        "toxic IN (0, 1)"
    )
    matched_labels = aggregate(valid_labels, ["doc_id"], toxic="max(toxic)").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage(project(labelled_docs, ["toxic"], text=TEXT_EXPR).distinct())


def _select_candidate_features(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> CandidateFeatures:
    """Select the features that are significantly over-represented in toxic texts, using a G-test."""
    counts_by_label = count_keys(examples, "string(toxic)", _feature_keys)
    counts = aggregate(
        counts_by_label, ["key"], n="sum(n)", hits="sum(if(label = '1', n, 0))"
    )

    def log_likelihood(hits: str, n: str) -> str:
        return " + ".join(
            f"if(({k}) > 0, ({k}) * ln(({k}) / ({n})), 0)"
            for k in (hits, f"{n} - ({hits})")
        )

    alt_log_likelihood = f"{log_likelihood('hits', 'n')} + {log_likelihood(f'{n_toxic} - hits', f'{n_examples} - n')}"
    g_statistic = f"2 * ({alt_log_likelihood} - ({log_likelihood(str(n_toxic), str(max(n_examples, 1)))}))"
    overrepresented = with_columns(
        counts.where(f"hits * {n_examples} > n * {n_toxic}"), evidence=g_statistic
    )
    significant = (
        overrepresented.where(f"evidence > {MIN_CHI_SQUARE}")
        .select("key", "n", "hits")
        .toArrow()
    )
    significant = significant.take(
        np.argsort(significant["key"].to_numpy().view(np.uint64))
    )

    keys, n, hits = (significant[name].to_numpy() for name in ("key", "n", "hits"))
    odds_present = (hits + 0.5) / (n - hits + 0.5)
    odds_absent = (n_toxic - hits + 0.5) / (n_examples - n - n_toxic + hits + 0.5)
    return CandidateFeatures(
        Vocabulary(keys), hits / (n + 1), np.log(odds_present / odds_absent)
    )


def _compute_swap_deltas(
    examples: DataFrame, vocabulary: Vocabulary, identity_terms: Sequence[Sequence[str]]
) -> SwapDeltas:
    """Count counterfactual pairs by feature delta. Each delta comes from just two terms, so few are distinct."""
    swapper = IdentityTermSwapper(identity_terms, _word_features)
    count_deltas = partial(
        _count_swap_deltas,
        swapper,
        {key: index for index, key in enumerate(vocabulary.hashes.tolist())},
    )
    partial_counts = map_slices(
        swapper.sentences(examples),
        count_deltas,
        "lost array<int>, gained array<int>, pairs long",
    )
    delta_counts = (
        aggregate(partial_counts, ["lost", "gained"], pairs="sum(pairs)")
        .orderBy("lost", "gained")
        .toArrow()
    )

    removed = RaggedArray.of_lists(delta_counts["lost"])
    added = RaggedArray.of_lists(delta_counts["gained"])
    feature_indices = RaggedArray.side_by_side([removed, added])
    signs = np.where(
        feature_indices.positions < removed.sizes[feature_indices.owners], 1.0, -1.0
    )
    return SwapDeltas(
        SparseRowMatrix(feature_indices, len(vocabulary), signs),
        delta_counts["pairs"].to_numpy(),
    )


@contextmanager
def _distributed_log_loss(
    examples: DataFrame, vocabulary: Vocabulary
) -> Iterator[Objective]:
    """Yield the log loss objective over all examples. Features are cached on the executors, which return only sums.

    The cache is an RDD because it is read by many short jobs, and a DataFrame would need query planning for each.
    """
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    blocks_df = map_slices(
        coalesced,
        partial(_block, vocabulary),
        "features binary, bounds binary, toxic binary",
    )
    blocks_rdd = blocks_df.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    empty_matrix = SparseRowMatrix(
        RaggedArray(np.zeros(0, np.int32), sizes_to_offsets([])), len(vocabulary)
    )
    bias_prior = logistic_loss(empty_matrix, np.zeros(0), l2=0.0)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = bias_prior(parameters)
        sums = blocks_rdd.map(partial(_block_loss, parameters)).reduce(np.add)
        return value + sums[0], gradient + sums[1:]

    try:
        yield loss
    finally:
        blocks_rdd.unpersist()


def _fit_weights(
    log_loss: Objective,
    examples: int,
    swaps: SwapDeltas,
    candidates: CandidateFeatures,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the regularised log loss. Counterfactual pairs are normalised to the same total weight as the examples.

    Insults tend to co-occur, so log loss alone would give no single one enough weight to flag a text.
    The L2 penalty therefore shrinks high-precision features towards their univariate log odds ratios,
    while the L1 penalty targets low-precision features.
    """
    n_features = len(candidates.vocabulary)
    prior_weights = candidates.log_odds * candidates.precision**2
    l1 = config.l1 * (1 - candidates.precision)
    pair_weight = config.counterfactual_weight * examples / max(swaps.pairs.sum(), 1)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = log_loss(parameters)
        weights = parameters[:-1]
        deviation = weights - prior_weights
        logit_deltas = swaps.differences.times(weights)
        weighted_deltas = pair_weight * swaps.pairs * logit_deltas
        gradient[:-1] += (
            l1
            + config.l2 * deviation
            + 2 * swaps.differences.transposed_times(weighted_deltas)
        )
        return (
            value
            + l1 @ weights
            + config.l2 / 2 * deviation @ deviation
            + weighted_deltas @ logit_deltas,
            gradient,
        )

    return minimise(
        loss,
        np.zeros(n_features + 1),
        floor=np.append(np.zeros(n_features), -np.inf),
        tolerance=1e-7,
    )
