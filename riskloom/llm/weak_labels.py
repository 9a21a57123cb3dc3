"""Weak supervision for text quality: heuristic labelling functions and a label model that estimates their accuracy."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.linear import sigmoid
from riskloom.llm.tasks import apply_arrow_kernel
from riskloom.llm.words import LETTER, WordSpans, byte_class, in_repeated_window

JUNK, ABSTAIN, CLEAN = -1, 0, 1

# Each labeller votes clean if its metric is <= the first threshold, junk if >= the second, and abstains otherwise.
LABELLER_THRESHOLDS = {
    "symbols_per_word": (0.05, 0.3),
    "capitals_per_letter": (0.2, 0.6),
    "words_without_letters": (0.1, 0.3),
    "words_ending_in_two_marks": (0.05, 0.3),
    "words_in_repeated_phrases": (0.3, 0.6),
    "words_repeating_the_last": (0.05, 0.3),
    "share_of_commonest_word": (0.15, 0.3),
    "lack_of_variety": (0.15, 0.3),
    "lack_of_short_plain_words": (0.85, 0.97),
}
MIN_WORDS_TO_VOTE = 8

SYMBOL = byte_class("!#$%&*+<=>@\\^_`{|}~")
PUNCTUATION = byte_class(string.punctuation)
PLACE_VALUES = 3 ** np.arange(len(LABELLER_THRESHOLDS))

# Prior labeller accuracy on junk and on clean text, weighted by a pseudo-count of PRIOR_VOTES.
# The prior prevents label switching, even in a corpus without junk.
PRIOR_ACCURACY = (0.6, 0.98)
PRIOR_VOTES = 20
PRIOR_JUNK_SHARE = 0.1
EM_TOLERANCE = 1e-7


def compute_votes(texts: pa.Array) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller. All abstain on very short texts."""
    words = WordSpans.between_spaces(texts)
    metrics = _compute_text_metrics(words)
    votes = [
        np.select(
            [metrics[name] <= clean_max, metrics[name] >= junk_min],
            [CLEAN, JUNK],
            ABSTAIN,
        )
        for name, (clean_max, junk_min) in LABELLER_THRESHOLDS.items()
    ]
    return np.where(words.starts.sizes >= MIN_WORDS_TO_VOTE, votes, ABSTAIN).T


def _compute_text_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    text = words.text
    data = words.text.values
    hashes = words.hashes
    n_words = np.maximum(hashes.sizes, 1)
    first = data[words.starts.values]
    last = data[words.ends - 1]
    second_last = data[words.ends - 2]
    n_upper, n_lower = (text.count(data - ord(letter) < 26) for letter in "Aa")
    distinct, counts = hashes.tally()

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return hashes.count(mask) / n_words

    return {
        "symbols_per_word": text.where(SYMBOL.take(data)).sizes / n_words,
        "capitals_per_letter": n_upper / np.maximum(n_upper + n_lower, 1),
        "words_without_letters": word_fraction(
            ~(LETTER[first] | LETTER[last] | LETTER[second_last])
        ),
        "words_ending_in_two_marks": word_fraction(
            (words.lengths > 1) & PUNCTUATION[last] & PUNCTUATION[second_last]
        ),
        "words_in_repeated_phrases": word_fraction(in_repeated_window(hashes, 4)),
        "words_repeating_the_last": word_fraction(
            (hashes.values == np.roll(hashes.values, 1)) & (hashes.positions > 0)
        ),
        "share_of_commonest_word": distinct.holding(counts).reduce(np.maximum)
        / n_words,
        "lack_of_variety": 1 - np.log1p(distinct.sizes) / np.log1p(n_words),
        "lack_of_short_plain_words": 1
        - word_fraction((words.lengths <= 4) & LETTER[first] & LETTER[last]),
    }


def _encode_vote_patterns(texts: pa.Array) -> pa.Array:
    return pa.array((compute_votes(texts) + 1) @ PLACE_VALUES)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene (1979) label model: the junk class prior and each labeller's per-class accuracy."""

    junk_share: float
    accuracy_on_junk: np.ndarray
    accuracy_on_clean: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LabelModel:
        """Fit to the votes on all documents. Only counts per vote pattern (at most 3^9) are collected to the driver."""
        patterns = docs.select(
            apply_arrow_kernel(docs.sparkSession, _encode_vote_patterns, "long").alias(
                "pattern"
            )
        )
        codes, counts = (
            np.array(sorted(patterns.groupBy("pattern").count().collect()), np.int64)
            .reshape(-1, 2)
            .T
        )
        return cls.from_votes(codes[:, None] // PLACE_VALUES % 3 - 1, counts)

    @classmethod
    def from_votes(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns, weighted by their counts."""

        def estimate_accuracy(
            weights: np.ndarray, correct_vote: int, prior: float
        ) -> np.ndarray:
            n_correct = weights @ (patterns == correct_vote)
            n_votes = weights @ (patterns != ABSTAIN)
            return (n_correct + PRIOR_VOTES * prior) / (n_votes + PRIOR_VOTES)

        prior_on_junk, prior_on_clean = PRIOR_ACCURACY
        model = cls(
            PRIOR_JUNK_SHARE,
            np.full(patterns.shape[1], prior_on_junk),
            np.full(patterns.shape[1], prior_on_clean),
        )
        while True:
            clean_prob = model.probability_clean(patterns)
            clean_weights = counts * clean_prob
            junk_weights = counts * (1 - clean_prob)
            model = cls(
                (junk_weights.sum() + PRIOR_VOTES * PRIOR_JUNK_SHARE)
                / (counts.sum() + PRIOR_VOTES),
                estimate_accuracy(junk_weights, JUNK, prior_on_junk),
                estimate_accuracy(clean_weights, CLEAN, prior_on_clean),
            )
            if (
                np.abs(model.probability_clean(patterns) - clean_prob).max(initial=0)
                < EM_TOLERANCE
            ):
                return model

    def probability_clean(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes, ignoring abstentions."""
        clean_log_ratio = np.log(self.accuracy_on_clean / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_clean))
        prior_log_odds = np.log((1 - self.junk_share) / self.junk_share)
        return sigmoid(
            prior_log_odds
            + (votes == CLEAN) @ clean_log_ratio
            - (votes == JUNK) @ junk_log_ratio
        )
