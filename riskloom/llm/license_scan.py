"""Licence notice detection: a paragraph classifier predicts families, and template matching confirms them.

The classifier is a multinomial logistic regression on the presence of word unigrams and bigrams in
a paragraph. Each licence family is trained on its clauses and on notices that name it. An
``unknown`` class is trained on corpus paragraphs, hard negatives, and sentences that only mention or
deny a licence. Held-out wordings are used to calibrate the temperature and the bias of
``unknown``. A prediction is confirmed only if it matches a template of its family.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.documents import sample_distinct_texts
from riskloom.llm.license_templates import (
    CLAUSE,
    FORMULA,
    HEADING,
    MENTION,
    LicenseMatch,
    LicenseTemplateMatcher,
)
from riskloom.llm.license_texts import (
    LICENSES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    OTHER_LICENSE_NAMES,
)
from riskloom.llm.linear import SparseRowMatrix, minimise
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import apply_arrow_kernel
from riskloom.llm.words import Vocabulary, WordSpans, byte_class, ngrams
from riskloom.operators.frames import with_columns

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *dict.fromkeys(spec.family for spec in LICENSES))

FINDING_FIELDS = {
    "start": ("long", pa.int64()),
    "length": ("long", pa.int64()),
    "family": ("string", pa.string()),
    "license": ("string", pa.string()),
    "probability": ("double", pa.float64()),
    "similarity": ("double", pa.float64()),
    "evidence": ("string", pa.string()),
    "confirmed": ("boolean", pa.bool_()),
}
PARAGRAPH_TERMINATOR = byte_class(".!?\n")

# Examples generated per family for each sentence template, and the interval of the calibration holdout.
EXAMPLES_PER_NOTICE = 15
EXAMPLES_PER_MENTION = 3
HOLDOUT_INTERVAL = 4
L2_PENALTY = 0.3


def split_paragraphs(texts: pa.Array) -> pa.ListArray:
    """Split each text after blank lines and lines that end a sentence. Other line breaks are treated as wrapping."""
    text = RaggedArray.of_bytes(texts)
    newlines = np.flatnonzero(text.values[1:] == ord("\n")) + 1
    prev_bytes = text.values[newlines - 1 - (text.values[newlines - 1] == ord("\r"))]
    offsets = np.union1d(
        newlines[PARAGRAPH_TERMINATOR[prev_bytes] & ~np.isin(newlines, text.bounds)]
        + 1,
        text.bounds,
    )
    paragraphs = RaggedArray(text.values, offsets).to_binary().view(pa.string())
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(offsets, text.bounds), pa.int32()), paragraphs
    )


def _hash_words(paragraphs: pa.Array) -> RaggedArray:
    return WordSpans.alphanumeric(pc.ascii_lower(paragraphs)).hashes


def _word_ngrams(paragraphs: pa.Array) -> RaggedArray:
    words = _hash_words(paragraphs)
    return RaggedArray.side_by_side([words, ngrams(words, 2)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _logits(features: SparseRowMatrix, weights: np.ndarray) -> np.ndarray:
    """Compute class logits. ``weights`` has one row per class, with the bias as its last element."""
    return np.column_stack(
        [features.times(class_weights) + class_weights[-1] for class_weights in weights]
    )


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    probabilities = _softmax(logits)
    return (
        -np.sum(targets * np.log(np.maximum(probabilities, 1e-300))),
        probabilities - targets,
    )


def _select_split(items: Sequence[str], held_out: bool | None) -> list[str]:
    """Return the calibration split if ``held_out`` is true, the training split if false, or all items if ``None``."""
    return [
        item
        for n, item in enumerate(items, start=1)
        if held_out in (None, n % HOLDOUT_INTERVAL == 0)
    ]


def build_labelled_paragraphs(
    background: list[str], held_out: bool | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Generate shuffled examples of every class. About half of the notices are embedded in a corpus paragraph.

    Sentence templates are assigned to a split before they are filled in and repeated. Clauses are fixed
    texts with no unseen variants, so they are used only for training.
    """
    rng = random.Random(0)
    notices, mentions, hard_negatives, background = (
        _select_split(items, held_out)
        for items in (NOTICE_TEMPLATES, MENTION_TEMPLATES, HARD_NEGATIVES, background)
    )
    notice_texts = {family: [] for family in CLASSES}
    mention_texts = {family: [] for family in CLASSES}
    notice_texts[UNKNOWN] = [
        *hard_negatives * 3,
        *(notice.format(name) for name in OTHER_LICENSE_NAMES for notice in notices),
    ]
    for spec in LICENSES:
        notice_texts[spec.family] += [
            notice.format(name) for name in spec.names for notice in notices
        ]
        mention_texts[spec.family] += [
            mention.format(name) for name in spec.names for mention in mentions
        ]

    def resample(texts: list[str], count: int) -> Iterator[str]:
        return islice(cycle(rng.sample(texts, len(texts))), count)

    labelled = []
    for label, family in enumerate(CLASSES):
        labelled += [
            (text, label)
            for text in resample(
                notice_texts[family], EXAMPLES_PER_NOTICE * len(notices)
            )
        ]
        labelled += [
            (text, 0)
            for text in resample(
                mention_texts[family], EXAMPLES_PER_MENTION * len(mentions)
            )
        ]
    for spec in [] if held_out else LICENSES:
        labelled += [
            (text, CLASSES.index(spec.family)) for text in (*spec.clauses, spec.tag)
        ] * EXAMPLES_PER_NOTICE

    examples = [(paragraph, 0) for paragraph in background]
    for text, label in labelled:
        context_words = (
            rng.choice(background).split() if background and rng.random() < 0.5 else []
        )
        context_words.insert(rng.randint(0, len(context_words)), text)
        examples.append((" ".join(context_words), label))
    rng.shuffle(examples)
    texts, labels = zip(*examples)
    return pa.array(texts), np.eye(len(CLASSES))[list(labels)]


def _fit_weights(features: SparseRowMatrix, targets: np.ndarray) -> np.ndarray:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            _logits(features, params.reshape(len(CLASSES), -1)), targets
        )
        gradient = np.concatenate(
            [
                np.append(features.transposed_times(error), error.sum())
                for error in errors.T
            ]
        )
        return loss + L2_PENALTY / 2 * params @ params, gradient + L2_PENALTY * params

    return minimise(
        objective, np.zeros(len(CLASSES) * (features.width + 1)), tolerance=1e-3
    ).reshape(len(CLASSES), -1)


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logit scale and a bias shift for ``unknown`` on held-out rows, using Platt's target smoothing."""
    smoothing = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    smoothed_targets = targets * (1 - smoothing) + smoothing / len(CLASSES)
    unknown_one_hot = np.eye(len(CLASSES))[0]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            params[0] * logits + params[1] * unknown_one_hot, smoothed_targets
        )
        return loss, np.array([np.sum(errors * logits), errors[:, 0].sum()])

    return minimise(objective, np.array([1.0, 0.0]))


@dataclass(frozen=True)
class LicenseScanner:
    """A paragraph-level licence classifier with template confirmation.

    Families with at least ``min_probability`` are matched against their templates, and need
    ``min_similarity`` to be confirmed.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    templates: LicenseTemplateMatcher
    min_probability: float = 0.05
    min_similarity: float = 0.8

    @classmethod
    def fit(
        cls, docs: DataFrame, max_paragraphs: int = 2000, max_sample_bytes: int = 2**22
    ) -> LicenseScanner:
        """Train with up to ``max_paragraphs`` background paragraphs from a ``max_sample_bytes`` sample of ``docs``."""
        templates = LicenseTemplateMatcher()
        paragraphs_col = apply_arrow_kernel(
            docs.sparkSession, split_paragraphs, "array<string>"
        )
        sample = sample_distinct_texts(
            docs, paragraphs_col, max_paragraphs, max_sample_bytes
        )
        paragraphs = sample.toArrow()["value"].combine_chunks().flatten()
        paragraphs = paragraphs.take(
            np.random.default_rng(0).permutation(len(paragraphs))[:max_paragraphs]
        )
        background = [
            paragraph
            for paragraph in paragraphs.to_pylist()
            if all(
                match.similarity < cls.min_similarity
                for match in templates.matches(paragraph)
            )
        ]
        # Build the vocabulary without background text, so that no amount of unrelated text can outweigh a notice.
        vocabulary = Vocabulary(_word_ngrams(build_labelled_paragraphs([])[0]).values)

        def build_dataset(held_out: bool | None) -> tuple[SparseRowMatrix, np.ndarray]:
            texts, targets = build_labelled_paragraphs(background, held_out)
            return (
                SparseRowMatrix(
                    vocabulary.present(_word_ngrams(texts)), len(vocabulary)
                ),
                targets,
            )

        holdout_features, targets = build_dataset(held_out=True)
        scale, shift = _fit_calibration(
            _logits(holdout_features, _fit_weights(*build_dataset(held_out=False))),
            targets,
        )
        weights = scale * _fit_weights(*build_dataset(held_out=None))
        weights[0, -1] += shift
        return cls(vocabulary, weights, templates)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Classify every paragraph of each document, and add or overwrite three columns.

        ``findings`` lists, in text order, the paragraphs that are confirmed or more likely than not a notice:
        their ``start`` and ``length`` in characters, the ``family`` and its ``probability``, the closest
        ``license``, its ``similarity``, the ``evidence`` type and a ``confirmed`` flag. "All rights
        reserved" is not confirmed in a text that states an open licence. ``licenses`` contains the confirmed
        licences, sorted.

        ``license_family`` is the confirmed family with the most clause and heading matches, since a licence's
        own text also names other licences. Ties are broken by highest total probability, then by the name that
        sorts last. It is ``unknown`` if no family is confirmed.

        A null or empty text has no findings. Rows are processed independently, so duplicate rows, null
        ids and empty tables pass through as they are.
        """
        return_type = f"array<struct<{', '.join(f'{name} {dtype}' for name, (dtype, _) in FINDING_FIELDS.items())}>>"
        return with_license_summary(
            docs.withColumn(
                "findings",
                apply_arrow_kernel(docs.sparkSession, self.scan_texts, return_type),
            )
        )

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each class in ``CLASSES``, with one row per paragraph."""
        features = SparseRowMatrix(
            self.vocabulary.present(_word_ngrams(paragraphs)), len(self.vocabulary)
        )
        return _softmax(_logits(features, self.weights))

    def scan_texts(self, texts: pa.Array) -> pa.Array:
        paragraphs = split_paragraphs(texts)
        probabilities = self.probabilities(paragraphs.values)
        lengths = pc.utf8_length(paragraphs.values).to_numpy()
        starts = np.cumsum(lengths) - lengths
        doc_offsets = paragraphs.offsets.to_numpy()
        findings = [[] for _ in range(len(texts))]
        for paragraph_idx in np.flatnonzero(
            probabilities[:, 1:].max(axis=1) >= self.min_probability
        ):
            doc_idx = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
            span = {
                "start": starts[paragraph_idx] - starts[doc_offsets[doc_idx]],
                "length": lengths[paragraph_idx],
            }
            paragraph_findings = self._compared(
                probabilities[paragraph_idx], paragraphs.values[paragraph_idx].as_py()
            )
            findings[doc_idx] += [span | finding for finding in paragraph_findings]
        for doc_findings in findings:
            if (
                len(
                    {
                        finding["family"]
                        for finding in doc_findings
                        if finding["confirmed"]
                    }
                )
                > 1
            ):
                for finding in doc_findings:
                    finding["confirmed"] &= finding["evidence"] != FORMULA
        return pa.array(
            findings,
            pa.list_(
                pa.struct({name: dtype for name, (_, dtype) in FINDING_FIELDS.items()})
            ),
        )

    def _compared(self, probabilities: np.ndarray, paragraph: str) -> Iterator[dict]:
        """Yield a finding for each predicted family that a template confirms.

        The most likely family is yielded even when unconfirmed, if the probability of ``unknown`` is below 0.5.
        """

        def is_confirmed(match: LicenseMatch) -> bool:
            return match.evidence != MENTION and match.similarity >= self.min_similarity

        matches = self.templates.matches(paragraph)
        for rank, label in enumerate(np.argsort(-probabilities[1:], kind="stable") + 1):
            if probabilities[label] < self.min_probability:
                return
            best_match = max(
                (match for match in matches if match.family == CLASSES[label]),
                key=lambda match: (
                    is_confirmed(match),
                    match.similarity,
                    len(match.identifier),
                ),
                default=LicenseMatch(CLASSES[label], CLASSES[label], MENTION, 0.0),
            )
            if is_confirmed(best_match) or (rank == 0 and probabilities[0] < 0.5):
                yield {
                    "family": best_match.family,
                    "license": best_match.identifier,
                    "probability": probabilities[label],
                    "similarity": best_match.similarity,
                    "evidence": best_match.evidence,
                    "confirmed": is_confirmed(best_match),
                }


def with_license_summary(docs: DataFrame) -> DataFrame:
    """Add the ``licenses`` and ``license_family`` columns, derived from each document's ``findings``."""
    confirmed = "filter(findings, finding -> finding.confirmed)"
    family_findings = (
        "filter(findings, finding -> finding.confirmed AND finding.family = _family)"
    )
    sort_key = f"""named_struct(
        'own_text', size(filter({family_findings}.evidence, _kind -> _kind IN ('{CLAUSE}', '{HEADING}'))),
        'probability', aggregate({family_findings}.probability, 0D, (_sum, _p) -> _sum + _p),
        'family', _family)"""
    top_ranked = f"array_max(transform(array_distinct({confirmed}.family), _family -> {sort_key}))"
    return with_columns(
        docs,
        licenses=f"array_sort(array_distinct({confirmed}.license))",
        license_family=f"coalesce({top_ranked}.family, '{UNKNOWN}')",
    )
