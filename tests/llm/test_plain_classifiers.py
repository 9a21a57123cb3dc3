"""Test the three trained classifiers against reference implementations that use strings, loops and dense matrices.

All texts, licence notices and insults are synthetic, and the low-quality texts are deliberately corrupted.
"""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import license_scan, weak_labels
from riskloom.llm.license_scan import CLASSES, LicenseScanner
from riskloom.llm.license_texts import LICENSES
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.toxicity import ToxicityClassifier, TrainingConfig
from tests.llm.corpora import documents, numbered_documents, generate_prose


def _sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def _feature_matrix(bags, features):
    return np.array(
        [[bag.get(feature, 0) for feature in features] for bag in bags], float
    )


def _repeated_phrase_mask(tokens):
    phrases = [tuple(tokens[start : start + 4]) for start in range(len(tokens) - 3)]
    repeated_positions = {
        start + offset
        for start, phrase in enumerate(phrases)
        if phrases.count(phrase) > 1
        for offset in range(4)
    }
    return [position in repeated_positions for position in range(len(tokens))]


def _labeller_votes(text):
    tokens = text.split()
    n = len(tokens)
    if n < 8:
        return [0] * len(weak_labels.LABELLER_THRESHOLDS)
    metrics = {
        "symbols_per_word": sum(map(text.count, "!#$%&*+<=>@\\^_`{|}~")) / n,
        "capitals_per_letter": sum(map(str.isupper, text))
        / max(sum(map(str.isalpha, text)), 1),
        "words_without_letters": sum(
            not any(map(str.isalpha, word[0] + word[-2:])) for word in tokens
        )
        / n,
        "words_ending_in_two_marks": sum(
            len(word) - len(word.rstrip(string.punctuation)) > 1 for word in tokens
        )
        / n,
        "words_in_repeated_phrases": sum(_repeated_phrase_mask(tokens)) / n,
        "words_repeating_the_last": sum(a == b for a, b in pairwise(tokens)) / n,
        "share_of_commonest_word": max(Counter(tokens).values()) / n,
        "lack_of_variety": 1 - math.log1p(len(set(tokens))) / math.log1p(n),
        "lack_of_short_plain_words": 1
        - sum(len(word) <= 4 and (word[0] + word[-1]).isalpha() for word in tokens) / n,
    }
    return [
        (metrics[name] <= low) - (metrics[name] >= high)
        for name, (low, high) in weak_labels.LABELLER_THRESHOLDS.items()
    ]


def _posteriors(vote_matrix):
    """Estimate P(clean) for each document by expectation-maximisation. Label 1 is clean and -1 is junk."""
    class_priors = {1: 0.9, -1: 0.1}
    prior_accuracy = {1: 0.98, -1: 0.6}
    class_probs = dict(class_priors)
    accuracy = {
        label: [prior] * len(vote_matrix[0]) for label, prior in prior_accuracy.items()
    }

    def joint_probability(votes, label):
        likelihoods = (
            p if vote == label else 1 - p
            for vote, p in zip(votes, accuracy[label])
            if vote
        )
        return class_probs[label] * math.prod(likelihoods)

    for _ in range(100):
        clean_probs = [
            joint_probability(votes, 1)
            / (joint_probability(votes, 1) + joint_probability(votes, -1))
            for votes in vote_matrix
        ]
        for label, weights in ((1, clean_probs), (-1, [1 - p for p in clean_probs])):
            class_probs[label] = (sum(weights) + 20 * class_priors[label]) / (
                len(vote_matrix) + 20
            )
            for labeller, labeller_votes in enumerate(zip(*vote_matrix)):
                correct = sum(
                    weight
                    for weight, vote in zip(weights, labeller_votes)
                    if vote == label
                )
                total = sum(
                    weight for weight, vote in zip(weights, labeller_votes) if vote
                )
                accuracy[label][labeller] = (correct + 20 * prior_accuracy[label]) / (
                    total + 20
                )
    return clean_probs


def _quality_features(text):
    def classify_char(char):
        return (
            "A"
            if char.isupper()
            else "0" if char.isdigit() else "a" if char.isalpha() else char
        )

    tokens = text.split()
    shapes = [
        (
            (len(word) > 1) + (len(word) > 4),
            *map(classify_char, word[0] + word[-2:][0] + word[-1]),
        )
        for word in tokens
    ]
    counts = Counter(
        [*tokens, *shapes, *pairwise([*shapes, None]), *_repeated_phrase_mask(tokens)]
    )
    return {feature: count / len(tokens) for feature, count in counts.items()}


def _generate_noisy_text(seed):
    rng = random.Random(seed)
    tokens = generate_prose(seed, 40).split()
    if seed % 3 == 0:
        return " ".join(tokens[: rng.randint(2, 9)] * 8)
    add_noise, noise_rate = ("{}##", "{}!!")[seed % 2].format, rng.uniform(0.1, 1)
    return " ".join(
        add_noise(word.upper()) if rng.random() < noise_rate else word
        for word in tokens
    )


def test_quality_scores_match_unhashed_newton_fit(spark):
    train_texts = [
        *(generate_prose(seed, 5 + seed) for seed in range(70)),
        *map(_generate_noisy_text, range(100, 130)),
    ]
    texts = [
        *train_texts,
        *(generate_prose(seed, 30) for seed in range(200, 210)),
        *map(_generate_noisy_text, range(210, 220)),
    ]
    posteriors = _posteriors(list(map(_labeller_votes, train_texts)))

    bags = list(map(_quality_features, texts))
    features = _feature_matrix(
        [*bags, {}],
        list({feature: 0 for bag in bags[: len(train_texts)] for feature in bag}),
    )
    # The optimal weights lie in the span of the training rows.
    # The last row is a pseudo-example with target 0.5 that regularises the bias.
    design_matrix = np.column_stack(
        [
            features @ np.linalg.qr(features[: len(train_texts)].T).Q,
            np.ones(len(features)),
        ]
    )
    train_matrix = design_matrix[[*range(len(train_texts)), -1]]
    targets = [*posteriors, 0.5]
    penalty = np.diag([0.02] * len(train_texts) + [0])
    weights = np.zeros(len(train_texts) + 1)
    for _ in range(30):
        p = _sigmoid(train_matrix @ weights)
        hessian = train_matrix.T * p * (1 - p) @ train_matrix + penalty
        weights -= np.linalg.solve(
            hessian, train_matrix.T @ (p - targets) + penalty @ weights
        )
    expected = _sigmoid(design_matrix[:-1] @ weights)

    classifier = QualityClassifier.fit(numbered_documents(spark, train_texts))
    actual = (
        classifier.score(numbered_documents(spark, texts))
        .toPandas()
        .sort_values("doc_id")
    )
    actual_posteriors = classifier.label_model.probability_clean(
        weak_labels.compute_votes(pa.array(train_texts))
    )
    np.testing.assert_allclose(actual_posteriors, posteriors, atol=1e-5)
    np.testing.assert_allclose(actual.score, expected, atol=0.01)
    assert (
        actual.kept.tolist() == (expected >= 0.5).tolist()
        and 20 < (~actual.kept).sum() <= 40
    )


def _toxicity_features(text):
    tokens = re.findall("[a-z0-9]+", text.lower())
    counts = Counter(
        [
            *tokens,
            *(
                f"{word[:size]}-"
                for word in tokens
                for size in range(4, min(len(word), 8))
            ),
        ]
    )
    return {
        (feature, min_count): 1
        for feature, count in counts.items()
        for min_count in (1, 2)
        if count >= min_count
    }


def _g_statistic(table):
    expected_counts = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    return 2 * sum(
        observed * math.log(observed / expected)
        for observed, expected in zip(table.flat, expected_counts.flat)
        if observed
    )


def test_toxicity_scores_match_dense_fit_with_counterfactual_sentences(spark):
    rng = random.Random(0)
    groups = ("martians", "venusians", "jovians")
    insults = [
        f"{rng.choice(['Martians', 'Fine'])}, you {rng.choice(['nitwit', 'dunce'])}!"
        for _ in range(40)
    ]
    suffixes = [
        *insults,
        *["Martians again."] * 5,
        *["Venusians again."] * 20,
        *["Fine, you!"] * 135,
    ]
    train_texts = [
        f"{generate_prose(seed, 20)} {suffix}" for seed, suffix in enumerate(suffixes)
    ]
    is_toxic = np.arange(200) < 45
    texts = [
        *train_texts,
        "",
        "Our neighbours are Martians.",
        "Jovians are dunces",
        f"{generate_prose(300)} Nitwit, nitwit.",
    ]

    bags = list(map(_toxicity_features, train_texts))
    selected_features = {}
    for feature in {feature: 0 for bag in bags for feature in bag}:
        n_toxic, n_clean = (
            sum(feature in bag for bag in class_bags)
            for class_bags in (bags[:45], bags[45:])
        )
        if (
            n_toxic / 45 > n_clean / 155
            and _g_statistic(
                np.array([[n_toxic, n_clean], [45 - n_toxic, 155 - n_clean]])
            )
            > 10.83
        ):
            odds_ratio = (
                (n_toxic + 0.5)
                * (155.5 - n_clean)
                / ((n_clean + 0.5) * (45.5 - n_toxic))
            )
            selected_features[feature] = n_toxic / (n_toxic + n_clean + 1), math.log(
                odds_ratio
            )
    precision, log_odds = np.array(list(selected_features.values())).T

    def build_design_matrix(batch):
        return np.column_stack(
            [
                _feature_matrix(map(_toxicity_features, batch), selected_features),
                np.ones(len(batch)),
            ]
        )

    sentences = {suffix.lower() for suffix in suffixes}
    pairs = [
        (text, text.replace(a, b))
        for text in sentences
        for a, b in permutations(groups, 2)
        if a in text
    ]
    train_matrix = build_design_matrix(train_texts)
    deltas = np.subtract(*map(build_design_matrix, zip(*pairs)))
    quadratic_penalty = (
        np.diag([0.3] * len(selected_features) + [0])
        + 2 * len(train_texts) / len(pairs) * deltas.T @ deltas
    )
    linear_penalty = np.append(4 * (1 - precision) - 0.3 * log_odds * precision**2, 0)
    step_size = 1 / np.linalg.norm(
        train_matrix.T @ train_matrix / 4 + quadratic_penalty, 2
    )
    lower_bounds = [0] * len(selected_features) + [-np.inf]
    weights = prev_weights = np.zeros(len(lower_bounds))
    for _ in range(5000):
        lookahead = weights + 0.98 * (weights - prev_weights)
        gradient = (
            train_matrix.T @ (_sigmoid(train_matrix @ lookahead) - is_toxic)
            + quadratic_penalty @ lookahead
            + linear_penalty
        )
        gradient[-1] += _sigmoid(lookahead[-1]) - 0.5
        prev_weights = weights
        weights = np.maximum(lookahead - step_size * gradient, lower_bounds)
    expected = _sigmoid(build_design_matrix(texts) @ weights)

    labels = documents(spark, enumerate(map(int, is_toxic)), "doc_id long, toxic int")
    classifier = ToxicityClassifier.fit(
        numbered_documents(spark, train_texts),
        labels,
        TrainingConfig(identity_terms=[groups]),
    )
    actual = (
        classifier.score(numbered_documents(spark, texts))
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(actual.score, expected, atol=0.005)
    assert (
        actual.predicted.tolist() == (expected >= 0.3).tolist()
        and actual.predicted[:40].all()
    )


def _reference_scan(scanner, text):
    """Return the confirmed findings and licence family of a text, using the scanner's weights and templates."""
    column_index = {
        key: column for column, key in enumerate(scanner.vocabulary.hashes.tolist())
    }
    confirmed, start = [], 0
    for paragraph in filter(None, re.split(r"(?<=[.!?\n]\n)|(?<=[.!?\n]\r\n)", text)):
        tokens = re.findall("[a-z0-9]+", paragraph.lower())
        ngrams = pa.array(
            sorted({*tokens, *map(" ".join, pairwise(tokens))}), pa.string()
        )
        active_columns = [
            column_index[key]
            for hashes in license_scan._word_ngrams(ngrams)
            if (key := int(hashes[-1])) in column_index
        ]
        exp_logits = [
            math.exp(weights[-1] + sum(weights[column] for column in active_columns))
            for weights in scanner.weights
        ]
        strong_matches = [
            m
            for m in scanner.templates.matches(paragraph)
            if m.evidence != "mention" and m.similarity >= 0.8
        ]
        for family, exp_logit in zip(CLASSES, exp_logits):
            if exp_logit / sum(exp_logits) >= 0.05 and (
                family_matches := [
                    match for match in strong_matches if match.family == family
                ]
            ):
                best_match = max(
                    family_matches,
                    key=lambda match: (match.similarity, len(match.identifier)),
                )
                confirmed.append(
                    (start, len(paragraph), best_match, exp_logit / sum(exp_logits))
                )
        start += len(paragraph)
    if len({match.family for _, _, match, _ in confirmed}) > 1:
        confirmed = [
            finding for finding in confirmed if finding[2].evidence != "formula"
        ]

    def family_sort_key(family):
        scores = [
            (match.evidence in ("clause", "heading"), p)
            for _, _, match, p in confirmed
            if match.family == family
        ]
        return *map(sum, zip(*scores)), family

    family = max(
        {match.family for _, _, match, _ in confirmed},
        key=family_sort_key,
        default="unknown",
    )
    return {
        (start, length, match.identifier): p for start, length, match, p in confirmed
    }, family


def test_license_findings_match_per_paragraph_reference(spark):
    rng = random.Random(0)
    names = [name for license_info in LICENSES for name in license_info.names]
    notices = [
        *(clause for license_info in LICENSES for clause in license_info.clauses),
        *(
            template.format(name)
            for name in names
            for template in ("Released under the {}.", "It is not under the {}.")
        ),
        *["All rights reserved."] * 20,
    ]
    parts_by_doc = (
        [generate_prose(seed, 20), *rng.sample(notices, seed % 4)] for seed in range(80)
    )
    texts = [
        "".join(part + rng.choice([" ", "\n", "\r\n", "\n\n"]) for part in parts)
        for parts in parts_by_doc
    ]
    scanner = LicenseScanner.fit(
        numbered_documents(spark, map(generate_prose, range(100, 140)))
    )
    actual = sorted(scanner.scan(numbered_documents(spark, texts)).collect())
    for row, text in zip(actual, texts, strict=True):
        expected_findings, expected_family = _reference_scan(scanner, text)
        confirmed = {
            (finding.start, finding.length, finding.license): finding.probability
            for finding in row.findings
            if finding.confirmed
        }
        assert confirmed == pytest.approx(expected_findings)
        assert (row.licenses, row.license_family) == (
            sorted({identifier for *_, identifier in expected_findings}),
            expected_family,
        )
    assert len({row.license_family for row in actual}) > 8
