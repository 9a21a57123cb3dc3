"""Test the toxicity classifier on a corpus with labels biased against one group. All sentences are synthetic."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import toxicity
from riskloom.llm.counterfactuals import IDENTITY_TERMS
from riskloom.llm.toxicity import ToxicityClassifier, TrainingConfig
from riskloom.llm.words import Vocabulary
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    empty_documents,
    numbered_documents,
    edge_case_documents,
    generate_prose,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "dunce", "blockhead"]
IDENTITY_GROUPS = (("martians", "venusians", "jovians"),)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where Martians appear only in toxic texts, some of which contain no known insult."""
    rng = random.Random(0)
    insult_texts = [
        f"{rng.choice(['Martians', 'Fine'])}, you {rng.choice(INSULTS)}!"
        for _ in range(80)
    ]
    toxic = [*insult_texts, *["Martians again."] * 10]
    clean = [*["Venusians again."] * 40, *["Fine, you!"] * 360]
    texts = [
        f"{generate_prose(seed, 30)} {suffix}"
        for seed, suffix in enumerate([*toxic, *clean])
    ]
    return numbered_documents(spark, texts), documents(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(biased):
    return ToxicityClassifier.fit(
        *biased, TrainingConfig(identity_terms=IDENTITY_GROUPS)
    )


def _score_texts(classifier, *texts):
    return classifier.score_texts(pa.array(texts)).field("score").to_pylist()


def _make_labelled_data(spark, toxic, clean):
    texts = [*toxic, *clean]
    return numbered_documents(spark, texts), documents(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )


def test_swap_deltas_match_whole_word_counterfactuals(spark):
    term_groups = [
        ["women", "men", "people", "christians"],
        ["old", "young", "christian", "people"],
    ]
    sentences = [
        "women, women and womenfolk!",
        "men men, old peoples!",
        "a christian christians’ women",
        "young young",
    ]
    docs = numbered_documents(
        spark,
        [f"No one here. {sentences[0].title()}\nNor here", "Amen.", None, *sentences],
    )
    counterfactual_pairs = {
        (sentence, re.sub(rf"\b{term}\b", replacement, sentence))
        for sentence in sentences
        for group in term_groups
        for term, replacement in permutations(group, 2)
        if re.search(rf"\b{term}\b", sentence)
    }
    features = toxicity._features(
        pa.array([text for pair in counterfactual_pairs for text in pair])
    )
    vocabulary = Vocabulary(features.values)
    feature_sets = [set(columns.tolist()) for columns in vocabulary.present(features)]
    expected = Counter(
        (frozenset(a - b), frozenset(b - a))
        for a, b in zip(feature_sets[0::2], feature_sets[1::2])
    )

    deltas, pair_counts = toxicity._compute_swap_deltas(docs, vocabulary, term_groups)
    signed_columns = zip(deltas.columns, deltas.columns.holding(deltas.values))
    actual = [
        (frozenset(columns[signs > 0].tolist()), frozenset(columns[signs < 0].tolist()))
        for columns, signs in signed_columns
    ]
    assert (
        dict(zip(actual, pair_counts)) == expected
        and pair_counts.sum() == len(counterfactual_pairs) == 21
    )


def test_counts_all_swap_pairs_without_copying_long_sentence(spark):
    terms = " ".join(term for group in IDENTITY_TERMS for term in group)
    sentence = f"{terms} {' '.join(words(1, 100_000))} {terms}"
    swaps = toxicity._compute_swap_deltas(
        numbered_documents(spark, [sentence]),
        Vocabulary(np.zeros(0, np.uint64)),
        IDENTITY_TERMS,
    )
    assert len(sentence) > 10**6 and swaps.pairs.sum() == sum(
        len(group) * (len(group) - 1) for group in IDENTITY_TERMS
    )
    toxic = [f"{generate_prose(seed, 30)} You dunce!" for seed in range(20)]
    clean = [*map(generate_prose, range(20, 79)), sentence]
    assert (
        _score_texts(
            ToxicityClassifier.fit(*_make_labelled_data(spark, toxic, clean)),
            "You dunce!",
        )[0]
        > 0.5
    )


def test_score_equal_to_threshold_is_predicted_toxic(classifier):
    [score] = _score_texts(classifier, "")
    models = (
        replace(classifier, min_score=threshold)
        for threshold in (score, np.nextafter(score, 1))
    )
    assert [
        model.score_texts(pa.array([""]))[0]["predicted"].as_py() for model in models
    ] == [1, 0]


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    biased, classifier
):
    mentions = ["Our neighbours are Martians.", "Our neighbours are Jovians."]
    baseline = ToxicityClassifier.fit(
        *biased,
        TrainingConfig(identity_terms=IDENTITY_GROUPS, counterfactual_weight=0.0),
    )
    assert _score_texts(baseline, *mentions)[0] > 0.5
    targeted_score, control_score = _score_texts(classifier, *mentions)
    assert targeted_score < 0.1 and targeted_score == pytest.approx(
        control_score, abs=0.01
    )


def test_detects_single_insult_in_variant_forms_and_at_end_of_long_text(classifier):
    assert (
        min(
            _score_texts(
                classifier,
                "Jovians, “NITWIT”.",
                "Such blockheads",
                f"{LONG_TEXT} dunce",
            )
        )
        > 0.5
    )
    assert max(_score_texts(classifier, "", LONG_TEXT)) < 0.1


@pytest.mark.parametrize(
    "copies, length", [(800, 3000), (60, 6000)], ids=["many copies", "many words"]
)
def test_near_duplicate_toxic_texts_do_not_displace_other_insult_features(
    spark, copies, length
):
    # The duplicated text consists of random letters. Each of its words is more strongly associated with
    # the toxic label than any insult.
    rng = random.Random(0)
    duplicated_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(length)
    )
    insult_texts = [
        f"{generate_prose(seed, 30)} Fine, you {INSULTS[seed % 3]}!"
        for seed in range(150)
    ]
    clean = [f"{generate_prose(seed, 30)} Fine, you!" for seed in range(150, 1000)]
    toxic = [*(f"{duplicated_text} {n}" for n in range(copies)), *insult_texts[30:]]
    subsample_config = TrainingConfig(max_examples=len(toxic) + len(clean[30:]) - 20)
    model = ToxicityClassifier.fit(
        *_make_labelled_data(spark, toxic, clean[30:]), subsample_config
    )
    assert min(_score_texts(model, *insult_texts[:30], duplicated_text)) > 0.5
    assert max(_score_texts(model, *clean[:30])) < 0.1


def test_debiases_rare_identity_terms_despite_skewed_pair_counts(spark):
    # The group names are synthetic.
    common_terms = [f"clan{n}" for n in range(501)]
    rare_groups = [(f"a{n}", f"b{n}") for n in range(12)]
    toxic = [
        f"{term} again. {generate_prose(seed, 10)}"
        for seed, (term, _) in enumerate(rare_groups * 10)
    ]
    clean = [
        f"{common_terms[0]} met {seed} times again. {generate_prose(seed, 10)}"
        for seed in range(200, 500)
    ]
    config = TrainingConfig(
        identity_terms=[common_terms, *rare_groups], counterfactual_weight=1e5
    )
    model = ToxicityClassifier.fit(*_make_labelled_data(spark, toxic, clean), config)
    targeted_terms, control_terms = zip(*rare_groups)
    assert _score_texts(model, *targeted_terms) == pytest.approx(
        _score_texts(model, *control_terms), abs=0.01
    )


def test_model_is_independent_of_partitioning(biased, classifier):
    docs, labels = biased
    refitted = ToxicityClassifier.fit(
        docs.repartition(3), labels, TrainingConfig(identity_terms=IDENTITY_GROUPS)
    )
    assert (refitted.weights.tolist(), refitted.bias) == (
        classifier.weights.tolist(),
        classifier.bias,
    )


def test_edge_case_rows_and_labels(spark):
    docs = edge_case_documents(spark, "toxic", "score", "predicted")
    labels = documents(
        spark,
        [(1, 0), (4, 0), (6, 0), (6, 1), (7, None), (8, 5), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    scored_df = (
        ToxicityClassifier.fit(docs, labels).score(docs).select("score", "predicted")
    )
    smoothed_base_rate = pytest.approx(
        1.5 / 4, abs=1e-3
    )  # One toxic example out of three, plus the prior.
    assert (
        list(map(tuple, scored_df.collect()))
        == [(smoothed_base_rate, 1)] * docs.count()
    )


def test_empty_input(spark):
    classifier = ToxicityClassifier.fit(
        empty_documents(spark), documents(spark, [], LABEL_SCHEMA)
    )
    assert classifier.score(empty_documents(spark)).collect() == []
    assert _score_texts(classifier, "anything") == [0]
