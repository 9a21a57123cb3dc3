"""Tests for classification metrics on small, independently verifiable datasets."""

from math import log, sqrt

import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.operators.frames import create_literal_df
from riskloom.operators.intervals import bootstrap_auc_interval
from tests.helpers import pairwise_auc, rows

SCORE_SCHEMA = "model string, prob double, label int"


@pytest.fixture(scope="module")
def tied_scores():
    rng = np.random.default_rng(5)
    probs = rng.random(1500).round(2)
    return probs, (rng.random(1500) < probs).astype(int)


def test_metrics_for_known_example_and_degenerate_groups(spark):
    data = [
        ("worked", 0.1, 0),
        ("worked", 0.4, 0),
        ("worked", 0.35, 1),
        ("worked", 0.8, 1),
    ]
    data += [("no positives", 0.2, 0), ("on the threshold", 0.5, 1), (None, 0.0, 1)]
    metrics_df = metrics.classification_metrics(
        create_literal_df(spark, data, SCORE_SCHEMA), ["model"]
    )
    actual = {row.model: row for row in metrics_df.collect()}
    metric_names = (
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
        "brier",
        "log_loss",
    )
    expected = [0.75, 1, 0.5, 0.666667, 0.75, 0.833333, 0.158125, 0.472288]
    assert [actual["worked"][name] for name in metric_names] == pytest.approx(
        expected, abs=1e-6
    )
    assert [actual["no positives"][name] for name in metric_names[:6]] == [
        1,
        0,
        0,
        0,
        None,
        None,
    ]
    assert actual["on the threshold"].recall == 1
    assert actual[None].log_loss == pytest.approx(52 * log(2))


def test_empty_input_returns_one_row_of_default_metrics(spark):
    metrics_df = metrics.classification_metrics(
        create_literal_df(spark, [], SCORE_SCHEMA)
    )
    assert rows(
        metrics_df.select("row_count", "accuracy", "f1", "roc_auc", "brier")
    ) == [(0, 0, 0, None, None)]


@pytest.mark.usefixtures("as_if_large")
def test_auc_counts_ties_as_half(spark, tied_scores):
    df = create_literal_df(spark, zip(*tied_scores), "prob double, label int")
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(
        pairwise_auc(*tied_scores), rel=1e-12
    )


@pytest.mark.usefixtures("as_if_large")
def test_bootstrap_interval_is_deterministic_and_approximates_delong(
    spark, tied_scores
):
    probs, labels = tied_scores
    data = [
        *(("tied", prob, label) for prob, label in zip(probs, labels)),
        ("one class", 0.5, 1),
    ]
    df = create_literal_df(spark, data, SCORE_SCHEMA)
    single_class_row, tied_row = rows(bootstrap_auc_interval(df, ["model"]))
    concordance = (
        np.sign(np.subtract.outer(probs[labels == 1], probs[labels == 0])) + 1
    ) / 2
    std_error = sqrt(
        sum(
            concordance.mean(axis=1 - axis).var(ddof=1) / concordance.shape[axis]
            for axis in (0, 1)
        )
    )
    assert single_class_row == ("one class", 1, None, None, None)
    assert tied_row[1:3] == (len(probs), pytest.approx(concordance.mean()))
    assert tied_row[3:] == pytest.approx(
        (concordance.mean() - 1.96 * std_error, concordance.mean() + 1.96 * std_error),
        abs=0.6 * std_error,
    )
    assert rows(bootstrap_auc_interval(df.repartition(3), ["model"]))[1] == tied_row
