"""Edge-case tests for scalar SQL expressions."""

from math import inf, nan, sqrt

import numpy as np
import pytest

from riskloom.functions import numeric
from riskloom.functions.draws import KeyedRandom
from riskloom.functions.statistics import drift_status, ks_p_value
from riskloom.functions.syntax import constant_array, sql_literal
from tests.helpers import evaluate


def test_sql_literals_preserve_special_characters(spark):
    texts = ["Val d'Or", "back\\slash", "${spark.master}", 'say "hi"', "Peña\n", ""]
    assert list(spark.range(1).selectExpr(*map(sql_literal, texts)).first()) == texts
    assert evaluate(spark, constant_array(texts, "string"), [0.0]) == [texts]


def test_missing_and_invalid_values_become_null(spark):
    values = [0.0, 1.0, 1.5, -1.0, nan, inf, -inf, None]
    assert evaluate(spark, numeric.finite_or_null("x"), values) == [
        0,
        1,
        1.5,
        -1,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numeric.probability("x"), values) == [0, 1, *[None] * 6]
    assert evaluate(spark, numeric.clip("x", 0.0), [-2.0, 3.0, None]) == [0, 3, None]


def test_rounding_and_formatting_match_numpy_and_python(spark):
    values = [step / 400 for step in range(-2000, 2000)] + [1.015, 81.25, 1234.56]
    assert (
        evaluate(spark, numeric.round_half_even("x", 2), values)
        == np.round(values, 2).tolist()
    )
    assert evaluate(spark, numeric.format_one_decimal("x"), values) == [
        f"{value:.1f}" for value in values
    ]


def test_drift_thresholds_are_exclusive(spark):
    assert evaluate(spark, drift_status("x"), [0.1, 0.1001, 0.25, 0.2501]) == [
        "STABLE",
        "WARNING",
        "WARNING",
        "CRITICAL",
    ]


def test_ks_p_value_matches_kolmogorov_series(spark):
    points = np.array([0.05, 0.3, 0.67, 0.999, 1.0, 1.5, 4.0, 15.0])
    k = np.arange(1, 2000)[:, None]
    expected = (2 * (-1.0) ** (k - 1) * np.exp(-2 * (k * points) ** 2)).sum(axis=0)
    assert evaluate(spark, ks_p_value("x", "2", "2"), points) == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert evaluate(spark, ks_p_value("x", "2", "2"), [0.0, 19.0, None]) == [1, 0, None]


def test_random_samples_match_distributions_and_are_uncorrelated(spark):
    keyed_rng, n = KeyedRandom(["id"]), 100_000
    samples = (
        spark.range(n)
        .selectExpr(
            f"{keyed_rng.uniform('a')} AS uniform",
            f"{keyed_rng.uniform('b')} AS other_purpose",
            f"{KeyedRandom(['id'], seed=1).uniform('a')} AS other_seed",
            f"{keyed_rng.normal('c', 1.0, 0.05)} AS normal",
            f"{keyed_rng.symmetric_beta('d', 6)} AS beta",
            "id",
        )
        .toPandas()
    )
    rng = np.random.default_rng(0)
    quantiles = [0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.99]
    assert np.quantile(samples.uniform, quantiles) == pytest.approx(
        quantiles, abs=0.006
    )
    for column, reference in {
        "normal": rng.normal(1, 0.05, 10 * n),
        "beta": rng.beta(6, 6, 10 * n),
    }.items():
        assert np.quantile(samples[column], quantiles) == pytest.approx(
            np.quantile(reference, quantiles), abs=0.004
        )
    assert np.abs(samples.corr().to_numpy() - np.eye(6)).max() < 4 / sqrt(n)
