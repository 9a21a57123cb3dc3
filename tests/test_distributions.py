"""Tests for quantiles, summary statistics and ranks against NumPy and pandas."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import distributions
from riskloom.operators.frames import create_literal_df
from tests.helpers import rows


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(3)
    continuous = rng.normal(1e6, 1, 600)
    continuous[::50], continuous[7] = nan, inf
    tied = rng.poisson(1.5, 600).astype(float)
    return pd.DataFrame(
        {
            "row_id": range(600),
            "smooth": continuous,
            "tied": tied,
            "copies": rng.integers(1, 4, 600),
        }
    )


def _mask_non_finite(column: pd.Series) -> pd.Series:
    return column.where(np.isfinite(column))


def test_medians_average_middle_values_and_ignore_missing_values(spark):
    df = create_literal_df(
        spark,
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, inf, nan, None)],
        "x double, `no.values` int",
    )
    assert distributions.medians(df, df.columns) == {"x": 2.5, "no.values": None}


@pytest.mark.usefixtures("as_if_large")
def test_weighted_describe_matches_pandas_on_repeated_rows(spark, sample):
    summary_rows = distributions.describe(
        spark.createDataFrame(sample), ["smooth", "tied"], weight="copies"
    ).collect()
    assert len(summary_rows) == 2
    for feature, *statistics in summary_rows:
        assert statistics == pytest.approx(
            _mask_non_finite(sample[feature]).repeat(sample.copies).describe().tolist(),
            rel=1e-9,
        )


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_and_shuffle_ranks_match_pandas(spark, sample, monkeypatch):
    monkeypatch.setattr(distributions, "BROADCAST_ROWS", 50)
    output_cols = {"smooth": "smooth_rank", "tied": "tied_rank"}
    ranked = (
        distributions.percentile_rank(spark.createDataFrame(sample), output_cols)
        .orderBy("row_id")
        .toPandas()
    )
    for input_col, output_col in output_cols.items():
        np.testing.assert_allclose(
            ranked[output_col], _mask_non_finite(sample[input_col]).rank(pct=True)
        )


def test_ties_get_average_rank(spark):
    df = create_literal_df(spark, zip([10, 20, 20, None, 40]), "x int")
    ranked_df = distributions.percentile_rank(df, {"x": "rank"})
    assert rows(ranked_df) == [
        (None, None),
        (10, 0.25),
        (20, 0.625),
        (20, 0.625),
        (40, 1.0),
    ]
