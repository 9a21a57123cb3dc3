"""Tests for MedianImputer as a Spark ML pipeline stage."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from riskloom.operators.frames import create_literal_df
from riskloom.operators.imputation import MedianImputer, MedianImputerModel
from tests.helpers import rows


@pytest.fixture(scope="module")
def table(spark):
    train_rows = [(1, 0.5), (2, nan), (3, inf), (10, 0.25), (None, None)]
    data = [
        *((*values, "train") for values in train_rows),
        (1000, 9.0, "test"),
        (None, -inf, "test"),
    ]
    indexed_rows = [(n, *row) for n, row in enumerate(data)]
    return create_literal_df(
        spark, indexed_rows, "n int, visits long, rate double, split string"
    )


def test_pipeline_fits_saves_and_reloads_with_exact_medians(table, tmp_path):
    imputer = MedianImputer(
        inputCols=["visits", "rate"], outputCols=["a", "b"], fitRows="split = 'train'"
    )
    Pipeline(
        stages=[imputer, VectorAssembler(inputCols=["a", "b"], outputCol="vector")]
    ).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(table).save(f"{tmp_path}/fitted")
    model = PipelineModel.load(f"{tmp_path}/fitted")
    assert model.stages[0].medians == {"visits": 2.5, "rate": 0.375}
    last_row = model.transform(table).orderBy("n").tail(1)[0]
    assert (last_row.visits, last_row.rate, last_row.vector.toArray().tolist()) == (
        None,
        -inf,
        [2.5, 0.375],
    )


def test_imputes_in_place_and_param_overrides_apply_to_single_fit(table):
    imputer = MedianImputer(inputCols=["visits"])
    imputed_df = imputer.fit(table, {imputer.fitRows: "split = 'test'"}).transform(
        table
    )
    assert imputed_df.columns == table.columns
    assert [row[1] for row in rows(imputed_df)] == [1, 2, 3, 10, 1000, 1000, 1000]
    assert imputer.fit(table).medians == {"visits": 3}


def test_fallback_for_empty_column_persists_after_save_and_load(table, tmp_path):
    MedianImputer(inputCols=["rate"], fitRows="false", fallback=None).save(
        f"{tmp_path}/imputer"
    )
    MedianImputer.load(f"{tmp_path}/imputer").fit(table).save(f"{tmp_path}/model")
    imputed_df = MedianImputerModel.load(f"{tmp_path}/model").transform(table)
    assert [row[2] for row in rows(imputed_df)] == [
        0.5,
        None,
        None,
        0.25,
        None,
        9.0,
        None,
    ]
    assert MedianImputer(inputCols=["rate"], fallback=-1).fit(
        table.limit(0)
    ).medians == {"rate": -1}


@pytest.mark.usefixtures("as_if_large")
def test_medians_match_numpy_across_segments_with_special_column_names(spark):
    rng = np.random.default_rng(4)
    data = pd.DataFrame(
        {"St. X": rng.normal(size=2000), "a b": rng.geometric(0.4, 2000)}
    )
    model = MedianImputer(inputCols=list(data)).fit(spark.createDataFrame(data))
    assert model.medians == {name: np.median(data[name]) for name in data}


def test_missing_and_mismatched_columns_raise_descriptive_errors(table):
    with pytest.raises(ValueError, match="lacks: age"):
        MedianImputer(inputCols=["age"]).fit(table)
    with pytest.raises(ValueError, match="lacks: age"):
        MedianImputerModel.of({"age": 1.0}).transform(table)
    with pytest.raises(ValueError, match="as many distinct output"):
        MedianImputer(inputCols=["visits", "rate"], outputCols=["a"]).fit(table)
