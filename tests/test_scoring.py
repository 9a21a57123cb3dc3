"""Test JVM model scoring against a reference tree traversal."""

import re
from math import inf, nan, nextafter

import numpy as np
import pytest

from riskloom.models.bundle import ModelBundle
from riskloom.models.scoring import score
from riskloom.models.store import load_models, save_models
from riskloom.models.trees import Forest, Node
from riskloom.operators.frames import create_literal_df
from riskloom.queries.inputs import load
from riskloom.session import get_checkpoint_dir
from riskloom.sources import files
from tests.helpers import margins_by_round, physical_plan, rows


def _leaf(value):
    return Node(None, None, None, None, value, 1.0)


def test_saved_models_match_reference_scores_without_python_workers(spark, data_dir):
    bundles = load_models(spark, data_dir)
    feed_df = load(spark, data_dir, "monitor_feed")
    scored_df = score(feed_df, bundles)
    assert not re.search("Python|Arrow|Exchange", physical_plan(scored_df))
    assert scored_df.dtypes[:-6] == feed_df.dtypes
    assert files.glob_paths(spark, f"{get_checkpoint_dir(spark)}/trees-*") == []

    scored_pdf = scored_df.toPandas()
    for bundle in bundles:
        imputed_pdf = (
            scored_pdf[bundle.features].replace([inf, -inf], nan).fillna(bundle.medians)
        )
        margins = margins_by_round(
            bundle.forest, {name: imputed_pdf[name].to_numpy() for name in imputed_pdf}
        )[-1]
        raw_prob = 1 / (1 + np.exp(-margins))
        prob = (
            np.interp(raw_prob, bundle.isotonic.knot_x, bundle.isotonic.knot_y)
            if bundle.use_calibrated
            else raw_prob
        )
        for suffix, expected in {
            "margin": margins,
            "raw_prob": raw_prob,
            "prob": prob,
        }.items():
            np.testing.assert_allclose(
                scored_pdf[f"{bundle.outcome}_{suffix}"], expected, rtol=1e-12
            )


@pytest.mark.parametrize("threshold", [0.0, 0.1, -3.0])
def test_value_at_threshold_takes_right_branch_and_missing_values_use_median(
    spark, threshold
):
    just_below = nextafter(threshold, -inf)
    forest = Forest(
        [[Node("St. `x`", threshold, 1, 2, None, 2.0), _leaf(-1.0), _leaf(1.0)]]
    )
    df = create_literal_df(
        spark, enumerate([just_below, threshold, None, nan, inf]), "n int, x double"
    ).toDF("n", "St. `x`")
    scored_df = score(df, [ModelBundle.of("m", "y", {"St. `x`": just_below}, forest)])
    assert [row.m_margin for row in scored_df.orderBy("n").collect()] == [
        -1,
        1,
        -1,
        -1,
        -1,
    ]


def test_score_handles_unordered_nodes_single_leaf_trees_and_empty_forests(
    spark, tmp_path
):
    unordered_nodes = [
        Node("a", 1.0, 4, 2, None, 3.0),
        *map(_leaf, (20.0, 30.0, 10.0)),
        Node("b", 1.0, 3, 1, None, 2.0),
    ]
    medians = {"unused": 0.0, "b": 0.0, "a": 0.0}
    bundles = [
        ModelBundle.of("bare", "y", medians, Forest([], 0.5)),
        ModelBundle.of(
            "odd", "y", medians, Forest([unordered_nodes, [_leaf(1.0)]], 0.5)
        ),
    ]
    save_models(spark, bundles, str(tmp_path))
    df = create_literal_df(
        spark, [(0, 0, 7), (0, 1, 7), (1, 0, 7)], "a int, b int, unused int"
    )
    for models in (bundles, load_models(spark, str(tmp_path))):
        margins_df = score(df, models).select("bare_margin", "odd_margin")
        assert rows(margins_df) == [(0.5, 11.5), (0.5, 21.5), (0.5, 31.5)]
    round_margins_df = bundles[1].trees.margins_by_round(
        bundles[1].with_vector(df.where("b = 1")), []
    )
    assert rows(round_margins_df) == [(1, 20.5), (2, 21.5)]


def test_score_overwrites_existing_scores_and_handles_empty_input(spark):
    first_model, second_model = (
        ModelBundle.of("m", "y", {"id": 0.0}, Forest([[_leaf(value)]]))
        for value in (1.0, 0.0)
    )
    rescored_df = score(score(spark.range(1), [first_model]), [second_model])
    assert rescored_df.first().asDict() == {
        "id": 0,
        "m_margin": 0,
        "m_raw_prob": 0.5,
        "m_prob": 0.5,
    }
    assert score(spark.range(0), [first_model]).collect() == []
