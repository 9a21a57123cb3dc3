"""Tests for model persistence, Shapley values (against a brute-force reference) and calibration."""

from itertools import combinations
from math import comb, isfinite

import numpy as np
import pytest

from riskloom.models import calibration, trees
from riskloom.models.calibration import IsotonicMap, PlattScaling, fit_platt
from riskloom.models.scoring import score
from riskloom.models.store import load_model, load_models, save_models
from riskloom.models.trees import Forest, Node
from riskloom.operators.frames import create_literal_df
from riskloom.queries import saved_models
from riskloom.queries.inputs import load
from tests.helpers import assert_same_rows, margins_by_round, read_pandas, rows

SCORE_SCHEMA = "prob double, label int"


def _conditional_expectation(tree, row, known_features, node_index=0):
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    children = (node.left_node, node.right_node)
    if node.feature in known_features:
        return _conditional_expectation(
            tree,
            row,
            known_features,
            children[int(row[node.feature] >= node.threshold)],
        )
    return (
        sum(
            tree[child].cover
            * _conditional_expectation(tree, row, known_features, child)
            for child in children
        )
        / node.cover
    )


def brute_force_shapley(tree, row):
    """Return each feature's weighted mean marginal contribution over all subsets of the tree's other features."""
    used_features = {node.feature for node in tree} - {None}
    subsets = [
        frozenset(subset)
        for size in range(len(used_features) + 1)
        for subset in combinations(used_features, size)
    ]
    expectations = {
        subset: _conditional_expectation(tree, row, subset) for subset in subsets
    }
    return {
        feature: sum(
            (expectations[subset | {feature}] - expectations[subset])
            / (len(used_features) * comb(len(used_features) - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in used_features
    }


def _filled(data, bundle):
    medians = bundle.medians
    return {
        name: np.array([x if isfinite(x) else medians[name] for x in data[name]], float)
        for name in medians
    }


@pytest.fixture(scope="module")
def future_model(spark, small_data_dir):
    return load_model(spark, small_data_dir, "future")


def _make_full_tree(depth, features, rng):
    num_splits = 2**depth - 1
    covers = [2.0 ** (depth + 1 - (i + 1).bit_length()) for i in range(num_splits)]
    internal_nodes = [
        Node(
            features[rng.integers(len(features))],
            rng.random(),
            2 * i + 1,
            2 * i + 2,
            None,
            cover,
        )
        for i, cover in enumerate(covers)
    ]
    return [
        *internal_nodes,
        *(
            Node(None, None, None, None, value, 1.0)
            for value in rng.random(num_splits + 1)
        ),
    ]


@pytest.mark.parametrize("depth", [2, 7])
def test_shapley_values_are_exact_for_rows_with_identical_split_decisions(depth):
    rng = np.random.default_rng(5)
    tree = _make_full_tree(depth, "ab", rng)
    batch = dict(zip("ab", rng.random((2, 300))))
    batch[tree[0].feature][::3] = tree[0].threshold
    for i, actual in enumerate(Forest([tree]).shapley_values(batch, "ab").T):
        expected = brute_force_shapley(
            tree, {name: values[i] for name, values in batch.items()}
        )
        assert actual == pytest.approx(
            [expected.get(name, 0) for name in "ab"], abs=1e-12
        )


def test_leaf_shapley_values_are_cached_across_batches(monkeypatch):
    calls = []
    original_leaf_shapley = trees._leaf_shapley
    rng = np.random.default_rng(6)
    monkeypatch.setattr(
        trees,
        "_leaf_shapley",
        lambda *args: calls.append(1) or original_leaf_shapley(*args),
    )
    forest = Forest([_make_full_tree(3, "ab", rng)])
    for size in (50, 1, 0):
        assert forest.shapley_values(
            dict(zip("ab", rng.random((2, size)))), "ab"
        ).shape == (2, size)
    assert len(calls) == 8


def test_shapley_values_match_brute_force(future_model, small_data_dir):
    batch = _filled(
        read_pandas(small_data_dir, "training_cohort").head(3), future_model
    )
    single_leaf_tree = [Node(None, None, None, None, 0.3, 5.0)]
    tractable_trees = [
        tree
        for tree in future_model.forest.trees
        if len({node.feature for node in tree}) <= 12
    ]
    assert len(tractable_trees) >= 3
    for tree in [single_leaf_tree, *tractable_trees]:
        actual = Forest([tree]).shapley_values(batch, future_model.features)
        for i in range(3):
            expected = brute_force_shapley(
                tree, {name: values[i] for name, values in batch.items()}
            )
            assert actual[:, i] == pytest.approx(
                [expected.get(name, 0) for name in future_model.features], abs=1e-12
            )


def test_attributions_sum_to_margin_and_mean_abs_matches_importance(
    spark, small_data_dir, future_model
):
    attributions_df = saved_models.shapley_attributions(spark, small_data_dir)
    test_df = load(spark, small_data_dir, "training_cohort").where(
        "data_split = 'test'"
    )
    margins_df = attributions_df.groupBy("row_id", "base_value").sum("attribution")
    assert_same_rows(
        margins_df.selectExpr(
            "row_id", "base_value + `sum(attribution)` AS future_margin"
        ),
        score(test_df, [future_model]).select("row_id", "future_margin"),
    )
    importance = (
        saved_models.shapley_importance(spark, small_data_dir)
        .where("outcome = 'future'")
        .toPandas()
    )
    ranked = (
        importance.sort_values("importance_rank").set_index("feature").mean_abs_shap
    )
    expected = (
        attributions_df.toPandas()
        .set_index("feature")
        .attribution.abs()
        .groupby("feature")
        .mean()
    )
    assert ranked.is_monotonic_decreasing
    np.testing.assert_allclose(ranked.sort_index(), expected)


def test_critical_alerts_report_top_contributing_features(
    spark, small_data_dir, future_model
):
    feed = read_pandas(small_data_dir, "monitor_feed").drop_duplicates("row_id")
    batch = _filled(feed, future_model)
    calibrator = future_model.isotonic
    margins = margins_by_round(future_model.forest, batch)[-1]
    probs = np.interp(1 / (1 + np.exp(-margins)), calibrator.knot_x, calibrator.knot_y)
    shap_values = future_model.forest.shapley_values(batch, future_model.features)
    expected = [
        (feed.row_id.iloc[i], rank, feature, batch[feature][i])
        for i in np.flatnonzero(probs > 0.8)
        for rank, (_, feature) in enumerate(
            sorted(zip(-shap_values[:, i], future_model.features))[:3], start=1
        )
    ]
    drivers_df = saved_models.critical_alert_drivers(spark, small_data_dir)
    assert expected
    assert rows(
        drivers_df.select("row_id", "driver_rank", "feature", "feature_value")
    ) == sorted(expected)


def test_model_save_load_round_trip(spark, small_data_dir, tmp_path):
    bundles = load_models(spark, small_data_dir)
    save_models(spark, bundles, str(tmp_path))
    assert load_models(spark, str(tmp_path)) == bundles


def test_missing_models_and_features_raise_descriptive_errors(
    spark, small_data_dir, tmp_path, future_model
):
    with pytest.raises(FileNotFoundError, match="model_trees"):
        load_models(spark, str(tmp_path))
    with pytest.raises(LookupError, match="readmission"):
        load_model(spark, small_data_dir, "readmission")
    with pytest.raises(ValueError, match="gender_f"):
        score(
            load(spark, small_data_dir, "monitor_feed").drop("gender_f"), [future_model]
        )


def test_isotonic_fit_pools_ties_interpolates_and_clips(spark):
    scores_df = create_literal_df(
        spark,
        [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.6, 1), (0.8, 1)],
        SCORE_SCHEMA,
    )
    calibrator = IsotonicMap.fit(scores_df)
    calibrated_df = calibrator.transform(
        create_literal_df(spark, zip([None, 0.0, 0.15, 0.45, 1.0]), "p double"),
        "p",
        "q",
    )
    assert [q for _, q in rows(calibrated_df)] == pytest.approx(
        [None, 0, 1 / 6, 2 / 3, 1]
    )
    assert calibrator.improves(scores_df)


def test_isotonic_fit_reports_no_improvement_for_empty_or_perfect_scores(spark):
    for data in ([], [(0.0, 0), (1.0, 1)]):
        scores_df = create_literal_df(spark, data, SCORE_SCHEMA)
        assert not IsotonicMap.fit(scores_df).improves(scores_df)


def test_platt_fit_converges_for_edge_case_groups_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(calibration, "BROADCAST_ROWS", 0)
    groups = {
        "worked": [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)],
        "one class": [(0.3, 1), (0.6, 1)],
        "separable": [(0.0, 0), (1.0, 1)] * 20,
        "backwards": [(0.0, 1), (0.99, 0)] * 20,
        None: [(1.0, 0), (1.0, 0), (1.0, 1)],
    }
    data = [(name, *row) for name, group in groups.items() for row in group]
    fits = {
        row.name: row
        for row in fit_platt(
            create_literal_df(spark, data, f"name string, {SCORE_SCHEMA}"), ["name"]
        ).collect()
    }
    assert fits.pop("one class")[1:] == (2, 2, None, None)
    assert (fits["worked"].slope, fits["worked"].intercept) == pytest.approx(
        (0.692147, 0.324191), abs=1e-6
    )
    for name, fit in fits.items():
        probs, labels = np.array(groups[name]).T
        logits = -np.log(1 / probs.clip(1e-6, 1 - 1e-6) - 1)
        residuals = 1 / (1 + np.exp(-fit.slope * logits - fit.intercept)) - labels
        assert (residuals @ logits + fit.slope, residuals.sum()) == pytest.approx(
            (0, 0), abs=1e-7
        )


def test_platt_scaling_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        PlattScaling.fit(create_literal_df(spark, [(0.3, 1)], SCORE_SCHEMA))
