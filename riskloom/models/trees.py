"""Boosted tree data structures and vectorized Shapley value computation over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Attributions smaller than this are rounding noise and are reported as 0.
NEGLIGIBLE_ATTRIBUTION = 1e-12

# Number of split decisions bit-packed into one integer key, alongside the group ID from earlier splits.
SPLITS_PER_KEY = 32

Batch = Mapping[str, np.ndarray]


class Node(NamedTuple):
    """A tree node: either a split (values below ``threshold`` go left) or a leaf (``feature`` is None)."""

    feature: str | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: float


Tree = Sequence[Node]


class _Condition(NamedTuple):
    """Bounds on one feature along the path to a leaf, and the fraction of training weight that satisfied them."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class _LeafTable(NamedTuple):
    """A leaf's conditions by feature, and a Shapley value lookup table indexed by bitmask of satisfied conditions."""

    path: Mapping[str, _Condition]
    table: np.ndarray


def to_named_batch(
    rows: pa.Array, features: Sequence[str], fill_values: Sequence[float] | float = 0.0
) -> Batch:
    """Convert an Arrow list array (one list per row) to named columns, imputing null and non-finite values."""
    matrix = (
        rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(features))
    )
    return dict(
        zip(
            features,
            np.ascontiguousarray(np.where(np.isfinite(matrix), matrix, fill_values).T),
        )
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of shape (n_values, n_rows) to an Arrow list array with one list per table row."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * matrix.shape[0]
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _row_count(batch: Batch) -> int:
    return len(next(iter(batch.values())))


def _leaves(
    tree: Tree, position: int, path: Mapping[str, _Condition]
) -> Iterator[tuple[float, Mapping[str, _Condition]]]:
    """Yield the value and per-feature path conditions of each leaf in the subtree at ``position``."""
    node = tree[position]
    if node.feature is None:
        yield node.leaf_value, path
        return
    low, high, share = path.get(node.feature, _Condition())
    child_bounds = {
        node.left_node: (low, min(high, node.threshold)),
        node.right_node: (max(low, node.threshold), high),
    }
    for child, bounds in child_bounds.items():
        child_condition = _Condition(*bounds, share * tree[child].cover / node.cover)
        yield from _leaves(tree, child, {**path, node.feature: child_condition})


def _leaf_shapley(
    shares: np.ndarray, quadrature: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute per-feature Shapley values of a unit-valued leaf for every subset of satisfied conditions.

    The leaf's value function is a product with one factor per feature: a 0/1 indicator of the condition
    if the feature is known, otherwise the condition's share. For such games the Shapley value is the
    integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    feature_indices = np.arange(len(shares))
    satisfied = (np.arange(2 ** len(shares)) >> feature_indices[:, None]) & 1
    delta = satisfied - shares[:, None]
    points, weights = quadrature
    factors = shares[:, None, None] + delta[:, :, None] * (points + 1) / 2
    return delta * (factors.prod(axis=0) / factors * weights / 2).sum(axis=2)


def _group_rows_by_splits(tree: Tree, batch: Batch) -> tuple[Batch, np.ndarray]:
    """Group rows with identical decisions at every split. Return one row per group and each row's group ID."""
    splits = dict.fromkeys(
        (node.feature, node.threshold) for node in tree if node.feature is not None
    )
    group_ids = np.zeros(_row_count(batch), dtype=np.int64)
    for split_chunk in batched(splits, SPLITS_PER_KEY):
        split_bits = np.zeros(len(group_ids), dtype=np.uint32)
        for feature, threshold in split_chunk:
            split_bits += split_bits + (batch[feature] < threshold)
        group_ids = (
            pa.array(group_ids << SPLITS_PER_KEY | split_bits)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    representative_indices = np.empty(group_ids.max(initial=-1) + 1, dtype=np.intp)
    representative_indices[group_ids] = np.arange(len(group_ids))
    return {
        feature: batch[feature].take(representative_indices)
        for feature in {feature for feature, _ in splits}
    }, group_ids


def _tree_shapley(leaf_tables: Sequence[_LeafTable], batch: Batch) -> Batch:
    """Compute one tree's Shapley values for a batch containing the features it splits on."""
    values = {feature: np.zeros(len(column)) for feature, column in batch.items()}

    @cache
    def in_range(feature: str, low: float, high: float) -> np.ndarray:
        return ((batch[feature] >= low) & (batch[feature] < high)).view(np.uint8)

    for path, table in leaf_tables:
        bitmask = np.zeros(_row_count(batch), dtype=np.min_scalar_type(2 ** len(path)))
        for name, condition in reversed(path.items()):
            bitmask += bitmask + in_range(name, condition.low, condition.high)
        for name, contribution in zip(path, table.take(bitmask, axis=0).T):
            values[name] += contribution
    return values


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in boosting order. A row's log-odds are ``base_margin`` plus the sum of its leaf values."""

    trees: Sequence[Tree]
    base_margin: float = 0.0

    def __post_init__(self) -> None:
        object.__setattr__(self, "trees", tuple(map(tuple, self.trees)))

    @property
    def used_features(self) -> set[str]:
        return {node.feature for tree in self.trees for node in tree} - {None}

    @property
    def expected_margin(self) -> float:
        """The expected log-odds when no features are known (the SHAP base value)."""
        return self.base_margin + sum(
            node.leaf_value * node.cover / tree[0].cover
            for tree in self.trees
            for node in tree
            if node.feature is None
        )

    @property
    def leaf_values(self) -> list[list[float]]:
        """The leaf values of each tree, from left to right."""
        return [[value for value, _ in _leaves(tree, 0, {})] for tree in self.trees]

    @cached_property
    def _leaf_tables(self) -> list[list[_LeafTable]]:
        """Leaf lookup tables for each tree. They are independent of the input, so a task reuses them across batches."""
        leaves_by_tree = [
            [(value, path) for value, path in _leaves(tree, 0, {}) if path]
            for tree in self.trees
        ]
        max_path_length = max(
            (len(path) for leaves in leaves_by_tree for _, path in leaves), default=0
        )
        quadrature = np.polynomial.legendre.leggauss(max_path_length // 2 + 1)

        def build_leaf_table(
            value: float, path: Mapping[str, _Condition]
        ) -> _LeafTable:
            shares = np.array([condition.share for condition in path.values()])
            return _LeafTable(
                path, np.ascontiguousarray(value * _leaf_shapley(shares, quadrature).T)
            )

        return [
            [build_leaf_table(*leaf) for leaf in leaves] for leaves in leaves_by_tree
        ]

    def shapley_values(self, batch: Batch, features: Sequence[str]) -> np.ndarray:
        """Compute exact path-dependent Shapley values in log-odds, with shape (n_features, n_rows)."""
        values = np.zeros((len(features), _row_count(batch)))
        values_by_feature = dict(zip(features, values))
        for tree, leaf_tables in zip(self.trees, self._leaf_tables):
            representative_rows, group_ids = _group_rows_by_splits(tree, batch)
            for name, group_values in _tree_shapley(
                leaf_tables, representative_rows
            ).items():
                values_by_feature[name] += group_values.take(group_ids)
        values[np.abs(values) < NEGLIGIBLE_ATTRIBUTION] = 0.0
        return values
