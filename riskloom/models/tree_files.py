"""Convert boosted trees between plain Python objects and MLlib models.

MLlib only exposes a model's nodes, or builds a model from nodes, through its persistence format. This
module reads that format to explain and truncate fitted models, and writes it so the JVM can score any
forest, regardless of where it was trained.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.trees import Forest, Node, Tree
from riskloom.session import new_temp_path
from riskloom.sources import files

# Table schemas of a saved MLlib ensemble. Node IDs are in preorder, and impurityStats[0] is the node's weight.
TREE_METADATA_SCHEMA = "treeID int, metadata string, weight double"
NODE_DATA_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Sentinel for a leaf's feature index and child IDs, and for a numeric split's numCategories.
ABSENT = -1

# Maximum number of forests cached in the driver JVM.
FOREST_CACHE_SIZE = 16


@contextmanager
def _staging_folder(spark: SparkSession) -> Iterator[str]:
    folder = new_temp_path(spark, "trees")
    try:
        yield folder
    finally:
        files.remove_folder(spark, folder)


def read_trees(
    spark: SparkSession, folder: str, features: Sequence[str], scales: Sequence[float]
) -> list[Tree]:
    """Read a saved ensemble over numeric ``features``, multiplying each tree's leaf values by its scale."""

    def parse_node(node_data: dict, scale: float) -> Node:
        cover = node_data["impurityStats"][0] or 1.0
        if node_data["leftChild"] == ABSENT:
            return Node(None, None, None, None, scale * node_data["prediction"], cover)
        split = node_data["split"]
        if split["numCategories"] != ABSENT:
            raise ValueError(
                f"{features[split['featureIndex']]} is split as a category; encode it as 0/1 columns."
            )
        # MLlib branches left on value <= threshold, whereas Node branches left on value < threshold.
        threshold = (
            math.nextafter(split["leftCategoriesOrThreshold"][0], math.inf) + 0.0
        )
        return Node(
            features[split["featureIndex"]],
            threshold,
            node_data["leftChild"],
            node_data["rightChild"],
            None,
            cover,
        )

    rows = (
        spark.read.schema(NODE_DATA_SCHEMA)
        .parquet(f"{folder}/data")
        .toArrow()
        .to_pylist()
    )
    rows.sort(key=lambda row: (row["treeID"], row["nodeData"]["id"]))
    by_tree = groupby(rows, lambda row: row["treeID"])
    return [
        [parse_node(row["nodeData"], scale) for row in tree_rows]
        for (_, tree_rows), scale in zip(by_tree, scales, strict=True)
    ]


def extract_forest(
    spark: SparkSession, classifier: GBTClassificationModel, features: Sequence[str]
) -> Forest:
    """Extract a fitted classifier's trees with leaf values in log-odds. MLlib's margin is half the log-odds."""
    with _staging_folder(spark) as folder:
        classifier.save(folder)
        return Forest(
            read_trees(
                spark,
                folder,
                features,
                [2 * weight for weight in classifier.treeWeights],
            )
        )


def _serialize_nodes(
    tree: Tree, feature_indices: Mapping[str, int], position: int = 0, node_id: int = 0
) -> list[dict]:
    node = tree[position]
    value, descendants = node.leaf_value or 0.0, []
    node_data = {
        "id": node_id,
        "prediction": value,
        "impurity": 0.0,
        "impurityStats": [node.cover, node.cover * value, node.cover * value**2],
        "rawCount": math.ceil(node.cover),
        "gain": 0.0,
        "leftChild": ABSENT,
        "rightChild": ABSENT,
        "split": {
            "featureIndex": ABSENT,
            "leftCategoriesOrThreshold": [],
            "numCategories": ABSENT,
        },
    }
    if node.feature is not None:
        inclusive_threshold = math.nextafter(node.threshold, -math.inf)
        node_data["split"] |= {
            "featureIndex": feature_indices[node.feature],
            "leftCategoriesOrThreshold": [inclusive_threshold],
        }
        for child_field, child in (
            ("leftChild", node.left_node),
            ("rightChild", node.right_node),
        ):
            node_data[child_field] = node_id + 1 + len(descendants)
            descendants += _serialize_nodes(
                tree, feature_indices, child, node_data[child_field]
            )
    return [node_data, *descendants]


def _build_metadata_json(spark: SparkSession, class_name: str, **sizes: int) -> str:
    base_metadata = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "uid": class_name,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        base_metadata
        | {"timestamp": 0, "paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        | sizes
    )


def _write_table(
    spark: SparkSession, folder: str, rows: list[dict], schema: str
) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), buffer
    )
    files.write_bytes(spark, f"{folder}/part-0.parquet", buffer.getvalue().to_pybytes())


@lru_cache(maxsize=FOREST_CACHE_SIZE)
def build_regressor(
    spark: SparkSession, forest: Forest, features: tuple[str, ...]
) -> GBTRegressionModel:
    """Build an MLlib regressor that predicts the forest's summed leaf values from a vector of ``features``.

    The model is cached and shared, so pass params to ``transform`` instead of setting them on the model.
    """
    feature_indices = {name: i for i, name in enumerate(features)}
    tree_metadata = _build_metadata_json(spark, "DecisionTreeRegressionModel")
    trees = [
        {"treeID": i, "metadata": tree_metadata, "weight": 1.0}
        for i in range(len(forest.trees))
    ]
    nodes = [
        {"treeID": i, "nodeData": n}
        for i, tree in enumerate(forest.trees)
        for n in _serialize_nodes(tree, feature_indices)
    ]
    ensemble_metadata = _build_metadata_json(
        spark, "GBTRegressionModel", numFeatures=len(features), numTrees=len(trees)
    )
    with _staging_folder(spark) as folder:
        files.write_note(spark, f"{folder}/metadata/part-0.txt", ensemble_metadata)
        _write_table(spark, f"{folder}/treesMetadata", trees, TREE_METADATA_SCHEMA)
        _write_table(spark, f"{folder}/data", nodes, NODE_DATA_SCHEMA)
        return GBTRegressionModel.load(folder)
