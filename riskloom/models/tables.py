"""Load externally trained models from the ``model_bundles`` and ``model_trees`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.models.bundle import ModelBundle
from riskloom.models.calibration import IsotonicMap
from riskloom.models.trees import Forest, Node
from riskloom.sources.tables import require_path, table_path

SCHEMAS = {
    "model_bundles": """outcome string, target_column string, features array<string>,
        medians array<double>, base_margin double, use_calibrated boolean,
        knot_x array<double>, knot_y array<double>""",
    "model_trees": """tree_id bigint, outcome string, round_no int,
        nodes array<struct<node: int, feature: string, threshold: double, left_node: int,
                           right_node: int, leaf_value: double, cover: double>>""",
}


def _read_rows(
    spark: SparkSession, folder: str, table_name: str, max_rows: int
) -> list[dict]:
    path = table_path(folder, table_name)
    require_path(spark, path)
    rows = (
        spark.read.schema(SCHEMAS[table_name])
        .parquet(path)
        .limit(max_rows + 1)
        .toArrow()
        .to_pylist()
    )
    if len(rows) > max_rows:
        raise ValueError(
            f"{path} has more than {max_rows} rows, too many to send to executors."
        )
    return rows


def read_model_tables(
    spark: SparkSession, folder: str, max_trees: int
) -> list[ModelBundle]:
    """Read both model tables in ``folder`` and build one model bundle per outcome."""
    trees = sorted(
        _read_rows(spark, folder, "model_trees", max_trees),
        key=lambda row: row["round_no"],
    )

    def build_bundle(row: dict) -> ModelBundle:
        outcome_trees = [
            tree["nodes"] for tree in trees if tree["outcome"] == row["outcome"]
        ]
        return ModelBundle.of(
            row["outcome"],
            row["target_column"],
            dict(zip(row["features"], row["medians"], strict=True)),
            Forest(
                [
                    [Node(*map(node.get, Node._fields)) for node in nodes]
                    for nodes in outcome_trees
                ],
                row["base_margin"],
            ),
            IsotonicMap(row["knot_x"], row["knot_y"]),
            row["use_calibrated"],
        )

    return [
        build_bundle(row)
        for row in _read_rows(spark, folder, "model_bundles", max_trees)
    ]
