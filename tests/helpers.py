"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.trees import Forest, Tree
from riskloom.operators.frames import create_literal_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{row[i] + 0.0:.6e}" if isinstance(row[i], float) else repr(row[i])
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(
    spark: SparkSession,
    expression: str,
    values: Iterable[object],
    data_type: str = "double",
) -> list:
    """Evaluate a SQL expression over a column ``x`` containing the given values."""
    df = create_literal_df(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((np.sign(score_diffs) + 1) / 2))


def predict_leaf_values(
    tree: Tree, batch: Mapping[str, np.ndarray], node_index: int = 0
) -> np.ndarray:
    """Compute the leaf value for each row without Spark."""
    node = tree[node_index]
    if node.feature is None:
        return np.full(len(next(iter(batch.values()))), node.leaf_value)
    left, right = (
        predict_leaf_values(tree, batch, child)
        for child in (node.left_node, node.right_node)
    )
    return np.where(batch[node.feature] < node.threshold, left, right)


def margins_by_round(forest: Forest, batch: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return each row's log-odds after every boosting round, with shape ``(rounds, rows)``."""
    return forest.base_margin + np.cumsum(
        [predict_leaf_values(tree, batch) for tree in forest.trees], axis=0
    )


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table with pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_report(report_dir: Path | str, name: str) -> pd.DataFrame:
    """Read a CSV report with pandas, failing unless it has exactly one part file."""
    [part_file] = Path(report_dir, f"{name}.csv").glob("*.csv")
    return pd.read_csv(part_file)
