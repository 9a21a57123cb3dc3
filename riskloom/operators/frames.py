"""DataFrame helpers for building query plans from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.syntax import array_of, sql_literal, quote_identifier


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of ``expression AS name`` strings."""
    return [f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()]


def project(
    df: DataFrame, keep_columns: Iterable[str], /, **expressions: str
) -> DataFrame:
    """Select ``keep_columns``, followed by the named expressions."""
    return df.selectExpr(
        *map(quote_identifier, keep_columns), *alias_expressions(expressions)
    )


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, by: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by the columns ``by`` and compute the named aggregates."""
    return df.groupBy(*map(quote_identifier, by)).agg(
        *map(expr, alias_expressions(expressions))
    )


def stack(
    df: DataFrame,
    keep_columns: Iterable[str],
    key_column: str,
    cases: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per case, with its name in ``key_column`` and its expressions as columns."""
    struct_exprs = (
        f"struct({', '.join(alias_expressions({key_column: sql_literal(case), **fields}))})"
        for case, fields in cases.items()
    )
    return df.selectExpr(
        *map(quote_identifier, keep_columns), f"inline({array_of(struct_exprs)})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so Spark can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(df: DataFrame) -> DataFrame:
    """Collect a result of bounded size to the driver and embed it in the plan instead of writing it to storage."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Fail fast with a ``ValueError`` if ``df`` is missing any of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{operation} needs columns that the table lacks: {', '.join(missing_columns)}"
        )
