"""Read Parquet and CSV tables, and write job results to an output directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.syntax import quote_identifier
from riskloom.operators.frames import project, require_columns
from riskloom.sources import files
from riskloom.sources.csv_tables import CSV_OPTIONS, read_csv


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input path does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    *,
    file_format: Literal["parquet", "csv"] | None = None,
    multiline: bool | None = None,
    number_rows: bool = True,
) -> DataFrame:
    """Read ``columns`` from Parquet or CSV with a header, based on ``file_format`` or the file extension.

    ``schema`` assigns types by column name, and by default also selects and orders the columns. Without
    it, CSV types are inferred, but codes remain strings to preserve leading zeros. Missing columns and
    values that do not match their type raise an error.

    CSV headers are lowercased and must match across files; use ``ingest`` for files with differing headers.
    Quoted fields may contain line breaks, and large files are still read in parallel. Set ``multiline``
    explicitly to skip the detection scan. Unless ``number_rows`` is false, CSV rows without a ``row_id``
    are numbered in file order.
    """
    if file_format not in (None, "parquet", "csv"):
        raise ValueError(f"Unknown format {file_format}; tables are parquet or csv.")
    require_path(spark, path)
    as_csv = is_csv(path) if file_format is None else file_format == "csv"
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema or []
    types = {
        field.name.lower() if as_csv else field.name: field.dataType.simpleString()
        for field in fields
    }
    if columns is None and types:
        columns = list(types)
    if as_csv:
        df = read_csv(
            spark,
            path,
            types or None,
            number_rows and (columns is None or "row_id" in columns),
            multiline,
        )
    else:
        df = spark.read.parquet(path)
    if columns is None:
        return df
    require_columns(df, columns, f"Reading {path}")
    cast_exprs = {
        name: f"cast({quote_identifier(name)} AS {dtype})"
        for name, dtype in types.items()
    }
    return project(
        df,
        [],
        **{name: cast_exprs.get(name, quote_identifier(name)) for name in columns},
    )


def is_csv(path: str) -> bool:
    """Return whether the path has a plain or compressed CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def report_name(*labels: str) -> str:
    """Build a snake_case file name from labels such as ``"Test Dataset"``."""
    return "_".join(labels).lower().replace(" ", "_")


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. A rerun overwrites only that job's named outputs."""

    path: str

    def table_path(self, name: str) -> str:
        return table_path(self.path, name)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Use for outputs that grow with the input."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.table_path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header, one file per partition, and read it back."""
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{self.path}/{name}.csv")
        return self.read_csv(df.sparkSession, name, df.schema)

    def write_report(
        self, name: str, df: DataFrame, *order_by: str | Column
    ) -> DataFrame:
        """Write a summary of bounded size as a single CSV file and read it back."""
        report_df = df.coalesce(1)
        return self.write_csv(
            name, report_df.sortWithinPartitions(*order_by) if order_by else report_df
        )

    def read_csv(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read a CSV output from this directory with the given schema, allowing multiline fields."""
        path = f"{self.path}/{name}.csv"
        require_path(spark, path)
        return (
            spark.read.options(**CSV_OPTIONS, multiLine="true", lineSep="\n")
            .schema(schema)
            .csv(path)
        )
