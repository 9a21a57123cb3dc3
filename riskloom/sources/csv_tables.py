"""Read CSV files with headers as typed tables. Files remain splittable even with multiline fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, lit

from riskloom.operators.frames import aggregate, project, create_literal_df
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordered import running_totals
from riskloom.session import checkpoint, stage
from riskloom.sources.records import has_multiline_records, read_records
from riskloom.sources.schemas import SNAPSHOT_TYPES, to_ddl

# RFC 4180 quoting, no trimming, and the pandas representation of non-finite numbers.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
STRICT_OPTIONS = CSV_OPTIONS | {"mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    number_rows: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read all CSV columns with lowercase names, failing on values that do not match their type.

    Passing ``types`` disables schema inference, and unlisted columns are read as strings. ``multiline`` sets
    whether fields may contain line breaks; by default this is detected by scanning for unclosed quotes.
    ``number_rows`` adds a ``row_id`` in file order if the column is missing.
    """
    if multiline is None:
        multiline = has_multiline_records(spark, path)
    reader = (_MultilineCsvReader if multiline else _SingleLineCsvReader)(spark, path)
    source_types = {
        header.lower(): dtype for header, dtype in reader.columns(infer=types is None)
    }
    if types is None:
        types = {
            name: _resolve_column_type(name, inferred_type)
            for name, inferred_type in source_types.items()
        }
    schema = to_ddl({name: types.get(name, "string") for name in source_types})
    return reader.rows(
        schema, "row_id" if number_rows and "row_id" not in source_types else None
    )


def _resolve_column_type(name: str, inferred_type: str) -> str:
    """Prefer the declared type for known columns, so codes remain strings and keep their leading zeros."""
    declared_type = SNAPSHOT_TYPES.get(name, inferred_type)
    # A label may be a rating or 0/1, and a median-imputed count may be fractional.
    use_inferred = name == "label" or (
        inferred_type == "double" and declared_type in ("int", "bigint")
    )
    return inferred_type if use_inferred else declared_type


class _SingleLineCsvReader:
    """Reads CSV with one record per line, which Spark's built-in reader can split."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def columns(self, infer: bool) -> list[tuple[str, str]]:
        return (
            self._spark.read.options(**CSV_OPTIONS, inferSchema=infer)
            .csv(self._path)
            .dtypes
        )

    def rows(self, schema: str, row_id_column: str | None) -> DataFrame:
        scan_df = (
            self._spark.read.options(**STRICT_OPTIONS, enforceSchema="false")
            .schema(schema)
            .csv(self._path)
        )
        return (
            with_file_position(scan_df, scan_df.columns, row_id_column)
            if row_id_column
            else scan_df
        )


class _MultilineCsvReader:
    """Reassembles multiline records, then applies Spark's CSV parser and schema inference."""

    def __init__(self, spark: SparkSession, path: str):
        records_df = read_records(spark, path)
        headers_df = project(
            records_df.where("is_header"),
            ["record"],
            names="""lower(replace(record, '"'))""",
        )
        headers = (
            aggregate(headers_df, ["names"], record="min(record)").limit(2).collect()
        )
        if not headers:
            raise ValueError(f"{path} has no header.")
        if len(headers) > 1:
            raise ValueError(
                f"A header does not conform to the others in {path}: {[row.record for row in headers]}"
            )
        self._header = create_literal_df(spark, [(headers[0].record,)], "record string")
        self._body = records_df.where("NOT is_header")

    def columns(self, infer: bool) -> list[tuple[str, str]]:
        spark = self._body.sparkSession
        records_df = (
            self._header.union(self._body.select("record")) if infer else self._header
        )
        # Only the JVM reader accepts a Dataset[String]; the Python reader needs an RDD and would pickle every row.
        dataset = getattr(records_df._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return DataFrame(
            spark.read.options(**CSV_OPTIONS, inferSchema=infer)._jreader.csv(dataset),
            spark,
        ).dtypes

    def rows(self, schema: str, row_id_column: str | None) -> DataFrame:
        # Wrap the parser in a generator so it runs once per record, however many downstream filters use its fields.
        fields = inline(array(from_csv("record", lit(schema), STRICT_OPTIONS)))
        return self._body.select(
            fields, *([col("row_no").alias(row_id_column)] if row_id_column else [])
        )


def with_file_position(
    scan_df: DataFrame,
    columns: Sequence[str],
    output_column: str,
    file_column: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers to a text or CSV scan, ordered by file path and position in the file.

    If set, ``file_column`` holds the file path and numbering restarts for each file. Tasks count
    their blocks locally, so only per-block row counts are shuffled.
    """
    staged_df = stage(
        project(
            scan_df,
            columns,
            _file="_metadata.file_path",
            _block="_metadata.file_block_start",
            _serial="monotonically_increasing_id()",
        )
    )
    block_keys = ["_file", "_block"]
    block_counts_df = checkpoint(
        aggregate(staged_df, block_keys, n="count(*)", first="min(_serial)")
    )
    cumulative_df = running_totals(
        block_counts_df, ["_file"] if file_column else [], block_keys, {"n": "n"}
    )
    offsets_df = project(cumulative_df, block_keys, _shift="n_running - n + 1 - first")
    position_exprs = {output_column: "_serial + _shift"} | (
        {file_column: "_file"} if file_column else {}
    )
    return project(
        lookup_join(staged_df, offsets_df, block_keys), columns, **position_exprs
    )
