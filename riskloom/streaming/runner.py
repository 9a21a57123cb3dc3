"""File source, trigger configuration and exactly-once sinks shared by all streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.columns import get_numeric_columns
from riskloom.operators.frames import project, require_columns
from riskloom.sources import files
from riskloom.sources.batches import KeyedTable
from riskloom.sources.schemas import to_ddl
from riskloom.sources.tables import require_path, table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run a micro-batch every ``interval`` or, if unset, process available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob(NamedTuple):
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    trigger: TriggerConfig,
    column_types: str | None = None,
) -> DataFrame:
    """Stream the columns in ``types`` from a Parquet directory or a single file.

    Numeric columns take their types from the existing files, so imputed counts may be doubles.
    If the directory starts empty, declare such columns in ``column_types``, e.g. ``"a double, b int"``.
    """
    require_path(spark, path)
    # Spark reads a declared column that is absent from the files as null, which would look like missing data.
    # An empty directory has no schema to validate.
    with suppress(AnalysisException):
        existing = spark.read.parquet(path)
        require_columns(existing, types, f"The stream from {path}")
        types = {
            **types,
            **dict(
                project(
                    existing,
                    (name for name in get_numeric_columns(existing) if name in types),
                ).dtypes
            ),
        }
    if column_types:
        types = {
            **types,
            **{
                field.name: field.dataType.simpleString()
                for field in StructType.fromDDL(column_types)
            },
        }
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(types))
    if trigger.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    return reader.parquet(path)


def load_or_compute(
    spark: SparkSession, output_dir: str, name: str, compute: Callable[[], object]
) -> Any:
    """Compute and persist a small JSON value on a stream's first run, and reload it on every restart."""
    path = f"{output_dir}/_progress/{name}.json"
    try:
        return json.loads(files.read_text_file(spark, path))
    except json.JSONDecodeError:
        text = json.dumps(compute())
        files.write_note(spark, path, text)
        return json.loads(text)


def stream_writer(
    rows: DataFrame, output_dir: str, name: str, trigger: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer with the given trigger and a checkpoint alongside the table ``name``."""
    writer = rows.writeStream.option(
        "checkpointLocation", f"{output_dir}/_progress/{name}"
    )
    return (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    rows: DataFrame, output_dir: str, name: str, trigger: TriggerConfig
) -> StreamJob:
    """Append each row of a stream to a Parquet table exactly once."""
    path = table_path(output_dir, name)
    query = stream_writer(rows, output_dir, name, trigger).format("parquet").start(path)
    return StreamJob(
        query, lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def upsert_to_table(
    aggregated: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    trigger: TriggerConfig,
) -> StreamJob:
    """Upsert a streaming aggregation into a keyed table, writing only the groups updated in each batch."""
    table = KeyedTable(
        aggregated.sparkSession, f"{output_dir}/{name}", aggregated.schema, keys
    )
    writer = stream_writer(aggregated, output_dir, name, trigger).outputMode("update")
    return StreamJob(
        writer.foreachBatch(partial(upsert_stateful, table)).start(), table.read
    )


def upsert_stateful(table: KeyedTable, rows: DataFrame, batch: int) -> None:
    """Upsert the output of a stateful stream.

    A replayed batch may already be in the table, but it must still be evaluated so that Spark
    commits the state store.
    """
    if table.has(batch):
        rows.write.format("noop").mode("append").save()
    else:
        table.upsert(rows, batch)
