"""Run NumPy code over Arrow batches inside Spark tasks, with bounded memory."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from riskloom.llm.ragged import sizes_to_offsets
from riskloom.operators.frames import aggregate, project
from riskloom.session import new_temp_path
from riskloom.sources import files

Batch = TypeVar("Batch")

# The JVM and the Python worker each hold copies of a batch, and Spark's default size assumes short rows.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23

# Intermediate arrays are many times larger than the input text, so batches are split into slices of this size.
SLICE_BYTES = 2**19

# Text passed to tasks: null becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

_prepared_sessions = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship the library source to the executors once per SparkContext."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_sessions:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("riskloom"), "riskloom")
        path = f"{new_temp_path(spark, 'riskloom')}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_sessions.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` text bytes or list items. An oversized row gets its own slice, unsplit."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def _release_memory_between_batches(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Release unused memory after each batch. Workers are reused across tasks, and Arrow's pool would retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_arrow_kernel(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
    argument: str = TEXT_EXPR,
    limit: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``kernel`` to slices of ``argument`` (the text by default) in an Arrow UDF.

    The kernel is broadcast along with any model it is bound to, so each worker loads it only once.
    """
    prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _release_memory_between_batches(batches):
            for row_slice in iter_slices(batch, limit):
                yield broadcast_kernel.value(batch[row_slice])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()(expr(argument))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    temp_column = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_column, struct_column)
    field_names = with_struct.schema[temp_column].dataType.names
    return (
        with_struct.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`apply_arrow_kernel`, but maps record batches with a ``text`` column to any number of rows."""
    prepare_workers(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_between_batches(batches):
            for row_slice in iter_slices(batch["text"], limit):
                yield broadcast_kernel.value(batch[row_slice])

    return df.mapInArrow(apply, schema)


def count_keys(
    docs: DataFrame, label_expr: str, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the 64-bit keys that ``extract_keys`` finds in the texts, per label. Returns ``label, key, n``.

    ``label_expr`` must be a non-null string expression. Counts are pre-aggregated per batch in the Python worker.
    """
    prepare_workers(docs.sparkSession)

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_between_batches(batches):
            for label_value in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label_value))
                for row_slice in iter_slices(texts, BATCH_BYTES):
                    keys, counts = _aggregate_key_counts(texts[row_slice], extract_keys)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label_value, len(keys)),
                            "key": keys,
                            "n": counts,
                        }
                    )

    partial_counts = project(docs, [], label=label_expr, text=TEXT_EXPR).mapInArrow(
        count_partition_keys, "label string, key long, n long"
    )
    return aggregate(partial_counts, ["label", "key"], n="sum(n)")


def _aggregate_key_counts(
    texts: pa.Array, extract_keys: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    slice_keys, slice_counts = zip(
        *(
            np.unique(extract_keys(texts[row_slice]), return_counts=True)
            for row_slice in iter_slices(texts)
        )
    )
    keys, inverse_indices = np.unique(np.concatenate(slice_keys), return_inverse=True)
    return keys.view(np.int64), np.bincount(
        inverse_indices, np.concatenate(slice_counts)
    ).astype(np.int64)
