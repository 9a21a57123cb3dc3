"""Spark session setup and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.sources import files

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MIN_ROWS_PER_FILE = 10_000

_checkpoint_setup = threading.Lock()
_rows_written: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def build_session(app_name: str = "riskloom") -> SparkSession:
    """Get or create a session with the recommended settings; ``spark-submit`` supplies the rest."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    On a cluster, the setting must point to storage shared by all executors. Only local sessions fall
    back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_setup:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    observed_df = df.observe("written", expr("count(1) AS rows"))
    checkpointed_df = observed_df.checkpoint()
    # Read the metric from the plan: an ``Observation`` blocks forever if a busy listener bus drops its event.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("written")
    if metrics.isDefined():
        _rows_written[checkpointed_df] = metrics.get().getLong(0)
    return checkpointed_df


def row_count(df: DataFrame) -> int:
    """Count the rows of ``df``, reusing any count recorded by :func:`checkpoint` to avoid another job."""
    return _rows_written[df] if df in _rows_written else df.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. This preserves lineage and leaves no files behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def stage(df: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet so wide tables benefit from column pruning.

    With ``expected_rows``, the output is split into enough files for all cores to read, even if few tasks write it.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "staged")
    _staged_paths.get([]).append(path)
    rows_per_core = max(
        math.ceil(expected_rows / spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )
    df.write.option("maxRecordsPerFile", rows_per_core if expected_rows else 0).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by :func:`stage` in this scope on exit, even after an error.

    Results may still depend on those tables, so write them before leaving the scope. Scopes can be nested.
    """
    paths: list[str] = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            files.remove_folder(spark, path)


def concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
