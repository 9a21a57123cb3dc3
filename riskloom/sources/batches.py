"""Incremental Parquet tables whose writes can be interrupted and resumed at any point.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. Readers
never see a partial batch, and replaying a committed batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.syntax import quote_identifier
from riskloom.operators.frames import project, create_literal_df, with_columns
from riskloom.operators.joins import null_safe_join
from riskloom.operators.ordered import latest_rows
from riskloom.sources import files

# A keyed table writes a full snapshot after this many change batches, to limit read amplification.
CHANGES_PER_SNAPSHOT = 16

# A bucketed log merges this many runs of one level into a run of the next. A run's bucket count is the
# smallest power of two that keeps the average bucket below ROWS_PER_BUCKET rows, capped at 2^HASH_BITS.
RUNS_PER_MERGE = 8
ROWS_PER_BUCKET = 50_000
HASH_BITS = 16


@dataclass(frozen=True)
class BatchLog:
    """An append-only table made of numbered batches."""

    spark: SparkSession
    path: str
    schema: StructType
    _written_here: set[int] = field(default_factory=set, init=False)

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch-*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )

    def has(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self.folder(batch)}/_SUCCESS")

    def append(
        self, df: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch):
            writer = project(df, [*self.schema.names, *partition_by]).write.mode(
                "overwrite"
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.partitionBy(list(partition_by)).parquet(self.folder(batch))
            self._written_here.add(batch)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_folders(
            [
                self.folder(batch)
                for batch in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def retain(self, should_retain: Callable[[int], bool]) -> None:
        """Delete batches that fail ``should_retain``. Only batches written by this instance are affected."""
        for batch in [
            batch for batch in self._written_here if not should_retain(batch)
        ]:
            files.remove_folder(self.spark, self.folder(batch))
            self._written_here.remove(batch)

    def folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch:010d}"


class BucketedLog:
    """A log of consecutive batches, numbered from 0, that supports key lookups without a full scan.

    Each batch is stored as a run that is hash-bucketed by key. Compaction is tiered: every eighth batch
    is merged with the previous seven, every 64th with the previous 63, and so on. Both the run count
    and write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, spread: str
    ):
        self._runs = BatchLog(spark, path, schema)
        self._hash = (
            f"shiftrightunsigned(xxhash64({quote_identifier(key)}), {64 - HASH_BITS})"
        )
        self._order = ["_bucket", key, spread]
        self._buckets: dict[int, dict[int, str]] = {}

    def look_up(self, wanted: DataFrame, before: int) -> DataFrame:
        """Read the buckets that may contain the keys in ``wanted``, from batches earlier than ``before``."""
        self._buckets = {
            run: self._buckets.get(run) or self._list_buckets(run)
            for run in _runs_before(before)
        }
        can_prune = any(len(buckets) > 1 for buckets in self._buckets.values())
        hashes = (
            [row[0] for row in wanted.selectExpr(self._hash).distinct().collect()]
            if can_prune
            else None
        )
        return self._runs.read_folders(
            [
                path
                for run in self._buckets.values()
                for path in _matching_buckets(run, hashes)
            ]
        )

    def append(
        self,
        rows: DataFrame,
        batch: int,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write a batch unless it is already committed. ``compact`` may drop rows when runs are merged."""
        if self._runs.has(batch):
            return
        old_runs = _runs_before(batch)
        new_runs = _runs_before(batch + 1)
        if runs_to_merge := [run for run in old_runs if run not in new_runs]:
            rows = project(rows, self._runs.schema.names).unionByName(
                self._runs.read(runs_to_merge)
            )
        bits = min((rows.count() // ROWS_PER_BUCKET).bit_length(), HASH_BITS)
        # A bucket ID is a 1 bit followed by the leading bits of the key hash.
        bucket_expr = f"{2**bits} + shiftright({self._hash}, {HASH_BITS - bits})"
        bucketed_df = with_columns(
            compact(rows) if compact and runs_to_merge else rows, _bucket=bucket_expr
        )
        # Unlike hash partitioning, range partitioning splits a hot key's bucket across tasks.
        self._runs.append(
            bucketed_df.repartitionByRange(*self._order) if bits else bucketed_df,
            batch,
            ["_bucket"],
        )
        self._runs.retain(lambda run: run in old_runs or run in new_runs)

    def _list_buckets(self, run: int) -> dict[int, str]:
        paths = files.glob_paths(
            self._runs.spark, f"{self._runs.folder(run)}/_bucket=*"
        )
        return {int(path.rpartition("=")[2]): path for path in paths}


def _runs_before(batch: int) -> list[int]:
    """Return the runs that cover all batches before ``batch``, each identified by its last batch ID."""
    runs, span = [], 1
    while batch:
        while batch % (span * RUNS_PER_MERGE) == 0:
            span *= RUNS_PER_MERGE
        runs.append(batch - 1)
        batch -= span
    return runs


def _matching_buckets(
    buckets: dict[int, str], hashes: Collection[int] | None
) -> list[str]:
    if len(buckets) < 2:
        return list(buckets.values())
    bits = max(buckets).bit_length() - 1
    return [
        buckets[bucket_id]
        for bucket_id in {2**bits + (h >> HASH_BITS - bits) for h in hashes}
        & buckets.keys()
    ]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus subsequent changes.

    Writing a snapshot retains the previous one for readers and replays. Older batches are deleted if
    this instance wrote them, and otherwise left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.columns = schema.names
        change_schema = (
            StructType(list(schema.fields))
            .add("_batch", "long")
            .add("_removed", "boolean")
        )
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self._changes = BatchLog(spark, f"{path}/changes", change_schema)

    def has(self, batch: int) -> bool:
        return self._snapshots.has(batch) or self._changes.has(batch)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there is none."""
        return max([*self._snapshots.batches(), *self._changes.batches()], default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        snapshot_ids, change_ids = self._parts(before)
        snapshot_df = self._snapshots.read(snapshot_ids)
        return (
            self._overlay(snapshot_df, self._changes.read(change_ids))
            if change_ids
            else snapshot_df
        )

    def upsert(self, rows: DataFrame, batch: int, removed: str = "false") -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching the ``removed`` predicate delete their key."""
        if self.has(batch):
            return
        snapshot_ids, change_ids = self._parts(batch)
        updates_df = project(
            rows, self.columns, _batch=f"{batch}L", _removed=f"({removed}) IS TRUE"
        )
        if not snapshot_ids:
            self._snapshots.append(updates_df.where("NOT _removed"), batch)
        elif len(change_ids) < CHANGES_PER_SNAPSHOT:
            self._changes.append(updates_df, batch)
        else:
            changes_df = self._changes.read(change_ids).unionByName(updates_df)
            self._snapshots.append(
                self._overlay(self._snapshots.read(snapshot_ids), changes_df), batch
            )
            for log in (self._snapshots, self._changes):
                log.retain(lambda batch_id: batch_id >= snapshot_ids[0])

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot (a list of at most one) and of the changes after it."""

        def list_visible(log: BatchLog) -> list[int]:
            return [
                batch for batch in log.batches() if before is None or batch < before
            ]

        snapshot_ids = list_visible(self._snapshots)[-1:]
        return snapshot_ids, [
            batch
            for batch in list_visible(self._changes)
            if batch > max(snapshot_ids, default=-1)
        ]

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(
            snapshot_df, project(changes_df, self.keys), self.keys, "left_anti"
        )
        upserts_df = latest_rows(changes_df, self.keys, ["_batch"]).where(
            "NOT _removed"
        )
        return unchanged_df.unionByName(project(upserts_df, self.columns))
