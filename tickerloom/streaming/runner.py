"""Run streaming queries that write to store tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, month, pmod, sequence, year

from tickerloom import schemas
from tickerloom.operators.joins import last_per_key
from tickerloom.runtime import (
    hadoop_path,
    materialize,
    path_exists,
    scratch_scope,
    create_small_dataframe,
)
from tickerloom.sources.store import FULL, Store

FILES_PER_BATCH_SETTING = "spark.tickerloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1000
# Compact every COMPACTION_INTERVAL batches if relative growth since the last compaction reaches COMPACTION_GROWTH.
COMPACTION_INTERVAL = 16
COMPACTION_GROWTH = 0.25
KEY_BUCKETS = 32
# Maximum number of batch keys to push down to the scan as an IN filter for row group skipping.
MAX_LISTED_KEYS = 500


def read_stream(store: Store, name: str) -> DataFrame:
    """Read an input table as a file stream. The glob matches either a directory or a single file."""
    if store.exists(name) and not path_exists(store.spark, store.input_path(name)):
        raise ValueError(
            f"A stream reads files that land in {store.input_path(name)}, not a table that jobs replace."
        )
    files_per_batch = store.spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = store.spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{store.data_dir}/{{{name}.parquet}}"
    )


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last checkpoint of stream ``name`` in this store."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(handle_batch)
    )
    writer = writer.option("checkpointLocation", f"{store.root}/_progress/{name}")
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_by_latest_revision(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``revision`` (batch ID) per key."""
    return partial(last_per_key, keys=keys, order=["revision"])


@dataclass(frozen=True)
class StreamTable:
    """A streaming sink table stored as one directory per micro-batch.

    If ``merge`` is set, writes are upserts: each batch writes only its own changes, and ``merge``
    reduces them to one current row per key on read and during periodic compaction.

    If ``by`` is set, batch and compaction output is partitioned and sorted by that column. Dates are
    partitioned by month and other types by hash bucket, which lets :meth:`near` prune partitions.
    """

    store: Store
    name: str
    columns: dict[str, str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    by: str | None = None

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch with one row per key. Return False if an earlier attempt already wrote it."""
        label = f"batch{batch_id}"
        if self.store.has_write(self.name, label):
            return False
        if batch_id % COMPACTION_INTERVAL == 0 and self._has_grown():
            self._write(self.read(), FULL)
        self._write(
            rows.selectExpr(
                *(f"CAST({name} AS {dtype})" for name, dtype in self.columns.items())
            ),
            label,
        )
        return True

    def changes(self) -> DataFrame:
        """Return all rows written so far, without merging."""
        return self._read(self.store.folders(self.name))

    def read(self) -> DataFrame:
        if self.merge and len(self.store.folders(self.name)) > 1:
            return self.merge(self.changes()).select(*self.columns)
        return self.changes()

    def near(self, batch_df: DataFrame, days: int = 0) -> DataFrame:
        """Return a superset of the unmerged rows matching ``batch_df`` on ``by``, within ``days`` for dates."""
        if not (folders := self.store.folders(self.name)):
            return self._read([])
        key_col = col(self.by)
        keys = batch_df.select(
            explode(sequence(key_col - days, key_col + days)).alias(self.by)
            if days
            else key_col
        ).distinct()
        key_rows = keys.select(key_col, self._part()).take(MAX_LISTED_KEYS + 1)
        has_all_keys = len(key_rows) <= MAX_LISTED_KEYS
        # Safe to collect: the partition count is bounded by the number of months or hash buckets.
        partition_rows = (
            key_rows if has_all_keys else keys.select(self._part()).distinct().collect()
        )
        partitions = {f"part={row.part}" for row in partition_rows}
        rows = self._read(
            [
                f"{folder}/{partition}"
                for folder in folders
                for partition in self._parts_in(folder) & partitions
            ]
        )
        return (
            rows.where(key_col.isin([row[0] for row in key_rows]))
            if has_all_keys
            else rows
        )

    def _part(self) -> Column:
        if self.columns[self.by] == "date":
            return (year(self.by) * 100 + month(self.by)).alias("part")
        return pmod(F.hash(self.by), KEY_BUCKETS).alias("part")

    def _parts_in(self, folder: str) -> set[str]:
        file_system, path = hadoop_path(self.store.spark, folder)
        return {status.getPath().getName() for status in file_system.listStatus(path)}

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = schemas.to_ddl(self.columns)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*folders)
            if folders
            else create_small_dataframe(spark, [], schema)
        )

    def _write(self, rows: DataFrame, label: str) -> None:
        """Write Parquet. With ``by``, range partitioning limits the file count and a row hash salts skewed keys."""
        writer = rows.write
        if self.by:
            partitioned_df = materialize(rows).select("*", self._part())
            writer = partitioned_df.orderBy(
                "part", self.by, F.hash(*self.columns)
            ).write.partitionBy("part")
        self.store.publish(self.name, writer.format("parquet"), label)

    def _has_grown(self) -> bool:
        paths = (
            hadoop_path(self.store.spark, folder)
            for folder in self.store.folders(self.name)
        )
        sizes = [
            file_system.getContentSummary(path).getLength()
            for file_system, path in paths
        ]
        return len(sizes) > 1 and sum(sizes[1:]) >= COMPACTION_GROWTH * sizes[0]
