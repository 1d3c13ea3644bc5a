"""Versioned table storage for job inputs and outputs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickerloom import schemas
from tickerloom.runtime import hadoop_path, new_scratch_path, path_exists

log = logging.getLogger(__name__)

FULL, DISCARDED = "full", "discarded"


class _Write(NamedTuple):
    number: int
    label: str
    folder: str


class Store:
    """A table store that overlays job outputs in ``store_dir`` on the input tables in ``data_dir``.

    Inputs are read-only: either ``<data_dir>/<name>.parquet``, or a written table if ``data_dir`` is
    itself a store. Every write goes to a new folder ``<store_dir>/<name>/<number>-<label>`` and is
    committed once Spark adds the ``_SUCCESS`` marker. A table consists of its latest full write plus
    later appends, so a job can overwrite a table it is reading, and an interrupted write leaves the
    previous version intact. Only one job may write to a table at a time. Without ``store_dir``,
    outputs go to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.root = str(store_dir or new_scratch_path(spark, "store")).rstrip("/")

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def folders(self, name: str) -> list[str]:
        """Return the table's current folders, oldest first, or an empty list if it has not been written."""
        writes = self._complete_writes(name)
        start = max(
            (i for i, write in enumerate(writes) if write.label in (FULL, DISCARDED)),
            default=0,
        )
        return [write.folder for write in writes[start:] if write.label != DISCARDED]

    def superseded(self, name: str) -> list[str]:
        """Return the folders that were replaced or discarded. A retention policy may delete them."""
        current_folders = set(self.folders(name))
        return [
            w.folder
            for w in self._complete_writes(name)
            if w.folder not in current_folders
        ]

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self._paths(name)[0])

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(
            schemas.to_ddl(schemas.TABLE_SCHEMAS[name])
        ).parquet(*self._paths(name))

    def read_given(self, name: str) -> DataFrame:
        """Read the original input table, ignoring later writes. Fall back to the current table if there is no input."""
        if not path_exists(self.spark, self.input_path(name)):
            input_store = Store(self.spark, self.data_dir, self.data_dir)
            return (input_store if input_store.exists(name) else self).read(name)
        return self.spark.read.schema(
            schemas.to_ddl(schemas.TABLE_SCHEMAS[name])
        ).parquet(self.input_path(name))

    def read_present(self, name: str) -> DataFrame:
        """Read only the declared columns that exist in a table, whereas :meth:`read` fills missing ones with nulls."""
        existing_columns = self.read_whole(name).columns
        return self.read(name).drop(
            *(
                column
                for column in schemas.TABLE_SCHEMAS[name]
                if column not in existing_columns
            )
        )

    def read_whole(self, name: str) -> DataFrame:
        """Read all stored columns of a table, including extra ones such as features added by an upstream job."""
        paths = self._paths(name)
        return self.spark.read.parquet(*paths, mergeSchema=len(paths) > 1)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, and read them back."""
        return self._save_parquet(name, rows, FULL)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without rewriting it, and read them back."""
        self.take_over(name)
        return self._save_parquet(name, rows, "append")

    def discard(self, name: str) -> None:
        """Soft-delete the data written under ``name``. Its folders are retained as superseded."""
        if self.folders(name):
            file_system, marker = hadoop_path(
                self.spark, f"{self._next_folder(name, DISCARDED)}/_SUCCESS"
            )
            file_system.create(marker).close()

    def take_over(self, name: str) -> DataFrame:
        """Copy an input table into the store, if not already present, so that it can be appended to."""
        if not self.folders(name):
            self.replace(name, self.read_whole(name))
        return self.read(name)

    def has_write(self, name: str, label: str) -> bool:
        """Check whether a write with this label has been committed, so that a replay can skip it."""
        return any(write.label == label for write in self._complete_writes(name))

    def publish(self, name: str, writer: DataFrameWriter, label: str = FULL) -> str:
        """Save a writer's output, in any format, to the next version folder of ``name`` and return its path."""
        folder = self._next_folder(name, label)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder
        )
        log.info("%s written to %s", name, folder)
        return folder

    def _save_parquet(self, name: str, rows: DataFrame, label: str) -> DataFrame:
        folder = self.publish(name, rows.write.format("parquet"), label)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _paths(self, name: str) -> list[str]:
        committed_folders = self.folders(name) or Store(
            self.spark, self.data_dir, self.data_dir
        ).folders(name)
        return committed_folders or [self.input_path(name)]

    def _next_folder(self, name: str, label: str) -> str:
        version = max((write.number for write in self._writes(name, "")), default=0) + 1
        return f"{self.root}/{name}/{version:06d}-{label}"

    def _complete_writes(self, name: str) -> list[_Write]:
        return self._writes(name, "/_SUCCESS")

    def _writes(self, name: str, marker: str) -> list[_Write]:
        file_system, pattern = hadoop_path(
            self.spark, f"{self.root}/{name}/[0-9]*-*{marker}"
        )
        writes = []
        for file_status in file_system.globStatus(pattern) or ():
            folder = file_status.getPath().toString().removesuffix(marker)
            version, label = folder.rsplit("/", 1)[1].split("-", 1)
            writes.append(_Write(int(version), label, folder))
        return sorted(writes)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from ``data_dir``, which may be an input folder or a store."""
    return Store(spark, data_dir, data_dir).read(name)
