"""Spark runtime utilities for shared storage, parallelism and concurrent actions."""

from __future__ import annotations

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType

HOT_KEY_ROWS_SETTING = "spark.tickerloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_CODEGEN_FIELDS = 30
SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20

_SCRATCH_SCOPE: ContextVar[ExitStack] = ContextVar("scratch_scope")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def list_input_files(rows: DataFrame) -> list[str]:
    """Return ``rows.inputFiles()`` in one JVM call instead of several per file. Relies on URIs having no newlines."""
    joined_uris = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", rows._jdf.inputFiles()
    )
    return joined_uris.split("\n") if joined_uris else []


def materialize(
    rows: DataFrame, files_by: Column | None = None, batch_rows: int | None = None
) -> DataFrame:
    """Compute ``rows`` once by writing a scratch Parquet table to the shared directory and reading it back.

    Unlike a cache, the table survives executor loss; unlike a checkpoint, it supports column pruning
    and provides size statistics. It is retained until its :func:`scratch_scope` or the application ends.
    ``files_by`` partitions the output, so filters can skip files based on their statistics.
    For very large rows, ``batch_rows`` caps the row group size, limiting the rows a reader holds in memory.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    writer = (
        rows.write
        if files_by is None
        else rows.withColumn("_files", files_by).write.partitionBy("_files")
    )
    if batch_rows:
        writer = writer.option("parquet.block.row.count.limit", batch_rows)
    writer.parquet(scratch_dir)
    file_system, path = hadoop_path(spark, scratch_dir)
    if scope := _SCRATCH_SCOPE.get(None):
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir, recursiveFileLookup=True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then immediately delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Override a session config value inside the block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def wide_row_codegen_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable whole-stage codegen for wide rows inside the block, unless the user has set a field limit.

    With the stock table's 80 columns, the generated method exceeds the JVM's JIT compilation size limit.
    """
    name = "spark.sql.codegen.maxFields"
    return session_setting(
        spark, name, spark.conf.get(name, None) or MAX_CODEGEN_FIELDS
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, by ``keys`` if given, before an expensive operation.

    Spark sizes tasks by bytes, so it would otherwise use only one or two. Larger inputs are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if estimate_size_bytes(rows) < cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_per_table(
    spark: SparkSession, names: Sequence[str], action: Callable[[str], Any]
) -> dict[str, Any]:
    """Run ``action`` for each table concurrently and return the results keyed by table name."""
    return dict(
        zip(names, run_in_parallel(spark, *(partial(action, name) for name in names)))
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def constant(value: Any, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded before execution."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def create_small_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted values or report rows, without a Python worker."""
    return _parse_values_as_json(spark, records, schema).select("value.*").coalesce(1)


def large_constant(
    spark: SparkSession, values: list, data_type: DataType | str
) -> Column:
    """Like :func:`constant`, for thousands of values. A scalar subquery keeps them out of the query plan text."""
    return _parse_values_as_json(spark, [values], data_type).scalar()


def _parse_values_as_json(
    spark: SparkSession, values: list, data_type: DataType | str
) -> DataFrame:
    serialized = pa.array(
        [json.dumps(value, default=str) for value in values], pa.string()
    )
    return spark.createDataFrame(pa.table({"text": serialized})).select(
        from_json("text", data_type).alias("value")
    )
