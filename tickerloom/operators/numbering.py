"""Assign consecutive row numbers to a DataFrame without a global window.

Each task numbers its own rows, and the result is materialized so that task retries cannot change it.
Per-task row counts then determine the offset to add to each task's numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tickerloom.operators.columns import select_columns
from tickerloom.runtime import materialize, create_small_dataframe


def number_rows(
    df: DataFrame, order: Sequence[Column | str], id_column: str = "id", after: int = 0
) -> DataFrame:
    """Prepend a row number column starting at ``after + 1``, sorted by ``order``, which must have no ties."""
    return _number_rows_by_run(
        df.orderBy(*order), struct(spark_partition_id().alias("task")), id_column, after
    )


def number_records(df: DataFrame, id_column: str) -> DataFrame:
    """Number records read directly from files, starting at 1 in file name order. No sort is needed."""
    file_split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("start")
    )
    return _number_rows_by_run(df, file_split, id_column, after=0)


def _number_rows_by_run(
    df: DataFrame, run_key: Column, id_column: str, after: int
) -> DataFrame:
    """Number rows in ``run_key`` order. Each key must identify consecutive rows processed by one task."""
    indexed_df = materialize(
        df.withColumns({"_run": run_key, "_row": monotonically_increasing_id()})
    )
    offsets = []
    for run, row_count, min_row_id in sorted(
        indexed_df.groupBy("_run").agg(count("*"), F.min("_row")).collect()
    ):
        offsets.append({"_run": run.asDict(), "_shift": after + 1 - min_row_id})
        after += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession,
        offsets,
        f"_run {dict(indexed_df.dtypes)['_run']}, _shift bigint",
    )
    numbered_df = indexed_df.join(offsets_df, "_run").withColumn(
        id_column, col("_row") + col("_shift")
    )
    return select_columns(numbered_df, [id_column, *df.columns])
