"""Skew-aware joins and per-key deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.functions.names import quoted
from tickerloom.runtime import fits_broadcast, get_hot_key_threshold, get_parallelism

SAMPLES_PER_HOT_KEY = 50


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    unique: bool = True,
) -> DataFrame:
    """Join a fact table to a lookup table, handling skewed join keys.

    A lookup table under the broadcast threshold is left for Spark to broadcast. Above it, a hot key's
    fact rows must not all land in one shuffle partition. If the lookup table is ``unique`` by key, its
    hot-key rows (at most one per task) are broadcast. Otherwise, hot-key fact rows are salted by row
    hash and the matching lookup rows are replicated for every salt value. Detecting hot keys scans
    the keys of ``fact_df``, so materialize it first if it is expensive to compute.
    """
    keys = list(keys)
    hot_keys = [] if fits_broadcast(lookup_df) else _find_hot_keys(fact_df, keys)
    if not hot_keys:
        return fact_df.join(lookup_df, keys, how)
    is_hot = xxhash64(*keys).isin(hot_keys)
    if unique:
        hot_df = fact_df.where(is_hot).join(
            broadcast(lookup_df.where(is_hot)), keys, how
        )
        return fact_df.where(~is_hot).join(lookup_df, keys, how).unionByName(hot_df)
    salt_count = when(is_hot, get_parallelism(fact_df.sparkSession)).otherwise(1)
    salted_df = fact_df.withColumn(
        "_share", pmod(F.hash(*map(quoted, fact_df.columns)), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        "_share", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_share"], how).drop("_share")


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations and windows share a single shuffle.

    Skewed input is returned unchanged, so partial aggregation can reduce hot keys before the shuffle.
    """
    return rows if _find_hot_keys(rows, [key]) else rows.repartition(key)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, along with any extra per-key aggregates.

    Partial aggregation runs before the shuffle, so a key can have any number of duplicates.
    """
    return _deduplicate_by_key(rows, keys, order, min_by, extra_aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _deduplicate_by_key(rows, keys, order, max_by, ())


def as_of_join(fact_df: DataFrame, observations: DataFrame, key: str) -> DataFrame:
    """Join each fact row to its key's latest observation on or before its date, with no lookback limit."""
    return lookup_join(
        fact_df, get_latest_as_of(fact_df, observations, key), [key, "date"]
    )


def get_latest_as_of(dates: DataFrame, observations: DataFrame, key: str) -> DataFrame:
    """Return the latest observation, if any, as of each distinct key and date in ``dates``.

    ``observations`` has one row per key and date, so the date range bounds each window partition's size.
    """
    key_columns = [key, "date"]
    value_columns = [name for name in observations.columns if name not in key_columns]
    observed_df = observations.select(
        *key_columns, struct(*value_columns).alias("_seen"), lit(False).alias("_asked")
    )
    requested_df = (
        dates.select(*key_columns, lit(True).alias("_asked")).dropna().distinct()
    )
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy("date", "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        observed_df.unionByName(requested_df, allowMissingColumns=True)
        .withColumn("_seen", last("_seen", ignorenulls=True).over(forward_fill_window))
        .where("_asked AND _seen IS NOT NULL")
        .select(*key_columns, "_seen.*")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    selected_row = agg_fn(struct(*value_columns), struct(*order)).alias("_chosen")
    aggregated_df = rows.groupBy(*keys).agg(selected_row, *extra_aggs)
    select_exprs = [
        quoted(c) if c in keys else f"_chosen.{quoted(c)}" for c in rows.columns
    ]
    return aggregated_df.selectExpr(
        *select_exprs, *aggregated_df.columns[len(keys) + 1 :]
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> list[int]:
    """Return the hashes of hot keys found by sampling. Omitted keys have less than one task's share of rows."""
    spark = df.sparkSession
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark))
    key_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=1)
        .groupBy("key")
        .count()
    )
    hot_keys_df = key_counts.where(
        col("count") >= fraction * get_hot_key_threshold(spark)
    ).orderBy(desc("count"))
    return [row.key for row in hot_keys_df.take(get_parallelism(spark))]
