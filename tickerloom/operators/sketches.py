"""Approximate archive statistics using mergeable sketches: a single pass that shuffles only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)

# 2^14 registers give a relative standard error of 0.8%.
HLL_PRECISION = 14
_DISTINCT_COUNT_COLUMNS = {
    "approx_urls": "url",
    "approx_tickers": "ticker",
    "approx_sources": "source",
}
# The count error of a frequent-items sketch with m counters is at most this factor * rows / m.
_COUNTER_ERROR = 3.5


def approx_distinct_by_period(headlines: DataFrame) -> DataFrame:
    """Estimate distinct URL, ticker and source counts per month, per year and overall.

    Values are hashed first because the HyperLogLog sketch ignores empty strings.
    """
    sketches = (
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    monthly_df = (
        headlines.where("date IS NOT NULL")
        .groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("row_count"), *sketches)
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def find_frequent_tickers(
    headlines: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Return every ticker with at least ``min_share`` of a year's headlines, and none below ``min_share - max_error``."""
    if not 0 < max_error < min_share:
        raise ValueError("The error must be positive and smaller than the share.")
    num_counters = math.ceil(2 * _COUNTER_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    yearly_df = (
        headlines.where("date IS NOT NULL AND ticker IS NOT NULL")
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("year_rows"),
            expr(f"approx_top_k(ticker, {top_k}, {max(num_counters, top_k)}) AS top"),
        )
    )
    return yearly_df.selectExpr(
        "year", "inline(top) AS (ticker, approx_count)", "year_rows"
    ).where(col("approx_count") >= (min_share - max_error / 2) * col("year_rows"))
