"""Compute exact quantiles without sorting the table or collecting a column.

Spark's ``percentile`` sends every distinct value to one task. This module instead builds a histogram
to find the bucket containing each target rank, then subdivides only those buckets in the next pass.
Each pass narrows them about 10,000-fold, so two passes handle millions of rows and four handle
trillions. All columns share the same passes, and only bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tickerloom.functions.names import quoted
from tickerloom.runtime import create_small_dataframe

# Maximum number of buckets returned by one refinement pass, across all columns.
BUCKET_BUDGET = 2**20

# 256 buckets per power of two between 1e-10 and 1e20, for both positive and negative values.
_LOG_BUCKET = "signum(value) * floor(256 * log2(least(greatest(abs(value), 1e-10D), 1e20D) * 2e10D))"
_LINEAR_BUCKET = "floor((value - low) / (high - low) * buckets)"


@dataclass(frozen=True)
class _QuantileRange:
    """A range of ``count`` column values from ``low`` to ``high`` that contains the target ``ranks``."""

    column: int
    low: float
    high: float
    first_rank: int
    count: int
    ranks: tuple[int, ...]

    def value_at(self, rank: int) -> float | None:
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.count - 1 else None


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_buckets: int = BUCKET_BUDGET,
) -> dict[str, list[float]]:
    """Return the quantiles of each column's finite values, omitting columns that have none.

    Quantile ``p`` of ``m`` sorted values is at position ``p * (m - 1)``, with linear interpolation.
    """
    if not columns:
        return {}
    columns_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values_df = df.selectExpr(f"posexplode(array({columns_sql})) AS (column, value)")
    values_df = values_df.where("abs(value) < double('inf')")

    positions, ranges = {}, []
    for column_index, histogram in _compute_histograms(
        values_df, "column", _LOG_BUCKET
    ):
        positions[column_index] = [
            p * (int(histogram["count"].sum()) - 1) for p in probabilities
        ]
        ranks = {
            round_fn(pos)
            for pos in positions[column_index]
            for round_fn in (math.floor, math.ceil)
        }
        ranges += _find_rank_buckets(histogram, column_index, 0, sorted(ranks))

    rank_values = {}
    while ranges:
        rank_values |= {
            (r.column, rank): r.value_at(rank) for r in ranges for rank in r.ranks
        }
        ranges = _refine_ranges(
            values_df,
            [r for r in ranges if None in map(r.value_at, r.ranks)],
            max_buckets,
        )

    def interpolate(column_index: int, pos: float) -> float:
        lower = rank_values[column_index, math.floor(pos)]
        upper = rank_values[column_index, math.ceil(pos)]
        return lower + (upper - lower) * (pos % 1)

    return {
        columns[c]: [interpolate(c, pos) for pos in column_positions]
        for c, column_positions in positions.items()
    }


def _refine_ranges(
    values_df: DataFrame, ranges: list[_QuantileRange], max_buckets: int
) -> list[_QuantileRange]:
    """Narrow the ranges in one pass. A range that fits in its share of ``max_buckets`` gets a bucket per value."""
    if not ranges:
        return []
    buckets_per_range = max(max_buckets // len(ranges), 2)
    bounds = [
        {
            "range": i,
            "column": r.column,
            "low": r.low,
            "high": r.high,
            "buckets": 2**52 if r.count <= buckets_per_range else buckets_per_range,
        }
        for i, r in enumerate(ranges)
    ]
    schema = "range int, column int, low double, high double, buckets bigint"
    joined_df = values_df.join(
        broadcast(create_small_dataframe(values_df.sparkSession, bounds, schema)),
        "column",
    )
    histograms = _compute_histograms(
        joined_df.where("value BETWEEN low AND high"), "range", _LINEAR_BUCKET
    )
    return [
        subrange
        for i, histogram in histograms
        for subrange in _find_rank_buckets(
            histogram, ranges[i].column, ranges[i].first_rank, ranges[i].ranks
        )
    ]


def _compute_histograms(
    values_df: DataFrame, group_key: str, bucket_expr: str
) -> Iterator[tuple[int, pd.DataFrame]]:
    """Return a histogram per group with each bucket's count, minimum and maximum, sorted by value."""
    counts_df = values_df.groupBy(group_key, expr(bucket_expr).alias("bucket")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return iter(
        counts_df.drop("bucket")
        .toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby(group_key)
    )


def _find_rank_buckets(
    histogram: pd.DataFrame, column_index: int, first_rank: int, ranks: Sequence[int]
) -> Iterator[_QuantileRange]:
    """Yield the buckets that contain the target ranks."""
    counts, lows, highs = (
        histogram[name].to_numpy() for name in ("count", "low", "high")
    )
    end_ranks = first_rank + counts.cumsum()
    for i in np.unique(np.searchsorted(end_ranks, ranks, side="right")):
        start_rank = int(end_ranks[i] - counts[i])
        bucket_ranks = tuple(
            rank for rank in ranks if start_rank <= rank < end_ranks[i]
        )
        yield _QuantileRange(
            int(column_index),
            float(lows[i]),
            float(highs[i]),
            start_rank,
            int(counts[i]),
            bucket_ranks,
        )
