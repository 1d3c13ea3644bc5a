"""Event study of abnormal stock returns around news bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    stddev_samp,
    struct,
)

from tickerloom.operators.daily_bars import (
    UNKNOWN_SECTOR,
    date_window,
    daily_closes,
    align_to_trading_days,
    add_sectors,
)
from tickerloom.operators.joins import get_latest_as_of

BASELINE_BARS = 7
BURST_FACTOR = 3


def flag_news_bursts(closes: DataFrame, headlines: DataFrame) -> DataFrame:
    """Set ``is_event`` on bars whose headline count is at least 3 * (mean of the previous 7 bars + 1)."""
    keys = ["ticker", "date"]
    counts = (
        align_to_trading_days(headlines.select(*keys), closes)
        .groupBy(*keys)
        .agg(count("*").alias("headline_count"))
    )
    baseline_window = date_window().rowsBetween(-BASELINE_BARS, -1)
    is_burst = BASELINE_BARS * col("headline_count") >= BURST_FACTOR * (
        BASELINE_BARS + F.sum("headline_count").over(baseline_window)
    )
    joined_df = closes.join(counts, keys, "left").fillna(0, "headline_count")
    return joined_df.withColumn(
        "is_event", (count("*").over(baseline_window) == BASELINE_BARS) & is_burst
    )


def add_abnormal_returns(
    closes: DataFrame, dates: DataFrame, indicators: DataFrame, benchmark: str
) -> DataFrame:
    """Add ``abnormal``: each bar's return minus the benchmark return over the same period.

    ``dates`` holds the bars' dates. The benchmark has one level per date, so it is broadcast.
    """
    benchmark_closes = daily_closes(
        indicators.where(col("indicator") == benchmark), "indicator"
    )
    levels = get_latest_as_of(
        dates.select("date", lit(benchmark).alias("indicator")),
        benchmark_closes,
        "indicator",
    )
    joined_df = closes.join(
        broadcast(levels.select("date", col("close").alias("level"))), "date", "left"
    )
    stock_return, market_return = (
        col(name) / lag(name).over(date_window()) - 1 for name in ("close", "level")
    )
    return joined_df.withColumn("abnormal", stock_return - market_return)


def sector_event_study(
    bars: DataFrame, companies: DataFrame, bars_before: int, bars_after: int
) -> DataFrame:
    """Aggregate abnormal returns by sector and event offset: count, mean, stddev and cumulative sum of means."""
    offset_returns = (
        struct(
            lit(offset).alias("offset_bars"),
            lead("abnormal", offset).over(date_window()).alias("abnormal"),
        )
        for offset in range(-bars_before, bars_after + 1)
    )
    events = (
        bars.withColumn("around", array(*offset_returns))
        .where("is_event")
        .select("ticker", "around")
    )
    returns = (
        add_sectors(events, companies)
        .fillna(UNKNOWN_SECTOR, "sector")
        .select("sector", inline("around"))
    )
    sector_stats = (
        returns.dropna()
        .groupBy("sector", "offset_bars")
        .agg(
            count("*").alias("event_count"),
            avg("abnormal").alias("mean_abnormal"),
            stddev_samp("abnormal").alias("sd_abnormal"),
        )
    )
    cumulative_window = Window.partitionBy("sector").orderBy("offset_bars")
    return sector_stats.withColumn(
        "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
    )
