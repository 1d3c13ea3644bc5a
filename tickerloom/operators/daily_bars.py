"""Cleaned daily closes per symbol, and the research datasets derived from them.

Bars are deduplicated before any window function runs, so each series has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    max_by,
    product,
    sequence,
    when,
)

from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.joins import (
    as_of_join,
    repartition_unless_skewed,
    get_latest_as_of,
    lookup_join,
)
from tickerloom.operators.reports import value_counts
from tickerloom.runtime import constant

UNKNOWN_SECTOR = "unknown"
INDEX_BASE = 100


def date_window(key: str = "ticker") -> WindowSpec:
    return Window.partitionBy(key).orderBy("date")


def daily_closes(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Return the most recently loaded finite, positive close for each symbol and date."""
    valid_bars = bars.where(
        col(key).isNotNull() & expr("close > 0 AND close < double('inf')")
    )
    return (
        repartition_unless_skewed(valid_bars, key)
        .groupBy(key, "date")
        .agg(max_by("close", "id").alias("close"))
    )


def add_returns(closes: DataFrame, key: str = "ticker") -> DataFrame:
    return closes.withColumn(
        "daily_return", col("close") / lag("close").over(date_window(key)) - 1
    )


def daily_returns(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Return daily closes with their returns, dropping each symbol's first close, which has no return."""
    return add_returns(daily_closes(bars, key), key).where("daily_return IS NOT NULL")


def add_headline_counts(closes: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add ``headline_count``, the number of archive rows with an exact match on ticker and date."""
    counts = headlines.groupBy("ticker", "date").agg(count("*").alias("headline_count"))
    return closes.join(counts, ["ticker", "date"], "left").fillna(0, "headline_count")


def add_sectors(df: DataFrame, companies: DataFrame) -> DataFrame:
    return df.join(companies.select("ticker", "sector"), "ticker", "left")


def sector_returns(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each sector's equal-weighted daily return and compounded index level."""
    returns = add_sectors(daily_returns(bars), companies).fillna(
        UNKNOWN_SECTOR, "sector"
    )
    daily_means = returns.groupBy("sector", "date").agg(
        count("*").alias("ticker_count"), avg("daily_return").alias("mean_return")
    )
    cumulative_growth = product(1 + col("mean_return")).over(date_window("sector"))
    return daily_means.withColumn("index_level", INDEX_BASE * cumulative_growth)


def explode_covered_days(closes: DataFrame) -> DataFrame:
    """Explode each bar into one row per calendar ``day`` since the previous bar.

    A ticker's first bar covers only its own date. Exploding the days turns a range join into an equi-join.
    """
    start_date = coalesce(date_add(lag("date").over(date_window()), 1), "date")
    return closes.withColumn("since", start_date).withColumn(
        "day", explode(sequence("since", "date"))
    )


def align_to_trading_days(events: DataFrame, closes: DataFrame) -> DataFrame:
    """Roll each event forward to the date of the ticker's bar that covers it, dropping unmatched events."""
    trading_day_lookup = explode_covered_days(closes).select("ticker", "date", "day")
    return lookup_join(
        events.withColumnRenamed("date", "day"),
        trading_day_lookup,
        ["ticker", "day"],
        "inner",
    ).drop("day")


def build_news_panel(
    bars: DataFrame, headlines: DataFrame, articles: DataFrame, companies: DataFrame
) -> DataFrame:
    """Build one row per ticker and trading day, with news counts since the previous bar and the next return."""
    bar_keys = ["ticker", "date"]
    closes = daily_closes(bars)
    with_returns = add_returns(closes).withColumn(
        "next_return", lead("daily_return").over(date_window())
    )
    ticker_news_counts = (
        align_to_trading_days(headlines.select(*bar_keys, "source"), closes)
        .groupBy(*bar_keys)
        .agg(
            count("*").alias("headline_count"),
            count_distinct("source").alias("source_count"),
        )
    )
    market_news_counts = value_counts(articles, "date").withColumnRenamed("date", "day")
    with_market_news = (
        explode_covered_days(with_returns)
        .join(broadcast(market_news_counts), "day", "left")
        .groupBy(*bar_keys)
        .agg(
            *(
                first(name).alias(name)
                for name in ("close", "daily_return", "next_return")
            ),
            F.sum("article_count").alias("market_article_count"),
        )
    )
    count_cols = ["headline_count", "source_count", "market_article_count"]
    panel = (
        add_sectors(with_market_news, companies)
        .join(ticker_news_counts, bar_keys, "left")
        .fillna(0, count_cols)
    )
    return panel.select(
        *bar_keys, "sector", "close", "daily_return", *count_cols, "next_return"
    )


def add_forward_returns(
    events: DataFrame, bars: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Add the latest close as of each event's date, and the forward return from it for each horizon in bars."""
    return_cols = (
        (lead("close", horizon).over(date_window()) / col("close") - 1).alias(
            f"return_{horizon}d"
        )
        for horizon in horizons
    )
    forward_returns = daily_closes(bars).select(
        "ticker",
        "date",
        col("date").alias("base_date"),
        col("close").alias("base_close"),
        *return_cols,
    )
    return as_of_join(events, forward_returns, "ticker")


def indicator_levels_as_of(
    dates: DataFrame,
    indicators: DataFrame,
    columns: Mapping[str, str],
    min_age: int = 0,
) -> DataFrame:
    """Return each indicator's latest finite close, plus ``stalest_days``, as of each distinct date in ``dates``.

    ``columns`` maps output columns to indicator names. A close becomes available ``min_age`` days after
    its date. The result has only one row per date, so it can be broadcast.
    """
    indicator_names = list(columns.values())
    valid_bars = indicators.where(
        col("indicator").isin(indicator_names) & finite_or_null("close").isNotNull()
    )
    closes = (
        valid_bars.groupBy("indicator", col("date").alias("closed_on"))
        .agg(max_by("close", "id").alias("close"))
        .withColumn("date", date_add("closed_on", min_age))
    )
    exploded_names = explode(constant(indicator_names, "array<string>"))
    lookup_keys = (
        dates.select("date").distinct().withColumn("indicator", exploded_names)
    )
    level_cols = (
        F.max(when(col("indicator") == name, col("close"))).alias(column)
        for column, name in columns.items()
    )
    max_staleness = F.max(datediff("date", "closed_on")).alias("stalest_days")
    return (
        get_latest_as_of(lookup_keys, closes, "indicator")
        .groupBy("date")
        .agg(*level_cols, max_staleness)
    )
