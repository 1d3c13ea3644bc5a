"""Lagged correlations that measure whether news leads prices, computed as plain aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickerloom.functions.numbers import correlation, is_non_constant
from tickerloom.operators.articles import count_keywords_by_day
from tickerloom.operators.daily_bars import date_window, daily_returns
from tickerloom.runtime import constant

LAGS = (0, 1, 2, 3, 5, 10)
MIN_PAIRS = 3


def signal_return_correlation(
    bars: DataFrame, signal_col: str, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Correlate the daily ``signal_col`` with later returns, per ticker and lag in bars.

    ``abs_return_corr`` is the correlation with the absolute return.
    """
    future_returns = (
        struct(
            lit(lag).alias("lag_bars"),
            lead("daily_return", lag).over(date_window()).alias("y"),
        )
        for lag in lags
    )
    pairs = (
        bars.withColumn("later", array(*future_returns))
        .select("ticker", col(signal_col).cast("double").alias("x"), inline("later"))
        .selectExpr(
            "ticker", "lag_bars", "nvl2(y, x, NULL) AS x", "nvl2(x, y, NULL) AS y"
        )
        .withColumn("size", F.abs("y"))
    )
    return pairs.groupBy("ticker", "lag_bars").agg(
        count("y").alias("pair_count"),
        correlation("x", "y", MIN_PAIRS).alias("return_corr"),
        correlation("x", "size", MIN_PAIRS).alias("abs_return_corr"),
    )


def topic_sector_correlation(
    articles: DataFrame,
    sector_returns: DataFrame,
    keywords: Sequence[str],
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Correlate keyword occurrences with later sector returns, per keyword, sector and lag in days.

    Only days on which a keyword occurs are joined. Other days within the articles' date range count as 0.
    """
    min_date, max_date = (
        articles.select(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    shifted_returns = (
        sector_returns.withColumn(
            "lag_days", explode(constant(list(lags), "array<int>"))
        )
        .withColumn("keyword", explode(constant(list(keywords), "array<string>")))
        .withColumn("date", date_sub("date", "lag_days"))
    )
    pairs = (
        shifted_returns.join(
            count_keywords_by_day(articles, keywords), ["keyword", "date"], "left"
        )
        .withColumn(
            "x",
            when(
                col("date").between(min_date, max_date), coalesce("occurrences", lit(0))
            ),
        )
        .withColumn("y", expr("nvl2(x, mean_return, NULL)"))
    )
    return pairs.groupBy("keyword", "sector", "lag_days").agg(
        count("y").alias("pair_count"),
        correlation("x", "y", MIN_PAIRS).alias("correlation"),
    )


def indicator_betas(
    stocks: DataFrame, indicators: DataFrame, indicator_names: Sequence[str]
) -> DataFrame:
    """Compute each stock's correlation and beta against each named indicator over their common dates.

    Indicator returns are broadcast, since each indicator has at most one per calendar day.
    """
    indicator_returns = daily_returns(
        indicators.where(col("indicator").isin(*indicator_names)), "indicator"
    )
    pairs = (
        daily_returns(stocks)
        .selectExpr("ticker", "date", "daily_return AS y")
        .join(
            broadcast(
                indicator_returns.selectExpr("indicator", "date", "daily_return AS x")
            ),
            "date",
        )
    )
    betas = pairs.groupBy("ticker", "indicator").agg(
        count("*").alias("pair_count"),
        correlation("x", "y", MIN_PAIRS).alias("correlation"),
        when(is_non_constant("x"), try_divide(covar_pop("x", "y"), var_pop("x"))).alias(
            "beta"
        ),
    )
    return betas.where(col("pair_count") >= MIN_PAIRS)
