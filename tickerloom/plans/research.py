"""Research jobs that align prices with news and market indicators and measure their correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, lit

from tickerloom.defaults import MAIN_INDICATORS, REPORT_KEYWORDS
from tickerloom.operators import correlations, daily_bars, events
from tickerloom.operators.sentiment import add_model_sentiment, add_word_sentiment
from tickerloom.runtime import spread
from tickerloom.sources.store import Store, read_table


def ticker_day_panel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the modelling panel: news counts since the previous bar and the next return, per ticker and trading day."""
    store = Store(spark, data_dir, store_dir)
    tables = map(
        store.read, ("stock_prices", "archive_news", "news_articles", "companies")
    )
    return store.replace("ticker_day_panel", daily_bars.build_news_panel(*tables))


def market_context_asof(
    spark: SparkSession, data_dir: str, indicators: Sequence[str] = MAIN_INDICATORS
) -> DataFrame:
    """As-of join stock bars to each indicator's latest known level, regardless of its trading calendar."""
    bars = read_table(spark, data_dir, "stock_prices")
    columns = {name.lower().removesuffix("_10y"): name for name in indicators}
    levels = daily_bars.indicator_levels_as_of(
        bars, read_table(spark, data_dir, "market_indicators"), columns
    )
    return bars.join(broadcast(levels), "date", "left").select(
        "id", "date", "ticker", *levels.columns[1:]
    )


def headline_forward_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Label each archive headline with its stock's forward returns over ``horizons`` bars, for event studies."""
    headlines = read_table(spark, data_dir, "archive_news").select(
        "id", "date", "ticker"
    )
    labelled = daily_bars.add_forward_returns(
        headlines, read_table(spark, data_dir, "stock_prices"), horizons
    )
    return labelled.select(*dict.fromkeys([*headlines.columns, *labelled.columns]))


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's equal-weighted daily return and compounded index."""
    bars = read_table(spark, data_dir, "stock_prices")
    return daily_bars.sector_returns(bars, read_table(spark, data_dir, "companies"))


def news_return_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation of headline count with returns and absolute returns, per stock."""
    closes = daily_bars.daily_closes(read_table(spark, data_dir, "stock_prices"))
    bars_with_counts = daily_bars.add_headline_counts(
        closes, read_table(spark, data_dir, "archive_news")
    )
    return correlations.signal_return_correlation(
        daily_bars.add_returns(bars_with_counts), "headline_count"
    )


def sentiment_return_correlation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the lagged correlation of mean headline sentiment with returns and absolute returns, per stock.

    Each headline is aligned to the first bar on or after its date, so weekend news maps to Monday's return.
    Bars without headlines are excluded. Only headlines that match a bar are scored, using either the word
    list or the classifier in ``model_dir``. The ``scorer`` column records which was used.
    """
    closes = daily_bars.daily_closes(read_table(spark, data_dir, "stock_prices"))
    headlines = read_table(spark, data_dir, "archive_news").select(
        "ticker", "date", "headline"
    )
    aligned = daily_bars.align_to_trading_days(spread(headlines), closes)
    scored = (
        add_model_sentiment(aligned, model_dir)
        if model_dir
        else add_word_sentiment(aligned)
    )
    daily_sentiment = scored.groupBy("ticker", "date").agg(
        avg("sentiment").alias("sentiment")
    )
    bars = daily_bars.add_returns(
        closes.join(daily_sentiment, ["ticker", "date"], "left")
    )
    scorer = lit("model" if model_dir else "word_list")
    return correlations.signal_return_correlation(bars, "sentiment").withColumn(
        "scorer", scorer
    )


def keyword_sector_lag_correlation(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Compute the lagged correlation of news keyword counts with each sector's returns."""
    articles = spread(read_table(spark, data_dir, "news_articles"))
    return correlations.topic_sector_correlation(
        articles, sector_daily_returns(spark, data_dir), keywords
    )


def indicator_sensitivity(
    spark: SparkSession, data_dir: str, indicators: Sequence[str] = MAIN_INDICATORS
) -> DataFrame:
    """Compute the correlation and beta of each stock's daily returns against the given indicators."""
    stocks, market = (
        read_table(spark, data_dir, name)
        for name in ("stock_prices", "market_indicators")
    )
    return correlations.indicator_betas(stocks, market, indicators)


def news_event_study(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = "Chip_Fund",
    before: int = 5,
    after: int = 10,
) -> DataFrame:
    """Compute abnormal returns against the benchmark fund in the event window around headline bursts, per sector."""
    stocks = read_table(spark, data_dir, "stock_prices")
    bars = events.flag_news_bursts(
        daily_bars.daily_closes(stocks), read_table(spark, data_dir, "archive_news")
    )
    bars = events.add_abnormal_returns(
        bars, stocks, read_table(spark, data_dir, "market_indicators"), benchmark
    )
    return events.sector_event_study(
        bars, read_table(spark, data_dir, "companies"), before, after
    )
