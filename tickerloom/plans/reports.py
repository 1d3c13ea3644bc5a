"""Reporting jobs that summarize the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tickerloom.operators import reports, sketches
from tickerloom.operators.columns import union_all
from tickerloom.operators.numbering import number_rows
from tickerloom.runtime import run_per_table, create_small_dataframe, spread
from tickerloom.sources.store import Store, read_table

log = logging.getLogger(__name__)

# The column that identifies the series or source in each table.
LABELS = {
    "stock_prices": "ticker",
    "market_indicators": "indicator",
    "news_articles": "source",
    "archive_news": "source",
}
# Each news report's (item, detail, count) expressions in the unioned output.
STACKED_COLUMNS = {
    "daily": ("date", "''", "article_count"),
    "source": ("source", "''", "article_count"),
    "timeline": ("source", "date", "article_count"),
    "keyword": ("keyword", "''", "occurrences"),
    "length": ("source", "bin", "article_count"),
}


def news_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the five news reports and return their union as report, item, detail and count.

    Nothing is written if no article has a date.
    """
    store = Store(spark, data_dir, store_dir)
    articles = (
        store.read("news_articles").where("date IS NOT NULL")
        if store.exists("news_articles")
        else None
    )
    if articles is None or articles.isEmpty():
        log.warning("There are no dated articles to report on")
        return create_small_dataframe(
            spark, [], "report string, item string, detail string, n bigint"
        )

    report_dfs = {
        "daily": reports.value_counts(articles, "date").orderBy("date"),
        "source": reports.value_counts(articles, "source").orderBy(
            desc("article_count"), "source"
        ),
        "timeline": reports.timeline(reports.count_by_source_and_day(articles)),
        "keyword": reports.keyword_frequency(spread(articles)),
        "length": reports.length_histogram(articles),
    }

    def write_report(report: str) -> DataFrame:
        item, detail, count = STACKED_COLUMNS[report]
        return store.replace(f"news_report_{report}", report_dfs[report]).selectExpr(
            f"'{report}' AS report",
            f"string({item}) AS item",
            f"string({detail}) AS detail",
            f"{count} AS n",
        )

    return union_all(run_per_table(spark, list(report_dfs), write_report).values())


def source_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return zero-filled article counts per date and source, and write them pivoted by source."""
    store = Store(spark, data_dir, store_dir)
    counts = reports.count_by_source_and_day(store.read("news_articles"))
    store.replace("source_timeline", reports.pivot_timeline(counts))
    return reports.timeline(counts)


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word matches of each report keyword in headlines and summaries."""
    return reports.keyword_frequency(
        spread(read_table(spark, data_dir, "news_articles"))
    )


def headline_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of headline lengths per source, over that source's own range."""
    return reports.length_histogram(read_table(spark, data_dir, "news_articles"))


def summarize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct series or source count of the four dated tables."""
    return union_all(
        reports.summarize(read_table(spark, data_dir, name), label_column).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, label_column in LABELS.items()
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dates, missing or invalid prices, weekend bars and the longest gap per stock."""
    return reports.bar_quality(read_table(spark, data_dir, "stock_prices"))


def archive_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by archive headline count, with company details, publisher count and date range."""
    coverage = reports.ticker_coverage(read_table(spark, data_dir, "archive_news"))
    ranked = number_rows(coverage, [desc("headline_count"), "ticker"], "position")
    enriched = ranked.join(read_table(spark, data_dir, "companies"), "ticker", "left")
    return enriched.select(
        "ticker", "name", "sector", *coverage.columns[1:], "position"
    )


def approx_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct story, ticker and publisher counts per month, per year and overall."""
    return sketches.approx_distinct_by_period(
        read_table(spark, data_dir, "archive_news")
    )


def approx_top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with at least 1% of a year's headlines, with counts accurate to 0.2% of that year's total."""
    return sketches.find_frequent_tickers(read_table(spark, data_dir, "archive_news"))
