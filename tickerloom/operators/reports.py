"""Aggregations for the news charts, and summary statistics for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    datediff,
    expr,
    inline,
    lag,
    length,
    lit,
    struct,
    transform,
)

from tickerloom.defaults import REPORT_KEYWORDS
from tickerloom.functions.names import make_unique_names, quoted
from tickerloom.operators.articles import count_keyword_hits
from tickerloom.operators.columns import nullify_non_finite
from tickerloom.runtime import constant
from tickerloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

HISTOGRAM_BINS = 20


def value_counts(
    df: DataFrame, column: str, count_column: str = "article_count"
) -> DataFrame:
    """Count the rows for each non-null value of ``column``."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def count_by_source_and_day(articles: DataFrame) -> DataFrame:
    valid_df = articles.where("date IS NOT NULL AND source IS NOT NULL")
    return valid_df.groupBy("date", "source").agg(count("*").alias("article_count"))


def timeline(counts_df: DataFrame) -> DataFrame:
    """Zero-fill each source's missing dates in the output of :func:`count_by_source_and_day`.

    Each collected array holds distinct dates, so its size is bounded by the date range.
    """
    all_days = counts_df.select("date").distinct().select(collect_list("date")).scalar()
    sources_df = counts_df.groupBy("source").agg(
        collect_list(struct("date", "article_count")).alias("days")
    )
    zero_counts = transform(
        array_except("all_days", "days.date"),
        lambda day: struct(
            day.alias("date"), lit(0).cast("bigint").alias("article_count")
        ),
    )
    filled_df = sources_df.withColumn("all_days", all_days).select(
        "source", inline(concat("days", zero_counts))
    )
    return filled_df.select("date", "source", "article_count")


def pivot_timeline(counts_df: DataFrame) -> DataFrame:
    """Pivot the output of :func:`count_by_source_and_day` to one row per date and one column per source."""
    sources = sorted(
        row.source for row in counts_df.select("source").distinct().collect()
    )
    indexed_df = counts_df.withColumn(
        "source", array_position(constant(sources, "array<string>"), col("source"))
    )
    aliases = dict(enumerate(make_unique_names(sources, ["date"]), start=1))
    pivoted_df = (
        indexed_df.groupBy("date").pivot("source", list(aliases)).sum("article_count")
    )
    return pivoted_df.selectExpr(
        "date",
        *(f"coalesce(`{i}`, 0) AS {quoted(name)}" for i, name in aliases.items()),
    )


def keyword_frequency(
    articles: DataFrame, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Count whole-word keyword matches and rank by ascending frequency, omitting unmatched keywords."""
    totals_df = (
        count_keyword_hits(articles, keywords)
        .groupBy("keyword")
        .agg(F.sum("hits").alias("occurrences"))
    )
    ranked_df = totals_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(occurrences, keyword))))"
    )
    return ranked_df.selectExpr("col.keyword", "col.occurrences", "pos + 1 AS position")


def length_histogram(articles: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count headline lengths in equal-width bins over each source's range; the last bin includes its upper edge.

    If all of a source's headlines have the same length, its range is that length plus or minus 0.5.
    """
    valid_df = articles.dropna(subset=["date", "source", "headline"])
    lengths_df = valid_df.groupBy(
        "source", length("headline").cast("bigint").alias("length")
    ).count()
    window = Window.partitionBy("source")
    bounds_df = lengths_df.withColumns(
        {"low": F.min("length").over(window), "high": F.max("length").over(window)}
    )
    bin_expr = f"if(low = high, {bins // 2}, least({bins} * (length - low) DIV (high - low), {bins - 1}))"
    bin_counts_sql = ", ".join(
        f"sum(if(bin = {bin_index}, count, 0))" for bin_index in range(bins)
    )
    grouped = bounds_df.withColumn("bin", expr(bin_expr)).groupBy(
        "source", "low", "high"
    )
    return (
        grouped.agg(expr(f"array({bin_counts_sql}) AS counts"))
        .selectExpr(
            "source",
            "low - if(low = high, 0.5D, 0D) AS start",
            "greatest(high - low, 1D) AS width",
            "posexplode(counts) AS (bin, article_count)",
        )
        .selectExpr(
            "source",
            "bin",
            f"start + bin * width / {bins} AS bin_start",
            f"start + (bin + 1) * width / {bins} AS bin_end",
            "article_count",
        )
    )


def summarize(df: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the date range and exact counts of rows, null dates, distinct dates and distinct labels."""
    return df.selectExpr(
        "count(*) AS row_count",
        "count_if(date IS NULL) AS undated_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(DISTINCT date) AS distinct_dates",
        f"count(DISTINCT {quoted(label_column)}) AS distinct_labels",
    )


def ticker_coverage(headlines: DataFrame) -> DataFrame:
    return (
        headlines.where("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            count("*").alias("headline_count"),
            count_distinct("source").alias("source_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def bar_quality(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Report the data quality issues in each series that distort row-based features.

    Rows are first aggregated by date, so the gap detection window sees one row per calendar day.
    """
    quality_checks = {
        "incomplete_rows": " OR ".join(f"{name} IS NULL" for name in BAR_VALUE_COLUMNS),
        "nonpositive_rows": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
        "inverted_rows": "high < low",
        "weekend_rows": "weekday(date) >= 5",
    }
    daily_df = (
        nullify_non_finite(bars.where(col(key).isNotNull()))
        .groupBy(key, "date")
        .agg(
            count("*").alias("bars"),
            *(
                expr(f"count_if({cond}) AS {name}")
                for name, cond in quality_checks.items()
            ),
        )
        .withColumn(
            "gap",
            datediff("date", lag("date").over(Window.partitionBy(key).orderBy("date"))),
        )
    )
    return daily_df.groupBy(key).agg(
        F.sum("bars").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        expr("sum(bars - 1) AS repeated_rows"),
        *(F.sum(name).alias(name) for name in quality_checks),
        F.max("gap").alias("longest_gap_days"),
    )
