"""Article deduplication, keyword matching and daily features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    lag,
    length,
    lit,
    posexplode,
    size,
    when,
)

from tickerloom.defaults import FILTER_KEYWORDS, REPORT_KEYWORDS
from tickerloom.functions import text
from tickerloom.operators.columns import select_columns
from tickerloom.operators.joins import first_per_key
from tickerloom.runtime import (
    constant,
    materialize,
    get_parallelism,
    create_small_dataframe,
)

ARCHIVE_FEATURES = ("headline_len", "daily_article_count")
ARTICLE_FEATURES = (*ARCHIVE_FEATURES, "daily_source_count")
FILTER_FIELDS = ("headline", "summary", "tags")
REPORT_FIELDS = ("headline", "summary")
TREND_DAYS = 7


def deduplicate(articles: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Keep the first article per fingerprint by ``order``, adding the group's row count as ``copies``."""
    fingerprinted = articles.withColumn("fingerprint", text.fingerprint())
    return first_per_key(
        fingerprinted, ["fingerprint"], order, count("*").alias("copies")
    )


def is_relevant(
    keywords: Sequence[str] = FILTER_KEYWORDS, whole_word: bool = False
) -> Column:
    """Check whether the headline, summary or tags contain a keyword. Matches substrings by default."""
    search_text = text.build_search_text(*FILTER_FIELDS)
    if whole_word:
        return search_text.rlike(text.build_keyword_pattern(keywords, whole_word=True))
    keyword_array = constant([keyword.lower() for keyword in keywords], "array<string>")
    return exists(
        array(search_text),
        lambda content: exists(keyword_array, lambda k: content.contains(k)),
    )


def audit_keywords(
    articles: DataFrame, keywords: Sequence[str] = FILTER_KEYWORDS
) -> DataFrame:
    """Count the articles each keyword matches as a substring, as a whole word, and as the only matching keyword."""
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    keyword_array = constant(keywords, "array<string>")
    search_text = col("text")
    hits = (
        articles.select(text.build_search_text(*FILTER_FIELDS).alias("text"))
        .withColumn(
            "found",
            F.filter(keyword_array, lambda keyword: search_text.contains(keyword)),
        )
        .select(
            "text",
            size("found").alias("matches"),
            explode_outer("found").alias("keyword"),
        )
    )
    # Use one branch per keyword so that each regex is compiled once rather than per row.
    whole_word_matches = (
        when(
            col("keyword") == k,
            search_text.rlike(text.build_keyword_pattern([k], whole_word=True)),
        )
        for k in keywords
    )
    counts = hits.groupBy("keyword").agg(
        count("*").alias("substring_articles"),
        count_if(coalesce(*whole_word_matches, lit(False))).alias(
            "whole_word_articles"
        ),
        count_if(col("matches") == 1).alias("sole_articles"),
    )
    all_keywords = create_small_dataframe(
        articles.sparkSession, [{"keyword": k} for k in keywords], "keyword string"
    )
    return all_keywords.join(counts, "keyword", "left").fillna(0)


def count_keyword_hits(
    articles: DataFrame, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Count ``hits`` in the headline and summary, returning one row per dated article and matched keyword."""
    dated_articles = articles.where("date IS NOT NULL")
    search_texts = dated_articles.select(
        "date", text.build_search_text(*REPORT_FIELDS).alias("text")
    )
    counts = array(*(text.count_word(col("text"), keyword) for keyword in keywords))
    hits = search_texts.select("date", posexplode(counts).alias("index", "hits")).where(
        "hits > 0"
    )
    keyword_array = constant(list(keywords), "array<string>")
    return hits.select("date", get(keyword_array, "index").alias("keyword"), "hits")


def keyword_aggregates() -> list[Column]:
    """Return the aggregate expressions for the output of :func:`count_keyword_hits`."""
    return [F.sum("hits").alias("occurrences"), count("*").alias("article_count")]


def count_keywords_by_day(
    articles: DataFrame, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Return daily totals per keyword, omitting days with no occurrences."""
    return (
        count_keyword_hits(articles, keywords)
        .groupBy("keyword", "date")
        .agg(*keyword_aggregates())
    )


def build_daily_keyword_series(
    articles: DataFrame, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Return zero-filled totals per keyword for every calendar day from the first to the last article.

    One outlier date can extend the range to millions of days, so it is split into years that are exploded in parallel.
    """
    counts = count_keywords_by_day(articles, keywords)
    years = articles.selectExpr("min(date) AS first", "max(date) AS last").selectExpr(
        "explode(sequence(first, last, INTERVAL 365 DAYS)) AS first", "last"
    )
    date_spine = years.repartition(get_parallelism(articles.sparkSession)).selectExpr(
        "explode(sequence(first, least(first + 364, last))) AS date"
    )
    keyword_dates = date_spine.select(
        explode(constant(list(keywords), "array<string>")).alias("keyword"), "date"
    )
    return keyword_dates.join(counts, ["keyword", "date"], "left").fillna(0)


def add_keyword_trends(daily_counts: DataFrame) -> DataFrame:
    """Add a one-day lag, prior-week moving average and burst ratio to :func:`build_daily_keyword_series` output."""
    keyword_window = Window.partitionBy("keyword").orderBy("date")
    trailing_window = keyword_window.rowsBetween(-TREND_DAYS, -1)
    moving_avg = when(
        count("*").over(trailing_window) == TREND_DAYS,
        avg("occurrences").over(trailing_window),
    )
    return daily_counts.withColumns(
        {
            "occurrences_lag_1d": lag("occurrences").over(keyword_window),
            "occurrences_ma_7": moving_avg,
        }
    ).withColumn("occurrences_ratio", expr("occurrences / (occurrences_ma_7 + 1)"))


def add_article_features(articles: DataFrame, for_reuse: bool = False) -> DataFrame:
    """Add the headline length and the daily article and distinct source counts."""
    return _add_daily_aggregates(
        articles,
        ARTICLE_FEATURES,
        for_reuse,
        count_distinct("source").alias("daily_source_count"),
    )


def add_archive_features(headlines: DataFrame, for_reuse: bool = False) -> DataFrame:
    """Add the headline length and the daily headline count across all tickers."""
    return _add_daily_aggregates(headlines, ARCHIVE_FEATURES, for_reuse)


def _add_daily_aggregates(
    df: DataFrame, features: Sequence[str], for_reuse: bool, *extra_aggs: Column
) -> DataFrame:
    """Add the headline length and daily aggregates.

    The aggregates have only one row per date, so they are broadcast to avoid shuffling the text.
    With ``for_reuse`` they are materialized, which makes the result cheap to read again.
    """
    dated_rows = df.where("date IS NOT NULL")
    daily_totals = dated_rows.groupBy("date").agg(
        count("*").alias("daily_article_count"), *extra_aggs
    )
    daily_totals = materialize(daily_totals) if for_reuse else daily_totals
    with_length = df.drop(*features).withColumn("headline_len", length("headline"))
    return select_columns(
        with_length.join(broadcast(daily_totals), "date", "left"),
        [*df.columns, *features],
    )
