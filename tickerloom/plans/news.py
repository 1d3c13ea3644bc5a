"""Jobs that clean stored news and extract text features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import FILTER_KEYWORDS, REPORT_KEYWORDS
from tickerloom.operators import articles
from tickerloom.operators.columns import union_all
from tickerloom.operators.sentiment import add_model_sentiment, add_word_sentiment
from tickerloom.operators.split import require_cutoff_date, train_rows, add_split_column
from tickerloom.operators.terms import TfIdf, find_mentions
from tickerloom.runtime import spread
from tickerloom.sources.store import read_table


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by headline and URL, keeping the first loaded row and a count of its copies."""
    articles_df = read_table(spark, data_dir, "news_articles").select(
        "id", "date", "headline", "url", "source"
    )
    return articles.deduplicate(articles_df).select(
        "fingerprint", *articles_df.columns, "copies"
    )


def keyword_filter(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = FILTER_KEYWORDS,
    whole_word: bool = False,
) -> DataFrame:
    """Return the articles that match at least one keyword."""
    return read_table(spark, data_dir, "news_articles").where(
        articles.is_relevant(keywords, whole_word)
    )


def keyword_filter_audit(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = FILTER_KEYWORDS
) -> DataFrame:
    """Count matching articles per filter keyword to find keywords that mostly match inside other words."""
    return articles.audit_keywords(_read_articles(spark, data_dir), keywords)


def daily_keyword_features(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = REPORT_KEYWORDS
) -> DataFrame:
    """Build a gap-filled daily series per keyword, with its lag, moving average and burst ratio."""
    return articles.add_keyword_trends(
        articles.build_daily_keyword_series(_read_articles(spark, data_dir), keywords)
    )


def news_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline TF-IDF weights, fitting the vocabulary and document frequencies on the train period only."""
    cutoff = require_cutoff_date(read_table(spark, data_dir, "stock_prices"))
    documents = add_split_column(_read_articles(spark, data_dir), cutoff)
    return TfIdf.fit(train_rows(documents, cutoff)).transform(documents, "split")


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link articles to the companies they mention by name, since articles have no ticker column."""
    return find_mentions(
        _read_articles(spark, data_dir), read_table(spark, data_dir, "companies")
    )


def headline_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """The sentiment of every article and archive headline, by a pretrained classifier that you supply."""
    return add_model_sentiment(_read_headlines(spark, data_dir), model_dir)


def headline_word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of article and archive headlines with a lexicon of positive and negative business terms."""
    return add_word_sentiment(spread(_read_headlines(spark, data_dir)))


def _read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS table_name",
            "id",
            "date",
            f"{ticker_expr} AS ticker",
            "headline",
        )
        for name, ticker_expr in (
            ("news_articles", "string(NULL)"),
            ("archive_news", "ticker"),
        )
    )


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "news_articles"))
