"""Normalize fetched bars and headline archives, and filter them by the watchlist."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tickerloom.defaults import START_DATE
from tickerloom.functions.dates import leading_day
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.columns import add_missing_columns, nullify_non_finite
from tickerloom.operators.joins import first_per_key, last_per_key, lookup_join
from tickerloom.schemas import BAR_VALUE_COLUMNS

STOCK_KINDS = ("stock",)
COMPANY_KINDS = ("stock", "news")


def listed(watchlist: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return watchlist.where(col("kind").isin(*kinds) & col("ticker").isNotNull())


def get_earliest_entries(watchlist: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the earliest watchlist entry of the given kinds for each ticker."""
    return first_per_key(listed(watchlist, kinds), ["ticker"], ["entry_id"])


def filter_by_watchlist(
    df: DataFrame, watchlist: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Keep rows whose ticker has an entry of the given kinds. Multiple entries do not duplicate rows."""
    tickers = listed(watchlist, kinds).select("ticker").distinct()
    return lookup_join(df, tickers, ["ticker"], "left_semi").select(*df.columns)


def filter_completed_bars(
    raw_bars: DataFrame, start_date: datetime.date = START_DATE
) -> DataFrame:
    """Keep bars with a valid date on or after ``start_date``, excluding the fetch day's incomplete bar."""
    bars = nullify_non_finite(raw_bars).withColumn("date", leading_day("date"))
    return bars.where(
        (col("date") >= lit(start_date)) & (col("date") < col("fetched_on"))
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and date."""
    return last_per_key(bars, ["ticker", "date"], ["fetched_on", "seq"])


def label_bars(bars: DataFrame, entries: DataFrame, label_column: str) -> DataFrame:
    """Return one row per bar and matching watchlist entry, with the entry's name in ``label_column``."""
    ticker_names = entries.select("ticker", col("name").alias(label_column))
    labelled_df = lookup_join(bars, ticker_names, ["ticker"], "inner", unique=False)
    return labelled_df.select("date", *BAR_VALUE_COLUMNS, label_column, "ticker")


def conform_archive(raw_archive: DataFrame) -> DataFrame:
    """Conform a raw archive to the stored archive's schema. Unparseable dates become null."""
    return add_missing_columns(raw_archive, {"url": "string"}, default="").select(
        leading_day("date").alias("date"),
        "headline",
        col("publisher").alias("source"),
        normalize_ticker("stock").alias("ticker"),
        "url",
        col("date").alias("date_text"),
    )


def filter_headlines(
    raw_archive: DataFrame, watchlist: DataFrame, start_date: datetime.date = START_DATE
) -> DataFrame:
    """Return the headlines for watchlist companies dated on or after ``start_date``."""
    headlines = conform_archive(raw_archive).drop("date_text")
    return filter_by_watchlist(headlines, watchlist, COMPANY_KINDS).where(
        col("date") >= lit(start_date)
    )


def count_filter_stages(
    raw_archive: DataFrame, watchlist: DataFrame, start_date: datetime.date = START_DATE
) -> DataFrame:
    """Return a single row with the input headline count and the count after each filter."""
    tickers = (
        listed(watchlist, COMPANY_KINDS)
        .selectExpr("ticker", "true AS listed")
        .distinct()
    )
    return lookup_join(conform_archive(raw_archive), tickers, ["ticker"]).select(
        count("*").alias("delivered"),
        count("listed").alias("after_ticker_filter"),
        count_if(col("listed") & (col("date") >= lit(start_date))).alias(
            "after_date_filter"
        ),
    )
