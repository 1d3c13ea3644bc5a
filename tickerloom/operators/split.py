"""Chronological train/test split, which prevents future data from leaking into training."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    sort_array,
    when,
)

from tickerloom.defaults import TRAIN_FRACTION

TRAIN, TEST = "train", "test"


def cutoff_date(
    stock_prices: DataFrame, train_share: float = TRAIN_FRACTION
) -> datetime.date | None:
    """Return the last training date, at index ``floor(n * train_share)`` of the n sorted distinct dates.

    Returns None if there are no dates. Collecting the distinct dates is safe, as there is at most one per day.
    """
    if not 0 <= train_share < 1:
        raise ValueError(
            f"The train share must be at least 0 and below 1, not {train_share}."
        )
    distinct_dates = stock_prices.select("date").distinct()
    cutoff_index = floor(count("date") * float(train_share)).cast("int")
    return distinct_dates.select(
        get(sort_array(collect_list("date")), cutoff_index)
    ).first()[0]


def require_cutoff_date(
    stock_prices: DataFrame, train_share: float = TRAIN_FRACTION
) -> datetime.date:
    """Return the cutoff date for splitting other tables, raising ValueError if there is none."""
    cutoff = cutoff_date(stock_prices, train_share)
    if cutoff is None:
        raise ValueError(
            "The stock table has no dates, so there is no cutoff to split by."
        )
    return cutoff


def add_split_column(rows: DataFrame, cutoff: datetime.date | None) -> DataFrame:
    """Add a ``split`` column labelling each row as train or test. Rows with a null date are dropped."""
    split_label = when(col("date") <= lit(cutoff), TRAIN).otherwise(TEST)
    return rows.where("date IS NOT NULL").withColumn("split", split_label)


def train_rows(rows: DataFrame, cutoff: datetime.date | None) -> DataFrame:
    return rows.where(col("date") <= lit(cutoff))


def held_out_rows(rows: DataFrame, cutoff: datetime.date | None) -> DataFrame:
    return rows.where(col("date") > lit(cutoff))
