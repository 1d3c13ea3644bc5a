"""Feature engineering: jobs that add feature columns to stored tables, and views of individual feature groups."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import RETURN_LAGS
from tickerloom.operators import articles, encoding, price_features
from tickerloom.operators.columns import (
    add_missing_columns,
    select_columns,
    nullify_non_finite,
)
from tickerloom.operators.price_features import SPANS, WINDOWS
from tickerloom.runtime import wide_row_codegen_config
from tickerloom.sources.store import Store, read_table

log = logging.getLogger(__name__)

FEATURE_BUILDERS = {
    "stock_prices": price_features.add_stock_features,
    "market_indicators": price_features.add_indicator_features,
    "news_articles": articles.add_article_features,
    "archive_news": articles.add_archive_features,
}
FEATURE_COLUMNS = {
    "stock_prices": price_features.STOCK_FEATURES,
    "market_indicators": price_features.INDICATOR_FEATURES,
    "news_articles": articles.ARTICLE_FEATURES,
    "archive_news": articles.ARCHIVE_FEATURES,
}
_BAR_KEY_COLUMNS = ("id", "date", "ticker")


def stock_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add all price, volume, calendar, holiday and one-hot features to the stock table.

    Rows with a null ticker remain in the table with date features only, but are not returned.
    """
    with wide_row_codegen_config(spark):
        stored_df = _add_table_features(
            Store(spark, data_dir, store_dir), "stock_prices"
        )
    return select_columns(
        stored_df.where("ticker IS NOT NULL"),
        [*_BAR_KEY_COLUMNS, *price_features.STOCK_FEATURES],
    )


def indicator_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add returns, lags, moving averages and an EWMA to the indicator table."""
    stored_df = _add_table_features(
        Store(spark, data_dir, store_dir), "market_indicators"
    )
    columns = ["id", "date", "indicator", "close", *price_features.INDICATOR_FEATURES]
    return nullify_non_finite(select_columns(stored_df, columns))


def news_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add headline length and daily article and source counts to the article table."""
    stored_df = _add_table_features(Store(spark, data_dir, store_dir), "news_articles")
    return stored_df.select("id", "date", *articles.ARTICLE_FEATURES)


def archive_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add headline length and the daily headline count to the archive table."""
    stored_df = _add_table_features(Store(spark, data_dir, store_dir), "archive_news")
    return stored_df.select("id", "date", "ticker", *articles.ARCHIVE_FEATURES)


def rebuild_encodings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace the stock table's old calendar flags with a holiday flag and one-hot columns.

    The table stores one column per observed category. The result also includes unobserved categories, filled with 0.
    """
    store = Store(spark, data_dir, store_dir)
    encoded_df, categories = encoding.rebuild_calendar_encodings(
        store.read_whole("stock_prices")
    )
    stored_df = store.replace("stock_prices", encoded_df)
    log.info(
        "Observed values: %s; %d rows fall on holidays",
        categories,
        stored_df.where("is_holiday = 1").count(),
    )
    filled_df = add_missing_columns(
        stored_df, dict.fromkeys(encoding.CALENDAR_ONE_HOT, "int"), default=0
    )
    return select_columns(
        filled_df, ["id", "date", "is_holiday", *encoding.CALENDAR_ONE_HOT]
    )


def stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, opening gap, volume change, lagged returns and intraday ratios for each bar."""
    change_cols = ["daily_return", "log_return", "gap", "volume_change"]
    lag_cols = [f"return_lag_{lag}d" for lag in RETURN_LAGS]
    intraday_cols = ["price_range", "high_low_ratio", "close_open_ratio"]
    return _select_price_features(
        spark, data_dir, [*change_cols, *lag_cols, *intraday_cols]
    )


def stock_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing volatility, moving averages and each bar's ratio to those averages."""
    name_templates = ("volatility_{}d", "close_ma_{}", "close_ma_ratio_{}")
    features = [
        template.format(window_size)
        for template in name_templates
        for window_size in WINDOWS
    ]
    return _select_price_features(
        spark, data_dir, [*features, "volume_ma_7", "volume_ratio"]
    )


def stock_ewm_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of each stock's prior returns."""
    return _select_price_features(
        spark, data_dir, [f"ewm_return_{span}" for span in SPANS]
    )


def padded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and volume changes after forward-filling missing values."""
    filled_df = price_features.add_forward_filled_changes(
        _read_bars_with_ticker(spark, data_dir)
    )
    return filled_df.select(
        *_BAR_KEY_COLUMNS,
        "padded_close",
        "padded_volume",
        "daily_return",
        "volume_change",
    )


def indicator_ewm_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy EWMA, which does not reset between indicators, for models trained on it."""
    ewma_df = price_features.add_legacy_ewma(
        read_table(spark, data_dir, "market_indicators")
    )
    return ewma_df.select("id", "date", "indicator", "indicator_ewm_12")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, flags, day and month names, and cyclical encodings for each bar's date."""
    return encoding.add_calendar_features(
        read_table(spark, data_dir, "stock_prices").select("id", "date")
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension with one row per trading date and all date features."""
    return encoding.build_date_dimension(read_table(spark, data_dir, "stock_prices"))


def _add_table_features(store: Store, table: str) -> DataFrame:
    """Overwrite a table with its features added. Idempotent, since features depend only on base columns."""
    return store.replace(table, FEATURE_BUILDERS[table](store.read_whole(table)))


def _read_bars_with_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices").where("ticker IS NOT NULL")


def _select_price_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    features_df = price_features.add_price_features(
        _read_bars_with_ticker(spark, data_dir), features
    )
    return select_columns(features_df, [*_BAR_KEY_COLUMNS, *features])
