"""DuckDB SQL equivalents of the preprocessing jobs that do not use regression."""

from tickerloom.plans.common_sql import CUTOFF, SPLIT, finite_prices
from tickerloom.plans.features_sql import ARCHIVE_FEATURES, RETURNS
from tickerloom.schemas import BAR_TABLES, BAR_VALUE_COLUMNS, DATED_TABLES

_SPLIT_BARS = f"(SELECT *, {SPLIT} AS split FROM {finite_prices('stock_prices')})"


def robust_scaled(column: str) -> str:
    """Return SQL that scales ``column`` by its median and interquartile range in the stock table's train period."""
    p25, median, p75 = (
        f"(SELECT quantile_cont({column}::DOUBLE, {quantile}) FROM {_SPLIT_BARS} WHERE split = 'train')"
        for quantile in (0.25, 0.5, 0.75)
    )
    return f"({column} - coalesce({median}, 0)) / coalesce(nullif({p75} - {p25}, 0), 1) AS {column}"


def _standardise(column: str) -> str:
    mean, stddev = (
        f"{agg}({column}) FILTER (split = 'train') OVER ()"
        for agg in ("avg", "stddev_pop")
    )
    return f"({column} - coalesce({mean}, 0)) / coalesce(nullif({stddev}, 0), 1) AS {column}"


def _interpolate(column: str) -> str:
    """Return SQL that linearly interpolates nulls in ``column``.

    The enclosing query must define the row number ``place`` and the windows ``forwards`` and ``backwards``.
    """
    x0, y0, x1, y1 = (
        f"last_value({value} IGNORE NULLS) OVER {window}"
        for window in ("forwards", "backwards")
        for value in (f"if({column} IS NULL, NULL, place)", f"{column}::DOUBLE")
    )
    return f"coalesce({y0} + ({y1} - {y0}) * (place - {x0}) / nullif({x1} - {x0}, 0), {y0}, {y1})"


SPLIT_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {CUTOFF} AS cutoff_date,
        count(*) FILTER (date <= {CUTOFF}) AS train_rows, count(*) FILTER (date > {CUTOFF}) AS test_rows,
        count(*) - count(date) AS undated_rows
    FROM {table}""" for table in DATED_TABLES)

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS train_rows,
        count(*) - count({column}) AS null_count, null_count / train_rows AS null_share,
        2 * null_count > train_rows AS dropped
    FROM {finite_prices(table)} WHERE date <= {CUTOFF} HAVING null_count > 0"""
    for table in BAR_TABLES
    for column in BAR_VALUE_COLUMNS
)

INTERPOLATED_SERIES = f"""
SELECT id, date, ticker, split,
    if(ticker IS NULL, close, {_interpolate("close")}) AS close,
    if(ticker IS NULL, volume, {_interpolate("volume")}) AS volume
FROM (SELECT *, row_number() OVER (ORDER BY ticker, date, id) AS place FROM {_SPLIT_BARS})
WINDOW forwards AS (PARTITION BY ticker, split ORDER BY place),
    backwards AS (PARTITION BY ticker, split ORDER BY place DESC)
"""

ROBUST_SCALED = f"""
SELECT id, date, ticker, split, {", ".join(map(robust_scaled, BAR_VALUE_COLUMNS))} FROM {_SPLIT_BARS}
"""

STANDARD_SCALED = f"""
SELECT id, date, ticker, split, {", ".join(map(_standardise, ("daily_return", "gap", "price_range")))}
FROM (SELECT *, {SPLIT} AS split FROM ({RETURNS}))
"""

ONE_HOT_SOURCES = f"""
WITH articles AS (
    SELECT id, {SPLIT} AS split, coalesce(source, 'unknown') AS category
    FROM news_articles WHERE date IS NOT NULL),
vocabulary AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS hot_index,
        'source_' || replace(lower(category), ' ', '_') AS hot_column
    FROM (SELECT DISTINCT category FROM articles WHERE split = 'train'))
SELECT id, split, hot_index, hot_column, (SELECT count(*)::INT FROM vocabulary) AS width
FROM articles LEFT JOIN vocabulary USING (category)
"""

MODEL_READY_ARCHIVE = f"""
WITH dated AS (
    SELECT *, {SPLIT} AS split, row_number() OVER (ORDER BY date, id) AS place
    FROM ({ARCHIVE_FEATURES}) WHERE date IS NOT NULL),
filled AS (
    SELECT id, split, date, ticker, daily_article_count,
        avg((dated.headline_len IS NULL)::INT) FILTER (split = 'train') OVER () AS null_share,
        CASE WHEN null_share > 0.5 THEN NULL
            WHEN null_share > 0 THEN {_interpolate("dated.headline_len")}
            ELSE dated.headline_len END AS headline_len
    FROM dated
    WINDOW forwards AS (PARTITION BY split ORDER BY place), backwards AS (PARTITION BY split ORDER BY place DESC))
SELECT id, split, date, ticker, {_standardise("headline_len")}, {_standardise("daily_article_count")}
FROM filled
"""
