"""DuckDB SQL equivalents of the maintenance jobs."""

from tickerloom.plans.common_sql import (
    LATEST_BARS,
    WATCHLIST_HEADLINES,
    STOCK_SERIES,
    finite_prices,
    trailing,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS

_LATEST_VALUES = ", ".join(
    f"arg_max({c}, update_id) FILTER ({c} IS NOT NULL) AS {c}"
    for c in BAR_VALUE_COLUMNS
)
_MERGED = ", ".join(f"coalesce(fresh.{c}, held.{c}) AS {c}" for c in BAR_VALUE_COLUMNS)
_CHANGED = " OR ".join(
    f"coalesce(fresh.{c}, held.{c}) IS DISTINCT FROM held.{c}"
    for c in BAR_VALUE_COLUMNS
)

CORRECTED_BARS = f"""
SELECT id, date, ticker, {_MERGED}, {_CHANGED} AS changed
FROM {finite_prices("stock_prices")} held
LEFT JOIN (SELECT bar_id, {_LATEST_VALUES} FROM {finite_prices("price_updates")} GROUP BY bar_id) fresh
    ON bar_id = id
"""

UPSERTED_BARS = f"""
WITH fresh AS (
    SELECT * FROM {LATEST_BARS}
    JOIN (SELECT ticker, arg_min(name, entry_id) AS company FROM watchlist WHERE kind = 'stock' GROUP BY ticker)
    USING (ticker))
SELECT id, date, {_MERGED}, held.company, ticker, if({_CHANGED}, 'updated', 'kept') AS action
FROM {finite_prices("stock_prices")} held LEFT JOIN fresh USING (ticker, date)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stock_prices) + row_number() OVER (ORDER BY date, company, ticker),
    date, open, high, low, close, volume, company, ticker, 'inserted'
FROM fresh ANTI JOIN stock_prices USING (ticker, date)
"""

NEW_ARCHIVE_ROWS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM archive_news) + row_number() OVER (
    ORDER BY date, headline NULLS FIRST, source NULLS FIRST, ticker, url NULLS FIRST) AS id, *
FROM (
    SELECT * FROM {WATCHLIST_HEADLINES} WHERE date >= DATE '2018-01-01'
    EXCEPT SELECT date, headline, source, ticker, url FROM archive_news)
"""

REFRESHED_FEATURES = f"""
WITH bars AS (
    SELECT id, date, ticker, fresh.close, fresh.close IS DISTINCT FROM held.close AS corrected,
        fresh.close / nullif(lag(fresh.close) OVER series, 0) - 1 AS daily_return
    FROM ({CORRECTED_BARS}) fresh JOIN {finite_prices("stock_prices")} held USING (id, date, ticker)
    {STOCK_SERIES})
SELECT id, date, ticker, close, daily_return,
    {trailing("avg", "close", 30)} AS close_ma_30,
    {trailing("stddev_samp", "daily_return", 30)} AS volatility_30d
FROM bars {STOCK_SERIES}
QUALIFY bool_or(corrected) OVER (series ROWS 31 PRECEDING)
"""
