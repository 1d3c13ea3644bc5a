"""DuckDB reference queries for the price and archive ingestion jobs."""

from tickerloom.plans.common_sql import COMPLETED_BARS, WATCHLIST_HEADLINES

STOCK_BARS = f"""
SELECT date, open, high, low, close, volume, name AS company, ticker
FROM {COMPLETED_BARS} JOIN watchlist USING (ticker) WHERE kind = 'stock'
"""

INDICATOR_BARS = f"""
SELECT date, open, high, low, close, volume, name AS indicator, ticker
FROM {COMPLETED_BARS} JOIN watchlist USING (ticker) WHERE kind = 'indicator'
"""

FILTERED_ARCHIVE = (
    f"SELECT * FROM {WATCHLIST_HEADLINES} WHERE date >= DATE '2018-01-01'"
)
