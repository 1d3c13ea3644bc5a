"""DuckDB SQL queries for the final output tables of the bar streaming jobs."""

from tickerloom.plans import common_sql
from tickerloom.plans.features_sql import RETURNS, ROLLING_STATS, EWMA_RETURNS
from tickerloom.plans.preprocess_sql import robust_scaled
from tickerloom.schemas import BAR_VALUE_COLUMNS

LATEST_BARS = f"SELECT * FROM {common_sql.LATEST_BARS}"

LIVE_FEATURES = f"""
SELECT id, date, ticker, daily_return, close_ma_7, volatility_7d, ewm_return_12
FROM ({RETURNS})
JOIN ({ROLLING_STATS}) USING (id, date, ticker)
JOIN ({EWMA_RETURNS}) USING (id, date, ticker)
"""

SCALED_NEW_BARS = f"""
SELECT seq, date, ticker, {", ".join(map(robust_scaled, BAR_VALUE_COLUMNS))}
FROM (SELECT DISTINCT * REPLACE ({common_sql.PARSED_DATE} AS date) FROM {common_sql.finite_prices("raw_bars")})
WHERE date > {common_sql.CUTOFF} AND date < fetched_on
    AND ticker IN (SELECT ticker FROM watchlist WHERE kind = 'stock')
"""
