"""DuckDB reference queries for the feature jobs."""

from tickerloom.functions.calendar import DAY_NAMES, MONTH_NAMES
from tickerloom.plans.common_sql import (
    STOCK_RETURNS,
    STOCK_SERIES,
    finite_prices,
    trailing,
    ewma,
)

_PRECEDING_WINDOW = "OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

RETURNS = f"""
SELECT id, date, ticker, daily_return,
    ln(if(close / nullif(previous, 0) > 0, close / previous, NULL)) AS log_return,
    (open - previous) / nullif(previous, 0) AS gap,
    volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change,
    {", ".join(f"lag(daily_return, {n}) OVER series AS return_lag_{n}d" for n in (1, 2, 3, 5, 10))},
    (high - low) / nullif(close, 0) AS price_range,
    high / nullif(low + 1e-8, 0) AS high_low_ratio,
    close / nullif(open + 1e-8, 0) AS close_open_ratio
FROM {STOCK_RETURNS} {STOCK_SERIES}
"""

ROLLING_STATS = f"""
SELECT id, date, ticker,
    {", ".join(f"{trailing('stddev_samp', 'daily_return', n)} AS volatility_{n}d" for n in (7, 14, 30))},
    {", ".join(f"{trailing('avg', 'close', n)} AS close_ma_{n}" for n in (7, 14, 30))},
    {", ".join(f"close / nullif(close_ma_{n} + 1e-8, 0) AS close_ma_ratio_{n}" for n in (7, 14, 30))},
    {trailing("avg", "volume", 7)} AS volume_ma_7,
    volume / nullif(volume_ma_7 + 1, 0) AS volume_ratio
FROM {STOCK_RETURNS} {STOCK_SERIES}
"""

EWMA_RETURNS = f"""
SELECT id, date, ticker,
    {ewma("earlier", 12)} AS ewm_return_12, {ewma("earlier", 26)} AS ewm_return_26
FROM (SELECT *, list(daily_return) {_PRECEDING_WINDOW} AS earlier FROM {STOCK_RETURNS} {STOCK_SERIES})
"""

FORWARD_FILLED_RETURNS = f"""
SELECT *,
    padded_close / nullif(lag(padded_close) OVER series, 0) - 1 AS daily_return,
    padded_volume / nullif(lag(padded_volume) OVER series, 0) - 1 AS volume_change
FROM (
    SELECT id, date, ticker,
        last_value(close IGNORE NULLS) OVER series AS padded_close,
        last_value(volume IGNORE NULLS) OVER series AS padded_volume
    FROM {finite_prices("stock_prices")} WHERE ticker IS NOT NULL {STOCK_SERIES})
{STOCK_SERIES}
"""

CALENDAR = """
SELECT id, date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
    day(date)::INT AS day_of_month, week(date)::INT AS week_of_year, week(date)::INT AS week_number,
    isodow(date)::INT - 1 AS day_of_week, (isodow(date) > 5)::INT AS is_weekend,
    (day(date) = 1)::INT AS is_month_start, (day(date + 1) = 1)::INT AS is_month_end,
    (quarter(date + 1) != quarter(date))::INT AS is_quarter_end,
    dayname(date) AS day_name, monthname(date) AS month_name,
    sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * week(date) / 52) AS week_of_year_sin, cos(2 * pi() * week(date) / 52) AS week_of_year_cos,
    sin(2 * pi() * day(date) / 31) AS day_of_month_sin, cos(2 * pi() * day(date) / 31) AS day_of_month_cos
FROM stock_prices
"""

ENCODINGS = f"""
WITH fixed AS (
    SELECT unnest([make_date(y, 1, 1), if(y >= 2021, make_date(y, 6, 19), NULL), make_date(y, 7, 4),
        make_date(y, 11, 11), make_date(y, 12, 25)]) AS day
    FROM (SELECT unnest(generate_series(min(year(date)), max(year(date)) + 1)) AS y FROM stock_prices)),
observed AS (
    SELECT unnest([day, day + CASE isodow(day) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END]) AS day
    FROM fixed WHERE day IS NOT NULL)
SELECT id, date,
    (date IN (SELECT day FROM observed)
        OR strftime(date, '%b %a ') || ((day(date) + 6) // 7)
            IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
        OR strftime(date, '%b %a') = 'May Mon' AND month(date + 7) = 6)::INT AS is_holiday,
    {", ".join(f"(dayname(date) = '{name}')::INT AS day_name_{name.lower()}" for name in DAY_NAMES)},
    {", ".join(f"(monthname(date) = '{name}')::INT AS month_name_{name.lower()}" for name in MONTH_NAMES)},
    {", ".join(f"(quarter(date) = {n})::INT AS quarter_{n}" for n in (1, 2, 3, 4))}
FROM stock_prices
"""

_DATE_COLUMNS = """
    year, quarter, month, week_of_year, day_of_week, is_weekend, is_month_start, is_month_end,
    is_quarter_end, day_name, month_name, week_number, is_holiday,
    COLUMNS('^(day_name|month_name|quarter)_'), day_of_month, COLUMNS('_(sin|cos)$')"""

TRADING_CALENDAR = f"""
SELECT DISTINCT date, {_DATE_COLUMNS} FROM ({CALENDAR}) JOIN ({ENCODINGS}) USING (id, date)
"""

STOCK_FEATURES = f"""
SELECT id, date, ticker, daily_return, log_return, price_range, gap, volume_change, volume_ma_7,
    volume_ratio, COLUMNS('^return_lag_'), COLUMNS('^volatility_'), COLUMNS('^close_ma_'),
    ewm_return_12, ewm_return_26, high_low_ratio, close_open_ratio, {_DATE_COLUMNS}
FROM ({RETURNS})
JOIN ({ROLLING_STATS}) USING (id, date, ticker)
JOIN ({EWMA_RETURNS}) USING (id, date, ticker)
JOIN ({CALENDAR}) USING (id, date)
JOIN ({ENCODINGS}) USING (id, date)
"""

_INDICATOR_SERIES = "WINDOW series AS (PARTITION BY indicator ORDER BY date, id)"
_INDICATOR_RETURNS = f"""(
    SELECT *, close / nullif(lag(close) OVER series, 0) AS growth, growth - 1 AS indicator_return
    FROM {finite_prices("market_indicators")} WHERE indicator IS NOT NULL {_INDICATOR_SERIES})"""

INDICATOR_FEATURES = f"""
WITH features AS (
    SELECT id, indicator_return, ln(if(growth > 0, growth, NULL)) AS indicator_log_return,
        {", ".join(f"lag(close, {n}) OVER series AS indicator_lag_{n}d" for n in (1, 5, 10))},
        {trailing("avg", "indicator_return", 7)} AS indicator_vol_7d,
        {trailing("avg", "close", 7)} AS indicator_ma_7,
        {trailing("avg", "close", 30)} AS indicator_ma_30,
        close / nullif(indicator_ma_7 + 1e-8, 0) AS indicator_ma_ratio,
        list(indicator_return) {_PRECEDING_WINDOW} AS earlier
    FROM {_INDICATOR_RETURNS} {_INDICATOR_SERIES})
SELECT id, date, indicator, close, features.* EXCLUDE (id, earlier),
    {ewma("earlier", 12)} AS indicator_ewm_12
FROM {finite_prices("market_indicators")} LEFT JOIN features USING (id)
"""

LEGACY_EWMA = f"""
SELECT id, date, indicator, {ewma("so_far", 12)} AS indicator_ewm_12
FROM (
    SELECT *, list(last_return) OVER (ORDER BY indicator, date, id) AS so_far
    FROM (SELECT *, lag(indicator_return) OVER series AS last_return FROM {_INDICATOR_RETURNS} {_INDICATOR_SERIES}))
"""

ARTICLE_FEATURES = """
SELECT id, date, length(headline)::INT AS headline_len,
    if(date IS NULL, NULL, count(*) OVER (PARTITION BY date)) AS daily_article_count,
    if(date IS NULL, NULL, count(DISTINCT source) OVER (PARTITION BY date)) AS daily_source_count
FROM news_articles
"""

ARCHIVE_FEATURES = """
SELECT id, date, ticker, length(headline)::INT AS headline_len,
    if(date IS NULL, NULL, count(*) OVER (PARTITION BY date)) AS daily_article_count
FROM archive_news
"""
