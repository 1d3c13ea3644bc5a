"""DuckDB SQL reference queries for the research jobs."""

from tickerloom.defaults import MAIN_INDICATORS, REPORT_KEYWORDS
from tickerloom.plans.common_sql import DAILY_KEYWORD_SERIES, daily_bars, pearson

_TICKER_WINDOW = "WINDOW series AS (PARTITION BY ticker ORDER BY date)"
_LAGS = [0, 1, 2, 3, 5, 10]

TICKER_DAY_PANEL = f"""
WITH bars AS (
    SELECT *, lag(date, 1, date - 1) OVER series + 1 AS since, lead(daily_return) OVER series AS next_return
    FROM {daily_bars()} {_TICKER_WINDOW})
SELECT ticker, date, sector, close, daily_return,
    (SELECT count(*) FROM archive_news n WHERE n.ticker = b.ticker AND n.date BETWEEN since AND b.date)
        AS headline_count,
    (SELECT count(DISTINCT source) FROM archive_news n WHERE n.ticker = b.ticker AND n.date BETWEEN since AND b.date)
        AS source_count,
    (SELECT count(*) FROM news_articles n WHERE n.date BETWEEN since AND b.date) AS market_article_count,
    next_return
FROM bars b LEFT JOIN companies USING (ticker)
"""

MARKET_CONTEXT = """
WITH levels AS (
    SELECT indicator, date, arg_max(close, id) AS close FROM market_indicators WHERE isfinite(close) GROUP BY ALL)
SELECT id, s.date, ticker, f.close AS fear_gauge, b.close AS bond_yield, c.close AS chip_fund,
    p.close AS coin_price, (s.date - least(f.date, b.date, c.date, p.date))::INT AS stalest_days
FROM stock_prices s
ASOF LEFT JOIN (FROM levels WHERE indicator = 'Fear_Gauge') f ON s.date >= f.date
ASOF LEFT JOIN (FROM levels WHERE indicator = 'Bond_Yield_10Y') b ON s.date >= b.date
ASOF LEFT JOIN (FROM levels WHERE indicator = 'Chip_Fund') c ON s.date >= c.date
ASOF LEFT JOIN (FROM levels WHERE indicator = 'Coin_Price') p ON s.date >= p.date
"""

FORWARD_RETURNS = f"""
WITH bars AS (
    SELECT ticker, date AS base_date, close AS base_close,
        {", ".join(f"lead(close, {n}) OVER series / close - 1 AS return_{n}d" for n in (1, 5, 10))}
    FROM {daily_bars()} {_TICKER_WINDOW})
SELECT id, date, n.ticker, bars.* EXCLUDE (ticker)
FROM archive_news n ASOF LEFT JOIN bars ON n.ticker = bars.ticker AND date >= base_date
"""

SECTOR_RETURNS = f"""
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM (
    SELECT coalesce(sector, 'unknown') AS sector, date, count(*) AS ticker_count, avg(daily_return) AS mean_return
    FROM {daily_bars()} LEFT JOIN companies USING (ticker)
    WHERE daily_return IS NOT NULL GROUP BY 1, 2)
"""

NEWS_RETURN_CORRELATION = f"""
WITH bars AS (
    SELECT ticker, (SELECT count(*) FROM archive_news n WHERE n.ticker = b.ticker AND n.date = b.date) AS news,
        [{", ".join(f"lead(daily_return, {n}) OVER series" for n in _LAGS)}] AS returns
    FROM {daily_bars()} b {_TICKER_WINDOW})
SELECT ticker, lag_bars, count(later) AS pair_count,
    {pearson("news", "later")} AS return_corr, {pearson("news", "abs(later)")} AS abs_return_corr
FROM (SELECT ticker, news, unnest({_LAGS}) AS lag_bars, unnest(returns) AS later FROM bars)
GROUP BY ALL
"""

KEYWORD_SECTOR_CORRELATION = f"""
SELECT s.keyword, sector, lag_days, count(occurrences) AS pair_count,
    {pearson("occurrences", "mean_return")} AS correlation
FROM (
    SELECT *, unnest({list(REPORT_KEYWORDS)}) AS keyword
    FROM (SELECT *, unnest({_LAGS}) AS lag_days FROM ({SECTOR_RETURNS}))) s
LEFT JOIN {DAILY_KEYWORD_SERIES} k ON k.keyword = s.keyword AND k.date = s.date - lag_days
GROUP BY ALL
"""

INDICATOR_SENSITIVITY = f"""
SELECT ticker, indicator, count(*) AS pair_count, {pearson("x", "y")} AS correlation,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta
FROM (SELECT ticker, date, daily_return AS y FROM {daily_bars()})
JOIN (SELECT indicator, date, daily_return AS x FROM {daily_bars("market_indicators", "indicator")}) USING (date)
WHERE indicator IN {MAIN_INDICATORS} AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL HAVING pair_count >= 3
"""

EVENT_STUDY = f"""
WITH fund AS (SELECT date, close FROM {daily_bars("market_indicators", "indicator")} WHERE indicator = 'Chip_Fund'),
levelled AS (SELECT p.*, fund.close AS level FROM ({TICKER_DAY_PANEL}) p ASOF LEFT JOIN fund ON p.date >= fund.date),
bars AS (
    SELECT ticker, coalesce(sector, 'unknown') AS sector, row_number() OVER series AS place, headline_count,
        sum(headline_count) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS earlier_headlines,
        daily_return - (level / lag(level) OVER series - 1) AS abnormal
    FROM levelled {_TICKER_WINDOW})
SELECT *, sum(mean_abnormal) OVER (PARTITION BY sector ORDER BY offset_bars) AS cumulative_abnormal
FROM (
    SELECT event.sector, (bar.place - event.place)::INT AS offset_bars, count(*) AS event_count,
        avg(bar.abnormal) AS mean_abnormal, stddev_samp(bar.abnormal) AS sd_abnormal
    FROM bars event JOIN bars bar ON bar.ticker = event.ticker AND bar.place - event.place BETWEEN -5 AND 10
    WHERE event.place > 7 AND 7 * event.headline_count >= 3 * (7 + event.earlier_headlines)
        AND bar.abnormal IS NOT NULL
    GROUP BY ALL)
"""
