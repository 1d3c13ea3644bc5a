"""DuckDB SQL equivalents of the news streams' final output tables."""

from tickerloom.plans.common_sql import (
    FINGERPRINT,
    KEYWORD_HITS,
    WATCHLIST_HEADLINES,
    finite_prices,
)

CLASSIFIED_HEADLINES = f"""
SELECT *, if(date IS NULL, 'quarantined', 'accepted') AS status
FROM {WATCHLIST_HEADLINES} WHERE date IS NULL OR date >= DATE '2018-01-01'
"""

DAILY_COUNTS = f"""
SELECT date, count(*) AS daily_article_count, count(DISTINCT source) AS daily_source_count,
    count(DISTINCT ({FINGERPRINT}, coalesce(url, ''))) AS distinct_articles
FROM news_articles WHERE date IS NOT NULL GROUP BY date
"""

KEYWORD_TRENDS = f"""
SELECT window_start, keyword, sum(hits)::BIGINT AS occurrences, count(*) AS article_count
FROM (SELECT *, date - unnest(range(7))::INT AS window_start FROM {KEYWORD_HITS})
GROUP BY ALL
"""

HEADLINE_BAR_PAIRS = f"""
SELECT n.id AS news_id, b.id AS bar_id, n.ticker, n.date AS news_date,
    (b.date - n.date)::INT AS days_after, close / nullif(open + 1e-8, 0) AS close_open_ratio
FROM archive_news n
JOIN {finite_prices("stock_prices")} b ON b.ticker = n.ticker AND b.date BETWEEN n.date AND n.date + 3
"""
