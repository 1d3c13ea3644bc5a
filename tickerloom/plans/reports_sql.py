"""DuckDB SQL reference queries for the exact (non-approximate) reports."""

from tickerloom.plans.common_sql import KEYWORD_HITS, STOCK_SERIES, finite_prices

SOURCE_TIMELINE = """
WITH used AS (SELECT id, date, source FROM news_articles WHERE date IS NOT NULL AND source IS NOT NULL)
SELECT date, source, count(id) AS article_count
FROM (SELECT unnest((SELECT list(DISTINCT date) FROM used)) AS date, source FROM (SELECT DISTINCT source FROM used))
LEFT JOIN used USING (date, source)
GROUP BY ALL
"""

KEYWORD_FREQUENCY = f"""
SELECT keyword, sum(hits)::BIGINT AS occurrences,
    (row_number() OVER (ORDER BY occurrences, keyword))::INT AS position
FROM {KEYWORD_HITS} GROUP BY keyword
"""

LENGTH_HISTOGRAM = """
WITH lengths AS (
    SELECT source, length(headline) AS n FROM news_articles
    WHERE date IS NOT NULL AND source IS NOT NULL AND headline IS NOT NULL),
bins AS (
    SELECT source, min(n) - if(min(n) = max(n), 0.5, 0) AS lo, max(n) + if(min(n) = max(n), 0.5, 0) AS hi,
        unnest(range(20))::INT AS bin
    FROM lengths GROUP BY source)
SELECT source, bin, lo + bin * (hi - lo) / 20 AS bin_start, lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
    count(*) FILTER (20 * (n - lo) >= bin * (hi - lo) AND (bin = 19 OR 20 * (n - lo) < (bin + 1) * (hi - lo)))
        AS article_count
FROM bins JOIN lengths USING (source)
GROUP BY ALL
"""

NEWS_REPORTS = f"""
SELECT 'daily' AS report, date::VARCHAR AS item, '' AS detail, count(*) AS n
FROM news_articles WHERE date IS NOT NULL GROUP BY date
UNION ALL
SELECT 'source', source, '', count(*) FROM news_articles WHERE date IS NOT NULL AND source IS NOT NULL GROUP BY source
UNION ALL SELECT 'timeline', source, date::VARCHAR, article_count FROM ({SOURCE_TIMELINE})
UNION ALL SELECT 'keyword', keyword, '', occurrences FROM ({KEYWORD_FREQUENCY})
UNION ALL SELECT 'length', source, bin::VARCHAR, article_count FROM ({LENGTH_HISTOGRAM})
"""

TABLE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(date) AS undated_rows,
        min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS distinct_dates, count(DISTINCT {label_column}) AS distinct_labels
    FROM {table}"""
    for table, label_column in (
        ("stock_prices", "ticker"),
        ("market_indicators", "indicator"),
        ("news_articles", "source"),
        ("archive_news", "source"),
    )
)

BAR_QUALITY = f"""
SELECT ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    count(*) - count(DISTINCT date) AS repeated_rows,
    count(*) - count(open + high + low + close + volume) AS incomplete_rows,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_rows,
    count(*) FILTER (high < low) AS inverted_rows,
    count(*) FILTER (isodow(date) > 5) AS weekend_rows,
    nullif(max(gap), 0)::INT AS longest_gap_days
FROM (
    SELECT *, date - lag(date) OVER series AS gap
    FROM {finite_prices("stock_prices")} WHERE ticker IS NOT NULL {STOCK_SERIES})
GROUP BY ticker
"""

TICKER_COVERAGE = """
SELECT ticker, name, sector, count(*) AS headline_count, count(DISTINCT source) AS source_count,
    min(date) AS first_date, max(date) AS last_date,
    row_number() OVER (ORDER BY headline_count DESC, ticker) AS position
FROM archive_news LEFT JOIN companies USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker, name, sector
"""
