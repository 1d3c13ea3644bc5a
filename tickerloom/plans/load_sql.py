"""DuckDB SQL equivalents of the company seeding and news export jobs."""

SEEDED_COMPANIES = """
WITH missing AS (
    SELECT * FROM watchlist
    WHERE kind IN ('stock', 'news') AND ticker NOT IN (SELECT ticker FROM companies)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_id) = 1)
SELECT id, ticker, name, sector, false AS inserted FROM companies
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM companies) + row_number() OVER (ORDER BY entry_id),
    ticker, name, sector, true
FROM missing
"""

EXPORTED_NEWS = """
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, id) AS position, date,
    nullif(headline, '') AS headline, nullif(summary, '') AS summary, nullif(url, '') AS url,
    nullif(source, '') AS source, nullif(source_categories, '') AS source_categories,
    nullif(tags, '') AS tags
FROM news_articles
"""
