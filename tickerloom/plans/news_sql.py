"""DuckDB SQL equivalents of the news jobs."""

from tickerloom.plans.common_sql import (
    FILTER_WORDS,
    FINGERPRINT,
    DAILY_KEYWORD_SERIES,
    SPLIT,
    search_text,
    trailing,
    count_word_matches,
)

_TEXT = search_text("headline", "summary", "tags")

DEDUPLICATED_ARTICLES = f"""
SELECT {FINGERPRINT} AS fingerprint, id, date, headline, url, source,
    count(*) OVER (PARTITION BY fingerprint) AS copies
FROM news_articles QUALIFY id = min(id) OVER (PARTITION BY fingerprint)
"""

RELEVANT_ARTICLES = f"SELECT * FROM news_articles SEMI JOIN {FILTER_WORDS} ON contains({_TEXT}, keyword)"

KEYWORD_AUDIT = f"""
SELECT keyword, count(id) AS substring_articles,
    count(id) FILTER ({count_word_matches(_TEXT, "keyword")} > 0) AS whole_word_articles,
    count(id) FILTER (keywords = 1) AS sole_articles
FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS keywords
    FROM {FILTER_WORDS} LEFT JOIN news_articles ON contains({_TEXT}, keyword))
GROUP BY keyword
"""

DAILY_KEYWORDS = f"""
SELECT *, lag(occurrences) OVER series AS occurrences_lag_1d,
    {trailing("avg", "occurrences", 7)} AS occurrences_ma_7,
    occurrences / (occurrences_ma_7 + 1) AS occurrences_ratio
FROM {DAILY_KEYWORD_SERIES} WINDOW series AS (PARTITION BY keyword ORDER BY date)
"""

TFIDF = rf"""
WITH documents AS (SELECT id, {SPLIT} AS split, headline FROM news_articles WHERE date IS NOT NULL),
counts AS (
    SELECT id, term, split, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(headline), '[\pL\pN_]{{2,}}')) AS term FROM documents)
    GROUP BY ALL),
weighed AS (
    SELECT *, term_count * (1 + ln((SELECT 1 + count(*) FROM documents WHERE split = 'train') / (1 + doc_freq))) AS raw
    FROM counts JOIN (SELECT term, count(*) AS doc_freq FROM counts WHERE split = 'train' GROUP BY term) USING (term))
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM weighed
"""

COMPANY_MENTIONS = r"""
WITH names AS (SELECT ticker, regexp_extract_all(lower(name), '[\pL\pN]+') AS name FROM companies),
fields AS (
    SELECT id, date, unnest([true, false]) AS is_headline,
        regexp_extract_all(lower(unnest([headline, summary])), '[\pL\pN]+') AS words
    FROM news_articles),
starts AS (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM fields)
SELECT id, ticker, date, count(*) AS mentions, bool_or(is_headline) AS in_headline
FROM starts JOIN names ON word = name[1] AND words[place : place + len(name) - 1] = name
GROUP BY ALL
"""
