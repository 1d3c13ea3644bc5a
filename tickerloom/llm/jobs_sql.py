"""Naive DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _build_tokenize_sql(pattern: str) -> str:
    return f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"


_ALPHANUMERIC_WORDS_SQL = _build_tokenize_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_SPLIT_SQL = _build_tokenize_sql(r"[^\x20\x09-\x0D]+")

CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_SQL} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
runs AS (
    SELECT doc_id, number, content, max(number) OVER two AS last_number, list(content) OVER two AS run
    FROM (SELECT *, regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS content FROM lines)
    WHERE content != ''
    WINDOW two AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)),
later AS (
    SELECT doc_id, number, number AS last_number FROM runs
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    UNION ALL SELECT doc_id, number, last_number FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1),
deleted AS (SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS gone FROM later)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''), NULL) AS text,
    count(gone)::INT AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id
"""
