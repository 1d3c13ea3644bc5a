"""SQL fragments shared by the DuckDB reference queries."""

from tickerloom.defaults import FILTER_KEYWORDS, REPORT_KEYWORDS


def finite_prices(table: str) -> str:
    price_exprs = ", ".join(
        f"if(isfinite({c}), {c}, NULL) AS {c}" for c in ("open", "high", "low", "close")
    )
    return f"(SELECT * REPLACE ({price_exprs}) FROM {table})"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def search_text(*fields: str) -> str:
    return (
        "lower("
        + " || ' ' || ".join(f"coalesce({field}, '')" for field in fields)
        + ")"
    )


def count_word_matches(text: str, keyword: str) -> str:
    """Build SQL that counts keyword matches, wrapping each word in brackets so only whole words match."""
    wrapped_text, wrapped_keyword = (
        rf"regexp_replace({t}, '[\pL\pN_]+', '⟦\0⟧', 'g')" for t in (text, keyword)
    )
    return f"(len(string_split({wrapped_text}, {wrapped_keyword})) - 1)"


def trailing(agg_func: str, column: str, window_size: int) -> str:
    window = f"OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"if(count({column}) {window} = {window_size}, {agg_func}({column}) {window}, NULL)"


def ewma(values: str, span: int) -> str:
    """Build SQL for the EWMA of a list, using a recurrence on the running mean and its total weight."""
    decayed_weight = f"s.weight * {1 - 2 / (span + 1)!r}::DOUBLE"
    return f"""list_reduce(
        list_transform({values}, lambda x: {{'mean': x, 'weight': (x IS NOT NULL)::DOUBLE}}),
        lambda s, x: {{
            'mean': coalesce((s.mean * {decayed_weight} + x.mean) / ({decayed_weight} + 1), s.mean, x.mean),
            'weight': {decayed_weight} + x.weight}}).mean"""


def pearson(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {non_null_filter} < max({col}) {non_null_filter}" for col in (x, y)
    )
    return (
        f"if(count(*) {non_null_filter} >= 3 AND {has_variance}, corr({x}, {y}), NULL)"
    )


def daily_bars(table: str = "stock_prices", key: str = "ticker") -> str:
    return f"""(
        SELECT *, close / lag(close) OVER (PARTITION BY {key} ORDER BY date) - 1 AS daily_return
        FROM (
            SELECT {key}, date, close FROM {table}
            WHERE {key} IS NOT NULL AND isfinite(close) AND close > 0
            QUALIFY row_number() OVER (PARTITION BY {key}, date ORDER BY id DESC) = 1))"""


PARSED_DATE = rf"try_cast(regexp_extract({strip_whitespace('date')}, '^\d{{4}}-\d\d-\d\d') AS DATE)"
FINGERPRINT = f"""md5({strip_whitespace("lower(coalesce(headline, ''))")} || '|' || coalesce(url, ''))"""
CUTOFF = """(
    SELECT list(date ORDER BY date)[floor(count(*) * 0.85)::INT + 1]
    FROM (SELECT DISTINCT date FROM stock_prices))"""
SPLIT = f"if(date <= {CUTOFF}, 'train', 'test')"
STOCK_SERIES = "WINDOW series AS (PARTITION BY ticker ORDER BY date, id)"

STOCK_RETURNS = f"""(
    SELECT *, lag(close) OVER series AS previous, close / nullif(previous, 0) - 1 AS daily_return
    FROM {finite_prices("stock_prices")} WHERE ticker IS NOT NULL {STOCK_SERIES})"""

COMPLETED_BARS = f"""(
    SELECT * FROM (SELECT * REPLACE ({PARSED_DATE} AS date) FROM {finite_prices("raw_bars")})
    WHERE date >= DATE '2018-01-01' AND date < fetched_on)"""

LATEST_BARS = f"""(
    SELECT ticker, date, open, high, low, close, volume, fetched_on, seq FROM {COMPLETED_BARS}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_on DESC, seq DESC) = 1)"""

WATCHLIST_HEADLINES = f"""(
    SELECT * FROM (
        SELECT {PARSED_DATE} AS date, headline, publisher AS source, {strip_whitespace("upper(stock)")} AS ticker, url
        FROM raw_archive)
    WHERE ticker IN (SELECT ticker FROM watchlist WHERE kind IN ('stock', 'news')))"""

FILTER_WORDS = f"(SELECT unnest({list(FILTER_KEYWORDS)}) AS keyword)"
REPORT_WORDS = f"(SELECT unnest({list(REPORT_KEYWORDS)}) AS keyword)"

KEYWORD_HITS = f"""(
    SELECT date, keyword, {count_word_matches("text", "keyword")} AS hits
    FROM (SELECT date, {search_text("headline", "summary")} AS text FROM news_articles WHERE date IS NOT NULL)
    JOIN {REPORT_WORDS} ON contains(text, keyword)
    WHERE hits > 0)"""

DAILY_KEYWORD_SERIES = f"""(
    SELECT keyword, date, coalesce(sum(hits), 0)::BIGINT AS occurrences, count(hits) AS article_count
    FROM (
        SELECT unnest({list(REPORT_KEYWORDS)}) AS keyword, date
        FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM news_articles))
    LEFT JOIN {KEYWORD_HITS} USING (keyword, date)
    GROUP BY ALL)"""
