"""Schema definitions for all input tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

_BAR_SCHEMA = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}
_ID_DATE_SCHEMA = {"id": "bigint", "date": "date"}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLE_SCHEMAS = {
    "news_sources": {
        "source_rank": "bigint",
        **_string_columns("name", "kind", "url", "site_host"),
        "categories": "array<string>",
    },
    "watchlist": {
        "entry_id": "bigint",
        **_string_columns("ticker", "kind", "name", "sector"),
    },
    "raw_bars": {
        "seq": "bigint",
        **_string_columns("ticker", "date"),
        **_BAR_SCHEMA,
        "fetched_on": "date",
    },
    "raw_archive": _string_columns("headline", "url", "publisher", "date", "stock"),
    "feed_payloads": {
        "payload_rank": "bigint",
        "source_rank": "bigint",
        "fetched_on": "date",
        "status": "int",
        "body": "string",
    },
    "csv_files": {"file_id": "bigint", **_string_columns("target", "content")},
    "price_updates": {"update_id": "bigint", "bar_id": "bigint", **_BAR_SCHEMA},
    "companies": {"id": "bigint", **_string_columns("ticker", "name", "sector")},
    "stock_prices": {
        **_ID_DATE_SCHEMA,
        **_BAR_SCHEMA,
        **_string_columns("company", "ticker"),
    },
    "market_indicators": {
        **_ID_DATE_SCHEMA,
        **_BAR_SCHEMA,
        **_string_columns("indicator", "ticker"),
    },
    "news_articles": {
        **_ID_DATE_SCHEMA,
        **_string_columns(
            "headline", "summary", "url", "source", "source_categories", "tags"
        ),
    },
    "archive_news": {
        **_ID_DATE_SCHEMA,
        **_string_columns("headline", "source", "ticker", "url"),
    },
}

BAR_TABLES = ("stock_prices", "market_indicators")
DATED_TABLES = (*BAR_TABLES, "news_articles", "archive_news")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def data_columns(table: str) -> dict[str, str]:
    """Return the columns allowed in an input file for ``table``: all except ``id``, which is assigned on load."""
    return {name: dtype for name, dtype in TABLE_SCHEMAS[table].items() if name != "id"}
