"""Text cleaning, fingerprinting and search. Whitespace and letter matching is Unicode-aware."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_IRREGULAR_WHITESPACE_PATTERN = rf"(?=[^!-~])(?: {_WHITESPACE_PATTERN}|(?! ){_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}*+"
# U+10000 is already a letter. Including it makes Java lookbehinds use code points, not UTF-16 code units.
WORD_CHAR_PATTERN = "[\\p{L}\\p{N}_\U00010000]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip_tags(text: Column | str) -> Column:
    """Remove ``<...>`` tags. A trailing unclosed tag is preserved and scanned only once."""
    return regexp_replace(text, r"<[^>]++>|(<[^>]*+\z)", "$1")


def clean_text(text: Column | str) -> Column:
    """Strip tags, then collapse and trim whitespace to produce a single line. Null becomes ''."""
    return trim(
        regexp_replace(strip_tags(or_empty(text)), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )


def normalize_ticker(ticker: Column | str) -> Column:
    return strip(upper(ticker))


def fingerprint(
    headline: Column | str = "headline", url: Column | str = "url"
) -> Column:
    """Hash an article's trimmed, lowercased headline and exact URL into a deduplication key."""
    return md5(concat(strip(lower(or_empty(headline))), lit("|"), or_empty(url)))


def build_search_text(*columns: str) -> Column:
    """Concatenate the columns with single spaces and lowercase the result, treating null as ''."""
    return lower(concat_ws(" ", *map(or_empty, columns)))


def build_keyword_pattern(keywords: Sequence[str], whole_word: bool = False) -> str:
    """Build a regex that matches any of the keywords in lowercase text."""
    alternatives = [re.escape(keyword.lower()) for keyword in keywords]
    if whole_word:
        alternatives = [
            f"{word}(?<!{WORD_CHAR_PATTERN}{word})(?!{WORD_CHAR_PATTERN})"
            for word in alternatives
        ]
    return "|".join(alternatives) or "(?!)"


def count_word(text: Column, keyword: str) -> Column:
    """Count whole-word occurrences of ``keyword`` in lowercase ``text``.

    A substring check lets most rows skip the much slower regex.
    """
    count = regexp_count(text, lit(build_keyword_pattern([keyword], whole_word=True)))
    return when(text.contains(keyword.lower()), count).otherwise(0)


def words(text: Column | str, pattern: str = r"[\p{L}\p{N}]+") -> Column:
    """Lowercase ``text`` and extract all tokens matching ``pattern``."""
    return regexp_extract_all(lower(text), lit(pattern), 0)
