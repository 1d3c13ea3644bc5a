"""Date parsing expressions. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    date_add,
    find_in_set,
    floor,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from tickerloom.runtime import constant

# RFC 822 month abbreviations and North American time zone names with their UTC offsets.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_TIMEZONE_OFFSETS = {
    "edt": "-0400",
    "est": "-0500",
    "cdt": "-0500",
    "cst": "-0600",
    "mdt": "-0600",
    "mst": "-0700",
    "pdt": "-0700",
    "pst": "-0800",
}

_TIME_PATTERN = r"([01]?\d|2[0-3]):([0-5]\d)(?::(?:[0-5]\d|60)(?:[.,]\d+)?)?"
_TIMEZONE_PATTERN = rf" ?(?:z|utc?|gmt|({'|'.join(_TIMEZONE_OFFSETS)})|([+-](?:[01]\d|2[0-3]))(?::?([0-5]\d))?)?\z"
_RFC_822_PATTERN = rf"\A(?:[a-z]++ ?,? ?)?(\d\d?) ([a-z]{{3}})[a-z]*+ (\d{{4}}|\d\d)(?: {_TIME_PATTERN})?{_TIMEZONE_PATTERN}"
_ISO_8601_PATTERN = (
    rf"\A(\d{{4}})-(\d\d)-(\d\d)(?:[t ]{_TIME_PATTERN})?{_TIMEZONE_PATTERN}"
)
# Collapse comments and whitespace to one space; convert ISO basic and hour-only formats to extended format.
_NORMALIZATION_RULES = {
    r"(?:\p{IsWhite_Space}|\([^()]*+\))++": " ",
    r"\A ?(\d{4})(\d\d)(\d\d)(?!\d)": "$1-$2-$3",
    r"(?<=\dt)(\d\d)(\d\d)(?:(?:[0-5]\d|60)(?:[.,]\d++)?)?": "$1:$2",
    r"(?<=\dt)(\d\d)(?![\d:])": "$1:00",
}
_MINUTES_PER_DAY = 24 * 60


def leading_day(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of ``text``, returning null if it is missing or invalid.

    Any trailing time or offset is ignored, because bars are dated in the exchange's local time.
    """
    date_str = regexp_extract(text, r"^\p{IsWhite_Space}*+((?!0000)\d{4}-\d\d-\d\d)", 1)
    return date_str.try_cast("date")


def parse_first_utc_date(timestamps: Column) -> Column:
    """Return the UTC date of the first parseable timestamp in a string array, or null if there is none.

    Feeds use RFC 822 or ISO 8601. Timestamps without a time zone are treated as UTC.
    """
    normalized = transform(array_compact(timestamps), _normalize_timestamp)
    dates = transform(transform(normalized, _parse_timestamp_parts), _to_utc_date)
    return get(F.filter(dates, lambda date: F.year(date).between(1, 9999)), 0)


def _normalize_timestamp(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def _parse_timestamp_parts(text: Column) -> Column:
    """Extract year, month, day, hour, minute and time zone as strings, or null if neither format matches."""
    parts = when(
        text.rlike(_ISO_8601_PATTERN),
        regexp_replace(text, _ISO_8601_PATTERN, "$1,$2,$3,0$4,0$5,$6$7$8"),
    )
    parts = parts.when(
        text.rlike(_RFC_822_PATTERN),
        regexp_replace(text, _RFC_822_PATTERN, "$3,$2,$1,0$4,0$5,$6$7$8"),
    )
    return split(parts, ",")


def _to_utc_date(parts: Column) -> Column:
    year, day, hour, minute = (parts[i].try_cast("int") for i in (0, 2, 3, 4))
    century = when(length(parts[0]) == 4, 0).when(year < 69, 2000).otherwise(1900)
    month_from_name = find_in_set(parts[1], lit(_MONTHS))
    month = when(length(parts[1]) == 3, month_from_name).otherwise(
        parts[1].try_cast("int")
    )
    local_date = format_string("%04d-%02d-%02d", century + year, month, day).try_cast(
        "date"
    )

    offset_from_name = try_element_at(
        constant(_TIMEZONE_OFFSETS, "map<string,string>"), parts[5]
    )
    utc_offset = rpad(coalesce(offset_from_name, parts[5]), 5, "0").try_cast("int")
    utc_minutes = (
        (hour - (utc_offset / 100).cast("int")) * 60 + minute - utc_offset % 100
    )
    return date_add(local_date, floor(utc_minutes / _MINUTES_PER_DAY).cast("int"))
