"""URL expressions. Uses regexes because ``parse_url`` rejects URLs that contain spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    url_decode,
    when,
)

_SCHEME_PREFIX_PATTERN = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def extract_host(url: Column) -> Column:
    return regexp_extract(url, rf"^{_SCHEME_PREFIX_PATTERN}(?:[^/?#]*@)?([^/?#]*)", 1)


def path(url: Column) -> Column:
    return regexp_extract(url, rf"^(?:{_SCHEME_PREFIX_PATTERN}[^/?#]*)?([^?#]*)", 1)


def percent_decode(text: Column, plus_is_space: bool) -> Column:
    """Decode percent-encoded text as UTF-8, preserving percent signs that do not start a valid escape."""
    text = regexp_replace(text, _INVALID_ESCAPE_PATTERN, "%25")
    return url_decode(text if plus_is_space else replace(text, lit("+"), lit("%2B")))


def unwrap_redirect(url: Column, redirect_host: Column) -> Column:
    """Extract the ``url`` query parameter from links to ``redirect_host``, leaving other URLs unchanged.

    Aggregators encode the target twice: once as a URL and again as a query parameter value.
    """
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    target = regexp_extract(query, r"(?:^|&)url=([^&]+)", 1)
    decoded = percent_decode(
        percent_decode(target, plus_is_space=True), plus_is_space=False
    )
    return when(
        extract_host(url).contains(redirect_host) & (target != ""), decoded
    ).otherwise(url)


def to_absolute_url(
    href: Column, page_url: Column, resolve_root: bool = False
) -> Column:
    """Return ``href`` if it starts with http, otherwise append it to ``page_url`` with a single slash.

    Stored URLs were built this way even for root-relative paths such as ``/a/b``, and their fingerprints
    depend on it. Set ``resolve_root`` to resolve such paths against the site root, as a browser does.
    """
    base = rtrim(page_url, lit("/"))
    if resolve_root:
        root = regexp_extract(page_url, rf"^{_SCHEME_PREFIX_PATTERN}[^/?#]*", 0)
        base = when(href.startswith("/"), root).otherwise(base)
    joined = concat(base, lit("/"), ltrim(href, lit("/")))
    return when(href.startswith("http"), href).otherwise(joined)
