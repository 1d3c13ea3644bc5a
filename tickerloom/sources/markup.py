"""Extract raw entries from a fetched XML feed or HTML page.

Feed parsing and entity decoding run as Arrow UDFs because Spark has no suitable built-ins. ``from_xml``
accepts some malformed documents and drops text in mixed content, and no built-in function decodes
HTML's two thousand entities. Everything else uses column expressions.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from html.entities import html5
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    zip_with,
)

from tickerloom.functions.text import strip_tags
from tickerloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MALFORMED, NOT_A_FEED = "malformed", "not_a_feed"
SLICE_BYTES = 2**19

# Elements that can hold an entry's summary and timestamp, in order of preference.
SUMMARY_ELEMENTS = ("description", "summary", "content")
TIME_ELEMENTS = ("pubDate", "published", "updated")

_FEED_TYPE = (
    "struct<problem: string, entries: array<struct<title: string, link: string, summary: string,"
    " publisher: string, tags: string, times: array<string>>>>"
)
_ARROW_ENTRY = pa.struct(
    [(name, pa.string()) for name in ("title", "link", "summary", "publisher", "tags")]
    + [("times", pa.list_(pa.string()))]
)
_ARROW_FEED = pa.struct([("problem", pa.string()), ("entries", pa.list_(_ARROW_ENTRY))])

_ENTRY_PATHS = {"rss": "{*}channel/{*}item", "feed": "{*}entry", "RDF": "{*}item"}
_HTML_ONLY_ENTITY = re.compile(r"&(?!(?:amp|lt|gt|quot|apos);)(\w+;)")
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range and decode as U+FFFD.
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CDATA_OR_ENTITY = re.compile(
    rf"<!\[CDATA\[.*?(?:\]\]>|\Z)|{_HTML_ONLY_ENTITY.pattern}", re.DOTALL
)

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_IN_TAG = rf"(?:=\s*+(?:{_QUOTED})|[^<>])"
_ANCHOR_START = (
    rf"(?i)<a(?=\s)(?:(?!\shref\s*=){_IN_TAG})*+"
    rf"""\shref\s*=\s*+({_QUOTED}|(?!["'])[^\s>]*+){_IN_TAG}*+>"""
)
_ANCHOR_TEXT = r"(?:[^<]++|<(?!/?a[\s>]))*+"
_LINE_OF_TEXT = r"(?:[^<]++|<(?!/?(?:a|li|ul|ol|div|td|body)[\s>])[^<>]*+>)*+"
CLOSED_ANCHOR = rf"{_ANCHOR_START}({_ANCHOR_TEXT})</a\s*>"
UNCLOSED_ANCHOR = rf"{_ANCHOR_START}(?!{_ANCHOR_TEXT}</a\s*>)({_LINE_OF_TEXT})"


def parse_feed(body: Column) -> Column:
    """Parse an RSS or Atom document into ``entries`` with text decoded once, or set ``problem`` on failure."""
    return arrow_udf(_parse_feeds, _FEED_TYPE)(body)


def decode_entities(texts: Column) -> Column:
    """Decode the HTML entities in an array of strings."""
    return arrow_udf(_decode_lists, "array<string>")(texts)


def find_anchors(page: Column, pattern: str = CLOSED_ANCHOR) -> Column:
    """Return the HTML of a page's anchor elements, ignoring comments and scripts."""
    return regexp_extract_all(
        regexp_replace(page, _COMMENT_OR_SCRIPT, ""), lit(pattern), 0
    )


def extract_anchor_links(anchors: Column) -> Column:
    def extract_href(anchor: Column) -> Column:
        return regexp_replace(
            regexp_extract(anchor, _ANCHOR_START, 1), r"""(?s)\A["'](.*).\z""", "$1"
        )

    return decode_entities(transform(anchors, extract_href))


def extract_anchor_texts(anchors: Column) -> Column:
    texts = transform(
        anchors, lambda anchor: strip_tags(regexp_replace(anchor, _ANCHOR_START, ""))
    )
    return decode_entities(texts)


def to_feed_entries(titles: Column, links: Column) -> Column:
    """Convert a page's link titles and URLs to the feed entry schema."""
    empty_fields = [lit("").alias(name) for name in ("summary", "publisher", "tags")]
    empty_times = F.array().cast("array<string>").alias("times")
    return zip_with(
        titles,
        links,
        lambda title, link: struct(
            title.alias("title"), link.alias("link"), *empty_fields, empty_times
        ),
    )


def _map_in_slices(
    convert: Callable, values: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Convert non-null values one slice at a time, since Python objects use far more memory than Arrow data."""

    def convert_slices(array: pa.Array) -> Iterator[pa.Array]:
        if len(array) > 1 and array.nbytes > SLICE_BYTES:
            yield from convert_slices(array[: len(array) // 2])
            yield from convert_slices(array[len(array) // 2 :])
        else:
            yield pa.array(
                [
                    None if value is None else convert(value)
                    for value in array.to_pylist()
                ],
                result_type,
            )

    return pa.concat_arrays(list(convert_slices(values)))


def _decode_lists(lists: pa.Array) -> pa.Array:
    return _map_in_slices(
        lambda texts: [text and _decode(text) for text in texts],
        lists,
        pa.list_(pa.string()),
    )


def _decode(text: str) -> str:
    return html.unescape(_LONG_ENTITY.sub(r"&#\1", text))


def _parse_feeds(bodies: pa.Array) -> pa.Array:
    return _map_in_slices(_parse_feed_xml, bodies, _ARROW_FEED)


def _parse_feed_xml(body: str) -> tuple[str | None, list[tuple]]:
    if _HTML_ONLY_ENTITY.search(body):
        body = _CDATA_OR_ENTITY.sub(_to_numeric_entity, body)
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return MALFORMED, []
    path = _ENTRY_PATHS.get(root.tag.rpartition("}")[2])
    return (
        (None, [_parse_entry(element) for element in root.iterfind(path)])
        if path
        else (NOT_A_FEED, [])
    )


def _to_numeric_entity(match: re.Match) -> str:
    return (
        "".join(f"&#{ord(character)};" for character in html5.get(match[1], ""))
        or match[0]
    )


def _parse_entry(element: ElementTree.Element) -> tuple:
    """Parse a feed entry, ignoring child elements from other namespaces, such as ``media:title``."""
    namespace = element.tag[: element.tag.rfind("}") + 1]

    def find_first_text(*tag_names: str) -> str | None:
        for tag_name in tag_names:
            if (child := element.find(namespace + tag_name)) is not None:
                return "".join(child.itertext())
        return None

    categories = element.findall(namespace + "category")
    if element.tag.endswith("entry"):
        links = element.findall(namespace + "link")
        alternate_hrefs = (
            link.get("href")
            for link in links
            if link.get("rel", "alternate") == "alternate"
        )
        link = next((href for href in alternate_hrefs if href is not None), None)
        tags = [category.get("term", "") for category in categories]
    else:
        link, tags = find_first_text("link"), [
            "".join(category.itertext()) for category in categories
        ]
    summary = find_first_text(*SUMMARY_ELEMENTS)
    times = [find_first_text(tag_name) for tag_name in TIME_ELEMENTS]
    return (
        find_first_text("title"),
        link,
        summary,
        find_first_text("source"),
        ",".join(tags),
        times,
    )
