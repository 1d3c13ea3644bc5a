"""Recover articles from documents that fail strict parsing.

An unescaped ampersand or a dropped connection invalidates an entire feed, even if most entries are
intact. This module extracts and parses each entry independently. A field is accepted only if its
closing tag is present, so a feed never yields a truncated headline or link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tickerloom.sources import markup, payloads

_CDATA = r"<!\[CDATA\[(?>.*?(?:\]\]>|\z))"
_ENTRY_TAG = r"(?:item|entry)(?=[\s>])"
_ENTRY = rf"(?s)<{_ENTRY_TAG}(?:{_CDATA}|[^<]++|<(?!/?{_ENTRY_TAG}))*+(?:</{_ENTRY_TAG}\s*>)?"
_ATOM_PAGE_LINK = r"""<link(?![^>]*\srel=["'](?!alternate["']))(?:\s[^>]*?)?\shref=(["'])(.*?)\1[^>]*>"""
_ATOM_TERM = r"""<category(?:\s[^>]*?)?\sterm=(["'])(.*?)\1"""


def recover_articles(raw_payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Recover articles from malformed feeds and from unclosed anchors on listing pages.

    ``complete`` is false if the entry or anchor has no closing tag, in which case trailing fields
    may be missing or the anchor text may be truncated.
    """
    successful_fetches = payloads.join_sources(
        raw_payloads, sources, payloads.ALL_KINDS
    ).where("problem IS NULL")
    is_listing = col("kind") == payloads.LISTING
    recovered = (
        _recover_from_feeds(successful_fetches.where(~is_listing)),
        _recover_from_pages(successful_fetches.where(is_listing)),
    )
    feed_articles, page_articles = (
        payloads.normalize_articles(entries, "complete") for entries in recovered
    )
    return (
        payloads.materialize_parsed(feed_articles.unionByName(page_articles))
        .where("usable")
        .drop("usable")
    )


def _recover_from_pages(pages: DataFrame) -> DataFrame:
    anchors = col("anchors")
    return (
        pages.withColumn(
            "anchors", markup.find_anchors(col("body"), markup.UNCLOSED_ANCHOR)
        )
        .where(size(anchors) > 0)
        .withColumns(
            {
                "titles": markup.extract_anchor_texts(anchors),
                "links": markup.extract_anchor_links(anchors),
            }
        )
        .select(
            "*",
            posexplode(markup.to_feed_entries(col("titles"), col("links"))).alias(
                "entry_pos", "entry"
            ),
            lit(False).alias("complete"),
        )
    )


def _recover_from_feeds(feeds: DataFrame) -> DataFrame:
    malformed_feeds = feeds.where(
        markup.parse_feed(col("body"))["problem"] == markup.MALFORMED
    )
    exploded_entries = posexplode(regexp_extract_all("body", lit(_ENTRY), 0)).alias(
        "entry_pos", "piece"
    )
    entry_xml = col("piece")

    def find_all_texts(tag_name: str) -> Column:
        return regexp_extract_all(
            entry_xml,
            lit(rf"(?s)<{tag_name}(?:\s[^>]*)?(?<!/)>(.*?)</{tag_name}\s*>"),
            1,
        )

    def find_first_text(*tag_names: str) -> Column:
        return coalesce(*(get(find_all_texts(tag_name), 0) for tag_name in tag_names))

    is_atom = entry_xml.startswith("<entry")
    atom_terms = when(is_atom, regexp_extract_all(entry_xml, lit(_ATOM_TERM), 2))
    fields = {
        "title": find_first_text("title"),
        "link": when(is_atom, regexp_extract(entry_xml, _ATOM_PAGE_LINK, 2)).otherwise(
            find_first_text("link")
        ),
        "summary": find_first_text(*markup.SUMMARY_ELEMENTS),
        "publisher": find_first_text("source"),
        "tags": array_join(atom_terms.otherwise(find_all_texts("category")), ","),
    }
    decoded_fields = (col("decoded")[i].alias(name) for i, name in enumerate(fields))
    times = array(*map(find_first_text, markup.TIME_ELEMENTS)).alias("times")
    return (
        malformed_feeds.select("*", exploded_entries)
        .withColumn("piece", _escape_plain_text(entry_xml))
        .withColumn("decoded", markup.decode_entities(array(*fields.values())))
        .withColumns(
            {
                "entry": struct(*decoded_fields, times),
                "complete": entry_xml.rlike(rf"</{_ENTRY_TAG}\s*>\z"),
            }
        )
    )


def _escape_plain_text(entry_xml: Column) -> Column:
    """Escape CDATA sections and bare ampersands so that entity decoding restores the original text."""

    def escape_segment(segment: Column) -> Column:
        cdata_text = regexp_replace(segment, r"\A<!\[CDATA\[|\]\]>\z", "")
        cdata_text = replace(
            replace(cdata_text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
        )
        escaped_markup = regexp_replace(segment, r"&(?!#?\w+;)", "&amp;")
        return when(segment.startswith("<![CDATA["), cdata_text).otherwise(
            escaped_markup
        )

    return array_join(
        transform(split(entry_xml, r"(?=<!\[CDATA\[)|(?<=\]\]>)"), escape_segment), ""
    )
