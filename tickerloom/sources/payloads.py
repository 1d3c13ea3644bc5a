"""Transform fetched feeds and listing pages into article rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    nullif,
    posexplode_outer,
    rtrim,
    substring,
    substring_index,
    when,
)

from tickerloom.defaults import FILTER_KEYWORDS
from tickerloom.functions import text, urls
from tickerloom.functions.dates import parse_first_utc_date
from tickerloom.operators.articles import deduplicate, is_relevant
from tickerloom.operators.joins import first_per_key, lookup_join
from tickerloom.runtime import materialize, session_setting, spread
from tickerloom.schemas import data_columns
from tickerloom.sources import markup

PUBLISHER = "rss"
FORUM = "forum"
AGGREGATOR = "aggregator"
LISTING = "html"
FEED_KINDS = (PUBLISHER, FORUM, AGGREGATOR)
ALL_KINDS = (*FEED_KINDS, LISTING)
DUPLICATE_LINK_KINDS = (AGGREGATOR, LISTING)

# Deduplication keeps the row with the lowest values in these columns.
RANK_COLUMNS = ("source_rank", "payload_rank", "entry_pos")
ARTICLE_COLUMNS = tuple(data_columns("news_articles"))
REJECT_COLUMNS = {"payload_rank": "bigint", "source_rank": "bigint", "reason": "string"}

MIN_TITLE_LENGTH = 10
SUMMARY_LENGTH = 500
# By default, Spark sends a Python worker 10,000 full documents per Arrow batch.
BATCH_BYTES = 2 * 2**20

# Heuristics that distinguish story links from navigation links on a listing page.
MIN_ANCHOR_LENGTH = 20
MIN_SLUG_LENGTH = 10
STORY_SECTIONS = ("/en/news/", "/en/features/", "/en/analysis/")
INDEX_PAGE_KEYWORDS = ("channel", "category", "tag", "author", "page")


def join_sources(
    payloads: DataFrame, sources: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Join payloads to the source catalogue and record any fetch failure reason in ``problem``.

    If ``kinds`` is given, keep only payloads from those source kinds. Otherwise, flag unknown sources in ``problem``.
    """
    catalogue = sources.withColumnRenamed("url", "source_url")
    if kinds:
        catalogue = catalogue.where(col("kind").isin(*kinds))
    failure_reason = expr(f"""CASE
        WHEN kind IS NULL THEN 'unknown_source'
        WHEN status IS NULL THEN 'timeout'
        WHEN status != 200 THEN concat('http_', status)
        WHEN body IS NULL THEN 'no_body'
        WHEN body = '' THEN 'empty_body'
        WHEN kind NOT IN {ALL_KINDS} THEN 'unknown_kind'
    END""")
    joined = lookup_join(
        payloads, catalogue, ["source_rank"], "inner" if kinds else "left"
    )
    return joined.withColumn("problem", failure_reason)


def extract_entries(
    payloads: DataFrame,
    sources: DataFrame,
    kinds: Sequence[str] | None = None,
    resolve_root: bool = False,
) -> DataFrame:
    """Parse each payload once, returning a row per entry with a ``usable`` flag and a row per payload with a ``problem``.

    Use :func:`extract_and_materialize` to call both :func:`get_candidate_articles` and :func:`rejected` on the result.
    """
    body = when(col("problem").isNull(), col("body"))
    is_listing = col("kind") == LISTING
    anchors = col("anchors")
    parsed = (
        join_sources(payloads, sources, kinds)
        .withColumn("anchors", markup.find_anchors(when(is_listing, body)))
        .withColumns(
            {
                "feed": markup.parse_feed(when(~is_listing, body)),
                "titles": markup.extract_anchor_texts(anchors),
                "links": markup.extract_anchor_links(anchors),
            }
        )
        .withColumn("problem", coalesce("problem", "feed.problem"))
    )
    entries = coalesce(
        "feed.entries", markup.to_feed_entries(col("titles"), col("links"))
    )
    exploded = parsed.select("*", posexplode_outer(entries).alias("entry_pos", "entry"))
    return normalize_articles(exploded, "kind", "problem", resolve_root=resolve_root)


def extract_and_materialize(
    payloads: DataFrame, sources: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Run :func:`extract_entries` and materialize the result."""
    return materialize_parsed(extract_entries(spread(payloads), sources, kinds))


def materialize_parsed(rows: DataFrame) -> DataFrame:
    """Materialize parsed ``rows`` in small Arrow batches, so worker memory depends only on the largest payload.

    Filter on parsed columns after this call, or Spark re-parses for the filter in an extra Python worker per task.
    """
    with session_setting(
        rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    ):
        return materialize(rows)


def normalize_articles(
    rows: DataFrame, *extra_columns: str, resolve_root: bool = False
) -> DataFrame:
    """Map each raw ``entry`` to article columns according to its source kind, and add a ``usable`` flag."""
    kind, link = col("kind"), col("entry.link")
    url = (
        when(
            kind == LISTING, urls.to_absolute_url(link, col("source_url"), resolve_root)
        )
        .when(
            kind == AGGREGATOR, urls.unwrap_redirect(text.strip(link), col("site_host"))
        )
        .otherwise(text.strip(link))
    )
    publisher = when(kind == AGGREGATOR, nullif(text.strip("entry.publisher"), lit("")))
    normalized = rows.withColumns(
        {
            "date": coalesce(parse_first_utc_date(col("entry.times")), "fetched_on"),
            "headline": text.clean_text("entry.title"),
            "summary": substring(text.clean_text("entry.summary"), 1, SUMMARY_LENGTH),
            "url": text.or_empty(url),
            "source": coalesce(publisher, "name"),
            "source_categories": array_join("categories", ","),
            "tags": when(kind == PUBLISHER, col("entry.tags")).otherwise(""),
        }
    )
    is_valid_entry = (length("headline") >= MIN_TITLE_LENGTH) & (col("url") != "")
    is_story = is_story_link(col("headline"), col("url"), col("site_host"))
    is_usable = when(kind == LISTING, is_story).otherwise(is_valid_entry)
    return normalized.select(
        *RANK_COLUMNS, *ARTICLE_COLUMNS, *extra_columns, is_usable.alias("usable")
    )


def is_story_link(
    headline: Column,
    url: Column,
    site_host: Column,
    sections: Sequence[str] = STORY_SECTIONS,
    index_keywords: Sequence[str] = INDEX_PAGE_KEYWORDS,
) -> Column:
    """Check whether a link on a listing page points to a story on the same site."""
    slug = substring_index(rtrim(urls.path(url), lit("/")), "/", -1)
    return (
        (length(headline) >= MIN_ANCHOR_LENGTH)
        & urls.extract_host(url).contains(site_host)
        & urls.path(url).rlike(f"^(?:{text.build_keyword_pattern(sections)})")
        & (length(slug) >= MIN_SLUG_LENGTH)
        & ~lower(slug).rlike(text.build_keyword_pattern(index_keywords))
    )


def deduplicate_links(articles: DataFrame) -> DataFrame:
    """Keep the first row per source and URL for aggregators and listings, since those sources repeat links."""
    needs_deduplication = col("kind").isin(*DUPLICATE_LINK_KINDS)
    deduplicated = first_per_key(
        articles.where(needs_deduplication), ["source_rank", "url"], RANK_COLUMNS[1:]
    )
    return articles.where(~needs_deduplication).unionByName(deduplicated)


def get_candidate_articles(extracted: DataFrame) -> DataFrame:
    """Return the usable articles, with aggregator and listing links deduplicated."""
    return deduplicate_links(extracted.where("usable")).select(
        *RANK_COLUMNS, *ARTICLE_COLUMNS
    )


def count_by_source(extracted: DataFrame) -> DataFrame:
    """Count payloads, failed fetches and :func:`get_candidate_articles` rows per source, without reading article text."""
    needs_deduplication = f"kind IN {DUPLICATE_LINK_KINDS}"
    return extracted.groupBy("source_rank").agg(
        expr("count_if(coalesce(entry_pos, 0) = 0) AS payloads"),
        expr(
            "count_if(problem IN ('timeout', 'no_body') OR startswith(problem, 'http_')) AS failed_fetches"
        ),
        expr(
            f"""count_if(usable AND NOT {needs_deduplication})
            + count(DISTINCT if(usable AND {needs_deduplication}, url, NULL)) AS extracted"""
        ),
    )


def deduplicate_stories(
    extracted: DataFrame, keywords: Sequence[str] = FILTER_KEYWORDS
) -> DataFrame:
    """Deduplicate to one row per story, computing ``relevant`` from the retained row's text only."""
    return deduplicate(get_candidate_articles(extracted), RANK_COLUMNS).withColumn(
        "relevant", is_relevant(keywords)
    )


def rejected(extracted: DataFrame) -> DataFrame:
    """Return the rejected payloads with their rejection reasons."""
    failed = extracted.where("problem IS NOT NULL")
    return failed.selectExpr("payload_rank", "source_rank", "problem AS reason")
