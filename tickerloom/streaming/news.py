"""Streaming jobs for news feeds, articles and archived headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    length,
    lit,
    substring_index,
    when,
    xxhash64,
)

from tickerloom import schemas
from tickerloom.defaults import FILTER_KEYWORDS, REPORT_KEYWORDS, START_DATE
from tickerloom.functions.text import fingerprint, or_empty
from tickerloom.operators import articles, deliveries
from tickerloom.operators.columns import nullify_non_finite
from tickerloom.operators.joins import first_per_key, lookup_join
from tickerloom.operators.price_features import safe_ratio
from tickerloom.runtime import run_in_parallel, materialize, session_setting
from tickerloom.sources import payloads
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import (
    StreamTable,
    merge_by_latest_revision,
    read_stream,
    run_stream,
)

WINDOW_DAYS = 7
# The state holds one row per keyword and day, regardless of article volume.
TREND_STATE_PARTITIONS = 8
DAYS_AFTER_HEADLINE = 3


def stream_collect_news(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keywords: Sequence[str] = FILTER_KEYWORDS,
) -> DataFrame:
    """Maintain a deduplicated table of relevant stories from polled feeds and pages.

    A late-arriving duplicate with a better rank replaces the current record and can remove the story
    from the table. All candidates that could still be selected are therefore stored, and each batch
    re-ranks the stories that share its links. Ranking uses a separate key table, so a stored
    candidate's text is read only if that candidate is promoted.
    """
    store = Store(spark, data_dir, store_dir)
    rank_cols = list(payloads.RANK_COLUMNS)
    id_schema = {
        "fingerprint": "string",
        "source_rank": "bigint",
        "payload_rank": "bigint",
    }
    article_schema = id_schema | schemas.data_columns("news_articles")
    key_schema = id_schema | {
        "entry_pos": "int",
        "date": "date",
        "kind": "string",
        "url": "string",
        "link_end": "bigint",
    }
    keys_table = StreamTable(store, "live_news_keys", key_schema, by="link_end")
    candidates_table = StreamTable(
        store, "live_news_copies", article_schema | {"entry_pos": "int"}, by="date"
    )
    rejects_table = StreamTable(store, "live_news_rejects", payloads.REJECT_COLUMNS)
    story_schema = article_schema | {"relevant": "boolean", "revision": "bigint"}
    stories_table = StreamTable(
        store, "live_news", story_schema, merge=merge_by_latest_revision("fingerprint")
    )

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        """Keep the best-ranked candidate per source and URL, or per fingerprint for plain feeds."""
        dedup_by_link = col("kind").isin(*payloads.DUPLICATE_LINK_KINDS)
        dedup_key = when(dedup_by_link, concat_ws(" ", "source_rank", "url")).otherwise(
            col("fingerprint")
        )
        return first_per_key(
            candidates.withColumn("claim", dedup_key), ["claim"], rank_cols
        ).drop("claim")

    def select_top_ranked(candidates: DataFrame) -> DataFrame:
        return first_per_key(
            payloads.deduplicate_links(candidates).select(
                "fingerprint", "date", *rank_cols
            ),
            ["fingerprint"],
            rank_cols,
        )

    def upsert_stories(batch_df: DataFrame, batch_id: int) -> None:
        extracted = payloads.extract_and_materialize(
            batch_df, store.read("news_sources")
        )
        # Duplicates share a URL or a fingerprint. In both cases, the URL suffix after the last "|" matches.
        dedup_exprs = {
            "fingerprint": fingerprint(),
            "link_end": xxhash64(substring_index("url", "|", -1)),
        }
        incoming = materialize(
            prune_candidates(extracted.where("usable").withColumns(dedup_exprs))
        )
        existing_keys = materialize(
            lookup_join(
                keys_table.near(incoming),
                incoming.select("link_end").distinct(),
                ["link_end"],
                "left_semi",
            )
        )
        candidate_keys = materialize(
            prune_candidates(existing_keys.unionByName(incoming.select(*key_schema)))
        )
        new_candidates = incoming.join(candidate_keys, rank_cols, "left_semi").join(
            existing_keys, rank_cols, "left_anti"
        )

        previous_best = select_top_ranked(existing_keys)
        current_best = materialize(select_top_ranked(candidate_keys))
        promoted_keys = current_best.join(previous_best, rank_cols, "left_anti")
        articles_df = candidates_table.near(
            promoted_keys.join(existing_keys, rank_cols, "left_semi")
        ).join(existing_keys, rank_cols, "left_semi")
        articles_df = articles_df.unionByName(
            new_candidates.select(*candidates_table.columns)
        ).join(promoted_keys, rank_cols, "left_semi")
        # Write a tombstone (a row of nulls) to delete any story with no remaining candidates.
        updates = articles_df.withColumn(
            "relevant", articles.is_relevant(keywords)
        ).unionByName(
            previous_best.select("fingerprint").join(
                current_best, "fingerprint", "left_anti"
            ),
            allowMissingColumns=True,
        )
        run_in_parallel(
            spark,
            lambda: stories_table.add(
                updates.withColumn("revision", lit(batch_id)), batch_id
            ),
            lambda: candidates_table.add(new_candidates, batch_id),
            lambda: rejects_table.add(payloads.rejected(extracted), batch_id),
        )
        # Write keys last: a replay must see the key table as it was before this batch.
        keys_table.add(new_candidates, batch_id)

    run_stream(
        store, stories_table.name, read_stream(store, "feed_payloads"), upsert_stories
    )
    return stories_table.read().where("relevant").drop("relevant", "revision")


def stream_archive_filter(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append incoming headlines for watchlist companies and quarantine those with unparseable dates."""
    store = Store(spark, data_dir, store_dir)
    headline_schema = schemas.data_columns("archive_news")
    accepted_table = StreamTable(store, "accepted_headlines", headline_schema)
    quarantine_table = StreamTable(
        store, "quarantined_headlines", headline_schema | {"date_text": "string"}
    )

    def route_headlines(batch_df: DataFrame, batch_id: int) -> None:
        headlines = deliveries.conform_archive(batch_df)
        watchlist_headlines = deliveries.filter_by_watchlist(
            headlines, store.read("watchlist"), deliveries.COMPANY_KINDS
        )
        run_in_parallel(
            spark,
            lambda: accepted_table.add(
                watchlist_headlines.where(col("date") >= lit(START_DATE)), batch_id
            ),
            lambda: quarantine_table.add(
                watchlist_headlines.where("date IS NULL"), batch_id
            ),
        )

    run_stream(
        store, accepted_table.name, read_stream(store, "raw_archive"), route_headlines
    )
    return (
        accepted_table.read()
        .withColumn("status", lit("accepted"))
        .unionByName(
            quarantine_table.read().select(
                *headline_schema, lit("quarantined").alias("status")
            )
        )
    )


def stream_daily_news_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily counts of articles, distinct sources and distinct stories."""
    store = Store(spark, data_dir, store_dir)
    count_cols = ("daily_article_count", "daily_source_count", "distinct_articles")
    seen_schema = {"date": "date", "is_source": "boolean", "value": "string"}
    seen_table = StreamTable(store, "daily_news_seen", seen_schema, by="date")

    def sum_by_date(increments: DataFrame) -> DataFrame:
        return increments.groupBy("date").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    counts_table = StreamTable(
        store,
        "daily_news_counts",
        {"date": "date"} | dict.fromkeys(count_cols, "bigint"),
        sum_by_date,
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # The URL length distinguishes stories whose fingerprints collide because their text contains "|".
        story_key = concat(fingerprint(), length(or_empty("url")))
        value_map = create_map(lit(True), "source", lit(False), story_key)
        distinct_values = (
            batch_df.select("date", explode(value_map).alias("is_source", "value"))
            .dropna()
            .distinct()
        )
        new_values = materialize(
            distinct_values.join(
                seen_table.near(batch_df), distinct_values.columns, "left_anti"
            )
        )
        distinct_increments = new_values.selectExpr(
            "date", "0", "int(is_source)", "int(NOT is_source)"
        )
        increments = (
            batch_df.selectExpr("date", "1", "0", "0")
            .union(distinct_increments)
            .toDF(*counts_table.columns)
        )
        # Write counts first: once the values are marked as seen, a replay would find nothing new.
        counts_table.add(sum_by_date(increments), batch_id)
        seen_table.add(new_values, batch_id)

    dated_articles = read_stream(store, "news_articles").where("date IS NOT NULL")
    run_stream(
        store,
        counts_table.name,
        dated_articles.select("date", "headline", "url", "source"),
        update_counts,
    )
    return counts_table.read()


def stream_keyword_trends(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keywords: Sequence[str] = REPORT_KEYWORDS,
) -> DataFrame:
    """Maintain per-keyword totals over seven-day windows that slide by one day."""
    store = Store(spark, data_dir, store_dir)
    key_schema = {"window_start": "date", "keyword": "string"}
    trend_schema = key_schema | dict.fromkeys(
        ("occurrences", "article_count", "revision"), "bigint"
    )
    trends_table = StreamTable(
        store,
        "keyword_trends",
        trend_schema,
        merge=merge_by_latest_revision(*key_schema),
    )
    window_totals = (
        articles.count_keyword_hits(read_stream(store, "news_articles"), keywords)
        .withColumn(
            "window_start", expr(f"explode(sequence(date - {WINDOW_DAYS - 1}, date))")
        )
        .groupBy(*key_schema)
        .agg(*articles.keyword_aggregates())
    )

    def upsert_trends(batch_df: DataFrame, batch_id: int) -> None:
        if not trends_table.add(
            batch_df.withColumn("revision", lit(batch_id)), batch_id
        ):
            # Consume the batch even on a replay, or the state store will not commit it.
            batch_df.write.format("noop").mode("append").save()

    with session_setting(spark, "spark.sql.shuffle.partitions", TREND_STATE_PARTITIONS):
        run_stream(
            store, trends_table.name, window_totals, upsert_trends, output_mode="update"
        )
    return trends_table.read().drop("revision")


def stream_headline_bar_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    days: int = DAYS_AFTER_HEADLINE,
) -> DataFrame:
    """Join each headline to its ticker's bars from 0 to ``days`` days later, regardless of arrival order."""
    store = Store(spark, data_dir, store_dir)
    key_schema = {"ticker": "string", "date": "date"}
    event_schema = {
        "news_id": "bigint",
        "bar_id": "bigint",
        **key_schema,
        "close_open_ratio": "double",
    }
    events_table = StreamTable(store, "headlines_and_bars", event_schema, by="date")
    pairs_table = StreamTable(
        store,
        "headline_bar_pairs",
        {
            "news_id": "bigint",
            "bar_id": "bigint",
            "ticker": "string",
            "news_date": "date",
            "days_after": "int",
            "close_open_ratio": "double",
        },
    )

    def join_headlines_to_bars(
        headline_events: DataFrame, bar_events: DataFrame
    ) -> DataFrame:
        headlines = headline_events.where("news_id IS NOT NULL").selectExpr(
            "news_id", "ticker", "date AS news_date"
        )
        bars = (
            bar_events.where("bar_id IS NOT NULL")
            .withColumn("days_after", expr(f"explode(sequence(0, {days}))"))
            .selectExpr(
                "bar_id",
                "ticker",
                "date - days_after AS news_date",
                "days_after",
                "close_open_ratio",
            )
        )
        return lookup_join(
            headlines, bars, ["ticker", "news_date"], "inner", unique=False
        )

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        prior_events = events_table.near(batch_df, days)
        # Write pairs first: once the events are stored, a replay would join the batch to its stored copy.
        pairs_table.add(
            join_headlines_to_bars(
                batch_df, prior_events.unionByName(batch_df)
            ).unionByName(join_headlines_to_bars(prior_events, batch_df)),
            batch_id,
        )
        events_table.add(batch_df, batch_id)

    headlines = read_stream(store, "archive_news").selectExpr(
        "id AS news_id", *key_schema
    )
    bars = nullify_non_finite(read_stream(store, "stock_prices")).selectExpr(
        "id AS bar_id",
        *key_schema,
        f"{safe_ratio('close', 'open')} AS close_open_ratio",
    )
    run_stream(
        store,
        pairs_table.name,
        headlines.unionByName(bars, allowMissingColumns=True).dropna(
            subset=list(key_schema)
        ),
        append_pairs,
    )
    return pairs_table.read()
