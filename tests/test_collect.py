"""Tests for article extraction from fetched payloads and for collector outputs."""

import csv
import logging
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.brute_force import feeds
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    day,
    append_to_tables,
    read_records,
    run_sql,
    to_records,
)
from tickerloom.plans import collect, collect_sql
from tickerloom.plans.common_sql import WATCHLIST_HEADLINES
from tickerloom.sources.store import Store
from tickerloom.streaming.news import stream_collect_news

SOURCE = {
    "name": "Wire",
    "url": "https://site.example/en/news/",
    "site_host": "site.example",
    "categories": [],
}
FETCH = {"fetched_on": day("2021-05-01"), "status": 200}


def read_folder(folder: Path) -> list[dict]:
    records = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def read_exported_records(store: Store, name: str) -> list[dict]:
    (folder,) = store.folders(name)
    return read_folder(Path(folder.removeprefix("file:")))


@pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (collect.feed_entries, ["rss", "forum"]),
        (collect.aggregator_entries, ["aggregator"]),
        (collect.listing_links, ["html"]),
    ],
    ids=["feeds", "aggregators", "listings"],
)
def test_entries_match_reference_parsers(spark, data_dir, job, kinds):
    expected = feeds.articles(data_dir).loc[lambda df: df.kind.isin(kinds)]
    assert len(expected) > 0
    assert_same_rows(job(spark, data_dir), expected.drop(columns="kind"))


def test_collect_news_deduplicates_and_exports_newest_first(spark, data_dir, tmp_path):
    articles_df = collect.collect_news(spark, data_dir, tmp_path)

    expected = feeds.extract_unique_articles(data_dir)
    assert_same_rows(articles_df, expected[articles_df.columns])
    for name, expected_export in (
        ("all_news_csv", expected),
        ("relevant_news_csv", expected[expected.relevant]),
    ):
        records = read_exported_records(Store(spark, data_dir, tmp_path), name)
        assert [record["date"] for record in records] == sorted(
            map(str, expected_export.date), reverse=True
        )
        assert_same_rows(records, expected_export[list(records[0])].astype(str))


def test_funnel_counts_every_step_per_source(spark, data_dir):
    payloads = pd.DataFrame(read_records(data_dir, "feed_payloads"))
    articles = feeds.extract_unique_articles(data_dir)
    steps = {
        "payloads": payloads,
        "failed_fetches": payloads[(payloads.status != 200) | payloads.body.isna()],
        "extracted": feeds.articles(data_dir),
        "deduplicated": articles,
        "relevant": articles[articles.relevant],
    }
    expected = [
        {name: source[name] for name in ("source_rank", "name", "kind")}
        | {
            step: int((rows.source_rank == source["source_rank"]).sum())
            for step, rows in steps.items()
        }
        for source in read_records(data_dir, "news_sources")
    ]
    assert_same_rows(collect.collection_funnel(spark, data_dir), expected)


def test_failed_payloads_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic fetches keyed by expected rejection reason (None for the valid one).
    fetches = {
        "timeout": {"status": None},
        "http_503": {"status": 503, "body": "<rss/>"},
        "no_body": {},
        "empty_body": {"body": ""},
        "malformed": {"body": "<rss><channel>&unheard;</channel></rss>"},
        "not_a_feed": {"body": "<html/>"},
        "unknown_source": {"source_rank": 9, "body": "<rss/>"},
        None: {"body": "<rss><channel>&nbsp;</channel></rss>"},
    }
    payloads = [
        FETCH | {"payload_rank": i, "source_rank": 1} | fetch
        for i, fetch in enumerate(fetches.values())
    ]
    folder = append_to_tables(
        tmp_path,
        feed_payloads=payloads,
        news_sources=[SOURCE | {"source_rank": 1, "kind": "rss"}],
    )

    reasons = {
        row.payload_rank: row.reason
        for row in collect.rejected_payloads(spark, folder).collect()
    }
    assert reasons == {i: reason for i, reason in enumerate(fetches) if reason}

    store = Store(spark, folder, tmp_path / "store")
    for job, table, excluded_reason in (
        (collect.collect_news, "rejected_payloads", None),
        (stream_collect_news, "live_news_rejects", None),
        (collect.feed_entries, "rejected_rss_forum_payloads", "unknown_source"),
    ):
        job(spark, folder, store.root)
        stored_reasons = {
            row.payload_rank: row.reason for row in store.read_whole(table).collect()
        }
        assert stored_reasons == {
            rank: reason
            for rank, reason in reasons.items()
            if reason != excluded_reason
        }


def test_recovery_extracts_all_articles_from_truncated_feeds(
    spark, sample_data, tmp_path
):
    source_dir = sample_data / "sf0.01"
    valid_payloads = [
        p
        for p in read_records(source_dir, "feed_payloads")
        if p["body"] and feeds.parse_xml(p["body"])
    ]
    truncated = [
        payload | {"body": payload["body"].rstrip()[:-3]} for payload in valid_payloads
    ]
    folder = append_to_tables(
        tmp_path,
        feed_payloads=truncated,
        news_sources=read_records(source_dir, "news_sources"),
    )

    recovered = collect.recover_malformed_payloads(spark, folder).toPandas()

    expected = (
        feeds.articles(source_dir)
        .query("kind != 'html'")
        .drop(columns="kind")
        .assign(complete=True)
    )
    assert_same_rows(recovered.merge(expected[feeds.RANK_COLUMNS]), expected)
    assert set(recovered.url) == set(expected.url)


def test_recovery_returns_only_articles_missed_by_strict_parsing(spark, tmp_path):
    # Synthetic payloads, deliberately truncated except for one well-formed feed.
    item = "<item><title>{}</title><link>https://site.example/?a=1&copy=2</link>"
    anchor = '<li><a href="/a-long-enough-slug-{0}">The {0} headline of this listing'
    complete_item = item.format("R&D is <![CDATA[<b>up</b> &amp;]]> on") + "</item>"
    bodies = [
        (1, "<rss><channel>" + complete_item + item.format("Lost its end")),
        (1, "<rss><channel>" + item.format("Lost half of its link")[:-12]),
        (
            1,
            "<rss><channel><item><title>Nothing to rescue</title><link>x</link></item></channel></rss>",
        ),
        (
            2,
            anchor.format("open")
            + "</li>Menu"
            + anchor.format("closed")
            + "</a>"
            + anchor.format("last")
            + "<sp",
        ),
    ]
    folder = append_to_tables(
        tmp_path,
        feed_payloads=[
            FETCH | {"payload_rank": i, "source_rank": rank, "body": body}
            for i, (rank, body) in enumerate(bodies)
        ],
        news_sources=[
            SOURCE | {"source_rank": 1, "kind": "rss"},
            SOURCE | {"source_rank": 2, "kind": "html"},
        ],
    )

    rows = collect.recover_malformed_payloads(spark, folder).collect()

    assert {row.headline: row.complete for row in rows} == {
        "R&D is up &amp; on": True,
        "Lost its end": False,
        "The open headline of this listing": False,
        "The last headline of this listing": False,
    }
    assert {row.url for row in rows if row.source_rank == 1} == {
        "https://site.example/?a=1&copy=2"
    }


def test_stock_export_is_sorted_and_reports_tickers_without_bars(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        bars_df = collect.collect_stock_bars(spark, awkward_data, tmp_path)

    store = Store(spark, awkward_data, tmp_path)
    records = read_exported_records(store, "stock_bars_csv")
    assert list(records[0]) == [
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        "Company",
        "Ticker",
    ]
    expected = sorted((str(bar["date"]), bar["company"]) for bar in to_records(bars_df))
    assert [(record["Date"], record["Company"]) for record in records] == expected
    assert [
        row.ticker
        for row in store.read_whole("stock_bar_counts").where("row_count = 0").collect()
    ] == ["MUTE"]


def test_collect_stock_bars_logs_first_ten_bars(spark, awkward_data, caplog):
    with caplog.at_level(logging.INFO, collect.__name__):
        bars = to_records(collect.collect_stock_bars(spark, awkward_data))

    logged = [
        (record.args["date"], record.args["company"])
        for record in caplog.records
        if "date" in record.args
    ]
    assert logged == sorted((bar["date"], bar["company"]) for bar in bars)[:10]
    assert f"{len(bars)} stock bars collected" in caplog.text


def test_indicator_export_is_sorted(spark, sample_data, tmp_path):
    bars_df = collect.collect_indicator_bars(spark, sample_data / "sf0.01", tmp_path)

    records = read_exported_records(
        Store(spark, tmp_path, tmp_path), "indicator_bars_csv"
    )
    expected = sorted(
        (str(bar["date"]), bar["indicator"]) for bar in to_records(bars_df)
    )
    assert [(record["Date"], record["Indicator"]) for record in records] == expected


def test_archive_exports_newest_first_and_logs_filter_counts(
    spark, awkward_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, collect.__name__):
        filtered = to_records(
            collect.filter_news_archive(spark, awkward_data, tmp_path)
        )

    store = Store(spark, awkward_data, tmp_path)
    dates = [
        record["date"] for record in read_exported_records(store, "archive_news_csv")
    ]
    assert dates == sorted((str(row["date"]) for row in filtered), reverse=True)
    assert dict(store.read_whole("archive_rows_per_ticker").collect()) == Counter(
        row["ticker"] for row in filtered
    )
    expected_counts = {
        "delivered": len(read_records(awkward_data, "raw_archive")),
        "after_ticker_filter": len(
            run_sql(awkward_data, f"FROM {WATCHLIST_HEADLINES}")
        ),
        "after_date_filter": len(filtered),
    }
    assert str(expected_counts) in caplog.text


def test_collect_indicator_bars_skips_write_when_empty(spark, tmp_path, caplog):
    folder = append_to_tables(
        tmp_path,
        raw_bars=[],
        watchlist=[{"entry_id": 1, "ticker": "^X", "kind": "indicator", "name": "X"}],
    )

    assert collect.collect_indicator_bars(spark, folder, tmp_path / "store").isEmpty()
    assert not (tmp_path / "store").exists() and "^X has no bars" in caplog.text


def test_published_location_contains_only_latest_export(spark, sample_data, tmp_path):
    source_dir = sample_data / "sf0.01"
    publish_dir = tmp_path / "published"
    articles = feeds.extract_unique_articles(source_dir)
    expected_counts = {
        "stock_bars": len(run_sql(source_dir, collect_sql.STOCK_BARS)),
        "indicator_bars": len(run_sql(source_dir, collect_sql.INDICATOR_BARS)),
        "archive_news": len(run_sql(source_dir, collect_sql.FILTERED_ARCHIVE)),
        "all_news": len(articles),
        "relevant_news": articles.relevant.sum(),
    }
    non_text_columns = ("date", "open", "high", "low", "close", "volume")

    summaries = collect.publish_datasets(spark, source_dir, publish_dir).collect()

    assert {row.dataset: row.row_count for row in summaries} == expected_counts
    for row in summaries:
        records = read_folder(publish_dir / row.location)
        cells = [
            (name.lower(), value)
            for record in records
            for name, value in record.items()
        ]
        dates = [day(value) for name, value in cells if name == "date"]
        assert {file.suffix for file in (publish_dir / row.location).iterdir()} == {
            ".csv"
        }
        assert dates == sorted(dates, reverse="news" in row.dataset)
        assert row[2:] == (
            len(records),
            sum(value == "" for _, value in cells),
            sum(len(value) for name, value in cells if name not in non_text_columns),
            dates[0],
            dates[-1],
        )

    empty_input_dir = append_to_tables(
        tmp_path / "in",
        raw_bars=[],
        raw_archive=[],
        feed_payloads=[],
        news_sources=[],
        watchlist=[],
    )
    assert {
        row[2:]
        for row in collect.publish_datasets(
            spark, empty_input_dir, publish_dir
        ).collect()
    } == {(0, 0, 0, None, None)}
    assert (
        not (publish_dir / "stock_bars").exists()
        and read_folder(publish_dir / "all_news") == []
    )
    assert len(list((publish_dir / "_superseded").iterdir())) == 5


def test_missing_archive_url_column_defaults_to_empty_string(spark, tmp_path):
    folder = append_to_tables(
        tmp_path,
        watchlist=[{"entry_id": 1, "ticker": "A", "kind": "news", "name": "A"}],
    )
    raw_archive = to_arrow_table(
        "raw_archive", [{"stock": " a", "date": "2020-01-01"}]
    ).drop_columns("url")
    pq.write_table(raw_archive, tmp_path / "raw_archive.parquet")

    assert [
        row.url for row in collect.filter_news_archive(spark, folder).collect()
    ] == [""]
