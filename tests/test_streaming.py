"""Tests that streaming results are independent of batching, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.brute_force import csv_load, feeds
from tests.support import day, append_to_tables, read_records, run_sql
from tickerloom.sources.store import Store
from tickerloom.streaming import news, runner


def make_sql_reference(sql):
    return lambda data_dir: run_sql(data_dir, sql)


def get_relevant_articles(data_dir):
    return (
        feeds.extract_unique_articles(data_dir)
        .query("relevant")
        .drop(columns=["entry_pos", "kind", "relevant"])
    )


def read_indicator_records(data_dir):
    return [
        {"file_id": file["file_id"], "record_no": record_no, **record}
        for file in csv_load.files(data_dir)
        if file["target"] == "market_indicators"
        for record_no, record in enumerate(file["records"], start=1)
    ]


@pytest.mark.parametrize(
    ("by", "wanted"), [("date", "DATE '2020-03-15'"), ("ticker", "'T7'")]
)
def test_small_batch_prunes_state_partitions_even_after_compaction(
    spark, tmp_path, monkeypatch, by, wanted
):
    monkeypatch.setattr(runner, "COMPACTION_INTERVAL", 2)
    table = runner.StreamTable(
        Store(spark, tmp_path, tmp_path),
        "state",
        {"date": "date", "ticker": "string"},
        by=by,
    )
    batch_df = spark.range(700).selectExpr(
        "DATE '2020-01-01' + int(id) AS date", "concat('T', id) AS ticker"
    )
    for batch_id in range(3):
        table.add(batch_df, batch_id)

    pruned_df = table.near(spark.sql(f"SELECT {wanted} AS {by}"))

    assert table.store.folders("state")[0].endswith("-full")
    assert pruned_df.count() == 3 and len(pruned_df.inputFiles()) * 10 < len(
        table.changes().inputFiles()
    )
    assert table.near(batch_df).count() == table.read().count() == 2100


def test_duplicate_poll_adds_no_state_rows(spark, awkward_data, tmp_path):
    append_to_tables(tmp_path, news_sources=read_records(awkward_data, "news_sources"))
    for offset in (0, 10**6):
        payloads = [
            p | {"payload_rank": p["payload_rank"] + offset}
            for p in read_records(awkward_data, "feed_payloads")
        ]
        news.stream_collect_news(
            spark,
            append_to_tables(tmp_path, feed_payloads=payloads),
            tmp_path / "store",
        )

    for table in ("live_news_keys", "live_news_copies", "live_news"):
        first_batch_files, second_batch_files = (
            tmp_path.glob(f"store/{table}/*-batch{n}/**/*.parquet") for n in (0, 1)
        )
        assert any(pq.read_metadata(file).num_rows for file in first_batch_files)
        assert not any(pq.read_metadata(file).num_rows for file in second_batch_files)


def test_late_higher_priority_duplicate_retracts_article_until_superseded(
    spark, tmp_path
):
    source = {"name": "Wire", "url": "u", "site_host": "site.example", "categories": []}
    kinds = {1: "aggregator", 2: "rss"}
    append_to_tables(
        tmp_path,
        news_sources=[
            source | {"source_rank": rank, "kind": kind} for rank, kind in kinds.items()
        ],
    )

    def ingest_payload(source_rank, payload_rank, title, summary=""):
        item = f"<item><title>{title}</title><link>one-link</link><description>{summary}</description></item>"
        payload = {
            "source_rank": source_rank,
            "payload_rank": payload_rank,
            "fetched_on": day("2021-01-01"),
        }
        append_to_tables(
            tmp_path,
            feed_payloads=[
                payload
                | {"status": 200, "body": f"<rss><channel>{item}</channel></rss>"}
            ],
        )
        return [
            row.payload_rank
            for row in news.stream_collect_news(
                spark, tmp_path, tmp_path / "store"
            ).collect()
        ]

    assert ingest_payload(2, 30, "Council meets on Monday", "about a GPU") == [30]
    assert ingest_payload(1, 20, "Council meets on Monday") == []
    assert ingest_payload(1, 10, "Council meets on Sunday") == [30]
