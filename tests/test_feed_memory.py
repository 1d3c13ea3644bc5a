"""The memory that parsing takes does not grow with the number of fetched documents."""

import tracemalloc

import pyarrow as pa
import pytest

from tests import awkward_tables
from tests.support import day, append_to_tables, read_records
from tickerloom.plans import collect, maintain, rebuild
from tickerloom.sources import markup, payloads

# A feed of about 100 kB, made up for the test.
FEED = (
    "<rss><channel><item><title>GPU data center opens on the moon</title><link>https://site.example/moon</link>"
    f"<description>{'word ' * 20_000}</description></item></channel></rss>"
)
FETCHED_ON = day("2030-05-01")
FETCH_COUNT = 80


@pytest.fixture
def many_feeds(tmp_path, monkeypatch) -> str:
    """8 MB of feeds in one task, and a parser that fails if it is handed 3 MB at once."""
    parse_feeds = markup._parse_feeds

    def parse_few(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 3_000_000:
            raise MemoryError(f"{bodies.nbytes} bytes in one batch")
        return parse_feeds(bodies)

    parse_few.__module__ = markup.__name__
    monkeypatch.setattr(markup, "_parse_feeds", parse_few)
    for module in (payloads, collect):
        monkeypatch.setattr(module, "spread", lambda rows: rows.coalesce(1))
    source = {
        "source_rank": 1,
        "name": "Wire",
        "kind": "rss",
        "site_host": "site.example",
        "categories": [],
    }
    fetch = {"source_rank": 1, "fetched_on": FETCHED_ON, "status": 200, "body": FEED}
    fetched = {
        "news_sources": [source],
        "feed_payloads": [{"payload_rank": n, **fetch} for n in range(FETCH_COUNT)],
    }
    return append_to_tables(
        tmp_path, **(awkward_tables.build_edge_case_tables() | fetched)
    )


@pytest.fixture
def many_cut_feeds(tmp_path_factory, many_feeds) -> str:
    """The same feeds and parser, with each feed's end deliberately cut off for the test."""
    cut = [
        payload | {"body": payload["body"][:-3]}
        for payload in read_records(many_feeds, "feed_payloads")
    ]
    return append_to_tables(
        tmp_path_factory.mktemp("cut"),
        feed_payloads=cut,
        news_sources=read_records(many_feeds, "news_sources"),
    )


@pytest.mark.parametrize(
    ("convert", "value"),
    [(markup._parse_feeds, FEED), (markup._decode_lists, [FEED])],
    ids=["feeds", "anchors"],
)
def test_only_a_slice_of_a_batch_becomes_python_objects(convert, value):
    values = pa.array([value, None] * 200)
    expected = convert(pa.array([value, None]))

    tracemalloc.start()
    converted = convert(values)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert converted.to_pylist() == expected.to_pylist() * 200
    assert peak < values.nbytes / 5


def test_publishing_parses_few_feeds_at_a_time(spark, many_feeds):
    assert (
        collect.publish_datasets(spark, many_feeds)
        .where("dataset = 'all_news'")
        .first()
        .row_count
        == 1
    )


def test_the_daily_run_parses_few_feeds_at_a_time(spark, many_feeds):
    days = maintain.refresh_all_tables(spark, many_feeds)

    assert (
        days.where(f"table_name = 'news_articles' AND date = '{FETCHED_ON}'")
        .first()
        .inserted_rows
        == 1
    )


def test_collecting_and_loading_parses_few_feeds_at_a_time(spark, many_feeds):
    assert (
        rebuild.collect_and_load(spark, many_feeds)
        .where("table_name = 'news_articles'")
        .first()
        .row_count
        == 1
    )


def test_entries_are_parsed_from_few_feeds_at_a_time(spark, many_feeds):
    assert collect.feed_entries(spark, many_feeds).count() == FETCH_COUNT


def test_rejects_are_found_in_few_feeds_at_a_time(spark, many_cut_feeds):
    rejects = collect.rejected_payloads(spark, many_cut_feeds)

    assert sorted(rejects.collect()) == [
        (n, 1, markup.MALFORMED) for n in range(FETCH_COUNT)
    ]


def test_articles_are_salvaged_from_few_feeds_at_a_time(spark, many_cut_feeds):
    articles = collect.recover_malformed_payloads(spark, many_cut_feeds).select(
        "payload_rank", "url"
    )

    assert sorted(articles.collect()) == [
        (n, "https://site.example/moon") for n in range(FETCH_COUNT)
    ]
