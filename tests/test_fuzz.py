"""Fuzz tests that compare results with Python's parsers on thousands of random, deliberately malformed strings."""

import random
from urllib.parse import parse_qsl, unquote

import pyarrow as pa
from pyspark.sql.functions import concat, lit

from tests.brute_force import csv_load, feeds
from tests.support import assert_same_rows, day, append_to_tables, run_sql
from tickerloom.functions import urls
from tickerloom.plans import collect, load, load_sql
from tickerloom.sources import csv_folders
from tickerloom.sources.store import read_table
from tickerloom.streaming.news import stream_collect_news


def generate_fuzz_texts(tokens: list[str], count: int, longest: int = 12) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_csv_parsing_matches_csv_module(spark, tmp_path):
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "a",
        "NA",
        "é",
        "\u2028",
        "\x00",
        "\ufeff",
    ]
    files = [
        {
            "file_id": i,
            "target": "news_articles",
            "content": "headline,url,tags\n" + body,
        }
        for i, body in enumerate(generate_fuzz_texts(tokens, 4000))
    ]
    folder = append_to_tables(tmp_path, csv_files=files, news_articles=[])

    assert_same_rows(
        load.append_news_files(spark, folder), csv_load.loaded(folder, "news_articles")
    )


def test_csv_parsing_handles_chunk_boundary_at_any_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_folders, "LINES_PER_CHUNK", 1)
    monkeypatch.setattr(csv_folders, "WHOLE_FILE_BYTES", 0)
    bodies = generate_fuzz_texts(
        ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a", "\ufeff"], 400, longest=16
    )
    header = "\nheadline,url,tags\n"
    files = [
        {"file_id": i, "target": "news_articles", "content": header + b}
        for i, b in enumerate(bodies, -99)
    ]
    (tmp_path / "news_articles").mkdir()
    for file in files:
        (tmp_path / "news_articles" / f"{file['file_id']}.csv").write_bytes(
            file["content"].encode()
        )

    load.load_csv_folders(spark, tmp_path, tmp_path / "store")

    expected = csv_load.loaded(
        append_to_tables(tmp_path, csv_files=files), "news_articles"
    )
    assert_same_rows(read_table(spark, tmp_path / "store", "news_articles"), expected)


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "null",
        "😀",
        "\u2028",
        "\x00",
        "\x1a",
        "\ufeff",
    ]
    texts = generate_fuzz_texts(tokens, 9000, longest=6)
    articles = [
        {"id": i, "headline": texts[i], "url": texts[i + 1], "tags": texts[i + 2]}
        for i in range(0, 9000, 3)
    ]
    folder = append_to_tables(tmp_path, news_articles=articles)

    assert_same_rows(
        load.export_news_csv(spark, folder), run_sql(folder, load_sql.EXPORTED_NEWS)
    )


def test_redirect_decoding_matches_urllib(spark):
    tokens = [
        "url=",
        "&url=",
        "&",
        "=",
        "%",
        "%25",
        "%2B",
        "+",
        "%C3",
        "%A8",
        "%25C3",
        "é",
        "2",
        "a",
        "-",
    ]
    df = spark.createDataFrame(pa.table({"query": generate_fuzz_texts(tokens, 3000)}))
    link = concat(lit("https://go.example/?"), "query")

    for query, actual in df.select(
        "query", urls.unwrap_redirect(link, lit("go.example"))
    ).collect():
        targets = [unquote(value) for name, value in parse_qsl(query) if name == "url"]
        assert actual == (targets[0] if targets else f"https://go.example/?{query}")


def test_link_extraction_matches_html_tokenizer(spark, tmp_path):
    tokens = [
        '<a href="first-story-{}">',
        "<A class=it's HREF = second-story-{} >",
        "<a title='href=\"x\"' href='third-story-{}'>",
        "<a name=x>",
        "<abbr>",
        "</abbr>",
        "</a>",
        "</a>",
        "</A\n>",
        "<!-- <a href='hidden-story-{}'></a> -->",
        "<b>",
        "A headline of enough length ",
        "&amp;lt;i&gt; &euro;",
    ]
    fetch = {"source_rank": 1, "fetched_on": day("2021-01-01"), "status": 200}
    bodies = generate_fuzz_texts(tokens, 3000, longest=20)
    pages = [
        fetch | {"payload_rank": i, "body": body.replace("{}", str(i))}
        for i, body in enumerate(bodies)
    ]
    source = {
        "source_rank": 1,
        "kind": "html",
        "url": "https://s.example/en/news",
        "site_host": "s.example",
    }
    folder = append_to_tables(
        tmp_path,
        feed_payloads=pages,
        news_sources=[source | {"name": "S", "categories": []}],
    )

    assert_same_rows(
        collect.listing_links(spark, folder),
        feeds.articles(folder).drop(columns="kind"),
    )


def test_collection_tolerates_malformed_timestamps_and_entities(spark, tmp_path):
    prefixes = [
        "Mon, 04 Jan 2021 23:00:00 ",
        "2021-01-04T23:00",
        "20210104T",
        "4 Jan 2021",
        "0000-01-01",
        "",
    ]
    tokens = [
        "EST",
        "Z",
        "+",
        "-",
        "05",
        "0",
        "99",
        ":",
        ",",
        ".",
        "(",
        ")",
        " ",
        "\n",
        "\u2028",
        "\x85",
        "٣",
        "$1",
    ]
    item = "<rss><channel><item><title>GPU story number {0}</title><link>x</link><pubDate>{1}</pubDate></item>"
    timestamps = [
        prefix + suffix
        for prefix in prefixes
        for suffix in generate_fuzz_texts(tokens, 300, longest=5)
    ]
    bodies = [
        (1, item.format(i, timestamp) + "</channel></rss>")
        for i, timestamp in enumerate(timestamps)
    ]
    entities = generate_fuzz_texts(
        ["&#", "&#x", "&", ";", "0" * 5000, "9" * 5000, "65", "d800", "amp"],
        200,
        longest=6,
    )
    entities += [f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"]
    bodies += [
        (2, f"<a href='long-story-{i}'>GPU headline of a page {text}</a>")
        for i, text in enumerate(entities)
    ]
    fetch = {"fetched_on": day("2021-05-01"), "status": 200}
    source = {
        "name": "S",
        "url": "https://s.example/en/news",
        "site_host": "s.example",
        "categories": [],
    }
    folder = append_to_tables(
        tmp_path,
        feed_payloads=[
            fetch | {"payload_rank": i, "source_rank": n, "body": b}
            for i, (n, b) in enumerate(bodies)
        ],
        news_sources=[
            source | {"source_rank": 1, "kind": "rss"},
            source | {"source_rank": 2, "kind": "html"},
        ],
    )

    for job in (collect.collect_news, stream_collect_news):
        articles = job(spark, folder).collect()
        assert len(articles) == len(bodies)
        assert {row.date for row in articles} <= {
            day("2021-05-01"),
            *(day("2021-01-04", n) for n in (-1, 0, 1)),
        }
        assert {"GPU headline of a page \ufffd", "GPU headline of a page A"} < {
            row.headline for row in articles
        }
