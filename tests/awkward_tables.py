"""Small synthetic versions of all tables, covering the edge cases their schemas allow.

The data is skewed: one ticker, one date, one source and one group of duplicates each account for
about a third of their table. Values may be null, NaN, infinite, zero or negative, and text is
deliberately malformed.
"""

import math
import random
from xml.sax.saxutils import escape

from tests.support import day

EDGE_CASE_TICKERS = ["HOT", "AAA", "aaa", "B.B", "ÉÉ", "FLAT", "ONE"]
EDGE_CASE_SOURCES = [
    "Main Wire",
    "main wire",
    "Main_Wire",
    "date",
    "a.b`c",
    "",
    " padded ",
    "unknown",
    "冷却",
    "😀",
    "ｚ",
    None,
]
EDGE_CASE_PHRASES = [
    "AI-ready",
    "Rain",
    "chips",
    "chip",
    "data center",
    "data-center",
    "DATA  CENTER",
    "éai",
    "ai_x",
    "𝐀ai",
    "ai ai",
    "power²",
    "Acme & Sons",
    "acme sons acme sons",
    "ACME",
    "Über-Chip GmbH",
    "la la la",
    "supply chain",
    "tsmc,",
    'say "no"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "bare\rreturn",
    "NA",
    "\u00a0",
    "\t",
    "😀",
    "x",
    "#",
]
EDGE_CASE_TIMESTAMPS = [
    "Mon, 01 Mar 2021 23:30:00 -0400",
    "2 Mar 2021 00:10 +0900",
    "Wed, 03 Mar 21 22:00:00 PST",
    "just now",
    "",
    "2021-03-04T23:59:59.250Z",
    "2021-03-05T01:00:00+05:30",
    "2021-03-06 12:00:00",
    "2021-02-30T00:00:00Z",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    stocks = _generate_bars(rng, 900, "ticker", EDGE_CASE_TICKERS[:-1])
    stocks.append({"id": 5, "date": day("2021-01-04"), "close": 1.0, "ticker": "ONE"})
    indicators = ["Fear_Gauge", "Bond_Yield_10Y", "Coin_Price", "fear_gauge", "Zinc"]
    return {
        "stock_prices": stocks,
        "market_indicators": [
            bar | {"volume": bar["volume"] if rng.random() < 0.3 else None}
            for bar in _generate_bars(rng, 600, "indicator", indicators)
        ],
        "price_updates": _generate_updates(rng, [bar["id"] for bar in stocks]),
        "raw_bars": _generate_fetched_bars(rng),
        "news_articles": _generate_articles(rng),
        **_generate_archive_tables(rng),
        **_build_reference_tables(),
        **_generate_feed_tables(rng),
        "csv_files": _build_csv_files(),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_date(rng):
    return day("2020-12-20", _skewed_choice(rng, [40, *range(200)]))


def _random_date_string(rng):
    templates = [
        "{} 23:30:00-05:00",
        "{}",
        " {}T00:00:00Z ",
        "{}junk",
        "2017-12-31",
        "2021-02-30",
        "21-1-1",
        "",
        None,
    ]
    template = rng.choice(templates[:4] * 5 + templates)
    return template and template.format(_random_date(rng))


def _random_text(rng):
    return rng.choice(
        [
            None,
            "",
            *(" ".join(rng.choices(EDGE_CASE_PHRASES, k=n)) for n in range(1, 9)),
        ]
    )


def _random_ohlcv(rng, faults=0.02):
    base_price = rng.uniform(40, 60)
    invalid_prices = [None, math.nan, math.inf, -math.inf, -base_price]
    prices = {
        name: (
            rng.choice(invalid_prices)
            if rng.random() < faults
            else round(base_price + rng.uniform(-2, 2), 2)
        )
        for name in ("open", "high", "low", "close")
    }
    if rng.random() < 0.005:
        prices["close"] = 0.0
    return prices | {
        "volume": (
            rng.choice([None, 0]) if rng.random() < faults else rng.randrange(10**6)
        )
    }


def _generate_bars(rng, count, key_column, key_values):
    bars = []
    for bar_id in rng.sample(range(2**33, 2**33 + 3 * count), count):
        key_value = _skewed_choice(rng, key_values * 5 + [None])
        overrides = {"close": 10.0} if key_value == "FLAT" else {}
        bars.append(
            {
                "id": bar_id,
                "date": _random_date(rng),
                **_random_ohlcv(rng),
                **overrides,
                key_column: key_value,
            }
        )
    return bars


def _generate_updates(rng, bar_ids):
    updates = [
        {
            "update_id": update_id,
            "bar_id": _skewed_choice(rng, [*bar_ids[:40], None, -1]),
            **_random_ohlcv(rng, faults=0.6),
        }
        for update_id in rng.sample(range(500), 60)
    ]
    return updates + updates[:10]


def _generate_fetched_bars(rng):
    bars = [
        {
            "seq": seq,
            "ticker": _skewed_choice(rng, [*EDGE_CASE_TICKERS, "^IDX", "NEW", "NOPE"]),
            "date": _random_date_string(rng),
            **_random_ohlcv(rng, faults=0.2),
            "fetched_on": day("2021-07-01", rng.randrange(5)),
        }
        for seq in rng.sample(range(1000), 300)
    ]
    return bars + [bars[0] | {"seq": 1000, "ticker": "HOT", "date": "2021-06-28"}] * 150


def _generate_articles(rng):
    articles = []
    for article_id in rng.sample(range(2000), 450):
        article = {
            "id": article_id,
            "date": _random_date(rng) if rng.random() < 0.95 else None,
            "source": _skewed_choice(rng, EDGE_CASE_SOURCES),
            **{
                name: _random_text(rng)
                for name in ("headline", "summary", "url", "source_categories", "tags")
            },
        }
        if rng.random() < 1 / 3:
            article |= {
                "headline": rng.choice(
                    ["Same Story", " same story\u00a0", "SAME STORY\n"]
                ),
                "url": "u",
            }
        articles.append(article)
    return articles + [
        {
            "id": 3000,
            "date": day("2021-07-07"),
            "headline": "a|b",
            "url": "c",
            "source": "Late Starter",
        },
        {"id": 3001, "date": day("2021-07-07"), "headline": "a", "url": "b|c"},
        {
            "id": 3002,
            "date": day("2021-01-01"),
            "headline": "gpu " * 5000 + "Acme",
            "source": "Main Wire",
        },
        {"id": 3003},
    ]


def _generate_archive_tables(rng):
    archive_rows = [
        {
            "id": article_id,
            "date": _random_date(rng) if rng.random() < 0.95 else None,
            "headline": _random_text(rng),
            "source": _skewed_choice(rng, EDGE_CASE_SOURCES),
            "ticker": _skewed_choice(rng, [*EDGE_CASE_TICKERS, "NEWS", None]),
            "url": _random_text(rng),
        }
        for article_id in rng.sample(range(5000), 500)
    ]
    raw_rows = [
        {
            "headline": _random_text(rng),
            "url": _random_text(rng),
            "publisher": rng.choice(EDGE_CASE_SOURCES),
            "date": _random_date_string(rng),
            "stock": _skewed_choice(
                rng, ["hot", "\u00a0AAA\t", "éé", "news ", "NOPE", "", None]
            ),
        }
        for _ in range(150)
    ]
    redelivered_rows = [
        row
        | {"publisher": row["source"], "date": str(row["date"]), "stock": row["ticker"]}
        for row in archive_rows[:50]
    ]
    duplicate_rows = [{"headline": "again", "date": "2021-01-29", "stock": "HOT"}] * 100
    return {
        "archive_news": archive_rows,
        "raw_archive": raw_rows + redelivered_rows + duplicate_rows,
    }


def _build_reference_tables():
    watchlist_entries = [
        ("HOT", "stock", "Hot, Inc."),
        ("AAA", "news", "Early Name"),
        ("AAA", "stock", "Acme"),
        ("HOT", "stock", "Hot 2"),
        ("ÉÉ", "stock", "Über"),
        ("NEW", "stock", "Newcomer"),
        ("NEWS", "news", "News Only"),
        ("MUTE", "stock", "Mute"),
        ("^IDX", "indicator", "Index"),
        ("NEW", "news", "Second Entry"),
        ("B.B", "indicator", "Fund"),
    ]
    company_names = {
        "HOT": "Acme & Sons",
        "AAA": "acme",
        "aaa": "ACME",
        "ÉÉ": "über chip",
        "LA": "La-La",
        "X": "&",
        "Y": None,
    }
    return {
        "watchlist": [
            {
                "entry_id": 10 * i,
                "ticker": ticker,
                "kind": kind,
                "name": name,
                "sector": [None, "Chips"][i % 2],
            }
            for i, (ticker, kind, name) in enumerate(watchlist_entries)
        ],
        "companies": [
            {
                "id": 2**32 + 2 * i,
                "ticker": ticker,
                "name": name,
                "sector": ["Chips", None, "unknown"][i % 3],
            }
            for i, (ticker, name) in enumerate(company_names.items())
        ],
    }


def _generate_feed_tables(rng):
    kinds = ["rss", "aggregator", "html", "forum", "rss", "aggregator", "html"]
    sources = [
        {
            "source_rank": rank,
            "name": f"Source {rank}",
            "kind": kind,
            "url": "https://www.site.example/en/news/",
            "site_host": "site.example",
            "categories": ["a", "b&c"][: rank % 3],
        }
        for rank, kind in enumerate(kinds, start=1)
    ]
    titles = [
        "Chip plant opens near the river",
        "CHIP PLANT OPENS NEAR THE RIVER",
        "Council votes on new bus stops",
        "<b>Bold</b>move\u2003by\n the & council",
        "Nine char",
        "Ten chars!",
        "😀" * 9,
        "",
    ]
    links = [
        "https://www.site.example/en/news/first-long-story",
        "/en/news/second-long-story/",
        "short",
        "",
        " https://other.example/en/news/foreign-long-story\n",
        "https://site.example/en/news/regional-outage-report",
        "https://www.site.example/go?x=1&url=&url=https%3A%2F%2Fwww.site.example%2Fen%2Fnews%2Ffirst-long-story",
        "https://www.site.example/go?url=a%2520b%2Bc+d%25zz%C3%A8%#frag",
        "https://hop.example/?url=site.example",
    ]

    def make_element(tag, values):
        value = rng.choice(values)
        variants = [f"<{tag}>{escape(value)}</{tag}>"] * 4 + [
            f"<{tag}><![CDATA[{value}]]></{tag}>",
            "",
        ]
        return rng.choice(variants)

    def make_rss_item():
        descriptions = ["power cuts", "<p>one</p><p>two</p>", "", "é" * 600 + " gpu"]
        parts = [
            make_element("title", titles),
            make_element("link", links),
            make_element("pubDate", EDGE_CASE_TIMESTAMPS),
        ]
        parts += [
            make_element("description", descriptions),
            make_element("source", [" Wire ", ""]),
        ]
        parts += [make_element("category", ["Energy", "R&D"]) for _ in range(2)]
        return f"<item><media:title>Not the title of it</media:title>{''.join(parts)}</item>"

    def make_atom_entry():
        parts = [
            make_element("title", titles),
            make_element("published", EDGE_CASE_TIMESTAMPS),
            make_element("updated", EDGE_CASE_TIMESTAMPS),
        ]
        parts += [make_element("summary", ["", "grid"])]
        parts += [
            '<content type="xhtml"><div>in <b>bo</b>ld&nbsp;&euro;</div></content>'
        ]
        parts += [
            f'<link rel="self" href="self"/><link href="{escape(rng.choice(links).strip())}"/>'
        ]
        parts += ['<category term="T"/>']
        return f"<entry>{''.join(parts)}</entry>"

    def make_html_anchor():
        template = rng.choice(
            [
                '<a href="{0}">{1}</a>',
                "<A data-href='x' title=\"a > b\"\nHREF='{0}'><h3>{1}&nbsp;&#8211;</h3></A >",
                '<!-- <a href="{0}">{1}</a> -->',
                '<script>"<a href="{0}">{1}</a>"</script>',
                '<a name="top">{1}</a>',
            ]
        )
        return template.format(
            escape(rng.choice(links[:2] * 3 + links).strip()),
            escape(rng.choice(titles)),
        )

    formats_by_kind = {
        "rss": (
            '<?xml version="1.0"?><rss xmlns:media="m"><channel>{}</channel></rss>',
            make_rss_item,
        ),
        "forum": (
            '<feed xmlns="https://terms.example/atom">{}</feed>',
            make_atom_entry,
        ),
        "html": ("<html><body>{}</body></html>", make_html_anchor),
    }
    payloads = []
    for rank in rng.sample(range(500), 150):
        source_rank = _skewed_choice(rng, [2, 1, 3, 3, 3, 4, 5, 6, 99])
        body_template, make_entry = formats_by_kind.get(
            dict(enumerate(kinds, start=1)).get(source_rank), formats_by_kind["rss"]
        )
        body = body_template.format(
            "".join(make_entry() for _ in range(rng.randrange(8)))
        )
        invalid_bodies = [
            None,
            "",
            body[:-9],
            body + "<more/>",
            "<html><body>Busy</body></html>",
            body.replace("&amp;", "&"),
        ]
        payloads.append(
            {
                "payload_rank": rank,
                "source_rank": source_rank,
                "fetched_on": day("2021-04-01", rank % 5),
                "status": rng.choice([200] * 12 + [503, None]),
                "body": rng.choice([body] * 18 + invalid_bodies),
            }
        )
    return {"news_sources": sources, "feed_payloads": payloads}


def _build_csv_files():
    bar_header = "Date,Open,High,Low,Close,Volume,{},Ticker\n"
    files = [
        (table, header + records)
        for table, header in (
            ("stock_prices", bar_header.format("Company")),
            ("market_indicators", bar_header.format("Indicator")),
        )
        for records in (
            '2021-01-04,1,2,0.5,1.5,1200.0,"Hot, Inc.",HOT\r\n\r\n 2021-01-05T00:00Z ,NA,inf,1d, 2 ,-7.9,"NA",HOT',
            "2021-01-06,1e2,.5,5.,1e999,9007199254740993\n2021-01-07,0x10,,,,1e3\n2021-01-08,,,,,1e30\n",
            "",
            "2021-01-04\nyesterday\n",
            "2021-01-04\n \n",
            "2021-01-04,1,2,3,4,5,6,7,8\nbad\n",
            '2021-01-04,"open\n',
            "".join(
                f"{day('2021-02-01', i)},{i},{i},{i},{i + 1},{i},Long,LONG\n"
                for i in range(60)
            ),
        )
    ]
    files += [
        ("stock_prices", None),
        ("stock_prices", ""),
        ("stock_prices", "\ufeff\n"),
        ("stock_prices", "Close\n1\n"),
        ("stock_prices", "Close\n"),
        ("stock_prices", '\n\nTICKER,"date"\nA,2021-01-04'),
        ("companies", "ticker\nA\n"),
        ("stock_prices", "date,Date\n"),
        ("stock_prices", "id,date\n1,2021-01-04\n"),
        ("stock_prices", "date,\n"),
        (
            "archive_news",
            '\ufeffurl,headline,date\n,,\n""\nu,"a,b",2021-01-04\nu,five,2021-03-30\n',
        ),
        (
            "news_articles",
            'date,headline,summary\nnever," two\r\n\n""lines"" ",back\\\n2021-01-04,5" disk,"a"b"c\n',
        ),
        ("news_articles", 'headline,tags\n"' + 'long ""text"", ' * 20000 + '",😀\n'),
        ("news_articles", 'headline\n"ends in a doubled quote""'),
    ]
    return [
        {"file_id": 1000 - 3 * i, "target": table, "content": text}
        for i, (table, text) in enumerate(files)
    ]
