"""Reference implementation of article extraction, using the standard library's DOM, HTML, date and URL parsers."""

import datetime
import hashlib
import re
from email.utils import parsedate_to_datetime
from html.entities import name2codepoint
from html.parser import HTMLParser
from urllib.parse import parse_qsl, unquote, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd

from tests.support import read_records

FILTER_KEYWORDS = (
    "ai",
    "amd",
    "artificial intelligence",
    "chip",
    "cloud",
    "cooling",
    "data center",
    "datacenter",
    "deep learning",
    "electricity",
    "energy",
    "fab",
    "foundry",
    "gpu",
    "grid",
    "hyperscaler",
    "immersion",
    "infrastructure",
    "intel",
    "liquid cooling",
    "machine learning",
    "nvidia",
    "power",
    "rack",
    "semiconductor",
    "server",
    "supply chain",
    "tpu",
    "tsmc",
    "utilities",
    "utility",
)
RANK_COLUMNS = ["source_rank", "payload_rank", "entry_pos"]
_ENTITIES = "".join(
    f'<!ENTITY {name} "&#{code};">'
    for name, code in name2codepoint.items()
    if code > 127
)


def articles(data_dir) -> pd.DataFrame:
    """Return all extracted articles sorted by rank, including each article's source kind."""
    sources = {
        source["source_rank"]: source
        for source in read_records(data_dir, "news_sources")
    }
    rows = []
    for payload in read_records(data_dir, "feed_payloads"):
        source = sources.get(payload["source_rank"])
        if source and payload["status"] == 200 and payload["body"]:
            defaults = {
                "source_rank": payload["source_rank"],
                "payload_rank": payload["payload_rank"],
                "summary": "",
                "source": source["name"],
                "source_categories": ",".join(source["categories"]),
                "tags": "",
                "kind": source["kind"],
                "date": payload["fetched_on"],
            }
            parse_articles = (
                _parse_page_articles
                if source["kind"] == "html"
                else _parse_feed_articles
            )
            rows += [
                defaults | article
                for article in parse_articles(payload["body"], source)
            ]
    df = pd.DataFrame(rows).sort_values(RANK_COLUMNS)
    return df[
        ~(df.kind.isin(["aggregator", "html"]) & df.duplicated(["source_rank", "url"]))
    ]


def extract_unique_articles(data_dir) -> pd.DataFrame:
    df = articles(data_dir)
    dedup_keys = df.headline.str.lower() + "|" + df.url
    text = (df.headline + " " + df.summary + " " + df.tags).str.lower()
    df = df.assign(
        fingerprint=dedup_keys.map(lambda key: hashlib.md5(key.encode()).hexdigest()),
        relevant=text.str.contains("|".join(FILTER_KEYWORDS)),
    )
    return df.drop_duplicates("fingerprint")


def parse_xml(body: str) -> minidom.Document | None:
    body_with_doctype = re.sub(
        r"(?=<\w)", lambda _: f"<!DOCTYPE feed [{_ENTITIES}]>", body, count=1
    )
    try:
        return minidom.parseString(body_with_doctype)
    except ExpatError:
        return None


def _strip_html(text: str) -> str:
    return " ".join("".join(re.split("<[^>]+>", text)).split())


def _get_node_text(node) -> str:
    return (
        node.data
        if hasattr(node, "data")
        else "".join(map(_get_node_text, node.childNodes))
    )


def _parse_utc_date(text: str) -> datetime.date | None:
    for parse in (datetime.datetime.fromisoformat, parsedate_to_datetime):
        try:
            timestamp = parse(text.strip())
        except ValueError:
            continue
        return (timestamp - (timestamp.utcoffset() or datetime.timedelta())).date()
    return None


def _parse_feed_articles(body: str, source: dict):
    document = parse_xml(body)
    nodes = (
        document.getElementsByTagName("item") + document.getElementsByTagName("entry")
        if document
        else []
    )
    for position, node in enumerate(nodes):
        article = {"entry_pos": position, **_extract_entry_fields(node, source)}
        if len(article["headline"]) >= 10 and article["url"]:
            yield article


def _extract_entry_fields(node, source: dict) -> dict:
    def get_texts(*tag_names):
        return [
            _get_node_text(child)
            for name in tag_names
            for child in node.getElementsByTagName(name)
        ]

    links = get_texts("link")
    tags = get_texts("category")
    if node.tagName == "entry":
        alternate_links = [
            link
            for link in node.getElementsByTagName("link")
            if link.getAttribute("rel") in ("", "alternate")
        ]
        links = [link.getAttribute("href") for link in alternate_links]
        tags = [
            category.getAttribute("term")
            for category in node.getElementsByTagName("category")
        ]
    fields = {
        "headline": _strip_html("".join(get_texts("title")[:1])),
        "summary": _strip_html(
            "".join(get_texts("description", "summary", "content")[:1])
        )[:500],
        "url": "".join(links[:1]).strip(),
        **dict(
            zip(
                ["date"],
                filter(
                    None,
                    map(_parse_utc_date, get_texts("pubDate", "published", "updated")),
                ),
            )
        ),
    }
    if source["kind"] == "rss":
        fields["tags"] = ",".join(tags)
    if source["kind"] == "aggregator":
        fields["source"] = "".join(get_texts("source")[:1]).strip() or source["name"]
        parsed_url = urlsplit(fields["url"])
        redirect_urls = [
            unquote(value)
            for name, value in parse_qsl(parsed_url.query)
            if name == "url"
        ]
        if redirect_urls and source["site_host"] in parsed_url.netloc:
            fields["url"] = redirect_urls[0]
    return fields


class _LinkParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.closed, self.href, self.text = [], None, ""
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.href, self.text = dict(attrs).get("href"), ""

    def handle_data(self, data):
        self.text += data

    def handle_endtag(self, tag):
        if tag == "a" and self.href is not None:
            self.closed.append((self.href, _strip_html(self.text)))
            self.href = None


def _parse_page_articles(body: str, source: dict):
    slug_pattern = r"((?!(?i:channel|category|tag|author|page))[^/]){10,}"
    path_pattern = re.compile(rf"/en/(news|features|analysis)/(.*/)?{slug_pattern}/*")
    for position, (href, headline) in enumerate(_LinkParser(body).closed):
        url = re.sub("^(?!http)/*", re.sub("/*$", "/", source["url"], count=1), href)
        parsed_url = urlsplit(url)
        if (
            len(headline) >= 20
            and source["site_host"] in parsed_url.netloc
            and path_pattern.fullmatch(parsed_url.path)
        ):
            yield {"entry_pos": position, "headline": headline, "url": url}
