"""Ingestion jobs that turn raw price history, archive and news data into clean, sorted files."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    input_file_name,
    monotonically_increasing_id,
    struct,
)

from tickerloom import schemas
from tickerloom.defaults import FILTER_KEYWORDS, START_DATE
from tickerloom.operators import deliveries
from tickerloom.operators.columns import union_all
from tickerloom.operators.reports import summarize, value_counts
from tickerloom.runtime import (
    run_per_table,
    run_in_parallel,
    materialize,
    new_scratch_path,
    path_exists,
    create_small_dataframe,
    spread,
)
from tickerloom.sources import payloads
from tickerloom.sources.csv_storage import (
    sorted_csv_writer,
    publish_export,
    read_export,
)
from tickerloom.sources.payloads import ARTICLE_COLUMNS
from tickerloom.sources.salvage import recover_articles
from tickerloom.sources.store import Store, read_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
# Maps each stored table to the CSV export it is loaded from.
EXPORTS = {
    "stock_prices": "stock_bars_csv",
    "market_indicators": "indicator_bars_csv",
    "news_articles": "relevant_news_csv",
    "archive_news": "archive_news_csv",
}
# Maps each published dataset to the stored table whose schema it uses.
DATASETS = {
    "stock_bars": "stock_prices",
    "indicator_bars": "market_indicators",
    "archive_news": "archive_news",
    "all_news": "news_articles",
    "relevant_news": "news_articles",
}


def collect_stock_bars(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime.date = START_DATE,
) -> DataFrame:
    """Add company names to the raw bars of watchlist stocks and export them sorted by date."""
    bars = _collect_bars(
        Store(spark, data_dir, store_dir), "stock", "stock_prices", "company", start
    )
    for row in bars.orderBy("date", "company", "ticker").take(PREVIEW_ROWS):
        log.info("%s", row.asDict())
    return bars


def collect_indicator_bars(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime.date = START_DATE,
) -> DataFrame:
    """Add indicator names to raw index, yield, fund and crypto bars and export them sorted by date."""
    store = Store(spark, data_dir, store_dir)
    return _collect_bars(store, "indicator", "market_indicators", "indicator", start)


def filter_news_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime.date = START_DATE,
) -> DataFrame:
    """Filter the raw archive to watchlist companies from ``start`` onward and export it newest first."""
    store = Store(spark, data_dir, store_dir)
    raw_archive = store.read_present("raw_archive")
    watchlist = store.read("watchlist")
    filtered_df, stage_counts = run_in_parallel(
        spark,
        lambda: materialize(deliveries.filter_headlines(raw_archive, watchlist, start)),
        lambda: deliveries.count_filter_stages(raw_archive, watchlist, start).first(),
    )
    summary, *_ = run_in_parallel(
        spark,
        summarize(filtered_df, "source")
        .withColumnRenamed("distinct_labels", "distinct_sources")
        .first,
        lambda: store.publish(EXPORTS["archive_news"], _archive_writer(filtered_df)),
        lambda: store.replace(
            "archive_rows_per_ticker", value_counts(filtered_df, "ticker", "row_count")
        ),
    )
    log.info("Archive rows: %s; kept: %s", stage_counts.asDict(), summary.asDict())
    return filtered_df


def feed_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract cleaned articles from publisher and forum RSS and Atom feeds."""
    return _extract_candidates(
        Store(spark, data_dir, store_dir), payloads.PUBLISHER, payloads.FORUM
    )


def aggregator_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract articles from search feeds, unwrapping redirects, attributing publishers and deduplicating by URL."""
    return _extract_candidates(Store(spark, data_dir, store_dir), payloads.AGGREGATOR)


def listing_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract articles from the story links on HTML listing pages, deduplicated by URL."""
    return _extract_candidates(Store(spark, data_dir, store_dir), payloads.LISTING)


def recover_malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover articles that strict parsing drops from truncated or malformed feeds and pages."""
    raw_payloads = spread(read_table(spark, data_dir, "feed_payloads"))
    return recover_articles(raw_payloads, read_table(spark, data_dir, "news_sources"))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetch that produced no parseable document, with the rejection reason."""
    raw_payloads = spread(read_table(spark, data_dir, "feed_payloads"))
    extracted = payloads.extract_entries(
        raw_payloads, read_table(spark, data_dir, "news_sources")
    )
    return payloads.rejected(
        payloads.materialize_parsed(
            extracted.select("payload_rank", "source_rank", "problem")
        )
    )


def collect_news(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    keywords: Sequence[str] = FILTER_KEYWORDS,
) -> DataFrame:
    """Extract stories from all sources, deduplicate them keeping the best-ranked copy, and flag relevant ones.

    The full set and the relevant subset are exported separately, newest first.
    """
    store = Store(spark, data_dir, store_dir)
    extracted = _extract_payloads(store)
    stories = materialize(payloads.deduplicate_stories(extracted, keywords))

    def write_funnel_report() -> None:
        funnel = store.replace(
            "collection_funnel", _build_source_funnel(store, extracted, stories)
        )
        totals = funnel.groupBy().sum("extracted", "deduplicated", "relevant").first()
        log.info("Articles: %s extracted, %s after deduplication, %s relevant", *totals)

    run_in_parallel(
        spark,
        lambda: store.publish("all_news_csv", _news_writer(stories)),
        lambda: store.publish(
            EXPORTS["news_articles"], _news_writer(stories.where("relevant"))
        ),
        lambda: store.replace("rejected_payloads", payloads.rejected(extracted)),
        write_funnel_report,
    )
    return stories.select("fingerprint", *ARTICLE_COLUMNS, "relevant")


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source counts of fetches, failures and articles remaining after each collection stage."""
    store = Store(spark, data_dir, data_dir)
    extracted = _extract_payloads(store)
    return _build_source_funnel(
        store, extracted, payloads.deduplicate_stories(extracted)
    )


def publish_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five collected datasets as standard CSV in fixed directories under ``output_dir``.

    Each directory is fully overwritten, and empty bar datasets are removed. Returns one summary row
    per dataset, computed by reading back the published files.
    """
    store = Store(spark, data_dir, data_dir)
    folder = str(output_dir or new_scratch_path(spark, "datasets")).rstrip("/")
    stocks, indicators, archive, stories = run_in_parallel(
        spark,
        lambda: _load_labelled_bars(store, "stock", "company", START_DATE),
        lambda: _load_labelled_bars(store, "indicator", "indicator", START_DATE),
        lambda: materialize(
            deliveries.filter_headlines(
                store.read_present("raw_archive"), store.read("watchlist")
            )
        ),
        lambda: materialize(payloads.deduplicate_stories(_extract_payloads(store))),
    )
    writers = {
        "stock_bars": _bars_writer(stocks, "company"),
        "indicator_bars": _bars_writer(indicators, "indicator"),
        "archive_news": _archive_writer(archive),
        "all_news": _news_writer(stories),
        "relevant_news": _news_writer(stories.where("relevant")),
    }
    run_per_table(
        spark,
        list(writers),
        lambda name: publish_export(spark, folder, name, writers[name]),
    )
    log.info("Datasets published under %s", folder)
    return union_all(_describe_dataset(spark, folder, name) for name in DATASETS)


def _describe_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    columns = schemas.data_columns(DATASETS[name])
    path = f"{folder}/{name}"
    exists = path_exists(spark, path)
    df = (
        read_export(spark, path, columns)
        if exists
        else create_small_dataframe(spark, [], schemas.to_ddl(columns))
    )
    null_count_expr = " + ".join(f"int({col} IS NULL)" for col in columns)
    length_expr = " + ".join(
        f"coalesce(length({col}), 0)"
        for col, dtype in columns.items()
        if dtype == "string"
    )
    return df.withColumn(
        "place", struct(input_file_name(), monotonically_increasing_id())
    ).selectExpr(
        f"'{name}' AS dataset",
        f"'{name}' AS location",
        "count(*) AS row_count",
        f"coalesce(sum({null_count_expr}), 0) AS empty_cells",
        f"coalesce(sum({length_expr}), 0) AS text_length",
        "min_by(date, place) AS top_date",
        "max_by(date, place) AS bottom_date",
    )


def _load_labelled_bars(
    store: Store, kind: str, label: str, start: datetime.date
) -> DataFrame:
    symbols = deliveries.listed(store.read("watchlist"), [kind])
    return materialize(
        deliveries.label_bars(
            deliveries.filter_completed_bars(store.read("raw_bars"), start),
            symbols,
            label,
        )
    )


def _collect_bars(
    store: Store, kind: str, table: str, label: str, start: datetime.date
) -> DataFrame:
    bars = _load_labelled_bars(store, kind, label, start)
    symbols = (
        deliveries.listed(store.read("watchlist"), [kind])
        .select("ticker", F.col("name").alias(label))
        .distinct()
    )
    if not (writer := _bars_writer(bars, label)):
        for symbol in symbols.toLocalIterator():
            log.warning("%s has no bars", symbol.ticker)
        return bars

    def write_bar_counts() -> None:
        counts = bars.groupBy(*symbols.columns).agg(count("*").alias("row_count"))
        stored_df = store.replace(
            f"{kind}_bar_counts",
            symbols.join(counts, symbols.columns, "left").fillna(0),
        )
        num_bars, num_missing = stored_df.selectExpr(
            "coalesce(sum(row_count), 0)", "count_if(row_count = 0)"
        ).first()
        log.info(
            "%d %s bars collected; see %s_bar_counts for each symbol",
            num_bars,
            kind,
            kind,
        )
        if num_missing:
            log.warning(
                "%d listed symbols have no bars; they have 0 rows in %s_bar_counts",
                num_missing,
                kind,
            )

    run_in_parallel(
        store.spark, lambda: store.publish(EXPORTS[table], writer), write_bar_counts
    )
    return bars


def _bars_writer(bars: DataFrame, label: str) -> DataFrameWriter | None:
    headers = [name.capitalize() for name in bars.columns]
    return (
        None
        if bars.isEmpty()
        else sorted_csv_writer(bars, ["date", label, "ticker"], headers)
    )


def _archive_writer(headlines: DataFrame) -> DataFrameWriter:
    return sorted_csv_writer(headlines, [desc("date"), "url", "headline", "ticker"])


def _news_writer(stories: DataFrame) -> DataFrameWriter:
    return sorted_csv_writer(
        stories, [desc("date"), "url", "headline"], ARTICLE_COLUMNS
    )


def _extract_payloads(store: Store, *kinds: str) -> DataFrame:
    return payloads.extract_and_materialize(
        store.read("feed_payloads"), store.read("news_sources"), kinds
    )


def _extract_candidates(store: Store, *kinds: str) -> DataFrame:
    extracted = _extract_payloads(store, *kinds)
    store.replace(f"rejected_{'_'.join(kinds)}_payloads", payloads.rejected(extracted))
    return payloads.get_candidate_articles(extracted)


def _build_source_funnel(
    store: Store, extracted: DataFrame, stories: DataFrame
) -> DataFrame:
    story_counts = stories.groupBy("source_rank").agg(
        count("*").alias("deduplicated"), count_if("relevant").alias("relevant")
    )
    funnel_counts = payloads.count_by_source(extracted).join(
        story_counts, "source_rank", "left"
    )
    sources = store.read("news_sources").select("source_rank", "name", "kind")
    return sources.join(funnel_counts, "source_rank", "left").fillna(0)
