"""Incremental jobs that apply corrections and new deliveries to stored tables.

Every job is idempotent: rerunning it on the same store changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, lit

from tickerloom import schemas
from tickerloom.defaults import START_DATE
from tickerloom.functions.text import fingerprint
from tickerloom.operators import deliveries, merge
from tickerloom.operators.columns import select_columns, union_all, nullify_non_finite
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.price_features import (
    STOCK_FEATURES,
    add_price_features,
    add_stock_features,
)
from tickerloom.plans.features import FEATURE_BUILDERS, FEATURE_COLUMNS
from tickerloom.runtime import (
    run_per_table,
    run_in_parallel,
    materialize,
    scratch_scope,
    wide_row_codegen_config,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.sources import payloads
from tickerloom.sources.store import Store

FEATURE_TABLE = "close_features"
CLOSE_FEATURES = ("daily_return", "close_ma_30", "volatility_30d")
# The (level, signal) feature columns reported for each table in the daily refresh summary.
WATCHED_FEATURES = {
    "stock_prices": ("close_ma_30", "ewm_return_26"),
    "market_indicators": ("indicator_ma_30", "indicator_ewm_12"),
    "news_articles": ("headline_len", "daily_article_count"),
    "archive_news": ("headline_len", "daily_article_count"),
}


def apply_price_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply partial corrections to stored bars by id, using the latest non-null value for each column.

    Any existing feature columns are recomputed for the tickers that changed.
    """
    store = Store(spark, data_dir, store_dir)
    updated = materialize(
        _apply_corrections(
            store,
            nullify_non_finite(store.read_whole("stock_prices")),
            BAR_VALUE_COLUMNS,
        )
    )
    _replace_stocks(store, updated)
    return updated.select("id", "date", "ticker", *BAR_VALUE_COLUMNS, "changed")


def upsert_fetched_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert fetched bars into the stock table by ticker and date.

    Any existing feature columns are recomputed for the tickers that changed.
    """
    store = Store(spark, data_dir, store_dir)
    merged = materialize(
        _upsert_bars(store, store.read_whole("stock_prices"), "stock", "company")
    )
    _replace_stocks(
        store, merged.withColumn("changed", col("action") != "kept").drop("action")
    )
    return merged.select(*schemas.TABLE_SCHEMAS["stock_prices"], "action")


@scratch_scope()
def merge_archive_delivery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append incoming headlines that are not already in the archive, and return the new rows."""
    store = Store(spark, data_dir, store_dir)
    existing = store.read("archive_news")
    new_rows, _ = run_in_parallel(
        spark,
        lambda: _find_new_headlines(store, existing),
        lambda: store.take_over("archive_news"),
    )
    return store.append("archive_news", new_rows)


def refresh_features_after_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute close features for the rows affected by pending corrections, and return those rows.

    The rows are upserted into the close features table, which the first run builds from the stored
    bars. Later runs also refresh rows made stale by new bars or corrections applied since the last run.
    """
    store = Store(spark, data_dir, store_dir)
    bars = store.read("stock_prices").where("ticker IS NOT NULL")
    closes = nullify_non_finite(bars.select("id", "date", "ticker", "close"))
    corrected = _apply_corrections(store, closes, ["close"])

    def recompute_features(flagged: DataFrame) -> DataFrame:
        changed_series = lookup_join(
            flagged, _find_changed_tickers(flagged), ["ticker"], "left_semi"
        )
        recomputed = add_price_features(
            changed_series, CLOSE_FEATURES, reached_by="changed"
        )
        return materialize(recomputed.select(*closes.columns, *CLOSE_FEATURES))

    if store.exists(FEATURE_TABLE):
        stored_features = store.read_whole(FEATURE_TABLE)
        flagged_closes = materialize(
            merge.flag_changed_rows(corrected, stored_features, ["close"])
        )
        affected, refreshed = run_in_parallel(
            spark,
            lambda: recompute_features(corrected),
            lambda: recompute_features(flagged_closes),
        )
    else:
        affected, stored_features = run_in_parallel(
            spark,
            lambda: recompute_features(corrected),
            lambda: store.replace(
                FEATURE_TABLE, add_price_features(closes, CLOSE_FEATURES)
            ),
        )
        refreshed = affected
    store.replace(FEATURE_TABLE, merge.upsert_by_id(stored_features, refreshed))
    return affected


def refresh_all_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the daily refresh: merge bars, corrections, feeds and archive deliveries, and recompute all features.

    Each table is written once, with its features, so an interrupted run is safe to restart. Returns one
    summary row per table and date, read back from the store; ``inserted_rows`` counts rows not in ``data_dir``.
    """
    store = Store(spark, data_dir, store_dir)

    def merge_incoming(table: str, existing: DataFrame) -> DataFrame:
        if table == "stock_prices":
            return _apply_corrections(
                store,
                _upsert_bars(store, existing, "stock", "company"),
                BAR_VALUE_COLUMNS,
            )
        if table == "market_indicators":
            return _upsert_bars(store, existing, "indicator", "indicator")
        new_rows = (
            _find_new_articles(store, existing)
            if table == "news_articles"
            else _find_new_headlines(store, existing)
        )
        return existing.unionByName(new_rows, allowMissingColumns=True)

    @scratch_scope()
    def refresh_table(table: str) -> DataFrame:
        max_input_id = merge.get_max_id(store.read_given(table))
        existing = store.read_whole(table).drop(*FEATURE_COLUMNS[table])
        merged = select_columns(merge_incoming(table, existing), existing.columns)
        written = store.replace(
            table,
            FEATURE_BUILDERS[table](
                materialize(merged) if table in schemas.BAR_TABLES else merged
            ),
        )
        level_column, signal_column = WATCHED_FEATURES[table]
        return (
            written.where("date IS NOT NULL")
            .groupBy(lit(table).alias("table_name"), "date")
            .agg(
                count("*").alias("row_count"),
                count_if(col("id") > max_input_id).alias("inserted_rows"),
                avg(level_column).alias("mean_level"),
                avg(signal_column).alias("mean_signal"),
                count_if(isnull(level_column)).alias("null_levels"),
            )
        )

    with wide_row_codegen_config(spark):
        return union_all(
            run_per_table(spark, schemas.DATED_TABLES, refresh_table).values()
        )


def _upsert_bars(store: Store, existing: DataFrame, kind: str, label: str) -> DataFrame:
    """Upsert fetched bars of the given ``kind`` into ``existing``, recording each row's ``action``."""
    join_keys = ["ticker", "date"]
    existing = nullify_non_finite(existing)
    fetched = deliveries.get_latest_bars(
        deliveries.filter_completed_bars(store.read("raw_bars"))
    )
    symbols = deliveries.get_earliest_entries(store.read("watchlist"), [kind])
    incoming = materialize(deliveries.label_bars(fetched, symbols, label))
    updated = merge.update_by_key(existing, incoming, join_keys, BAR_VALUE_COLUMNS)
    new_rows = merge.assign_new_ids(
        merge.anti_join_by_key(incoming, existing, join_keys),
        existing,
        ["date", label, "ticker"],
    )
    return (
        updated.withColumn("action", expr("if(changed, 'updated', 'kept')"))
        .drop("changed")
        .unionByName(
            new_rows.withColumn("action", lit("inserted")), allowMissingColumns=True
        )
    )


def _find_new_headlines(store: Store, existing: DataFrame) -> DataFrame:
    incoming = deliveries.filter_headlines(
        store.read_present("raw_archive"), store.read("watchlist")
    )
    new_rows = merge.find_new_rows(
        incoming, existing.where(col("date") >= lit(START_DATE))
    )
    return merge.assign_new_ids(new_rows, existing, new_rows.columns)


def _find_new_articles(store: Store, existing: DataFrame) -> DataFrame:
    """Return relevant articles whose fingerprint is not in ``existing``, and quarantine failed payloads."""
    extracted = payloads.extract_and_materialize(
        store.read("feed_payloads"), store.read("news_sources")
    )
    store.replace("rejected_payloads", payloads.rejected(extracted))
    relevant = payloads.deduplicate_stories(extracted).where("relevant")
    new_rows = materialize(
        merge.anti_join_by_key(
            relevant,
            existing.select(fingerprint().alias("fingerprint")),
            ["fingerprint"],
        )
    )
    return merge.assign_new_ids(new_rows, existing, ["date", "fingerprint"]).select(
        *schemas.TABLE_SCHEMAS["news_articles"]
    )


@scratch_scope()
def _replace_stocks(store: Store, flagged: DataFrame) -> None:
    """Overwrite the stock table, recomputing any existing feature columns for tickers with a ``changed`` bar."""
    bars = flagged.drop("changed")
    if set(STOCK_FEATURES) & set(bars.columns):
        with_stale_flag = lookup_join(
            bars,
            _find_changed_tickers(flagged).withColumn("_stale", lit(True)),
            ["ticker"],
        )
        parts = (
            add_stock_features(with_stale_flag.where("_stale").drop("_stale")),
            with_stale_flag.where("_stale IS NULL"),
        )
        bars = union_all(select_columns(part, bars.columns) for part in parts)
    with wide_row_codegen_config(store.spark):
        store.replace("stock_prices", bars)


def _find_changed_tickers(flagged: DataFrame) -> DataFrame:
    return materialize(flagged.where("changed").select("ticker").distinct())


def _apply_corrections(
    store: Store, bars: DataFrame, columns: Sequence[str]
) -> DataFrame:
    updates = nullify_non_finite(store.read("price_updates")).withColumnRenamed(
        "bar_id", "id"
    )
    return merge.update_by_key(
        bars,
        merge.get_latest_values(updates, "id", "update_id", columns),
        ["id"],
        columns,
    )
