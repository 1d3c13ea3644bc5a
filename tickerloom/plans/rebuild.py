"""End-to-end pipelines from raw data or pending files to stored and model-ready tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import TRAIN_FRACTION
from tickerloom.operators.columns import add_missing_columns, union_all
from tickerloom.operators.split import require_cutoff_date
from tickerloom.plans import collect
from tickerloom.plans.features import FEATURE_BUILDERS
from tickerloom.plans.load import (
    describe_tables,
    load_csv_locations,
    load_pending_files,
)
from tickerloom.plans.preprocess import write_split_tables
from tickerloom.runtime import run_per_table, run_in_parallel, wide_row_codegen_config
from tickerloom.schemas import DATED_TABLES
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages do not run."""


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
    csv_locations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the pending files, add features, and write the eight model-ready tables.

    The files come from the ``csv_files`` table, or from ``csv_locations``, which maps each target
    table to a CSV file or directory. Tables from a previous run are dropped first, so the store never
    mixes two runs and an interrupted run can simply be restarted. Returns one row per written table.
    """
    store = Store(spark, data_dir, store_dir)
    for prefix in ("train_", "test_", "fit_", ""):
        for name in DATED_TABLES:
            store.discard(prefix + name)
    store.discard("companies")

    with _stage("load"):
        tables = (
            load_csv_locations(store, csv_locations)
            if csv_locations
            else load_pending_files(store)[0]
        )

    def write_features(name: str) -> DataFrame:
        return store.replace(name, FEATURE_BUILDERS[name](tables[name]))

    with _stage("features"), wide_row_codegen_config(spark):
        tables |= run_per_table(spark, DATED_TABLES, write_features)

    with _stage("preprocessing"), wide_row_codegen_config(spark):
        cutoff = require_cutoff_date(tables["stock_prices"], train_share)
        splits = run_per_table(
            spark,
            DATED_TABLES,
            lambda name: write_split_tables(store, name, tables[name], cutoff),
        )
        for split in splits.values():
            tables |= split.by_name()

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        value_column = "close" if "close" in df.columns else "headline_len"
        return add_missing_columns(
            df, {"date": "date", value_column: "double"}
        ).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "min(date) AS first_date",
            "max(date) AS last_date",
            f"DATE '{cutoff}' AS cutoff_date",
            f"avg(abs({value_column})) AS mean_abs_value",
        )

    return union_all(summarize_table(name, df) for name, df in tables.items())


def collect_and_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run all four collectors on the raw data, then load the exported CSV files.

    Returns one row per stored table with its row count, null count and date range.
    """
    store = Store(spark, data_dir, store_dir)
    collectors = (
        collect.collect_stock_bars,
        collect.collect_indicator_bars,
        collect.collect_news,
        collect.filter_news_archive,
    )
    with _stage("collect"):
        run_in_parallel(
            spark, *(partial(job, spark, data_dir, store.root) for job in collectors)
        )
    with _stage("load"):
        exports = {
            table: path
            for table, name in collect.EXPORTS.items()
            for path in store.folders(name)
        }
        return describe_tables(load_csv_locations(store, exports))


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("Starting the %s stage", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(f"The {name} stage failed: {error}") from error
