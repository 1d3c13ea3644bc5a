"""Jobs that load CSV files and the company list into stored tables, and export articles to CSV."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    when,
)

from tickerloom import schemas
from tickerloom.operators.columns import union_all
from tickerloom.operators.deliveries import COMPANY_KINDS, get_earliest_entries
from tickerloom.operators.merge import anti_join_by_key, get_max_id, assign_new_ids
from tickerloom.operators.numbering import number_records, number_rows
from tickerloom.runtime import (
    run_per_table,
    run_in_parallel,
    materialize,
    scratch_scope,
    spread,
)
from tickerloom.sources import csv_delivery
from tickerloom.sources.csv_folders import ParsedFolders, parse_folders
from tickerloom.sources.csv_storage import sorted_csv_writer, read_export
from tickerloom.sources.store import Store


def validate_csv_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate pending CSV files, quarantine invalid ones, and return the status of each file."""
    store = Store(spark, data_dir, store_dir)
    validated = materialize(
        csv_delivery.parse_files(spread(store.read("csv_files"))).drop(
            "header", "records"
        )
    )
    store.replace("rejected_files", csv_delivery.rejected_files(validated))
    return csv_delivery.select_file_statuses(validated)


def load_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the five stored tables from the pending files and the watchlist.

    Returns one summary row per table, computed from the written data.
    """
    tables, statuses = load_pending_files(Store(spark, data_dir, store_dir))
    is_accepted = col("status") == csv_delivery.OK
    file_counts = (
        statuses.where(col("target").isin(*schemas.DATED_TABLES))
        .groupBy(col("target").alias("table_name"))
        .agg(
            count_if(is_accepted).alias("files_loaded"),
            count_if(~is_accepted).alias("files_skipped"),
        )
    )
    table_stats = describe_tables(tables)
    return (
        table_stats.join(file_counts, "table_name", "left")
        .fillna(0)
        .select(*file_counts.columns, *table_stats.columns[1:])
    )


def load_csv_folders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_locations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the four dated tables from user-supplied CSV files, quarantining invalid files.

    Each table is read from ``<data_dir>/<table>``, unless ``csv_locations`` provides the paths.
    Returns one row per file with its status and statistics on the rows written from it.
    """
    store = Store(spark, data_dir, store_dir)
    parsed = parse_folders(
        spark,
        csv_locations
        or {name: f"{store.data_dir}/{name}" for name in schemas.DATED_TABLES},
    )
    offsets = csv_delivery.compute_record_offsets(parsed.blocks)
    row_lineage = parsed.blocks.join(offsets, "file_id").selectExpr(
        "target",
        "path",
        "explode(sequence(records_before + 1, records_before + row_count)) AS id",
    )

    def compute_row_metrics(table: str, df: DataFrame) -> DataFrame:
        columns = schemas.TABLE_SCHEMAS[table]
        length_exprs = (
            f"coalesce(length({name}), 0)"
            for name, dtype in columns.items()
            if dtype == "string"
        )
        return df.selectExpr(
            f"'{table}' AS target",
            "id",
            "date",
            f"{'ticker' if 'ticker' in columns else 'headline'} AS label",
            " + ".join(f"int({name} IS NULL)" for name in columns) + " AS null_cells",
            " + ".join(length_exprs) + " AS text_length",
            f"{'abs(close)' if 'close' in columns else '0D'} AS close_sum",
        )

    sum_columns = ["null_cells", "text_length", "close_sum"]
    row_metrics = union_all(
        compute_row_metrics(table, df)
        for table, df in _load_folders(store, parsed, offsets).items()
    )
    file_stats = (
        row_metrics.join(row_lineage, ["target", "id"])
        .groupBy("target", "path")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            *(min_by(name, "id").alias(f"first_{name}") for name in ("date", "label")),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    return parsed.files.join(file_stats, ["target", "path"], "left").fillna(
        0, ["row_count", *sum_columns]
    )


def append_bar_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append pending stock files to the stock table and return the new rows."""
    return append_files(Store(spark, data_dir, store_dir), "stock_prices")


def append_news_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append pending article files to the article table and return the new rows."""
    return append_files(Store(spark, data_dir, store_dir), "news_articles")


def seed_companies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert watchlist companies missing from the company table, leaving existing rows unchanged."""
    store = Store(spark, data_dir, store_dir)
    existing = store.read("companies")
    inserted = store.append(
        "companies", _build_new_companies(store.read("watchlist"), existing)
    )
    return existing.withColumn("inserted", lit(False)).unionByName(
        inserted.withColumn("inserted", lit(True))
    )


def export_news_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export articles to CSV, newest first, then read them back and return them with their row positions."""
    store = Store(spark, data_dir, store_dir)
    columns = schemas.data_columns("news_articles")
    sort_order = [desc_nulls_last("date"), "id"]
    export_dir = store.publish(
        "news_articles_csv",
        sorted_csv_writer(store.read("news_articles"), sort_order, list(columns)),
    )
    return number_records(read_export(spark, export_dir, columns), "position")


@scratch_scope()
def append_files(store: Store, table: str) -> DataFrame:
    """Append the accepted files for ``table`` in a single write, without deduplication."""
    files = store.read("csv_files").where(col("target") == table)
    parsed, max_id = run_in_parallel(
        store.spark,
        lambda: materialize(csv_delivery.parse_files(spread(files))),
        lambda: get_max_id(store.take_over(table)),
    )
    new_rows = csv_delivery.assign_record_ids(
        parsed, csv_delivery.compute_record_offsets(parsed), table, max_id
    )
    appended, _ = run_in_parallel(
        store.spark,
        lambda: store.append(table, new_rows),
        lambda: store.replace(
            f"rejected_{table}_files", csv_delivery.rejected_files(parsed)
        ),
    )
    return appended


def load_pending_files(store: Store) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite the five stored tables from ``csv_files`` and the watchlist. Returns the tables and file statuses."""

    def load_files() -> tuple[dict[str, DataFrame], DataFrame]:
        known_target = when(col("target").isin(*schemas.DATED_TABLES), col("target"))
        parsed = csv_delivery.parse_files(spread(store.read("csv_files")))
        parsed = materialize(parsed, files_by=known_target)
        tables = _load_parsed(
            store,
            parsed,
            csv_delivery.compute_record_offsets(parsed),
            csv_delivery.rejected_files(parsed),
        )
        return tables, csv_delivery.select_file_statuses(parsed)

    companies, (tables, statuses) = run_in_parallel(
        store.spark, lambda: _replace_companies(store), load_files
    )
    return {"companies": companies, **tables}, statuses


@scratch_scope()
def load_csv_locations(
    store: Store, locations: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Overwrite each dated table from a CSV file or folder, and the company table from the watchlist.

    A table whose input is missing is left empty.
    """
    companies, parsed = run_in_parallel(
        store.spark,
        lambda: _replace_companies(store),
        lambda: parse_folders(store.spark, locations),
    )
    return {
        "companies": companies,
        **_load_folders(
            store, parsed, csv_delivery.compute_record_offsets(parsed.blocks)
        ),
    }


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null cell count and date range of each table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        date_expr = "date" if "date" in df.columns else "date(NULL)"
        non_null_count_expr = " + ".join(f"count({column})" for column in df.columns)
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(*) * {len(df.columns)} - ({non_null_count_expr}) AS null_cells",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def _load_folders(
    store: Store, parsed: ParsedFolders, offsets: DataFrame
) -> dict[str, DataFrame]:
    return _load_parsed(store, parsed.blocks, offsets, parsed.rejected())


def _load_parsed(
    store: Store, parsed: DataFrame, offsets: DataFrame, rejected: DataFrame
) -> dict[str, DataFrame]:
    def replace_table(table: str) -> DataFrame:
        return store.replace(
            table, csv_delivery.assign_record_ids(parsed, offsets, table)
        )

    tables, _ = run_in_parallel(
        store.spark,
        lambda: run_per_table(store.spark, schemas.DATED_TABLES, replace_table),
        lambda: store.replace("rejected_files", rejected),
    )
    return tables


def _replace_companies(store: Store) -> DataFrame:
    companies = number_rows(
        get_earliest_entries(store.read("watchlist"), COMPANY_KINDS), ["entry_id"]
    )
    return store.replace(
        "companies", companies.select(*schemas.TABLE_SCHEMAS["companies"])
    )


def _build_new_companies(watchlist: DataFrame, existing: DataFrame) -> DataFrame:
    missing = anti_join_by_key(
        get_earliest_entries(watchlist, COMPANY_KINDS), existing, ["ticker"]
    )
    return assign_new_ids(missing, existing, ["entry_id"]).select(*existing.columns)
