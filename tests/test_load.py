"""Tests for CSV validation, loading and the end-to-end pipelines."""

import gzip
from urllib.parse import unquote

import pandas as pd
import pytest

from tests.brute_force import csv_load, feeds, fitting
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    day,
    append_to_tables,
    read_records,
    run_sql,
    to_records,
)
from tickerloom import schemas
from tickerloom.plans import collect_sql, load, rebuild
from tickerloom.plans.common_sql import CUTOFF
from tickerloom.sources import csv_folders
from tickerloom.sources.store import Store


def test_validation_quarantines_rejected_files_with_content(spark, data_dir, tmp_path):
    status_df = load.validate_csv_files(spark, data_dir, tmp_path)

    files = pd.DataFrame(csv_load.files(data_dir))
    assert_same_rows(
        status_df, files.assign(row_count=files.records.map(len))[status_df.columns]
    )
    expected_rejects = (
        files.query("status != 'ok'")
        .rename(columns={"status": "reason"})
        .drop(columns="records")
    )
    assert_same_rows(
        Store(spark, data_dir, tmp_path).read_whole("rejected_files"), expected_rejects
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (load.append_bar_files, "stock_prices"),
        (load.append_news_files, "news_articles"),
    ],
)
def test_append_assigns_ids_after_max_stored_id(spark, data_dir, tmp_path, job, table):
    stored_ids = [record["id"] for record in read_records(data_dir, table)]
    expected = csv_load.loaded(data_dir, table, after=max(stored_ids))

    assert_same_rows(job(spark, data_dir, tmp_path), expected)
    written_rows = to_records(Store(spark, data_dir, tmp_path).read(table).select("id"))
    assert sorted(row["id"] for row in written_rows) == sorted(stored_ids) + [
        row["id"] for row in expected
    ]
    rejected_df = (
        Store(spark, data_dir, tmp_path)
        .read_whole(f"rejected_{table}_files")
        .select("file_id", "reason")
    )
    table_files = [file for file in csv_load.files(data_dir) if file["target"] == table]
    assert dict(rejected_df.collect()) == {
        file["file_id"]: file["status"]
        for file in table_files
        if file["status"] != "ok"
    }


def test_load_tables_writes_and_summarizes_five_tables(spark, data_dir, tmp_path):
    summaries = {
        row["table_name"]: row
        for row in to_records(load.load_tables(spark, data_dir, tmp_path))
    }

    store = Store(spark, data_dir, tmp_path)
    for table in schemas.DATED_TABLES:
        rows = csv_load.loaded(data_dir, table)
        accepted = [
            file["status"] == "ok"
            for file in csv_load.files(data_dir)
            if file["target"] == table
        ]
        dates = [row["date"] for row in rows if row["date"]]
        assert_same_rows(store.read(table), rows)
        assert summaries[table] == {
            "table_name": table,
            "files_loaded": accepted.count(True),
            "files_skipped": accepted.count(False),
            "row_count": len(rows),
            "null_cells": sum(value is None for row in rows for value in row.values()),
            "first_date": min(dates),
            "last_date": max(dates),
        }
    watchlist = pd.DataFrame(read_records(data_dir, "watchlist")).query(
        "kind != 'indicator'"
    )
    companies = watchlist.sort_values("entry_id").drop_duplicates("ticker")[
        ["ticker", "name", "sector"]
    ]
    assert_same_rows(
        store.read("companies"), companies.assign(id=range(1, len(companies) + 1))
    )
    assert summaries["companies"]["null_cells"] == companies.sector.isna().sum()
    assert (
        summaries["companies"]["files_loaded"]
        == summaries["companies"]["files_skipped"]
        == 0
    )


def test_empty_input_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    folder = append_to_tables(tmp_path, csv_files=[], watchlist=[])

    assert [
        row.row_count for row in load.load_tables(spark, folder, folder).collect()
    ] == [0] * 5
    for table in ("companies", *schemas.DATED_TABLES):
        assert Store(spark, folder, folder).read_whole(table).dtypes == list(
            schemas.TABLE_SCHEMAS[table].items()
        )


def test_full_rebuild_matches_reference_regardless_of_existing_data(
    spark, sample_data, tmp_path
):
    source_dir = sample_data / "sf0.01"
    reference_dir = append_to_tables(
        tmp_path / "loaded",
        **{table: csv_load.loaded(source_dir, table) for table in schemas.DATED_TABLES},
    )
    store = Store(spark, source_dir, tmp_path / "store")
    load.append_bar_files(spark, source_dir, store.root)

    summaries = {
        row.table_name: row
        for row in rebuild.full_rebuild(spark, source_dir, store.root).collect()
    }

    assert len(summaries) == 13
    assert {row.cutoff_date for row in summaries.values()} == {
        run_sql(reference_dir, CUTOFF)[0][0].as_py()
    }
    for table in schemas.DATED_TABLES:
        preprocessed, _ = fitting.preprocess_table(reference_dir, table)
        expected_tables = {
            f"{split}_{table}": preprocessed[preprocessed.split == split]
            for split in ("train", "test")
        }
        loaded = pd.DataFrame(read_records(reference_dir, table))
        expected_tables[table] = (
            loaded
            if "close" in loaded
            else loaded.assign(headline_len=loaded.headline.str.len())
        )
        for name, rows in expected_tables.items():
            values = rows["close" if "close" in rows else "headline_len"].dropna().abs()
            assert (
                summaries[name].row_count == len(rows) == store.read_whole(name).count()
            )
            assert summaries[name].last_date == max(rows.date.dropna(), default=None)
            assert summaries[name].mean_abs_value == (
                pytest.approx(values.mean(), rel=1e-8) if len(values) else None
            )


def test_failed_rebuild_reports_stage_and_leaves_no_stale_tables(spark, tmp_path):
    (tmp_path / "news.csv").write_text(
        "date,headline\n2021-01-04,No prices go with this\n"
    )
    folder = append_to_tables(tmp_path, watchlist=[])
    stale_tables = [
        f"{prefix}_{table}"
        for prefix in ("train", "test", "fit")
        for table in schemas.DATED_TABLES
    ]
    for table in stale_tables:
        Store(spark, folder, folder).replace(table, spark.range(1))

    with pytest.raises(
        rebuild.StageFailed,
        match="preprocessing stage failed: The stock table has no dates",
    ):
        rebuild.full_rebuild(
            spark, folder, folder, csv_locations={"news_articles": f"{folder}/news.csv"}
        )

    store = Store(spark, folder, folder)
    assert [
        row.headline_len for row in store.read_whole("news_articles").collect()
    ] == [22]
    assert not any(map(store.exists, stale_tables))


def test_collector_exports_load_without_data_loss(spark, sample_data, tmp_path):
    source_dir = sample_data / "sf0.01"
    summaries = {
        row.table_name: row
        for row in rebuild.collect_and_load(spark, source_dir, tmp_path).collect()
    }

    store = Store(spark, source_dir, tmp_path)
    stocks_df = store.read("stock_prices")
    articles_df = store.read("news_articles").drop("id")
    assert_same_rows(
        stocks_df.drop("id"), run_sql(source_dir, collect_sql.STOCK_BARS), tolerance=0
    )
    assert_same_rows(
        articles_df,
        feeds.extract_unique_articles(source_dir)
        .query("relevant")[articles_df.columns]
        .replace({"": None}),
    )
    assert stocks_df.orderBy("id").toPandas().date.is_monotonic_increasing
    assert summaries["archive_news"].row_count == len(
        run_sql(source_dir, collect_sql.FILTERED_ARCHIVE)
    )


def test_large_file_loads_in_ordered_blocks_with_columns_mapped_by_header(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    monkeypatch.setattr(csv_folders, "LINES_PER_CHUNK", 4)
    monkeypatch.setattr(csv_folders, "WHOLE_FILE_BYTES", 0)
    content = "\ufeffVolume,Company,DATE\r\n" + "".join(
        f'{i}.0,"A ""b"",\r\n\nc",2021-01-04\r\n' for i in range(200)
    )
    (tmp_path / "bars.csv").write_text(
        content + " \t\r\nNA,,2021-01-05", encoding="utf-8", newline=""
    )
    locations = {"stock_prices": str(tmp_path / "bars.csv")}

    load.load_csv_folders(spark, tmp_path, tmp_path / "store", locations)

    _, records = csv_load.check("stock_prices", content + "NA,,2021-01-05")
    stocks_df = Store(spark, tmp_path, tmp_path / "store").read("stock_prices")
    assert_same_rows(
        stocks_df,
        [{"id": row_id, **record} for row_id, record in enumerate(records, start=1)],
    )
    assert csv_folders.parse_folders(spark, locations).blocks.count() > 20


def test_many_small_files_are_parsed_in_few_tasks(spark, tmp_path):
    for number in range(4000):
        (tmp_path / f"{number}.csv").write_text("Date,Close\n2021-01-04,1")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", "small files")
    parsed = csv_folders.parse_folders(spark, {"stock_prices": str(tmp_path)})
    sc.setLocalProperty("spark.jobGroup.id", None)

    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small files")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= 2 * sc.defaultParallelism + 8
    )
    assert (
        parsed.blocks.where("row_count = 1").count()
        == parsed.files.where("status = 'ok'").count()
        == 4000
    )


def test_small_large_and_compressed_files_load_in_filename_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folders, "WHOLE_FILE_BYTES", 40)
    # Synthetic files, two of them deliberately invalid.
    contents = [
        "\ufeffheadline\r\na",
        "headline\n" + "b\n" * 30,
        "url\nc",
        "\ufeff",
        'url\n"d',
        ' \nurl\n"e\nf"\n',
    ]
    (tmp_path / "news_articles").mkdir()
    for number, content in enumerate(contents, 8):
        suffix, encode = (".csv.gz", gzip.compress) if number == 10 else (".csv", bytes)
        (tmp_path / "news_articles" / f"{number}{suffix}").write_bytes(
            encode(content.encode())
        )

    report = load.load_csv_folders(spark, tmp_path, tmp_path / "store").collect()

    assert sorted(row.status for row in report) == [
        "bad_header",
        "malformed",
        "ok",
        "ok",
        "ok",
        "ok",
    ]
    records = [
        {"headline": "a"},
        *[{"headline": "b"}] * 30,
        {"url": "c"},
        {"url": "e\nf"},
    ]
    expected = to_arrow_table(
        "news_articles",
        [{"id": row_id, **record} for row_id, record in enumerate(records, 1)],
    )
    assert_same_rows(
        Store(spark, tmp_path, tmp_path / "store").read("news_articles"), expected
    )


def test_load_csv_folders_loads_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    # Synthetic files, most deliberately invalid: filename -> (expected status, content).
    files = {
        "9 short.csv": ("ok", "Date,Close,Ticker\n2021-01-04,-2\n"),
        "10 reordered.csv": ("ok", "TICKER,date\nAB,2021-01-05\nC,2021-01-06\n"),
        "empty.csv": ("bad_header", ""),
        "unknown.csv": ("bad_header", "Date,Dividends\n"),
        "unclosed.csv": ("malformed", 'Date,Ticker\n2021-01-04,A\n2021-01-05,"B\n'),
        "undated.csv": ("bad_date", "Date\n2021-01-04\nsoon\n"),
    }
    for table in ("stock_prices", "archive_news"):
        (tmp_path / table).mkdir()
    for name, (_, content) in files.items():
        (tmp_path / "stock_prices" / name).write_text(content)

    report = load.load_csv_folders(spark, tmp_path, tmp_path / "store").collect()

    report_by_file = {unquote(row.path.rsplit("/", 1)[1]): row for row in report}
    assert {name: row.status for name, row in report_by_file.items()} == {
        name: file[0] for name, file in files.items()
    }
    assert report_by_file["9 short.csv"][3:] == (
        1,
        1,
        day("2021-01-04"),
        None,
        6,
        0,
        2.0,
    )
    assert report_by_file["10 reordered.csv"][3:] == (
        2,
        2,
        day("2021-01-05"),
        "AB",
        12,
        3,
        0.0,
    )
    assert report_by_file["undated.csv"][3:] == (0, None, None, None, 0, 0, 0.0)
    store = Store(spark, tmp_path, tmp_path / "store")
    quarantined = {
        (row.reason, row.content or "")
        for row in store.read_whole("rejected_files").collect()
    }
    assert quarantined == {file for file in files.values() if file[0] != "ok"}
    for table in schemas.DATED_TABLES:
        assert store.read_whole(table).dtypes == list(
            schemas.TABLE_SCHEMAS[table].items()
        )
