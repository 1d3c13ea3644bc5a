"""Tests that table replacement is atomic and maintenance jobs are idempotent."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.brute_force import feeds
from tests.support import (
    assert_same_rows,
    column,
    day,
    append_to_tables,
    read_records,
    run_sql,
    to_records,
)
from tickerloom import runtime
from tickerloom.operators.columns import nullify_non_finite
from tickerloom.operators.price_features import add_price_features, add_stock_features
from tickerloom.plans import (
    features,
    features_sql,
    load,
    maintain,
    maintain_sql,
    reports,
)
from tickerloom.plans.common_sql import FINGERPRINT
from tickerloom.sources.store import Store, read_table


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    store = Store(
        spark,
        append_to_tables(tmp_path / "in", companies=[{"id": 1, "ticker": "A"}]),
        tmp_path / "store",
    )
    store.append("companies", store.read("companies").withColumn("id", col("id") + 1))

    with pytest.raises(PySparkException, match="made-up failure"):
        store.replace(
            "companies",
            store.read("companies").where("id = 1 OR raise_error('made-up failure')"),
        )
    assert column(store.read("companies"), "id") == [1, 2]

    store.replace("companies", store.read("companies").where("id = 2"))
    assert column(read_table(spark, store.root, "companies"), "id") == [2]
    assert len(store.superseded("companies")) == 2
    assert column(read_table(spark, store.data_dir, "companies"), "id") == [1]


@pytest.mark.parametrize(
    "job", [reports.news_reports, features.stock_features], ids=lambda job: job.__name__
)
def test_store_can_be_used_as_job_input(spark, awkward_data, tmp_path, job):
    for table in ("news_articles", "stock_prices"):
        Store(spark, awkward_data, tmp_path).take_over(table)

    result_df = job(spark, tmp_path)

    assert not result_df.isEmpty()
    assert_same_rows(result_df, job(spark, awkward_data))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_path = runtime.materialize(spark.range(3)).inputFiles()[0]
    with runtime.scratch_scope():
        (inner_path,) = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(spark.range(3)).inputFiles()[0]
        )

    assert runtime.shared_folder(spark).removeprefix("file:") in inner_path
    assert runtime.path_exists(spark, outer_path) and not runtime.path_exists(
        spark, inner_path
    )


def test_result_is_readable_after_scratch_table_cleanup(spark):
    scratch_dfs = []
    result_df = runtime.materialize_with_cleanup(
        lambda: scratch_dfs.append(runtime.materialize(spark.range(3)))
        or scratch_dfs[0]
    )

    assert result_df.count() == 3 and not runtime.path_exists(
        spark, scratch_dfs[0].inputFiles()[0]
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (load.seed_companies, "companies"),
        (maintain.apply_price_updates, "stock_prices"),
        (maintain.upsert_fetched_bars, "stock_prices"),
        (maintain.merge_archive_delivery, "archive_news"),
        (maintain.refresh_features_after_updates, maintain.FEATURE_TABLE),
        (features.stock_features, "stock_prices"),
        (features.indicator_features, "market_indicators"),
        (features.news_features, "news_articles"),
        (features.archive_features, "archive_news"),
        (features.rebuild_encodings, "stock_prices"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_is_idempotent(spark, awkward_data, tmp_path, job, table):
    versions = []
    for _ in range(2):
        job(spark, awkward_data, tmp_path)
        versions.append(
            nullify_non_finite(Store(spark, awkward_data, tmp_path).read_whole(table))
        )

    assert versions[0].dtypes == versions[1].dtypes
    assert_same_rows(*versions, tolerance=0)


def test_adding_feature_columns_preserves_existing_rows_and_values(
    spark, awkward_data, tmp_path
):
    features.stock_features(spark, awkward_data, tmp_path)

    original_df, enriched_df = (
        read_table(spark, path, "stock_prices") for path in (awkward_data, tmp_path)
    )
    assert (
        enriched_df.exceptAll(original_df).isEmpty()
        and original_df.exceptAll(enriched_df).isEmpty()
    )


def test_incremental_feature_refresh_matches_full_recomputation(
    spark, data_dir, tmp_path
):
    store = Store(spark, data_dir, tmp_path)

    def refresh_and_compare():
        maintain.refresh_features_after_updates(spark, data_dir, tmp_path)
        maintain.apply_price_updates(spark, data_dir, tmp_path)
        features_df = store.read_whole(maintain.FEATURE_TABLE)
        corrected_df = store.read("stock_prices").dropna(subset="ticker")
        assert_same_rows(
            features_df,
            add_price_features(corrected_df, maintain.CLOSE_FEATURES)[
                features_df.columns
            ],
        )

    refresh_and_compare()
    maintain.upsert_fetched_bars(spark, data_dir, tmp_path)
    refresh_and_compare()


def test_repeated_refresh_returns_rows_affected_by_corrections(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        affected_df = maintain.refresh_features_after_updates(
            spark, awkward_data, tmp_path
        )

    assert_same_rows(
        affected_df, run_sql(awkward_data, maintain_sql.REFRESHED_FEATURES)
    )


def test_updates_and_upserts_leave_no_stale_stock_features(
    spark, sample_data, tmp_path
):
    store = Store(spark, sample_data / "sf0.001", tmp_path)
    features.stock_features(spark, store.data_dir, tmp_path)

    for job in (maintain.apply_price_updates, maintain.upsert_fetched_bars):
        job(spark, store.data_dir, tmp_path)
        assert_same_rows(
            store.read_whole("stock_prices"),
            add_stock_features(store.read("stock_prices")),
        )


def test_daily_refresh_matches_reference_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    upserted_dir = append_to_tables(
        tmp_path / "upserted",
        stock_prices=to_records(run_sql(awkward_data, maintain_sql.UPSERTED_BARS)),
        price_updates=read_records(awkward_data, "price_updates"),
    )
    indicator_upsert_sql = maintain_sql.UPSERTED_BARS.replace(
        "stock_prices", "market_indicators"
    )
    indicator_upsert_sql = indicator_upsert_sql.replace(
        "'stock'", "'indicator'"
    ).replace("company", "indicator")
    articles = read_records(awkward_data, "news_articles")
    fetched = feeds.extract_unique_articles(awkward_data)
    existing_fingerprints = run_sql(
        awkward_data, f"SELECT {FINGERPRINT} FROM news_articles"
    )[0].to_pylist()
    new_articles = to_records(
        fetched[
            fetched.relevant & ~fetched.fingerprint.isin(existing_fingerprints)
        ].sort_values(["date", "fingerprint"])
    )
    merged_dir = append_to_tables(
        tmp_path / "merged",
        stock_prices=to_records(run_sql(upserted_dir, maintain_sql.CORRECTED_BARS)),
        market_indicators=to_records(run_sql(awkward_data, indicator_upsert_sql)),
        news_articles=articles
        + [
            row | {"id": i}
            for i, row in enumerate(new_articles, max(a["id"] for a in articles) + 1)
        ],
        archive_news=to_records(
            run_sql(
                awkward_data,
                f"{maintain_sql.NEW_ARCHIVE_ROWS} UNION ALL FROM archive_news",
            )
        ),
    )
    reference_specs = {
        "stock_prices": (features_sql.STOCK_FEATURES, "close_ma_30", "ewm_return_26"),
        "market_indicators": (
            features_sql.INDICATOR_FEATURES,
            "indicator_ma_30",
            "indicator_ewm_12",
        ),
        "news_articles": (
            features_sql.ARTICLE_FEATURES,
            "headline_len",
            "daily_article_count",
        ),
        "archive_news": (
            features_sql.ARCHIVE_FEATURES,
            "headline_len",
            "daily_article_count",
        ),
    }
    store = Store(spark, awkward_data, tmp_path / "store")

    for _ in range(2):
        summary_df = maintain.refresh_all_tables(spark, awkward_data, store.root)
        for table, (sql, level_col, signal_col) in reference_specs.items():
            expected_features = run_sql(merged_dir, sql)
            written_df = store.read_whole(table).where(
                "ticker IS NOT NULL" if table == "stock_prices" else "true"
            )
            assert_same_rows(
                written_df.select(*expected_features.schema.names), expected_features
            )
            last_id = max(row["id"] for row in read_records(awkward_data, table))
            assert_same_rows(
                summary_df.where(col("table_name") == table),
                run_sql(
                    merged_dir,
                    f"""
                SELECT '{table}' AS table_name, t.date, count(*) AS row_count,
                    count(*) FILTER (id > {last_id}) AS inserted_rows, avg({level_col}) AS mean_level,
                    avg({signal_col}) AS mean_signal, count(*) - count({level_col}) AS null_levels
                FROM {table} t LEFT JOIN ({sql}) USING (id) WHERE t.date IS NOT NULL GROUP BY ALL""",
                ),
            )
    assert not store.read_whole("rejected_payloads").isEmpty()


def test_rebuild_encodings_replaces_legacy_flags_with_observed_categories(
    spark, tmp_path
):
    store = Store(
        spark,
        append_to_tables(tmp_path, stock_prices=[{"id": 1, "date": day("2021-07-05")}]),
        tmp_path,
    )
    old_flags = dict.fromkeys(
        ["is_holiday", "is_monday", "is_july", "is_q3", "is_mine"], lit(7)
    )
    store.replace(
        "stock_prices",
        store.read("stock_prices").select("id", "date").withColumns(old_flags),
    )

    result_row = features.rebuild_encodings(spark, tmp_path, tmp_path).first()

    new_flags = dict.fromkeys(
        ["is_holiday", "day_name_monday", "month_name_july", "quarter_3"], 1
    )
    assert to_records(store.read_whole("stock_prices")) == [
        {"id": 1, "date": day("2021-07-05"), "is_mine": 7, **new_flags}
    ]
    assert (len(result_row), sum(result_row[2:])) == (26, 4)
