"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, day, append_to_tables
from tickerloom.operators.articles import build_daily_keyword_series
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.series import Series
from tickerloom.plans import features, news, research
from tickerloom.sources.store import read_table


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        features.stock_returns,
        features.stock_rolling_stats,
        features.stock_ewm_returns,
        features.padded_returns,
    ],
)
def test_price_features_use_one_shuffle_one_sort_and_no_python_udfs(spark, folder, job):
    plan = get_physical_plan(job(spark, folder))

    assert (
        plan.count("Exchange hashpartitioning(ticker"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (1, 1, 1)
    assert "Python" not in plan and "company" not in plan
    assert "PushedFilters: [IsNotNull(ticker)]" in plan


def test_dedup_uses_partial_aggregation_before_shuffle(spark, folder):
    plan = get_physical_plan(news.dedup_articles(spark, folder))
    assert re.search(
        r"Exchange hashpartitioning\(fingerprint.*\n.*partial_min_by", plan
    )


def test_forward_returns_plan_prunes_headline_column(spark, folder):
    assert "headline" not in get_physical_plan(
        research.headline_forward_returns(spark, folder)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_join_uses_broadcast_for_skewed_key(spark, configure, as_if_large, how):
    fact_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")

    joined_df = lookup_join(fact_df, lookup_df, ["key"], how)

    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_key_skewed_on_both_sides_is_spread_across_tasks(
    spark, configure, as_if_large, how
):
    configure("spark.sql.adaptive.enabled", False)
    fact_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id, 7) AS key")
    lookup_df = spark.range(100).selectExpr("if(id < 20, 7, id) AS key", "id AS value")

    joined_df = lookup_join(fact_df, lookup_df, ["key"], how, unique=False)

    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 7")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_outlier_date_causes_no_partition_skew_or_oversized_broadcast(spark, tmp_path):
    articles = [
        {"id": i, "date": day("2021-01-01", i), "headline": "gpu " * i}
        for i in range(5)
    ]
    bars = [
        {"id": i, "date": day("2021-01-01", i), "ticker": "A", "close": 1.0 + i * i}
        for i in range(8)
    ]
    input_dir = append_to_tables(
        tmp_path,
        news_articles=[*articles, {"date": day("9999-12-31")}],
        stock_prices=bars,
        companies=[],
    )

    correlations_df = research.keyword_sector_lag_correlation(spark, input_dir, ["gpu"])
    assert "sequence" not in get_physical_plan(correlations_df)
    assert correlations_df.where("lag_days = 0").first().pair_count == 7

    daily_df = build_daily_keyword_series(
        read_table(spark, input_dir, "news_articles"), ["gpu"]
    )
    sizes = [
        row["count"] for row in daily_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(sizes) == (day("9999-12-31") - day("2020-12-31")).days
        and max(sizes) < sum(sizes) / 4
    )


def test_plan_stays_small_with_thousands_of_slices(spark, configure, as_if_large):
    configure("spark.sql.shuffle.partitions", 500)
    series = Series.of(spark.range(100_000), (), ["id"])
    configure("spark.sql.shuffle.partitions", 8)

    numbered_df = series.with_columns(place=series.position(), slice="_slice").finish()

    assert len(get_physical_plan(numbered_df)) < 20_000
    mismatch_count, slice_count = numbered_df.selectExpr(
        "count_if(place != id + 1)", "count(DISTINCT slice)"
    ).first()
    assert mismatch_count == 0 and slice_count > 2000
