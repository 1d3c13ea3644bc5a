"""Tests for imputation and scaling, covering pandas parity and boundary conditions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from tests.brute_force import fitting
from tests.support import assert_same_rows, column, day, append_to_tables, to_records
from tickerloom import schemas
from tickerloom.operators.impute import Imputer
from tickerloom.operators.preprocess import Preprocessor
from tickerloom.operators.scaling import ScaleParams, Scaler
from tickerloom.operators.split import cutoff_date
from tickerloom.plans import preprocess
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.sources.store import Store

NON_CLOSE_COLUMNS = ["open", "high", "low", "volume"]


def make_random_table(rows: int, **null_counts: int) -> pd.DataFrame:
    """Generate training rows for one series with correlated columns, each with the given number of nulls."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "id": range(rows),
            "date": [day("2020-01-01", i) for i in range(rows)],
            "split": "train",
        }
    )
    common_factor = rng.normal(size=rows)
    for name, count in null_counts.items():
        pdf[name] = np.where(
            rng.permutation(rows) < count, np.nan, common_factor + rng.normal(size=rows)
        )
    return pdf


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (preprocess.preprocess_stock_prices, "stock_prices"),
        (preprocess.preprocess_market_indicators, "market_indicators"),
        (preprocess.preprocess_news_articles, "news_articles"),
    ],
    ids=["stocks", "indicators", "articles"],
)
def test_model_ready_tables_match_pandas(spark, data_dir, tmp_path, job, table):
    result_df = job(spark, data_dir, tmp_path)

    expected, dropped_columns = fitting.preprocess_table(data_dir, table)
    assert_same_rows(result_df, expected[result_df.columns], tolerance=1e-6)
    written_df = Store(spark, data_dir, tmp_path).read_whole(f"test_{table}")
    assert written_df.columns == list(
        expected.columns.drop(["split", *dropped_columns])
    )
    fit_report = {
        row.column_name: row
        for row in Store(spark, data_dir, tmp_path).read_whole(f"fit_{table}").collect()
    }
    assert [name for name, row in fit_report.items() if row.route == "dropped"] == list(
        dropped_columns
    )
    assert {row.train_rows for row in fit_report.values()} == {
        (expected.split == "train").sum()
    }
    scaled_columns = {*fitting.ROBUST_COLUMNS, *fitting.STANDARD_COLUMNS} & set(
        written_df.columns
    )
    assert {name for name, row in fit_report.items() if row.divisor} == scaled_columns


def test_preprocess_all_tables_summarizes_written_tables(spark, awkward_data):
    summaries = {
        row.table_name: row
        for row in preprocess.preprocess_all_tables(spark, awkward_data).collect()
    }

    assert summaries["train_market_indicators"].dropped_columns.startswith("volume")
    for table in schemas.DATED_TABLES:
        preprocessed_pdf, dropped_columns = fitting.preprocess_table(
            awkward_data, table
        )
        for split, pdf in preprocessed_pdf.groupby("split"):
            null_count = (
                pdf.drop(columns=dropped_columns)
                .select_dtypes("number")
                .isna()
                .sum()
                .sum()
            )
            expected = (
                len(pdf),
                pdf.date.min(),
                pdf.date.max(),
                null_count,
                ",".join(dropped_columns),
            )
            assert summaries[f"{split}_{table}"][2:] == expected


def test_chained_impute_matches_pandas(spark, data_dir):
    imputed_df = preprocess.chained_impute(spark, data_dir)
    expected, _ = fitting.impute_nulls(
        fitting.load_features_with_split(data_dir, "stock_prices"),
        list(BAR_VALUE_COLUMNS),
        "ticker",
    )
    assert_same_rows(imputed_df, expected[imputed_df.columns], tolerance=1e-6)


def test_regression_impute_and_backtest_match_numpy(spark, data_dir):
    bars = fitting.load_features_with_split(data_dir, "stock_prices")
    predict = fitting.fit_least_squares(
        bars.query("split == 'train'").dropna(subset="close"),
        NON_CLOSE_COLUMNS,
        "close",
    )

    df = preprocess.regression_impute(spark, data_dir)
    assert_same_rows(
        df,
        bars.assign(imputed=bars.close.isna(), close=bars.close.fillna(predict(bars)))[
            df.columns
        ],
    )

    expected = []
    for ticker, series in bars.query("split == 'test'").groupby("ticker"):
        observed = series.reset_index(drop=True).dropna(subset="close")
        scored = observed.iloc[1:-1]
        interpolated = [
            np.interp(idx, observed.index.drop(idx), observed.close.drop(idx))
            for idx in scored.index
        ]
        if interpolated:
            expected.append(
                {
                    "ticker": ticker,
                    "scored_rows": len(scored),
                    "regression_mae": (predict(scored) - scored.close).abs().mean(),
                    "interpolation_mae": (scored.close - interpolated).abs().mean(),
                }
            )
    assert_same_rows(preprocess.imputation_backtest(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("rows", "nulls", "routes"),
    [
        (
            200,
            {"a": 100, "b": 101, "c": 0, "d": 0},
            {"a": "regression", "b": "dropped"},
        ),
        (100, {"a": 5, "b": 0, "c": 0}, {"a": "interpolation"}),
        (101, {"a": 5, "b": 0, "c": 0}, {"a": "regression"}),
        (300, {"a": 5, "b": 7}, {"a": "interpolation", "b": "interpolation"}),
        (
            150,
            {"a": 60, "b": 50, "c": 60, "d": 49},
            {"a": "interpolation", **dict.fromkeys("bcd", "regression")},
        ),
    ],
    ids=[
        "half is kept",
        "100 values predict nothing",
        "101 do",
        "one predictor",
        "fills make predictors",
    ],
)
def test_imputer_selects_strategy_per_column(spark, rows, nulls, routes):
    pdf = make_random_table(rows, **nulls)
    imputer = Imputer.fit(to_spark(spark, pdf), list(nulls), ["split"])

    assert {
        entry["column_name"]: entry["route"] for entry in imputer.report()
    } == routes
    expected, _ = fitting.impute_nulls(pdf, list(nulls), None)
    assert_same_rows(
        imputer.transform(to_spark(spark, pdf)), expected.drop(columns=imputer.dropped)
    )


def test_fit_has_no_leakage_from_test_period(spark):
    df = to_spark(
        spark,
        make_random_table(300, open=9, high=0, close=9, gap=9).drop(columns="split"),
    )
    cutoff = day("2020-01-01", 249)
    is_train = col("date") <= lit(cutoff)
    perturbed_df = df.withColumns(
        {
            "close": when(is_train, col("close")).otherwise(1e9),
            "high": when(is_train, col("high")),
        }
    )

    preprocessor, baseline_df = Preprocessor.fit_transform(df, cutoff)
    _, perturbed_result_df = Preprocessor.fit_transform(perturbed_df, cutoff)

    assert_same_rows(perturbed_result_df.where(is_train), baseline_df.where(is_train))
    assert perturbed_result_df.where("high IS NULL").count() == 50
    assert_same_rows(
        preprocessor.transform(df.where(~is_train)), baseline_df.where(~is_train)
    )


def test_empty_train_split_leaves_values_unchanged_and_preserves_schema(
    spark, tmp_path, caplog
):
    articles = [
        {"id": i, "date": day("2022-01-01"), "headline": text}
        for i, text in enumerate(["seven!!", None])
    ]
    input_dir = append_to_tables(
        tmp_path,
        stock_prices=[{"id": 1, "date": day("2020-01-01")}],
        news_articles=articles,
    )

    assert column(
        preprocess.preprocess_news_articles(spark, input_dir, input_dir), "headline_len"
    ) == [7.0, None]
    train_df, test_df = (
        Store(spark, input_dir, input_dir).read_whole(f"{split}_news_articles")
        for split in ("train", "test")
    )
    assert train_df.isEmpty() and train_df.dtypes == test_df.dtypes
    assert "neither filled nor scaled" in caplog.text


def test_cutoff_counts_distinct_dates(spark):
    def make_dates_df(count):
        return spark.range(2 * count).selectExpr(
            "date_add(DATE '2020-01-01', int(id / 2)) AS date"
        )

    assert [cutoff_date(make_dates_df(count)) for count in (20, 6, 0)] == [
        day("2020-01-18"),
        day("2020-01-06"),
        None,
    ]
    with pytest.raises(ValueError, match="train share"):
        cutoff_date(make_dates_df(20), train_share=1)


def test_scalers_on_known_values(spark):
    train_df = spark.sql(
        "SELECT explode(array(1, 2, 4, 10, NULL)) AS x, 0.1D AS constant, double(NULL) AS empty"
    )
    unit_scales = {"constant": ScaleParams(0.1, 1.0), "empty": ScaleParams(0.0, 1.0)}

    robust_scaler = Scaler.fit_robust(train_df, train_df.columns)
    assert robust_scaler.scales == {"x": ScaleParams(3.0, 3.75), **unit_scales}
    assert Scaler.fit_standard(train_df, train_df.columns).scales == {
        "x": ScaleParams(4.25, pytest.approx(3.491060)),
        **unit_scales,
    }
    assert Scaler.from_table(robust_scaler.to_table(spark)) == robust_scaler


def test_approximate_quartiles_are_within_rank_error(spark, data_dir, tmp_path):
    column_stats = to_records(preprocess.approx_robust_scale(spark, data_dir, tmp_path))

    bars = fitting.load_features_with_split(data_dir, "stock_prices")
    assert [stats["column_name"] for stats in column_stats] == list(BAR_VALUE_COLUMNS)
    for stats in column_stats:
        values = bars.loc[bars.split == "train", stats["column_name"]].dropna()
        assert (stats["value_count"], stats["divisor"]) == (
            len(values),
            stats["p75"] - stats["p25"],
        )
        for quantile, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            assert (values < stats[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= stats[name]).sum() >= (quantile - 0.001) * len(values) - 1
        bars[stats["column_name"]] = (
            bars[stats["column_name"]] - stats["median"]
        ) / stats["divisor"]
    for split, pdf in bars.groupby("split"):
        written_df = Store(spark, data_dir, tmp_path).read_whole(f"{split}_scaled_bars")
        assert_same_rows(written_df, pdf.drop(columns="split"))


def test_text_and_date_features_are_not_materialized_per_row_before_fitting(
    spark, awkward_data, monkeypatch
):
    written_column_sets = []
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer, path):
        original_parquet(writer, path)
        written_column_sets.append(set(writer._df.columns))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    monkeypatch.setattr(Imputer, "transform", lambda self, rows, for_reuse: rows)

    assert preprocess.preprocess_all_tables(spark, awkward_data).count() == 8

    assert any("daily_return" in columns for columns in written_column_sets)
    assert not any(
        "headline" in columns or {"id", "year"} <= columns
        for columns in written_column_sets
    )
