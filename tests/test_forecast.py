"""Tests that compare forecasts with reference models fitted on in-memory pandas DataFrames."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force.fitting import fit_least_squares
from tests.support import assert_same_rows, day, append_to_tables, run_sql
from tickerloom.operators.forecast import probability
from tickerloom.operators.least_squares import LinearModel
from tickerloom.plans import forecast
from tickerloom.plans.common_sql import SPLIT, daily_bars
from tickerloom.sources.store import Store

LAG_COLUMNS = [f"return_lag_{n}d" for n in (1, 2, 3, 5, 10)]
EXAMPLES_SQL = f"""
WITH bars AS (
    SELECT ticker, date, daily_return AS actual, {SPLIT} AS split, lag(date) OVER series AS previous,
        {", ".join(f"coalesce(lag(daily_return, {n}) OVER series, 0) AS return_lag_{n}d" for n in (1, 2, 3, 5, 10))}
    FROM {daily_bars()} WINDOW series AS (PARTITION BY ticker ORDER BY date))
SELECT *, date_trunc('quarter', date)::DATE AS quarter_start,
    (SELECT ln(1 + count(*)) FROM archive_news n WHERE n.ticker = b.ticker AND n.date = previous) AS news_volume,
    (SELECT coalesce(last(close ORDER BY m.date, id), 0) FROM market_indicators m
        WHERE indicator = 'Fear_Gauge' AND isfinite(close) AND m.date < b.date) AS fear
FROM bars b WHERE actual IS NOT NULL
"""


@pytest.fixture
def examples(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, EXAMPLES_SQL).to_pandas()


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def test_pooled_forecast_and_saved_model_match_least_squares(
    spark, data_dir, examples, tmp_path
):
    scored_df = forecast.next_return_forecast(spark, data_dir, tmp_path)

    test = examples.query("split == 'test'")
    predict = fit_least_squares(
        examples.query("split == 'train'"), [*LAG_COLUMNS, "news_volume"], "actual"
    )
    expected = test.assign(predicted=predict(test))[scored_df.columns]
    assert_same_rows(scored_df, expected)

    store = Store(spark, data_dir, tmp_path)
    model = LinearModel.from_table(store.read_whole("return_model"))
    assert_same_rows(
        spark.createDataFrame(test).withColumn("predicted", model.prediction())[
            scored_df.columns
        ],
        expected,
    )
    metrics = store.read_whole("return_model_test_measures").first()
    assert (metrics.rmse, metrics.zero_rmse) == pytest.approx(
        (rms(test.actual - predict(test)), rms(test.actual))
    )


def test_fits_and_saves_one_model_per_ticker(spark, data_dir, examples, tmp_path):
    metrics_df = forecast.per_ticker_forecast(spark, data_dir, tmp_path)

    saved_models = {
        row.ticker: row
        for row in Store(spark, data_dir, tmp_path)
        .read_whole("ticker_models")
        .collect()
    }
    expected = []
    for ticker, rows in examples.groupby("ticker"):
        train = rows.query("split == 'train'")
        test = rows.query("split == 'test'")
        if len(train) >= 50 and len(test):
            predict = fit_least_squares(train, LAG_COLUMNS, "actual")
            model = saved_models[ticker]
            predictions = model.intercept + test[LAG_COLUMNS] @ pd.Series(model.weights)
            np.testing.assert_allclose(predictions, predict(test), atol=1e-9)
            expected.append(
                {
                    "ticker": ticker,
                    "train_rows": len(train),
                    "test_rows": len(test),
                    "zero_rmse": rms(test.actual),
                    "train_rmse": rms(train.actual - predict(train)),
                    "test_rmse": rms(test.actual - predict(test)),
                }
            )
    assert expected
    assert_same_rows(metrics_df, expected)


def test_walk_forward_backtest_trains_on_all_prior_quarters(spark, data_dir, examples):
    expected = []
    for quarter_start, test in examples.groupby("quarter_start"):
        train = examples[examples.date < quarter_start]
        if len(train) >= 50:
            errors = test.actual - fit_least_squares(train, LAG_COLUMNS, "actual")(test)
            expected.append(
                {
                    "quarter_start": quarter_start,
                    "train_rows": len(train),
                    "test_rows": len(test),
                    "rmse": rms(errors),
                    "mae": errors.abs().mean(),
                    "zero_rmse": rms(test.actual),
                }
            )
    assert expected
    assert_same_rows(forecast.walk_forward_backtest(spark, data_dir), expected)


def test_direction_model_matches_newtons_method_and_is_saved(
    spark, data_dir, examples, tmp_path
):
    x = examples[[*LAG_COLUMNS, "fear"]].assign(one=1).to_numpy(float)
    y = (examples.actual > 0).to_numpy(int)
    is_train = (examples.split == "train").to_numpy()
    weights = np.zeros(7)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p) * is_train) @ x, x.T @ ((y - p) * is_train)
        )

    scored_df = forecast.return_direction_model(spark, data_dir, tmp_path)
    assert_same_rows(
        scored_df,
        examples.assign(went_up=y, probability=p)[~is_train][scored_df.columns],
        tolerance=1e-3,
    )
    model = LinearModel.from_table(
        Store(spark, data_dir, tmp_path).read_whole("direction_model")
    )
    rescored_df = spark.createDataFrame(
        examples.assign(went_up=y)[~is_train]
    ).withColumn("probability", probability(model))
    assert_same_rows(rescored_df[scored_df.columns], scored_df)


@pytest.mark.parametrize("first_day", [0, 17], ids=["only rises", "no train examples"])
def test_predictions_are_finite_with_degenerate_training_data(
    spark, tmp_path, first_day
):
    bars = [
        {
            "id": i,
            "date": day("2020-01-01", i),
            "close": 1.0 + i,
            "ticker": "UP" if i >= first_day else None,
        }
        for i in range(20)
    ]
    folder = append_to_tables(
        tmp_path, stock_prices=bars, market_indicators=[], archive_news=[]
    )

    assert [
        0 < row.probability < 1
        for row in forecast.return_direction_model(spark, folder).collect()
    ] == [True] * 2
    assert [
        np.isfinite(row.predicted)
        for row in forecast.next_return_forecast(spark, folder).collect()
    ] == [True] * 2
