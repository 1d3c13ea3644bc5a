"""Baseline forecasting models, trained on data through the cutoff date and evaluated on later data.

Models are saved as tables; load one with ``LinearModel.from_table`` to score new bars.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lag, log1p

from tickerloom.operators import daily_bars, forecast
from tickerloom.operators.forecast import LAGGED_RETURNS, TARGET
from tickerloom.operators.least_squares import LinearModel, fit_linear
from tickerloom.operators.split import cutoff_date, held_out_rows, train_rows
from tickerloom.runtime import run_in_parallel, materialize
from tickerloom.sources.store import Store, read_table

log = logging.getLogger(__name__)


def next_return_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict each test bar's return from lagged returns and the previous bar's news volume."""
    store = Store(spark, data_dir, store_dir)
    bars = store.read("stock_prices")
    closes = daily_bars.add_headline_counts(
        daily_bars.daily_closes(bars), store.read("archive_news")
    )
    news_volume = log1p(lag("headline_count").over(daily_bars.date_window()))
    examples, cutoff = _materialize_with_cutoff(
        forecast.build_examples(closes, news_volume=news_volume), bars
    )

    model = fit_linear(
        train_rows(examples, cutoff), TARGET, [*LAGGED_RETURNS, "news_volume"]
    )
    predictions = held_out_rows(examples, cutoff).select(
        "ticker",
        "date",
        col(TARGET).alias("actual"),
        model.prediction().alias("predicted"),
    )
    _save_model(
        store,
        "return_model",
        model,
        predictions.select(*forecast.error_metrics("actual", "predicted")),
    )
    return predictions


def return_direction_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    fear_indicator: str = "Fear_Gauge",
) -> DataFrame:
    """Predict the probability that each test bar closes up, from lagged returns and the last known fear index level."""
    store = Store(spark, data_dir, store_dir)
    bars = store.read("stock_prices")
    fear_df = daily_bars.indicator_levels_as_of(
        bars, store.read("market_indicators"), {"fear": fear_indicator}, min_age=1
    )
    closes = daily_bars.daily_closes(bars).join(broadcast(fear_df), "date", "left")
    labelled_df = forecast.build_examples(
        closes, fear=col("fear"), went_up=(col(TARGET) > 0).cast("int")
    )
    examples, cutoff = _materialize_with_cutoff(labelled_df, bars)

    model = forecast.fit_direction_model(
        train_rows(examples, cutoff), [*LAGGED_RETURNS, "fear"], "went_up"
    )
    predictions = held_out_rows(examples, cutoff).select(
        "ticker", "date", "went_up", forecast.probability(model).alias("probability")
    )
    metrics_df = predictions.selectExpr(
        "-avg(ln(if(went_up = 1, probability, 1 - probability))) AS log_loss",
        "avg(int((probability > 0.5) = (went_up = 1))) AS accuracy",
    )
    _save_model(store, "direction_model", model, metrics_df)
    return predictions


def per_ticker_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save one model per ticker, and return error metrics for tickers with test rows."""
    store = Store(spark, data_dir, store_dir)
    bars = store.read("stock_prices")
    models = forecast.fit_per_ticker(
        forecast.build_examples(daily_bars.daily_closes(bars)), cutoff_date(bars)
    )
    return (
        store.replace("ticker_models", models)
        .where("test_rows > 0")
        .drop("intercept", "weights")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast errors by quarter, refitting on an expanding window of all prior data."""
    closes = daily_bars.daily_closes(read_table(spark, data_dir, "stock_prices"))
    return forecast.evaluate_walk_forward(materialize(forecast.build_examples(closes)))


def _materialize_with_cutoff(
    examples: DataFrame, bars: DataFrame
) -> tuple[DataFrame, datetime.date | None]:
    return tuple(
        run_in_parallel(
            bars.sparkSession, lambda: materialize(examples), lambda: cutoff_date(bars)
        )
    )


def _save_model(
    store: Store, name: str, model: LinearModel, metrics_df: DataFrame
) -> None:
    _, metrics_row = run_in_parallel(
        store.spark,
        lambda: store.replace(name, model.to_table(store.spark)),
        lambda: store.replace(f"{name}_test_measures", metrics_df).first(),
    )
    log.info("%s on the test period: %s", name, metrics_row.asDict())
