"""Linear forecasts of a stock's next return, with out-of-sample evaluation."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_from_unix_date,
    exp,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    trunc,
    unix_date,
)

from tickerloom.defaults import RETURN_LAGS
from tickerloom.operators.daily_bars import date_window, add_returns
from tickerloom.operators.least_squares import (
    LinearModel,
    RegressionSpec,
    fit_all,
    solve,
)
from tickerloom.runtime import register_pickle_by_value, create_small_dataframe

register_pickle_by_value(__name__)

TARGET = "daily_return"
LAGGED_RETURNS = tuple(f"return_lag_{lag}d" for lag in RETURN_LAGS)
MIN_TRAIN_EXAMPLES = 50
# Keeps probabilities strictly between 0 and 1, so that the log loss is finite.
MAX_LOGIT = 30.0


def build_examples(closes: DataFrame, **features: Column) -> DataFrame:
    """Add lagged returns and ``features`` to each daily close that has a return, filling null features with 0."""
    lag_features = {
        name: F.lag(TARGET, lag).over(date_window())
        for name, lag in zip(LAGGED_RETURNS, RETURN_LAGS)
    }
    features = {**lag_features, **features}
    return (
        add_returns(closes)
        .withColumns(features)
        .where(col(TARGET).isNotNull())
        .fillna(0, list(features))
    )


def error_metrics(actual: str, predicted: str) -> list[Column]:
    """Return aggregate expressions for RMSE, MAE and the RMSE of a zero-return baseline."""
    return [
        expr(f"sqrt(avg(pow({actual} - {predicted}, 2))) AS rmse"),
        expr(f"avg(abs({actual} - {predicted})) AS mae"),
        expr(f"sqrt(avg(pow({actual}, 2))) AS zero_rmse"),
    ]


def fit_direction_model(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label. The model predicts log odds; see :func:`probability`."""
    row_count, positive_count = train_df.selectExpr(
        "count(*)", f"count_if({label} = 1)"
    ).first()
    if positive_count in (0, row_count):
        return LinearModel(
            label,
            float(
                np.log((positive_count + 1e-3) / (row_count - positive_count + 1e-3))
            ),
            {},
        )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(labelCol=label, family="binomial").fit(assembled_df)
    return LinearModel(
        label,
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist())),
    )


def probability(model: LinearModel) -> Column:
    logit = least(greatest(model.prediction(), lit(-MAX_LOGIT)), lit(MAX_LOGIT))
    return 1 / (1 + exp(-logit))


def fit_per_ticker(
    df: DataFrame,
    cutoff: datetime.date | None,
    features: Sequence[str] = LAGGED_RETURNS,
) -> DataFrame:
    """Return a fitted model and its error metrics for each ticker with enough training examples.

    A ticker has at most one example per calendar day, so it can be fitted in a single task.
    """
    split_df = df.select(
        "ticker", *features, TARGET, (col("date") <= lit(cutoff)).alias("is_train")
    )
    schema = (
        "ticker string, intercept double, weights array<double>, train_rows bigint, test_rows bigint,"
        " train_rmse double, test_rmse double, zero_rmse double"
    )
    models_df = split_df.groupBy("ticker").applyInArrow(
        lambda table: _fit_ticker(table, features), schema
    )
    weight_map = map_from_arrays(array(*map(lit, features)), "weights")
    return models_df.where(col("train_rows") >= MIN_TRAIN_EXAMPLES).withColumn(
        "weights", weight_map
    )


def evaluate_walk_forward(
    df: DataFrame, features: Sequence[str] = LAGGED_RETURNS
) -> DataFrame:
    """Compute each quarter's error metrics using a model trained on all earlier examples.

    The examples are reduced to per-quarter QR factors once, and every fit reuses those factors.
    """
    spark = df.sparkSession
    df = df.withColumn("quarter", unix_date(trunc("date", "quarter")))
    quarter_counts = dict(sorted(df.groupBy("quarter").count().collect()))
    train_counts = dict(
        zip(quarter_counts, accumulate(quarter_counts.values(), initial=0))
    )
    quarters = [
        quarter
        for quarter, count in train_counts.items()
        if count >= MIN_TRAIN_EXAMPLES
    ]
    models = fit_all(
        df,
        [RegressionSpec(TARGET, features, quarter) for quarter in quarters],
        group="quarter",
    )
    model_records = [
        {
            "quarter": quarter,
            "train_rows": train_counts[quarter],
            "weights": [model.intercept, *model.weights.values()],
        }
        for quarter, model in zip(quarters, models)
    ]

    models_df = create_small_dataframe(
        spark, model_records, "quarter int, train_rows bigint, weights array<double>"
    )
    prediction_expr = " + ".join(
        f"weights[{i}] * {term}" for i, term in enumerate(["1", *features])
    )
    return (
        df.join(broadcast(models_df), "quarter")
        .withColumn("predicted", expr(prediction_expr))
        .groupBy(date_from_unix_date("quarter").alias("quarter_start"), "train_rows")
        .agg(F.count("*").alias("test_rows"), *error_metrics(TARGET, "predicted"))
    )


def _fit_ticker(table: pa.Table, features: Sequence[str]) -> pa.Table:
    matrix = np.column_stack(
        [np.ones(len(table)), *(table[name] for name in (*features, TARGET))]
    )
    is_train = table["is_train"].to_numpy()
    intercept, *weights = solve(matrix[is_train])
    actual = matrix[:, -1]
    residuals = actual - intercept - matrix[:, 1:-1] @ weights

    def root_mean_square(values: np.ndarray) -> pa.Array:
        return pa.array(
            [np.sqrt(np.mean(values**2)) if len(values) else None], pa.float64()
        )

    return pa.table(
        {
            "ticker": table["ticker"][:1],
            "intercept": [intercept],
            "weights": [weights],
            "train_rows": [is_train.sum()],
            "test_rows": [(~is_train).sum()],
            "train_rmse": root_mean_square(residuals[is_train]),
            "test_rmse": root_mean_square(residuals[~is_train]),
            "zero_rmse": root_mean_square(actual[~is_train]),
        }
    )
