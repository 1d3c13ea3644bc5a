"""Tests that window results over long series do not depend on how the series are sliced."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import to_dataframe, assert_same_rows, column, day
from tickerloom.operators import price_features
from tickerloom.operators.interpolate import interpolate
from tickerloom.operators.numbering import number_rows
from tickerloom.operators.series import Series
from tickerloom.operators.weighted_mean import memory, add_ewma
from tickerloom.runtime import materialize


@pytest.fixture(scope="module")
def long_series() -> pd.DataFrame:
    """Build a long, date-skewed series with a long run of nulls, a null-key series and a short series."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"key": ["hot"] * 20_000 + [None] * 4_000 + ["short"] * 30})
    pdf["id"] = rng.permutation(len(pdf))
    pdf["date"] = [
        day("2020-01-01", int(n)) for n in rng.choice([0, 1, 1, 1, 1, 2, 3], len(pdf))
    ]
    pdf = pdf.sort_values(["key", "date", "id"], ignore_index=True)
    null_mask = (rng.random(len(pdf)) < 0.02) | pdf.index.isin(range(4_000, 14_000))
    return pdf.assign(x=np.where(null_mask, np.nan, rng.normal(size=len(pdf))))


@pytest.fixture(params=["whole", "cut"])
def rows(request, spark, long_series):
    if request.param == "cut":
        request.getfixturevalue("as_if_large")
    shuffled = pa.Table.from_pandas(
        long_series.sample(frac=1, random_state=1), preserve_index=False
    )
    return materialize(spark.createDataFrame(shuffled))


def make_bars(spark, closes, table="stock_prices", **keys):
    records = [
        {"id": i, "date": day("2020-01-01", i), "close": close, **keys}
        for i, close in enumerate(closes)
    ]
    return to_dataframe(spark, table, records)


def test_window_functions_match_pandas(rows, long_series):
    series = Series.of(rows, ["key"], lookback=30)
    series = series.with_columns(
        lag=series.lag("x", 30),
        mean=series.trailing("avg", "x", 30),
        place=series.position(),
    )
    result_df = series.with_nearest({"before": "x"}, {"after": "x"}).finish()

    x = long_series.groupby("key", dropna=False).x
    assert_same_rows(
        result_df,
        long_series.assign(
            lag=x.shift(30),
            mean=x.transform(lambda values: values.rolling(30, closed="left").mean()),
            place=x.cumcount() + 1,
            before=x.transform(lambda values: values.ffill().shift()),
            after=x.transform(lambda values: values.bfill().shift(-1)),
        ),
    )


@pytest.mark.parametrize(
    "spans",
    [{"fast": 12, "slow": 26}, {"fast": 1.5, "slow": 40}],
    ids=["close", "far apart"],
)
def test_ewma_matches_pandas_on_long_series_with_long_gaps(rows, long_series, spans):
    series = Series.of(rows, ["key"], lookback=memory(spans.values()))

    x = long_series.groupby("key", dropna=False).x
    expected = {
        name: x.transform(lambda v, span=span: v.ewm(span=span).mean().shift())
        for name, span in spans.items()
    }
    assert_same_rows(
        add_ewma(series, "x", spans).finish(),
        long_series.assign(**expected),
        tolerance=1e-12,
    )


def test_interpolation_spans_all_null_slices(rows, long_series):
    interpolated = long_series.groupby("key").x.transform(
        pd.Series.interpolate, limit_direction="both"
    )
    assert_same_rows(
        interpolate(rows, ["x"], ["key"]),
        long_series.assign(x=long_series.x.fillna(interpolated)),
    )


@pytest.mark.parametrize("null_share", [0.1, 0.5, 0.95])
def test_interpolation_fills_gaps_at_slice_boundaries(spark, as_if_large, null_share):
    rng = np.random.default_rng(4)
    values = pd.DataFrame(rng.normal(size=(1000, 2)), columns=["x", "y"]).mask(
        rng.random((1000, 2)) < null_share
    )
    sort_keys = {"id": range(1000), "date": day("2020-01-01")}
    df = spark.createDataFrame(pa.Table.from_pandas(values.assign(**sort_keys)))

    assert_same_rows(
        interpolate(df, ["x", "y"], []),
        values.interpolate(limit_direction="both").assign(**sort_keys),
    )


def test_skewed_series_is_split_into_small_window_partitions(spark):
    df = spark.range(1_200_000).selectExpr(
        "id", "DATE '2020-01-01' AS date", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    partition_sizes = (
        Series.of(df, ["key"], lookback=30)
        .rows.groupBy("key", "_slice")
        .count()
        .toPandas()
    )

    assert partition_sizes["count"].max() < df.count() / 12
    assert partition_sizes[partition_sizes.key >= 0].key.is_unique


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_number_rows_assigns_consecutive_ids_in_sort_order(spark, as_if_large, count):
    df = spark.range(count).selectExpr(
        "id AS key", "array(NULL, '', 'é', 'z', '😀', 'ｚ')[int(id % 6)] AS name"
    )
    numbered_rows = sorted(
        number_rows(df, ["name", "key"], after=2**40).collect(), key=lambda row: row.id
    )

    assert [row.id - 2**40 for row in numbered_rows] == list(range(1, count + 1))
    assert [row.key for row in numbered_rows] == [
        row.key for row in df.orderBy("name", "key").collect()
    ]


def test_returns_are_null_across_gaps_unless_forward_filled(spark):
    bars_df = make_bars(spark, [100.0, None, 110.0, 99.0, 0.0, 5.0], ticker="A")

    unfilled_df = price_features.add_price_features(bars_df, ["daily_return"])
    assert column(unfilled_df, "daily_return") == pytest.approx(
        [None, None, None, -0.1, -1, None]
    )
    forward_filled_df = price_features.add_forward_filled_changes(bars_df)
    assert column(forward_filled_df, "daily_return") == pytest.approx(
        [None, 0, 0.1, -0.1, -1, None]
    )


@pytest.mark.parametrize(("statistic", "value"), [("avg", 1.0), ("stddev_samp", 0.0)])
def test_indicator_volatility_uses_configured_statistic(spark, statistic, value):
    doubling_df = make_bars(
        spark, [2.0**i for i in range(9)], "market_indicators", indicator="I"
    )
    features_df = price_features.add_indicator_features(
        doubling_df, volatility=statistic
    )
    assert column(features_df, "indicator_vol_7d") == [None] * 8 + [value]
