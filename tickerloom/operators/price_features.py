"""Feature engineering for daily OHLCV bars.

A series is one symbol's rows ordered by date, then id. Lags and windows count rows, not days.
Rolling statistics exclude the current row to avoid leakage. Division by zero returns null, and
all features are null for rows with a null series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickerloom.defaults import RETURN_LAGS
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.columns import select_columns
from tickerloom.operators.encoding import DATE_FEATURES, add_date_features
from tickerloom.operators.series import BY_DATE, Series
from tickerloom.operators.weighted_mean import memory, add_ewma
from tickerloom.runtime import materialize
from tickerloom.schemas import BAR_VALUE_COLUMNS

WINDOWS = (7, 14, 30)
SPANS = (12, 26)
INDICATOR_LAGS = (1, 5, 10)
INDICATOR_SPAN = 12
# Added to price denominators to avoid division by zero.
EPSILON = "1e-8D"

# Feature columns in table order. Imputation fills them in this order, so it affects results.
PRICE_FEATURES = (
    "daily_return",
    "log_return",
    "price_range",
    "gap",
    "volume_change",
    "volume_ma_7",
    "volume_ratio",
    *(f"return_lag_{lag}d" for lag in RETURN_LAGS),
    *(f"volatility_{window}d" for window in WINDOWS),
    *(f"close_ma_{window}" for window in WINDOWS),
    *(f"close_ma_ratio_{window}" for window in WINDOWS),
    *(f"ewm_return_{span}" for span in SPANS),
    "high_low_ratio",
    "close_open_ratio",
)
STOCK_FEATURES = (*PRICE_FEATURES, *DATE_FEATURES)
INDICATOR_FEATURES = (
    "indicator_return",
    "indicator_log_return",
    *(f"indicator_lag_{lag}d" for lag in INDICATOR_LAGS),
    "indicator_vol_7d",
    "indicator_ma_7",
    "indicator_ma_30",
    "indicator_ma_ratio",
    "indicator_ewm_12",
)


def add_stock_features(bars: DataFrame, for_reuse: bool = False) -> DataFrame:
    """Add all price, volume and date features for the stock table.

    If ``for_reuse`` is set, materialize the date features per day and the other features per bar.
    """
    price_df = add_price_features(bars)
    features_df = add_date_features(
        materialize(price_df) if for_reuse else price_df,
        dates=bars,
        for_reuse=for_reuse,
    )
    return select_columns(features_df, [*bars.columns, *STOCK_FEATURES])


def add_price_features(
    bars: DataFrame,
    features: Sequence[str] = PRICE_FEATURES,
    key: str = "ticker",
    reached_by: str | None = None,
) -> DataFrame:
    """Add the selected price and volume features in one shuffle. Catalyst prunes the unused ones.

    ``reached_by`` names a boolean column that flags changed bars. If it is set, return only the
    rows whose features may depend on a changed bar.
    """
    spans = {
        f"ewm_return_{span}": span for span in SPANS if f"ewm_return_{span}" in features
    }
    lookback = 1 + (memory(spans.values()) if spans else max(WINDOWS))
    series = _add_valid_value_columns(Series.of(bars, [key], lookback=lookback), key)

    series = series.with_columns(
        _close_before=series.lag("_close"),
        _volume_before=series.lag("_volume"),
        volume_ma_7=series.trailing("avg", "_volume", 7),
        **{f"close_ma_{n}": series.trailing("avg", "_close", n) for n in WINDOWS},
    )
    series = series.with_columns(
        daily_return=_pct_change("_close", "_close_before"),
        log_return="ln(try_divide(_close, _close_before))",
        gap="try_divide(_open - _close_before, _close_before)",
        volume_change=_pct_change("_volume", "_volume_before"),
        volume_ratio="try_divide(_volume, volume_ma_7 + 1)",
        price_range="try_divide(_high - _low, _close)",
        high_low_ratio=safe_ratio("_high", "_low"),
        close_open_ratio=safe_ratio("_close", "_open"),
        **{
            f"close_ma_ratio_{n}": safe_ratio("_close", f"close_ma_{n}")
            for n in WINDOWS
        },
    )
    series = series.with_columns(
        **{f"return_lag_{n}d": series.lag("daily_return", n) for n in RETURN_LAGS},
        **{
            f"volatility_{n}d": series.trailing("stddev_samp", "daily_return", n)
            for n in WINDOWS
        },
    )
    if spans:
        series = add_ewma(series, "daily_return", spans)
    lookback_window = series.over(f"ROWS {lookback} PRECEDING")
    series = series.with_columns(
        reached=f"bool_or({reached_by}) {lookback_window}" if reached_by else "true"
    )
    return select_columns(series.finish().where("reached"), [*bars.columns, *features])


def add_indicator_features(
    bars: DataFrame,
    key: str = "indicator",
    volatility: str = "avg",
    for_reuse: bool = False,
) -> DataFrame:
    """Add returns, lags, moving averages and an EWMA of returns, based on each indicator's close.

    ``indicator_vol_7d`` defaults to the mean of the previous seven returns, which is what existing
    models were trained on. Pass ``volatility="stddev_samp"`` to use their standard deviation.
    If ``for_reuse`` is set, materialize the result.
    """
    series = _add_valid_value_columns(
        Series.of(bars, [key], lookback=1 + memory([INDICATOR_SPAN])), key
    )
    series = series.with_columns(
        **{f"indicator_lag_{n}d": series.lag("_close", n) for n in INDICATOR_LAGS},
        **{f"indicator_ma_{n}": series.trailing("avg", "_close", n) for n in (7, 30)},
    )
    series = series.with_columns(
        indicator_return=_pct_change("_close", "indicator_lag_1d"),
        indicator_log_return="ln(try_divide(_close, indicator_lag_1d))",
        indicator_ma_ratio=safe_ratio("_close", "indicator_ma_7"),
    )
    series = series.with_columns(
        indicator_vol_7d=series.trailing(volatility, "indicator_return", 7)
    )
    series = add_ewma(series, "indicator_return", {"indicator_ewm_12": INDICATOR_SPAN})
    features_df = select_columns(series.finish(), [*bars.columns, *INDICATOR_FEATURES])
    return materialize(features_df) if for_reuse else features_df


def add_legacy_ewma(bars: DataFrame, key: str = "indicator") -> DataFrame:
    """Add the legacy ``indicator_ewm_12``, whose EWMA state is not reset between series.

    All series are treated as one sequence ordered by key; only the returns respect series boundaries.
    """
    keyed_df = bars.where(col(key).isNotNull())
    series = Series.of(
        keyed_df, (), (key, *BY_DATE), lookback=2 + memory([INDICATOR_SPAN])
    )
    previous_return = _pct_change(series.lag("_close"), series.lag("_close", 2))
    series = _add_valid_value_columns(series, key).with_columns(
        _last_return=f"CASE WHEN {series.lag(key, 2)} = {key} THEN {previous_return} END"
    )
    spans = {"indicator_ewm_12": INDICATOR_SPAN}
    return add_ewma(series, "_last_return", spans, include_current=True).finish()


def add_forward_filled_changes(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Add the daily return and volume change, forward-filling missing close and volume values."""
    series = _add_valid_value_columns(Series.of(bars, [key]), key)
    series = series.with_nearest(
        {"_close_before": "_close", "_volume_before": "_volume"}
    )
    series = series.with_columns(
        padded_close="coalesce(_close, _close_before)",
        padded_volume="coalesce(_volume, _volume_before)",
    )
    return series.with_columns(
        daily_return=_pct_change("padded_close", "_close_before"),
        volume_change=_pct_change("padded_volume", "_volume_before"),
    ).finish()


def safe_ratio(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator} + {EPSILON})"


def _pct_change(current: str, previous: str) -> str:
    return f"try_divide({current}, {previous}) - 1"


def _add_valid_value_columns(series: Series, key: str) -> Series:
    """Copy valid values into temporary columns ``_open`` to ``_volume``, leaving the originals unchanged."""
    has_key = col(key).isNotNull()
    return series.with_columns(
        **{
            f"_{name}": (
                when(has_key, finite_or_null(name))
                if name in series.input_columns
                else "double(NULL)"
            )
            for name in BAR_VALUE_COLUMNS
        }
    )
