"""Centre and scale columns using statistics from the training period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from tickerloom.functions.names import quoted
from tickerloom.functions.numbers import to_sql_double
from tickerloom.operators.quantiles import exact_quantiles
from tickerloom.runtime import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)
# A spread this small relative to the centre is treated as floating-point noise in a constant column.
NOISE_TOLERANCE = 1e-14

# Heavy-tailed columns, scaled by median and interquartile range.
ROBUST_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "volatility_7d",
    "volatility_14d",
    "volatility_30d",
    "close_ma_7",
    "close_ma_14",
    "close_ma_30",
    "volume_ma_7",
    "volume_ratio",
    "volume_change",
    "high_low_ratio",
    "close_open_ratio",
    "indicator_vol_7d",
    "indicator_ma_7",
    "indicator_ma_30",
)
# Columns scaled by mean and standard deviation. Columns in neither list, such as flags, are not scaled.
STANDARD_COLUMNS = (
    "daily_return",
    "log_return",
    "price_range",
    "gap",
    "close_ma_ratio_7",
    "close_ma_ratio_14",
    "close_ma_ratio_30",
    "ewm_return_12",
    "ewm_return_26",
    "return_lag_1d",
    "return_lag_2d",
    "return_lag_3d",
    "return_lag_5d",
    "return_lag_10d",
    "indicator_return",
    "indicator_log_return",
    "indicator_lag_1d",
    "indicator_lag_5d",
    "indicator_lag_10d",
    "indicator_ma_ratio",
    "indicator_ewm_12",
    "headline_len",
    "daily_article_count",
    "daily_source_count",
)


@dataclass(frozen=True)
class ScaleParams:
    """Parameters for scaling ``x`` to ``(x - centre) / divisor``. The defaults leave values unchanged."""

    centre: float = 0.0
    divisor: float = 1.0

    @classmethod
    def of(cls, centre: float | None, spread: float | None) -> ScaleParams:
        """Build scale parameters. Constant columns are only centred; all-null columns are left unchanged."""
        if centre is None:
            return cls()
        return cls(centre, spread if spread > NOISE_TOLERANCE * abs(centre) else 1.0)

    @classmethod
    def of_quartiles(cls, quartiles: Sequence[float] | None) -> ScaleParams:
        return cls.of(quartiles[1], quartiles[2] - quartiles[0]) if quartiles else cls()


@dataclass(frozen=True)
class Scaler:
    scales: dict[str, ScaleParams]

    @classmethod
    def fit_robust(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler using the exact median and interquartile range."""
        quartiles = exact_quantiles(train_df, columns, QUARTILES)
        return cls(
            {name: ScaleParams.of_quartiles(quartiles.get(name)) for name in columns}
        )

    @classmethod
    def fit_standard(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler using the mean and population standard deviation."""
        if not columns:
            return cls({})
        agg_exprs = [
            f"array(avg({name}), stddev_pop({name}))" for name in map(quoted, columns)
        ]
        return cls(
            {
                c: ScaleParams.of(*stats)
                for c, stats in zip(columns, train_df.selectExpr(*agg_exprs).first())
            }
        )

    @classmethod
    def from_table(cls, params_df: DataFrame) -> Scaler:
        return cls(
            {
                row.column_name: ScaleParams(row.centre, row.divisor)
                for row in params_df.collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scale parameters to a DataFrame with one row per column."""
        records = [
            {"column_name": name, **vars(scale)} for name, scale in self.scales.items()
        ]
        return create_small_dataframe(
            spark, records, "column_name string, centre double, divisor double"
        )

    def __or__(self, other: Scaler) -> Scaler:
        return Scaler(self.scales | other.scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr(
                    f"({quoted(name)} - {to_sql_double(scale.centre)}) / {to_sql_double(scale.divisor)}"
                )
                for name, scale in self.scales.items()
            }
        )


def approximate_quartiles(
    train_df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> dict[str, tuple[int, list[float] | None]]:
    """Compute each column's non-null count and quartiles, accurate to ``rank_error``, in one pass."""
    accuracy = int(4 / rank_error)
    agg_exprs = (
        struct(count(c), percentile_approx(col(c).cast("double"), QUARTILES, accuracy))
        for c in columns
    )
    return {
        name: tuple(stats)
        for name, stats in zip(columns, train_df.select(*agg_exprs).first())
    }
