"""Reference implementations of regression, imputation and scaling on in-memory pandas DataFrames."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from tickerloom.plans import features_sql
from tickerloom.plans.common_sql import SPLIT

# Columns that use robust scaling (median and IQR) and standard scaling (mean and standard deviation).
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

_FEATURES = {
    "stock_prices": (features_sql.STOCK_FEATURES, "ticker"),
    "market_indicators": (features_sql.INDICATOR_FEATURES, "indicator"),
    "news_articles": (features_sql.ARTICLE_FEATURES, None),
    "archive_news": (features_sql.ARCHIVE_FEATURES, None),
}


def load_features_with_split(data_dir, table_name: str) -> pd.DataFrame:
    rows = run_sql(
        data_dir,
        f"SELECT *, {SPLIT} AS split FROM {table_name} WHERE date IS NOT NULL ORDER BY date, id",
    )
    df = rows.to_pandas()
    return df.assign(**{c: df[c].where(np.isfinite) for c in df.select_dtypes(float)})


def fit_least_squares(train_df: pd.DataFrame, predictors: list[str], target: str):
    """Fit a least-squares regression and return a function that predicts ``target`` for a DataFrame."""
    x = train_df[predictors].fillna(0).astype(float)
    y = train_df[target]
    mean = x.mean()
    scale = x.std().where(x.nunique() > 1, np.inf)
    coefficients = np.linalg.lstsq((x - mean) / scale, y - y.mean(), rcond=1e-11)[0]
    return (
        lambda df: ((df[predictors].fillna(0).astype(float) - mean) / scale)
        @ coefficients
        + y.mean()
    )


def impute_nulls(
    df: pd.DataFrame, columns: list[str], group_key: str | None
) -> tuple[pd.DataFrame, dict[str, str]]:
    """Return the imputed DataFrame and the strategy for each column with nulls in the training split.

    Columns marked as dropped remain in the DataFrame, with all values set to null.
    """
    df = df.astype(dict.fromkeys(columns, float))
    is_train = df.split == "train"
    null_rates = df.loc[is_train, columns].isna().mean()
    strategies = dict.fromkeys(null_rates.index[null_rates > 0.5], "dropped")
    df[list(strategies)] = np.nan
    for target in null_rates.index[null_rates.between(0, 0.5, inclusive="right")]:
        non_null_counts = df.loc[is_train, columns].count()
        predictors = list(
            non_null_counts.drop(target).loc[lambda count: count > 100].index
        )
        if len(predictors) >= 2 and non_null_counts[target] >= 50:
            strategies[target] = "regression"
            fill_values = fit_least_squares(
                df[is_train].dropna(subset=target), predictors, target
            )(df)
        else:
            strategies[target] = "interpolation"
            grouped = df.groupby(["split", group_key] if group_key else "split")[target]
            fill_values = grouped.transform(
                pd.Series.interpolate, limit_direction="both"
            )
        df[target] = df[target].fillna(fill_values)
    return df, strategies


def preprocess_table(data_dir, table_name: str) -> tuple[pd.DataFrame, list[str]]:
    """Add features to a table, then impute and scale it. Return the result and the dropped column names."""
    sql, group_key = _FEATURES[table_name]
    base_df = load_features_with_split(data_dir, table_name)
    features_df = run_sql(data_dir, sql).to_pandas()
    df = base_df.merge(
        features_df[["id", *(c for c in features_df if c not in base_df)]], on="id"
    )
    df, strategies = impute_nulls(
        df, list(df.select_dtypes("number").columns.drop("id")), group_key
    )
    train_df = df[df.split == "train"]
    for column in df.columns.intersection([*ROBUST_COLUMNS, *STANDARD_COLUMNS]):
        values = train_df[column].dropna()
        if column in ROBUST_COLUMNS and len(values):
            q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
            df[column] = (df[column] - median) / (q3 - q1 or 1)
        elif len(values):
            df[column] = (df[column] - values.mean()) / (values.std(ddof=0) or 1)
    return df, [
        column for column, strategy in strategies.items() if strategy == "dropped"
    ]
