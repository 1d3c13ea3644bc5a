"""Preprocessing jobs: split into train and test at the stock table's cutoff, impute nulls, and scale.

Everything is fitted on the train period and applied to both splits. The ``preprocess_*`` jobs run
the full pipeline; the others each demonstrate a single step on the unprocessed data.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from tickerloom import schemas
from tickerloom.defaults import TRAIN_FRACTION
from tickerloom.operators import impute
from tickerloom.operators.columns import numeric_columns, union_all, nullify_non_finite
from tickerloom.operators.encoding import Vocabulary, one_hot_encode
from tickerloom.operators.interpolate import interpolate_leave_one_out, interpolate
from tickerloom.operators.least_squares import LinearModel, fit_linear
from tickerloom.operators.preprocess import Preprocessor
from tickerloom.operators.price_features import add_price_features
from tickerloom.operators.scaling import ScaleParams, Scaler, approximate_quartiles
from tickerloom.operators.split import (
    TEST,
    TRAIN,
    cutoff_date,
    held_out_rows,
    require_cutoff_date,
    train_rows,
    add_split_column,
)
from tickerloom.plans.features import FEATURE_BUILDERS
from tickerloom.runtime import (
    run_per_table,
    run_in_parallel,
    materialize,
    scratch_scope,
    create_small_dataframe,
    wide_row_codegen_config,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.sources.store import Store, read_table

log = logging.getLogger(__name__)

SERIES_KEYS = {"stock_prices": "ticker", "market_indicators": "indicator"}
_SPLIT_BAR_COLUMNS = ("id", "date", "ticker", "split")


@dataclass(frozen=True)
class SplitTables:
    """The persisted train and test splits of a table, with the fitted preprocessor."""

    name: str
    columns: list[str]
    halves: dict[str, DataFrame]
    fitted: Preprocessor

    def rows(self) -> DataFrame:
        """Return the union of both splits with a ``split`` label and nulls in place of dropped columns."""
        dropped = self.fitted.imputer.dropped
        column_exprs = [
            f"double(NULL) AS {c}" if c in dropped else c
            for c in self.columns
            if c != "id"
        ]
        return union_all(
            df.selectExpr("id", f"'{split}' AS split", *column_exprs)
            for split, df in self.halves.items()
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {f"{split}_{self.name}": df for split, df in self.halves.items()}


@scratch_scope()
def write_split_tables(
    store: Store, name: str, featured: DataFrame, cutoff: datetime.date
) -> SplitTables:
    """Overwrite ``train_<name>``, ``test_<name>`` and the per-column fit report ``fit_<name>``.

    ``featured`` is read several times.
    """
    if name == "stock_prices":
        featured = featured.where("ticker IS NOT NULL")
    preprocessor, transformed = Preprocessor.fit_transform(
        featured, cutoff, SERIES_KEYS.get(name), is_stored=True
    )
    for line in preprocessor.imputer.report():
        log.info("%s: %s", name, line)
    if not preprocessor.imputer.profile.rows:
        log.warning(
            "%s has no rows through %s, so it is neither filled nor scaled",
            name,
            cutoff,
        )

    def write_split(split: str, split_filter) -> DataFrame:
        written = store.replace(
            f"{split}_{name}", split_filter(transformed, cutoff).drop("split")
        )
        log.info("%s_%s has %d rows", split, name, written.count())
        return written

    train_df, test_df, _ = run_in_parallel(
        store.spark,
        partial(write_split, TRAIN, train_rows),
        partial(write_split, TEST, held_out_rows),
        lambda: store.replace(f"fit_{name}", preprocessor.report(store.spark)),
    )
    return SplitTables(
        name, featured.columns, {TRAIN: train_df, TEST: test_df}, preprocessor
    )


def preprocess_stock_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Impute and scale the stock table and all its features. Rows without a ticker are dropped."""
    return _preprocess(Store(spark, data_dir, store_dir), train_share, "stock_prices")[
        0
    ].rows()


def preprocess_market_indicators(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Impute and scale the indicator table and its features. Dropped columns are returned as null."""
    return _preprocess(
        Store(spark, data_dir, store_dir), train_share, "market_indicators"
    )[0].rows()


def preprocess_news_articles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Preprocess article features, imputing missing headline lengths from the daily article counts."""
    df = _preprocess(Store(spark, data_dir, store_dir), train_share, "news_articles")[
        0
    ].rows()
    return df.select("id", "split", "date", *numeric_columns(df))


def preprocess_archive_news(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Preprocess archive features, interpolating missing headline lengths across all tickers."""
    df = _preprocess(Store(spark, data_dir, store_dir), train_share, "archive_news")[
        0
    ].rows()
    return df.select("id", "split", "date", "ticker", *numeric_columns(df))


def preprocess_all_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Write all eight train and test tables using a shared cutoff, and return a summary of each."""

    def describe_table(
        name: str, df: DataFrame, preprocessor: Preprocessor
    ) -> DataFrame:
        null_count_expr = " + ".join(
            ["0L", *(f"(count(*) - count({column}))" for column in numeric_columns(df))]
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"DATE '{preprocessor.cutoff}' AS cutoff_date",
            "count(*) AS row_count",
            "min(date) AS first_date",
            "max(date) AS last_date",
            f"{null_count_expr} AS null_cells",
            f"'{','.join(preprocessor.imputer.dropped)}' AS dropped_columns",
        )

    results = _preprocess(
        Store(spark, data_dir, store_dir), train_share, *schemas.DATED_TABLES
    )
    return union_all(
        describe_table(name, df, result.fitted)
        for result in results
        for name, df in result.by_name().items()
    )


def temporal_split(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Preview each table's split sizes for ``train_share`` without fitting or writing anything."""
    cutoff = require_cutoff_date(
        read_table(spark, data_dir, "stock_prices"), train_share
    )
    return union_all(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS table_name",
            f"DATE '{cutoff}' AS cutoff_date",
            f"count_if(date <= DATE '{cutoff}') AS train_rows",
            f"count_if(date > DATE '{cutoff}') AS test_rows",
            "count_if(date IS NULL) AS undated_rows",
        )
        for name in schemas.DATED_TABLES
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bar columns with nulls in the train period, flagging those above the sparsity threshold."""
    cutoff = cutoff_date(read_table(spark, data_dir, "stock_prices"))
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}" for name in BAR_VALUE_COLUMNS
    ]
    null_counts = union_all(
        train_rows(
            nullify_non_finite(read_table(spark, data_dir, name)), cutoff
        ).selectExpr(
            f"'{name}' AS table_name", "count(*) AS train_rows", *null_count_exprs
        )
        for name in schemas.BAR_TABLES
    )
    return (
        null_counts.unpivot(
            ["table_name", "train_rows"],
            list(BAR_VALUE_COLUMNS),
            "column_name",
            "null_count",
        )
        .where("null_count > 0")
        .selectExpr(
            "table_name",
            "column_name",
            "train_rows",
            "null_count",
            "null_count / train_rows AS null_share",
            f"null_count > {impute.SPARSITY_THRESHOLD} * train_rows AS dropped",
        )
    )


def regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing close prices by linear regression on the other bar columns."""
    bars, cutoff = _split_bars(read_table(spark, data_dir, "stock_prices"))
    model = _fit_close_model(train_rows(bars, cutoff), impute.MIN_TARGETS)
    close = coalesce("close", model.prediction()) if model else col("close")
    is_imputed = col("close").isNull() & lit(model is not None)
    return bars.select(
        *_SPLIT_BAR_COLUMNS, close.alias("close"), is_imputed.alias("imputed")
    )


def chained_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute open, high, low, close and volume in sequence, using earlier imputed values as predictors."""
    bars, cutoff = _split_bars(read_table(spark, data_dir, "stock_prices"))
    imputer = impute.Imputer.fit(
        train_rows(bars, cutoff), BAR_VALUE_COLUMNS, ["split", "ticker"]
    )
    for line in imputer.report():
        log.info("stock_prices: %s", line)
    value_exprs = (
        f"double({'NULL' if name in imputer.dropped else name}) AS {name}"
        for name in BAR_VALUE_COLUMNS
    )
    return imputer.transform(bars).selectExpr(*_SPLIT_BAR_COLUMNS, *value_exprs)


def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing close and volume values per ticker, without crossing the cutoff."""
    bars, _ = _split_bars(read_table(spark, data_dir, "stock_prices"))
    interpolated = interpolate(bars, ["close", "volume"], ["ticker", "split"])
    return interpolated.select(*_SPLIT_BAR_COLUMNS, "close", "volume")


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-ticker MAE of regression and interpolation on known close prices in the test period."""
    bars, cutoff = _split_bars(read_table(spark, data_dir, "stock_prices"))
    test_df = held_out_rows(bars, cutoff).where("ticker IS NOT NULL")
    model, interpolated = run_in_parallel(
        spark,
        lambda: _fit_close_model(train_rows(bars, cutoff), min_targets=1),
        lambda: interpolate_leave_one_out(test_df, "close", ["ticker"], "interpolated"),
    )
    predicted = model.prediction() if model else lit(None).cast("double")
    return (
        interpolated.dropna(subset=["close", "interpolated"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("scored_rows"),
            avg(F.abs(predicted - col("close"))).alias("regression_mae"),
            expr("avg(abs(interpolated - close)) AS interpolation_mae"),
        )
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale prices and volume by their exact train median and interquartile range."""
    bars, cutoff = _split_bars(read_table(spark, data_dir, "stock_prices"))
    scaler = Scaler.fit_robust(train_rows(bars, cutoff), BAR_VALUE_COLUMNS)
    return scaler.transform(bars).select(*_SPLIT_BAR_COLUMNS, *BAR_VALUE_COLUMNS)


def approx_robust_scale(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Scale prices and volume by quartiles estimated in a single pass, and return the estimates."""
    store = Store(spark, data_dir, store_dir)
    bars, cutoff = _split_bars(store.read("stock_prices"))
    estimates = approximate_quartiles(train_rows(bars, cutoff), BAR_VALUE_COLUMNS)
    scaler = Scaler(
        {
            name: ScaleParams.of_quartiles(quartiles)
            for name, (_, quartiles) in estimates.items()
        }
    )
    scaled = scaler.transform(bars).drop("split")
    run_in_parallel(
        spark,
        lambda: store.replace("train_scaled_bars", train_rows(scaled, cutoff)),
        lambda: store.replace("test_scaled_bars", held_out_rows(scaled, cutoff)),
    )
    report_rows = [
        {
            "column_name": name,
            "value_count": count,
            "divisor": scaler.scales[name].divisor,
        }
        | dict(zip(("p25", "median", "p75"), quartiles or ()))
        for name, (count, quartiles) in estimates.items()
    ]
    schema = "column_name string, value_count bigint, p25 double, median double, p75 double, divisor double"
    return create_small_dataframe(spark, report_rows, schema)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise daily return, opening gap and price range by their train mean and standard deviation."""
    columns = ("daily_return", "gap", "price_range")
    stock_prices = read_table(spark, data_dir, "stock_prices")

    def compute_features() -> DataFrame:
        featured = add_price_features(stock_prices.where("ticker IS NOT NULL"), columns)
        return materialize(featured.select("id", "date", "ticker", *columns))

    cutoff, bars = run_in_parallel(
        spark, lambda: cutoff_date(stock_prices), compute_features
    )
    scaler = Scaler.fit_standard(train_rows(bars, cutoff), columns)
    return scaler.transform(add_split_column(bars, cutoff)).select(
        *_SPLIT_BAR_COLUMNS, *columns
    )


def one_hot_fitted(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """One-hot encode each article's source with the train vocabulary; unseen sources encode as all zeros.

    The written table has a 0/1 column per source; the returned DataFrame is the same encoding in sparse form.
    """
    store = Store(spark, data_dir, store_dir)
    cutoff = require_cutoff_date(store.read("stock_prices"))
    articles = add_split_column(store.read("news_articles"), cutoff)
    vocabulary = Vocabulary.fit(train_rows(articles, cutoff), "source")
    categories = vocabulary.values()
    log.info("%d sources in the vocabulary: %s", vocabulary.width, categories)
    run_in_parallel(
        spark,
        lambda: store.replace("source_vocabulary", vocabulary.entries),
        lambda: store.replace(
            "encoded_articles", one_hot_encode(articles, {"source": categories})
        ),
    )
    return vocabulary.index(articles).select(
        "id", "split", "hot_index", "hot_column", "width"
    )


def _preprocess(store: Store, train_share: float, *names: str) -> list[SplitTables]:
    cutoff = require_cutoff_date(store.read("stock_prices"), train_share)

    def preprocess_table(name: str) -> SplitTables:
        return write_split_tables(
            store,
            name,
            FEATURE_BUILDERS[name](store.read(name), for_reuse=True),
            cutoff,
        )

    with wide_row_codegen_config(store.spark):
        return list(run_per_table(store.spark, names, preprocess_table).values())


def _split_bars(stock_prices: DataFrame) -> tuple[DataFrame, datetime.date | None]:
    cutoff = cutoff_date(stock_prices)
    return add_split_column(nullify_non_finite(stock_prices), cutoff), cutoff


def _fit_close_model(train_df: DataFrame, min_targets: int) -> LinearModel | None:
    observed = train_df.where("close IS NOT NULL")
    predictors = [name for name in BAR_VALUE_COLUMNS if name != "close"]
    target_count, model = run_in_parallel(
        train_df.sparkSession,
        observed.count,
        lambda: fit_linear(observed, "close", predictors),
    )
    return model if target_count >= min_targets else None
