"""One-hot and date encodings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    sort_array,
    translate,
)

from tickerloom.functions import calendar
from tickerloom.functions.names import make_unique_names, quoted
from tickerloom.operators.columns import select_columns
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.numbering import number_rows
from tickerloom.runtime import constant, materialize

UNKNOWN = "unknown"


def one_hot_column_name(column: str, value: object) -> str:
    return f"{column}_{value}".lower().replace(" ", "_")


CALENDAR_ONE_HOT = tuple(
    one_hot_column_name(column, value)
    for column, values in calendar.CATEGORIES.items()
    for value in values
)
# Date features of the stock table, in schema order.
DATE_FEATURES = (
    "year",
    "quarter",
    "month",
    "week_of_year",
    "day_of_week",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "is_quarter_end",
    "day_name",
    "month_name",
    "week_number",
    "is_holiday",
    *CALENDAR_ONE_HOT,
    "day_of_month",
    *(
        f"{column}_{component}"
        for column in calendar.CYCLE_PERIODS
        for component in ("sin", "cos")
    ),
)
# Flags from the legacy schema, superseded by the one-hot columns.
LEGACY_FLAGS = (
    "is_holiday",
    *(
        f"is_{name.lower()}"
        for name in (*calendar.DAY_NAMES[:5], *calendar.MONTH_NAMES)
    ),
    *(f"is_q{quarter}" for quarter in calendar.CATEGORIES["quarter"]),
)


def category(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(UNKNOWN))


def one_hot_encode(df: DataFrame, vocabulary: Mapping[str, Sequence]) -> DataFrame:
    """Add a 0/1 indicator for each column and value in ``vocabulary``. Other values encode as all zeros."""
    for column, values in vocabulary.items():
        position = array_position(
            constant([str(value) for value in values], "array<string>"),
            category(column),
        )
        names = make_unique_names(
            (one_hot_column_name(column, value) for value in values), df.columns
        )
        indicator_exprs = (
            f"int(_hot = {i}) AS {quoted(name)}"
            for i, name in enumerate(names, start=1)
        )
        df = (
            df.withColumn("_hot", position)
            .selectExpr("*", *indicator_exprs)
            .drop("_hot")
        )
    return df


def collect_category_values(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Collect the sorted distinct non-null values of low-cardinality columns, such as weekdays."""
    return (
        df.select(*(sort_array(collect_set(c)).alias(c) for c in columns))
        .first()
        .asDict()
    )


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar parts, flags, names and cyclical encodings of ``date``."""
    return df.withColumns(calendar.build_calendar_features()).withColumns(
        calendar.build_cyclical_encodings()
    )


def build_date_dimension(
    dates: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a dimension table of all date features. It has one row per distinct date, so it stays small.

    ``holidays`` overrides the default US federal holidays, for example with an exchange's closures.
    """
    date_dim = dates.select("date").distinct()
    if holidays is None:
        date_dim = date_dim.withColumn("is_holiday", calendar.is_holiday())
    else:
        holiday_flags = holidays.selectExpr("date", "1 AS is_holiday").distinct()
        date_dim = date_dim.join(broadcast(holiday_flags), "date", "left").fillna(
            0, "is_holiday"
        )
    date_dim = one_hot_encode(add_calendar_features(date_dim), calendar.CATEGORIES)
    return select_columns(date_dim, ["date", *DATE_FEATURES])


def add_date_features(
    df: DataFrame,
    features: Sequence[str] = DATE_FEATURES,
    dates: DataFrame | None = None,
    for_reuse: bool = False,
) -> DataFrame:
    """Add or recompute date features. Pass ``dates`` if there is a cheaper source of the dates in ``df``.

    With ``for_reuse``, the date dimension is materialized so that it is computed only once.
    """
    date_dim = select_columns(
        build_date_dimension(df if dates is None else dates), ["date", *features]
    )
    joined_df = df.drop(*features).join(
        broadcast(materialize(date_dim) if for_reuse else date_dim), "date", "left"
    )
    return select_columns(joined_df, [*df.columns, *features])


def rebuild_calendar_encodings(df: DataFrame) -> tuple[DataFrame, dict[str, list]]:
    """Replace legacy calendar flags with a holiday flag and a one-hot column per observed category value.

    Returns the updated DataFrame and the observed values.
    """
    calendar_df = (
        df.select("date").distinct().withColumns(calendar.build_calendar_features())
    )
    observed = collect_category_values(calendar_df, list(calendar.CATEGORIES))
    observed_columns = {
        one_hot_column_name(column, value)
        for column, values in observed.items()
        for value in values
    }
    features = [
        "is_holiday",
        *(c for c in CALENDAR_ONE_HOT if c in observed_columns or c in df.columns),
    ]
    obsolete_flags = [name for name in LEGACY_FLAGS if name not in features]
    return add_date_features(df.drop(*obsolete_flags), features), observed


@dataclass(frozen=True)
class Vocabulary:
    """Category-to-index mapping for one column, stored as a DataFrame because cardinality can be high."""

    column: str
    entries: DataFrame
    width: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> Vocabulary:
        categories = train_df.select(category(column).alias("category")).distinct()
        name_expr = lower(concat(lit(f"{column}_"), "category"))
        entries = number_rows(
            categories, ["category"], "hot_index", after=-1
        ).withColumns(
            {
                "hot_index": col("hot_index").cast("int"),
                "hot_column": translate(name_expr, " ", "_"),
            }
        )
        entries = materialize(entries)
        return cls(column, entries, entries.count())

    def index(self, df: DataFrame) -> DataFrame:
        """Add the sparse one-hot index, column name and width. Unseen categories get a null index and name."""
        entries = self.entries.withColumnRenamed("category", "_category")
        indexed_df = lookup_join(
            df.withColumn("_category", category(self.column)), entries, ["_category"]
        )
        return indexed_df.drop("_category").withColumn("width", lit(self.width))

    def values(self) -> list[str]:
        """Collect the sorted categories, for naming the one-hot columns."""
        return sorted(row.category for row in self.entries.select("category").collect())
