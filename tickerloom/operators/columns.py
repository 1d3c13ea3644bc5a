"""Helpers for selecting, adding and cleaning DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from tickerloom.functions.names import quoted
from tickerloom.functions.numbers import finite_or_null


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ``id``."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name != "id"
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {c: finite_or_null(c) for c, dtype in df.dtypes if dtype in ("float", "double")}
    )


def add_missing_columns(
    df: DataFrame, columns: Mapping[str, str], default=None
) -> DataFrame:
    """Add any of ``columns`` (name to data type) missing from ``df``, filled with ``default``."""
    missing = {name: dtype for name, dtype in columns.items() if name not in df.columns}
    return df.withColumns(
        {name: lit(default).cast(dtype) for name, dtype in missing.items()}
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in a single JVM call, ignoring duplicate names."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
