"""Numeric expressions. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    expr,
    stddev_pop,
    substring_index,
    try_divide,
    when,
)

from tickerloom.functions.names import quoted

# Spark's cast also accepts Java literals such as 12d and 0x1p3, which are not valid numbers in a data file.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    name = quoted(column)
    return expr(
        f"CASE WHEN {name} > double('-inf') AND {name} < double('inf') THEN {name} END"
    )


def to_sql_double(value: float) -> str:
    """Format a fitted value as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null for invalid or non-finite values."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a bigint, truncating any fractional part. Invalid values become null.

    Plain decimal notation skips the cast to double, so values above 2^53 stay exact.
    """
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    truncated_double = parse_double(text).try_cast("bigint")
    return when(text.rlike(r"^\s*[+-]?\d++\.?\d*+\s*$"), integer_part).otherwise(
        truncated_double
    )


def is_non_constant(column: str) -> Column:
    """Check whether values differ within a group. Avoids variance, which rounding alone can make nonzero."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str, min_pairs: int = 3) -> Column:
    """Compute the Pearson correlation of a group, or null if it has too few pairs or a constant column.

    In every row, the columns must be either both non-null or both null.
    """
    is_defined = (count(x) >= min_pairs) & is_non_constant(x) & is_non_constant(y)
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
