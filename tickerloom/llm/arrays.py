"""Array expressions that scale near-linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would evaluate it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` (exclusive), or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative operation, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def step_indices(array: Column) -> Column:
        return index_range(ceil(log2(size(array))).cast("int"))

    return let(
        values.cast("array<int>"),
        lambda array: aggregate(step_indices(array), array, scan_step),
    )
