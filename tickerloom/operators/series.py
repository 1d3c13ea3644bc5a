"""Window functions over ordered series of any length.

``Window.partitionBy(ticker)`` sends an entire series to one task, which fails when the data is
heavily skewed toward one ticker, or when the whole table is a single series. :class:`Series` counts
the rows per key first. If all series are short, it uses a plain window. Otherwise it splits the long
ones into slices of consecutive rows and partitions by key and slice. Three mechanisms keep results
exact across slice boundaries:

* each slice is prefixed with copies of the preceding ``lookback`` rows, for lags and rolling windows;
* each slice stores its row offset within the series, for row numbers;
* the nearest non-null values are propagated through a table of each slice's first and last values.

The number of slices is bounded by the cluster's parallelism, not by the data size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickerloom.functions.names import quoted
from tickerloom.runtime import (
    get_hot_key_threshold,
    large_constant,
    get_parallelism,
    spread,
)

BY_DATE = ("date", "id")
SLICES_PER_TASK = 8
MAX_SLICES = 2**14
SAMPLES_PER_SLICE = 4
# Minimum slice length as a multiple of the lookback, so overlap rows always come from a single slice.
LOOKBACKS_PER_SLICE = 2


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key and prepared for window expressions.

    Methods that return strings build SQL expressions for :meth:`with_columns`. Added columns whose
    names start with an underscore are temporary and are dropped by :meth:`finish`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    input_columns: tuple[str, ...]
    weight: str = "1"
    in_cut_series: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = BY_DATE,
        lookback: int = 0,
        weight: str = "1",
    ) -> Series:
        """Prepare ``df`` for window expressions that read at most ``lookback`` preceding rows.

        ``order`` must be unique within a key. Without keys the whole table is one series, and is
        always sliced. ``weight`` is each row's contribution to :meth:`position`.
        """
        counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        total_rows, max_length = counts_df.selectExpr(
            "coalesce(sum(_rows), 0)", "coalesce(max(_rows), 0)"
        ).first()
        series = cls(
            df, tuple(keys), tuple(order), max_length, tuple(df.columns), weight
        )
        slice_size = _target_slice_size(series, total_rows, lookback)
        boundaries = (
            _choose_slice_boundaries(series, slice_size)
            if slice_size < max_length
            else []
        )
        if boundaries:
            return _slice(series, boundaries, lookback)
        series = replace(series, rows=spread(df, *keys)) if keys else series
        return series.with_columns(_slice="0", _offset="0L", _overlap="false")

    def over(
        self, frame: str = "", descending: bool = False, within: Sequence[str] = ()
    ) -> str:
        """Build the OVER clause for this series; ``within`` adds extra partition columns."""
        partition_by = ", ".join(map(quoted, (*self.keys, "_slice", *within)))
        order_by = ", ".join(
            quoted(name) + (" DESC" if descending else "") for name in self.order
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def lag(self, expr: str, offset: int = 1) -> str:
        return f"lag({expr}, {offset}) {self.over()}"

    def trailing(self, agg_func: str, expr: str, window_size: int) -> str:
        """Aggregate the preceding ``window_size`` rows; null unless all are present and non-null."""
        over_clause = self.over(f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING")
        return f"CASE WHEN count({expr}) {over_clause} = {window_size} THEN {agg_func}({expr}) {over_clause} END"

    def position(self) -> str:
        """Return SQL for the 1-based row number within the series, or the cumulative weight."""
        over_clause = self.over("ROWS UNBOUNDED PRECEDING")
        return f"_offset + sum(if(_overlap, 0, {self.weight})) {over_clause}"

    def with_columns(self, **columns: Column | str) -> Series:
        exprs = {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
        return replace(self, rows=self.rows.withColumns(exprs))

    def where(self, condition: str) -> Series:
        """Filter the rows seen by all subsequent windows. Positions must be computed beforehand."""
        return replace(self, rows=self.rows.where(condition))

    def with_nearest(
        self, before: Mapping[str, str], after: Mapping[str, str] | None = None
    ) -> Series:
        """Add the nearest non-null value strictly before or after each row, at any distance.

        Both arguments map an output column name to its source expression.
        """
        fill_specs = [
            (name, f"if(_overlap, NULL, {expr})", descending)
            for descending, exprs in ((False, before), (True, after or {}))
            for name, expr in exprs.items()
        ]
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        filled_within_slices = self.with_columns(
            **{
                name: f"last({expr}, true) {self.over(preceding_frame, descending=descending)}"
                for name, expr, descending in fill_specs
            }
        )
        if self.in_cut_series is None:
            return filled_within_slices

        slice_key = struct(*self.keys, "_slice")
        df = filled_within_slices.rows.withColumn("_in_slice", slice_key)
        df = df.join(broadcast(self._carried(fill_specs)), "_in_slice", "left")
        filled_columns = {
            name: coalesce(name, f"_carried.{name}") for name, _, _ in fill_specs
        }
        return replace(
            self, rows=df.withColumns(filled_columns).drop("_in_slice", "_carried")
        )

    def finish(self) -> DataFrame:
        """Return the result with overlap rows and temporary columns removed."""
        temp_columns = [
            c for c in self.rows.columns if c[0] == "_" and c not in self.input_columns
        ]
        return self.rows.where("NOT _overlap").drop(*temp_columns)

    def _carried(self, fill_specs: list[tuple[str, str, bool]]) -> DataFrame:
        """Return one row per slice of a sliced series, with the nearest non-null values from other slices."""
        edge_aggs, carried_columns = [], []
        for name, expr, descending in fill_specs:
            sort_key = when(F.expr(expr).isNotNull(), struct(*self.order))
            edge_aggs.append(
                (min_by if descending else max_by)(F.expr(expr), sort_key).alias(name)
            )
            cross_slice_window = (
                Window.partitionBy(*self.keys)
                .orderBy(desc("_slice") if descending else asc("_slice"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            carried_columns.append(
                last(name, ignorenulls=True).over(cross_slice_window).alias(name)
            )
        edges_df = (
            self.rows.where(self.in_cut_series)
            .groupBy(*self.keys, "_slice")
            .agg(*edge_aggs)
        )
        slice_key = struct(*self.keys, "_slice").alias("_in_slice")
        return edges_df.select(slice_key, struct(*carried_columns).alias("_carried"))


@dataclass(frozen=True)
class _SliceBoundary:
    """The sort key at which a slice starts, and the total weight of the preceding rows in its series."""

    place: dict
    offset: int


class _SortedKeys:
    """Sorted boundaries (key and order values) used to assign rows to slices."""

    def __init__(self, series: Series, places: list[dict]):
        self.series, self.places = series, places
        boundary_schema = series.rows.select(*series.keys, *series.order).schema
        self.column = large_constant(
            series.rows.sparkSession, places, ArrayType(boundary_schema)
        )

    def rank(self, df: DataFrame, among: Column) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or 0 if it does not match ``among``.

        Uses a binary search with one projection per step, which Spark compiles.
        """
        sort_key = struct(*self.series.keys, *self.series.order)
        ranked_df = df.withColumns({"_here": when(among, sort_key), "_slice": lit(0)})
        for bit in reversed(range(len(self.places).bit_length())):
            at_or_after = get(self.column, F.expr(f"_slice + {2**bit - 1}")) <= col(
                "_here"
            )
            ranked_df = ranked_df.withColumn(
                "_slice", col("_slice") + when(at_or_after, 2**bit).otherwise(0)
            )
        return ranked_df.drop("_here")

    def in_series_of(self, index: Column) -> Column:
        """Check whether the boundary at this 0-based index exists and belongs to the row's series."""
        boundary = get(self.column, index)
        key_matches = (boundary[key].eqNullSafe(col(key)) for key in self.series.keys)
        return reduce(and_, key_matches, boundary.isNotNull())

    def in_any_series(self) -> Column:
        """Build a key filter that supports predicate pushdown and keeps every series with a boundary."""
        condition = lit(True)
        for key in self.series.keys:
            values = {boundary.get(key) for boundary in self.places}
            in_values = col(key).isin(sorted(values - {None}))
            condition &= in_values | col(key).isNull() if None in values else in_values
        return condition


def _target_slice_size(series: Series, total_rows: int, lookback: int) -> int:
    """Return the target rows per slice. A series that fits one task's share of the table is not split."""
    spark = series.rows.sparkSession
    num_tasks = min(get_parallelism(spark), MAX_SLICES // SLICES_PER_TASK)
    rows_per_task = max(total_rows / num_tasks, get_hot_key_threshold(spark))
    if series.keys and series.longest <= rows_per_task:
        return series.longest
    return max(
        math.ceil(min(rows_per_task, total_rows) / SLICES_PER_TASK),
        LOOKBACKS_PER_SLICE * lookback,
    )


def _choose_slice_boundaries(series: Series, slice_size: int) -> list[_SliceBoundary]:
    """Choose boundaries so that every slice except the last in a series has at least ``slice_size`` rows.

    Sampling only selects candidate boundaries, at most about ``SAMPLES_PER_SLICE * MAX_SLICES``. The
    rows between candidates are then counted exactly.
    """
    sample_df = series.rows.select(struct(*series.keys, *series.order).alias("place"))
    sample_df = sample_df.sample(min(1.0, SAMPLES_PER_SLICE / slice_size), seed=1)
    candidates = json.loads(
        sample_df.selectExpr("to_json(sort_array(collect_list(place)))").first()[0]
    )
    candidate_keys = _SortedKeys(series, candidates)
    range_stats_df = (
        candidate_keys.rank(series.rows, among=lit(True))
        .groupBy(when(candidate_keys.in_series_of(col("_slice")), col("_slice")))
        .agg(F.count("*"), F.expr(f"sum({series.weight})"))
    )
    stats_by_range = {
        index: (count, weight) for index, count, weight in range_stats_df.collect()
    }

    boundaries = []
    for _, indexes in groupby(
        range(len(candidates)), lambda i: [candidates[i].get(k) for k in series.keys]
    ):
        rows_in_slice = offset = 0
        for index in indexes:
            count, weight = stats_by_range.get(index, (0, 0))
            rows_in_slice = rows_in_slice + count
            offset = offset + weight
            if rows_in_slice >= slice_size:
                boundaries.append(_SliceBoundary(candidates[index], offset))
                rows_in_slice = 0
    return boundaries


def _slice(series: Series, boundaries: list[_SliceBoundary], lookback: int) -> Series:
    boundary_keys = _SortedKeys(series, [boundary.place for boundary in boundaries])
    in_sliced_series = boundary_keys.in_any_series()
    slice_id = col("_slice")
    df = boundary_keys.rank(series.rows, among=in_sliced_series).withColumn(
        "_overlap", lit(False)
    )
    if lookback:
        # Overlap rows copied from a series' last slice form an extra slice that is never read.
        overlap_df = (
            df.where(in_sliced_series)
            .withColumn(
                "_from_end", F.expr(f"row_number() {series.over(descending=True)}")
            )
            .where(col("_from_end") <= lookback)
            .drop("_from_end")
        )
        df = df.unionByName(
            overlap_df.withColumns({"_slice": slice_id + 1, "_overlap": lit(True)})
        )
    offsets = large_constant(
        df.sparkSession, [boundary.offset for boundary in boundaries], "array<bigint>"
    )
    offset = when(
        boundary_keys.in_series_of(slice_id - 1), get(offsets, slice_id - 1)
    ).otherwise(0)
    return replace(
        series, rows=df.withColumn("_offset", offset), in_cut_series=in_sliced_series
    )
