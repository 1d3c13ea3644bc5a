"""Linear interpolation by row position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.operators.columns import select_columns
from tickerloom.operators.merge import update_by_key
from tickerloom.operators.series import BY_DATE, Series
from tickerloom.runtime import materialize


def interpolate(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Linearly interpolate nulls within each series, ordered by date, then id.

    Leading and trailing nulls take the nearest non-null value. All-null series and rows with a null
    key are left unchanged. Only the required columns go through the sort, and only rows in or adjacent
    to gaps are searched. The interpolated values are then joined back by id.
    """
    series = Series.of(
        select_columns(df.dropna(subset=list(keys)), [*keys, *BY_DATE, *columns]), keys
    )
    series = series.with_columns(
        in_gap=" OR ".join(f"{name} IS NULL" for name in columns)
    )
    neighbour_window = series.over("ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING")
    # Also keep each slice's first and last rows, since a gap may start just across the slice boundary.
    near_gap = f"bool_or(in_gap) {neighbour_window} OR count(*) {neighbour_window} < 3"
    series = series.with_columns(_position=series.position(), _near_gap=near_gap)
    series = _add_neighbours(series.where("_near_gap"), columns).with_columns(
        **{
            name: f"coalesce({name}, {_interpolation_expr(name)}, _{name}_before.y, _{name}_after.y)"
            for name in columns
        }
    )
    interpolated_df = materialize(
        series.finish().where("in_gap").select("id", *columns)
    )
    return update_by_key(df, interpolated_df, ["id"], columns).drop("changed")


def interpolate_leave_one_out(
    df: DataFrame, column: str, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add each row's interpolated estimate with its own value held out. Null at either end of a series."""
    series = Series.of(df, keys)
    series = _add_neighbours(series.with_columns(_position=series.position()), [column])
    return series.with_columns(**{output_column: _interpolation_expr(column)}).finish()


def _add_neighbours(series: Series, columns: Sequence[str]) -> Series:
    points = {
        c: f"if({c} IS NULL, NULL, named_struct('x', _position, 'y', double({c})))"
        for c in columns
    }
    return series.with_nearest(
        before={f"_{name}_before": point for name, point in points.items()},
        after={f"_{name}_after": point for name, point in points.items()},
    )


def _interpolation_expr(column: str) -> str:
    left = f"_{column}_before"
    right = f"_{column}_after"
    return f"{left}.y + ({right}.y - {left}.y) * (_position - {left}.x) / ({right}.x - {left}.x)"
