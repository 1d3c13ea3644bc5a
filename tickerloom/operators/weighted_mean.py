"""Exponentially weighted moving averages (EWMA) computed from running sums.

The value at lag ``j`` has weight ``q^j``, where ``q = 1 - 2 / (span + 1)``. Only weight ratios
matter, so the row at position ``t`` can take the fixed weight ``q^-t``, making the mean a ratio of
two running sums. These weights overflow after a few thousand rows, so longer series are split into
blocks and the weights reset in each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import replace

from tickerloom.operators.series import Series

MAX_WEIGHT = 1e240
# A relative weight this small is 24 orders of magnitude below double-precision epsilon.
NEGLIGIBLE_WEIGHT = 1e-40


def memory(spans: Iterable[float]) -> int:
    """Return the ``lookback`` these spans require: the number of rows until a weight becomes negligible."""
    return math.ceil(-math.log(NEGLIGIBLE_WEIGHT) / _decay_rate(max(spans)))


def add_ewma(
    series: Series,
    value_col: str,
    spans: Mapping[str, float],
    include_current: bool = False,
    weight: str = "1",
) -> Series:
    """Add one column per entry in ``spans`` with the EWMA of all preceding values of ``value_col``.

    Nulls contribute nothing but still decay earlier weights. The mean is null until a non-null value is seen.
    ``weight`` is a SQL expression for the number of observations each row represents.
    """
    series = series.with_columns(
        _value=f"coalesce({value_col}, 0)",
        _count=f"if({value_col} IS NULL, 0, {weight})",
    )
    max_safe_rows = int(math.log(MAX_WEIGHT) / _decay_rate(min(spans.values())))
    if series.in_cut_series is None and series.longest <= max_safe_rows:
        return _ewma_single_block(series, spans, include_current)
    if memory(spans.values()) <= max_safe_rows:
        return _ewma_blockwise(series, spans, include_current)
    for name, span in spans.items():
        series = _ewma_blockwise(series, {name: span}, include_current)
    return series


def _decay_rate(span: float) -> float:
    """Return the per-row decay rate, ``ln(1 / q)``."""
    if span <= 1:
        raise ValueError(f"A span must be above 1, not {span}.")
    return math.log((span + 1) / (span - 1))


def _running_sums(span: float, window: str) -> tuple[str, str]:
    weight = f"_count * exp({_decay_rate(span)!r}D * _step)"
    return f"sum(_value * {weight}) {window}", f"sum({weight}) {window}"


def _ewma_single_block(
    series: Series, spans: Mapping[str, float], include_current: bool
) -> Series:
    frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    window = series.over(f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}")
    return series.with_columns(_step=series.position()).with_columns(
        **{
            name: "try_divide({}, {})".format(*_running_sums(span, window))
            for name, span in spans.items()
        }
    )


def _ewma_blockwise(
    series: Series, spans: Mapping[str, float], include_current: bool
) -> Series:
    """Compute the EWMA block by block at each non-null value, then forward-fill it across nulls.

    At a non-null value, rows before the previous block have negligible weight, so two blocks give
    full double precision. A run of nulls of any length leaves the mean unchanged.
    """
    block_size = memory(spans.values())
    original_order = series.order
    series = series.with_columns(_row=f"row_number() {series.over()} - 1")
    series = series.with_columns(
        _block=f"_row DIV {block_size}", _step=f"_row % {block_size}"
    )

    block_window = series.over("ROWS UNBOUNDED PRECEDING", within=["_block"])
    sum_exprs, mean_exprs = {}, {}
    for name, span in spans.items():
        sum_exprs[f"_sum_{name}"], sum_exprs[f"_weight_{name}"] = _running_sums(
            span, block_window
        )
        weighted_sum, total_weight = (
            f"{column} + coalesce({column}_before, 0) * {math.exp(-_decay_rate(span) * block_size)!r}D"
            for column in (f"_sum_{name}", f"_weight_{name}")
        )
        mean_exprs[f"_mean_{name}"] = (
            f"if(_count = 0, NULL, ({weighted_sum}) / ({total_weight}))"
        )

    # Ordering by block first preserves row order and lets later windows reuse the block window's sort.
    series = replace(
        series.with_columns(**sum_exprs), order=("_block", *original_order)
    )
    preceding_window = series.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    series = series.with_columns(
        **{
            f"{column}_before": f"last(if(_step = {block_size - 1}, {column}, NULL), true) {preceding_window}"
            for column in sum_exprs
        }
    )
    series = series.with_columns(**mean_exprs).with_nearest(
        {name: f"_mean_{name}" for name in spans}
    )
    if include_current:
        series = series.with_columns(
            **{name: f"coalesce(_mean_{name}, {name})" for name in spans}
        )
    return replace(series, order=original_order)
