"""Fit multiple least-squares regressions in a single pass over a table.

A fit depends on its rows only through their cross products (the Gram matrix), and the R factor of a
QR decomposition preserves those in at most one row per column (the tall-and-skinny QR of Demmel,
Grigori, Hoemmen and Langou, 2012). Each task therefore reduces its rows to R factors, separately
for each null pattern. Within a pattern, regression imputation is linear in the other columns, so
it can be applied to the factor's rows just as to the original ones. A chain of fits, each using
the values imputed by earlier ones, therefore never rescans the table.

MLlib would need one pass per fit, and its normal equations lose half the significant digits on
predictors as collinear as open, high, low and close.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tickerloom.functions.names import quoted
from tickerloom.functions.numbers import to_sql_double
from tickerloom.runtime import (
    materialize,
    scratch_scope,
    register_pickle_by_value,
    create_small_dataframe,
)

register_pickle_by_value(__name__)

# Factor tables with up to this many cells are solved in a single task. Larger ones need a job per fit.
SINGLE_TASK_MAX_CELLS = 8_000_000
BUFFER_CELLS = 2_000_000
MERGE_BRANCHES = 256
QR_BLOCK_ROWS = 1024
# Variation below this fraction of a column's norm is rounding error: the design matrix is rank deficient.
RANK_TOLERANCE = 1e-12

# Matrix row layout: group, intercept column, then the values, with NaN for missing ones.
_GROUP, _ONE, _FIRST_VALUE = 0, 1, 2
_ROW_SCHEMA = "row array<double>"
# A fit's column indices (predictors first, target last) and its exclusive upper bound on the group.
_Fit = tuple[list[int], float]


@dataclass(frozen=True)
class LinearModel:
    """A linear model of ``target`` that treats null predictors as 0."""

    target: str
    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = [
            f"{to_sql_double(w)} * coalesce({quoted(c)}, 0)"
            for c, w in self.weights.items()
        ]
        return expr(" + ".join([to_sql_double(self.intercept), *terms]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for saving."""
        schema = "target string, intercept double, weights map<string, double>"
        return create_small_dataframe(spark, [vars(self)], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        return cls(**df.first().asDict())


@dataclass(frozen=True)
class RegressionSpec:
    """A regression to fit on the rows with a non-null target and a group below ``groups_below``."""

    target: str
    predictors: Sequence[str]
    groups_below: float = math.inf


def fit_linear(df: DataFrame, target: str, predictors: Sequence[str]) -> LinearModel:
    return fit_all(df, [RegressionSpec(target, predictors)])[0]


def fit_all(
    df: DataFrame,
    specs: Sequence[RegressionSpec],
    chained: bool = False,
    group: str = "0",
    one_task_cells: int = SINGLE_TASK_MAX_CELLS,
) -> list[LinearModel]:
    """Fit an ordinary least squares model with an intercept for each spec, in order.

    If ``chained``, each model imputes its target's missing values for subsequent fits. ``group`` is
    a low-cardinality integer expression. If the solution is not unique, the one whose standardised
    weights have the minimum norm is returned.
    """
    if not specs:
        return []
    columns = list(
        dict.fromkeys(
            name for spec in specs for name in (*spec.predictors, spec.target)
        )
    )
    fits = [
        (
            [
                _FIRST_VALUE + columns.index(name)
                for name in (*spec.predictors, spec.target)
            ],
            spec.groups_below,
        )
        for spec in specs
    ]
    values_sql = ", ".join(
        f"coalesce(double({quoted(name)}), double('nan'))" for name in columns
    )
    matrix = df.selectExpr(f"array(double({group}), 1D, {values_sql}) AS row")
    max_rows = one_task_cells // (_FIRST_VALUE + len(columns))

    with scratch_scope():
        condensed = materialize(matrix.mapInArrow(_factorize_batches, _ROW_SCHEMA))
        row_count = condensed.count()
        if row_count > max_rows:
            condensed = materialize(_merge_partition_factors(condensed))
            row_count = condensed.count()
        solutions = (_fit_single_task if row_count <= max_rows else _fit_distributed)(
            condensed, fits, chained
        )
    return [
        LinearModel(spec.target, solution[0], dict(zip(spec.predictors, solution[1:])))
        for spec, solution in zip(specs, solutions)
    ]


def solve(matrix: np.ndarray) -> list[float]:
    """Solve for ``[intercept, *weights]`` given a ``[ones, predictors, target]`` matrix or its R factor."""
    if not len(matrix):
        return [0.0] * (matrix.shape[1] - 1)
    factor = _qr_r_factor(matrix)
    means = factor[0, 1:] / factor[0, 0]
    centred = factor[1:, 1:]
    norms, centred_norms = (
        np.linalg.norm(block, axis=0) for block in (factor[:, 1:-1], centred[:, :-1])
    )
    non_constant = np.flatnonzero(centred_norms > RANK_TOLERANCE * norms)

    # Rounding error scales with a column's raw norm, not its centred norm, so estimate the rank on that scale.
    scaled_singular_values = np.linalg.svd(
        centred[:, non_constant] / norms[non_constant], compute_uv=False
    )
    rank = np.count_nonzero(scaled_singular_values > RANK_TOLERANCE)
    u, s, vt = np.linalg.svd(
        centred[:, non_constant] / centred_norms[non_constant], full_matrices=False
    )
    weights = np.zeros(len(centred_norms))
    weights[non_constant] = (
        (centred[:, -1] @ u[:, :rank] / s[:rank])
        @ vt[:rank]
        / centred_norms[non_constant]
    )
    return [float(means[-1] - means[:-1] @ weights), *weights.tolist()]


def _solve_sequentially(
    fits: list[_Fit], chained: bool, apply_design: Callable[[Callable], ArrayLike]
) -> list[list[float]]:
    """Solve the fits in order. ``apply_design`` applies a fit's design matrix builder to the R factors."""
    solutions: list[list[float]] = []
    for columns, groups_below in fits:
        fills = (
            [(fit[0], solution) for fit, solution in zip(fits, solutions)]
            if chained
            else []
        )
        matrix = apply_design(
            partial(
                _build_design_matrix,
                columns=columns,
                fills=fills,
                groups_below=groups_below,
            )
        )
        solutions.append(
            solve(np.reshape(matrix, (-1, _FIRST_VALUE + len(columns)))[:, _ONE:])
        )
    return solutions


def _fit_single_task(
    condensed: DataFrame, fits: list[_Fit], chained: bool
) -> list[list[float]]:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := [_as_matrix(batch) for batch in batches if len(batch)]:
            matrix = _factorize_by_null_pattern(np.vstack(blocks))
            yield pa.record_batch(
                {
                    "row": _solve_sequentially(
                        fits, chained, lambda design_fn: design_fn(matrix)
                    )
                }
            )

    solutions = [
        solution
        for (solution,) in condensed.repartition(1)
        .mapInArrow(solve_partition, _ROW_SCHEMA)
        .collect()
    ]
    return solutions or _solve_sequentially(fits, chained, lambda design_fn: [])


def _fit_distributed(
    condensed: DataFrame, fits: list[_Fit], chained: bool
) -> list[list[float]]:
    def collect_factor(design_fn: Callable) -> list:
        factors_df = condensed.mapInArrow(
            partial(_factorize_batches, prepare=design_fn), _ROW_SCHEMA
        )
        return [row for (row,) in _merge_partition_factors(factors_df).collect()]

    return _solve_sequentially(fits, chained, collect_factor)


def _merge_partition_factors(factors_df: DataFrame) -> DataFrame:
    """Merge per-partition factors in two stages, since the most common null pattern occurs in every partition."""
    pattern_hash = expr(
        f"xxhash64(row[{_GROUP}], transform(row, value -> isnan(value)))"
    )
    salt = spark_partition_id() % MERGE_BRANCHES
    partially_merged_df = factors_df.repartition(pattern_hash, salt).mapInArrow(
        _factorize_batches, _ROW_SCHEMA
    )
    by_pattern_df = partially_merged_df.repartition(pattern_hash).sortWithinPartitions(
        pattern_hash
    )
    return by_pattern_df.mapInArrow(_factorize_batches, _ROW_SCHEMA)


def _factorize_batches(
    batches: Iterator[pa.RecordBatch], prepare: Callable = np.asarray
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in filter(len, batches):
        buffer.append(prepare(_as_matrix(batch)))
        if sum(block.size for block in buffer) > BUFFER_CELLS:
            buffer = [_factorize_by_null_pattern(np.vstack(buffer))]
            if buffer[0].size > BUFFER_CELLS // 2:
                yield _as_batch(buffer.pop())
    if buffer:
        yield _as_batch(_factorize_by_null_pattern(np.vstack(buffer)))


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().reshape(len(batch), -1)


def _as_batch(matrix: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.record_batch({"row": pa.ListArray.from_arrays(offsets, matrix.ravel())})


def _factorize_by_null_pattern(matrix: np.ndarray) -> np.ndarray:
    """Replace the rows of each group and null pattern with their R factor."""
    patterns = np.column_stack(
        [matrix[:, _GROUP], np.packbits(np.isnan(matrix), axis=1)]
    )
    order = np.lexsort(patterns.T)
    boundaries = np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
    blocks = np.split(matrix[order], boundaries)
    for i, block in enumerate(blocks):
        if len(block) > matrix.shape[1]:
            non_null_columns = np.flatnonzero(~np.isnan(block[0]))[_ONE:]
            factor = _qr_r_factor(block[:, non_null_columns])
            blocks[i] = block[: len(factor)]
            blocks[i][:, non_null_columns] = factor
    return np.vstack(blocks)


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the R factor of a QR decomposition, in blocks that fit in the CPU cache.

    The first column must be the intercept. Centring beforehand preserves precision for
    columns such as the year, which vary little relative to their magnitude.
    """
    ones = matrix[:, 0]
    means = np.r_[0.0, ones @ matrix[:, 1:] / (ones @ ones or 1.0)]
    matrix = matrix - np.outer(ones, means)
    block_size = max(QR_BLOCK_ROWS, 4 * matrix.shape[1])
    while len(matrix) > block_size:
        offsets = range(0, len(matrix), block_size)
        matrix = np.vstack(
            [np.linalg.qr(matrix[i : i + block_size], mode="r") for i in offsets]
        )
    factor = np.linalg.qr(matrix, mode="r")
    factor[0] += factor[0, 0] * means
    return factor


def _build_design_matrix(
    matrix: np.ndarray, columns: list[int], fills: list, groups_below: float
) -> np.ndarray:
    """Select one fit's rows and columns, applying the imputations in ``fills``. The target is ``columns[-1]``."""
    matrix = matrix[
        (matrix[:, _GROUP] < groups_below) & ~np.isnan(matrix[:, columns[-1]])
    ]
    missing = np.isnan(matrix)
    matrix[missing] = 0.0
    for (*predictor_indices, target_idx), solution in fills:
        target_missing = missing[:, target_idx]
        matrix[target_missing, target_idx] = (
            matrix[target_missing][:, [_ONE, *predictor_indices]] @ solution
        )
    return matrix[:, [_GROUP, _ONE, *columns]]
