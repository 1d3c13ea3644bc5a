"""Missing value imputation, fitted on the training period."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import arrow_udf, expr

from tickerloom.functions.names import quoted
from tickerloom.operators.interpolate import interpolate
from tickerloom.operators.least_squares import LinearModel, RegressionSpec, fit_all
from tickerloom.operators.split import TRAIN
from tickerloom.runtime import materialize

# A column is dropped if more than this fraction of its training values is null.
SPARSITY_THRESHOLD = 0.5
# A column is used as a predictor only if it has more than this many non-null training values.
PREDICTOR_COUNT_THRESHOLD = 100
# A regression needs at least this many predictors and non-null target values.
MIN_PREDICTORS = 2
MIN_TARGETS = 50


@dataclass(frozen=True)
class NullProfile:
    """A table's row count and per-column non-null counts."""

    rows: int
    known: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> NullProfile:
        row_count, *non_null_counts = df.selectExpr(
            "count(*)", *(f"count({quoted(c)})" for c in columns)
        ).first()
        return cls(row_count, dict(zip(columns, non_null_counts)))

    @classmethod
    def while_writing(
        cls, split_df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, NullProfile]:
        """Materialize a DataFrame with a ``split`` column and profile its training rows in the same pass."""
        count_exprs = (
            f"count_if(split = '{TRAIN}' AND {value} IS NOT NULL)"
            for value in ("1", *map(quoted, columns))
        )
        observation = Observation()
        materialized_df = materialize(
            split_df.observe(
                observation, expr(f"to_json(array({', '.join(count_exprs)})) AS counts")
            )
        )
        row_count, *non_null_counts = json.loads(observation.get["counts"])
        return materialized_df, cls(row_count, dict(zip(columns, non_null_counts)))

    @property
    def nulls(self) -> dict[str, int]:
        """Null counts for the columns that contain nulls, in column order."""
        return {
            name: self.rows - count
            for name, count in self.known.items()
            if count < self.rows
        }

    @property
    def sparse(self) -> list[str]:
        return [
            name
            for name, null_count in self.nulls.items()
            if null_count > SPARSITY_THRESHOLD * self.rows
        ]


def select_predictors(non_null_counts: Mapping[str, int], target: str) -> list[str]:
    return [
        name
        for name, count in non_null_counts.items()
        if name != target and count > PREDICTOR_COUNT_THRESHOLD
    ]


@dataclass(frozen=True)
class Imputer:
    """Handles each column with nulls in the training set by dropping, interpolation or regression.

    Columns are imputed in order, and an imputed column counts as non-null for subsequent ones.
    Columns with no nulls in the training set are left unchanged, even if they have nulls in the test set.
    """

    profile: NullProfile
    series_keys: tuple[str, ...]
    interpolated: tuple[str, ...]
    models: tuple[LinearModel, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        series_keys: Sequence[str],
        profile: NullProfile | None = None,
    ) -> Imputer:
        """Fit the imputer. ``series_keys`` partition interpolation; include the split label to avoid leakage."""
        profile = profile or NullProfile.of(train_df, columns)
        non_null_counts = {
            name: count
            for name, count in profile.known.items()
            if name not in profile.sparse
        }
        targets = [name for name in profile.nulls if name in non_null_counts]
        if (
            profile.rows <= PREDICTOR_COUNT_THRESHOLD
            or len(non_null_counts) <= MIN_PREDICTORS
        ):
            return cls(profile, tuple(series_keys), tuple(targets), ())

        # Only a training set of 200 rows or fewer can have too few predictors here. Each interpolation
        # may add a predictor, and once one target has enough, all subsequent targets do too.
        interpolated = []
        while (
            targets
            and len(select_predictors(non_null_counts, targets[0])) < MIN_PREDICTORS
        ):
            interpolated.append(targets.pop(0))
            train_df = materialize(
                interpolate(train_df, interpolated[-1:], series_keys)
            )
            non_null_counts |= NullProfile.of(train_df, interpolated[-1:]).known

        specs = []
        for target in targets:
            specs.append(
                RegressionSpec(target, select_predictors(non_null_counts, target))
            )
            non_null_counts[target] = profile.rows
        models = fit_all(train_df, specs, chained=True)
        return cls(profile, tuple(series_keys), tuple(interpolated), tuple(models))

    @property
    def dropped(self) -> list[str]:
        return self.profile.sparse

    def transform(self, df: DataFrame, for_reuse: bool = False) -> DataFrame:
        """Drop sparse columns and impute nulls. ``for_reuse`` materializes the few rows imputed by regression."""
        df = df.drop(*self.dropped)
        if self.interpolated:
            df = interpolate(df, self.interpolated, self.series_keys)
        if not self.models:
            return df
        if not for_reuse:
            return fill_by_regression(df, self.models)
        imputed_df = materialize(
            fill_by_regression(df.where(_any_missing(self.models)), self.models)
        )
        return df.where(f"NOT ({_any_missing(self.models)})").unionByName(imputed_df)

    def report(self) -> list[dict]:
        """Return a summary record for each column with nulls in the training set."""
        predictor_counts = {model.target: len(model.weights) for model in self.models}
        strategies = {
            **dict.fromkeys(self.dropped, "dropped"),
            **dict.fromkeys(self.interpolated, "interpolation"),
            **dict.fromkeys(predictor_counts, "regression"),
        }
        return [
            {
                "column_name": name,
                "null_count": null_count,
                "null_share": null_count / self.profile.rows,
                "route": strategies[name],
                "predictors": predictor_counts.get(name, 0),
            }
            for name, null_count in self.profile.nulls.items()
        ]


def fill_by_regression(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Impute each model's target in order, so that later models use previously imputed values.

    As SQL expressions, thirty models of seventy terms would generate too much code for the JVM to
    compile, so an Arrow UDF applies one matrix product per model to the incomplete rows instead.
    """
    columns = list(
        dict.fromkeys(name for m in models for name in (m.target, *m.weights))
    )
    model_params = [
        (
            columns.index(m.target),
            m.intercept,
            [m.weights.get(name, 0.0) for name in columns],
        )
        for m in models
    ]

    def impute_batch(values: pa.Array) -> pa.Array:
        matrix = (
            values.flatten()
            .to_numpy(zero_copy_only=False, writable=True)
            .reshape(-1, len(columns))
        )
        missing = np.isnan(matrix)
        matrix[missing] = 0.0
        for target_idx, intercept, weights in model_params:
            matrix[missing[:, target_idx], target_idx] = (
                intercept + matrix[missing[:, target_idx]] @ weights
            )
        offsets = np.cumsum(
            [0, *values.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    incomplete_values = expr(f"if({_any_missing(models)}, array({values_sql}), NULL)")
    imputed_columns = {
        model.target: expr(
            f"coalesce(double({quoted(model.target)}), _filled[{columns.index(model.target)}])"
        )
        for model in models
    }
    imputed_values = arrow_udf(impute_batch, "array<double>")(incomplete_values)
    return (
        df.withColumn("_filled", imputed_values)
        .withColumns(imputed_columns)
        .drop("_filled")
    )


def _any_missing(models: Sequence[LinearModel]) -> str:
    return " OR ".join(f"{quoted(model.target)} IS NULL" for model in models)
