"""Prepare a feature table for modelling: split, drop unusable data, impute and scale."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.columns import numeric_columns, nullify_non_finite
from tickerloom.operators.impute import Imputer, NullProfile
from tickerloom.operators.scaling import ROBUST_COLUMNS, STANDARD_COLUMNS, Scaler
from tickerloom.operators.split import train_rows, add_split_column
from tickerloom.runtime import run_in_parallel, create_small_dataframe

_REPORT_SCHEMA = (
    "column_name string, train_rows bigint, null_count bigint, null_share double, route string,"
    " predictors int, centre double, divisor double"
)


@dataclass(frozen=True)
class Preprocessor:
    """An imputer and scaler fitted on one table's training period."""

    cutoff: datetime.date
    imputer: Imputer
    scaler: Scaler

    @classmethod
    def fit_transform(
        cls,
        df: DataFrame,
        cutoff: datetime.date,
        series_key: str | None = None,
        is_stored: bool = False,
    ) -> tuple[Preprocessor, DataFrame]:
        """Fit on rows up to and including ``cutoff``, then transform all dated rows and add ``split``.

        Fitting makes several passes over a few columns each, so ``df`` is first written to a
        scratch table unless ``is_stored`` is set. Without ``series_key``, interpolation runs across
        the whole table.
        """
        split_df = add_split_column(nullify_non_finite(df), cutoff)
        columns, profile = numeric_columns(df), None
        if not is_stored:
            split_df, profile = NullProfile.while_writing(split_df, columns)
        partition_keys = ["split", series_key] if series_key else ["split"]
        imputer = Imputer.fit(
            train_rows(split_df, cutoff), columns, partition_keys, profile
        )

        imputed_df = imputer.transform(split_df, for_reuse=True)
        train_df = train_rows(imputed_df, cutoff)
        robust_scaler, standard_scaler = run_in_parallel(
            df.sparkSession,
            lambda: Scaler.fit_robust(
                train_df, [c for c in train_df.columns if c in ROBUST_COLUMNS]
            ),
            lambda: Scaler.fit_standard(
                train_df, [c for c in train_df.columns if c in STANDARD_COLUMNS]
            ),
        )
        preprocessor = cls(cutoff, imputer, robust_scaler | standard_scaler)
        return preprocessor, preprocessor.scaler.transform(imputed_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted split, imputation and scaling to new data."""
        split_df = add_split_column(nullify_non_finite(df), self.cutoff)
        return self.scaler.transform(self.imputer.transform(split_df))

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per numeric column with its training nulls, imputation method and scale parameters."""
        profile = self.imputer.profile
        default_stats = {
            "null_count": 0,
            "null_share": 0.0,
            "route": "complete",
            "predictors": 0,
        }
        impute_stats = {
            record["column_name"]: record for record in self.imputer.report()
        }
        scales = {name: vars(scale) for name, scale in self.scaler.scales.items()}
        records = [
            {
                "column_name": c,
                "train_rows": profile.rows,
                **impute_stats.get(c, default_stats),
                **scales.get(c, {}),
            }
            for c in profile.known
        ]
        return create_small_dataframe(spark, records, _REPORT_SCHEMA)
