"""Join-based inserts, updates and upserts for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from tickerloom.operators.columns import select_columns
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.numbering import number_rows
from tickerloom.runtime import materialize


def get_max_id(df: DataFrame) -> int:
    return df.selectExpr("coalesce(max(id), 0)").first()[0]


def assign_new_ids(
    source_df: DataFrame, target_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids starting after the target's maximum id. ``order`` must be a unique sort key."""
    return number_rows(source_df, order, after=get_max_id(target_df))


def anti_join_by_key(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target. Expects one source row per key."""
    return source_df.join(target_df.select(*keys).distinct(), list(keys), "left_anti")


def find_new_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct source rows not in the target, using null-safe equality on all source columns.

    The target is prefiltered by row hash, so only the few possible matches are compared in full.
    """
    source_df = materialize(source_df.distinct().withColumn("_hash", xxhash64("*")))
    target_df = target_df.select(*source_df.columns[:-1]).withColumn(
        "_hash", xxhash64("*")
    )
    hash_matches_df = lookup_join(
        target_df, source_df.select("_hash"), ["_hash"], "left_semi", unique=False
    )
    return source_df.subtract(
        hash_matches_df.select(*source_df.columns).distinct()
    ).drop("_hash")


def get_latest_values(
    updates_df: DataFrame, key: str, version_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the latest non-null value of each column, chosen independently."""
    latest_exprs = (
        expr(f"max_by({c}, if({c} IS NULL, NULL, {version_column})) AS {c}")
        for c in columns
    )
    return updates_df.where(col(key).isNotNull()).groupBy(key).agg(*latest_exprs)


def update_by_key(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply the non-null values in ``updates_df`` (one row per key) and flag modified rows as ``changed``.

    A null update keeps the existing value, and updates for unmatched keys are ignored.
    """
    new_values = updates_df.select(*keys, struct(*columns).alias("_new"))
    joined_df = (
        target_df.join(new_values, "id", "left")
        if list(keys) == ["id"]
        else lookup_join(target_df, new_values, keys)
    )
    merged_columns = {name: coalesce(col("_new")[name], name) for name in columns}
    changed_expr = " OR ".join(
        f"_new.{c} IS NOT NULL AND NOT _new.{c} <=> {c}" for c in columns
    )
    result_df = joined_df.withColumns({**merged_columns, "changed": expr(changed_expr)})
    return select_columns(result_df, [*target_df.columns, "changed"])


def flag_changed_rows(
    df: DataFrame, previous_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Flag rows as ``changed`` if their id is not in ``previous_df`` or their values in ``columns`` differ."""
    joined_df = df.join(
        previous_df.select("id", struct(*columns).alias("_earlier")), "id", "left"
    )
    return joined_df.withColumn(
        "changed", ~struct(*columns).eqNullSafe(col("_earlier"))
    ).drop("_earlier")


def upsert_by_id(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert the source rows into the target by id, replacing matching rows and inserting the rest."""
    return target_df.join(source_df, "id", "left_anti").unionByName(source_df)
