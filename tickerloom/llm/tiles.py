"""Cogroup two DataFrames in tiles, keeping task size bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, get_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)


def apply_in_tiles(
    probes: DataFrame,
    indexed: DataFrame,
    key: str,
    row_id: str,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work(probes, indexed)`` per tile, covering each probe/indexed pair with the same ``key`` exactly once.

    Every row needs a ``load``: the fraction of one side of a tile that it occupies. A side whose total
    load exceeds 1 is hash-partitioned by ``row_id``, and the other side is replicated to each split.
    Both inputs are read more than once.
    """
    is_probe = col("is_probe")
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        indexed.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )

    def count_splits(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, col("load")))).cast("int")

    def assign_splits(side_filter: Column, count_col: str) -> Column:
        hashed_split = array(pmod(xxhash64(row_id), col(count_col)).cast("int"))
        return explode(
            when(side_filter, hashed_split).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    grid_sizes = combined.groupBy(key).agg(
        count_splits(is_probe).alias("height"), count_splits(~is_probe).alias("breadth")
    )
    tiled = (
        lookup_join(combined, materialize(grid_sizes.dropna()), [key], "inner")
        .withColumn("tile_row", assign_splits(is_probe, "height"))
        .withColumn("tile_column", assign_splits(~is_probe, "breadth"))
        .drop("load", "height", "breadth")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return work(
            tile.filter(tile["is_probe"]), tile.filter(pc.invert(tile["is_probe"]))
        )

    tile_keys = [key, "tile_row", "tile_column"]
    return (
        tiled.repartition(get_parallelism(combined.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )
