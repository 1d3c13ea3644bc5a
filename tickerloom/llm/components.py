"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` in the (``a``, ``b``) edge list, ignoring self-loops.

    Each iteration maps a node to the smallest-hash node among itself and its neighbors. This shrinks any
    component, even a long chain, by a constant factor on average. A label is an arbitrary node of its component.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        priorities = (
            struct(
                xxhash64(column, lit(len(mappings))).alias("lot"),
                col(column).alias("id"),
            )
            for column in "ab"
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"),
            least(*priorities).alias("favourite"),
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("favourite")["id"].alias("label"))
            )
        )
        edges = materialize(
            _normalize_edges(
                relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    while mappings:
        labels = materialize(relabel(mappings.pop(), "label", labels))
    return labels.select("node", "label")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``label`` using ``labels``, leaving unmatched values unchanged."""
    joined = lookup_join(
        df,
        labels.select(col("node").alias(column), col("label").alias("_label")),
        [column],
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def find_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges within a task to a forest with the same connectivity and at most one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[children], nodes[roots[children]]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
