"""Approximate nearest neighbours by inner product, over balanced posting lists (Chen et al., "SPANN", 2021).

Inputs have an integer ``vec_id`` and an ``embedding``. Vectors that are null, zero, contain a null or
non-finite component, or differ from the most common dimension are dropped, as are rows with a null
id. Rows are deduplicated by id. Results have query_id, a 1-based rank, vec_id and score, the inner
product in double precision. Ties are broken by the smaller id, and a query never matches its own id.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    hypot,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tickerloom.llm.arrays import let
from tickerloom.llm.centroids import CentroidGraph, build_graph
from tickerloom.llm.documents import deduplicate_by_id
from tickerloom.llm.tiles import apply_in_tiles
from tickerloom.llm.words import find_run_starts
from tickerloom.runtime import (
    materialize,
    register_pickle_by_value,
    create_small_dataframe,
    spread,
)

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

TILE_VECTORS = 4096
TILE_QUERIES = 1024
TUNING_QUERIES = 256
_INDEXING_BEAM_WIDTH = 12
_BLOCK_ROWS = 256
_MERGE_BUCKETS = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_TOP_K_SCHEMA = "query_id long, best array<struct<loss double, vec_id long>>"


class Router(NamedTuple):
    """Routes vectors to posting lists. Of ``beam`` candidate centroids, selects the nearest ``least``, plus any of
    the nearest ``most`` within ``ratio`` times the smallest distance. That distance is floored at ``radius``.
    """

    graph: CentroidGraph
    beam: int
    ratio: float
    least: int
    most: int
    radius: float = 0.0

    def distance_ratios(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroid_ids, distances = self.graph.search(points, self.beam)
        return centroid_ids, distances / np.maximum(
            distances[:, :1], max(self.radius, 1e-6)
        )

    def lists(self, points: np.ndarray) -> pa.Array:
        centroid_ids, ratios = self.distance_ratios(points)
        ranks = np.arange(centroid_ids.shape[1])
        is_selected = (ranks < self.least) | (
            (ratios <= self.ratio) & (ranks < self.most)
        )
        offsets = np.cumsum([0, *is_selected.sum(axis=1)])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), centroid_ids[is_selected].astype(np.int32)
        )


class VectorIndex(NamedTuple):
    """``postings`` holds each vector with its posting ``lists``. ``homes`` counts primary assignments per list."""

    postings: DataFrame
    graph: CentroidGraph | None
    homes: np.ndarray


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop null, zero and non-finite vectors, then deduplicate by id."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    valid_vectors = rows.select(col("vec_id").cast("long"), vector).where(
        is_finite & exists(vector, lambda x: x != 0)
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "embedding")


def build_index(
    rows: DataFrame,
    list_size: int = 64,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
    sample_rows: int = 50_000,
    seed: int = 0,
) -> VectorIndex:
    """Index each vector under its nearest centroid and those within ``boundary_ratio`` times that distance.

    Centroids are fitted on about ``sample_rows`` vectors and limited to a quarter of the sample size.
    Beyond that limit, posting lists exceed ``list_size``; a search splits long lists across tasks.
    """
    vectors = materialize(spread(filter_valid_vectors(rows)))
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    dimension_stats = vectors.groupBy(size("embedding").alias("width")).agg(
        F.count("*").alias("rows"), F.max(norm)
    )
    if not (most_common := dimension_stats.orderBy(desc("rows"), "width").first()):
        return VectorIndex(vectors, None, np.zeros(0, np.int64))
    dimension, count, max_norm = most_common
    vectors = vectors.where(size("embedding") == dimension)

    sample = np.unique(
        _project_to_unit_sphere(
            _to_embedding_matrix(_sample_vectors(vectors, count, sample_rows, seed)),
            max_norm,
        ),
        axis=0,
    )
    graph = build_graph(sample, max(1, min(count // list_size, len(sample) // 4)), seed)
    router = Router(
        graph, max(_INDEXING_BEAM_WIDTH, max_replicas), boundary_ratio, 1, max_replicas
    )
    postings = materialize(_assign_posting_lists(vectors, router, max_norm))
    primary_counts = postings.groupBy(col("lists")[0]).count().toArrow()
    return VectorIndex(
        postings,
        graph,
        np.bincount(primary_counts[0], primary_counts[1], len(graph.centroids)).astype(
            np.int64
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors in the probed posting lists, or all vectors if there are fewer.

    Lists are selected with the smallest distance ratio that achieves ``recall`` on a sample of the
    queries, measured against brute-force search.
    """
    if index.graph is None:
        return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    dimension = index.graph.centroids.shape[1] - 1
    queries = materialize(
        spread(filter_valid_vectors(queries).where(size("embedding") == dimension))
    )
    probes = materialize(
        _assign_posting_lists(
            queries, _tune_router(index, queries, k, recall, seed), longest=None
        )
    )

    # Group adjacent lists into shards so that a query is shuffled once per shard rather than once per list.
    lists_per_shard = max(
        1, TILE_VECTORS * len(index.homes) // (4 * int(index.homes.sum()))
    )

    def explode_by_shard(rows: DataFrame, tile_rows: int) -> DataFrame:
        def get_shard_id(list_id: Column) -> Column:
            return floor(list_id / lists_per_shard)

        rows = rows.withColumn(
            "shard", explode(array_distinct(transform("lists", get_shard_id)))
        )
        shard_lists = F.filter(
            "lists", lambda list_id: get_shard_id(list_id) == col("shard")
        )
        return rows.withColumns({"lists": shard_lists, "load": lit(1 / tile_rows)})

    tile_top_k = apply_in_tiles(
        explode_by_shard(probes, TILE_QUERIES),
        explode_by_shard(index.postings, TILE_VECTORS),
        "shard",
        "vec_id",
        partial(_search_posting_lists, k=k),
        _TOP_K_SCHEMA,
    )
    return _merge_top_k(tile_top_k, k)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Run a tiled brute-force search, used to measure recall.

    Both inputs must come from :func:`filter_valid_vectors` and have the same dimension.
    """

    def assign_single_list(rows: DataFrame, tile_rows: int) -> DataFrame:
        return rows.withColumns(
            {"width": size("embedding"), "lists": lit([0]), "load": lit(1 / tile_rows)}
        )

    tile_top_k = apply_in_tiles(
        assign_single_list(queries, TILE_QUERIES),
        assign_single_list(vectors, TILE_VECTORS),
        "width",
        "vec_id",
        partial(_search_posting_lists, k=k),
        _TOP_K_SCHEMA,
    )
    return _merge_top_k(tile_top_k, k)


def _tune_router(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, seed: int
) -> Router:
    """Tune the distance ratio and beam width against the exact neighbours of a query sample."""
    num_lists = len(index.homes)
    # Probing this many lists yields more than k vectors even if they are the shortest lists.
    min_probes = min(
        num_lists, int(np.searchsorted(np.cumsum(np.sort(index.homes)), k + 1)) + 1
    )
    router = Router(index.graph, num_lists, np.inf, min_probes, num_lists)
    sample = _sample_vectors(queries, queries.count(), TUNING_QUERIES, seed)
    sampled_queries = queries.where(col("vec_id").isin(sample["vec_id"].to_pylist()))
    ground_truth = broadcast(
        find_exact_neighbours(index.postings, sampled_queries, k)
    ).join(index.postings, "vec_id")
    if not len(ground_truth := ground_truth.select("query_id", "lists").toArrow()):
        return router

    points = _project_to_unit_sphere(_to_embedding_matrix(sample), None)
    router = router._replace(
        radius=float(np.median(index.graph.search(points, num_lists)[1][:, 0]))
    )
    centroid_ids, ratios = router.distance_ratios(points)
    ratios_by_list = np.take_along_axis(ratios, np.argsort(centroid_ids), axis=1)
    query_indices = np.searchsorted(sample["vec_id"], ground_truth["query_id"])
    required_ratios = [
        ratios_by_list[query_index, list_ids].min()
        for query_index, list_ids in zip(
            query_indices, ground_truth["lists"].to_pylist()
        )
    ]
    ratio = float(np.quantile(required_ratios, recall, method="higher"))
    probe_counts = (ratios <= ratio).sum(axis=1)
    achieved_recall = np.mean(np.array(required_ratios) <= ratio)
    log.info(
        "Probing %.1f of %d lists gives recall %.3f on %d queries",
        probe_counts.mean(),
        num_lists,
        achieved_recall,
        len(sample),
    )
    return router._replace(
        ratio=ratio, beam=max(min_probes, _INDEXING_BEAM_WIDTH, int(probe_counts.max()))
    )


def _sample_vectors(vectors: DataFrame, count: int, rows: int, seed: int) -> pa.Table:
    hash_bucket = pmod(xxhash64("vec_id", lit(seed)), lit(max(count, 1)))
    return (
        vectors.where(hash_bucket < rows)
        .orderBy(hash_bucket, "vec_id")
        .limit(rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _assign_posting_lists(
    vectors: DataFrame, router: Router, longest: float | None
) -> DataFrame:
    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                yield block.append_column(
                    "lists",
                    router.lists(
                        _project_to_unit_sphere(_to_embedding_matrix(block), longest)
                    ),
                )

    return vectors.mapInArrow(
        route_batches, f"{vectors.schema.toDDL()}, lists array<int>"
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _project_to_unit_sphere(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """Project onto the unit sphere, reducing maximum inner product search to nearest neighbour search.

    Indexed vectors are divided by the maximum norm, ``longest``, and padded to unit norm with an extra
    dimension. For queries, pass None: they are L2-normalised and padded with 0.
    """
    scaled = vectors / (
        longest or np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    )
    padding = (
        np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        if longest
        else np.zeros(len(scaled))
    )
    return np.column_stack([scaled, padding]).astype(np.float32)


def _search_posting_lists(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Score each query against the vectors that share a posting list with it, and keep the top ``k``."""

    def group_rows_by_list(rows: pa.Table) -> dict[int, np.ndarray]:
        list_ids = pc.list_flatten(rows["lists"]).to_numpy()
        order = np.argsort(list_ids)
        starts = find_run_starts(list_ids[order])
        row_indices = pc.list_parent_indices(rows["lists"]).to_numpy()[order]
        return dict(zip(list_ids[order[starts]], np.split(row_indices, starts[1:])))

    vector_matrix = _to_embedding_matrix(vectors)
    vector_ids = vectors["vec_id"].to_numpy()
    vector_rows_by_list = group_rows_by_list(vectors)
    max_abs_value = np.abs(vector_matrix).max(initial=0)
    hits_by_query = {}
    for start in range(0, len(queries) if len(vectors) else 0, _BLOCK_ROWS):
        block = queries.slice(start, _BLOCK_ROWS)
        query_matrix = _to_embedding_matrix(block)
        query_ids = block["vec_id"].to_numpy()
        scores = np.full((len(block), len(vectors)), -np.inf)
        for list_id, query_rows in group_rows_by_list(block).items():
            if list_id in vector_rows_by_list:
                scores[np.ix_(query_rows, vector_rows_by_list[list_id])] = (
                    query_matrix[query_rows]
                    @ vector_matrix[vector_rows_by_list[list_id]].T
                )
        scores[query_ids[:, None] == vector_ids] = -np.inf

        # Rounding in a matrix product varies by position, so rescore the top candidates with a sequential sum.
        kth_scores = np.partition(scores, -min(k, len(vectors)))[
            :, -min(k, len(vectors))
        ]
        for query_id, query, approx_scores, threshold in zip(
            query_ids, query_matrix, scores, kth_scores
        ):
            candidates = np.flatnonzero(
                approx_scores > threshold - 1e-9 * max_abs_value * np.abs(query).max()
            )
            losses = -np.cumsum(vector_matrix[candidates] * query, axis=1)[:, -1]
            order = np.lexsort([vector_ids[candidates], losses])[:k]
            hits_by_query[query_id] = list(
                zip(losses[order].tolist(), vector_ids[candidates[order]].tolist())
            )
    top_k = pa.array(
        hits_by_query.values(),
        pa.list_(pa.struct({"loss": pa.float64(), "vec_id": pa.int64()})),
    )
    return pa.table({"query_id": pa.array(hits_by_query, pa.int64()), "best": top_k})


def _merge_top_k(best: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile top ``k`` in two stages, to avoid task skew from queries that span many tiles."""
    merged = sort_array(flatten(collect_list("best")))

    def take_distinct_top_k(sorted_hits: Column) -> Column:
        return F.slice(
            F.filter(
                sorted_hits, lambda hit, i: ~hit.eqNullSafe(get(sorted_hits, i - 1))
            ),
            1,
            k,
        )

    for keys in (["query_id", pmod(F.hash("best"), lit(_MERGE_BUCKETS))], ["query_id"]):
        best = best.groupBy(*keys).agg(let(merged, take_distinct_top_k).alias("best"))
    hits = best.select("query_id", posexplode("best").alias("place", "hit"))
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0D - hit.loss AS score"
    )
