"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tickerloom.llm import neighbours
from tickerloom.llm.centroids import build_graph
from tickerloom.llm.neighbours import build_index, find_exact_neighbours, search


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def group_hits_by_query(hits_df) -> dict[int, list[tuple]]:
    hits_by_query = {}
    for row in sorted(hits_df.collect()):
        hits_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def rank_exact_neighbours(vectors: np.ndarray, query_id: int) -> list[tuple]:
    scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
    return [(i, scores[i]) for i in np.argsort(-scores, kind="stable") if i != query_id]


@pytest.mark.parametrize("clustered", [True, False], ids=["clusters", "noise"])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 500)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 100)
    monkeypatch.setattr(neighbours, "TUNING_QUERIES", 50)
    rng = np.random.default_rng(1)
    centres = 3 * rng.normal(size=(40, 24))[rng.integers(40, size=6000)] * clustered
    vectors = (
        (centres + rng.normal(size=(6000, 24))) * rng.uniform(0.5, 2, (6000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, vectors)

    index = build_index(embeddings_df, sample_rows=2000)
    hits_by_query = group_hits_by_query(
        search(index, embeddings_df.where("vec_id % 20 = 0"))
    )

    assert index.postings.where("size(lists) BETWEEN 1 AND 4").count() == len(vectors)
    assert not index.postings.where("size(lists) > 1").isEmpty()
    recalls = []
    for query_id in range(0, len(vectors), 20):
        ground_truth, hits = rank_exact_neighbours(vectors, query_id), set(
            hits_by_query[query_id]
        )
        assert len(hits) == 20 and hits_by_query[query_id] == [
            hit for hit in ground_truth if hit in hits
        ]
        recalls.append(len(hits & set(ground_truth[:20])) / 20)
    assert np.mean(recalls) >= 0.9


def test_tiled_brute_force_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 50)
    vectors = np.random.default_rng(2).integers(1, 4, (300, 3)).astype(np.float32)
    embeddings_df = embeddings(spark, vectors)

    assert group_hits_by_query(
        find_exact_neighbours(embeddings_df, embeddings_df, k=5)
    ) == {n: rank_exact_neighbours(vectors, n)[:5] for n in range(len(vectors))}


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = np.random.default_rng(3).normal(size=(20_000, 8)).astype(np.float32)
    graph = build_graph(points, 400, seed=0)

    nearest_centroids = np.argmin(
        (graph.centroids**2).sum(axis=1) - 2 * points @ graph.centroids.T, axis=1
    )

    assert np.bincount(nearest_centroids).max() < 2 * len(points) / 400
    assert (
        np.mean(graph.search(points[:500], beam=8)[0][:, 0] == nearest_centroids[:500])
        > 0.99
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    vectors = [[1, 0], [1, 0], [-1, 0], [1, 5], [1, -5], [9, 9], *invalid_vectors]
    embeddings_df = embeddings(spark, vectors, [0, 0, 1, 3, 2, None, *range(10, 17)])
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["lists", "score", "rank", "load", "query_id"], lit("mine"))
    )

    hits_by_query = group_hits_by_query(
        search(build_index(embeddings_df), embeddings_df)
    )

    assert set(hits_by_query) == {0, 1, 2, 3} and hits_by_query[0] == [
        (2, 1),
        (3, 1),
        (1, -1),
    ]
    assert search(build_index(embeddings_df), embeddings_df.limit(0)).isEmpty()
    for small_input in ([], [[1, 2]]):
        assert search(
            build_index(embeddings(spark, small_input)), embeddings(spark, small_input)
        ).isEmpty()
