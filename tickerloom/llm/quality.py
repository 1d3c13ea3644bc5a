"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tickerloom.llm.documents import select_id_and_text
from tickerloom.llm.words import (
    splitmix64,
    hash_distinct_shingles,
    split_words,
    slice_text_batches,
)
from tickerloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Term index layout: the repeated-phrase feature, then word shape buckets, then hashed word buckets.
NUM_TERM_BUCKETS = 4096
_REPEAT_TERM_INDEX = 0
_NUM_SHAPE_BUCKETS = 1024
_PHRASE_WORDS = 3
_MAX_SHAPE_LENGTH = 12

_BLOCK_ROWS = 128
_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 8
_FITTING_TASKS = 16

_CASE_PRESERVING_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Word shapes preserve punctuation and map letters and digits to their character class.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASSES[[*string.digits.encode()]] = ord("0")


class QualityModel(NamedTuple):
    """A ``projection`` from term weights to the latent space, plus the examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    dimensions: int = 48,
    seed: int = 0,
) -> QualityModel:
    """Fit a latent semantic model on at most ``max_rows`` documents that have a 0/1 ``label`` in ``labels``.

    Terms are words, word shapes and repeated phrases, weighted by inverse document frequency over all
    ``documents``. The latent space is a truncated SVD of the training examples, computed by power
    iteration on the executors. Null labels, ids and texts are skipped, and duplicate texts are merged
    by averaging their labels. ``max_rows`` and ``dimensions`` bound the model's size.
    """
    counts = select_id_and_text(documents).mapInArrow(
        _count_document_frequencies, "term long, documents long"
    )
    counts = counts.groupBy("term").agg(F.sum("documents")).toArrow()
    doc_frequencies = np.bincount(
        counts[0].to_numpy(), counts[1].to_numpy(), NUM_TERM_BUCKETS + 1
    )
    idf = 1 + np.log(
        (1 + doc_frequencies[NUM_TERM_BUCKETS])
        / (1 + doc_frequencies[:NUM_TERM_BUCKETS])
    )

    sample = _sample_examples(documents, labels, max_rows, seed).coalesce(
        _FITTING_TASKS
    )
    basis = np.random.default_rng(seed).normal(
        size=(NUM_TERM_BUCKETS, dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        partial_sums = sample.mapInArrow(
            partial(_run_power_iteration, rarity=idf, basis=basis), "part binary"
        )
        total = sum(
            (
                np.frombuffer(row.part).reshape(basis.shape)
                for row in partial_sums.collect()
            ),
            np.zeros_like(basis),
        )
        basis = np.linalg.svd(total, full_matrices=False).U
    projection = idf[:, None] * basis[:, :dimensions]

    def embed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, weights in _compute_term_weights(batches):
            yield batch.select(["label"]).append_column(
                "vector", list(_l2_normalize(weights @ projection))
            )

    embeddings = sample.mapInArrow(
        embed_batches, "label double, vector array<double>"
    ).toArrow()
    vectors = (
        pc.list_flatten(embeddings["vector"])
        .to_numpy()
        .reshape(-1, projection.shape[1])
    )
    return QualityModel(projection, vectors, embeddings["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return doc_id and ``score``, the mean label of the nearest examples weighted by cosine similarity.

    Every row is compared with every example using only its full text, regardless of id. Examples tied
    with the k-th neighbour are included, and those without positive similarity are excluded. Texts
    with no qualifying neighbour score 0, as do null and empty texts.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    score_batches = partial(
        _score_knn_batches, model=broadcast_model, neighbours=neighbours
    )
    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample labelled examples by id first, so that only the sampled texts are shuffled."""
    valid_labels = labels.select(
        "doc_id", (col("label") == 1).cast("double").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_rows)
    texts = (
        select_id_and_text(documents).dropna().join(broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        texts.groupBy("text")
        .agg(avg("label").alias("label"))
        .repartition(_FITTING_TASKS)
    )


def _score_knn_batches(
    batches: Iterable[pa.RecordBatch], model: Broadcast, neighbours: int
) -> Iterator[pa.RecordBatch]:
    projection, vectors, labels = model.value
    for batch, weights in _compute_term_weights(batches):
        similarities = _l2_normalize(weights @ projection) @ vectors.T
        kth_similarity = (
            np.partition(similarities, -neighbours)[:, -neighbours, None]
            if len(labels) > neighbours
            else 0
        )
        row_indices, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity - 1e-12, 1e-9)
        )
        vote_weights = similarities[row_indices, neighbour_indices]
        positive_weight = np.bincount(
            row_indices, vote_weights * labels[neighbour_indices], len(batch)
        )
        total_weight = np.bincount(row_indices, vote_weights, len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": positive_weight
                / np.where(total_weight > 0, total_weight, 1.0),
            }
        )


def _compute_term_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of rows with its matrix of square-root term frequencies."""
    for batch in slice_text_batches(batches, max_rows=_BLOCK_ROWS):
        words = split_words(batch["text"], _CASE_PRESERVING_TRANSLATION)
        text_bytes = np.frombuffer(words.data, np.uint8)
        shapes = np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) // 3
        for offsets in (
            words.starts,
            np.minimum(words.starts + 1, words.ends - 1),
            words.ends - 1,
        ):
            shapes = shapes * 256 + _BYTE_CLASSES[text_bytes[offsets]]
        term_indices = [
            1 + splitmix64(shapes) % (_NUM_SHAPE_BUCKETS - 1),
            _NUM_SHAPE_BUCKETS + words.hashes % (NUM_TERM_BUCKETS - _NUM_SHAPE_BUCKETS),
        ]
        flat_indices = np.array(term_indices, np.intp) + np.repeat(
            np.arange(len(batch)) * NUM_TERM_BUCKETS, words.counts
        )
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(batch) * NUM_TERM_BUCKETS
        ).reshape(-1, NUM_TERM_BUCKETS)
        distinct_phrases = np.bincount(
            hash_distinct_shingles(words, _PHRASE_WORDS)[0], minlength=len(batch)
        )
        counts[:, _REPEAT_TERM_INDEX] = _PHRASE_WORDS * np.maximum(
            words.counts - _PHRASE_WORDS + 1 - distinct_phrases, 0
        )
        yield batch, np.sqrt(counts)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequency per term, with its document count at index ``NUM_TERM_BUCKETS``."""
    counts = np.zeros(NUM_TERM_BUCKETS + 1, np.int64)
    for batch, weights in _compute_term_weights(batches):
        counts += np.append(np.count_nonzero(weights, axis=0), len(batch))
    yield pa.record_batch(
        {"term": np.arange(NUM_TERM_BUCKETS + 1), "documents": counts}
    )


def _run_power_iteration(
    batches: Iterable[pa.RecordBatch], rarity: np.ndarray, basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    total = np.zeros_like(basis)
    for _, weights in _compute_term_weights(batches):
        tfidf = _l2_normalize(weights * rarity)
        total += tfidf.T @ (tfidf @ basis)
    yield pa.record_batch({"part": [total.tobytes()]})


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
