"""Compress document shingle sets into weighted tokens for a similarity join.

A shingle unique to one document cannot match anything, so it only needs to be counted. Shingles that
occur in exactly the same documents are interchangeable, so they are merged into one *token* whose
*weight* is the shingle count. Two near-duplicates then share only a few tokens, regardless of length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tickerloom.llm.words import (
    WHITESPACE_TRANSLATION,
    find_run_starts,
    splitmix64,
    hash_distinct_shingles,
    split_words,
    slice_text_batches,
)
from tickerloom.operators.joins import SAMPLES_PER_HOT_KEY
from tickerloom.runtime import (
    get_hot_key_threshold,
    get_parallelism,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

SHINGLES_PER_BUCKET = 500_000
BUCKETS_PER_TASK = 8
MAX_HOT_SHINGLES = 2_000_000
SHINGLES_PER_BLOCK = 500
MAX_BUFFERED_SHINGLES = 2_000_000


def summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle set ``size`` and a ``digest`` that is identical for equal sets."""
    return texts.mapInArrow(
        partial(_summarise_batches, width=width),
        "doc_id long, size long, digest binary",
    )


def find_shared_tokens(texts: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Return doc_id, token and weight for all shingles that may occur in more than one document.

    Shingles are shuffled to their hash bucket in packed blocks. To avoid skew, hot shingles are
    salted across all buckets instead, and each remains a separate token.
    """
    spark = texts.sparkSession
    n_tasks = max(
        get_parallelism(spark),
        -(-total_shingles // (SHINGLES_PER_BUCKET * BUCKETS_PER_TASK)),
    )
    n_buckets = n_tasks * max(1, -(-total_shingles // (SHINGLES_PER_BUCKET * n_tasks)))
    hot_shingles = spark.sparkContext.broadcast(_find_hot_shingles(texts, width))
    blocks = texts.mapInArrow(
        partial(_pack_shingle_blocks, width=width, buckets=n_buckets, hot=hot_shingles),
        "bucket int, shingles binary, doc_ids binary",
    )
    tokens = (
        blocks.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _build_bucket_tokens(bucket, hot_shingles.value),
            "doc_id long, token long, weight long",
        )
    )
    return tokens.groupBy("doc_id", "token").agg(F.sum("weight").alias("weight"))


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the sorted hashes of a sample's most frequent shingles. They affect partitioning only, not results."""
    hot_key_threshold = get_hot_key_threshold(texts.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_key_threshold)

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes in _iter_shingle_sets(batches, width):
            yield pa.record_batch({"shingle": hashes.view(np.int64)})

    counts = (
        texts.sample(fraction, seed=1)
        .mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        counts.where(col("count") >= fraction * hot_key_threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    return np.sort(hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in slice_text_batches(batches):
        yield batch["doc_id"].to_numpy(), *hash_distinct_shingles(
            split_words(batch["text"], WHITESPACE_TRANSLATION), width
        )


def _summarise_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, doc_indices, hashes in _iter_shingle_sets(batches, width):
        hash_sums = np.zeros((len(doc_ids), 2), np.uint64)
        np.add.at(hash_sums[:, 0], doc_indices, hashes)
        np.add.at(hash_sums[:, 1], doc_indices, splitmix64(hashes))
        digests = [row.tobytes() for row in hash_sums]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "size": np.bincount(doc_indices, minlength=len(doc_ids)),
                "digest": digests,
            }
        )


def _pack_shingle_blocks(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    for doc_ids, hashes in _buffer_shingles(
        _iter_shingle_sets(batches, width),
        min(buckets * SHINGLES_PER_BLOCK, MAX_BUFFERED_SHINGLES),
    ):
        partition_keys = hashes.copy()
        is_hot = _isin_sorted(hashes, hot.value)
        partition_keys[is_hot] ^= splitmix64(doc_ids[is_hot])
        bucket_ids = (partition_keys % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "shingles": _to_binary_blocks(hashes[order], starts),
                "doc_ids": _to_binary_blocks(doc_ids[order], starts),
            }
        )


def _buffer_shingles(
    shingle_sets: Iterable[tuple[np.ndarray, ...]], flush_threshold: int
) -> Iterator[list[np.ndarray]]:
    """Buffer doc ids and hashes until ``flush_threshold`` is reached, so blocks stay full as the bucket count grows."""
    buffer, count = [], 0
    for doc_ids, doc_indices, hashes in shingle_sets:
        buffer.append((doc_ids[doc_indices], hashes))
        if (count := count + len(hashes)) >= flush_threshold:
            chunk, buffer, count = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield chunk
    if count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _to_binary_blocks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _build_bucket_tokens(bucket: pa.Table, hot: np.ndarray) -> pa.Table:
    """Map each shared shingle to a token by hashing its set of doc ids. Hot shingles keep their own hash."""
    hashes, doc_ids = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), np.uint64)
        for name in ("shingles", "doc_ids")
    )
    order = np.argsort(hashes)
    hashes, doc_ids = hashes[order], doc_ids[order]
    starts = find_run_starts(hashes)
    doc_counts = np.diff(starts, append=len(hashes))
    is_hot = _isin_sorted(hashes[starts], hot)
    shingle_tokens = np.where(
        is_hot, hashes[starts], np.add.reduceat(splitmix64(doc_ids), starts)
    )

    is_shared = is_hot | (doc_counts > 1)
    tokens = np.repeat(shingle_tokens[is_shared], doc_counts[is_shared])
    doc_ids = doc_ids[np.repeat(is_shared, doc_counts)]
    order = np.lexsort([tokens, doc_ids])
    starts = find_run_starts(doc_ids[order], tokens[order])
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]].view(np.int64),
            "token": tokens[order[starts]].view(np.int64),
            "weight": np.diff(starts, append=len(order)),
        }
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
