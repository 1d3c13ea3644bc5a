"""Find duplicate word spans in a corpus, regardless of where they start and end.

Each sliding window of words is anchored at its minimizer (smallest shingle hash), and consecutive
windows with the same anchor form an anchored span. Identical windows have identical anchors, so a later
copy of an anchored span is a duplicate in full, and individual windows only need to be compared where
different spans share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from tickerloom.llm.documents import join_document_results
from tickerloom.llm.words import (
    TokenizedTexts,
    concat_ranges,
    find_run_starts,
    splitmix64,
    split_words,
    slice_text_batches,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_IDENTITY_TRANSLATION = bytes(range(256))
_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_SPAN_SCHEMA = "doc_id long, start int, end int, anchor long, hash long"


def find_duplicate_word_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``word_runs`` (start, end) covering duplicate ``width``-word windows, for each document that has any."""
    spans = materialize(
        texts.mapInArrow(partial(_hash_anchored_spans, width=width), _WORD_SPAN_SCHEMA)
    )
    first_spans, duplicate_spans = _split_first_and_duplicates(
        materialize(_filter_by_shared_anchors(spans.where("anchor IS NOT NULL")))
    )

    candidates = join_document_results(
        texts,
        _collect_runs_by_document(_filter_by_shared_anchors(first_spans)),
        "inner",
    )
    windows = materialize(
        candidates.mapInArrow(partial(_hash_windows, width=width), _WORD_SPAN_SCHEMA)
    )
    _, duplicate_windows = _split_first_and_duplicates(windows, min_copies=2)
    return _collect_runs_by_document(
        spans.where("anchor IS NULL")
        .unionByName(duplicate_spans)
        .unionByName(duplicate_windows)
    )


def _filter_by_shared_anchors(spans: DataFrame) -> DataFrame:
    shared_anchors = materialize(
        spans.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return lookup_join(spans, shared_anchors, ["anchor"], "inner")


def _split_first_and_duplicates(
    spans: DataFrame, min_copies: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split spans that occur at least ``min_copies`` times into first occurrences and duplicates."""
    key_cols = ["anchor", "hash"]
    position = struct("doc_id", "start", "end")
    earliest = spans.groupBy(*key_cols).agg(
        F.min(position).alias("earliest"), count("*").alias("copies")
    )
    earliest = materialize(earliest.where(col("copies") >= min_copies).drop("copies"))
    duplicates = lookup_join(spans, earliest, key_cols, "inner").where(
        position > col("earliest")
    )
    return earliest.select("earliest.*", *key_cols), duplicates.select(spans.columns)


def _collect_runs_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("word_runs")
    )


def _hash_anchored_spans(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Hash every anchored span. Duplicates within a document are resolved locally and emitted merged, with a null anchor."""
    for batch in slice_text_batches(batches):
        words = _tokenize_batch(batch)
        window_counts = np.maximum(words.counts - width + 1, 0)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = concat_ranges(words.firsts, window_counts)
        if not len(window_starts):
            continue
        anchor_positions, anchors = _find_minimizers(words, window_starts, width)
        group_starts = find_run_starts(anchor_positions)
        doc_indices = doc_indices[group_starts]
        anchors = anchors[group_starts]
        starts = window_starts[group_starts]
        ends = np.maximum.reduceat(window_starts, group_starts) + width
        hashes = _hash_ranges(words, starts, ends)

        order = np.lexsort((hashes, anchors, doc_indices))
        is_first = np.zeros(len(order), bool)
        is_first[
            order[find_run_starts(doc_indices[order], anchors[order], hashes[order])]
        ] = True
        yield _build_runs_batch(
            batch,
            words,
            doc_indices[is_first],
            starts[is_first],
            ends[is_first],
            anchors[is_first],
            hashes[is_first],
        )
        if len(duplicate_indices := np.flatnonzero(~is_first)):
            merge_starts = find_run_starts(
                doc_indices[duplicate_indices],
                duplicate_indices - np.arange(len(duplicate_indices)),
            )
            head_indices = duplicate_indices[merge_starts]
            yield _build_runs_batch(
                batch,
                words,
                doc_indices[head_indices],
                starts[head_indices],
                np.maximum.reduceat(ends[duplicate_indices], merge_starts),
            )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Hash every sliding window within each document's ``word_runs``."""
    for batch in slice_text_batches(batches):
        words, spans = _tokenize_batch(batch), batch["word_runs"].flatten()
        doc_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["word_runs"]).to_numpy()
        )
        span_starts, span_ends = (
            spans.field(name).to_numpy() for name in ("start", "end")
        )
        window_counts = span_ends - span_starts - width + 1
        starts = concat_ranges(words.firsts[doc_indices] + span_starts, window_counts)
        key_arrays = _find_minimizers(words, starts, width)[1], _hash_ranges(
            words, starts, starts + width
        )
        yield _build_runs_batch(
            batch,
            words,
            np.repeat(doc_indices, window_counts),
            starts,
            starts + width,
            *key_arrays,
        )


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    normalized_texts = [
        " ".join((text or "").split()) for text in batch["text"].to_pylist()
    ]
    return split_words(
        pa.array(normalized_texts, pa.large_string()), _IDENTITY_TRANSLATION
    )


def _find_minimizers(
    words: TokenizedTexts, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's leftmost minimizer, doubling the range covered on each pass."""
    shingle_width = max(width // 3, 1)
    positions = np.arange(len(words.hashes) - shingle_width + 1)
    hashes = _hash_ranges(words, positions, positions + shingle_width)
    range_size = 1
    while step := min(range_size, width - shingle_width + 1 - range_size):
        positions = np.where(
            hashes[step:] < hashes[:-step], positions[step:], positions[:-step]
        )
        hashes = np.minimum(hashes[step:], hashes[:-step])
        range_size = range_size + step
    return positions[window_starts], hashes[window_starts]


def _hash_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each word range from prefix sums, so the cost is independent of range length."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(len(words.hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.insert(np.cumsum(words.hashes * powers), 0, 0)
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _build_runs_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    *key_arrays: np.ndarray,
) -> pa.RecordBatch:
    anchors, hashes = [array.astype(np.int64) for array in key_arrays] or [
        pa.nulls(len(doc_indices), pa.int64())
    ] * 2
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (starts - words.firsts[doc_indices]).astype(np.int32),
            "end": (ends - words.firsts[doc_indices]).astype(np.int32),
            "anchor": anchors,
            "hash": hashes,
        }
    )
