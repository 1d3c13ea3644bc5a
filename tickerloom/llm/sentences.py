"""Remove duplicate passages from a corpus by hashing sliding spans of sentences and words."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    sequence,
    struct,
)

from tickerloom.llm.documents import (
    select_id_and_text,
    join_document_results,
    deduplicate_by_id,
)
from tickerloom.llm.word_runs import find_duplicate_word_spans
from tickerloom.llm.words import (
    concat_ranges,
    find_run_starts,
    splitmix64,
    slice_text_batches,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import (
    materialize,
    materialize_with_cleanup,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

MAX_SENTENCE_CHARS = 240
_SPLIT_WINDOW_RADIUS = 3
_WORDS_BETWEEN_TIED_SPLITS = 8

# Matches a sentence and its trailing whitespace. A sentence ends at a line break, at CJK terminal
# punctuation, or at terminal punctuation (plus any closing quotes or brackets) followed by whitespace.
_SENTENCE_PATTERN = re.compile(
    r"""(?=\S)(?:[^.!?\n。！？]++|[.!?]++(?!["'”’»)\]]*+(?:\s|\Z)))*+[.!?。！？]*+["'”’»)\]」』]*+\s*+"""
)
_WORD_PATTERN = re.compile(r"(\S+)(\s*)")
_SPAN_SCHEMA = "doc_id long, first int, count int, hash long, check int"


class SpanRule(NamedTuple):
    """Length thresholds for a span of sentences to count as a passage.

    A span needs at least ``sentences`` sentences and ``min_chars`` characters, since shorter spans repeat
    by chance. A span of at least ``enough_chars`` characters qualifies regardless of sentence count.
    """

    sentences: int = 3
    min_chars: int = 100
    enough_chars: int = 140


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule(), enough_words: int = 50
) -> DataFrame:
    """Remove duplicate passages within and across documents, keeping the first occurrence.

    A passage is a span of sentences that satisfies ``rule``, or any span of at least ``enough_words``
    words, regardless of sentence boundaries.

    Returns one row per id: doc_id, the remaining ``text``, ``n_removed_sentences`` and
    ``n_removed_chars``. Sentences are compared after whitespace normalization and removed along with
    their trailing whitespace. Null texts and texts without duplicates are returned unchanged. Rows with
    a null id are dropped and duplicate rows count once. A sentence that extends beyond a duplicate word
    span loses only those words and is not counted as removed.

    Only the shortest passages starting or ending at each sentence are hashed, since they cover every
    longer passage. Each is compared only with its first occurrence, regardless of the number of duplicates.
    """
    if rule.sentences < 1 or rule.enough_chars < 1 or enough_words < 1:
        raise ValueError(
            "A passage needs at least one sentence, one word and one character"
        )
    texts = select_id_and_text(deduplicate_by_id(documents))
    duplicate_sentences = materialize_with_cleanup(
        lambda: _find_duplicate_sentences(texts, rule)
    )
    duplicate_word_spans = materialize_with_cleanup(
        lambda: find_duplicate_word_spans(texts, enough_words)
    )
    return join_document_results(
        join_document_results(texts, duplicate_sentences, "left"),
        duplicate_word_spans,
        "left",
    ).mapInArrow(
        _remove_spans_from_batches,
        "doc_id long, text string, n_removed_sentences long, n_removed_chars long",
    )


def _find_duplicate_sentences(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the sentence indices to drop (``removed``) for each document with duplicate passages."""
    spans = materialize(texts.mapInArrow(partial(_hash_spans, rule=rule), _SPAN_SCHEMA))
    key_cols = ["hash", "check"]
    position = struct("doc_id", "first")
    duplicate_hashes = materialize(
        spans.groupBy("hash")
        .agg(count("*").alias("copies"))
        .where("copies > 1")
        .select("hash")
    )
    candidates = materialize(lookup_join(spans, duplicate_hashes, ["hash"], "inner"))
    earliest = materialize(
        candidates.groupBy(*key_cols).agg(F.min(position).alias("earliest"))
    )
    duplicates = lookup_join(candidates, earliest, key_cols, "inner").where(
        position > col("earliest")
    )
    sentence_ranges = collect_list(sequence("first", col("first") + col("count") - 1))
    return duplicates.groupBy("doc_id").agg(
        array_distinct(flatten(sentence_ranges)).alias("removed")
    )


def split_sentences(text: str | None) -> list[str]:
    """Split text into sentences that concatenate back to the input, minus its leading whitespace.

    Sentences longer than ``MAX_SENTENCE_CHARS`` are split further so that unpunctuated text also yields spans.
    """
    sentences = []
    for sentence in _SENTENCE_PATTERN.findall(text or ""):
        is_too_long = (
            len(sentence) > MAX_SENTENCE_CHARS
            and len(" ".join(sentence.split())) > MAX_SENTENCE_CHARS
        )
        sentences += _split_long_sentence(sentence) if is_too_long else [sentence]
    return sentences


def _split_long_sentence(sentence: str) -> list[str]:
    """Split at local minima of the word hashes (content-defined chunking), so identical passages split identically."""
    words = _WORD_PATTERN.findall(sentence)
    hashes = [zlib.crc32(word.encode()) for word, _ in words]
    boundaries = [0]
    for i in range(_SPLIT_WINDOW_RADIUS, len(words) - _SPLIT_WINDOW_RADIUS):
        is_nearby_tie = (
            hashes[i] == hashes[boundaries[-1]]
            and i - boundaries[-1] < _WORDS_BETWEEN_TIED_SPLITS
        )
        if not is_nearby_tie and hashes[i] == min(
            hashes[i - _SPLIT_WINDOW_RADIUS : i + _SPLIT_WINDOW_RADIUS + 1]
        ):
            boundaries.append(i)
    return [
        "".join(map("".join, words[start:end]))
        for start, end in pairwise([*boundaries, len(words)])
    ]


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sentences_by_doc = [split_sentences(text) for text in batch["text"].to_pylist()]
        sentences = [
            " ".join(sentence.split())
            for doc_sentences in sentences_by_doc
            for sentence in doc_sentences
        ]
        sentence_counts = np.array(
            [len(doc_sentences) for doc_sentences in sentences_by_doc]
        )
        doc_indices = np.repeat(np.arange(len(sentence_counts)), sentence_counts)
        starts, lengths = _find_shortest_passages(
            np.fromiter(map(len, sentences), np.int64), doc_indices, rule
        )
        if not len(starts):
            continue

        digests = b"".join(
            [xxhash.xxh3_128_digest(sentence.encode()) for sentence in sentences]
        )
        sentence_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)[
            concat_ranges(starts, lengths)
        ]
        positional_hashes = splitmix64(
            sentence_hashes + splitmix64(concat_ranges(0, lengths))[:, None]
        )
        span_hashes = np.add.reduceat(positional_hashes, np.cumsum(lengths) - lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[starts]),
                "first": concat_ranges(0, sentence_counts)[starts].astype(np.int32),
                "count": lengths.astype(np.int32),
                "hash": span_hashes[:, 0].astype(np.int64),
                "check": span_hashes[:, 1].astype(np.int32),
            }
        )


def _find_shortest_passages(
    char_counts: np.ndarray, doc_indices: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and sentence count of the shortest passages starting or ending at each sentence."""
    indices = np.arange(len(char_counts))

    def get_min_lengths(sizes: np.ndarray) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        n_for_min_chars, n_for_enough_chars = (
            np.searchsorted(offsets, offsets[:-1] + n) - indices
            for n in (rule.min_chars, rule.enough_chars)
        )
        return np.minimum(
            np.maximum(n_for_min_chars, rule.sentences), n_for_enough_chars
        )

    forward_lengths = get_min_lengths(char_counts)
    backward_lengths = get_min_lengths(char_counts[::-1])[::-1]
    backward_starts = indices + 1 - backward_lengths
    is_new = (backward_starts >= 0) & (
        forward_lengths[backward_starts.clip(0)] != backward_lengths
    )
    starts = np.concatenate([indices, backward_starts[is_new]])
    lengths = np.concatenate([forward_lengths, backward_lengths[is_new]])
    is_within_doc = (
        np.append(doc_indices, -1)[np.minimum(starts + lengths - 1, len(char_counts))]
        == doc_indices[starts]
    )
    return starts[is_within_doc], lengths[is_within_doc]


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        n_removed_sentences, n_removed_chars = np.zeros((2, len(batch)), np.int64)
        for i, (sentence_indices, word_spans) in enumerate(
            zip(batch["removed"].to_pylist(), batch["word_runs"].to_pylist())
        ):
            if sentence_indices or word_spans:
                text = texts[i]
                texts[i], n_removed_sentences[i] = _remove_spans_from_text(
                    text, sentence_indices or [], word_spans or []
                )
                n_removed_chars[i] = len(text) - len(texts[i])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, batch["text"].type),
                "n_removed_sentences": n_removed_sentences,
                "n_removed_chars": n_removed_chars,
            }
        )


def _remove_spans_from_text(
    text: str, sentence_indices: list[int], word_spans: list[dict]
) -> tuple[str, int]:
    """Return the text without the given sentences and word spans, and the number of fully removed sentences."""
    is_removed = np.zeros(len(text), bool)
    indent = len(text) - len(text.lstrip())
    sentence_starts = list(accumulate(map(len, split_sentences(text)), initial=indent))
    for i in sentence_indices:
        is_removed[sentence_starts[i] : sentence_starts[i + 1]] = True
    if word_spans:
        word_starts = [*map(re.Match.start, _WORD_PATTERN.finditer(text)), len(text)]
        for span in word_spans:
            is_removed[word_starts[span["start"]] : word_starts[span["end"]]] = True
    retained_segments = (
        text[start:end]
        for start, end in pairwise([*find_run_starts(is_removed), len(text)])
        if not is_removed[start]
    )
    return "".join(retained_segments), int(
        np.logical_and.reduceat(is_removed, sentence_starts[:-1]).sum()
    )
