"""Detect benchmark text in documents using a prefix-filtered set containment join.

A *passage* is a benchmark item or a sliding window over one. A *segment* is a region of a document
where benchmark shingles occur close together. A single scan of the corpus finds the segments, and all
later matching runs only on those.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.arrays import index_range, let
from tickerloom.llm.documents import select_id_and_text, deduplicate_by_id
from tickerloom.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    SLICE_ROWS,
    TokenizedTexts,
    hash_distinct_shingles,
    shingles,
    split_words,
    slice_text_batches,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

FILTER_BITS_PER_SHINGLE = 256
MAX_FILTER_BITS = 2**28

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEGMENT_KEY = ["doc_id", "width", "start"]
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "width": pa.int64(),
        "start": pa.int64(),
        "words": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "passage": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "verbatim": pa.bool_(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 13,
    containment: float | None = None,
    shingle_words: int = 5,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Passages are all sliding windows of ``window_words`` words in each item. If an item is shorter, or
    ``window_words`` is None, the whole item is one passage. By default a passage must match verbatim.
    With ``containment``, a document window of the same length only needs to contain that fraction of
    the passage's shingles. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased.

    Returns one row per id: ``doc_id``, ``n_words``, the merged ``spans`` of matched words (zero-based,
    end exclusive), ``n_hit``, the matched ``item_ids`` as sorted strings, and ``contaminated``, which
    is true if there are matches and they cover at least ``min_hit_percent`` percent of the words.
    Null text has no words. Items without words match nothing, items with a null id can match but are
    not listed, and duplicate rows count once.
    """
    if containment is not None and not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    item_passages = materialize(_extract_passages(benchmark, window_words))
    passages = item_passages.select(
        col("passage").alias("text"), xxhash64("passage").alias("passage_id")
    ).distinct()
    passage_shingles = passages.mapInArrow(
        partial(_shingle_passages, width=shingle_words),
        "passage_id long, shingle long, size long, width long, places long",
    )
    passage_shingles = materialize(
        passage_shingles.withColumn(
            "needed", ceil(F.round(col("size") * (containment or 1.0), 9))
        )
    )

    scan_results = materialize(
        _scan_documents(
            select_id_and_text(deduplicate_by_id(documents)), passage_shingles
        )
    )
    segments = scan_results.where(col("start").isNotNull())
    candidates = lookup_join(
        materialize(_find_candidate_pairs(segments, passage_shingles)),
        passages,
        ["passage_id"],
        "inner",
    )
    segment_candidates = candidates.groupBy(*_SEGMENT_KEY).agg(
        collect_list(struct("text", "needed")).alias("passages")
    )
    matches = segments.select(*_SEGMENT_KEY, "words").join(
        segment_candidates, _SEGMENT_KEY
    )
    matches = matches.mapInArrow(_verify_candidates, from_arrow_schema(_MATCH_SCHEMA))
    matches = materialize(matches if containment else matches.where("verbatim"))

    matched_items = lookup_join(
        matches.select("doc_id", "passage").distinct(),
        item_passages,
        ["passage"],
        "inner",
        unique=False,
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = scan_results.where(col("start").isNull()).select("doc_id", "n_words")
    hit_count = coalesce("n_hit", lit(0))
    return word_counts.join(
        _merge_spans(matches).join(item_ids, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        hit_count.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((hit_count > 0) & (100 * hit_count >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by :func:`find_contamination`, keeping all columns."""
    contaminated_ids = (
        find_contamination(documents, benchmark, **options)
        .where("contaminated")
        .select("doc_id")
    )
    return deduplicate_by_id(documents).join(
        materialize(contaminated_ids), "doc_id", "left_anti"
    )


def _extract_passages(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words).cast("int"))
        starts = index_range(size(words) - length + 1)
        return transform(
            starts, lambda i: array_join(F.slice(words, i + 1, length), " ")
        )

    lowercased = translate(
        coalesce(col("text"), lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    passage = explode(
        let(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), build_windows)
    )
    return (
        benchmark.select(col("item_id").cast("string"), passage.alias("passage"))
        .where("passage != ''")
        .distinct()
    )


def _shingle_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct shingle of each passage.

    Rows include the distinct shingle count (``size``), shingle ``width`` and number of start positions (``places``).
    """
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC_TRANSLATION)
        row_indices, hashes = hash_distinct_shingles(words, width)
        widths = np.minimum(words.counts, width)
        yield pa.record_batch(
            {
                "passage_id": batch["passage_id"].take(row_indices),
                "shingle": hashes.view(np.int64),
                "size": np.bincount(row_indices)[row_indices],
                "width": widths[row_indices],
                "places": (words.counts - widths + 1)[row_indices],
            }
        )


def _scan_documents(documents: DataFrame, passage_shingles: DataFrame) -> DataFrame:
    """Return one row per document with its ``n_words``, plus one row per candidate segment.

    Benchmark shingles are broadcast as a Bloom filter of at most ``MAX_FILTER_BITS`` bits. An oversized
    benchmark only raises the false positive rate, so more segments reach the join.
    """
    width_stats = (
        passage_shingles.groupBy("width")
        .agg(F.max("places"), F.min("needed"), F.count("*"))
        .collect()
    )
    num_bits = min(
        1
        << (
            FILTER_BITS_PER_SHINGLE * sum(stats[3] for stats in width_stats) + 64
        ).bit_length(),
        MAX_FILTER_BITS,
    )
    hash_halves = passage_shingles.select(
        explode(array("shingle", shiftrightunsigned("shingle", 32))).alias("half")
    )
    set_bits = hash_halves.select(pmod("half", lit(num_bits)).cast("int").alias("bit"))
    bitmasks = (
        set_bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        bloom.view(np.uint8)
    )
    scan_partition = partial(
        _scan_batches,
        bloom=bloom_broadcast,
        shapes=[stats[:3] for stats in width_stats],
    )
    return documents.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def _scan_batches(
    batches: Iterable[pa.RecordBatch], bloom: Broadcast, shapes: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids, words = batch["doc_id"].to_pylist(), split_words(
            batch["text"], ALPHANUMERIC_TRANSLATION
        )
        rows = [
            {"doc_id": doc_id, "n_words": count}
            for doc_id, count in zip(ids, words.counts.tolist())
        ]
        for shape in shapes:
            rows.extend(_find_candidate_segments(ids, words, bloom.value, *shape))
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _find_candidate_segments(
    ids: list[int],
    words: TokenizedTexts,
    bloom: np.ndarray,
    width: int,
    places: int,
    min_overlap: int,
) -> Iterator[dict]:
    """Group Bloom filter hits into segments and yield those with at least ``min_overlap`` shingles.

    Consecutive hits belong to the same segment if they are close enough to share a window.
    """
    row_indices, positions, hashes = shingles(words, width)
    for shift in (0, 32):
        bit_indices = (hashes.view(np.int64) >> shift) & (8 * len(bloom) - 1)
        hit_indices = np.flatnonzero((bloom[bit_indices >> 3] >> (bit_indices & 7)) & 1)
        row_indices = row_indices[hit_indices]
        positions = positions[hit_indices]
        hashes = hashes[hit_indices]
    starts = np.flatnonzero(
        (np.diff(positions, prepend=0) >= places)
        | (np.diff(row_indices, prepend=-1) != 0)
    )
    counts = np.diff(starts, append=len(positions))
    for start, count in zip(
        starts[counts >= min_overlap], counts[counts >= min_overlap]
    ):
        first_word = positions[start]
        last_word = positions[start + count - 1] + width - 1
        yield {
            "doc_id": ids[row_indices[start]],
            "width": width,
            "start": first_word - words.firsts[row_indices[start]],
            "words": words.data[words.starts[first_word] : words.ends[last_word]],
            "shingles": np.unique(hashes[start : start + count]).view(np.int64),
        }


def _find_candidate_pairs(
    segments: DataFrame, passage_shingles: DataFrame
) -> DataFrame:
    """Return (segment, passage) pairs that may share at least ``needed`` shingles.

    With both sets in the same order, rarest first, each must have at least ``needed`` shingles from their
    first common shingle onward. This is the prefix filter for passages and the positional filter for segments.
    """
    segment_shingles = segments.select(
        *_SEGMENT_KEY,
        size("shingles").alias("length"),
        explode("shingles").alias("shingle"),
    )
    frequencies = materialize(
        segment_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )

    def with_remaining_count(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        frequency_window = Window.partitionBy(*partition_cols).orderBy(
            desc_nulls_last("frequency"), desc("shingle")
        )
        return lookup_join(df, frequencies, ["shingle"]).withColumn(
            "remaining", row_number().over(frequency_window)
        )

    prefixes = with_remaining_count(passage_shingles, ["passage_id"]).where(
        "remaining >= needed AND frequency > 0"
    )
    prefixes = materialize(prefixes.select("shingle", "passage_id", "needed"))
    joined = lookup_join(
        with_remaining_count(segment_shingles, _SEGMENT_KEY),
        prefixes,
        ["shingle"],
        "inner",
        unique=False,
    )
    candidates = joined.where("length >= needed AND remaining >= needed")
    return candidates.select(*_SEGMENT_KEY, "passage_id", "needed").distinct()


def _verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify candidates against the actual words to rule out false positives from hash collisions."""
    segments = (
        segment.as_py() for batch in batches for segment in batch.to_struct_array()
    )
    matches = (
        match for segment in segments for match in _find_passage_matches(**segment)
    )
    while rows := list(islice(matches, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)


def _find_passage_matches(
    doc_id: int, width: int, start: int, words: bytes, passages: list[dict]
) -> Iterator[dict]:
    """Find matches by sliding a window of each passage's length over its shingle positions in the segment."""
    words = words.split()
    positions = defaultdict(list)
    for position, shingle in enumerate(_iter_word_ngrams(words, width)):
        positions[shingle].append(position)
    for passage in passages:
        passage_words = passage["text"].encode().split()
        passage_shingles = enumerate(set(_iter_word_ngrams(passage_words, width)))
        hits = sorted(
            (position, shingle_id)
            for shingle_id, shingle in passage_shingles
            for position in positions.get(shingle, ())
        )
        window_counts, right = Counter(), 0
        for window_start, outgoing_id in hits:
            while right < len(hits) and hits[right][0] + width <= window_start + len(
                passage_words
            ):
                window_counts[hits[right][1]] += 1
                right += 1
            if len(window_counts) >= passage["needed"]:
                match_end = hits[right - 1][0] + width
                yield {
                    "doc_id": doc_id,
                    "passage": passage["text"],
                    "start": start + window_start,
                    "end": start + match_end,
                    "verbatim": words[window_start:match_end] == passage_words,
                }
            window_counts[outgoing_id] -= 1
            if not window_counts[outgoing_id]:
                del window_counts[outgoing_id]


def _iter_word_ngrams(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(width)))


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn(
            "opens", when(col("start") <= prev_max_end, None).otherwise(col("start"))
        )
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
