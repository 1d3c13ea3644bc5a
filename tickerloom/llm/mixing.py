"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.documents import join_document_results, deduplicate_by_id
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.numbering import number_rows
from tickerloom.runtime import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OFFSET_RANGE = 2**32


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with the null source last."""
    sources = (
        documents.where(col("doc_id").isNotNull())
        .select(col("source").cast("string"))
        .distinct()
    )
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank")
    weight = lit([float(weight) for weight in weight_cycle])[
        ((col("rank") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document are needed to reach its source's ``target`` word count.

    ``budget`` times the total word count is allocated using the ``source`` and ``weight`` columns of
    ``weights``. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Returns doc_id, source, size, source_size, target and copies, one row per id.

    The expected number of copies per document is target / source_size. Its cumulative sum within each
    source is shifted by an offset derived from ``seed``, and a document is sampled once for each integer
    the sum crosses. Documents are sorted by size, so a source misses its target by less than its longest
    document; ties are broken by a seeded hash of the id. Null is treated as its own source, a null
    text has size 0, and sources with no words or no positive weight are not sampled.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    document_sizes = materialize(
        deduplicate_by_id(documents).select(
            "doc_id", _null_safe_source_key(), word_count.alias("size")
        )
    )
    ranked = number_rows(
        document_sizes,
        ["key", "size", xxhash64("doc_id", lit(seed)), "doc_id"],
        "place",
    )

    source_totals = ranked.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    source_targets = _allocate_word_targets(
        materialize(
            source_totals.join(source_weights, "key", "left").fillna({"weight": 0})
        ),
        budget,
        max_epochs,
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64("key", lit(seed)), lit(_OFFSET_RANGE)) / _OFFSET_RANGE
    index_in_source = col("place") - col("first_place")
    # Exclude the integer part from the cumulative sum so that rounding error cannot add a copy.
    base_copies = floor(expected_copies)
    fraction = expected_copies % 1
    copies = (
        base_copies
        + floor(offset + fraction * (index_in_source + 1))
        - floor(offset + fraction * index_in_source)
    )
    return lookup_join(ranked, source_targets, ["key"], "inner").select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to :func:`plan_mix`, returning one row per copy, numbered from 1 in ``copy``."""
    sampled = plan_mix(documents, weights, budget, max_epochs, seed).where("copies > 0")
    copies = sampled.select("doc_id", explode(sequence(lit(1), "copies")).alias("copy"))
    return join_document_results(
        deduplicate_by_id(documents).drop("copy"), copies, "inner"
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _allocate_word_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < cap)
        total_words, capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped
