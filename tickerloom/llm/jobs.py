"""Jobs that run the corpus operators on a data directory with production parameters.

The directory contains ``documents``, ``benchmark``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.documents import read_input
from tickerloom.llm.jaccard import near_duplicate_groups
from tickerloom.llm.language import fit_language_model, identify_languages
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.lines import remove_repeated_lines
from tickerloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickerloom.llm.neighbours import build_index, search
from tickerloom.llm.pii import ENTITY_KINDS, sanitize
from tickerloom.llm.quality import fit_quality_model, score_quality
from tickerloom.llm.sentences import remove_repeated_spans

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 20
MIN_QUALITY = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% coverage."""
    contamination = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of them out of training."""
    documents = read_input(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th vector by id."""
    vectors = read_input(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines, keeping the first occurrence."""
    return remove_repeated_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's spans of PII, and of the words that disclose it, as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitize(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-sentence spans, keeping the first occurrence."""
    return remove_repeated_spans(read_input(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus size, with cyclic source weights 5, 2 and 1 and at most two epochs."""
    documents = read_input(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_size = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding a quarter of the labels out of training."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    labels = (
        read_input(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scores = score_quality(documents, fit_quality_model(documents, labels))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
