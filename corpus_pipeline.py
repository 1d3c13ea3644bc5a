"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. It returns
only the columns of the ``documents`` table; the last stage also adds ``copy``. From the second
stage on, rows are deduplicated by ID and rows with a null ID are dropped.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickerloom.llm.decontamination import decontaminate
from tickerloom.llm.documents import read_input
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.jobs import SOURCE_WEIGHTS
from tickerloom.llm.language import fit_language_model, identify_languages
from tickerloom.llm.lines import remove_repeated_lines
from tickerloom.llm.mixing import assign_cyclic_weights, mix_sources
from tickerloom.runtime import new_scratch_path, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop rejected texts, including nulls and texts with no letters."""
    docs = docs.select(COLUMNS)
    return (
        identify_languages(docs, fit_language_model(docs))
        .where("NOT rejected")
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped only if removing its duplicate lines leaves it blank.
    """
    deduped_df = remove_repeated_lines(docs.select(COLUMNS))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Null and empty texts are always kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap ``benchmark``. Null and empty texts are kept."""
    return decontaminate(docs.select(COLUMNS), read_input(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Null counts as its own source."""
    docs = docs.select(COLUMNS)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage for the next stage."""
    docs = read_input(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
