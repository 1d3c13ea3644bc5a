"""Text features for articles: TF-IDF weights and company mentions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
)

from tickerloom.functions.text import WORD_CHAR_PATTERN, words
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import run_in_parallel, materialize

TERM = f"{WORD_CHAR_PATTERN}{{2,}}"
# Caps the row count of the broadcast first-word lookup table, regardless of the number of companies.
FIRST_WORD_BUCKETS = 2**20


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model: a DataFrame of document frequencies and the training document count."""

    column: str
    frequencies: DataFrame
    documents: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str = "headline") -> TfIdf:
        terms = train_df.select(
            explode(array_distinct(words(column, TERM))).alias("term")
        )
        doc_freqs = terms.groupBy("term").agg(count("*").alias("doc_freq"))
        return cls(
            column,
            *run_in_parallel(
                train_df.sparkSession, lambda: materialize(doc_freqs), train_df.count
            ),
        )

    def transform(self, documents: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per document ``id`` and in-vocabulary term, with weights L2-normalized per document."""
        tokenized_df = materialize(
            documents.select(
                "id", *passthrough_cols, words(self.column, TERM).alias("terms")
            )
        )
        terms = tokenized_df.select(
            "id", *passthrough_cols, explode("terms").alias("term")
        )
        counts = (
            lookup_join(terms, self.frequencies, ["term"], "inner")
            .repartition("id")
            .groupBy("id", "term", *passthrough_cols)
            .agg(count("*").alias("term_count"), F.max("doc_freq").alias("doc_freq"))
        )
        tf_idf = expr(f"term_count * (ln({1 + self.documents}D / (1 + doc_freq)) + 1)")
        return counts.withColumn(
            "weight",
            tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("id"))),
        )


def find_mentions(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per article and company whose name appears as a phrase in the headline or summary.

    At each token that could start a company name, n-grams of the candidate name lengths are extracted
    and equi-joined to the names. Cost therefore scales with text size, not text size times company count.
    """
    names = companies.select("ticker", words("name").alias("words")).where(
        "size(words) > 0"
    )
    ngram_sizes = names.groupBy(_bucket(get("words", 0))).agg(
        collect_set(size("words")).alias("sizes")
    )
    name_phrases = names.select("ticker", array_join("words", " ").alias("phrase"))

    tokenized_fields = posexplode(array(words("headline"), words("summary"))).alias(
        "field", "words"
    )
    candidate_ngrams = (
        articles.select("id", "date", tokenized_fields)
        .select("*", posexplode("words").alias("at", "word"))
        .select("*", _bucket(col("word")))
        .join(broadcast(ngram_sizes), "bucket")
        .withColumn("size", explode("sizes"))
        .where("at + size <= size(words)")
        .selectExpr(
            "id",
            "date",
            "field",
            "array_join(slice(words, at + 1, size), ' ') AS phrase",
        )
    )
    return (
        lookup_join(
            materialize(candidate_ngrams),
            name_phrases,
            ["phrase"],
            "inner",
            unique=False,
        )
        .groupBy("id", "ticker", "date")
        .agg(count("*").alias("mentions"), expr("bool_or(field = 0) AS in_headline"))
    )


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(FIRST_WORD_BUCKETS)).alias("bucket")
