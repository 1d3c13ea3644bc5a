"""Input and preprocessing helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, min_by, struct, to_json

from tickerloom.functions.names import quoted


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``content_col`` with nulls last.

    Only the ids are shuffled unless there are duplicates.
    """
    df = df.where(col(id_col).isNotNull())
    if (
        df.select(col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return df
    row = struct(*map(quoted, df.columns))
    sort_key = struct(isnull(content_col), col(content_col), to_json(row))
    return (
        df.groupBy(col(id_col).alias("id"))
        .agg(min_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join results that cover a large fraction of the corpus back to the documents.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return documents.join(results.hint("shuffle_hash"), "doc_id", how)
