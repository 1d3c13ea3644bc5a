"""Deduplicate runs of lines across a corpus using winnowing. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.arrays import index_range, let
from tickerloom.llm.documents import (
    select_id_and_text,
    join_document_results,
    deduplicate_by_id,
)
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize

_WHITESPACE_CHARS = " \t\r\v\f"


def remove_repeated_lines(documents: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove every run of at least ``min_run`` lines that occurs earlier, in the same or another document.

    Returns the documents with ``text`` rewritten and ``n_removed_lines`` added. Lines are trimmed
    before comparison. Blank lines neither count towards nor break a run, and are removed only when
    inside one. Null texts and texts without duplicates are unchanged; a full duplicate becomes empty.
    Rows with a null id are dropped and the rest are deduplicated by id.

    The minimum of each window of ``min_run`` line hashes is its fingerprint, so identical runs always
    share one. Anchors with the same fingerprint are extended in both directions, and runs that still
    match are compared only with their first occurrence, avoiding pairwise comparison of duplicates.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    documents = deduplicate_by_id(documents)
    anchors = materialize(
        select_id_and_text(documents).select(
            "doc_id", inline(_winnow(col("text"), min_run))
        )
    )
    duplicate_fingerprints = (
        anchors.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    runs = materialize(
        _extend_anchors(
            lookup_join(
                anchors, materialize(duplicate_fingerprints), ["fingerprint"], "inner"
            ),
            min_run,
        )
    )

    run_key = ["fingerprint", "run"]
    position = struct("doc_id", "first_line")
    first_occurrences = runs.groupBy(*run_key).agg(
        F.min(position).alias("earliest"), count("*").alias("copies")
    )
    duplicate_runs = lookup_join(
        runs, materialize(first_occurrences.where("copies > 1")), run_key, "inner"
    ).where(position > col("earliest"))
    duplicate_indices = array_distinct(
        flatten(collect_list(sequence("first_line", "last_line")))
    )
    deletions = materialize(
        duplicate_runs.groupBy("doc_id").agg(duplicate_indices.alias("deleted"))
    )

    joined = join_document_results(
        documents.select("doc_id", struct("*").alias("row")), deletions, "left"
    )
    text = col("row.text").cast("string")
    deleted_indices = col("deleted")
    row = col("row").withField(
        "text",
        when(deleted_indices.isNull(), text).otherwise(
            _remove_lines(text, deleted_indices)
        ),
    )
    row = row.withField(
        "n_removed_lines", coalesce(array_size(deleted_indices), lit(0))
    )
    return joined.select(row.alias("row")).select("row.*")


def _winnow(text: Column, window_size: int) -> Column:
    """Return each window's leftmost minimum hash, with its surrounding lines and its offset within them."""

    def hash_line(line: Column, line_index: Column) -> Column:
        trimmed = btrim(line, lit(_WHITESPACE_CHARS))
        return when(
            trimmed != "",
            struct(xxhash64(trimmed).alias("hash"), line_index.alias("number")),
        )

    def select_anchors(lines: Column) -> Column:
        def find_min_index(start: Column) -> Column:
            hashes = F.slice(lines, start + 1, window_size)["hash"]
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def build_anchor(index: Column) -> Column:
            offset = least(index, lit(window_size - 1))
            context_lines = F.slice(
                lines, index - offset + 1, offset + max(window_size, 2)
            )
            return struct(
                lines[index]["hash"].alias("fingerprint"),
                context_lines.alias("around"),
                offset.alias("at"),
            )

        return transform(
            array_distinct(
                transform(index_range(size(lines) - window_size + 1), find_min_index)
            ),
            build_anchor,
        )

    return let(array_compact(transform(split(text, "\n"), hash_line)), select_anchors)


def _extend_anchors(anchors: DataFrame, window_size: int) -> DataFrame:
    """Expand each anchor into the windows that selected it. Overlapping windows cover longer runs.

    Single-line windows do not overlap, so line pairs are also emitted to cover blank lines inside a run.
    """
    candidate_windows = anchors.withColumn(
        "start", explode(index_range(size("around") - window_size + 1))
    )
    lines = F.slice("around", col("start") + 1, window_size)
    selects_anchor = col("start") + array_position(
        lines["hash"], array_min(lines["hash"])
    ) - 1 == col("at")
    width = (
        explode(sequence(lit(1), size("around")))
        if window_size == 1
        else lit(window_size)
    )
    run = F.slice("around", col("start") + 1, col("width"))
    return (
        candidate_windows.where(selects_anchor)
        .withColumn("width", width)
        .select(
            "doc_id",
            "fingerprint",
            xxhash64(run["hash"]).alias("run"),
            run[0]["number"].alias("first_line"),
            element_at(run, -1)["number"].alias("last_line"),
        )
    )


def _remove_lines(text: Column, deleted_indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), deleted_indices), lambda i: lines[i]
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
