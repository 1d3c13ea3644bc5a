"""Validate and read CSV files of any size from storage, each using its own header.

A large or compressed file is split into *blocks* of complete records. Each block gets the file's header
prepended and is parsed like a small delivered file. A file's status is the worst status of its blocks.
A small file is a single block, parsed by the task that reads it.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    format_string,
    lag,
    last,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from tickerloom import schemas
from tickerloom.operators.columns import union_all
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import (
    run_per_table,
    list_input_files,
    materialize,
    path_exists,
    session_setting,
    create_small_dataframe,
)
from tickerloom.sources import csv_delivery
from tickerloom.sources.csv_delivery import OK, STATUSES

log = logging.getLogger(__name__)

LINES_PER_CHUNK = 4096
# By default, Spark reads thousands of chunks or blocks per batch, which is millions of lines.
BLOCKS_PER_BATCH = 8
WHOLE_FILE_BYTES = 2**18
# Spark's default file open cost of 4 MB would create one task for every 32 small files.
OPEN_COST_BYTES = 2**15
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)$"
_FILE_KEYS = ["target", "path"]
_NUMBER_WIDTH = 20


class ParsedFolders(NamedTuple):
    """``files`` has target, path and status. ``blocks`` is the output of :func:`csv_delivery.parse_files`,
    with the file's path and status, and a ``file_id`` that orders blocks by file name and position.
    """

    files: DataFrame
    blocks: DataFrame

    def rejected(self) -> DataFrame:
        """Return each rejected file with its ``reason``. Order ``content`` by ``part`` to reconstruct its lines."""
        parts = self.blocks.where(col("status") != OK).selectExpr(
            *_FILE_KEYS, "file_id AS part", "text AS content"
        )
        return (
            self.files.where(col("status") != OK)
            .withColumnRenamed("status", "reason")
            .join(parts, _FILE_KEYS, "left")
        )


class _LocationContents(NamedTuple):
    """The paths of all files at a location, the full text of the small files, and the lines of the rest."""

    listed: DataFrame
    small_files: DataFrame
    other_lines: DataFrame | None


def parse_folders(spark: SparkSession, locations: Mapping[str, str]) -> ParsedFolders:
    """Parse the CSV file or folder that ``locations`` maps to each target table.

    Missing or empty locations are skipped. File names use natural sort order, so 9 precedes 10.
    """
    if unknown_tables := set(locations) - set(schemas.DATED_TABLES):
        raise ValueError(
            f"CSV files cannot be loaded into {', '.join(sorted(unknown_tables))}"
        )
    contents_by_table = run_per_table(
        spark, list(locations), lambda target: _open(spark, target, locations[target])
    )
    contents = [location for location in contents_by_table.values() if location]
    empty = create_small_dataframe(spark, [], "target string, path string, text string")
    with session_setting(spark, "spark.sql.files.openCostInBytes", OPEN_COST_BYTES):
        blocks = _parse_whole_files(
            union_all([empty, *(location.small_files for location in contents)])
        )
        statuses = blocks.select(*_FILE_KEYS, "status")
        if lines := [
            location.other_lines
            for location in contents
            if location.other_lines is not None
        ]:
            split_result = _parse_split_files(union_all(lines))
            blocks, statuses = blocks.unionByName(
                split_result.blocks
            ), statuses.unionByName(split_result.files)
    all_files = union_all(
        [empty.select(*_FILE_KEYS), *(location.listed for location in contents)]
    )
    # An empty file has no header, so mark it as bad_header.
    return ParsedFolders(
        materialize(
            all_files.join(statuses, _FILE_KEYS, "left").fillna("bad_header", "status")
        ),
        blocks,
    )


def _open(spark: SparkSession, target: str, location: str) -> _LocationContents | None:
    """Load a location's files. Size and name filters are pushed down, so only one reader opens each file."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files = reader.load(location) if path_exists(spark, location) else None
    if files is None or not (paths := list_input_files(files)):
        log.warning("There is no CSV file for %s at %s", target, location)
        return None
    key_exprs = (f"'{target}' AS target", "input_file_name() AS path")
    is_small = (col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    lines = None
    if not files.where(~is_small).isEmpty():
        lines = (
            spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
            .where(~is_small)
            .selectExpr(
                *key_exprs,
                "input_file_block_start() AS start",
                "monotonically_increasing_id() AS line",
                "value",
            )
        )
    all_files = spark.createDataFrame(pa.table({"path": paths})).selectExpr(
        key_exprs[0], "path"
    )
    return _LocationContents(
        all_files,
        files.where(is_small).selectExpr(*key_exprs, "string(content) AS text"),
        lines,
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse each file as one block, stripping the BOM and ensuring a trailing newline to match split files."""
    text = col("text")
    without_bom = files.withColumn(
        "text", when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    )
    terminated_text = when(text.endswith("\n"), text).otherwise(concat(text, lit("\n")))
    return _parse_blocks(
        without_bom.where(text != "").withColumns(
            {"text": terminated_text, "content": terminated_text, "block": lit("0")}
        )
    )


def _parse_split_files(lines: DataFrame) -> ParsedFolders:
    parsed = _parse_blocks(
        _with_headers(_merge_chunks_into_blocks(_group_lines_into_chunks(lines))),
        BLOCKS_PER_BATCH,
    )
    worst_status = min_by("status", array_position(lit(list(STATUSES)), col("status")))
    files = materialize(parsed.groupBy(*_FILE_KEYS).agg(worst_status.alias("status")))
    with_file_status = lookup_join(parsed.drop("status"), files, _FILE_KEYS, "inner")
    return ParsedFolders(
        files,
        with_file_status.withColumn(
            "row_count", expr(f"if(status = '{OK}', row_count, 0L)")
        ),
    )


def _parse_blocks(blocks: DataFrame, batch_rows: int | None = None) -> DataFrame:
    file_id = concat_ws(" ", "target", _natural_sort_key(col("path")), "path", "block")
    with_file_id = blocks.select(
        file_id.alias("file_id"), *_FILE_KEYS, "text", "content"
    )
    parsed = csv_delivery.parse_files(with_file_id, skip_blank_lines=True).drop(
        "rejected_content"
    )
    return materialize(parsed, batch_rows=batch_rows)


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into chunks, with ``place`` as the sort key within each file."""
    sort_key = format_string(
        f"%0{_NUMBER_WIDTH}d" * 2, "start", expr(f"line div {LINES_PER_CHUNK}")
    )
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    chunks = lines.groupBy(*_FILE_KEYS, sort_key.alias("place")).agg(
        concat_ws("\n", sorted_lines, lit("")).alias("text")
    )
    with_quote_flags = chunks.withColumns(
        {
            "opens": csv_delivery.ends_inside_quotes(col("text")),
            "stays_open": csv_delivery.ends_inside_quotes(concat(lit('"'), "text")),
        }
    )
    return materialize(with_quote_flags, batch_rows=BLOCKS_PER_BATCH)


def _merge_chunks_into_blocks(chunks: DataFrame) -> DataFrame:
    """Merge each chunk that starts inside a quoted field with the previous one, unless the field is never closed.

    Each chunk sets, preserves or toggles the open-quote state. The state can therefore be derived from
    the last chunk that set it and the number of toggles since, so no task scans a file sequentially.
    """
    file_window = Window.partitionBy(*_FILE_KEYS)
    running_window = file_window.orderBy("place")
    base_state = when(
        col("opens") == col("stays_open"), col("opens").cast("int") + col("flips")
    )
    is_continuation = lag("is_open", 1, False).over(running_window) & (
        col("place") <= col("last_closed")
    )
    block_starts = (
        chunks.drop("text")
        .withColumn(
            "flips", count_if(col("opens") & ~col("stays_open")).over(running_window)
        )
        .withColumn(
            "is_open",
            (
                coalesce(last(base_state, True).over(running_window), lit(0))
                + col("flips")
            )
            % 2
            == 1,
        )
        .withColumn(
            "last_closed", F.max(when(~col("is_open"), col("place"))).over(file_window)
        )
        .withColumn("begins", when(is_continuation, None).otherwise(col("place")))
        .select(
            *_FILE_KEYS, "place", F.max("begins").over(running_window).alias("block")
        )
    )
    block_text = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], ""
    )
    blocks = (
        chunks.join(block_starts, [*_FILE_KEYS, "place"])
        .groupBy(*_FILE_KEYS, "block")
        .agg(block_text.alias("text"))
    )
    return materialize(blocks, batch_rows=BLOCKS_PER_BATCH)


def _with_headers(blocks: DataFrame) -> DataFrame:
    first_records = blocks.withColumn(
        "record", csv_delivery.first_record(col("text"))
    ).where("record != ''")
    headers = first_records.groupBy(*_FILE_KEYS).agg(
        F.min(struct("block", "record")).alias("first")
    )
    header = when(col("block") > col("first.block"), col("first.record"))
    return (
        lookup_join(blocks, materialize(headers), _FILE_KEYS)
        .where("first IS NULL OR block >= first.block")
        .select(
            *_FILE_KEYS,
            "block",
            "text",
            concat_ws("\n", header, "text").alias("content"),
        )
    )


def _natural_sort_key(path: Column) -> Column:
    """Zero-pad the numbers in ``path``, inverting the file name's digits if it starts with a minus sign."""
    zero_prefixed = regexp_replace(path, r"\d++", "0" * _NUMBER_WIDTH + "$0")
    padded = regexp_replace(zero_prefixed, rf"0*(\d{{{_NUMBER_WIDTH},}}+)", "$1")
    file_name = substring_index(padded, "/", -1)
    file_name = when(
        file_name.startswith("-"),
        translate(file_name, string.digits, string.digits[::-1]),
    ).otherwise(file_name)
    return concat(regexp_extract(padded, ".*/", 0), file_name)
