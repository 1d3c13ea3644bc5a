"""Recognise licences by the digest of their normalised text. Built-in functions only."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tickerloom.llm.arrays import let
from tickerloom.llm.documents import select_id_and_text, deduplicate_by_id
from tickerloom.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from tickerloom.operators.joins import lookup_join
from tickerloom.runtime import materialize

# Ordered from least to most restrictive.
CATEGORIES = ("permissive", "copyleft", "restricted", "proprietary")

# Spelling variants mapped to their canonical form, written without spaces or punctuation.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "version": "v",
    "whilst": "while",
}

# A copyright statement runs to the end of its line, or up to "all rights reserved" or a licence notice.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[])|©|\(c\) *+[0-9]{4})"
    r"[^\n]*?(?=all rights reserved|(?:licen[sc]ed|released) under|$)"
)
_LIST_MARKER_PATTERN = r"(?:[0-9]{1,2}[.)]|[a-z]\))(?=[ \t])"
_LINE_PREFIX_PATTERN = rf"(?md)^[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE_PATTERN}|\(?{_LIST_MARKER_PATTERN})"
_PUNCTUATION_PATTERN = r"[^a-z\n&\p{L}\p{N}]+"


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load common open licences and notices as ``license``, ``category`` and ``text``. Add your own by union."""
    columns = [pa.array(column) for column in zip(*iter_license_texts())]
    return spark.createDataFrame(
        pa.table(columns, names=["license", "category", "text"])
    )


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the licence catalogue.

    Matching ignores case, punctuation, whitespace, list markers, copyright lines and spelling
    variants. It is otherwise exact, so neither a mention within a sentence nor a modified licence
    text matches as a whole.

    Returns one row per id: doc_id, the sorted ``licenses``, the strictest ``category`` among them, and
    ``is_license_text``, which is true if the full text matches. "All rights reserved" is reported only
    when no licence is granted. Null, empty or unmatched texts have no licences and the category "none".
    Rows with a null id are dropped and the rest are deduplicated by id.
    """
    if catalogue is None:
        catalogue = load_builtin_catalogue(documents.sparkSession)
    normalized_text = replace(_normalize_lines(col("text")), lit("\n"))
    license_lookup = catalogue.select(
        "license", "category", normalized_text.alias("unit")
    ).where("license IS NOT NULL AND unit != ''")
    license_lookup = license_lookup.select(
        "license", "category", _digest(col("unit")).alias("digest")
    )
    license_lookup = materialize(license_lookup.distinct().repartition(1))

    texts = select_id_and_text(deduplicate_by_id(documents))
    candidates = texts.select(
        "doc_id",
        posexplode(let(_normalize_lines(col("text")), _extract_match_candidates)).alias(
            "rank", "unit"
        ),
    )
    digests = candidates.where("unit != ''").select(
        "doc_id", "rank", _digest(col("unit")).alias("digest")
    )

    is_grant = col("license") != ALL_RIGHTS_RESERVED
    strictness = struct(
        array_position(lit(list(CATEGORIES)), col("category")), "category"
    )
    matches = (
        lookup_join(digests, license_lookup, ["digest"], "inner", unique=False)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(when(is_grant, col("license")))).alias("granted"),
            F.max(when(is_grant, strictness))["category"].alias("strictest"),
            F.min("rank").alias("rank"),
        )
    )
    is_reserved_only = size("granted") == 0
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            when(is_reserved_only, lit([ALL_RIGHTS_RESERVED]))
            .otherwise(coalesce("granted", array()))
            .alias("licenses"),
            when(is_reserved_only, "proprietary")
            .otherwise(coalesce("strictest", lit("none")))
            .alias("category"),
            col("rank").eqNullSafe(0).alias("is_license_text"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase and strip copyright statements, list markers, punctuation and spaces, keeping line breaks."""
    return regexp_replace(
        regexp_replace(lower(text), _LINE_PREFIX_PATTERN, ""), _PUNCTUATION_PATTERN, ""
    )


def _extract_match_candidates(lines: Column) -> Column:
    """Return the full text followed by its paragraphs and lines, deduplicated."""
    blocks = concat(array(lines), split(lines, "\n\n"))
    unwrapped_blocks = transform(blocks, lambda block: replace(block, lit("\n")))
    return array_distinct(concat(unwrapped_blocks, split(lines, "\n")))


def _digest(text: Column) -> Column:
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(canonical))
    return unhex(md5(text))
