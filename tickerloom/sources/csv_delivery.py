"""Validate and parse delivered CSV files. Each file is either fully loaded or rejected.

A delivery has one file per row: ``file_id``, ``target`` table and ``content``. Headers vary between
files, and a bad record must reject only its own file. Spark's CSV reader supports neither,
so files are parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    btrim,
    col,
    concat,
    exists,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tickerloom import schemas
from tickerloom.functions.dates import leading_day
from tickerloom.functions.numbers import parse_double, parse_whole
from tickerloom.operators.series import Series
from tickerloom.runtime import constant, materialize

OK = "ok"
# In order of precedence: a file gets the first status that applies.
STATUSES = ("missing", "bad_header", "malformed", "bad_date", OK)
REJECT_COLUMNS = {
    "file_id": "bigint",
    "target": "string",
    "reason": "string",
    "content": "string",
}
# Field values parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Only a leading quote opens a quoted field. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+[^,\r\n]*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"?'

_PARSERS = {"date": leading_day, "double": parse_double, "bigint": parse_whole}


def parse_files(files: DataFrame, skip_blank_lines: bool = False) -> DataFrame:
    """Parse each file into ``header`` and ``records``, and assign it one of the ``STATUSES``.

    ``row_count`` is the number of records to load from the file. Empty lines are always skipped;
    ``skip_blank_lines`` also skips lines containing only spaces and tabs.
    """
    lines = regexp_extract_all(
        regexp_replace("content", "\\A\ufeff", ""), lit(_RECORD), 0
    )
    if skip_blank_lines:
        lines = F.filter(lines, lambda line: btrim(line, lit(" \t")) != "")
    tokenized = files.withColumn("lines", lines).withColumns(
        {
            "closed": try_element_at("lines", lit(-1)).rlike(_CLOSED_RECORD),
            "lines": transform("lines", _split_fields),
        }
    )
    parsed_files = tokenized.selectExpr(
        "*",
        "transform(get(lines, 0), name -> lower(name)) AS header",
        "slice(lines, 2, array_size(lines)) AS records",
    )
    return parsed_files.withColumn("status", _file_status()).selectExpr(
        *(name for name in files.columns if name != "content"),
        "status",
        f"if(status = '{OK}', size(records), 0L) AS row_count",
        f"if(status = '{OK}', NULL, content) AS rejected_content",
        "header",
        "records",
    )


def first_record(content: Column) -> Column:
    """Return the first non-blank record, or '' if there is none."""
    return regexp_extract(content, rf"\A(?:[ \t]*+[\r\n])*+({_RECORD})", 1)


def ends_inside_quotes(lines: Column) -> Column:
    """Return whether ``lines`` ends in an unclosed quoted field. The last line must include its line break."""
    return ~lines.rlike(rf"\A(?:{_CLOSED_FIELD}[,\r\n])*+\z")


def select_file_statuses(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.select("file_id", "target", "status", "row_count")


def rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason and their raw content for repair."""
    rejected = parsed_files.where(col("status") != OK)
    return rejected.selectExpr(
        "file_id", "target", "status AS reason", "rejected_content AS content"
    )


def extract_typed_records(
    parsed_files: DataFrame, table: str, *extra_exprs: str
) -> DataFrame:
    """Extract records from the accepted files for ``table``, mapped by header name and cast to its schema.

    ``extra_exprs`` are selected first and may reference the file's columns and the 1-based ``record_no``.
    """
    columns = schemas.data_columns(table)
    field_indexes = {
        f"_{name}_at": expr(f"int(array_position(header, '{name}')) - 1")
        for name in columns
    }
    records = (
        parsed_files.where((col("status") == OK) & (col("target") == table))
        .withColumns(field_indexes)
        .selectExpr("*", "posexplode(records) AS (_index, _fields)")
        .withColumn("record_no", col("_index") + 1)
        .selectExpr(
            *extra_exprs, *(f"get(_fields, _{name}_at) AS {name}" for name in columns)
        )
    )
    return cast_to_schema(records, table)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to the types in ``table``'s schema. Missing or unparseable values become null."""
    columns = schemas.data_columns(table)
    nullify_exprs = {
        name: expr(f"if({name} IN {NULL_TOKENS}, NULL, {name})") for name in columns
    }
    cast_exprs = {
        name: _PARSERS[dtype](col(name))
        for name, dtype in columns.items()
        if dtype != "string"
    }
    return df.withColumns(nullify_exprs).withColumns(cast_exprs)


def compute_record_offsets(parsed_files: DataFrame) -> DataFrame:
    """Compute each accepted file's offset: the total record count of earlier files with the same target.

    IDs are derived from these offsets, which avoids sorting the records themselves.
    """
    row_counts = parsed_files.where("row_count > 0").select(
        "target", "file_id", "row_count"
    )
    series = Series.of(row_counts, ["target"], ["file_id"], weight="row_count")
    offsets = series.with_columns(records_before=f"{series.position()} - row_count")
    return materialize(offsets.finish().select("file_id", "records_before"))


def assign_record_ids(
    parsed_files: DataFrame, offsets: DataFrame, table: str, last_id: int = 0
) -> DataFrame:
    """Return the new rows for ``table``, with sequential IDs from ``last_id + 1`` in file, then record order."""
    files_with_offsets = parsed_files.join(offsets, "file_id")
    return extract_typed_records(
        files_with_offsets, table, f"{last_id}L + records_before + record_no AS id"
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(regexp_extract(field, _QUOTED_PART, 1), lit('""'), lit('"'))
        suffix = regexp_replace(field, _QUOTED_PART, "")
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def _file_status() -> Column:
    columns_by_table = {
        table: list(schemas.data_columns(table)) for table in schemas.DATED_TABLES
    }
    allowed_columns = try_element_at(
        constant(columns_by_table, "map<string,array<string>>"), "target"
    )
    has_valid_header = array_size(
        array_intersect("header", allowed_columns)
    ) == array_size("header")
    has_extra_fields = exists("records", lambda fields: size(fields) > size("header"))
    date_index = array_position("header", "date").cast("int") - 1
    has_invalid_date = exists(
        "records", lambda fields: leading_day(get(fields, date_index)).isNull()
    )
    return (
        when(col("records").isNull(), "missing")
        .when(~has_valid_header.eqNullSafe(True), "bad_header")
        .when(~col("closed") | has_extra_fields, "malformed")
        .when(col("target").isin(*schemas.BAR_TABLES) & has_invalid_date, "bad_date")
        .otherwise(OK)
    )
