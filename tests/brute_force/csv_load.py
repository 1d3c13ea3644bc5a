"""Reference implementation of CSV validation and loading, using Python's ``csv`` module."""

import csv
import datetime
import io
import math
import re
from decimal import Decimal

from tests.support import read_records
from tickerloom import schemas

_EOF_MARKER = "end of the file"
csv.field_size_limit(10**8)


def check(target_table: str, content: str | None) -> tuple[str, list[dict]]:
    """Validate a CSV file and return its status and typed records. Rejected files have no records."""
    if content is None:
        return "missing", []
    text = content.removeprefix("\ufeff")
    header, *rows = filter(
        None, csv.reader(io.StringIO(f"{text}\n{_EOF_MARKER}", newline=""))
    )
    header = [name.lower() for name in header]
    schema = (
        schemas.data_columns(target_table)
        if target_table in schemas.DATED_TABLES
        else {}
    )
    if len(set(header) & set(schema)) != len(header):
        return "bad_header", []
    if rows.pop() != [_EOF_MARKER] or any(len(row) > len(header) for row in rows):
        return "malformed", []
    raw_records = [dict(zip(header, row)) for row in rows]
    records = [
        {name: _cast_value(raw.get(name, ""), dtype) for name, dtype in schema.items()}
        for raw in raw_records
    ]
    if "close" in schema and not all(record["date"] for record in records):
        return "bad_date", []
    return "ok", records


def files(data_dir) -> list[dict]:
    csv_files = sorted(
        read_records(data_dir, "csv_files"), key=lambda file: file["file_id"]
    )
    return [
        file | dict(zip(("status", "records"), check(file["target"], file["content"])))
        for file in csv_files
    ]


def loaded(data_dir, table: str, after: int = 0) -> list[dict]:
    records = [
        record
        for file in files(data_dir)
        if file["target"] == table
        for record in file["records"]
    ]
    return [
        {"id": record_id, **record}
        for record_id, record in enumerate(records, start=after + 1)
    ]


def _cast_value(text: str, dtype: str):
    if text in ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"):
        return None
    try:
        if dtype == "date":
            return datetime.date(
                *map(int, re.findall(r"^\s*(\d{4})-(\d\d)-(\d\d)", text)[0])
            )
        if dtype == "double":
            return float(text) if math.isfinite(float(text)) else None
        if dtype == "bigint":
            return int(Decimal(text)) if abs(float(text)) < 2**63 else None
    except (ValueError, IndexError):
        return None
    return text
