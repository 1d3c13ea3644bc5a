"""Test helpers for writing small tables and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickerloom import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def day(iso_date: str, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(iso_date) + datetime.timedelta(days=offset_days)


def to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in schemas.TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(records, schema)


def to_dataframe(spark, table_name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's declared schema, filling missing fields with null."""
    return spark.createDataFrame(to_arrow_table(table_name, records))


def append_to_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table in ``folder``."""
    for table_name, records in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, records),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_records(folder, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_records(data) -> list[dict]:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    return data.to_pylist() if isinstance(data, pa.Table) else list(data)


def column(df: DataFrame, column_name: str, order: str = "id") -> list:
    return [
        record[column_name]
        for record in sorted(to_records(df), key=lambda record: record[order])
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    column_names = list(actual[0])
    assert set(column_names) == set(expected[0])
    float_columns = [
        name
        for name in column_names
        if any(isinstance(row[name], float) for row in actual + expected)
    ]
    exact_columns = [name for name in column_names if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        rounded_values = [
            math.inf if row[name] is None else float(f"{row[name]:.6g}")
            for name in float_columns
        ]
        return [repr(row[name]) for name in exact_columns], rounded_values

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in column_names:
            if (
                name in exact_columns
                or actual_row[name] is None
                or expected_row[name] is None
            ):
                values_match = actual_row[name] == expected_row[name]
            else:
                values_match = math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=1e-11,
                    abs_tol=tolerance,
                )
            assert (
                values_match
            ), f"{name} is {actual_row[name]!r}, not {expected_row[name]!r}, in {actual_row}"
