"""Write and read sorted CSV exports of any size that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tickerloom import schemas
from tickerloom.runtime import hadoop_path

# Multiline CSV files are not splittable across tasks, so cap their size.
RECORDS_PER_FILE = 200_000

# RFC 4180 quoting. Spark's defaults would escape with backslashes, trim whitespace and drop NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sorted_csv_writer(
    df: DataFrame, order: Sequence[Column | str], columns: Sequence[str] | None = None
) -> DataFrameWriter:
    """Return a CSV writer whose files, read in name order, contain ``df`` sorted by ``order``.

    ``columns`` are the header names, matched to columns case-insensitively. Ties are broken by
    source partition ID, so even identical rows are distributed across tasks.
    """
    sorted_rows = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    output = sorted_rows.select(
        *(col(header.lower()).alias(header) for header in columns or df.columns)
    )
    return output.write.format("csv").options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )


def publish_export(
    spark: SparkSession, folder: str, name: str, writer: DataFrameWriter | None
) -> None:
    """Replace ``<folder>/<name>`` with the writer's output, or unpublish it if ``writer`` is None.

    Files are written to a staging folder and renamed into place once complete, so a failed write leaves the
    previous export intact. Old exports are archived in ``<folder>/_superseded`` for a retention policy to clean up.
    """
    version = f"{name}-{uuid.uuid4().hex}"
    file_system, target = hadoop_path(spark, f"{folder}/{name}")
    staging_path, archive_path = (
        hadoop_path(spark, f"{folder}/{subfolder}/{version}")[1]
        for subfolder in ("_staging", "_superseded")
    )
    moves = [(target, archive_path)] if file_system.exists(target) else []
    if writer:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
            staging_path.toString()
        )
        if file_system.getScheme() == "file":
            raw_file_system = file_system.getRawFileSystem()
            for file_status in raw_file_system.listStatus(staging_path):
                if file_status.getPath().getName().endswith(".crc"):
                    raw_file_system.delete(file_status.getPath(), False)
        moves.append((staging_path, target))
    for source, destination in moves:
        if not (
            file_system.mkdirs(destination.getParent())
            and file_system.rename(source, destination)
        ):
            raise OSError(f"Could not move {source} to {destination}")


def read_export(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """Read an export with an explicit schema. Any malformed record fails the job."""
    reader = spark.read.schema(schemas.to_ddl(columns)).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, lineSep="\n", mode="FAILFAST")
