"""Tests that CSV loading uses bounded memory regardless of file size."""

import pyarrow.parquet as pq

from tickerloom import runtime
from tickerloom.sources import csv_folders

RECORD_COUNT = 2000


def test_large_file_is_staged_in_small_row_groups(spark, tmp_path, monkeypatch):
    scratch_dir = tmp_path / "scratch"
    csv_path = tmp_path / "bars.csv"
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(scratch_dir))
    monkeypatch.setattr(csv_folders, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_folders, "LINES_PER_CHUNK", 4)
    csv_path.write_text(
        "date,ticker,close\n"
        + "".join(f"2024-01-02,T{n},{n}\n" for n in range(RECORD_COUNT))
    )

    blocks = (
        csv_folders.parse_folders(spark, {"stock_prices": str(csv_path)})
        .blocks.orderBy("file_id")
        .collect()
    )

    records = [record for block in blocks for record in block.records]
    assert records == [["2024-01-02", f"T{n}", str(n)] for n in range(RECORD_COUNT)]
    footers = [
        footer
        for footer in map(pq.read_metadata, scratch_dir.rglob("*.parquet"))
        if "text" in footer.schema.names
    ]
    assert (
        max(
            footer.row_group(i).num_rows
            for footer in footers
            for i in range(footer.num_row_groups)
        )
        <= 8
    )
