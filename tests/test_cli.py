"""Tests for the command-line interface."""

import pytest

from tests.support import column, day, append_to_tables
from tickerloom import cli


def test_runs_job_with_job_specific_options(spark, tmp_path):
    articles = [
        {"id": i, "date": day("2021-01-01"), "headline": text}
        for i, text in enumerate(["Rain", "AI", "Sun"])
    ]
    folder = append_to_tables(tmp_path, news_articles=articles)
    output_path = str(tmp_path / "out")

    cli.main(
        [
            "keyword_filter",
            folder,
            "--keywords",
            "ai",
            "sun",
            "--whole-word",
            "--output",
            output_path,
        ]
    )

    assert column(spark.read.parquet(output_path), "id") == [1, 2]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
