"""Tests that jobs expressible in SQL return the same rows, columns and types as their reference queries."""

import pytest

from tests.support import assert_same_rows, append_to_tables, read_records, run_sql
from tickerloom.plans import (
    collect,
    load,
    research,
    research_sql,
)


def test_event_study_matches_reference_sql(spark, sample_data):
    expected = run_sql(sample_data / "sf0.01", research_sql.EVENT_STUDY)
    actual = research.news_event_study(spark, sample_data / "sf0.01").toArrow()

    assert len(expected) > 0 and actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_event_study_with_injected_news_bursts_and_custom_benchmark(
    spark, awkward_data, as_if_large, tmp_path
):
    tables = {
        name: read_records(awkward_data, name)
        for name in ("stock_prices", "market_indicators", "companies")
    }
    news_bursts = tables["stock_prices"][::40] * 3 + tables["stock_prices"][::70] * 9
    folder = append_to_tables(
        tmp_path, **tables, archive_news=news_bursts, news_articles=[]
    )

    expected = run_sql(
        folder, research_sql.EVENT_STUDY.replace("Chip_Fund", "Coin_Price")
    )

    assert len(expected) > 0 and research.news_event_study(spark, folder).isEmpty()
    assert_same_rows(research.news_event_study(spark, folder, "Coin_Price"), expected)
