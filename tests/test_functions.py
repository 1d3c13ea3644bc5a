"""Tests for column expressions on hand-picked values. All text and URLs are synthetic."""

import pandas as pd
import pyarrow as pa
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql.functions import array, col, lit

from tests.support import day
from tickerloom.functions import calendar, dates, numbers, text, urls
from tickerloom.functions.names import make_unique_names
from tickerloom.operators.encoding import build_date_dimension


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that asserts a column function's output for each input, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, cases):
        df = spark.createDataFrame(pa.table({"text": pa.array(cases, pa.string())}))
        assert dict(df.select("text", column_fn(col("text"))).collect()) == cases

    return assert_outputs


def test_clean_text(check):
    check(
        text.clean_text,
        {
            None: "",
            "<p>one</p><p>two</p>": "onetwo",
            "\u00a0 a\t\u2003\nb ": "a b",
            "1 <> 2 < 3": "1 <> 2 < 3",
            "&amp;": "&amp;",
        },
    )


def test_count_word_matches_whole_words_only(check):
    check(
        lambda value: text.count_word(value, "ai"),
        {
            "rain delays": 0,
            "ai-ready ai ai.": 3,
            "éai ai_ ai2 ai²": 0,
            "𝐀ai ai𝐀": 0,
            "😀ai": 1,
            "": 0,
        },
    )


def test_leading_day_ignores_timezone_offset(check):
    check(
        dates.leading_day,
        {
            "2025-06-03 23:30:00-04:00": day("2025-06-03"),
            "\t2024-02-29T00:00Z": day("2024-02-29"),
            **dict.fromkeys(
                [
                    "2023-02-29",
                    "2023-2-3",
                    "2023",
                    "0000-01-01",
                    "on 2023-02-03",
                    "",
                    None,
                ]
            ),
        },
    )


def test_feed_timestamps_parse_to_utc_dates(check):
    check(
        lambda value: dates.parse_first_utc_date(array(lit("soon"), value)),
        {
            "Tue, 03 Jun 2025 23:30:00 -0400": day("2025-06-04"),
            "3 June 2025 05:29 +0530": day("2025-06-02"),
            "3 Jun 2025 23:45 -0030": day("2025-06-04"),
            " Tue, 03 Jun 25 17:00:00 PDT\n": day("2025-06-04"),
            "Fri, 31 Dec 99 23:59:60 GMT": day("1999-12-31"),
            "2025-06-03T05:30:00.250+05:30": day("2025-06-03"),
            "2025-06-03T23:30-01": day("2025-06-04"),
            "2025-06-03 23:30:00": day("2025-06-03"),
            "2025-06-03": day("2025-06-03"),
            "Mon, 04 Jan 2021 23:00:00 -0500 (EST)": day("2021-01-05"),
            "Mon, 04 Jan 2021 23:00:00 EST\u2028": day("2021-01-05"),
            "\u00a0Mon, 04 Jan 2021\u00a023:00:00 -0500\u0085": day("2021-01-05"),
            "20210104T100000Z": day("2021-01-04"),
            "20210104T2330-0100": day("2021-01-05"),
            "2021-01-04T23-01:00": day("2021-01-05"),
            **dict.fromkeys(
                [
                    "Mon, 04 Jan 2021 23:00:00 EST05",
                    "0001-01-01T00:00+01",
                    "9999-12-31T23:30-01",
                ]
            ),
            **dict.fromkeys(
                [
                    "2025-06-31T00:00:00Z",
                    "2025-06-03T25:00:00Z",
                    "3 Foo 2025 10:00 GMT",
                    "",
                    None,
                ]
            ),
        },
    )


def test_numeric_parsing(check):
    invalid_cases = dict.fromkeys(
        ["12d", "0x1p3", "Infinity", "1e999", "1,200", "1.2.3", "", None]
    )
    check(
        numbers.parse_double, {" 1.5 ": 1.5, "-.5e1": -5.0, "7.": 7.0, **invalid_cases}
    )
    check(
        numbers.parse_whole,
        {
            "1200.0": 1200,
            "-7.9": -7,
            ".5": 0,
            "1.5e3": 1500,
            "9007199254740993": 2**53 + 1,
            "1e30": None,
            **invalid_cases,
        },
    )


def test_redirects_are_decoded_twice(check):
    prefix = "https://news.site.example/go?"
    unchanged = [
        prefix + "url=",
        prefix + "backurl=a",
        prefix + "x=1#url=a",
        "https://other.example/site.example?url=a",
        "no link",
    ]
    check(
        lambda link: urls.unwrap_redirect(link, lit("site.example")),
        {
            prefix + "url=a%2520b%2Bc+d": "a b+c d",
            prefix + "url=&url=50%25+cr%25C3%25A8me%zz&url=b": "50% crème%zz",
            **dict(zip(unchanged, unchanged)),
        },
    )


@pytest.mark.parametrize(
    ("resolve_root", "rooted"),
    [(False, "https://s.example/en/a"), (True, "https://s.example/a")],
)
def test_resolves_relative_urls(check, resolve_root, rooted):
    check(
        lambda href: urls.to_absolute_url(
            href, lit("https://s.example/en/"), resolve_root
        ),
        {
            "/a": rooted,
            "a": "https://s.example/en/a",
            "http://t.example/": "http://t.example/",
        },
    )


def test_holidays_match_federal_calendar(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '1990-01-01', DATE '2040-12-31')) AS date"
    )
    holidays = {
        row.date for row in dates_df.where(calendar.is_holiday() == 1).collect()
    }

    expected = set(
        USFederalHolidayCalendar()
        .holidays(pd.Timestamp("1990-01-01"), pd.Timestamp("2040-12-31"))
        .date
    )
    assert {date for date in holidays if date.weekday() < 5} == expected
    assert {
        day("2021-07-04"),
        day("2021-07-05"),
        day("2021-12-31"),
        day("2022-01-01"),
    } <= holidays


def test_custom_calendar_overrides_federal_holidays(spark):
    dates_df = spark.sql(
        "SELECT explode(array(DATE '2024-03-29', DATE '2024-11-11')) AS date"
    )
    flags_df = build_date_dimension(
        dates_df, holidays=dates_df.where("month(date) = 3")
    ).select("date", "is_holiday")
    assert dict(flags_df.collect()) == {day("2024-03-29"): 1, day("2024-11-11"): 0}


def test_duplicate_names_get_numeric_suffixes():
    assert make_unique_names(["a", "A", "a_2", "", "Date"], taken=["date"]) == [
        "a",
        "A_2",
        "a_2_2",
        "_2",
        "Date_2",
    ]
