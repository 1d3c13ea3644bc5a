"""Calendar features derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickerloom.functions.names import quoted

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
CATEGORIES = {"day_name": DAY_NAMES, "month_name": MONTH_NAMES, "quarter": (1, 2, 3, 4)}

# Periods are fixed, so week 53 is encoded like week 1 and short months do not complete a cycle.
CYCLE_PERIODS = {"day_of_week": 7, "month": 12, "week_of_year": 52, "day_of_month": 31}

# US federal holidays on a fixed date: (month, day, first year observed).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1),
    "Veterans Day": (11, 11, 1),
    "Christmas Day": (12, 25, 1),
}
# US federal holidays on a fixed weekday: (month, weekday, earliest day of the month).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, "Monday", 15),
    "Washington's Birthday": (2, "Monday", 15),
    "Memorial Day": (5, "Monday", 25),
    "Labor Day": (9, "Monday", 1),
    "Columbus Day": (10, "Monday", 8),
    "Thanksgiving Day": (11, "Thursday", 22),
}


def build_calendar_features(date_col: str = "date") -> dict[str, Column]:
    """Build date parts, 0/1 flags and English day and month names. Uses ISO weeks; Monday is day 0."""
    date_sql = quoted(date_col)
    expressions = {
        "year": f"year({date_sql})",
        "quarter": f"quarter({date_sql})",
        "month": f"month({date_sql})",
        "day_of_month": f"day({date_sql})",
        "week_of_year": f"weekofyear({date_sql})",
        "week_number": f"weekofyear({date_sql})",
        "day_of_week": f"weekday({date_sql})",
        "is_weekend": f"int(weekday({date_sql}) >= 5)",
        "is_month_start": f"int(day({date_sql}) = 1)",
        "is_month_end": f"int({date_sql} = last_day({date_sql}))",
        "is_quarter_end": f"int({date_sql} = last_day({date_sql}) AND month({date_sql}) % 3 = 0)",
        "day_name": f"array{DAY_NAMES}[weekday({date_sql})]",
        "month_name": f"array{MONTH_NAMES}[month({date_sql}) - 1]",
    }
    return {name: expr(sql) for name, sql in expressions.items()}


def build_cyclical_encodings(
    periods: dict[str, int] = CYCLE_PERIODS,
) -> dict[str, Column]:
    """Build sine and cosine encodings for each column, so that December is adjacent to January."""
    return {
        f"{column}_{trig_func}": expr(
            f"{trig_func}(2 * pi() * {quoted(column)} / {period})"
        )
        for column, period in periods.items()
        for trig_func in ("sin", "cos")
    }


def is_holiday(date_col: str = "date") -> Column:
    """Return 1 for US federal holidays and their observed Fridays or Mondays, otherwise 0."""

    def fixed_holiday_condition(date_sql: str) -> str:
        return " OR ".join(
            f"month({date_sql}) = {month} AND day({date_sql}) = {day} AND year({date_sql}) >= {first_year}"
            for month, day, first_year in FIXED_HOLIDAYS.values()
        )

    date_sql = quoted(date_col)
    conditions = [
        fixed_holiday_condition(date_sql),
        f"weekday({date_sql}) = 4 AND ({fixed_holiday_condition(f'date_add({date_sql}, 1)')})",
        f"weekday({date_sql}) = 0 AND ({fixed_holiday_condition(f'date_sub({date_sql}, 1)')})",
    ]
    conditions += [
        f"weekday({date_sql}) = {DAY_NAMES.index(weekday)} AND month({date_sql}) = {month}"
        f" AND day({date_sql}) BETWEEN {earliest_day} AND {earliest_day + 6}"
        for month, weekday, earliest_day in FLOATING_HOLIDAYS.values()
    ]
    return expr(f"int({' OR '.join(conditions)})")
