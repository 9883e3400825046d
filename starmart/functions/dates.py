"""Parsing of M/d/yyyy text and calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One- or two-digit month and day, four-digit year, nothing before or after.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"


def parse_us_date(c: str | Column) -> Column:
    """Date from untrimmed M/d/yyyy text; anything else (junk, impossible days,
    two-digit years, ISO form, surrounding spaces) is NULL, never an error."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, US_DATE_FORMAT))


def date_key(d: str | Column) -> Column:
    """The date as a yyyyMMdd integer; NULL for a NULL date."""
    day = F.col(d) if isinstance(d, str) else d
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar attributes of the date dimension, in table order after full_date.

    Weeks are ISO week numbers while the year stays the calendar year
    (2021-01-03 is week 53 of 2021); weekdays run 1 = Sunday .. 7 = Saturday.
    """
    day = F.col(d) if isinstance(d, str) else d
    weekday = F.dayofweek(day)
    return [
        F.dayofmonth(day).alias("day_of_month"),
        F.month(day).alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter_num"),
        F.year(day).alias("year_num"),
        F.weekofyear(day).alias("week_of_year"),
        weekday.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        weekday.isin(1, 7).alias("is_weekend"),
    ]
