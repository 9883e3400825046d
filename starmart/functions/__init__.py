"""Column functions shared by the jobs: cleaning, dates and money."""

from starmart.functions.dates import calendar_columns, date_key, parse_us_date
from starmart.functions.money import (
    full_name,
    label_list,
    ratio_2dp,
    sum_or_zero,
    to_money,
)
from starmart.functions.text import clean_text, match_key

__all__ = [
    "calendar_columns",
    "clean_text",
    "date_key",
    "full_name",
    "label_list",
    "match_key",
    "parse_us_date",
    "ratio_2dp",
    "sum_or_zero",
    "to_money",
]
