"""Sums, rounded ratios and small text builders used by the marts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    return _col(c).cast(MONEY)


def sum_or_zero(c: str | Column, data_type: str = MONEY) -> Column:
    """Sum skipping NULLs, 0 when nothing is left, in the given type."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(data_type)


def ratio_2dp(total: str | Column, count: str | Column, default: Column | None = None) -> Column:
    """total / count rounded half away from zero to two places.

    The division is done on decimals, so no cent is lost to binary floating
    point; a zero or NULL count gives ``default`` (NULL unless given).
    """
    quotient = F.try_divide(_col(total).cast(MONEY), _col(count))
    value = F.round(quotient, 2).cast(MONEY)
    return value if default is None else F.coalesce(value, default.cast(MONEY))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def label_list(*labels: tuple[Column, str]) -> Column:
    """Comma-joined names of the labels whose condition holds, '' when none."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in labels])
