"""Text cleaning and match keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from starmart.schemas import UNKNOWN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Spaces (U+0020 only) removed at both ends; '' becomes NULL.

    Tabs, case and inner characters are kept, so ``'Store\\t'`` and
    ``'store'`` stay different values.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def match_key(c: str | Column) -> Column:
    """Cleaned text, or 'UNKNOWN' when missing: a missing part and a literal
    'UNKNOWN' make the same key."""
    return F.coalesce(clean_text(c), F.lit(UNKNOWN))


def is_missing_text(c: str | Column) -> Column:
    """NULL, or nothing left after removing spaces at both ends."""
    return clean_text(c).isNull()
