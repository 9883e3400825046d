"""Generic DataFrame operators the star and mart jobs are built from."""

from starmart.operators.members import (
    earliest_non_null,
    latest_row_per_key,
    with_unknown_member,
)
from starmart.operators.numbering import number_rows

__all__ = [
    "earliest_non_null",
    "latest_row_per_key",
    "number_rows",
    "with_unknown_member",
]
