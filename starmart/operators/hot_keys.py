"""Joining rows with figures of their groups when one group may hold much of the table.

A join by key brings all rows of a key into one task, and Spark cannot split
such a task if the figures were aggregated in the same stage.  Keys with a large
share of the rows are few, so their figures are broadcast and these rows are
answered where they lie.  Only the rest is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.operators.lookup import ROW_OVERHEAD, broadcast_limit

# A key on more than one in this many rows is hot; there are never more such keys.
HOT_ROWS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int, count: str = "n", width: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key``.

    ``count`` is how many of the ``total`` rows have the key; it is dropped.
    Rows whose key is NULL or in no group are left out.  If a group takes no more
    than ``width`` bytes and as many groups as there are rows could be broadcast,
    all of them are."""
    if width is not None and total * (width + ROW_OVERHEAD) <= broadcast_limit(rows):
        return rows.join(F.broadcast(groups.drop(count)), key)
    limit = total // HOT_ROWS
    hot = F.broadcast(groups.where(F.col(count) > limit).drop(count))
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(groups.where(F.col(count) <= limit).drop(count), key))
