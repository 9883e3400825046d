"""Left lookup joins of a large table against a dimension's keys.

A lookup side is broadcast only after its size has been measured: one
aggregation sums the bytes of its values (UTF-8 length of strings, 8 per
number, plus a fixed per-row overhead).  At or below the limit, every task
probes an in-memory copy and the large side is never shuffled; above it the
join is left to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, StringType

# Session setting that overrides the broadcast limit, in bytes.
BROADCAST_LIMIT_SETTING = "starmart.lookup.maxBroadcastBytes"
# Default limit on the measured size of a broadcast lookup side.  The hashed
# copy each executor builds is a few times larger than the raw values.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Bytes counted per row on top of its values (row header and hash entry).
ROW_OVERHEAD = 24


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return DEFAULT_BROADCAST_LIMIT if value is None else int(value)


def measured_bytes(df: DataFrame) -> int:
    """The raw size of ``df``'s values in bytes, computed by one aggregation."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row = sum(widths, F.lit(ROW_OVERHEAD))
    total = df.select(F.coalesce(F.sum(row), F.lit(0)).alias("bytes")).first()
    return int(total["bytes"])


def lookup_join(large: DataFrame, lookup: DataFrame, match: Sequence[str], limit: int | None = None) -> DataFrame:
    """``large`` left-joined with ``lookup`` on ``match``; every row of
    ``large`` is kept.  ``lookup`` is broadcast only when measured within the
    limit."""
    cap = broadcast_limit(lookup) if limit is None else limit
    side = F.broadcast(lookup) if measured_bytes(lookup) <= cap else lookup
    return large.join(side, list(match), "left")
