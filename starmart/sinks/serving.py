"""Publishing marts to the two serving layouts.

*Sorted store*: a columnar table per mart, globally sorted by the mart's key
(rank then entity key, months, or product), so readers can skip row groups.
*Keyed store*: a table per mart with exactly one row per primary key, its
files grouped by the key's first part (the partition key of a keyed store)
and sorted by the full key within each file.

Both are versioned ``TableStore`` folders: a run writes fresh tables and
commits them together, which empties and reloads every target without
deleting anything a reader might still use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from starmart.plans.checks import row_counts
from starmart.plans.marts import MART_KEYS
from starmart.plans.publish import prepare_for_serving
from starmart.sinks.versioned import TableStore


class DuplicateKeyError(RuntimeError):
    """A mart to be published to the keyed store repeats a primary key."""


def publish_sorted(
    store: TableStore, marts: dict[str, DataFrame], load_time: _dt.datetime
) -> tuple[str, DataFrame]:
    """Fill, stamp and write each mart sorted by its key; returns (run id, counts read back)."""
    run = store.begin()
    for name, mart in marts.items():
        store.write(run, name, prepare_for_serving(mart, load_time), sort_by=MART_KEYS[name])
    store.commit(run, list(marts))
    return run, row_counts({name: store.read(name, run) for name in marts}).withColumnRenamed("table_name", "mart")


def _assert_unique(name: str, df: DataFrame, key: tuple[str, ...]) -> None:
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"{name} repeats primary key {repeated[0].asDict()}")


def publish_keyed(
    store: TableStore, marts: dict[str, DataFrame], load_time: _dt.datetime
) -> tuple[str, DataFrame]:
    """Fill, stamp and write each mart with one row per primary key; returns
    (run id, counts read back).  Keys are checked on the written tables, so each
    mart is computed once; a repeated key fails the run before it commits."""
    run = store.begin()
    for name, mart in marts.items():
        key = MART_KEYS[name]
        store.write(run, name, prepare_for_serving(mart, load_time), hash_by=key[:1], sort_by=key[1:])
        _assert_unique(name, store.read(name, run), key)
    store.commit(run, list(marts))
    return run, row_counts({name: store.read(name, run) for name in marts}).withColumnRenamed("table_name", "mart")
