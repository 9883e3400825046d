"""Checks of the raw feed on hand-written sales: what is found, and that unique rows are not moved to find it."""

from __future__ import annotations

import pytest

from starmart.plans.profiling import conflicting_latest_rows, duplicate_rows, quality_profile
from starmart.plans.typed import typed_feed
from starmart.schemas import FEED_COLUMNS, FEED_SCHEMA


def _feed(spark, sales):
    return spark.createDataFrame([tuple(s.get(c) for c in FEED_COLUMNS) for s in sales], FEED_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profile_reads_the_feed_once(spark):
    sales = [{"id": 1, "store_name": " A "}, {"id": 2, "store_name": "A"}, {"id": 2, "store_name": "  "}, {"store_name": "a"}]
    profile = quality_profile(_feed(spark, sales))
    got = {r.column_name: tuple(r)[1:] for r in profile.collect()}
    assert list(got) != [] and set(got) == set(FEED_COLUMNS)
    assert got["id"] == (4, 1, 2) and got["store_name"] == (4, 1, 2) and got["store_city"] == (4, 4, 0)
    assert _plan(profile).count("LogicalRDD") + _plan(profile).count("LocalRelation") == 2  # the feed and the column names
    assert {tuple(r)[1:] for r in quality_profile(_feed(spark, [])).collect()} == {(0, 0, 0)}


@pytest.mark.parametrize("limit", ["67108864", "0"])
def test_repeated_rows_are_found_by_hash_first(spark, limit):
    """Also when the repeated hashes are too many to broadcast."""
    spark.conf.set("starmart.lookup.maxBroadcastBytes", limit)
    try:
        sales = [{"id": i, "store_name": "A"} for i in range(20)] + [{"id": 3, "store_name": "A"}, {"id": 4, "store_name": "A "}, {}, {}, {}]
        found = duplicate_rows(_feed(spark, sales))
        assert sorted((r.id or 0, r.copies) for r in found.collect()) == [(0, 3), (3, 2)]
        assert "LeftSemi" in _plan(found)
    finally:
        spark.conf.unset("starmart.lookup.maxBroadcastBytes")


def test_only_tied_rows_are_compared(spark):
    def sale(line, day, customer, name):
        return {"id": line, "sale_date": day, "sale_customer_id": customer, "customer_first_name": name}

    sales = [
        sale(1, "1/2/2021", 1, "Ann"), sale(1, "1/2/2021", 1, "Anna"), sale(1, "1/2/2021", 1, "Anna"),  # newest, disagree
        sale(1, "1/2/2021", 2, "Bo"), sale(1, "1/2/2021", 2, "Bob"), sale(2, "1/2/2021", 2, "Bob"),  # tied, but not newest
        sale(None, None, 3, "Cy"), sale(None, None, 3, None),  # tied on nothing known
        sale(5, "1/2/2021", 4, "Di"), sale(5, "1/2/2021", 4, "Di"),  # tied and equal
    ]
    found = conflicting_latest_rows(typed_feed(_feed(spark, sales)))
    assert sorted(tuple(r) for r in found.collect()) == [("customer", 1, 3, 2), ("customer", 3, 2, 2)]
    assert "LeftSemi" in _plan(found)
