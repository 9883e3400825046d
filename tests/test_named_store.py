"""Marts published to stores of several formats, and read back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.plans import marts
from starmart.sinks.named import NamedStore, publish_named
from starmart.sources.tables import read_star

NOW = dt.datetime(2024, 5, 1, 12)
FORMATS = ["orc", "json", "csv", "parquet"]
# Made-up names that a careless format would change.
ODD_NAMES = ["", " ", '"', '""', "a,b", 'say "hi"', "two\nlines", "two\r\nlines", "\\", 'back\\"slash', "tab\t", "'", "null", "é𝄞", "#no comment", " x "]


@pytest.mark.parametrize("fmt", FORMATS)
def test_text_comes_back_unchanged(spark, tmp_path, fmt):
    rows = [(i, i, name, Decimal("1.50"), None) for i, name in enumerate(ODD_NAMES)] + [(99, None, None, None, dt.date(2024, 2, 29))]
    mart = spark.createDataFrame(rows, "store_key bigint, revenue_rank int, store_name string, total_revenue decimal(18,2), opened date")
    store = NamedStore(spark, fmt, {}, {"mart_sales_by_stores": {"path": str(tmp_path / "stores")}})
    for _ in range(2):
        published = publish_named(store, {"mart_sales_by_stores": mart}, NOW)["mart_sales_by_stores"]
    got = [tuple(r) for r in published.collect()]
    expected = {(*row, NOW) for row in rows[:-1]} | {(99, 0, "UNKNOWN", Decimal("0.00"), dt.date(2024, 2, 29), NOW)}
    assert len(got) == len(expected) and set(got) == expected


def test_mart_without_a_target_stops_before_anything_is_written(spark, tmp_path):
    mart = spark.createDataFrame([(1,)], "store_key bigint")
    store = NamedStore(spark, "orc", {}, {"a": {"path": str(tmp_path / "a")}})
    with pytest.raises(ValueError, match="no target for b"):
        publish_named(store, {"a": mart, "b": mart}, NOW)
    assert list(tmp_path.iterdir()) == []


def test_cells_are_those_of_the_marts_in_any_format(spark, odd):
    by_format = [{tuple(r) for r in jobs.marts_to_named_store(spark, odd, fmt).collect()} for fmt in ("orc", "csv")]
    assert by_format[0] == by_format[1]
    star = read_star(spark, odd)
    stores = {
        ("mart_sales_by_stores", str(r.store_key), "store_name", "UNKNOWN" if r.store_name is None else r.store_name)
        for r in marts.build_mart("mart_sales_by_stores", star).collect()
    }
    assert stores == {cell for cell in by_format[0] if cell[0] == "mart_sales_by_stores" and cell[2] == "store_name"}
    assert {cell[0] for cell in by_format[0]} == set(marts.MART_NAMES)
