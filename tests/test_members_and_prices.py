"""Duplicate members, customer segments and price history on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import hot_keys
from starmart.operators.classes import class_by_position
from starmart.operators.components import connected_components
from starmart.plans.duplicate_members import resolve_duplicate_members
from starmart.plans.prices import product_price_history

FEED = (
    "store_name_key string, store_phone_key string, store_email string, supplier_name_key string, "
    "supplier_email_key string, supplier_phone string, sale_total_price decimal(12,2)"
)


def plain_roots(links):
    root = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {(v, r) for v, r in root.items() if v != r}


@pytest.mark.parametrize("hot_rows", [hot_keys.HOT_ROWS, 20])
def test_components_equal_plain_merging(spark, monkeypatch, hot_rows):
    """Also where some vertices are hot and others not: a hub, long chains, loose pairs and loops."""
    monkeypatch.setattr(hot_keys, "HOT_ROWS", hot_rows)
    rng = random.Random(3)
    links = [(500, 1000 + i) for i in range(300)] + [(2000 + i, 2001 + i) for i in range(90)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(180)] + [(7, 7), (9, 8), (8, 9), (1003, 2050)]
    rng.shuffle(links)
    got = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_roots(links)


def test_members_are_linked_by_phone_or_email_but_not_by_name(spark):
    unknown = ("UNKNOWN", "UNKNOWN", None)
    rows = [
        ("Paws", "1", "a@x", *unknown, Decimal("1.00")),
        ("Paws", "UNKNOWN", "a@x", *unknown, Decimal("2.00")),
        ("Paws", "UNKNOWN", "a@x", *unknown, None),
        ("PAWS", "2", "a@x", *unknown, Decimal("4.00")),
        ("Claws", "2", None, *unknown, Decimal("8.00")),
        ("Paws", "3", None, *unknown, Decimal("16.00")),
        ("Paws", "UNKNOWN", None, *unknown, None),
    ]
    found = resolve_duplicate_members(spark.createDataFrame(rows, FEED)).where("entity = 'store'").drop("entity")
    group = ("Paws", "UNKNOWN", 4, Decimal("15.00"))
    assert {tuple(r) for r in found.collect()} == {
        ("Paws", "1", "a@x", *group),
        ("Paws", "UNKNOWN", "a@x", *group),
        ("PAWS", "2", "a@x", *group),
        ("Claws", "2", None, *group),
        ("Paws", "3", None, "Paws", "3", 1, Decimal("16.00")),
        ("Paws", "UNKNOWN", None, "Paws", "UNKNOWN", 1, Decimal("0.00")),
    }


def test_classes_equal_counting_smaller_values(spark):
    rng = random.Random(8)
    values = [rng.choice([1, 1, 1, rng.randrange(60), -rng.randrange(9)]) for _ in range(403)]
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    got = rows.select("v", class_by_position(rows, F.col("v"), 5)).distinct().collect()
    assert {tuple(r) for r in got} == {(v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values}


def test_no_rows_make_no_classes(spark):
    rows = spark.createDataFrame([], "v int")
    assert rows.select(class_by_position(rows, F.col("v"), 5)).collect() == []


def test_price_periods(spark):
    """A price that returns, a day of two prices, days without a price and sales before the first price."""
    def day(n):
        return dt.date(2024, 3, n)

    rows = [
        (1, 1, day(1), None, 5), (2, 1, day(2), "3.00", 1), (4, 1, day(3), "9.00", 1), (5, 1, day(3), "3.00", 1),
        (6, 1, day(5), "4.00", None), (7, 1, day(6), None, 2), (8, 1, day(9), "3.00", 1), (9, 1, day(9), "3.00", 1),
        (None, 2, day(9), "8.00", None), (None, 2, day(9), "7.00", None), (1, None, day(9), "7.00", 1), (1, 3, None, "7.00", 1),
        (1, 4, day(9), None, 1),
    ]
    feed = spark.createDataFrame(
        [(i, p, d, price and Decimal(price), q) for i, p, d, price, q in rows],
        "id bigint, source_product_id bigint, sale_date date, product_price decimal(12,2), sale_quantity int",
    )
    three, four = Decimal("3.00"), Decimal("4.00")
    assert {tuple(r) for r in product_price_history(feed).collect()} == {
        (1, day(2), day(4), three, None, 3, 3),
        (1, day(5), day(8), four, three, 2, 2),
        (1, day(9), None, three, four, 2, 2),
        (2, day(9), None, Decimal("8.00"), None, 2, 0),
    }
