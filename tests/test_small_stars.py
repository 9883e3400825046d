"""Marts and checks on small made-up stars whose results are written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans import analytics, checks, marts
from starmart.schemas import STAR_DDL, columns_of, schema_of
from starmart.sinks.serving import DuplicateKeyError, publish_keyed
from starmart.sinks.versioned import TableStore

DAYS = "date_key int, full_date date, month_num int, month_name string, year_num int, day_of_week int, day_name string, is_weekend boolean"


def star_of(spark, **rows):
    """A star with the given rows (dicts; absent columns are NULL) and, in every other table, none."""
    return {
        name: spark.createDataFrame([tuple(r.get(c) for c in columns_of(ddl)) for r in rows.get(name, [])], schema_of(ddl))
        for name, ddl in STAR_DDL.items()
    }


@pytest.fixture()
def days_and_sales(spark):
    days = spark.createDataFrame(
        [
            (20190105, dt.date(2019, 1, 5), None, "September", 2019, 7, "Saturday", True),
            (20190112, dt.date(2019, 1, 12), None, "January", 2019, 7, None, False),
            (20190119, dt.date(2019, 1, 19), None, None, 2019, 7, "Saturday", True),
        ],
        DAYS,
    )
    sales = spark.createDataFrame([(20190105, Decimal("2.50"), 1)], "date_key int, sale_total_price decimal(12,2), sale_quantity int")
    return days, sales


def test_month_has_its_smallest_name(days_and_sales):
    (row,) = marts.sales_by_time(*days_and_sales).collect()
    assert (row.month_num, row.month_name, row.total_revenue) == (None, "January", Decimal("2.50"))


def test_day_name_and_weekend_flag_come_from_one_day(days_and_sales):
    (row,) = analytics.weekday_weekend_sales(*days_and_sales).collect()
    assert (row.day_of_week, row.day_name, row.is_weekend) == (7, "Saturday", True)


def test_a_day_without_a_flag_keeps_its_name(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2019, 1, 7), 1, "January", 2019, 2, "Monday", None), (2, dt.date(2019, 1, 14), 1, "January", 2019, 2, None, False)], DAYS
    )
    sales = spark.createDataFrame([], "date_key int, sale_total_price decimal(12,2), sale_quantity int")
    (row,) = analytics.weekday_weekend_sales(days, sales).collect()
    assert (row.day_name, row.is_weekend) == ("Monday", None)


def test_repeated_and_missing_keys_are_reported(spark):
    star = star_of(
        spark,
        dim_customer=[{"customer_key": 1, "source_customer_id": 5}, {"customer_key": 1, "source_customer_id": 5}, {"customer_key": None}],
        dim_store=[{"store_key": 1, "name": "a", "phone": "1"}, {"store_key": 2, "name": "a", "phone": "1"}, {"store_key": 3, "name": "a"}],
    )
    found = {tuple(r) for r in checks.unique_key_violations(star).collect()}
    assert found == {
        ("dim_customer", "customer_key", "1", 2),
        ("dim_customer", "customer_key", "NULL", 1),
        ("dim_customer", "source_customer_id", "5", 2),
        ("dim_store", "name,phone", "a|1", 2),
    }
    with pytest.raises(checks.StarCheckError):
        checks.assert_star_valid(star)


def test_keys_without_a_member_are_reported(spark):
    keys = {"customer_key": 1, "seller_key": 1, "product_key": 1, "store_key": 1, "supplier_key": 1, "date_key": 1}
    dims = {f"dim_{k.removesuffix('_key')}": [{k: 1}] for k in keys}
    facts = [{"sale_key": 1, **keys}, {"sale_key": 2, **keys, "store_key": 9}, {"sale_key": 3, **keys, "date_key": None}]
    found = {tuple(r) for r in checks.foreign_key_violations(star_of(spark, fact_sales=facts, **dims)).collect()}
    assert found == {(2, "store_key", 9), (3, "date_key", None)}


def test_repeated_key_leaves_the_published_mart_as_it_was(spark, tmp_path):
    store, now = TableStore(spark, str(tmp_path)), dt.datetime(2024, 5, 1, 12)
    months = "year_num int, month_num int, month_name string, total_revenue decimal(18,2)"
    good = spark.createDataFrame([(2024, 2, None, None), (2024, 1, "", Decimal("1.50"))], months)
    run, _ = publish_keyed(store, {"mart_sales_by_time": good}, now)
    with pytest.raises(DuplicateKeyError):
        publish_keyed(store, {"mart_sales_by_time": good.unionByName(good)}, now)
    assert store.current_run() == run
    assert {tuple(r) for r in store.read("mart_sales_by_time").collect()} == {
        (2024, 2, "UNKNOWN", Decimal("0.00"), now), (2024, 1, "", Decimal("1.50"), now)
    }
