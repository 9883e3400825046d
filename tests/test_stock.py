"""Stock outlook on made-up products whose answers are written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans.stock import stock_outlook


def test_products_that_run_out_expire_or_do_not_sell(spark):
    last = dt.date(2024, 6, 30)
    days = spark.createDataFrame(
        [(0, None), (1, last), (2, last - dt.timedelta(89)), (3, last - dt.timedelta(90))], "date_key int, full_date date"
    )
    later, past = last + dt.timedelta(30), last - dt.timedelta(5)
    products = spark.createDataFrame(
        [(0, 5, later), (1, 60, later), (2, 60, past), (3, None, later), (4, 7, None), (5, 9, later), (6, 10, later)],
        "product_key bigint, stock_quantity int, expiry_date date",
    )
    sales = [(1, 1, 40), (1, 2, 50), (1, 3, 500), (1, 0, 500), (2, 1, 90), (3, 1, 9), (4, 1, None), (5, 1, -9), (6, 2, 90)]
    fact = spark.createDataFrame(sales, "product_key bigint, date_key int, sale_quantity int")
    found = {r[0]: tuple(r)[1:] for r in stock_outlook(products, days, fact).collect()}
    assert found == {
        1: (60, 90, 60.0, pytest.approx(30)),
        2: (60, 90, 60.0, 60.0),
        3: (None, 9, None, None),
        4: (7, 0, None, None),
        5: (9, -9, None, 9.0),
        6: (10, 90, 10.0, 0.0),
    }
