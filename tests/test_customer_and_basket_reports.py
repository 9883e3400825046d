"""Baskets, order values, customer versions and forecasts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.running import with_running_total
from starmart.plans.baskets import products_bought_together
from starmart.plans.customer_history import customer_versions, sales_by_customer_then
from starmart.plans.forecast import category_revenue_forecast
from starmart.plans.order_values import order_value_percentiles
from starmart.sources.tables import read_star

DATES = "date_key int, full_date date"


@pytest.mark.parametrize("part_products", [1000, 4])
def test_pairs_equal_counting_within_each_basket(spark, part_products):
    """Also where baskets are dealt into parts; repeated lines and unknown keys change nothing."""
    rng = random.Random(5)
    sales = [(rng.choice([0, 1, 1, 1, 2, 3]), rng.randrange(3), rng.randrange(25)) for _ in range(260)]
    baskets: dict[tuple[int, int], set[int]] = {}
    for customer, day, product in sales:
        if customer and day and product:
            baskets.setdefault((customer, day), set()).add(product)
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    fact = spark.createDataFrame(sales, "customer_key bigint, date_key int, product_key bigint")
    got = products_bought_together(fact, part_products).collect()
    assert {(r[0], r[1]): tuple(r[2:5]) for r in got} == {(a, b): (n, single[a], single[b]) for (a, b), n in both.items()}
    assert len(got) == len(both)
    assert all(r.lift == pytest.approx(r[2] * len(baskets) / (r[3] * r[4])) for r in got)


def test_order_values_are_near_their_exact_rank(spark):
    rng = random.Random(6)
    amounts = [Decimal(rng.choice([rng.randrange(-500, 10**6), 700])) / 100 for _ in range(30_000)]
    fact = spark.createDataFrame([(1, 5, a) for a in amounts] + [(1, 5, None), (2, 5, None), (2, 0, Decimal(1))],
                                 "store_key bigint, date_key int, sale_total_price decimal(12,2)").repartition(9)
    days = spark.createDataFrame([(5, dt.date(2024, 2, 29)), (0, None)], DATES)
    found = {r.store_key: r for r in order_value_percentiles(days, fact).collect()}
    assert set(found) == {1, 2} and tuple(found[2]) == (2, dt.date(2024, 2, 1), 0, None, None)
    assert found[1].amounts == len(amounts)
    for share, value in ((0.5, found[1].median_amount), (0.95, found[1].p95_amount)):
        assert value in amounts
        assert sum(a < value for a in amounts) <= (share + 0.002) * len(amounts)
        assert sum(a <= value for a in amounts) >= (share - 0.002) * len(amounts)


def test_customer_who_moved_counts_in_both_countries(spark):
    def day(n):
        return dt.date(2024, 3, n)

    attributes = ["first_name", "last_name", "email", "postal_code", "pet_type", "pet_name", "pet_breed"]
    feed = spark.createDataFrame(
        [(1, 7, day(5), "Peru", 30), (3, 7, day(9), "Chile", None), (2, 7, day(9), "Cuba", 31), (9, 7, None, "Mali", 1), (9, None, day(1), "Mali", 1)],
        "id bigint, source_customer_id bigint, sale_date date, customer_country string, customer_age int",
    ).select("*", F.lit("x").alias("pet_category"), *[F.lit("x").alias(a if a.startswith("customer") else f"customer_{a}") for a in attributes])
    versions = customer_versions(feed)
    assert {tuple(r) for r in versions.select("valid_from", "valid_to", "country", "age").collect()} == {
        (day(5), day(8), "Peru", 30), (day(9), None, "Chile", None)
    }
    people = spark.createDataFrame([(0, None), (1, 7), (2, 8)], "customer_key bigint, source_customer_id bigint")
    days = spark.createDataFrame([(0, None)] + [(n, day(n)) for n in range(1, 13)], DATES)
    sales = [(1, 2, 1), (1, 8, 2), (1, 8, None), (1, 9, 4), (1, 12, 8), (1, 0, 16), (2, 9, 32), (0, 9, 64), (5, 9, 128)]
    fact = spark.createDataFrame([(c, d, a and Decimal(a)) for c, d, a in sales], "customer_key bigint, date_key int, sale_total_price decimal(12,2)")
    assert {tuple(r) for r in sales_by_customer_then(versions, people, days, fact).collect()} == {
        ("Peru", 30, 3, 1, Decimal(3)), ("Chile", None, 2, 1, Decimal(12)), (None, None, 4, 3, Decimal(240))
    }


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_is_no_worse_than_repeating_last_year(spark, request, folder):
    star = read_star(spark, request.getfixturevalue(folder))
    rows = jobs.category_revenue_forecast(spark, request.getfixturevalue(folder)).collect()
    past = [r for r in rows if r.actual_revenue is not None]
    assert len(rows) == 2 * len(past) and all(r.forecast_revenue is not None for r in rows)
    monthly = star["fact_sales"].join(star["dim_product"], "product_key").join(star["dim_date"].where("date_key <> 0"), "date_key").groupBy(
        "category", F.trunc("full_date", "month").alias("month")).agg(F.sum("sale_total_price").alias("revenue"))
    revenue = {(r.category, r.month): float(r.revenue or 0) for r in monthly.collect()}
    assert all(float(r.actual_revenue) == pytest.approx(revenue.get((r.category, r.month), 0)) for r in past)
    repeated = sum(abs(revenue.get((r.category, r.month.replace(year=r.month.year - 1)), 0) - float(r.actual_revenue)) for r in past)
    assert sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in past) <= repeated


def _forecast(spark, sales):
    """Forecast per (category, month) of made-up sales, given as (category's product, month from 2020, amount)."""
    months = sorted({m for _, m, _ in sales})
    days = spark.createDataFrame([(m + 1, dt.date(2020 + m // 12, m % 12 + 1, 3)) for m in months], DATES)
    products = spark.createDataFrame([(1, "Toys"), (2, None)], "product_key bigint, category string")
    fact = spark.createDataFrame([(p, m + 1, Decimal(a)) for p, m, a in sales], "product_key bigint, date_key int, sale_total_price decimal(12,2)")
    return {(r.category, r.month): r for r in category_revenue_forecast(products, days, fact).collect()}


def test_last_year_is_forecast_from_the_time_before_it(spark):
    """Sales that repeat each year are forecast exactly, whatever the last year then brought."""
    earlier = [(p, m, 100 * p + 10 * (m % 12)) for p in (1, 2) for m in range(48)]
    usual = _forecast(spark, earlier + [(p, m, 5) for p in (1, 2) for m in range(48, 60)])
    other = _forecast(spark, earlier + [(1, m, 900) for m in range(48, 60)])
    assert len(usual) == len(other) == 48
    for place in range(12):
        for product, category in ((1, "Toys"), (2, None)):
            key = (category, dt.date(2024, place + 1, 1))
            assert usual[key].forecast_revenue == other[key].forecast_revenue == pytest.approx(100 * product + 10 * place)
    assert other[None, dt.date(2024, 4, 1)].actual_revenue == 0 and usual[None, dt.date(2025, 4, 1)].actual_revenue is None


def test_first_month_of_sales_is_forecast_as_nothing(spark):
    found = _forecast(spark, [(1, 3, 8)])
    assert len(found) == 24 and found["Toys", dt.date(2020, 4, 1)].forecast_revenue == 0
    assert found["Toys", dt.date(2021, 4, 1)].forecast_revenue == 8


def test_running_totals_equal_adding_up(spark):
    rng = random.Random(7)
    values = [(i, rng.choice([None, rng.randrange(50)])) for i in range(500)]
    rows = spark.createDataFrame(rng.sample(values, len(values)), "i int, v int").repartition(7)
    total, expected = sum(v or 0 for _, v in values), set()
    so_far = 0
    for i, v in values:
        expected.add((i, v, so_far, total))
        so_far += v or 0
    assert {tuple(r) for r in with_running_total(rows, [F.col("i").asc()], "v", "bigint").collect()} == expected


def test_reports_on_empty_tables(spark):
    star = {name: df.limit(0) for name, df in {
        "fact": spark.createDataFrame([(1, 1, 1, 1, Decimal(1))], "customer_key bigint, store_key bigint, product_key bigint, date_key int, sale_total_price decimal(12,2)"),
        "days": spark.createDataFrame([(1, dt.date(2024, 1, 1))], DATES),
        "products": spark.createDataFrame([(1, "Toys")], "product_key bigint, category string"),
    }.items()}
    assert products_bought_together(star["fact"]).collect() == []
    assert order_value_percentiles(star["days"], star["fact"]).collect() == []
    assert category_revenue_forecast(star["products"], star["days"], star["fact"]).collect() == []
