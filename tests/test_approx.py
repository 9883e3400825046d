"""The sketch-based reports against exact brute-force counts.

Heavy hitters must report every product on at least 1% of the sale lines,
none below 0.9%, with counts within 0.1% of the lines; distinct buyers per
month must be within a few percent of the exact count.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import analytics
from starmart.sources.tables import read_table


def _assert_heavy_hitters(fact, result):
    total = fact.count()
    exact = {r["product_key"]: r["n"] for r in fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["product_key"]: r["est_rows"] for r in result.collect()}
    assert result.columns == ["product_key", "est_rows"]
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got, f"heavy product {key} ({n} of {total}) missing"
    for key, est in got.items():
        assert exact.get(key, 0) >= 0.009 * total, f"product {key} reported at {exact.get(key, 0)} of {total}"
        assert abs(est - exact[key]) <= 0.001 * total


def _assert_buyers(dim_date, fact, result, tolerance):
    days = dim_date.where((F.col("date_key") != 0) & F.col("full_date").isNotNull())
    exact_rows = (
        fact.join(days, "date_key")
        .groupBy("year_num", "month_num")
        .agg(F.count_distinct(F.when(F.col("customer_key") != 0, F.col("customer_key"))).alias("n"))
        .collect()
    )
    exact = {(r["year_num"], r["month_num"]): r["n"] for r in exact_rows}
    got = {(r["year_num"], r["month_num"]): r["est_buyers"] for r in result.collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(1, tolerance * n), f"{month}: {got[month]} vs exact {n}"


def test_heavy_hitters_on_built_rows(spark):
    # One product holds a third of the lines, a few sit just above and below
    # the 1% cut, and the rest form a long tail of single lines.
    rows = [(1,)] * 3400
    rows += [(2,)] * 105 + [(3,)] * 101 + [(4,)] * 89 + [(5,)] * 80 + [(0,)] * 150
    rows += [(1000 + i,) for i in range(6075)]
    fact = spark.createDataFrame(rows, "product_key bigint").repartition(8)
    result = analytics.approx_top_products(fact)
    _assert_heavy_hitters(fact, result)
    assert {1, 2, 3, 0} <= {r["product_key"] for r in result.collect()}


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_heavy_hitters_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    _assert_heavy_hitters(read_table(spark, folder, "fact_sales"), jobs.approx_top_products(spark, folder))


def test_distinct_buyers_on_built_rows(spark):
    # Two months: one with thousands of buyers (and repeats), one whose lines
    # all fall on the unknown customer 0; an undated line is left out.
    dim_date = spark.createDataFrame(
        [(0, None, None, None), (20230105, dt.date(2023, 1, 5), 2023, 1), (20230210, dt.date(2023, 2, 10), 2023, 2)],
        "date_key int, full_date date, year_num int, month_num int",
    )
    lines = [(20230105, c % 5000 + 1) for c in range(12000)]
    lines += [(20230210, 0)] * 10 + [(0, 7)]
    fact = spark.createDataFrame(lines, "date_key int, customer_key bigint").repartition(8)
    result = analytics.approx_distinct_buyers_by_month(dim_date, fact)
    _assert_buyers(dim_date, fact, result, tolerance=0.04)
    assert {(r["year_num"], r["month_num"]): r["est_buyers"] for r in result.collect()}[(2023, 2)] == 0


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_distinct_buyers_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    dim_date, fact = read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales")
    _assert_buyers(dim_date, fact, jobs.approx_distinct_buyers_by_month(spark, folder), tolerance=0.04)
