"""Marts refreshed batch by batch equal marts over all sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans.mart_refresh import MartStore
from starmart.plans.marts import MART_NAMES, build_mart
from starmart.sources.tables import read_star
from tests.compare import diff, normalise


def test_marts_after_batches_equal_marts_of_all_sales(spark, odd, tmp_path):
    star = read_star(spark, odd)
    sales = star.pop("fact_sales")
    store = MartStore(spark, str(tmp_path))
    for part in range(3):
        assert store.refresh(f"batch {part}", sales.where(F.col("sale_key") % 3 == part), star)
    run = store.store.current_run()
    assert not store.refresh("batch 1", sales.where(F.col("sale_key") % 3 == 1), star)
    assert store.store.current_run() == run
    for name in MART_NAMES:
        expected = build_mart(name, {**star, "fact_sales": sales})
        assert store.mart(name).columns == expected.columns
        got, expected = ([tuple(r) for r in df.collect()] for df in (store.mart(name), expected))
        assert normalise(got) == normalise(expected), f"{name}:\n{diff(got, expected)}"


def test_first_batch_restates_months_from_nothing(spark, odd, tmp_path):
    star = read_star(spark, odd)
    store = MartStore(spark, str(tmp_path))
    store.refresh("all", star.pop("fact_sales"), star)
    months = store.restated_months().collect()
    assert len(months) == store.mart("mart_sales_by_time").count()
    assert {(r.revenue_before, r.orders_before) for r in months} == {(0, 0)}
