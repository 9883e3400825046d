"""Running totals over files that arrive in two runs of one query."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.schemas import FEED_SCHEMA
from starmart.streaming.batch_log import BatchLog
from starmart.streaming.feed import read_feed_stream
from starmart.streaming.totals import MONTHLY_REVENUE, PRODUCT_TOTALS, STORE_REVENUE, current_totals, start_running_total


def test_sums_go_on_after_a_restart_without_stored_state(spark, tmp_path):
    """Product 1 is sold in both runs, 2 and 3 in one each; amounts and quantities may be missing."""
    landing, checkpoint, target = (str(tmp_path / name) for name in ("landing", "checkpoint", "target"))
    runs = [[(1, "2.50", 1), (1, None, None), (2, None, None), (None, "9.00", 9)], [(1, "4.00", 2), (3, "1.25", 5)]]
    for rows in runs:
        sales = spark.createDataFrame(rows, "sale_product_id bigint, sale_total_price string, sale_quantity int")
        columns = [(F.col(f.name) if f.name in sales.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]
        sales.select(*columns).write.mode("append").parquet(landing)
        query = start_running_total(PRODUCT_TOTALS, read_feed_stream(spark, landing), target, checkpoint, available_now=True)
        assert query.awaitTermination(120)
    BatchLog(spark, target).write(current_totals(spark, PRODUCT_TOTALS, target), 0)  # a replayed batch is skipped
    totals = current_totals(spark, PRODUCT_TOTALS, target)
    assert totals.dtypes == [("source_product_id", "bigint"), ("revenue", "decimal(18,2)"), ("quantity", "bigint"), ("sale_lines", "bigint")]
    assert sorted((r[0], str(r[1]), r[2], r[3]) for r in totals.collect()) == [(1, "6.50", 3, 3), (2, "0.00", 0, 1), (3, "1.25", 5, 1)]
    assert not os.path.exists(f"{checkpoint}/state")


def test_store_revenue_goes_on_after_a_restart(spark, tmp_path):
    """Sales without a store make up a row of their own."""
    landing, checkpoint, target = (str(tmp_path / name) for name in ("landing", "checkpoint", "target"))
    for rows in ([("North", "2.50"), (None, "1.00")], [("North", "4.00"), (None, None)]):
        sales = spark.createDataFrame(rows, "store_name string, sale_total_price string")
        columns = [(F.col(f.name) if f.name in sales.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]
        sales.select(*columns).write.mode("append").parquet(landing)
        query = start_running_total(STORE_REVENUE, read_feed_stream(spark, landing), target, checkpoint, available_now=True)
        assert query.awaitTermination(120)
    totals = current_totals(spark, STORE_REVENUE, target).collect()
    assert sorted((str(r.revenue), r.sale_lines) for r in totals) == [("1.00", 2), ("6.50", 2)]
    assert ("UNKNOWN", "UNKNOWN") in {(r.store_name_key, r.store_phone_key) for r in totals}
    assert not os.path.exists(f"{checkpoint}/state")


def test_late_sales_count_into_their_own_month(spark, tmp_path):
    """The second run brings sales of a month long past; sales without a date are left out."""
    landing, checkpoint, target = (str(tmp_path / name) for name in ("landing", "checkpoint", "target"))
    for rows in ([("1/2/2021", "2.50"), ("5/6/2023", "1.00")], [("1/9/2021", "4.00"), (None, "7.00")]):
        sales = spark.createDataFrame(rows, "sale_date string, sale_total_price string")
        columns = [(F.col(f.name) if f.name in sales.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]
        sales.select(*columns).write.mode("append").parquet(landing)
        query = start_running_total(MONTHLY_REVENUE, read_feed_stream(spark, landing), target, checkpoint, available_now=True)
        assert query.awaitTermination(120)
    totals = current_totals(spark, MONTHLY_REVENUE, target).collect()
    assert sorted((r.year_num, r.month_num, str(r.revenue), r.sale_lines) for r in totals) == [(2021, 1, "6.50", 2), (2023, 5, "1.00", 1)]
    assert not os.path.exists(f"{checkpoint}/state")
