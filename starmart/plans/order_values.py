"""Typical and large order values per store and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.plans.marts import dated_days

# A value's true rank is off by at most a share of 1 / this of its group's amounts.
RANK_ACCURACY = 1000


def order_value_percentiles(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Median and 95th percentile of the sale amount, as amounts that occur.

    Each task sums up its sales in quantile sketches of bounded size, which are then
    merged, so a store with a third of all sales needs no more memory than others.
    """
    days = dated_days(dim_date).select("date_key", F.trunc("full_date", "month").alias("month"))
    found = fact.join(days, "date_key").groupBy("store_key", "month").agg(
        F.count("sale_total_price").alias("amounts"),
        F.percentile_approx("sale_total_price", [0.5, 0.95], RANK_ACCURACY).alias("values"),
    )
    return found.select(
        "store_key", "month", "amounts", F.col("values")[0].alias("median_amount"), F.col("values")[1].alias("p95_amount")
    )
