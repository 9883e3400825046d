"""Customer segments by recency, frequency and amount of their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.functions.money import sum_or_zero
from starmart.operators.classes import class_by_position
from starmart.plans.marts import dated_days
from starmart.session import checkpoint_root

# Scores run from 1 (worst) to this.
SCORES = 5


def customer_segments(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer with a dated purchase, known to the dimension or not.

    Each score tells in which fifth of all customers one stands: a score of 3
    means that at least two fifths are strictly worse.  Customers with equal
    figures score equally, so classes can be larger or smaller than a fifth.
    """
    checkpoint_root(fact.sparkSession)
    days = dated_days(dim_date).select("date_key", "full_date")
    customers = fact.where(F.col("customer_key") != 0).join(days, "date_key").groupBy("customer_key").agg(
        F.max("full_date").alias("latest"),
        F.count(F.lit(1)).alias("orders_count"),
        sum_or_zero("sale_total_price").alias("total_revenue"),
    ).checkpoint()
    scored = customers.select(
        "customer_key",
        F.date_diff(customers.select(F.max("latest")).scalar(), F.col("latest")).alias("recency_days"),
        "orders_count",
        "total_revenue",
        class_by_position(customers, F.col("latest"), SCORES).alias("recency_score"),
        class_by_position(customers, F.col("orders_count"), SCORES).alias("frequency_score"),
        class_by_position(customers, F.col("total_revenue"), SCORES).alias("monetary_score"),
    )
    return scored.withColumn("segment", F.concat("recency_score", "frequency_score", "monetary_score"))
