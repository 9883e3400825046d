"""Customers as they were when they bought.

The customer dimension keeps the latest version only.  Here every version is kept
with the days it was valid, and sales are counted by the version of their day.
Feed lines and sales are reduced to one row per customer and day before they meet,
so a customer with a third of all sales has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.money import MONEY
from starmart.plans.dimensions import CUSTOMER
from starmart.plans.marts import dated_days


def customer_versions(typed: DataFrame) -> DataFrame:
    """Each customer's attributes from ``valid_from`` to ``valid_to`` (NULL: until now).

    Of several feed lines of a day, the one that the customer dimension would
    prefer counts.  Lines without a customer id or date make no version."""
    attributes = [F.col(source).alias(name) for name, source in CUSTOMER.attributes]
    dated = typed.where(F.col(CUSTOMER.source_id).isNotNull() & F.col("sale_date").isNotNull())
    days = dated.groupBy(CUSTOMER.source_id, F.col("sale_date").alias("valid_from")).agg(
        F.max(F.struct("id", *attributes)).alias("line")
    )
    following = F.lead("valid_from").over(Window.partitionBy(CUSTOMER.source_id).orderBy("valid_from"))
    return days.select(
        CUSTOMER.source_id, "valid_from", F.date_sub(following, 1).alias("valid_to"), *[f"line.{name}" for name, _ in CUSTOMER.attributes]
    )


def sales_by_customer_then(versions: DataFrame, dim_customer: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales per country and age that the customer had when buying.

    Sales before a customer's first version count for that one.  Sales without a
    known customer, day or version have neither country nor age."""
    source = CUSTOMER.source_id
    daily = fact.groupBy("customer_key", "date_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue"))
    people = dim_customer.where("customer_key <> 0").select("customer_key", source)
    days = dated_days(dim_date).select("date_key", F.col("full_date").alias("day"))
    placed = daily.join(people, "customer_key", "left").join(days, "date_key", "left")
    known = F.col(source).isNotNull() & F.col("day").isNotNull()
    figures = ["customer_key", "orders", "revenue"]

    then = versions.select(source, F.col("valid_from").alias("day"), F.struct("country", "age").alias("version"))
    events = placed.where(known).select(source, "day", *figures).unionByName(then, allowMissingColumns=True)
    so_far = Window.partitionBy(source).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = F.min(F.when(F.col("version").isNotNull(), F.struct("day", "version"))).over(Window.partitionBy(source))
    version = F.coalesce(F.last("version", ignorenulls=True).over(so_far), earliest["version"])
    matched = events.select(*figures, version.alias("version")).where("orders IS NOT NULL")
    unmatched = placed.where(~known).select(*figures)
    return matched.select("version.country", "version.age", *figures).unionByName(unmatched, allowMissingColumns=True).groupBy("country", "age").agg(
        F.sum("orders").alias("orders_count"),
        F.count_distinct(F.nullif("customer_key", F.lit(0))).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
    )
