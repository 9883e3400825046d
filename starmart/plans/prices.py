"""Price history of products, which the product dimension overwrites.

The feed is reduced to one row per product and day before it is sorted by time,
so a product with a tenth of all sales has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def product_price_history(typed: DataFrame) -> DataFrame:
    """Each price of a product, from when to when it held and what was sold meanwhile.

    The price of a day is that of its newest feed line, the highest if lines
    share an id.  A price that returns later starts a new period.  Sales count
    in the period that their date falls in, whatever price they carry; those
    before a product's first known price count nowhere.
    """
    days = typed.where("source_product_id IS NOT NULL AND sale_date IS NOT NULL").groupBy("source_product_id", "sale_date").agg(
        F.max(F.when(F.col("product_price").isNotNull(), F.struct("id", "product_price")))["product_price"].alias("price"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_quantity").alias("units"),
    )
    by_day = Window.partitionBy("source_product_id").orderBy("sale_date")
    earlier = F.last("price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("price").isNotNull() & ~F.col("price").eqNullSafe(earlier)
    marked = days.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(by_day))
    periods = marked.where("period > 0").groupBy("source_product_id", "period").agg(
        F.min("sale_date").alias("valid_from"),
        F.max(F.when(F.col("starts"), F.col("price"))).alias("price"),
        F.sum("lines").alias("sale_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"),
    )
    in_order = Window.partitionBy("source_product_id").orderBy("period")
    return periods.select(
        "source_product_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
        "price",
        F.lag("price").over(in_order).alias("previous_price"),
        "sale_lines",
        "units_sold",
    )
