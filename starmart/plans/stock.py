"""How long the stock of each product lasts at the current pace of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.plans.marts import dated_days

# The pace of sales is that of this many days up to the latest sale.
PACE_DAYS = 90


def stock_outlook(dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Days until each product runs out, and units still unsold when it expires.

    ``days_left`` is NULL for products that do not sell.  The whole stock of an
    expired product is unsold.  Without a known stock or expiry date there is no answer.
    """
    days = dated_days(dim_date).select("date_key", "full_date")
    latest = F.lit(fact.select("date_key").join(days, "date_key").agg(F.max("full_date")).first()[0]).cast("date")
    recent = days.where(F.col("full_date") > F.date_sub(latest, PACE_DAYS))
    sold = fact.join(recent, "date_key").groupBy("product_key").agg(F.sum("sale_quantity").alias("sold"))
    stock, units = F.col("stock_quantity"), F.col("units_sold")
    days_to_expiry = F.when(F.col("expiry_date").isNotNull(), F.greatest(F.date_diff("expiry_date", latest), F.lit(0)))
    unsold = stock - F.greatest(units, F.lit(0)) / PACE_DAYS * days_to_expiry
    products = dim_product.where("product_key <> 0").select("product_key", "stock_quantity", "expiry_date")
    return products.join(sold, "product_key", "left").withColumn("units_sold", F.coalesce("sold", F.lit(0)).cast("bigint")).select(
        "product_key",
        "stock_quantity",
        "units_sold",
        F.when(units > 0, stock.cast("double") * PACE_DAYS / units).alias("days_left"),
        F.when(unsold.isNotNull(), F.greatest(unsold, F.lit(0.0))).alias("unsold_at_expiry"),
    )
