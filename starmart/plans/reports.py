"""Reports answered from the marts.

Reports read marts as they are served (after the fill), without the load
stamp.  Top-k reports select ranks 1..k: ranks are dense and unique, so this is
a filter, not a sort.  Groupings are combined map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.functions.money import MONEY
from starmart.operators.numbering import number_small
from starmart.plans.publish import fill_defaults


def top_ranked(mart: DataFrame, rank: str, k: int) -> DataFrame:
    """Rows of a ranked mart with rank 1..k (fewer if the mart is smaller)."""
    return mart.where(F.col(rank) <= k)


def top_products(products_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_ranked(fill_defaults(products_mart), "sales_rank", k)


def top_customers(customers_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_ranked(fill_defaults(customers_mart), "spend_rank", k)


def top_stores(stores_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_ranked(fill_defaults(stores_mart), "revenue_rank", k)


def top_suppliers(suppliers_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_ranked(fill_defaults(suppliers_mart), "revenue_rank", k)


def revenue_by_category(products_mart: DataFrame) -> DataFrame:
    """Revenue per product category; key 0 and missing categories in 'UNKNOWN'."""
    served = fill_defaults(products_mart)
    return served.groupBy("product_category").agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))


def customers_by_country(customers_mart: DataFrame) -> DataFrame:
    """Customers per country; the unknown member is never counted."""
    served = fill_defaults(customers_mart)
    return served.groupBy("customer_country").agg(
        F.count_if(F.col("customer_key") != 0).cast("bigint").alias("customers")
    )


def monthly_trend(time_mart: DataFrame) -> DataFrame:
    """Revenue and average order amount per month, numbered in calendar order.

    The time mart has at most one row per calendar month, so a single ordered
    window is bounded."""
    rows = time_mart.select("year_num", "month_num", "total_revenue", "avg_order_amount")
    order = [F.col("year_num").asc_nulls_last(), F.col("month_num").asc_nulls_last()]
    return number_small(rows, order, "position")


def yearly_trend(time_mart: DataFrame) -> DataFrame:
    """Revenue and sale lines per calendar year."""
    return time_mart.groupBy("year_num").agg(
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
    )


def _month_index(year: str = "year_num", month: str = "month_num"):
    return F.col(year) * 12 + F.col(month)


def period_comparison(time_mart: DataFrame) -> DataFrame:
    """Each month against the calendar month before and the same month a year
    earlier; NULL when that month is absent (a neighbouring row across a gap is
    never used)."""
    months = time_mart.select("year_num", "month_num", "total_revenue", _month_index().alias("_m"))
    prior = months.select(F.col("_m").alias("_pm"), F.col("total_revenue").alias("_prev"))
    prev_month = prior.select((F.col("_pm") + 1).alias("_m"), F.col("_prev").alias("prev_month_revenue"))
    prev_year = prior.select((F.col("_pm") + 12).alias("_m"), F.col("_prev").alias("prev_year_revenue"))
    joined = months.join(prev_month, "_m", "left").join(prev_year, "_m", "left")
    return joined.select(
        "year_num",
        "month_num",
        "total_revenue",
        "prev_month_revenue",
        "prev_year_revenue",
        (F.col("total_revenue") - F.col("prev_month_revenue")).cast(MONEY).alias("month_change"),
        (F.col("total_revenue") - F.col("prev_year_revenue")).cast(MONEY).alias("year_change"),
    )


def sales_by_geography(stores_mart: DataFrame) -> DataFrame:
    """Store revenue and sale lines per (country, city) and per country."""
    served = fill_defaults(stores_mart)
    grouped = served.rollup("store_country", "store_city").agg(
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        F.grouping_id().alias("_level"),
    )
    return grouped.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, F.lit("city")).otherwise(F.lit("country")).alias("level"),
        "store_country",
        "store_city",
        "total_revenue",
        "orders_count",
    )


def sales_by_supplier_country(suppliers_mart: DataFrame) -> DataFrame:
    """Revenue and sale lines per supplier country."""
    served = fill_defaults(suppliers_mart)
    return served.groupBy("supplier_country").agg(
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
    )


def rating_extremes(dim_product: DataFrame) -> DataFrame:
    """Best and worst rated real products, ties kept; unrated products ignored."""
    rated = dim_product.where((F.col("product_key") != 0) & F.col("rating").isNotNull()).select(
        "product_key", F.col("name").alias("product_name"), "rating"
    )
    best = rated.select(F.max("rating")).scalar()
    worst = rated.select(F.min("rating")).scalar()
    cols = ["product_key", "label", "product_name", "rating"]
    high = rated.where(F.col("rating") == best).withColumn("label", F.lit("HIGHEST_RATING")).select(*cols)
    low = rated.where(F.col("rating") == worst).withColumn("label", F.lit("LOWEST_RATING")).select(*cols)
    return high.unionByName(low)


def most_reviewed(quality_mart: DataFrame) -> DataFrame:
    """Real products carrying the MOST_REVIEWS label, ties kept."""
    labelled = F.array_contains(F.split(F.col("quality_label"), ","), "MOST_REVIEWS")
    return quality_mart.where(labelled & (F.col("product_key") != 0)).select(
        "product_key", "product_name", "reviews_count"
    )


def top_rated_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of the quality mart by rating, then reviews, then product key."""
    order = [F.col("avg_rating").desc(), F.col("reviews_count").desc(), F.col("product_key").asc()]
    return number_small(fill_defaults(quality_mart).orderBy(*order).limit(k), order, "position")
