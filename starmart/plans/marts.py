"""The six sales marts (plus a seller mart) computed from the stored star.

Every mart aggregates the fact *before* joining: one row per dimension key
leaves the shuffle, so a key carrying a tenth of the facts is reduced inside
each map task.  The dimension is then the preserved side of a left join, which
keeps members without sales (key 0 included) and ignores facts whose key has
no member.  Ranks number all members 1..n with a unique key as the last sort
column, so there are no ties; the numbering is distributed (see
``starmart.operators.numbering``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starmart.functions.money import MONEY, full_name, label_list, ratio_2dp, sum_or_zero
from starmart.operators.numbering import number_rows, number_small

MART_NAMES = (
    "mart_sales_by_products",
    "mart_sales_by_customers",
    "mart_sales_by_time",
    "mart_sales_by_stores",
    "mart_sales_by_suppliers",
    "mart_product_quality",
)

# Short names accepted by the refresh job, in publishing order.
MART_SHORT_NAMES = {
    "products": "mart_sales_by_products",
    "customers": "mart_sales_by_customers",
    "time": "mart_sales_by_time",
    "stores": "mart_sales_by_stores",
    "suppliers": "mart_sales_by_suppliers",
    "quality": "mart_product_quality",
}

# Sort and primary key of each published mart: (rank, entity key), months, or the product.
MART_KEYS = {
    "mart_sales_by_products": ("sales_rank", "product_key"),
    "mart_sales_by_customers": ("spend_rank", "customer_key"),
    "mart_sales_by_time": ("year_num", "month_num"),
    "mart_sales_by_stores": ("revenue_rank", "store_key"),
    "mart_sales_by_suppliers": ("revenue_rank", "supplier_key"),
    "mart_product_quality": ("product_key",),
    "mart_sales_by_sellers": ("revenue_rank", "seller_key"),
}

# The revenue column of each mart that has one.
MART_REVENUE = {
    "mart_sales_by_products": "total_revenue",
    "mart_sales_by_customers": "total_purchase_amount",
    "mart_sales_by_time": "total_revenue",
    "mart_sales_by_stores": "total_revenue",
    "mart_sales_by_suppliers": "total_revenue",
    "mart_sales_by_sellers": "total_revenue",
}

# Asks a mart for its rows without their rank, which spares a sort of the whole mart.
UNRANKED = 0

# Decimal places kept in the correlation, so the figure does not depend on the
# order in which partial sums are combined.
CORRELATION_PLACES = 10


def line_count(fact: DataFrame) -> Column:
    """Aggregate: the number of sale lines, whether ``fact`` holds sales or totals of
    them (see ``starmart.plans.mart_refresh``), which carry their own count."""
    return F.sum("sale_lines") if "sale_lines" in fact.columns else F.count(F.lit(1))


def sales_per_key(fact: DataFrame, key: str) -> DataFrame:
    """Revenue, quantity and sale-line count per fact key (map-side combined)."""
    return fact.groupBy(key).agg(
        F.sum("sale_total_price").alias("_revenue"),
        F.sum("sale_quantity").alias("_quantity"),
        line_count(fact).alias("_lines"),
    )


def _with_sales(dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    return dim.join(sales_per_key(fact, key), key, "left")


def _rank(df: DataFrame, measure: str, key: str, name: str, columns: list[str], top: int | None) -> DataFrame:
    """Number all rows from the greatest ``measure`` down; with ``top`` return
    only that many first rows, with ``top`` 0 all rows without a rank."""
    order = [F.col(measure).desc(), F.col(key).asc()]
    if top == UNRANKED:
        return df.select(*[c for c in columns if c != name])
    if top is not None:
        return number_small(df.orderBy(*order).limit(top), order, name).select(*columns)
    return number_rows(df, order, name).select(*columns)


def sales_by_products(dim_product: DataFrame, fact: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, quantity, current rating and reviews per product, ranked by quantity."""
    joined = _with_sales(
        dim_product.select("product_key", "name", "category", "rating", "reviews"), fact, "product_key"
    )
    mart = joined.select(
        "product_key",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.coalesce("_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce("_quantity", F.lit(0)).cast("bigint").alias("total_sales_qty"),
        F.coalesce("rating", F.lit(0)).cast("decimal(5,2)").alias("avg_rating"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews_count"),
    )
    return _rank(
        mart,
        "total_sales_qty",
        "product_key",
        "sales_rank",
        ["product_key", "product_name", "product_category", "total_revenue", "total_sales_qty",
         "sales_rank", "avg_rating", "reviews_count"],
        top,
    )


def sales_by_customers(dim_customer: DataFrame, fact: DataFrame, top: int | None = None) -> DataFrame:
    """Full name, country, spend, sale lines and average check per customer, ranked by spend.

    The average divides by every matched line, NULL amounts included, and is
    NULL for a customer without sales.
    """
    joined = _with_sales(
        dim_customer.select("customer_key", "first_name", "last_name", "country"), fact, "customer_key"
    )
    total = F.coalesce("_revenue", F.lit(0)).cast(MONEY)
    lines = F.coalesce("_lines", F.lit(0)).cast("bigint")
    mart = joined.select(
        "customer_key",
        full_name("first_name", "last_name").alias("customer_full_name"),
        F.col("country").alias("customer_country"),
        total.alias("total_purchase_amount"),
        lines.alias("orders_count"),
        ratio_2dp(total, lines).alias("avg_check"),
    )
    return _rank(
        mart,
        "total_purchase_amount",
        "customer_key",
        "spend_rank",
        ["customer_key", "customer_full_name", "customer_country", "total_purchase_amount",
         "orders_count", "avg_check", "spend_rank"],
        top,
    )


def dated_days(dim_date: DataFrame) -> DataFrame:
    """Date rows that stand for a real day: key not 0 and a non-null date."""
    return dim_date.where((F.col("date_key") != 0) & F.col("full_date").isNotNull())


def sales_per_day(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Dated dimension rows with their day's revenue and sale lines (NULL if none)."""
    return _with_sales(dated_days(dim_date), fact, "date_key")


def sales_by_time(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue, sale lines, average amount and first and last day per month with dated days.

    One row per (year_num, month_num), the mart's key; the month name is the
    smallest that its dated days carry (a day stored without a name does not split the
    month)."""
    days = sales_per_day(dim_date, fact)
    monthly = days.groupBy("year_num", "month_num").agg(
        F.min("month_name").alias("month_name"),
        sum_or_zero("_revenue").alias("total_revenue"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("orders_count"),
        F.min("full_date").alias("period_start"),
        F.max("full_date").alias("period_end"),
    )
    return monthly.select(
        "year_num",
        "month_num",
        "month_name",
        "total_revenue",
        "orders_count",
        ratio_2dp("total_revenue", "orders_count", F.lit(0)).alias("avg_order_amount"),
        "period_start",
        "period_end",
    )


def sales_by_stores(dim_store: DataFrame, fact: DataFrame, top: int | None = None) -> DataFrame:
    """Name, city, country, revenue, sale lines and average check per store, ranked by revenue."""
    joined = _with_sales(dim_store.select("store_key", "name", "city", "country"), fact, "store_key")
    total = F.coalesce("_revenue", F.lit(0)).cast(MONEY)
    lines = F.coalesce("_lines", F.lit(0)).cast("bigint")
    mart = joined.select(
        "store_key",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
        total.alias("total_revenue"),
        lines.alias("orders_count"),
        ratio_2dp(total, lines, F.lit(0)).alias("avg_check"),
    )
    return _rank(
        mart,
        "total_revenue",
        "store_key",
        "revenue_rank",
        ["store_key", "store_name", "store_city", "store_country", "total_revenue", "orders_count",
         "avg_check", "revenue_rank"],
        top,
    )


def sales_by_suppliers(dim_supplier: DataFrame, fact: DataFrame, dim_product: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, mean current price of products sold and sale lines per supplier.

    The mean weights each product's stored price by its sale lines.  Facts
    are first reduced to one row per (supplier, product), so the price lookup
    joins a table the size of the supplier-product pairs, not of the fact.
    """
    pairs = fact.groupBy("supplier_key", "product_key").agg(
        F.sum("sale_total_price").alias("_revenue"), line_count(fact).alias("_lines")
    )
    priced = pairs.join(dim_product.select("product_key", "price"), "product_key", "left")
    per_supplier = priced.groupBy("supplier_key").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_lines").alias("_lines"),
        F.sum(F.col("price") * F.col("_lines")).alias("_price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("_lines"))).alias("_priced_lines"),
    )
    joined = dim_supplier.select("supplier_key", "name", "country").join(per_supplier, "supplier_key", "left")
    mart = joined.select(
        "supplier_key",
        F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
        F.coalesce("_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
        ratio_2dp("_price_sum", "_priced_lines", F.lit(0)).alias("avg_product_price"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("orders_count"),
    )
    return _rank(
        mart,
        "total_revenue",
        "supplier_key",
        "revenue_rank",
        ["supplier_key", "supplier_name", "supplier_country", "total_revenue", "avg_product_price",
         "orders_count", "revenue_rank"],
        top,
    )


def sales_by_sellers(dim_seller: DataFrame, fact: DataFrame, top: int | None = None) -> DataFrame:
    """Full name, country, revenue, sale lines and average check per seller, ranked by revenue."""
    joined = _with_sales(
        dim_seller.select("seller_key", "first_name", "last_name", "country"), fact, "seller_key"
    )
    total = F.coalesce("_revenue", F.lit(0)).cast(MONEY)
    lines = F.coalesce("_lines", F.lit(0)).cast("bigint")
    mart = joined.select(
        "seller_key",
        full_name("first_name", "last_name").alias("seller_full_name"),
        F.col("country").alias("seller_country"),
        total.alias("total_revenue"),
        lines.alias("orders_count"),
        ratio_2dp(total, lines, F.lit(0)).alias("avg_check"),
    )
    return _rank(
        mart,
        "total_revenue",
        "seller_key",
        "revenue_rank",
        ["seller_key", "seller_full_name", "seller_country", "total_revenue", "orders_count",
         "avg_check", "revenue_rank"],
        top,
    )


def product_scores(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Per product: zero-filled rating and reviews and the quantity sold."""
    joined = _with_sales(
        dim_product.select("product_key", "name", "category", "rating", "reviews"),
        fact,
        "product_key",
    )
    return joined.select(
        "product_key",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.coalesce("rating", F.lit(0)).cast("decimal(5,2)").alias("avg_rating"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews_count"),
        F.coalesce("_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
    )


def pearson_or_zero(x: str, y: str):
    """Aggregate: Pearson correlation of x and y; 0 when undefined (fewer than
    two rows, or a constant column), never an error or NaN."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    r = F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))
    r = F.when(F.isnan(r), F.lit(None)).otherwise(r)
    return F.round(F.coalesce(r, F.lit(0.0)), CORRELATION_PLACES)


def rating_sales_correlation(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: the correlation of products' zero-filled rating and quantity sold."""
    scores = product_scores(dim_product, fact)
    return scores.agg(pearson_or_zero("avg_rating", "sold_quantity").alias("rating_sales_corr"))


def product_quality(dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Rating, reviews and quantity per product, the global correlation and labels.

    The global figures are one-row scalar subqueries over the same scores, so
    no join or single-task window is needed to attach them to every row.
    """
    scores = product_scores(dim_product, fact)
    top_rating = scores.select(F.max("avg_rating")).scalar()
    low_rating = scores.select(F.min("avg_rating")).scalar()
    top_reviews = scores.select(F.max("reviews_count")).scalar()
    corr = scores.select(pearson_or_zero("avg_rating", "sold_quantity")).scalar()
    return scores.select(
        "product_key",
        "product_name",
        "product_category",
        "avg_rating",
        "reviews_count",
        "sold_quantity",
        corr.cast("double").alias("rating_sales_corr"),
        label_list(
            (F.col("avg_rating") == top_rating, "HIGHEST_RATING"),
            (F.col("avg_rating") == low_rating, "LOWEST_RATING"),
            (F.col("reviews_count") == top_reviews, "MOST_REVIEWS"),
        ).alias("quality_label"),
    )


def ordered_quality(quality: DataFrame) -> DataFrame:
    """The quality mart with its presentation order as a column: rating
    descending, reviews descending, then product key."""
    order = [F.col("avg_rating").desc(), F.col("reviews_count").desc(), F.col("product_key").asc()]
    return number_rows(quality, order, "position").select(*quality.columns, "position")


def build_mart(name: str, star: dict[str, DataFrame], top: int | None = None) -> DataFrame:
    """A mart by its full name, from the star's tables; ``top`` limits a ranked
    mart to its first rows, or with ``UNRANKED`` leaves out the rank."""
    fact = star["fact_sales"]
    builders = {
        "mart_sales_by_products": lambda: sales_by_products(star["dim_product"], fact, top),
        "mart_sales_by_customers": lambda: sales_by_customers(star["dim_customer"], fact, top),
        "mart_sales_by_time": lambda: sales_by_time(star["dim_date"], fact),
        "mart_sales_by_stores": lambda: sales_by_stores(star["dim_store"], fact, top),
        "mart_sales_by_suppliers": lambda: sales_by_suppliers(star["dim_supplier"], fact, star["dim_product"], top),
        "mart_product_quality": lambda: product_quality(star["dim_product"], fact),
        "mart_sales_by_sellers": lambda: sales_by_sellers(star["dim_seller"], fact, top),
    }
    if name not in builders:
        raise ValueError(f"unknown mart {name!r}; known: {', '.join(builders)}")
    return builders[name]()
