"""Further analyses of the stored star: reconciliation, unknown members,
calendar breakdowns, dimension changes and approximate figures.

As in the marts, facts are reduced per key before any join, so hot keys are
combined inside the map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starmart.functions.money import MONEY, sum_or_zero
from starmart.plans.checks import PRIMARY_KEYS
from starmart.plans.dimensions import CUSTOMER
from starmart.plans.marts import MART_REVENUE, UNRANKED, build_mart, dated_days, sales_per_day
from starmart.schemas import FACT_KEYS

# The dimension whose members each revenue mart keeps, by fact key.
RECONCILED_MARTS = {
    "mart_sales_by_products": "product_key",
    "mart_sales_by_customers": "customer_key",
    "mart_sales_by_stores": "store_key",
    "mart_sales_by_suppliers": "supplier_key",
    "mart_sales_by_time": "date_key",
}


def _money_sum(df: DataFrame, column: str):
    return df.select(F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)).scalar()


def mart_totals_reconcile(star: dict[str, DataFrame]) -> DataFrame:
    """Per revenue mart: its total, the fact total, the revenue it leaves out
    (facts whose key has no member; for months also undated facts) and whether
    they balance."""
    fact = star["fact_sales"]
    fact_revenue = _money_sum(fact, "sale_total_price")
    rows = []
    for mart_name, key in RECONCILED_MARTS.items():
        table = FACT_KEYS[key]
        members = star[table]
        if key == "date_key":
            members = dated_days(members)
        member_keys = members.select(F.col(PRIMARY_KEYS[table]).alias(key))
        left_out = fact.select(key, "sale_total_price").join(member_keys, key, "left_anti")
        mart = build_mart(mart_name, star, UNRANKED)
        summary = mart.agg(
            F.coalesce(F.sum(MART_REVENUE[mart_name]), F.lit(0)).cast(MONEY).alias("mart_revenue")
        ).select(
            F.lit(mart_name).alias("mart"),
            "mart_revenue",
            fact_revenue.alias("fact_revenue"),
            _money_sum(left_out, "sale_total_price").alias("unmatched_revenue"),
        )
        rows.append(summary)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn(
        "balanced", (F.col("mart_revenue") + F.col("unmatched_revenue")) == F.col("fact_revenue")
    )


def unknown_member_share(fact: DataFrame) -> DataFrame:
    """Per fact key: lines and revenue on the unknown member 0, and their share.

    One pass over the fact computes all six keys' figures."""
    figures = []
    for key in FACT_KEYS:
        on_unknown = F.col(key) == 0
        figures.append(
            F.struct(
                F.lit(key).alias("key_column"),
                F.count_if(on_unknown).cast("bigint").alias("unknown_rows"),
                F.coalesce(F.sum(F.when(on_unknown, F.col("sale_total_price"))), F.lit(0))
                .cast(MONEY)
                .alias("unknown_revenue"),
            )
        )
    one_row = fact.agg(F.array(*figures).alias("_keys"), F.count(F.lit(1)).cast("bigint").alias("total_rows"))
    per_key = one_row.select(F.explode("_keys").alias("_k"), "total_rows")
    return per_key.select(
        "_k.key_column",
        "_k.unknown_rows",
        "_k.unknown_revenue",
        "total_rows",
        F.coalesce(F.try_divide(F.col("_k.unknown_rows").cast("double"), F.col("total_rows")), F.lit(0.0)).alias(
            "share"
        ),
    )


def weekday_weekend_sales(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue and sale lines per day of the week, with the weekend flag.

    One row per day_of_week; its name and flag come from one dated day, one that has
    both if there is any, then the one with the smallest name."""
    days = sales_per_day(dim_date, fact)
    no_name, no_flag = F.col("day_name").isNull(), F.col("is_weekend").isNull()
    preference = F.struct((no_name | no_flag).alias("lacks"), no_name.alias("no_name"), "day_name", no_flag.alias("no_flag"), "is_weekend")
    return days.groupBy("day_of_week").agg(
        F.min(preference).alias("_day"),
        sum_or_zero("_revenue").alias("total_revenue"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("orders_count"),
    ).select("day_of_week", "_day.day_name", "_day.is_weekend", "total_revenue", "orders_count")


def quarterly_trend(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue and sale lines per calendar quarter with dated days."""
    days = sales_per_day(dim_date, fact)
    return days.groupBy("year_num", "quarter_num").agg(
        sum_or_zero("_revenue").alias("total_revenue"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("orders_count"),
    )


def category_monthly_revenue(dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue, quantity and sale lines per product category and month."""
    per_product_day = fact.groupBy("product_key", "date_key").agg(
        F.sum("sale_total_price").alias("_revenue"),
        F.sum("sale_quantity").alias("_quantity"),
        F.count(F.lit(1)).alias("_lines"),
    )
    products = dim_product.select("product_key", "category")
    days = dated_days(dim_date).select("date_key", "year_num", "month_num")
    joined = per_product_day.join(products, "product_key").join(days, "date_key")
    return joined.groupBy("category", "year_num", "month_num").agg(
        sum_or_zero("_revenue").alias("total_revenue"),
        F.coalesce(F.sum("_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.sum("_lines").cast("bigint").alias("orders_count"),
    )


def store_supplier_mix(dim_store: DataFrame, dim_supplier: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue per store and supplier, and the supplier's share of the store's
    revenue (0 if the store has none): whom a store depends on."""
    pairs = fact.groupBy("store_key", "supplier_key").agg(
        sum_or_zero("sale_total_price").alias("total_revenue"), F.count(F.lit(1)).cast("bigint").alias("orders_count")
    )
    named = pairs.join(dim_store.select("store_key", F.col("name").alias("store_name")), "store_key").join(
        dim_supplier.select("supplier_key", F.col("name").alias("supplier_name")), "supplier_key"
    )
    # A store has one row per supplier here, however many sales it has.
    of_store = F.sum("total_revenue").over(Window.partitionBy("store_key"))
    share = F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), of_store.cast("double")), F.lit(0.0))
    return named.select(
        "store_key", "supplier_key", "store_name", "supplier_name", "total_revenue", "orders_count", share.alias("revenue_share")
    )


CUSTOMER_ATTRIBUTES = [name for name, _ in CUSTOMER.attributes]


def dimension_diff(old: DataFrame, new: DataFrame, source_id: str, attributes: list[str]) -> DataFrame:
    """Members only in ``new`` ('added'), only in ``old`` ('removed') or in both
    with a different attribute ('changed', NULL equal to NULL); surrogate keys
    are not compared.  changed_columns lists the differing attributes."""
    o = old.where(F.col(source_id).isNotNull()).select(
        source_id, F.lit(True).alias("_in_old"), *[F.col(a).alias(f"_o_{a}") for a in attributes]
    )
    n = new.where(F.col(source_id).isNotNull()).select(
        source_id, F.lit(True).alias("_in_new"), *[F.col(a).alias(f"_n_{a}") for a in attributes]
    )
    both = o.join(n, source_id, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"_o_{a}").eqNullSafe(F.col(f"_n_{a}")), F.lit(a)) for a in attributes]),
        lambda x: x.isNotNull(),
    )
    empty = F.array().cast("array<string>")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    out = both.select(
        source_id,
        change.alias("change"),
        F.when(F.col("_in_old").isNull() | F.col("_in_new").isNull(), empty).otherwise(differing).alias(
            "changed_columns"
        ),
    )
    return out.where(F.col("change").isNotNull())


def dim_customer_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Customers added, removed or changed between the stored dimension and a
    freshly built one (its unknown member excluded)."""
    return dimension_diff(
        stored, fresh.where(F.col("customer_key") != 0), "source_customer_id", CUSTOMER_ATTRIBUTES
    )


# Heavy hitters: products with at least this share of all sale lines are reported.
HEAVY_SHARE = 0.01
# Items each partial sketch tracks; its count error is about 3.5 / this of the lines.
SKETCH_ITEMS = 16384
# Most items the answer can hold: those over the reporting cut of 0.95%.
TOP_ITEMS = 106


def approx_top_products(fact: DataFrame) -> DataFrame:
    """Products on at least 1% of the sale lines, with estimated line counts.

    A frequent-items sketch per partition (bounded by SKETCH_ITEMS entries) is
    merged across partitions; its count error stays far below 0.1% of the
    lines.  Products are reported when the estimate reaches 0.95% of the lines,
    which keeps every product at 1% and none below 0.9%.
    """
    total = fact.select(F.count(F.lit(1))).scalar()
    sketch = fact.select(
        F.expr(f"approx_top_k(product_key, {TOP_ITEMS}, {SKETCH_ITEMS})").alias("_top")
    )
    items = sketch.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").cast("bigint").alias("product_key"), F.col("_i.count").cast("bigint").alias("est_rows")
    )
    return items.where(F.col("est_rows") >= total * F.lit(HEAVY_SHARE * 0.95))


def approx_distinct_buyers_by_month(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Estimated distinct customers (key 0 excluded) per month with dated facts.

    A HyperLogLog++ sketch with 1% relative standard error is built per month
    inside each map task and merged after the shuffle, so memory per month is
    fixed however many facts or customers there are.  A month whose facts all
    fall on key 0 gets exactly 0."""
    days = dated_days(dim_date).select("date_key", "year_num", "month_num")
    buyer = F.when(F.col("customer_key") != 0, F.col("customer_key"))
    dated = fact.select("date_key", "customer_key").join(days, "date_key")
    return dated.groupBy("year_num", "month_num").agg(
        F.approx_count_distinct(buyer, rsd=0.01).cast("bigint").alias("est_buyers")
    )


def _dated_sales(dim_date: DataFrame, fact: DataFrame, *columns: str) -> DataFrame:
    """Fact columns of the sales on a known day, with the first day of its month."""
    months = dated_days(dim_date).select("date_key", F.trunc("full_date", "month").alias("month"))
    return fact.select("date_key", *columns).join(months, "date_key")


def customer_cohorts(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much.

    Sales are reduced to one row per customer and month before anything else,
    so a customer with very many sales weighs no more than another."""
    sales = _dated_sales(dim_date, fact.where(F.col("customer_key") != 0), "customer_key", "sale_total_price")
    active = sales.groupBy("customer_key", F.col("month").alias("sale_month")).agg(F.sum("sale_total_price").alias("_revenue"))
    first = active.groupBy("customer_key").agg(F.min("sale_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = active.join(first, "customer_key").groupBy("cohort_month", "sale_month").agg(
        F.count(F.lit(1)).alias("active_customers"), sum_or_zero("_revenue").alias("total_revenue")
    )
    return months.join(F.broadcast(sizes), "cohort_month").select(  # one row per calendar month
        "cohort_month",
        "sale_month",
        F.months_between("sale_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def product_monthly_rank(dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Each product's rank by quantity in its category and month, and its change since the month before."""
    sold = _dated_sales(dim_date, fact, "product_key", "sale_quantity").groupBy("product_key", "month").agg(
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("bigint").alias("total_quantity")
    )
    named = sold.join(dim_product.select("product_key", F.col("name").alias("product_name"), "category"), "product_key")
    by_quantity = Window.partitionBy("category", "month").orderBy(F.col("total_quantity").desc(), "product_key")
    ranked = named.withColumn("quantity_rank", F.row_number().over(by_quantity).cast("bigint"))
    earlier = F.lag(F.struct("month", "quantity_rank")).over(Window.partitionBy("product_key").orderBy("month"))
    previous = F.when(earlier["month"] == F.add_months("month", -1), earlier["quantity_rank"])
    return ranked.select(
        "product_key", "month", "product_name", "category", "total_quantity", "quantity_rank", previous.alias("previous_rank")
    ).withColumn("rank_change", F.col("previous_rank") - F.col("quantity_rank"))
