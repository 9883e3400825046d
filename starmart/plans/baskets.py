"""Products that customers buy together.

A basket is what one customer bought on one day.  Pairs are made by a join within
baskets.  The products of a very large basket are dealt into parts, and each two
parts meet in a join key of their own, so no task has to pair up a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.operators.lookup import lookup_join
from starmart.session import checkpoint_root

BASKET = ("customer_key", "date_key")
# A basket with more different products than this is dealt into parts of about this size.
PART_PRODUCTS = 1000


def _in_parts(items: DataFrame, part_products: int) -> DataFrame:
    """``items`` once for each pair of parts (``low``, ``high``) that their own ``part`` belongs to."""
    wide = items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > part_products)
    parts = F.coalesce(F.ceil(F.col("products") / part_products), F.lit(1)).cast("int")
    dealt = lookup_join(items, wide, BASKET).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("product_key"), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select(*BASKET, "product_key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def products_bought_together(fact: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """One row per pair of products that share a basket, with the baskets of both and of each.

    Sales without a known customer, day or product are left out.  ``lift`` is how
    many times more baskets hold both than if the two were bought independently.
    """
    checkpoint_root(fact.sparkSession)
    items = fact.where("customer_key <> 0 AND date_key <> 0 AND product_key <> 0").select(*BASKET, "product_key").distinct().checkpoint()
    placed = _in_parts(items, part_products)
    first, second = (placed.withColumnsRenamed({"product_key": f"product_{x}_key", "part": f"part_{x}"}) for x in "ab")
    # Two products of one part also meet where that part meets others; they count only where it meets itself.
    pairs = first.join(second, [*BASKET, "low", "high"]).where(
        "product_a_key < product_b_key AND (part_a <> part_b OR low = high)"
    ).groupBy("product_a_key", "product_b_key").agg(F.count(F.lit(1)).alias("baskets_together"))
    baskets = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    for x in "ab":
        pairs = lookup_join(pairs, baskets.toDF(f"product_{x}_key", f"baskets_{x}"), [f"product_{x}_key"])
    total = items.select(*BASKET).distinct().count()
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "product_a_key", "product_b_key", "baskets_together", "baskets_a", "baskets_b",
        (F.col("baskets_together") * F.lit(float(total)) / expected).alias("lift"),
    )
