"""Stores and suppliers that the load split into several members.

The dimensions know a store by its name and phone and a supplier by its name
and email, so one missing or changed value makes another member.  Members that
share a phone or an email are the same, and so on through any chain of them.

The feed is first reduced to its distinct identities.  All later joins and
shuffles move these alone, and a phone that very many identities share is
answered without bringing them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.functions.money import MONEY
from starmart.operators.components import connected_components
from starmart.operators.hot_keys import join_groups
from starmart.schemas import UNKNOWN
from starmart.session import checkpoint_root

# Per entity: name, second part of the match key, further contact.
IDENTITIES = {
    "store": ("store_name_key", "store_phone_key", "store_email"),
    "supplier": ("supplier_name_key", "supplier_email_key", "supplier_phone"),
}
IDENTITY = ("entity", "name_key", "second_key", "contact")


def _identities(typed: DataFrame) -> DataFrame:
    """Every distinct identity with its feed rows, revenue and a number of its own."""
    frames = []
    for entity, columns in IDENTITIES.items():
        names = [F.col(c).alias(n) for c, n in zip(columns, IDENTITY[1:], strict=True)]
        frames.append(typed.select(F.lit(entity).alias("entity"), *names, "sale_total_price"))
    stores, suppliers = frames
    found = stores.unionByName(suppliers).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("feed_rows"), F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    # Numbers depend on how rows are partitioned, so they are written with them.
    return found.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _links(identities: DataFrame) -> DataFrame:
    """Each identity linked with the first one that has the same phone or email."""
    shared = F.array(
        F.when(F.col("second_key") != UNKNOWN, F.struct("entity", F.lit("second_key").alias("kind"), F.col("second_key").alias("text"))),
        F.when(F.col("contact").isNotNull(), F.struct("entity", F.lit("contact").alias("kind"), F.col("contact").alias("text"))),
    )
    values = identities.select("id", F.explode(shared).alias("value")).where(F.col("value").isNotNull())
    firsts = values.groupBy("value").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return join_groups(values, firsts, "value", values.count()).select(F.col("id").alias("a"), F.col("first").alias("b"))


def resolve_duplicate_members(typed: DataFrame) -> DataFrame:
    """Each store and supplier identity of the typed feed with its group's main one.

    The main identity has the most feed rows; among equals the smallest in text
    order, a missing contact last.  A missing phone or email, and the name,
    link nothing.  ``group_members`` counts the members that the dimension has
    for the group, ``group_revenue`` sums all their sales.
    """
    checkpoint_root(typed.sparkSession)
    identities = _identities(typed)
    roots = connected_components(_links(identities)).withColumnRenamed("vertex", "id")
    grouped = identities.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).drop("id").checkpoint()

    preference = F.struct(
        (-F.col("feed_rows")).alias("fewest"), "name_key", "second_key", F.col("contact").isNull().alias("without_contact"), "contact"
    )
    members = grouped.groupBy("root", "name_key", "second_key").agg(
        F.min(preference).alias("main"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("identities")
    )
    groups = members.groupBy("root").agg(
        F.min("main").alias("main"),
        F.count(F.lit(1)).alias("group_members"),
        F.sum("revenue").cast(MONEY).alias("group_revenue"),
        F.sum("identities").alias("n"),
    )
    return join_groups(grouped, groups, "root", grouped.count()).select(
        *IDENTITY,
        F.col("main.name_key").alias("main_name_key"),
        F.col("main.second_key").alias("main_second_key"),
        "group_members",
        "group_revenue",
    )
