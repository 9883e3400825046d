"""Store and supplier names that differ by a typing error or by case only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.operators.near_strings import near_pairs
from starmart.schemas import UNKNOWN
from starmart.session import checkpoint_root


def similar_member_names(typed: DataFrame) -> DataFrame:
    """Pairs of names at most two edits apart, case aside, with the feed lines of each.

    The rarer of two spellings is likely the wrong one.  Names without a text and
    the unknown member's name are left out."""
    checkpoint_root(typed.sparkSession)
    name = F.inline(F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.col(f"{entity}_name").alias("name")) for entity in ("store", "supplier")
    ]))
    names = typed.select(name).where(F.col("name").isNotNull() & (F.col("name") != UNKNOWN)).groupBy("entity", "name").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("form", F.lower("name")).checkpoint()
    forms = names.select("entity", "form").distinct()
    apart = near_pairs(forms, "entity", "form")
    same = forms.select("entity", F.col("form").alias("text_a"), F.col("form").alias("text_b"), F.lit(0).alias("distance"))
    first, second = (names.select("entity", F.col("form").alias(f"text_{x}"), F.struct("name", "rows").alias(x)) for x in "ab")
    spelt = apart.unionByName(same).join(first, ["entity", "text_a"]).join(second, ["entity", "text_b"])
    # Two spellings of one form meet in both orders, those of different forms in one.
    once = spelt.where("distance > 0 OR a.name < b.name").select("entity", "distance", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return once.select(
        "entity", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "distance",
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"),
    )
