"""Fact table builder: one row per typed feed row with six dimension keys.

Each lookup is a left join that keeps the row count; a miss gives key 0.
The date key needs no join: it is computed from the parsed date.  A
dimension's lookup columns are broadcast when their measured size is within
the limit, so the feed is not shuffled once per dimension; a larger
dimension is joined by a shuffle join, where adaptive execution splits
skewed keys (one product may carry a third of the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.functions.dates import date_key
from starmart.operators.lookup import lookup_join
from starmart.operators.numbering import number_rows
from starmart.plans.dimensions import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, key_lookup
from starmart.schemas import FACT_SALES_DDL, columns_of
from starmart.session import checkpoint_root

FACT_MEASURES = ("sale_quantity", "sale_total_price")

# Fact columns other than sale_key, in table order; sale_key numbers rows in this order.
FACT_ORDER = columns_of(FACT_SALES_DDL)[1:]


def keyed_sales(typed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Typed rows with their six keys and two measures, before sale_key.

    ``dims['dim_store']`` and ``dims['dim_supplier']`` must keep their match
    keys (see ``build_merged_dimension``).
    """
    lines = typed.select(
        F.col("id").alias("source_sale_id"),
        CUSTOMER.source_id,
        SELLER.source_id,
        PRODUCT.source_id,
        *STORE.match_keys,
        *SUPPLIER.match_keys,
        date_key("sale_date").alias("date_key"),
        *FACT_MEASURES,
    )
    lookups = [
        (CUSTOMER.key, [CUSTOMER.source_id], dims["dim_customer"]),
        (SELLER.key, [SELLER.source_id], dims["dim_seller"]),
        (PRODUCT.key, [PRODUCT.source_id], dims["dim_product"]),
        (STORE.key, list(STORE.match_keys), dims["dim_store"]),
        (SUPPLIER.key, list(SUPPLIER.match_keys), dims["dim_supplier"]),
    ]
    for key, match, dim in lookups:
        lines = lookup_join(lines, key_lookup(dim, key, match), match)
    return lines.select(
        "source_sale_id",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k, _, _ in lookups],
        F.coalesce(F.col("date_key"), F.lit(0)).cast("int").alias("date_key"),
        *FACT_MEASURES,
    )


def number_sales(keyed: DataFrame) -> DataFrame:
    """Give every row a sale_key 1..n in ascending order of the nine other
    columns, NULLs first.  Equal rows may share one range partition only as far
    as the tie-breaker allows; their relative numbering is immaterial."""
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    # A range sort reads its input twice; the lookups run once, before it.
    checkpoint_root(keyed.sparkSession)
    numbered = number_rows(keyed.checkpoint(), order, "sale_key", unique_order=False)
    return numbered.select(*columns_of(FACT_SALES_DDL))


def build_fact_sales(typed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return number_sales(keyed_sales(typed, dims))
