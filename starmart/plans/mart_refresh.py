"""Marts that are brought up to date with each batch of sales, late ones included.

Beside the marts the store keeps totals of all sales so far: by supplier and
product, customer, store and day.  Totals of totals are totals again, so a batch
is added by summing it up and merging it with what is stored; sales of earlier
batches are not read again.  Marts are then built from the totals and the current
dimensions.  That covers what cannot be added up, such as ranks, labels and the
correlation of rating and sales, which need one row per member only.

Totals, marts and the list of batches are one run of a ``TableStore``.  A refresh
that stops part-way changes nothing, and a batch that is listed is passed over.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.money import MONEY
from starmart.plans.marts import MART_KEYS, build_mart, line_count
from starmart.sinks.versioned import TableStore

# The keys of each table of totals, and the marts built from it.
TOTALS = {
    "totals_by_product": (("supplier_key", "product_key"), ("mart_sales_by_products", "mart_sales_by_suppliers", "mart_product_quality")),
    "totals_by_customer": (("customer_key",), ("mart_sales_by_customers",)),
    "totals_by_store": (("store_key",), ("mart_sales_by_stores",)),
    "totals_by_day": (("date_key",), ("mart_sales_by_time",)),
}
BATCHES = "refreshed_batches"


def sales_totals(sales: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Amount, quantity and number of sale lines by ``keys``, of sales or of such totals."""
    return sales.groupBy(*keys).agg(
        F.sum("sale_total_price").cast("decimal(28,2)").alias("sale_total_price"),
        F.sum("sale_quantity").cast("bigint").alias("sale_quantity"),
        line_count(sales).cast("bigint").alias("sale_lines"),
    )


class MartStore:
    """The six marts of all sales given so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def _batches(self, run: str | None) -> list[tuple[str, str]]:
        """The batches given so far and the run that added each, in order."""
        return sorted(((r.run, r.batch) for r in self.store.read(BATCHES, run).collect())) if run else []

    def refresh(self, batch: str, sales: DataFrame, dimensions: Mapping[str, DataFrame]) -> bool:
        """Add a batch of sales to all marts; False, and no change, if a batch of that name was added before."""
        current, run = self.store.current_run(), self.store.begin()
        batches = self._batches(current)
        if batch in [name for _, name in batches]:
            return False
        for table, (keys, marts) in TOTALS.items():
            totals = sales_totals(sales, keys)
            if current:
                totals = sales_totals(totals.unionByName(self.store.read(table, current)), keys)
            self.store.write(run, table, totals)
            stored = self.store.read(table, run)
            for mart in marts:
                self.store.write(run, mart, build_mart(mart, {**dimensions, "fact_sales": stored}), sort_by=MART_KEYS[mart])
        self.store.write(run, BATCHES, self.spark.createDataFrame([*batches, (run, batch)], "run string, batch string").coalesce(1))
        self.store.commit(run, [*TOTALS, *[m for _, marts in TOTALS.values() for m in marts], BATCHES])
        return True

    def mart(self, name: str) -> DataFrame:
        """A mart as of the last refresh."""
        return self.store.read(name)

    def restated_months(self) -> DataFrame:
        """The monthly mart with each month's revenue and sale lines before the last refresh, 0 if it had none."""
        runs = [run for run, _ in self._batches(self.store.current_run())]
        now = self.store.read("mart_sales_by_time", runs[-1]).select(
            "year_num", "month_num", "total_revenue", "orders_count", "avg_order_amount"
        )
        earlier = self.store.read("mart_sales_by_time", runs[-2]) if len(runs) > 1 else now.limit(0)
        before = earlier.select(
            F.struct("year_num", "month_num").alias("month"), F.col("total_revenue").alias("revenue"), F.col("orders_count").alias("orders")
        )
        return now.join(before, F.struct("year_num", "month_num").eqNullSafe(F.col("month")), "left").select(
            *now.columns,
            F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_before"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders_before"),
        )
