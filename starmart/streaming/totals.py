"""Running totals over the typed feed stream.

Each micro-batch is summed up by itself, and its sums go into a ``BatchLog``
exactly once; the current totals are the sums over all committed batches.  A
row counts into its group however late it arrives.  Nothing else is kept
between micro-batches, so a batch costs what its own rows cost.  Spark
aggregates per task before the shuffle, so a product with a tenth of all rows
adds one partial row per task to the exchange.

Which files were read lives in the query's checkpoint, so a restarted query
continues from the last committed batch without counting any row twice.
Checkpoint and log belong together: a new one of either needs a new other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import sum_or_zero
from starmart.plans.typed import typed_feed
from starmart.streaming.batch_log import BatchLog


def _lines() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("sale_lines")


def monthly_revenue(typed: DataFrame) -> DataFrame:
    """Revenue and sale lines per (year, month) of the parsed sale date; rows
    without a date are left out."""
    dated = typed.where(F.col("sale_date").isNotNull())
    return dated.groupBy(
        F.year("sale_date").alias("year_num"), F.month("sale_date").alias("month_num")
    ).agg(sum_or_zero("sale_total_price").alias("revenue"), _lines())


def product_totals(typed: DataFrame) -> DataFrame:
    """Revenue, quantity and sale lines per non-null source product id."""
    known = typed.where(F.col("source_product_id").isNotNull())
    return known.groupBy("source_product_id").agg(
        sum_or_zero("sale_total_price").alias("revenue"),
        sum_or_zero("sale_quantity", "bigint").alias("quantity"),
        _lines(),
    )


def store_revenue(typed: DataFrame) -> DataFrame:
    """Revenue and sale lines per store match key, (UNKNOWN, UNKNOWN) included."""
    return typed.groupBy("store_name_key", "store_phone_key").agg(
        sum_or_zero("sale_total_price").alias("revenue"), _lines()
    )


@dataclass(frozen=True)
class RunningTotal:
    """Groups, measures and aggregation of one running total."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]


MONTHLY_REVENUE = RunningTotal(("year_num", "month_num"), ("revenue", "sale_lines"), monthly_revenue)
PRODUCT_TOTALS = RunningTotal(("source_product_id",), ("revenue", "quantity", "sale_lines"), product_totals)
STORE_REVENUE = RunningTotal(("store_name_key", "store_phone_key"), ("revenue", "sale_lines"), store_revenue)


def start_running_total(
    total: RunningTotal,
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the running total over a raw feed stream, logging the sums of each
    micro-batch under ``target``."""
    log = BatchLog(feed_stream.sparkSession, target)

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write(total.aggregate(typed_feed(batch)), batch_id)

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, total: RunningTotal, target: str) -> DataFrame:
    """The running total as of the last committed micro-batch."""
    summed = BatchLog(spark, target).summed_per_key(total.keys, total.values)
    if summed is None:
        raise FileNotFoundError(f"no committed micro-batch under {target}")
    return summed
