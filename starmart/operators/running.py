"""Running totals over a whole table in a given order, without a one-task window.

Rows are sorted over range partitions.  Totals within a partition start from the
sum of the partitions before it, so no task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.session import checkpoint_root


def with_running_total(rows: DataFrame, order: Sequence[Column], value: str, data_type: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows ``before`` in the order, and over ``all_rows``.

    The order must leave no ties; NULL values count as 0."""
    checkpoint_root(rows.sparkSession)
    parts = rows.orderBy(*order).checkpoint().withColumn("part", F.spark_partition_id())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parts.groupBy("part").agg(F.sum(value).alias("held")).select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"), F.sum("held").over(Window.partitionBy()).alias("all_held")
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(F.broadcast(offsets), "part").select(
        *rows.columns,
        (F.col("offset") + F.coalesce(F.sum(value).over(within), F.lit(0))).cast(data_type).alias("before"),
        F.col("all_held").cast(data_type).alias("all_rows"),
    )
