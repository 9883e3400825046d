"""Equal-sized classes of rows by the exact position of a value among all rows.

Rows are reduced to distinct values with their counts.  These are sorted over
range partitions, and running counts within a partition start from the total of
the partitions before it, so no task sees more than its range.  Only the least
value of each class leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.session import checkpoint_root


def class_by_position(rows: DataFrame, value: Column, classes: int) -> Column:
    """The class from 1 to ``classes`` of each row of ``rows``, as an int column.

    It is 1 + floor(``classes`` * w / n), where w of the n rows have a smaller
    value; equal values share a class.  ``value`` must not be NULL.
    """
    checkpoint_root(rows.sparkSession)
    counted = rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts = counted.orderBy("value").checkpoint().withColumn("part", F.spark_partition_id())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))
    found = parts.join(F.broadcast(offsets), "part").select(
        "value", (1 + F.floor(F.lit(classes) * smaller / F.col("total"))).cast("int").alias("class")
    )
    out = F.lit(1)
    for row in found.groupBy("class").agg(F.min("value").alias("least")).orderBy("class").collect():  # ``classes`` rows at most
        out = F.when(value >= F.lit(row["least"]), F.lit(row["class"])).otherwise(out)
    return out
