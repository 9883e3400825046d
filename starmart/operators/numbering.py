"""Dense 1..n numbering of a DataFrame in a total order, without one big task.

A window with no ``partitionBy`` moves every row to a single task.  Instead the
rows are range-partitioned and sorted on the order, materialised once to the
shared checkpoint folder (range bounds are sampled, so a second evaluation
could split rows differently), counted per partition, and numbered as
``rows in earlier partitions + position in the partition``.  The per-partition
count table has one row per partition, so broadcasting it is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.session import checkpoint_root

_PART = "__part"
_MONO = "__mono"
_ROWS = "__rows"
_OFFSET = "__offset"
_TIE = "__tie"
# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    *,
    start: int | Column = 1,
    unique_order: bool = True,
) -> DataFrame:
    """Add ``name`` (bigint) numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be total for the numbering to be reproducible; rows tied on
    it get consecutive numbers in an unspecified order.  With
    ``unique_order=False`` a tie-breaking column is added to the sort so that a
    large group of equal rows can still be split across range partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_cols = list(order)
    staged = df
    if not unique_order:
        staged = df.withColumn(_TIE, F.monotonically_increasing_id())
        sort_cols.append(F.col(_TIE))
    ordered = staged.orderBy(*sort_cols).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MONO),
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_ROWS))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum(_ROWS).over(before), F.lit(0)).alias(_OFFSET)
    )
    first = start if isinstance(start, Column) else F.lit(start)
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), _PARTITION_SHIFT)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col(_OFFSET) + position + first).cast("bigint")
    )
    drop = [_PART, _MONO, _OFFSET] + ([] if unique_order else [_TIE])
    return numbered.drop(*drop)


def number_small(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Numbering for inputs with a fixed small bound (months, k report rows).

    Uses one ordered window, which runs in a single task; only for tables whose
    size does not grow with the data.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
