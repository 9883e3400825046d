"""Choosing one version per dimension member.

Both choices are aggregations, not windows: Spark reduces every partition to
one row per key before the shuffle, so a key carrying a third of all rows
costs no more in the final task than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

_WINNER = "__winner"


def latest_row_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    attributes: Sequence[tuple[str, Column]],
) -> DataFrame:
    """One row per non-null ``key``: the whole row that is greatest in ``order``,
    then in ``attributes`` (in that order), NULLs counting as smallest.

    ``order`` columns should be arranged so that greater means newer (for
    example the sale date, then the feed line id); NULL then loses, which is
    "descending with NULLs last".  The attributes, given as (name, column)
    pairs, act as the last tie-break, so the winner does not depend on
    partitioning.
    """
    order_fields = [c.alias(f"__o{i}") for i, c in enumerate(order)]
    names = [n for n, _ in attributes]
    fields = [c.alias(n) for n, c in attributes]
    winner = F.max(F.struct(*order_fields, *fields)).alias(_WINNER)
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(winner)
    return grouped.select(key, *[F.col(f"{_WINNER}.{n}").alias(n) for n in names])


def earliest_non_null(value: Column, line_id: Column) -> Column:
    """Aggregate: among rows where ``value`` is non-null, the value of the row
    with the lowest (line id, value), NULL ids first; NULL if there is none."""
    pair = F.when(value.isNotNull(), F.struct(line_id.alias("i"), value.alias("v")))
    return F.min(pair)["v"]


def with_unknown_member(
    spark: SparkSession, members: DataFrame, values: dict[str, object]
) -> DataFrame:
    """Add the unknown member: the given values, NULL in every other column."""
    schema: T.StructType = members.schema
    row = [values.get(f.name) for f in schema.fields]
    unknown = spark.createDataFrame([tuple(row)], schema=_nullable(schema))
    return unknown.unionByName(members)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

