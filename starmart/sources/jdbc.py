"""The feed (or any table) from a relational database over JDBC.

A whole-table read is split into ``num_partitions`` ranges of a numeric
column, read in parallel.  Spark's range split adds ``OR column IS NULL`` to
the first range, so rows with a NULL split column are read exactly once, and
ranges outside the bounds are open-ended, so no row is lost when the bounds
are stale.  Without explicit bounds the database is asked for the column's
minimum and maximum (a one-row query).  The columns come from the table's own
metadata and are then cast to the feed's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import FEED_SCHEMA
from starmart.sources.tables import conform

DEFAULT_FETCH_SIZE = 10_000


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None, fetch_size: int):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None
) -> tuple[int, int] | None:
    """(min, max) of a numeric column, computed by the database; None when the
    table holds no non-null value."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = _reader(spark, url, properties, DEFAULT_FETCH_SIZE).option("query", query).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = "id",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table, read in parallel ranges of ``partition_column``."""
    reader = _reader(spark, url, properties, fetch_size).option("dbtable", table)
    if partition_column and num_partitions > 1:
        found = bounds or column_bounds(spark, url, table, partition_column, properties)
        if found is not None and found[1] > found[0]:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(found[0]))
                .option("upperBound", str(found[1] + 1))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The result of SQL run by the database (one reading task)."""
    return _reader(spark, url, properties, fetch_size).option("query", query).load()


def read_feed_jdbc(spark: SparkSession, url: str, table: str = "sales_feed", **options) -> DataFrame:
    """The feed table read in parallel id ranges, cast to the feed's types."""
    return conform(read_jdbc_table(spark, url, table, **options), FEED_SCHEMA)
