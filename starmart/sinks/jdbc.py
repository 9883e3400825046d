"""Writing tables into a relational database over JDBC.

Rows are inserted in parallel by up to ``num_partitions`` tasks, each sending
batches of ``batch_size`` rows.  ``write_jdbc_truncate`` is the full refresh
of a serving table: the target keeps its definition (columns, keys, grants)
and is emptied with TRUNCATE, then loaded, so running it twice leaves the rows
of one run.  Spark issues TRUNCATE for databases whose dialect says it does
not cascade (PostgreSQL, MySQL, Derby and others); for an unknown dialect it
would drop and recreate the table instead, so targets should be on a known one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 10_000


def _writer(df: DataFrame, url: str, table: str, num_partitions: int, batch_size: int, properties):
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(num_partitions))
        .option("batchsize", str(batch_size))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    return writer


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    *,
    num_partitions: int = 8,
    batch_size: int = DEFAULT_BATCH_SIZE,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert the rows into an existing table (created when missing)."""
    _writer(df, url, table, num_partitions, batch_size, properties).mode("append").save()


def write_jdbc_truncate(
    df: DataFrame,
    url: str,
    table: str,
    *,
    num_partitions: int = 8,
    batch_size: int = DEFAULT_BATCH_SIZE,
    properties: dict[str, str] | None = None,
    cascade: bool = False,
) -> None:
    """Empty the target with TRUNCATE, keeping its definition, and load the rows.

    ``cascade`` also empties the tables that refer to it, where the database can."""
    writer = _writer(df, url, table, num_partitions, batch_size, properties)
    writer.option("truncate", "true").option("cascadeTruncate", str(cascade).lower()).mode("overwrite").save()


def write_star_jdbc(
    star: dict[str, DataFrame],
    url: str,
    order: Sequence[str],
    **options,
) -> None:
    """Full refresh of star tables in the given order, facts last.

    A database that enforces foreign keys empties a dimension only together with
    the facts that refer to it, and takes facts only after their members."""
    for name in sorted(order, key=lambda n: n.startswith("fact_")):
        write_jdbc_truncate(star[name], url, name, cascade=True, **options)
