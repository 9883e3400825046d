"""Reading named Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table.  Reads select the fixed
columns by name, so later projections prune the scan down to the columns a
job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.schemas import FEED_SCHEMA, STAR_DDL, STAR_TABLES, schema_of


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with the star's fixed columns and types when it
    is a star table."""
    df = spark.read.parquet(_path(folder, name))
    if name in STAR_DDL:
        return conform(df, STAR_DDL[name])
    return df


def read_feed(spark: SparkSession, folder: str, name: str = "sales_feed") -> DataFrame:
    """The flat sales feed with its 50 columns in file order and fixed types."""
    return conform(spark.read.parquet(_path(folder, name)), FEED_SCHEMA)


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six dimensions and the fact table stored in ``folder``."""
    return {name: read_table(spark, folder, name) for name in STAR_TABLES}


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name, cast to its types (a no-op when the
    stored types already match)."""
    struct = schema_of(schema) if isinstance(schema, str) else schema
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in struct.fields:
        if present.get(field.name) == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)
