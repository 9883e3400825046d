"""Integrity checks of a star: row counts, key uniqueness and foreign keys.

Parquet enforces no constraint, so each rule is a query whose result lists
the violations; an empty result means the rule holds.  Every check is a
grouping or an anti join, distributed like any other aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.schemas import FACT_KEYS, STAR_TABLES
from starmart.session import checkpoint_root

# Primary key of each star table.
PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
    "dim_date": "date_key",
    "fact_sales": "sale_key",
}

# Natural (business) keys; a key with any NULL part is never a violation.
NATURAL_KEYS = {
    "dim_customer": ("source_customer_id",),
    "dim_seller": ("source_seller_id",),
    "dim_product": ("source_product_id",),
    "dim_store": ("name", "phone"),
    "dim_supplier": ("name", "email"),
    "dim_date": ("full_date",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its row count."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def _key_text(cols: tuple[str, ...]):
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def unique_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL primary keys and repeated natural keys.

    Columns: table_name, key_columns, key_value, occurrences."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        if table not in star:
            continue
        counted = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))
        frames.append(_violation_rows(bad, table, (key,)))
    for table, cols in NATURAL_KEYS.items():
        if table not in star:
            continue
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counted = star[table].where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(_violation_rows(counted.where(F.col("occurrences") > 1), table, cols))
    return _union(frames)


def _violation_rows(bad: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(cols)).alias("key_columns"),
        _key_text(cols).alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def foreign_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key is NULL or names no dimension row.

    Columns: sale_key, key_column, key_value (NULL when the key is NULL).  The
    distinct keys of all columns are found in one pass and held against the
    dimensions; a second pass finds the rows of those without a member.  These are
    few, so they are broadcast if their measured size allows it."""
    checkpoint_root(star["fact_sales"].sparkSession)
    pairs = [F.struct(F.lit(c).alias("key_column"), F.col(c).cast("bigint").alias("key_value")) for c in FACT_KEYS]
    keys = star["fact_sales"].select("sale_key", F.inline(F.array(*pairs)))
    members = _union([
        star[table].select(F.lit(column).alias("key_column"), F.col(PRIMARY_KEYS[table]).cast("bigint").alias("key_value"))
        for column, table in FACT_KEYS.items()
    ])
    used = keys.select("key_column", "key_value").distinct()
    missing = used.join(members, ["key_column", "key_value"], "left_anti").select(
        F.col("key_column").alias("bad_column"), F.col("key_value").alias("bad_value")
    ).checkpoint()
    bad = (F.col("key_column") == F.col("bad_column")) & F.col("key_value").eqNullSafe(F.col("bad_value"))
    side = F.broadcast(missing) if measured_bytes(missing) <= broadcast_limit(missing) else missing
    return keys.join(side, bad, "left_semi")


def star_row_counts(star: dict[str, DataFrame]) -> DataFrame:
    return row_counts({name: star[name] for name in STAR_TABLES})


class StarCheckError(RuntimeError):
    """Raised when a star breaks a key rule; nothing is replaced."""


def assert_star_valid(star: dict[str, DataFrame]) -> None:
    """Fail when any primary, natural or foreign key rule is broken.

    All rules run as one job that stops at the first violation found
    (``limit(1)``), so a valid star costs one pass over each table."""
    unique = unique_key_violations(star).select(
        F.lit("key").alias("rule"),
        F.to_json(F.struct("table_name", "key_columns", "key_value", "occurrences")).alias("example"),
    )
    foreign = foreign_key_violations(star).select(
        F.lit("foreign key").alias("rule"),
        F.to_json(F.struct("sale_key", "key_column", "key_value")).alias("example"),
    )
    found = unique.unionByName(foreign).limit(1).collect()
    if found:
        raise StarCheckError(f"star breaks a {found[0]['rule']} rule, for example {found[0]['example']}")
