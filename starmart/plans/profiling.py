"""Checks and profiles of the raw feed, run before or beside the load.

All of these are groupings over the feed (or the typed feed) that Spark
combines map-side, so a value, key or group of copies that carries a third of
the rows is reduced inside each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_us_date
from starmart.functions.text import clean_text, is_missing_text
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.plans.dimensions import CUSTOMER, LATEST_DIMENSIONS, MERGED_DIMENSIONS, PRODUCT, SELLER
from starmart.schemas import FEED_COLUMNS, FEED_SCHEMA, UNKNOWN
from starmart.session import checkpoint_root

def quarantine_rules() -> list[tuple[str, F.Column]]:
    """Validation rules in reporting order: (reason, failing condition)."""
    no_date = is_missing_text("sale_date")
    return [
        ("no_sale_date", no_date),
        ("bad_sale_date", ~no_date & parse_us_date("sale_date").isNull()),
        ("no_customer", F.col("sale_customer_id").isNull()),
        ("no_product", F.col("sale_product_id").isNull()),
        ("no_amount", F.col("sale_total_price").isNull()),
        ("negative_amount", F.col("sale_total_price") < 0),
    ]


def with_quarantine_reasons(feed: DataFrame) -> DataFrame:
    """The feed plus ``reasons``: the failed rules in order, empty when none."""
    failed = F.array(*[F.when(cond, F.lit(reason)) for reason, cond in quarantine_rules()])
    return feed.withColumn("reasons", F.filter(failed, lambda r: r.isNotNull()))


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with reasons); together they are the input."""
    checked = with_quarantine_reasons(feed)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return passing, quarantined


def write_quarantine(feed: DataFrame, passing_path: str, quarantined_path: str) -> DataFrame:
    """Write passing and quarantined rows to separate Parquet outputs.

    The reasons are computed once: the checked feed is written with its
    reasons, and each output is a filter of that copy."""
    spark = feed.sparkSession
    staged_path = f"{quarantined_path.rstrip('/')}_checked"
    with_quarantine_reasons(feed).write.parquet(staged_path)
    checked = spark.read.parquet(staged_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(passing_path)
    checked.where(F.size("reasons") > 0).write.parquet(quarantined_path)
    return spark.read.parquet(quarantined_path).select("id", "sale_date", "reasons")


def quarantine_report(feed: DataFrame) -> DataFrame:
    """Quarantined rows: id, raw sale_date and the failed rules."""
    _, quarantined = split_quarantine(feed)
    return quarantined.select("id", "sale_date", "reasons")


def quality_profile(feed: DataFrame) -> DataFrame:
    """Per feed column: total rows, missing values and distinct present values.

    Text is compared after removing spaces at both ends; blank text counts as
    missing.  One pass counts the rows of each (column, value) pair, NULL
    included, map-side first; all three figures follow from these counts."""
    fields = FEED_SCHEMA.fields

    def present_value(f: T.StructField) -> F.Column:
        if isinstance(f.dataType, T.StringType):
            return clean_text(f.name)
        return F.col(f.name).cast("string")

    pairs = feed.select(F.posexplode(F.array(*[present_value(f) for f in fields])).alias("position", "value"))
    counted = pairs.groupBy("position", "value").agg(F.count(F.lit(1)).alias("_rows"))
    figures = counted.groupBy("position").agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_rows"))).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
    )
    columns = feed.sparkSession.createDataFrame(list(enumerate(FEED_COLUMNS)), "position int, column_name string")
    return columns.join(figures, "position", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "missing_rows", "distinct_values")],
    )


def bad_sale_dates(feed: DataFrame) -> DataFrame:
    """Distinct raw sale-date texts that do not parse, with their row counts."""
    bad = feed.where(F.col("sale_date").isNotNull() & parse_us_date("sale_date").isNull())
    return bad.groupBy(F.col("sale_date").alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _among(rows: DataFrame, few: DataFrame, on) -> DataFrame:
    """The ``rows`` that match one of ``few``, which is broadcast if its measured size allows it."""
    side = F.broadcast(few) if measured_bytes(few) <= broadcast_limit(few) else few
    return rows.join(side, on, "left_semi")


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Distinct full feed rows that occur more than once, with their copies.

    Equal rows have equal hashes, so whole rows are compared only where a hash
    repeats; all other rows are neither shuffled nor held in memory."""
    checkpoint_root(feed.sparkSession)
    hashed = feed.withColumn("_hash", F.xxhash64(*FEED_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    counted = _among(hashed, repeated, "_hash").groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return counted.where(F.col("copies") > 1)


_ENTITY_NAMES = {CUSTOMER.table: "customer", SELLER.table: "seller", PRODUCT.table: "product"}


def conflicting_latest_rows(typed: DataFrame) -> DataFrame:
    """Entities whose newest rows (tied on sale date and line id) disagree.

    Rows are first counted per (source id, date, line id) without their
    attributes.  Only where the newest of these holds several rows can versions
    disagree; those rows alone are matched back and counted per attribute
    version."""
    checkpoint_root(typed.sparkSession)
    frames = []
    for spec in LATEST_DIMENSIONS:
        sid = spec.source_id
        rows = typed.where(F.col(sid).isNotNull())
        lines = rows.groupBy(sid, "sale_date", "id").agg(F.count(F.lit(1)).alias("_n"))
        newest = lines.groupBy(sid).agg(F.max(F.struct("sale_date", "id", "_n")).alias("_top")).where("_top._n > 1").select(
            F.col(sid).alias("_sid"), F.col("_top.sale_date").alias("_d"), F.col("_top.id").alias("_i")
        ).checkpoint()
        on_top = (
            (F.col(sid) == F.col("_sid"))
            & F.col("sale_date").eqNullSafe(F.col("_d"))
            & F.col("id").eqNullSafe(F.col("_i"))
        )
        tied = _among(rows, newest, on_top).select(
            F.col(sid).alias("source_id"), *[F.col(src).alias(name) for name, src in spec.attributes]
        )
        attrs = [name for name, _ in spec.attributes]
        versions = tied.groupBy("source_id", *attrs).agg(F.count(F.lit(1)).alias("_n"))
        per_id = versions.groupBy("source_id").agg(
            F.sum("_n").cast("bigint").alias("tied_rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
        )
        frames.append(per_id.where(F.col("versions") > 1).select(
            F.lit(_ENTITY_NAMES[spec.table]).alias("entity"), "source_id", "tied_rows", "versions"
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merged_member_conflicts(typed: DataFrame) -> DataFrame:
    """Store and supplier attributes that received more than one distinct
    non-null value within one merged member."""
    frames = []
    for spec, entity in zip(MERGED_DIMENSIONS, ("store", "supplier")):
        k1, k2 = spec.match_keys
        known = typed.where(~((F.col(k1) == UNKNOWN) & (F.col(k2) == UNKNOWN)))
        values = known.select(
            F.col(k1).alias("name_key"),
            F.col(k2).alias("second_key"),
            *[F.col(src).cast("string").alias(name) for name, src in spec.attributes],
        )
        names = [name for name, _ in spec.attributes]
        pairs = values.unpivot(["name_key", "second_key"], names, "attribute", "value").where(
            F.col("value").isNotNull()
        )
        counted = pairs.distinct().groupBy("name_key", "second_key", "attribute").agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_values")
        )
        frames.append(counted.where(F.col("distinct_values") > 1).select(
            F.lit(entity).alias("entity"), "name_key", "second_key", "attribute", "distinct_values"
        ))
    return frames[0].unionByName(frames[1])
