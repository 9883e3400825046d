"""Dimension builders over the typed feed.

Two kinds of member exist.  Customers, sellers and products carry a source id;
the member is the *latest* feed row of that id taken whole (newest parsed sale
date, then highest line id, then the attributes as a last tie-break).  Stores
and suppliers have no id; a member is a (name, phone) or (name, email) match
key, and each attribute is merged separately from the rows of that key (the
non-null value of the lowest line id).  Surrogate keys number the members
1..n in key order; key 0 is the unknown member.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.functions.dates import calendar_columns, date_key
from starmart.operators.members import earliest_non_null, latest_row_per_key, with_unknown_member
from starmart.operators.numbering import number_rows
from starmart.schemas import (
    DIM_CUSTOMER_DDL,
    DIM_DATE_DDL,
    DIM_PRODUCT_DDL,
    DIM_SELLER_DDL,
    DIM_STORE_DDL,
    DIM_SUPPLIER_DDL,
    UNKNOWN,
    columns_of,
)


@dataclass(frozen=True)
class LatestDimension:
    """A dimension whose member is the latest feed row of a source id."""

    table: str
    key: str
    source_id: str
    attributes: tuple[tuple[str, str], ...]  # (dimension column, typed feed column)
    unknown: dict
    ddl: str


@dataclass(frozen=True)
class MergedDimension:
    """A dimension whose member is a two-part match key with merged attributes."""

    table: str
    key: str
    match_keys: tuple[str, str]
    attributes: tuple[tuple[str, str], ...]
    unknown: dict
    ddl: str


CUSTOMER = LatestDimension(
    table="dim_customer",
    key="customer_key",
    source_id="source_customer_id",
    attributes=(
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
        ("pet_type", "customer_pet_type"),
        ("pet_name", "customer_pet_name"),
        ("pet_breed", "customer_pet_breed"),
        ("pet_category", "pet_category"),
    ),
    unknown={"customer_key": 0, "first_name": UNKNOWN, "last_name": UNKNOWN},
    ddl=DIM_CUSTOMER_DDL,
)

SELLER = LatestDimension(
    table="dim_seller",
    key="seller_key",
    source_id="source_seller_id",
    attributes=(
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
    unknown={"seller_key": 0, "first_name": UNKNOWN, "last_name": UNKNOWN},
    ddl=DIM_SELLER_DDL,
)

PRODUCT = LatestDimension(
    table="dim_product",
    key="product_key",
    source_id="source_product_id",
    attributes=(
        ("name", "product_name"),
        ("category", "product_category"),
        ("price", "product_price"),
        ("stock_quantity", "product_quantity"),
        ("weight", "product_weight"),
        ("color", "product_color"),
        ("size", "product_size"),
        ("brand", "product_brand"),
        ("material", "product_material"),
        ("description", "product_description"),
        ("rating", "product_rating"),
        ("reviews", "product_reviews"),
        ("release_date", "product_release_date"),
        ("expiry_date", "product_expiry_date"),
    ),
    unknown={"product_key": 0, "name": UNKNOWN, "category": UNKNOWN},
    ddl=DIM_PRODUCT_DDL,
)

STORE = MergedDimension(
    table="dim_store",
    key="store_key",
    match_keys=("store_name_key", "store_phone_key"),
    attributes=(
        ("name", "store_name"),
        ("location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
    unknown={"store_key": 0, "name": UNKNOWN, "phone": UNKNOWN},
    ddl=DIM_STORE_DDL,
)

SUPPLIER = MergedDimension(
    table="dim_supplier",
    key="supplier_key",
    match_keys=("supplier_name_key", "supplier_email_key"),
    attributes=(
        ("name", "supplier_name"),
        ("contact", "supplier_contact"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
        ("address", "supplier_address"),
        ("city", "supplier_city"),
        ("country", "supplier_country"),
    ),
    unknown={"supplier_key": 0, "name": UNKNOWN, "email": UNKNOWN},
    ddl=DIM_SUPPLIER_DDL,
)

LATEST_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT)
MERGED_DIMENSIONS = (STORE, SUPPLIER)

# Ordering of feed rows from oldest to newest: parsed sale date, then line id.
NEWEST_LAST = ("sale_date", "id")


def latest_members(typed: DataFrame, spec: LatestDimension) -> DataFrame:
    """One row per non-null source id: the source id and the winning attributes."""
    attrs = [(name, F.col(src)) for name, src in spec.attributes]
    return latest_row_per_key(typed, spec.source_id, [F.col(c) for c in NEWEST_LAST], attrs)


def build_latest_dimension(spark: SparkSession, typed: DataFrame, spec: LatestDimension) -> DataFrame:
    members = latest_members(typed, spec)
    numbered = number_rows(members, [F.col(spec.source_id).asc()], spec.key)
    real = numbered.select(*columns_of(spec.ddl))
    return with_unknown_member(spark, real, spec.unknown)


def merged_members(typed: DataFrame, spec: MergedDimension) -> DataFrame:
    """One row per match key except (UNKNOWN, UNKNOWN), with merged attributes."""
    k1, k2 = spec.match_keys
    known = typed.where(~((F.col(k1) == UNKNOWN) & (F.col(k2) == UNKNOWN)))
    aggs = [earliest_non_null(F.col(src), F.col("id")).alias(name) for name, src in spec.attributes]
    return known.groupBy(k1, k2).agg(*aggs)


def build_merged_dimension(
    spark: SparkSession, typed: DataFrame, spec: MergedDimension, keep_match_keys: bool = False
) -> DataFrame:
    """The merged dimension; with ``keep_match_keys`` the two match keys stay as
    trailing columns so that the fact can be keyed against them."""
    k1, k2 = spec.match_keys
    members = merged_members(typed, spec)
    numbered = number_rows(members, [F.col(k1).asc(), F.col(k2).asc()], spec.key)
    cols = columns_of(spec.ddl) + ([k1, k2] if keep_match_keys else [])
    unknown = dict(spec.unknown)
    if keep_match_keys:
        unknown.update({k1: UNKNOWN, k2: UNKNOWN})
    return with_unknown_member(spark, numbered.select(*cols), unknown)


def build_dim_date(spark: SparkSession, typed: DataFrame) -> DataFrame:
    """Calendar rows of every distinct parsed sale date, plus the unknown date 0."""
    days = typed.select(F.col("sale_date").alias("full_date")).where("full_date IS NOT NULL").distinct()
    real = days.select(date_key("full_date").alias("date_key"), "full_date", *calendar_columns("full_date"))
    return with_unknown_member(spark, real.select(*columns_of(DIM_DATE_DDL)), {"date_key": 0})


def build_dim_customer(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return build_latest_dimension(spark, typed, CUSTOMER)


def build_dim_seller(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return build_latest_dimension(spark, typed, SELLER)


def build_dim_product(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return build_latest_dimension(spark, typed, PRODUCT)


def build_dim_store(spark: SparkSession, typed: DataFrame, keep_match_keys: bool = False) -> DataFrame:
    return build_merged_dimension(spark, typed, STORE, keep_match_keys)


def build_dim_supplier(spark: SparkSession, typed: DataFrame, keep_match_keys: bool = False) -> DataFrame:
    return build_merged_dimension(spark, typed, SUPPLIER, keep_match_keys)


def key_lookup(dim: DataFrame, key: str, match: list[str] | tuple[str, ...]) -> DataFrame:
    """The columns a fact lookup needs: the match columns and the surrogate key,
    real members only."""
    cond: Column = F.col(key) != 0
    return dim.where(cond).select(*match, key)
