"""Fixed schemas of the sales feed, the star schema and the marts.

Nothing is inferred from data: every source is read with, or cast to, one of
these schemas, and every builder returns exactly these columns.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\(\d+,\d+\)|\w+)\s*(?:,|$)")


def _struct(ddl: str) -> T.StructType:
    """The struct type of a ``name type, ...`` column list (all nullable).

    Only the column types these tables use are known; any other fails."""
    fields = []
    for name, type_name in _FIELD.findall(ddl):
        decimal = _DECIMAL.fullmatch(type_name)
        data_type = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


# The raw flat feed: one row per sale line, 50 columns in file order, all nullable.
FEED_DDL = (
    "id bigint, customer_first_name string, customer_last_name string, customer_age int, "
    "customer_email string, customer_country string, customer_postal_code string, "
    "customer_pet_type string, customer_pet_name string, customer_pet_breed string, "
    "seller_first_name string, seller_last_name string, seller_email string, "
    "seller_country string, seller_postal_code string, product_name string, "
    "product_category string, product_price decimal(12,2), product_quantity int, "
    "sale_date string, sale_customer_id bigint, sale_seller_id bigint, sale_product_id bigint, "
    "sale_quantity int, sale_total_price decimal(12,2), store_name string, store_location string, "
    "store_city string, store_state string, store_country string, store_phone string, "
    "store_email string, pet_category string, product_weight decimal(10,2), product_color string, "
    "product_size string, product_brand string, product_material string, "
    "product_description string, product_rating decimal(3,1), product_reviews int, "
    "product_release_date string, product_expiry_date string, supplier_name string, "
    "supplier_contact string, supplier_email string, supplier_phone string, "
    "supplier_address string, supplier_city string, supplier_country string"
)

FEED_SCHEMA: T.StructType = _struct(FEED_DDL)
FEED_COLUMNS: list[str] = [f.name for f in FEED_SCHEMA.fields]

# Feed columns that hold dates as M/d/yyyy text.
FEED_DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")

# Source id columns and the names they take once typed.
SOURCE_ID_RENAMES = {
    "sale_customer_id": "source_customer_id",
    "sale_seller_id": "source_seller_id",
    "sale_product_id": "source_product_id",
}

# The four non-null match keys added to the typed feed.
MATCH_KEYS = {
    "store_name_key": "store_name",
    "store_phone_key": "store_phone",
    "supplier_name_key": "supplier_name",
    "supplier_email_key": "supplier_email",
}

# The value that stands for a missing member or key part.
UNKNOWN = "UNKNOWN"

DIM_CUSTOMER_DDL = (
    "customer_key bigint, source_customer_id bigint, first_name string, last_name string, "
    "age int, email string, country string, postal_code string, pet_type string, "
    "pet_name string, pet_breed string, pet_category string"
)
DIM_SELLER_DDL = (
    "seller_key bigint, source_seller_id bigint, first_name string, last_name string, "
    "email string, country string, postal_code string"
)
DIM_PRODUCT_DDL = (
    "product_key bigint, source_product_id bigint, name string, category string, "
    "price decimal(12,2), stock_quantity int, weight decimal(10,2), color string, size string, "
    "brand string, material string, description string, rating decimal(3,1), reviews int, "
    "release_date date, expiry_date date"
)
DIM_STORE_DDL = (
    "store_key bigint, name string, location string, city string, state string, "
    "country string, phone string, email string"
)
DIM_SUPPLIER_DDL = (
    "supplier_key bigint, name string, contact string, email string, phone string, "
    "address string, city string, country string"
)
DIM_DATE_DDL = (
    "date_key int, full_date date, day_of_month int, month_num int, month_name string, "
    "quarter_num int, year_num int, week_of_year int, day_of_week int, day_name string, "
    "is_weekend boolean"
)
FACT_SALES_DDL = (
    "sale_key bigint, source_sale_id bigint, customer_key bigint, seller_key bigint, "
    "product_key bigint, store_key bigint, supplier_key bigint, date_key int, "
    "sale_quantity int, sale_total_price decimal(12,2)"
)

STAR_DDL = {
    "dim_customer": DIM_CUSTOMER_DDL,
    "dim_seller": DIM_SELLER_DDL,
    "dim_product": DIM_PRODUCT_DDL,
    "dim_store": DIM_STORE_DDL,
    "dim_supplier": DIM_SUPPLIER_DDL,
    "dim_date": DIM_DATE_DDL,
    "fact_sales": FACT_SALES_DDL,
}

# Tables of the star in load order: dimensions first, the fact last.
STAR_TABLES = tuple(STAR_DDL)
DIMENSION_TABLES = STAR_TABLES[:-1]

# Fact column holding each dimension's key, and that dimension's key column.
FACT_KEYS = {
    "customer_key": "dim_customer",
    "seller_key": "dim_seller",
    "product_key": "dim_product",
    "store_key": "dim_store",
    "supplier_key": "dim_supplier",
    "date_key": "dim_date",
}


def schema_of(ddl: str) -> T.StructType:
    return _struct(ddl)


def columns_of(ddl: str) -> list[str]:
    return [f.name for f in schema_of(ddl).fields]
