"""Typing and cleaning of the raw feed.

Every text column is trimmed of spaces with '' turned into NULL, the three
date texts are parsed as M/d/yyyy, the sale_*_id columns are renamed to
source_*_id and four non-null match keys are added for stores and suppliers.
No row is dropped or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_us_date
from starmart.functions.text import clean_text, match_key
from starmart.schemas import FEED_DATE_COLUMNS, FEED_SCHEMA, MATCH_KEYS, SOURCE_ID_RENAMES

TYPED_DDL = ", ".join(
    [
        f"{SOURCE_ID_RENAMES.get(f.name, f.name)} "
        f"{'date' if f.name in FEED_DATE_COLUMNS else f.dataType.simpleString()}"
        for f in FEED_SCHEMA.fields
    ]
    + [f"{k} string" for k in MATCH_KEYS]
)


def typed_feed(feed: DataFrame) -> DataFrame:
    """The typed feed: input column order, renamed ids, then the four keys."""
    cols = []
    for field in FEED_SCHEMA.fields:
        name = field.name
        if name in FEED_DATE_COLUMNS:
            cols.append(parse_us_date(name).alias(name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(clean_text(name).alias(name))
        else:
            cols.append(F.col(name).alias(SOURCE_ID_RENAMES.get(name, name)))
    keys = [match_key(source).alias(key) for key, source in MATCH_KEYS.items()]
    return feed.select(*cols, *keys)
