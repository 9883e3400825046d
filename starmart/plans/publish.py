"""Preparing marts for serving: defaults for NULLs and the run's load time.

The fill happens after a mart is computed, never inside it: NULL text becomes
'UNKNOWN' and NULL numbers (and NaN) become 0, while dates, booleans and ''
are left as they are.  Every row of a run gets the same ``loaded_at``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from starmart.schemas import UNKNOWN

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _filled(field: T.StructField) -> Column:
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return F.coalesce(c, F.lit(UNKNOWN)).alias(field.name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dt)).otherwise(c).alias(field.name)
    if isinstance(dt, _NUMERIC):
        return F.coalesce(c, F.lit(0).cast(dt)).alias(field.name)
    return c


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL text to 'UNKNOWN', NULL or NaN numbers to 0, types unchanged."""
    return df.select(*[_filled(f) for f in df.schema.fields])


def load_time_now() -> _dt.datetime:
    """A load time for a run: now, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Add ``loaded_at`` = the run's load time on every row."""
    return df.withColumn("loaded_at", F.lit(load_time).cast("timestamp"))


def prepare_for_serving(df: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """The fill, then the stamp: a mart as the serving stores receive it."""
    return stamp(fill_defaults(df), load_time)
