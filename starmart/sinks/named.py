"""Publishing marts to a store that is named by a format and its options.

A target with a ``path`` is a folder of files in any format that Spark can read
and write.  Each run fills a folder of its own there and then becomes current, so
a rerun replaces the rows of the run before.  Any other target is a table of an
outside store, such as ``{"dbtable": "sales.stores"}`` for JDBC.  It is overwritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.marts import MART_KEYS
from starmart.plans.publish import prepare_for_serving
from starmart.sinks.versioned import TableStore

# Stands for NULL in CSV files, which otherwise cannot tell it from ''.
CSV_NULL = "\\N"
# Options without which a format would not return text and NULL as they were written.
LOSSLESS_OPTIONS = {
    "csv": {
        "header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": CSV_NULL,
        "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


class NamedStore:
    """Tables in a store of the given format, each with a target of its own.

    ``options`` go to every read and write and win over those set here."""

    def __init__(self, spark: SparkSession, fmt: str, options: Mapping[str, str], targets: Mapping[str, Mapping[str, str]]):
        self.spark = spark
        self.format = fmt
        self.options = {**LOSSLESS_OPTIONS.get(fmt, {}), **options}
        self.targets = targets

    def _files(self, name: str) -> TableStore | None:
        path = self.targets[name].get("path")
        return None if path is None else TableStore(self.spark, path, self.format, self.options)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of a table."""
        files = self._files(name)
        if files is None:
            df.write.format(self.format).options(**self.options, **self.targets[name]).mode("overwrite").save()
            return
        run = files.begin()
        files.write(run, name, df, sort_by=MART_KEYS.get(name, ()))
        files.commit(run, [name])

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """A table's current rows, with the columns and types of ``like``."""
        files = self._files(name)
        if files is not None:
            return files.read(name, schema=like.schema)
        stored = self.spark.read.format(self.format).options(**self.options, **self.targets[name]).load()
        return stored.select(*[stored[f.name].cast(f.dataType) for f in like.schema.fields])


def publish_named(store: NamedStore, marts: Mapping[str, DataFrame], load_time: _dt.datetime) -> dict[str, DataFrame]:
    """Fill, stamp and publish each mart, which is computed once; returns them as read back."""
    missing = [name for name in marts if name not in store.targets]
    if missing:
        raise ValueError(f"no target for {', '.join(missing)}")
    published = {}
    for name, mart in marts.items():
        served = prepare_for_serving(mart, load_time)
        store.replace(name, served)
        published[name] = store.read(name, served)
    return published
