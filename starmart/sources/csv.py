"""The feed from headered CSV files.

Files are read with the feed's fixed 50-column schema by position: the header
row is skipped, never trusted for names or types, and nothing is inferred.
Quoted fields may hold the delimiter, doubled quotes and line breaks; an empty
unquoted field is NULL, and spaces around values are kept as data (cleaning
trims them later).  A value that does not fit its column type (text in a
number column, a rating beyond decimal(3,1)) fails the whole load instead of
being dropped or nulled.

Multi-line records mean a file cannot be split between tasks, so parallelism
comes from the number of files: land the feed as many moderately sized files.
Spark parses only the columns a query uses; a job that must reject every
malformed value in every column should read all 50 (the load job does, as it
types the whole feed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import FEED_SCHEMA

# Reader options for the feed's CSV dialect.
FEED_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "FAILFAST",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "sep": ",",
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All CSV files under ``paths`` appended as one feed, typed as the feed."""
    reader = spark.read.schema(FEED_SCHEMA)
    for key, value in FEED_CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def write_feed_csv(feed: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Write a feed in the same dialect (quotes doubled, NULL as an empty
    field), one file per partition; ``header`` renames the columns in the
    header row, in order."""
    out = feed.toDF(*header) if header is not None else feed
    (
        out.write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
