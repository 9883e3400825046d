"""The feed as a stream of arriving files, and its typed continuous ingest.

Files are read with the feed's fixed schema (nothing inferred), optionally a
bounded number per micro-batch.  The typed rows are appended to a Parquet
folder through Spark's file sink, whose commit log (``_spark_metadata``)
records exactly which files each batch produced: after a stop the query
resumes from its checkpoint, and readers of the folder see every committed row
once and no file of an unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.typed import typed_feed
from starmart.schemas import FEED_SCHEMA
from starmart.sources.csv import FEED_CSV_OPTIONS


def read_feed_stream(
    spark: SparkSession, path: str, *, file_format: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New feed files under ``path`` as they arrive (Parquet or the feed's CSV dialect)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "csv":
        for key, value in FEED_CSV_OPTIONS.items():
            reader = reader.option(key, value)
        return reader.csv(path)
    return reader.format(file_format).load(path)


def start_typed_ingest(
    feed_stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Type and clean each arriving batch and append it to ``target``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped."""
    writer = (
        typed_feed(feed_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a typed ingest target."""
    return spark.read.parquet(target)
