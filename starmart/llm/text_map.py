"""Applying a Python text function to every row, in Arrow batches.

Spark partitions the rows; the function sees one batch's texts at a time and
returns one value per text and output column.  Columns to keep travel through
unchanged, so no join is needed afterwards and repeated ids stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of rows that are handed to Python at once, except for a single longer row.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's limit on Arrow batches to ``BATCH_BYTES``; a lower number stays.

    Texts differ so much in length that a number of rows says little about the
    memory that they and what is made of them take, in Spark and in Python.
    """
    limit = spark.conf.get(BATCH_SETTING, None)
    if limit is None or not limit.isdecimal() or not 0 < int(limit) <= BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_texts(
    rows: DataFrame,
    function: Callable[[list[str]], Sequence[Sequence]],
    outputs: T.StructType,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The ``keep`` columns of ``rows`` and the ``outputs`` of ``function``.

    ``function`` takes a list of texts (NULL arrives as an empty one) and
    returns a list of values for each output column.  A kept column that has
    the name of an output gives way to it.
    """
    use_small_batches(rows.sparkSession)
    kept = [c for c in dict.fromkeys(keep) if c not in outputs.names]
    source = rows.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([source.schema[c] for c in kept] + outputs.fields)
    types = to_arrow_schema(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            made = [pa.array(v, type=f.type) for v, f in zip(function(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=schema.names)

    return source.mapInArrow(run, schema)
