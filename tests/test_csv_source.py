"""The CSV feed source: exact round trips, quoted text and malformed values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.schemas import FEED_SCHEMA
from starmart.session import scratch_path
from starmart.sources.csv import read_feed_csv, write_feed_csv
from starmart.sources.tables import read_feed
from tests.compare import diff, normalise


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _empty_text_as_null(df):
    """In the feed's CSV dialect an empty text field reads back as NULL."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_round_trip_keeps_every_row(spark, request, which):
    folder = request.getfixturevalue(which)
    feed = read_feed(spark, folder)
    path = f"{scratch_path(spark, 'csv-round-trip')}/feed"
    write_feed_csv(feed.repartition(4), path)
    back = read_feed_csv(spark, path)
    assert back.schema == FEED_SCHEMA
    got, expected = _rows(back), _rows(_empty_text_as_null(feed))
    assert normalise(got) == normalise(expected), diff(got, expected)


def test_quoted_text_survives(spark, sf0001):
    # Made-up descriptions holding the delimiter, doubled quotes, a line break
    # and surrounding spaces, which must come back unchanged.
    feed = read_feed(spark, sf0001).limit(3)
    texts = ['a, b, c', 'said "hello"', 'line one\nline two']
    rows = [r.asDict() for r in feed.collect()]
    for row, text in zip(rows, texts):
        row["product_description"] = text
        row["store_city"] = "  padded  "
    built = spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in rows], FEED_SCHEMA)
    path = f"{scratch_path(spark, 'csv-quoted')}/feed"
    write_feed_csv(built, path)
    back = read_feed_csv(spark, path)
    assert sorted(r["product_description"] for r in back.collect()) == sorted(texts)
    assert {r["store_city"] for r in back.collect()} == {"  padded  "}


def test_malformed_number_fails_the_load(spark):
    # A made-up file whose customer_age holds text.
    folder = scratch_path(spark, "csv-malformed").removeprefix("file:")
    header = ",".join(f.name for f in FEED_SCHEMA.fields)
    values = ["1", "Ann", "Lee", "not-a-number"] + [""] * (len(FEED_SCHEMA.fields) - 4)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as out:
        out.write(header + "\n" + ",".join(values) + "\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, folder).collect()
