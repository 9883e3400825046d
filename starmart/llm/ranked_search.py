"""Ranked search of a set of items over all documents, one group of terms after another.

Every term of the items has an owner: rare terms, which weigh most, belong to
the first and common ones to the last.  Documents are dealt into blocks.  For a
block, each item has a bundle with the documents found so far and their scores.
The bundles pass from owner to owner; each adds what its terms contribute.  A
document leaves a bundle as soon as even the highest contributions still to come
could not lift it among the best of its block, so bundles stay short and results
exact.  The best of all blocks are then ranked.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.text_map import map_texts
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import checkpoint_root, scratch_path

TOP = 10
# A term found in more than this share of the documents belongs to the next owner.
OWNER_SHARES = (0.01, 0.05, 0.2)
DOCS_PER_BLOCK = 10_000
ITEMS_PER_PART = 500
# Stands for a missing document id, so that it comes last among equal scores.
NO_ID = (1 << 63) - 1

# Letters and digits of ASCII and all other characters make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

COUNTED = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("times", T.ArrayType(T.LongType())),
])
# One item in one block.  ``terms`` and ``rest`` (the highest score still to come) have an
# entry per owner; ``docs``, their ``ids`` and ``scores`` are what was found so far.
LONGS = T.ArrayType(T.LongType())
BUNDLE = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("part", "block", "item")]
    + [T.StructField("terms", T.ArrayType(LONGS))]
    + [T.StructField(c, LONGS) for c in ("rest", "docs", "ids", "scores")]
)


def count_terms(texts: list[str]) -> tuple[list, list, list]:
    """Terms of each text: all, the distinct ones and how often each occurs.

    The empty term stands for the text itself, if it has any other."""
    counted = [Counter(t.encode().translate(TERM_BYTES).split()) for t in texts]
    totals = [c.total() for c in counted]
    for c in counted:
        if c:
            c[b""] = 1
    return totals, [[w.decode() for w in c] for c in counted], [list(c.values()) for c in counted]


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if measured_bytes(df) <= broadcast_limit(df) else df


def numbers_to(end: int) -> Column:
    """A row for each number from 0 to ``end`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(end - 1).cast("bigint")))


def _exploded(counted: DataFrame, *columns: str) -> DataFrame:
    pairs = counted.select(*columns, F.explode(F.arrays_zip("terms", "times")).alias("pair"))
    return pairs.select(*columns, F.col("pair.terms").alias("term"), F.col("pair.times").alias("tf"))


def _owner_stage(owner: int, last: bool, top: int):
    """What an owner does for one block: ``bundles`` and the ``postings`` of its terms there."""
    schema = to_arrow_schema(BUNDLE)

    def serve(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return schema.empty_table()
        flat = {c: bundles[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("docs", "ids", "scores")}
        ends = np.cumsum([len(d) for d in bundles["docs"]])
        term, doc, number, points = (postings[c].to_numpy() for c in ("term", "doc", "id", "points"))
        docs, first, place = np.unique(np.concatenate([doc, flat["docs"]]).astype(np.int64), return_index=True, return_inverse=True)
        ids = np.concatenate([number, flat["ids"]]).astype(np.int64)[first]
        order = np.argsort(term, kind="stable")
        term, at, points = term[order], place[: len(doc)][order], points[order]
        earlier = place[len(doc) :]
        found = []
        for i, (terms, rest, end) in enumerate(zip(bundles["terms"].to_pylist(), bundles["rest"].to_pylist(), ends, strict=True)):
            scores = np.zeros(len(docs), np.int64)
            begin = ends[i - 1] if i else 0
            scores[earlier[begin:end]] = flat["scores"][begin:end]
            for t in terms[owner]:
                here = slice(*np.searchsorted(term, [t, t + 1]))
                scores[at[here]] += points[here]  # a document has a term once
            kept = np.flatnonzero(scores)
            if len(kept) > top:
                least = np.partition(scores[kept], -top)[-top]
                kept = kept[scores[kept] + rest[owner] >= least]
            if last:
                kept = kept[np.lexsort((docs[kept], ids[kept], -scores[kept]))][:top]
            found.append((docs[kept], ids[kept], scores[kept]))
        columns = [bundles[c] for c in schema.names[:5]] + [pa.array(list(c), pa.list_(pa.int64())) for c in zip(*found, strict=True)]
        return pa.table(columns, names=schema.names).cast(schema)

    return serve


def rank_documents(
    items: DataFrame, docs: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text: str = "text", top: int = TOP
) -> DataFrame:
    """The ``top`` best documents of each item: item id, ``rank`` from 1, document id, ``score``.

    Equal scores rank by document id (an integer; NULL last).  Documents that
    share no term with an item are not returned for it, so an item with a NULL
    or empty text has no rows.  Repeated items are each answered, and repeated
    documents each ranked.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_path(spark, "ranked-search")

    asked = map_texts(items.select(item_col, text, F.monotonically_increasing_id().alias("item")), count_terms, COUNTED, text, ("item", item_col)).checkpoint()
    item_terms = _exploded(asked, "item").drop("tf")
    # The empty term is wanted too: its postings are the documents that have any term.
    wanted = item_terms.select("term").union(spark.createDataFrame([("",)], "term string")).distinct()
    wanted = wanted.select(F.col("term").alias("word"), F.monotonically_increasing_id().alias("term")).checkpoint()

    numbered = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), text, F.monotonically_increasing_id().alias("doc"))
    counted = map_texts(numbered, count_terms, COUNTED, text, ("doc", "id"))
    (
        _exploded(counted, "doc", "id", "n").withColumnRenamed("term", "word").join(_sized(wanted), "word").drop("word")
        .write.mode("overwrite").parquet(folder)
    )
    postings = spark.read.parquet(folder)
    whole = wanted.where("word = ''").first()["term"]
    size = postings.where(F.col("term") == whole).agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    blocks = -(-size.docs // DOCS_PER_BLOCK) or 1

    # Further occurrences of a term count less and less, and so do those in long documents:
    # nine tenths of the damping go by the document's length relative to the mean.
    postings = postings.where(F.col("term") != whole).withColumn("share", F.expr(
        f"(1000000000 * tf) div (1000 * tf + 8 * (10 + (90 * n * {size.docs}L) div {max(size.terms, 1)}L))"
    ))
    share = F.col("df") / max(size.docs, 1)
    weights = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("share").alias("most")).select(
        "term",
        F.floor(1000 * F.log((2 * size.docs + 2) / (2 * F.col("df") + 1))).alias("weight"),
        sum([(share > s).cast("int") for s in OWNER_SHARES], F.lit(0)).alias("owner"),
        "most",
    ).checkpoint()
    owners = range(len(OWNER_SHARES) + 1)
    parts = -(-asked.count() // ITEMS_PER_PART) or 1

    known = item_terms.withColumnRenamed("term", "word").join(_sized(wanted), "word").join(_sized(weights), "term")
    none = F.array().cast("array<bigint>")
    bundles = known.groupBy("item").agg(
        F.array(*[F.collect_list(F.when(F.col("owner") == o, F.col("term"))) for o in owners]).alias("terms"),
        F.array(*[F.sum(F.when(F.col("owner") > o, F.col("weight") * F.col("most")).otherwise(0)) for o in owners]).alias("rest"),
    ).select(
        F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"),
        numbers_to(blocks).alias("block"),
        "item", "terms", "rest", none.alias("docs"), none.alias("ids"), none.alias("scores"),
    )
    dealt = postings.join(_sized(weights.drop("most")), "term").select(
        numbers_to(parts).alias("part"),
        F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"),
        "owner", "term", "doc", "id", (F.col("weight") * F.col("share")).alias("points"),
    )
    for owner in owners:
        mine = dealt.where(F.col("owner") == owner).drop("owner")
        bundles = bundles.groupBy("part", "block").cogroup(mine.groupBy("part", "block")).applyInArrow(
            _owner_stage(owner, owner == owners[-1], top), BUNDLE
        )
    best = bundles.select("item", F.explode(F.arrays_zip("docs", "ids", "scores")).alias("d")).select("item", "d.*")
    # Spark keeps the first rows of each item in every task before it brings them together.
    order = Window.partitionBy("item").orderBy(F.col("scores").desc(), "ids", "docs")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(_sized(asked.select("item", item_col)), "item").select(
        item_col, "rank", F.nullif("ids", F.lit(NO_ID)).alias(id_col), F.col("scores").alias("score")
    )
