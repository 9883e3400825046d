"""Exact duplicates, with frequent texts taken out before the shuffle.

A text copied into a large part of the corpus would put all its rows into one
task.  Spark's frequent-items aggregate (Misra-Gries counters, merged over
partitions) names every digest that may hold more than a set share of the
rows.  Their groups are counted exactly by a combined aggregation and their
winners broadcast, so these rows get their answer where they lie.  All other
digests have small groups and take the ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.session import checkpoint_root

# A digest on more than this share of the rows is certain to be taken out first;
# at most 1 / FREQUENT_SHARE digests are broadcast.
FREQUENT_SHARE = 0.001
# White space that does not count when texts are compared.
IGNORED = " \t\n\u000b\f\r"


def without_spaces(text: Column) -> Column:
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def group_exact_copies(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: tuple[str, ...] = (), frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """One row per input row: id, ``keep`` columns, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they differ in ASCII white space only; NULL counts as
    empty.  Of equal texts the row with the most characters stays, then the one
    with the smallest id (NULL last).  Of rows repeated with the same id one
    stays, so exactly one row of each group is ``kept``.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(without_spaces(whole), 256).alias("digest"),
        F.length(whole).alias("length"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.lit(0).alias("none"), *keep).alias("kept_columns"),
    ).checkpoint()
    # The smallest of these structs is the row that stays.
    rank = F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), "id", "row")
    answer = [F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size")]

    suspects = rows.stat.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    frequent = (
        rows.join(F.broadcast(suspects), "digest", "left_semi")
        .groupBy("digest")
        .agg(*answer)
        .where(F.col("group_size") > 1)
        .checkpoint()
    )
    by_digest = Window.partitionBy("digest")
    answered = rows.join(F.broadcast(frequent), "digest").unionByName(
        rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
            "*", *[a.over(by_digest).alias(n) for a, n in zip([F.min(rank), F.count(F.lit(1))], ["best", "group_size"], strict=True)]
        )
    )
    return answered.select(
        F.col("id").alias(id_col),
        *[F.col("kept_columns")[c].alias(c) for c in keep],
        F.col("best.id").alias("keep_id"),
        F.col("group_size").cast("bigint").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
