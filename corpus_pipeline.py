"""From raw documents to training tokens.

Each stage takes the documents that the stage before has kept, decides about
all of them, and returns what stays with the columns of ``documents``; the last
returns token ids.  ``run`` writes every stage's result to the session's shared
folder and reads it back for the next one, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.decontaminate import find_leaks
from starmart.llm.exact_dedup import group_exact_copies
from starmart.llm.jaccard_join import group_similar
from starmart.llm.language_id import UNKNOWN, identify_languages, train_tagger
from starmart.llm.piece_codec import encode_pieces
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import checkpoint_root, scratch_path
from starmart.sources.tables import read_table

# A document stays if the probability of its likeliest language is at least this high.
MIN_LANGUAGE_SCORE = 0.3
FILE, PLACE = "__file", "__place"


def _in_files(docs: DataFrame) -> DataFrame:
    """``docs`` as read from files; written to the shared folder first if it comes from elsewhere."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "documents")
        docs.write.mode("overwrite").parquet(path)
        return docs.sparkSession.read.parquet(path)
    return docs


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``judge`` returns.

    Ids may be missing or repeated, so a row is known by its place in its file.
    That stays the same when a lost task is run again, without a copy of the
    texts.  The places to drop are broadcast if their measured size allows it.
    """
    checkpoint_root(docs.sparkSession)
    placed = _in_files(docs).withColumns({FILE: F.col("_metadata.file_path"), PLACE: F.col("_metadata.row_index")})
    dropped = judge(placed).select(FILE, PLACE).checkpoint()
    side = F.broadcast(dropped) if measured_bytes(dropped) <= broadcast_limit(dropped) else dropped
    return placed.join(side, [FILE, PLACE], "left_anti").select(*docs.columns)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    found = identify_languages(docs, train_tagger(docs), keep=tuple(docs.columns))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def exact_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, lambda rows: group_exact_copies(rows, keep=(FILE, PLACE)).where(~F.col("kept")))


def near_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, lambda rows: group_similar(rows, keep=(FILE, PLACE)).where(~F.col("kept")))


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: find_leaks(rows, items, keep=(FILE, PLACE)).where("contaminated"))


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, keep=("doc_id", "lang", "source")).drop("decoded")


STAGES = [
    ("language", language_stage),
    ("exact copies", exact_copy_stage),
    ("near copies", near_copy_stage),
    ("benchmark items", benchmark_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
