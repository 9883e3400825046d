"""Runnable jobs over a folder of corpus tables: each takes a session and the folder.

The folder holds ``documents.parquet`` (doc_id, text, lang, source),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text)
and ``embeddings.parquet`` (vec_id, embedding, label).  The folder of tokenizer
files defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import spans
from starmart.llm.decontaminate import find_leaks
from starmart.llm.exact_dedup import group_exact_copies
from starmart.llm.html_text import extract_text
from starmart.llm.jaccard_join import group_similar
from starmart.llm.language_id import held_out, identify_languages, train_tagger
from starmart.llm.personal_data import scan_personal_data
from starmart.llm.piece_codec import encode_pieces
from starmart.llm.ranked_search import rank_documents
from starmart.llm.repeated_text import remove_repeats
from starmart.llm.secret_scan import scan_secrets
from starmart.llm.token_count import count_tokens
from starmart.llm.url_filter import judge_urls
from starmart.llm.vector_codes import compress_vectors
from starmart.sources.tables import read_table

# Documents of more tokens than this do not fit a training sequence.
TOKEN_LIMIT = 1024


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and spans by kind, and how many look live."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = spans.of_kinds(F.col("spans"), ("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        spans.digest(base).alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
        "n_live",
        "n_example",
        "live_repositories",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and spans by kind."""
    kinds = ("email", "ip", "card", "phone")
    found = scan_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
        spans.digest(spans.of_kinds(F.col("spans"), kinds)).alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rule list or by mined associations."""
    return judge_urls(read_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return group_exact_copies(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = count_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_similar(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_tagger(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, copied or edited, and which."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every usable embedding, and how far it is off."""
    return compress_vectors(read_table(spark, folder, "embeddings"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in an earlier one, and a digest of what stays."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
