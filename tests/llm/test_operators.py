"""The corpus operators on small made-up tables with odd rows, and on the sample documents.

Rows hold NULLs, empty and repeated texts, repeated and missing ids, and
columns whose names clash with the operators' own.  Credentials are invented.
"""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import jobs
from starmart.llm.decontaminate import find_leaks
from starmart.llm.exact_dedup import group_exact_copies
from starmart.llm.html_text import extract_text
from starmart.llm.jaccard_join import group_similar
from starmart.llm.language_id import identify_languages, train_tagger
from starmart.llm.personal_data import scan_personal_data
from starmart.llm.piece_codec import encode_pieces
from starmart.llm.secret_scan import scan_secrets
from starmart.llm.token_count import count_tokens
from starmart.llm.url_filter import judge_urls

COLUMNS = "doc_id bigint, text string, lang string, source string, row string, score string, n_tokens string"
LONG = " ".join(f"word{i}" for i in range(3000))
KEY = "password = Zx81kQpL0vTr"
ROWS = [
    (1, "one two three four five six", "en", "a"),
    (1, "one two three four five six", "en", "a"),
    (None, "one two  three four five six", None, None),
    (2, None, "en", "b"),
    (3, "", None, "b"),
    (4, LONG, "en", "c"),
    (5, LONG + " more", "en", "c"),
    (6, KEY, "en", "a"),
    (7, "12 34 !", "en", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "r", "s", "t") for r in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def operators():
    files = os.environ["TOKENIZER_DIR"]
    return {
        "languages": lambda d: identify_languages(d, train_tagger(d)),
        "secrets": scan_secrets,
        "personal data": scan_personal_data,
        "urls": lambda d: judge_urls(d, url="text", id_col="doc_id"),
        "pieces": lambda d: encode_pieces(d, os.path.join(files, "piece_bpe_32k.model")),
        "leaks": lambda d: find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
        "exact copies": group_exact_copies,
        "pages": lambda d: extract_text(d, html="text", keep=("doc_id",)),
        "tokens": lambda d: count_tokens(d, os.path.join(files, "byte_bpe_50k.json")),
        "near copies": group_similar,
    }


def test_every_row_is_answered(docs, operators):
    for name, operator in operators.items():
        assert operator(docs).count() == len(ROWS), name


def test_empty_tables_give_no_rows(docs, operators):
    for name, operator in operators.items():
        assert operator(docs.limit(0)).count() == 0, name


def test_exact_copies(docs):
    rows = [r for r in group_exact_copies(docs, frequent_share=0.01).collect() if r.group_size == 3]
    assert {r.keep_id for r in rows} == {None}  # the longest text stays, though it has no id
    assert sum(r.kept for r in rows) == 1


def test_near_copies(docs):
    found = group_similar(docs).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id and r.doc_id > 3} == {4: 4, 5: 4, 6: 6, 7: 7}
    assert {r.component_id for r in found if r.n_shingles == 2} == {1}
    assert sum(r.kept for r in found if r.n_shingles == 2) == 1
    assert [(r.component_id, r.kept) for r in found if r.doc_id == 2] == [(2, True)]


def test_a_value_of_one_owner_is_live_and_one_of_many_an_example(spark):
    rows = [(i, KEY if i else "token: abcdEFGH12345678", f"owner{i}") for i in range(4)]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert (found[0].n_live, found[0].n_example) == (1, 0)
    assert (found[1].n_live, found[1].n_example) == (0, 1)
    assert [s.kind for s in found[0].spans] == ["assign", "live"]


def test_live_values_come_with_the_repositories_that_hold_them(spark):
    # The credentials are made up for the test.
    rows = [(i, KEY, "one") for i in range(5)] + [(5, "token: abcdEFGH12345678", "one"), (6, "none", "one")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: (r.n_live, r.live_repositories) for r in found} == {**{i: (1, 5) for i in range(5)}, 5: (1, 1), 6: (0, 0)}


def test_listed_urls_follow_the_longest_rule(spark):
    expected = {
        "http://A.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://x.org/en/12": ("x.org", "/en/12", "org/", "allow"),
        "https://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "https://notcom/de/1": ("notcom", "/de/1", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(expected)], "page_id bigint, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    for i, answer in enumerate(expected.values()):
        assert found[i][:3] == answer[:3]
        assert found[i][3] in ([answer[3]] if answer[2] else ["allow", "block"])


def test_rules_mined_from_host_labels_reach_unlisted_hosts(spark):
    urls = [f"http://a{i}.ads.bad.com/" for i in range(20)] + [f"http://b{i}.good.org/" for i in range(20)] + ["http://ads.other.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, {"bad.com/": "block", "good.org/": "allow"}).where("rule is null").collect()
    assert [(r.host, r.verdict, r.rule_tokens) for r in found] == [("ads.other.net", "block", ["host:ads"])]


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = [r.lang == r.lang_pred for r in found.where("held_out").collect()]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_secrets_match_plain_patterns(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
    for row in jobs.secrets(spark, odd).collect():
        text = texts[row.doc_id]
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()


def test_pipeline_keeps_clean_documents_once(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    kept = tokens.count()
    texts = spark.read.parquet(f"{odd}/documents.parquet").where("text is not null").select(F.translate("text", " \n\t", "")).distinct().count()
    assert 0.8 * texts < kept <= texts


def test_stages_keep_one_of_repeated_rows_from_memory_and_from_files(spark, docs, tmp_path):
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    for rows in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        exact = corpus_pipeline.exact_copy_stage(spark, rows, "")
        assert exact.columns == docs.columns
        assert exact.count() == 6  # three equal texts, and a NULL beside an empty one
        near = corpus_pipeline.near_copy_stage(spark, rows, "")
        assert sorted(r.doc_id or 0 for r in near.collect()) == [1, 2, 3, 4, 6, 7]
