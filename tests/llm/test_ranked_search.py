"""Ranked search compared with scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import ranked_search
from starmart.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(items, docs, top=10):
    counted = [(number, Counter(terms_of(text))) for number, text in docs]
    counted = [(number, c, c.total()) for number, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for number, c, size in counted:
            m = 10 + (90 * size * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                for t in set(terms_of(text)) if t in c
            )
            if score > 0:
                scored.append((-score, math.inf if number is None else number, number))
        out += [(item, i + 1, number, -score) for i, (score, _, number) in enumerate(sorted(scored, key=lambda s: s[:2])[:top])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, part", [(ranked_search.DOCS_PER_BLOCK, ranked_search.ITEMS_PER_PART), (40, 3)])
def test_equals_scoring_every_document(spark, monkeypatch, block, part):
    monkeypatch.setattr(ranked_search, "DOCS_PER_BLOCK", block)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PART", part)
    rng = random.Random(3)
    words = [f"{c}{i}" for i in range(60) for c in ("Ab", "é", "Ж", "z")]

    def text(n):  # few words are common and many rare
        return rng.choice([" ", "-", "\u0000"]).join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(500)]
    docs += [(500 + i, "ab0 copy") for i in range(30)] + [(7, "ab0 copy"), (None, "ab0 copy"), (600, None), (601, ""), (602, " .,!"), (603, text(20000))]
    items = [(i, text(rng.randrange(1, 12))) for i in range(12)] + [(3, "COPY"), (20, None), (21, "?"), (22, "nowhere"), (None, "ab1 É0")]
    found = rank_documents(
        spark.createDataFrame(items, "item_id bigint, text string"),
        spark.createDataFrame([(*d, "t", 1) for d in docs], "doc_id bigint, text string, term string, n int").repartition(4),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = sorted([tuple(r) for r in found.collect()], key=repr)
    assert got == expected_ranks(items, docs)


def test_no_rows(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert rank_documents(items, docs.where("false")).collect() == []
    assert rank_documents(items.where("false"), docs).collect() == []
