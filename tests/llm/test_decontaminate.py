"""The benchmark search, compared with aligning every document with every item."""

from __future__ import annotations

import random

import pytest

from starmart.llm.decontaminate import MIN_SCORE, find_leaks
from starmart.operators.lookup import BROADCAST_LIMIT_SETTING

ITEMS = "item_id bigint, text string"
DOCS = "doc_id bigint, text string"


def plain_score(item, text):
    """Smith-Waterman by its textbook recurrence; short items must stand as they are."""
    item, text = item.lower().split(), text.lower().split()
    if len(item) < 3:
        return float(any(text[i : i + len(item)] == item for i in range(len(text))))
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (1 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / len(item)


def edited(rng, words, every):
    """Words left out, changed or added at random, about one in ``every``."""
    out = []
    for word in words:
        edit = rng.randrange(3 * every)
        out += [[], ["new"], [word, "more"]][edit] if edit < 3 else [word]
    return out


def made_up_corpus():
    """Invented items of 1 to 40 words, edited lightly to heavily, among common words; one edit is copied often."""
    rng = random.Random(11)
    common = ["the", "of", "and", "in", "to"]

    def fresh(n):
        return [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(500)}" for _ in range(n)]

    items = [fresh(n) for n in [1, 2, 3, 4, 5, 6, 8, 11, 12, 12, 15, 20, 25, 30, 40]]
    items[0] = ["unheard"]
    texts = []
    for i in range(260):
        words = fresh(rng.randrange(40))
        for item in rng.sample(items, rng.randrange(3)):
            words += edited(rng, item, rng.choice([2, 3, 4, 6, 100])) + fresh(rng.randrange(30))
        texts.append(" ".join(words))
    spaced = " ".join(w + " more" * (i % 3 == 2) for i, w in enumerate(items[8]))
    texts += [spaced, " ".join("x" if i % 4 == 3 else w for i, w in enumerate(items[7]))]
    texts += [f"{i} {spaced}" for i in range(60)] + ["", "of"]
    return [" ".join(i) for i in items], texts


@pytest.mark.parametrize("limit", [None, 0])
def test_finds_what_aligning_all_pairs_finds(spark, limit):
    """Also where items are too many to broadcast."""
    items, texts = made_up_corpus()
    expected = {}
    for number, text in enumerate(texts):
        score, item = max((plain_score(t, text), -i) for i, t in enumerate(items))
        expected[number] = (-item, score, True) if score >= MIN_SCORE else (None, 0.0, False)
    assert sum(e[2] for e in expected.values()) > 150
    if limit is not None:
        spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    try:
        found = find_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4), spark.createDataFrame(list(enumerate(items)), ITEMS))
        assert {r.doc_id: (r.item_id, r.score, r.contaminated) for r in found.collect()} == expected
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_edited_item_is_found_and_a_shared_phrase_is_not(spark):
    item = "the quick brown fox jumps over the lazy dog while seven small birds sing in the old tree"
    copy = "before it " + item.replace("small", "tiny").replace("old ", "") + " and after"
    docs = spark.createDataFrame([(1, copy), (2, "the quick brown fox is all that this text has in common with it"), (3, None)], DOCS)
    items = spark.createDataFrame([(8, item), (9, "some other item of the benchmark that nobody has copied"), (10, None)], ITEMS)
    found = {r.doc_id: (r.item_id, r.contaminated) for r in find_leaks(docs, items).collect()}
    assert found == {1: (8, True), 2: (None, False), 3: (None, False)}


def test_edited_item_is_found_however_often_it_is_copied(spark):
    words = [f"w{i}" for i in range(24)]
    edit = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(words))  # 4 words changed
    docs = spark.createDataFrame([(0, " ".join(words))] + [(i, f"copy {i} {edit}") for i in range(1, 31)], DOCS)
    items = spark.createDataFrame([(7, " ".join(words)), (8, "w0 w1 w2 w3 and nothing else of it"), (5, " ".join(words))], ITEMS)
    found = {r.doc_id: (r.item_id, r.score, r.contaminated) for r in find_leaks(docs, items).collect()}
    assert found == {0: (5, 1.0, True), **{i: (5, 16 / 24, True) for i in range(1, 31)}}


def test_item_in_capitals_with_a_text_as_id_is_found(spark):
    item = "él está aún más allá según ése último año"
    docs = spark.createDataFrame([(1, f"Antes: {item.upper()} fin")], DOCS)
    items = spark.createDataFrame([("q5", item)], "item_id string, text string")
    assert [(r.item_id, r.score) for r in find_leaks(docs, items).collect()] == [("q5", 1.0)]
