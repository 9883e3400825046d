"""Removal of repeated passages, compared with a plain search for every window of 50 words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import repeated_text
from starmart.llm.repeated_text import WINDOW, remove_repeats


def expected_rows(rows):
    first = {}
    for number, text in rows:
        words = (text or "").encode().split()
        rank = float("inf") if number is None else number
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            first[window] = min(first.get(window, rank), rank)
    out = []
    for number, text in rows:
        words = (text or "").encode().split()
        rank = float("inf") if number is None else number
        covered = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i : i + WINDOW])] < rank:
                covered.update(range(i, i + WINDOW))
        out.append((number, len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered)))
    return sorted(out, key=repr)


def made_up_texts():
    """Invented texts: passages of 49 to 120 words shared by many, edited copies, and a text that repeats itself."""
    rng = random.Random(5)

    def fresh(n):
        return [rng.choice("aábcdefgh") + str(rng.randrange(400)) for _ in range(n)]

    passages = [fresh(n) for n in (49, 50, 51, 70, 120)]
    texts = []
    for i in range(150):
        words = fresh(rng.randrange(80))
        for passage in rng.sample(passages, rng.randrange(3)):
            start = rng.randrange(3)
            words += passage[start:] + fresh(rng.randrange(30))
        texts.append(words)
    long = fresh(1500)
    edited = long[:700] + ["changed"] + long[701:]
    texts += [long, edited, long, long[200:260], ["la"] * 300, ["la"] * 120 + fresh(3), passages[3] * 3, fresh(10) * 20]
    rng.shuffle(texts)
    rows = [(i * 3, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)]
    same = " ".join(passages[4])
    return rows + [(7, None), (8, ""), (9, "   "), (None, same), (None, same), (0, rows[0][1]), (0, same), (100, same), (100, same)]


@pytest.mark.parametrize("group, frequent", [(repeated_text.GROUP_SUFFIXES, 1), (4, repeated_text.FREQUENT_WINDOWS), (4, 500)])
def test_equals_a_search_for_every_window(spark, monkeypatch, group, frequent):
    """Also with groups so small that prefixes grow to whole windows, all or some of them frequent."""
    monkeypatch.setattr(repeated_text, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(repeated_text, "FREQUENT_WINDOWS", frequent)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, digest string").repartition(5)
    got = sorted([(r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()], key=repr)
    assert got == expected_rows(rows)
    assert sum(r[2] for r in got) > 5000


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_runs_of_one_word_put_few_suffixes_into_one_group():
    """Invented text: one word 400 times between other words."""
    around = [b"w%d" % i for i in range(120)]
    for word in (b"the", b"of", b"and", b"de", b"en"):
        words = around[:60] + [word] * 400 + around[60:]
        place, low, high, _, long, shifts = repeated_text.suffix_places(words)
        _, times = np.unique(long, return_counts=True)
        assert times.max() == 1
        starts = [i + s for a, b, more in zip(low, high, shifts, strict=True) for s in (0, *more) for i in range(a, b + 1)]
        assert sorted(starts) == list(range(len(words) - WINDOW + 1))
