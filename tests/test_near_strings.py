"""Near pairs of strings against comparing all of them."""

from __future__ import annotations

import random

import pytest

from starmart.operators import near_strings
from starmart.operators.near_strings import near_pairs
from starmart.plans.similar_names import similar_member_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        place = rng.randrange(len(text) + 1)
        text = text[:place] + rng.choice(["", "a", "é", "\t", "𝄞"]) + text[place + rng.randrange(2):]
    return text


@pytest.mark.parametrize("by_deletion", [near_strings.LONGEST_BY_DELETION, 6])
def test_pairs_equal_comparing_all(spark, monkeypatch, by_deletion):
    """Very short, ordinary and long texts, with letters of one to four bytes; also where most are looked up by pieces."""
    monkeypatch.setattr(near_strings, "LONGEST_BY_DELETION", by_deletion)
    rng = random.Random(2)
    texts = {"", "a", "é", "ab", "xyz", "wxyz", "Pet Shop 1", "Pet Shop 27"}
    for length in (3, 5, 7, 8, 12, 37, 39, 40, 41, 43, 90):
        for _ in range(3):
            text = "".join(rng.choice("abcé ") for _ in range(length))
            texts |= {text} | {edited(rng, text, rng.randrange(1, 4)) for _ in range(6)}
    rows = [("one", t) for t in texts] + [("two", "ab"), ("two", "zzzzz")]
    got = [tuple(r) for r in near_pairs(spark.createDataFrame(rows, "g string, t string"), "g", "t").collect()]
    expected = {("one", a, b, edits(a, b)) for a in texts for b in texts if a.encode() < b.encode() and edits(a, b) <= 2}
    assert len(got) == len(set(got)) and set(got) == expected


def test_names_of_stores_and_suppliers(spark):
    """Case alone is distance 0, and a name is never paired with one of the other kind."""
    rows = [("Paws", "Claws"), ("Paws", "PAWS"), ("PAWS", "UNKNOWN"), ("Pawz", None), ("pawzz", None), (None, "Fins and more")]
    found = similar_member_names(spark.createDataFrame(rows, "store_name string, supplier_name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("store", "PAWS", "Paws", 0, 1, 2), ("store", "PAWS", "Pawz", 1, 1, 1), ("store", "Paws", "Pawz", 1, 2, 1),
        ("store", "PAWS", "pawzz", 2, 1, 1), ("store", "Paws", "pawzz", 2, 2, 1), ("store", "Pawz", "pawzz", 1, 1, 1),
        ("supplier", "Claws", "PAWS", edits("claws", "paws"), 1, 1),
    }
