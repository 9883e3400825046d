"""Lookup joins give the same rows whether the lookup side is broadcast or not."""

from __future__ import annotations

from starmart.operators.lookup import lookup_join, measured_bytes
from tests.compare import normalise


def test_measured_bytes_counts_text_and_numbers(spark):
    df = spark.createDataFrame([("ab", 1), (None, 2), ("ünï", 3)], "name string, n bigint")
    # 24 bytes of row overhead and 8 per number, plus 2 + 0 + 5 UTF-8 bytes.
    assert measured_bytes(df) == 3 * (24 + 8) + 7


def test_both_join_paths_agree(spark):
    # Lines with a hot key holding a third of the rows, NULL keys and a key
    # with no member; the lookup has a member no line points at.
    lines = [(i, "hot", "x") for i in range(300)]
    lines += [(300 + i, f"k{i % 50}", "x") for i in range(500)]
    lines += [(900, None, "x"), (901, "missing", "x"), (902, "k1", None)]
    large = spark.createDataFrame(lines, "id bigint, name string, phone string")
    members = [("hot", "x", 1), ("unused", "x", 2)] + [(f"k{i}", "x", 10 + i) for i in range(50)]
    lookup = spark.createDataFrame(members, "name string, phone string, store_key bigint")

    broadcast = lookup_join(large, lookup, ["name", "phone"], limit=1 << 30)
    shuffled = lookup_join(large, lookup, ["name", "phone"], limit=0)
    got_b = [tuple(r) for r in broadcast.select("id", "store_key").collect()]
    got_s = [tuple(r) for r in shuffled.select("id", "store_key").collect()]
    assert normalise(got_b) == normalise(got_s)
    assert len(got_b) == len(lines)
    keys = dict(got_b)
    assert keys[0] == 1 and keys[300] == 10
    assert keys[900] is None and keys[901] is None and keys[902] is None
