"""Vector codes compared with a plain comparison of every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from starmart.llm.vector_codes import Codebook, compress_vectors

COLUMNS = "vec_id bigint, embedding array<float>, label int, code string"


def nearest(points, entries):
    distances = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def expected_codes(rows):
    rows = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    rows.sort(key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for _ in range(4):
        for points, book in zip(parts, books):
            found, _ = nearest(points, book)
            for entry in set(found.tolist()):
                mine = points[found == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
    found, errors = zip(*[nearest(p, b) for p, b in zip(parts, books)])
    error = sum(errors)
    of_label = {}
    for (_, _, label), e in zip(rows, error.tolist()):
        of_label[label] = of_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    codes = ["".join(f"{f[i]:02x}" for f in found) for i in range(len(rows))]
    return sorted((r[0], c, e, of_label[r[2]], digest) for r, c, e in zip(rows, codes, error.tolist()))


@pytest.mark.parametrize("scale", [1, 1 << 20])
@pytest.mark.parametrize("size", [2, 16])
def test_search_finds_the_nearest_entry(size, scale):
    """Few different components make many ties; large ones go beyond exact floating point."""
    rng = np.random.default_rng(size)
    entries = rng.integers(-4, 5, (256, size)) * scale
    points = np.vstack([rng.integers(-6, 7, (3000, size)) * scale, entries])
    got, expected = Codebook(entries).nearest(points), nearest(points, entries)
    assert (got[0] == expected[0]).all() and (got[1] == expected[1]).all()


@pytest.mark.parametrize("count", [5, 900])
def test_codes_equal_a_plain_comparison(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, 0.3, (count, 16)).astype(np.float32)
    vectors[::7] = vectors[0]  # a seventh of all rows are copies
    labels = [None if i % 5 == 0 else i % 3 for i in range(count)]
    rows = [(3 * i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    broken = [[x] + [0.5] * 15 for x in (None, float("nan"), float("inf"), float("-inf"))]
    rows += [(1, None, 1)] + [(4 + 3 * i, v, 2) for i, v in enumerate(broken)]
    df = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS).repartition(6)
    got = sorted(tuple(r) for r in compress_vectors(df).collect())
    assert got == expected_codes(rows)


def test_no_usable_rows(spark):
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "x")], COLUMNS)).collect() == []
    assert compress_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
