"""Short codes for vectors: the nearest codebook entry of each part of a vector.

Codebooks are trained over all vectors.  In each round the tasks assign the
vectors' parts and return one sum per entry, which Spark adds up, so the driver
only ever holds the codebooks.  The nearest entry is found by Orchard's search:
every entry has a list of all others by distance; reading the list of the best
entry so far, a better one moves the search to its own list, and by the
triangle inequality nothing beyond twice the current distance can be nearer.
Parts that are at the same entry read its list together.  All components are
integers, so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import checkpoint_root

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are multiples of 1 / SCALE, rounded down.
SCALE = 1024
# Entries of a neighbour list that are compared at once.
STEP = 16
# Integers up to this are exact in floating point, which multiplies matrices faster.
EXACT = 1 << 53


class Codebook:
    """The entries for one part, with a list of neighbours by distance for each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.between = np.array([((entries - e) ** 2).sum(axis=1) for e in entries]).reshape(len(entries), len(entries))
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each point; the lower index if tied."""
        largest = max(np.abs(points).max(initial=0), np.abs(self.entries).max(initial=0))
        kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < EXACT else np.int64
        points, entries = points.astype(kind), self.entries.astype(kind)
        lengths, entry_lengths = (points**2).sum(axis=1), (entries**2).sum(axis=1)
        best = np.zeros(len(points), np.int64)
        distance = ((points - entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(entries)), bool)
        visited[:, 0] = True
        waiting = np.arange(len(points))
        while len(waiting):
            waiting = waiting[np.argsort(best[waiting], kind="stable")]
            moved = []
            for here in np.split(waiting, np.flatnonzero(np.diff(best[waiting])) + 1):
                at = best[here[0]]
                for start in range(0, len(entries), STEP):
                    here = here[self.between[at, self.neighbours[at, start]] <= 4 * distance[here]]
                    if not len(here):
                        break
                    some = self.neighbours[at, start : start + STEP]
                    new = here[~visited[np.ix_(here, some)].all(axis=1)]
                    if not len(new):
                        continue
                    visited[np.ix_(new, some)] = True
                    away = lengths[new, None] - 2 * (points[new] @ entries[some].T) + entry_lengths[some]
                    least = away.min(axis=1)
                    first = np.where(away == least[:, None], some, len(entries)).min(axis=1)
                    better = (least < distance[new]) | ((least == distance[new]) & (first < best[new]))
                    best[new[better]], distance[new[better]] = first[better], least[better]
                    moved.append(new[better])
                    here = here[best[here] == at]
            waiting = np.concatenate(moved) if moved else waiting[:0]
        return best, distance.astype(np.int64)


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, width)


def _train(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the mean of the parts nearest to it."""
    size = books[0].shape[1]
    sums = [f"sum_{i}" for i in range(size)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        totals = np.zeros((PARTS, len(books[0]), size + 1), np.int64)
        for batch in batches:
            rows = scaled(batch.column("vector"), PARTS * size)
            for part, search in enumerate(searches):
                points = rows[:, part * size : (part + 1) * size]
                found, _ = search.nearest(points)
                order = np.argsort(found, kind="stable")
                entries, starts = np.unique(found[order], return_index=True)
                counted = np.column_stack([np.ones(len(points), np.int64), points])[order]
                if len(entries):
                    totals[part, entries] += np.add.reduceat(counted, starts, axis=0)
        part, entry = np.nonzero(totals[:, :, 0])
        columns = [part, entry, *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["part", "entry", "n", *sums])

    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *sums])
    added = vectors.mapInArrow(assign, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]])
    new = [b.copy() for b in books]
    for part, entry, n, *total in added.collect():  # at most PARTS * ENTRIES rows
        new[part][entry] = np.array(total, np.int64) // n
    return new


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per usable vector: id, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``code`` has two hex digits per part, ``error`` is the squared distance to
    the vector that the code stands for, and ``label_error`` its sum over the
    rows with the same label (NULL is a label too).  A row is left out if its
    vector is NULL, holds NULL or a non-finite component, or has another length
    than the vector with the smallest id; that length must be a multiple of the
    four parts.  Repeated rows each count.  Codebooks start as the parts of the
    vectors with the 256 smallest ids (fewer if there are fewer rows; NULL ids
    come last).  Squared distances must fit 63 bits.
    """
    checkpoint_root(df.sparkSession)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is the largest number
    rows = df.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")).where(
        F.col(vector).isNotNull() & usable & (F.size(vector) > 0)
    )
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    width = len(first[0].vector) if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    rows = rows.where(F.size("vector") == width)
    start = np.floor(np.array([r.vector for r in first if len(r.vector) == width], np.float64).reshape(-1, width) * SCALE)
    books = np.split(start.astype(np.int64), PARTS, axis=1)
    for _ in range(ROUNDS if first else 0):
        books = _train(rows.select("vector"), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Codebook(b) for b in books]
        for batch in batches:
            points = np.split(scaled(batch.column("vector"), width), PARTS, axis=1)
            found, errors = zip(*[s.nearest(p) for s, p in zip(searches, points, strict=True)], strict=True)
            codes = [c.tobytes().hex() for c in np.column_stack(found).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(errors), pa.int64())],
                names=["id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    coded = rows.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error bigint").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    side = F.broadcast(by_label) if measured_bytes(by_label) <= broadcast_limit(by_label) else by_label
    digits = ",".join(str(x) for b in books for x in b.ravel())
    return coded.join(side, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(sha256(digits.encode()).hexdigest()).alias("codebooks_sha256")
    )
