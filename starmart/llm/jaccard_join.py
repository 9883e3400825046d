"""Documents whose sets of word sequences overlap, joined into groups.

1. Documents with equal sets become one class, so copies are never compared.
2. Min-hash keys bring classes together that may be similar.  Two sets with a
   similarity of 0.8 share none of the 40 keys with a probability below 1e-12.
3. Classes connected by keys form blocks.  A large block is cut into bands by
   set size (a band and the next one hold all that can be similar), and a large
   band into pairs of parts, so that no task holds more than a bounded tile.
4. In a tile every set has a bitmap in which each member flips one bit.  Bits
   that differ between two bitmaps come from members that only one set has, so
   their count bounds the overlap from above; only pairs within the bound are
   compared exactly, as sorted arrays.  Pairs already connected are passed by.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starmart.llm.shingles import shingle_set
from starmart.llm.text_map import map_texts
from starmart.operators.components import connected_components
from starmart.operators.hot_keys import join_groups
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import scratch_path

SHINGLE_WORDS = 5
# Similarity in percent from which two documents are linked.
SIMILAR_PERCENT = 80
# Keys per document, and min-hashes that make up a key.
KEYS, HASHES_PER_KEY = 40, 3
# Set members that one part of a tile holds, about 16 MB.
PART_MEMBERS = 2_000_000

FACTORS = np.random.default_rng(7).integers(1, 1 << 63, KEYS * HASHES_PER_KEY, np.uint64) | np.uint64(1)

PREPARED = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("members", T.BinaryType()),
    T.StructField("set_digest", T.BinaryType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
])


def similarity_keys(members: np.ndarray) -> np.ndarray:
    """Keys that two sets share the more probably, the more similar they are."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(members), 1024):  # in steps, as a set may be very large
        least = np.minimum(least, (members[at : at + 1024, None] * FACTORS).min(axis=0))
    parts = least.reshape(KEYS, HASHES_PER_KEY)
    key = np.arange(KEYS, dtype=np.uint64)
    for k in range(HASHES_PER_KEY):
        key = (key ^ (parts[:, k] >> np.uint64(7))) * FACTORS[k]
    return key.view(np.int64)


def prepare_sets(texts: list[str]) -> tuple[list, list, list, list]:
    sets = [shingle_set(t, SHINGLE_WORDS) for t in texts]
    return (
        [len(s) for s in sets],
        [s.tobytes() for s in sets],
        [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
        [similarity_keys(s) if len(s) else None for s in sets],
    )


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit words per set: bit i is set if an odd number of members falls on it."""
    rows = np.zeros((len(sets), bits // 8), np.uint8)
    for row, members in zip(rows, sets, strict=True):
        row[:] = np.packbits((np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))
    return rows.view(np.uint64)


def tile_links(ids: list[int], sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; at most one fewer than there are sets."""
    order = sorted(range(len(sets)), key=lambda i: -len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])

    def end_of_partners(i: int) -> int:
        """Sizes fall, so partners end where the smaller set is too small for any overlap to do."""
        return int(np.searchsorted(-sizes, -(percent * sizes[i] / 100), side="right"))

    group = np.arange(len(order))
    links = []
    start = stop = 0
    for i in range(len(order) - 1):
        if i == stop:  # sets down to half this size, and their partners, get bitmaps of one width
            start, stop = i, int(np.searchsorted(-sizes, -(sizes[i] / 2), side="right"))
            bits = max(64, 1 << int(sizes[i]).bit_length())
            maps = bitmaps([sets[k] for k in order[start : end_of_partners(stop - 1)]], bits)
        end = end_of_partners(i)
        later = np.arange(i + 1, end)
        later = later[group[later] != group[i]]
        if not len(later):
            continue
        differ = np.bitwise_count(maps[later - start] ^ maps[i - start]).sum(axis=1, dtype=np.int64)
        total = sizes[later] + sizes[i]
        overlap = (total - differ) // 2
        for j in later[100 * overlap >= percent * (total - overlap)]:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((ids[order[i]], ids[order[j]]))
                group[group == group[j]] = group[i]
    return links


def _links_of_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; one tile is in memory at a time."""
    rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("tile", "class", "members")), strict=True) for b in batches)
    for _, tile in groupby(rows, key=lambda r: r[0]):
        _, ids, members = zip(*tile, strict=True)
        if links := tile_links(ids, [np.frombuffer(m, np.uint64) for m in members]):
            a, b = zip(*links, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _tiles(blocks: DataFrame) -> DataFrame:
    """The tiles that each class of a block belongs to."""
    # Band widths of 1 / 0.8: similar sets lie in one band or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / SIMILAR_PERCENT)) + 1e-9)
    sizes = blocks.groupBy("block").agg(F.sum("n_shingles").alias("total"))
    bands = F.when(F.col("total") <= PART_MEMBERS, F.array(F.lit(-1).cast("bigint"))).otherwise(F.array(band, band + 1))
    banded = blocks.join(sizes, "block").select("block", "class", "n_shingles", F.explode(bands).alias("band"))
    parts = banded.groupBy("block", "band").agg(
        F.ceil(F.sum("n_shingles") / PART_MEMBERS).alias("parts"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("class"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    return (
        banded.join(parts, ["block", "band"])
        .select("block", "band", "class", part.alias("part"), other.alias("other"))
        .select("class", F.struct("block", "band", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")).alias("tile"))
    )


def group_similar(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input row: id, ``keep`` columns, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable over links of at least 80 %
    Jaccard similarity of five-word sequences.  A text of fewer words is one
    sequence; an empty or NULL text has none and is linked with nothing.  One
    row of each component is ``kept``: one with the smallest id (NULL last).
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shingle-sets")
    numbered = docs.select(*{id_col, text, *keep}, F.monotonically_increasing_id().alias("row"))
    map_texts(numbered, prepare_sets, PREPARED, text, ("row", id_col, *keep)).write.mode("overwrite").parquet(folder)
    rows = spark.read.parquet(folder)

    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "row"))
    classes = (
        rows.where("n_shingles > 0").groupBy("set_digest")
        .agg(first.alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
        .withColumn("class", F.col("first.row")).checkpoint()
    )
    postings = classes.select("class", F.explode("keys").alias("key"))
    hubs = postings.groupBy("key").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    keys, sets = classes.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0)), F.count(F.lit(1))).first()
    near = connected_components(join_groups(postings, hubs, "key", keys, width=16).select(F.col("class").alias("a"), F.col("hub").alias("b")))
    blocks = near.select(F.col("vertex").alias("class"), F.col("root").alias("block")).unionByName(
        near.select(F.col("root").alias("class"), F.col("root").alias("block")).distinct()
    )
    tiles = _tiles(blocks.join(classes.select("class", "n_shingles"), "class")).checkpoint()
    # Most sets are in no tile; with the tiles broadcast, only those that are get shuffled.
    side = F.broadcast(tiles) if measured_bytes(tiles.select("class", "tile.*")) <= broadcast_limit(tiles) else tiles
    links = (
        rows.select(F.col("row").alias("class"), "members").join(side, "class")
        .repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(_links_of_tiles, "a bigint, b bigint")
    )
    linked = connected_components(links)
    rooted = classes.select("set_digest", "class", "first").join(linked.withColumnRenamed("vertex", "class"), "class", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "class"))
    best = rooted.groupBy("root").agg(F.min("first").alias("best"), F.count(F.lit(1)).alias("n"))
    answer = join_groups(rooted, best, "root", sets).select("set_digest", "best").checkpoint()
    return rows.select("row", id_col, *keep, "n_shingles", "set_digest").join(answer, "set_digest", "left").select(
        id_col,
        *keep,
        "n_shingles",
        F.when(F.col("best").isNull(), F.col(id_col)).otherwise(F.col("best.id")).alias("component_id"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
