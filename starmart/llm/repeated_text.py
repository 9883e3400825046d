"""Passages that stand in an earlier document too, found with suffix trees.

A passage counts as repeated from ``WINDOW`` words on.  Whole copies of a text
are told by their digest; the trees hold one document of each text.

1. Not every suffix is needed.  Each window picks the smallest hash among the
   eight-word sequences at its beginning, so equal windows pick the same place.
   Only suffixes from such places on, about one in 17, are put into trees.  A
   sequence of one repeated word is picked only if there is no other, and the last
   of equal ones, so that a run of one word does not bring what stands around it
   into one group.  What occurs again in the same text is put in once, with its
   distances to the other occurrences (``shifts``).
2. Suffixes are split by a prefix of variable length: eight words, or eighteen
   if too many suffixes for one task begin with the same eight.  If too many
   begin with the same eighteen, the prefix grows to the whole window; then all
   suffixes of a group are equal, and only their first document is needed, which
   Spark finds without bringing them together.  It is broadcast for the most
   frequent windows.  Prefixes that occur once are dropped.
3. A task sorts the suffixes of its groups.  The number of words that
   neighbours share gives the nodes of the suffix tree: suffixes below a node of
   depth d are a run of neighbours with at least d words in common.  The same is
   done with the words before each place.  A node that is deep enough, counted
   with the words before it, is a repeat of at least one window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starmart.llm.shingles import sequence_hashes
from starmart.llm.text_map import map_texts, use_small_batches
from starmart.operators.lookup import broadcast_limit, lookup_join, measured_bytes
from starmart.session import checkpoint_root, scratch_path

WINDOW = 50
# Prefix lengths in words.  A place lies in the first CHOICES of its window, so
# that at least LONG_PREFIX words of the window follow it.
SHORT_PREFIX, LONG_PREFIX = 8, 18
CHOICES = WINDOW - LONG_PREFIX + 1
# Suffixes that one group may hold; a task sorts about as many at once.
GROUP_SUFFIXES = 2_000
# A window that makes up more than one in this many of the windows with a grown
# prefix is frequent; there are never more such windows.
FREQUENT_WINDOWS = 100_000
# Stands for a missing document id, which counts as larger than all others.
NO_ID = (1 << 63) - 1

# Different windows that a task counts before it hands on what it has.
WINDOWS_HELD = 50_000

# Columns of a repeat: its text, first word, word after the last, and distances to the same passage in that text.
REPEAT = ["digest", "start", "end", "shifts"]
LONGS = T.ArrayType(T.LongType())
PLACES = T.StructType([T.StructField(c, LONGS) for c in ("place", "low", "high", "short", "long")] + [T.StructField("shifts", T.ArrayType(LONGS))])


def _of_one_word(words: list[bytes]) -> np.ndarray:
    """Which sequences of ``SHORT_PREFIX`` words hold one word only."""
    each = sequence_hashes(words, 1)
    return np.lib.stride_tricks.sliding_window_view(each[1:] == each[:-1], SHORT_PREFIX - 1).all(axis=1)


def _first_of_equal(words: list[bytes], place: np.ndarray, low: np.ndarray, high: np.ndarray, long: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Which places to keep so that no two have the same windows, and how far after each the others lie."""
    _, number, times = np.unique(long, return_inverse=True, return_counts=True)
    again = times[number] > 1
    shifts: list[list[int]] = [[] for _ in place]
    kept, first = [], {}
    for i, (at, start, end, check) in enumerate(zip(*(c.tolist() for c in (place, low, high, again)), strict=True)):
        if check:
            text = blake2b(b" ".join(words[start : end + WINDOW]), digest_size=16).digest()
            same = first.setdefault((at - start, text), i)
            if same != i:
                shifts[same].append(at - int(place[same]))
                continue
        kept.append(i)
    return kept, [shifts[i] for i in kept]


def suffix_places(words: list[bytes]) -> list[Sequence]:
    """Where suffixes start, the first and last window that picked each place, its two prefixes, and its shifts."""
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return [()] * len(PLACES)
    short = sequence_hashes(words, SHORT_PREFIX)
    rank = np.where(_of_one_word(words), np.iinfo(np.uint64).max, short)[: windows + CHOICES - 1]
    last = np.lib.stride_tricks.sliding_window_view(rank, CHOICES)[:, ::-1].argmin(axis=1)
    chosen = np.arange(windows) + CHOICES - 1 - last
    place, low = np.unique(chosen, return_index=True)
    high = np.append(low[1:], windows) - 1
    long = sequence_hashes(words, LONG_PREFIX)[place]
    kept, shifts = _first_of_equal(words, place, low, high, long)
    return [*(c[kept] for c in (place, low, high, short[place].view(np.int64), long.view(np.int64))), shifts]


def _places_of(texts: list[str]) -> list[tuple]:
    return list(zip(*[suffix_places(t.encode().split()) for t in texts], strict=True)) or [()] * len(PLACES)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of all windows that picked each place."""
    names = ["group", "doc", "digest", "low", "high", "place", "words", "shifts"]
    for batch in batches:
        for doc, digest, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc", "digest", "text", "places")), strict=True):
            words = text.encode().split()
            for at in range(0, len(places), GROUP_SUFFIXES):
                some = places[at : at + GROUP_SUFFIXES]
                group, low, high, place = ([p[c] for p in some] for c in ("group", "low", "high", "place"))
                cut = [b" ".join(words[i : j + WINDOW]) for i, j in zip(low, high, strict=True)]
                numbers = [pa.array(c, pa.int64()) for c in (group, [doc] * len(some), low, high, place)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *numbers[:2], pa.array([digest] * len(some), pa.string()), *numbers[2:], pa.array(cut, pa.binary()),
                        pa.array([p["shifts"] for p in some], pa.list_(pa.int64())),
                    ],
                    names=names,
                )


def _digests(words: list[bytes]) -> Iterator[bytes]:
    for i in range(len(words) - WINDOW + 1):
        yield blake2b(b" ".join(words[i : i + WINDOW]), digest_size=16).digest()


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest and largest document of each window, and how often it occurs, as far as a task sees."""
    held: dict[bytes, list[int]] = {}

    def counted() -> pa.RecordBatch:
        least, most, n = zip(*held.values(), strict=True)
        columns = [pa.array(list(held), pa.binary()), *[pa.array(c, pa.int64()) for c in (least, most, n)]]
        return pa.RecordBatch.from_arrays(columns, names=["window", "least", "most", "n"])

    for batch in batches:
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("words").to_pylist(), strict=True):
            for window in _digests(text.split()):
                seen = held.setdefault(window, [doc, doc, 0])
                seen[:] = min(seen[0], doc), max(seen[1], doc), seen[2] + 1
            if len(held) > WINDOWS_HELD:
                yield counted()
                held.clear()
    if held:
        yield counted()


def _whole_windows(frequent: dict[bytes, int]):
    """Splits suffixes into their windows.

    A window in ``frequent`` (with its first document) comes out without its
    digest, and only if it is a repeat."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, docs, digests, starts, ends, shifts = [], [], [], [], [], []
            for doc, digest, low, text, others in zip(*(batch.column(c).to_pylist() for c in ("doc", "digest", "low", "words", "shifts")), strict=True):
                open_end = None
                for i, window in enumerate(_digests(text.split())):
                    first = frequent.get(window)
                    if first is not None and first >= doc:
                        continue
                    if first is not None and open_end == i:  # goes on where the last repeat stands
                        ends[-1] += 1
                        open_end += 1
                        continue
                    open_end = None if first is None else i + 1
                    windows.append(window if first is None else None)
                    docs.append(doc)
                    digests.append(digest)
                    starts.append(low + i)
                    ends.append(low + i + WINDOW)
                    shifts.append(others)
            columns = [pa.array(windows, pa.binary()), pa.array(docs, pa.int64()), pa.array(digests, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            columns.append(pa.array(shifts, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=["window", "doc", "digest", "start", "end", "shifts"])

    return split


def _frequent_repeats(suffixes: DataFrame) -> DataFrame:
    """Repeats among suffixes whose prefix has grown to the whole window."""
    schema = "window binary, doc bigint, digest string, start bigint, end bigint, shifts array<bigint>"
    firsts = (
        suffixes.select("doc", "words").mapInArrow(_count_windows, "window binary, least bigint, most bigint, n bigint").groupBy("window")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n"))
        .where("most > least").drop("most").checkpoint()
    )
    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    often = F.col("n") > total // FREQUENT_WINDOWS
    frequent = {bytes(r.window): r.least for r in firsts.where(often).collect()}  # FREQUENT_WINDOWS at most
    windows = suffixes.mapInArrow(_whole_windows(frequent), schema)
    others = lookup_join(windows.where("window IS NOT NULL"), firsts.where(~often).drop("n"), ["window"]).where("doc > least")
    return windows.where("window IS NULL").select(*REPEAT).unionByName(others.select(*REPEAT))


def _nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of ``rows`` and how many leading columns each has in common with the one before."""
    order = np.lexsort(rows.T[::-1])
    same = rows[order][1:] == rows[order][:-1]
    common = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))
    return order, np.concatenate([[-1], common])


def later_repeats(docs: np.ndarray, low: np.ndarray, high: np.ndarray, place: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each suffix and number of words before its place: does that window stand in a smaller document?

    ``texts`` are the words from the first to the end of the last window."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__  # words are numbered as they come
    after = np.full((len(docs), WINDOW), -1, np.int32)
    before = np.full((len(docs), CHOICES), -1, np.int32)
    for row, text in enumerate(texts):
        words = text.split()
        codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        left = place[row] - low[row]
        after[row, : len(words) - left] = codes[left:][:WINDOW]
        before[row, :left] = codes[:left][::-1]
    (order, depth), (order_before, depth_before) = _nodes(after), _nodes(before)
    node, node_before = np.empty(len(docs), np.int64), np.empty(len(docs), np.int64)
    found = np.zeros((len(docs), CHOICES), bool)
    for left in range(int((place - low).max()) + 1):
        rows = np.flatnonzero((place - left >= low) & (place - left <= high))
        node[order] = np.cumsum(depth < WINDOW - left)
        node_before[order_before] = np.cumsum(depth_before < left)
        same = node[rows] * (len(docs) + 1) + node_before[rows]
        rows = rows[np.lexsort((docs[rows], same))]
        same = np.sort(same)
        first = np.searchsorted(same, same)
        found[rows, left] = docs[rows] > docs[rows[first]]
    return found


def _repeats_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group; whole groups are taken until there are enough for one sort."""
    names = ("group", "doc", "digest", "low", "high", "place", "words", "shifts")
    rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in names), strict=True) for b in batches)

    def repeats(held: list[tuple]) -> pa.RecordBatch:
        _, docs, digests, low, high, place, texts, shifts = zip(*held, strict=True)
        docs, low, high, place = (np.array(c, np.int64) for c in (docs, low, high, place))
        found = later_repeats(docs, low, high, place, texts)
        # Neighbouring windows that are repeated make one passage.
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, nearest), (_, farthest) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([digests[r] for r in row], pa.string()), pa.array(place[row] - farthest + 1), pa.array(place[row] - nearest + WINDOW),
                pa.array([shifts[r] for r in row], pa.list_(pa.int64())),
            ],
            names=REPEAT,
        )

    held: list[tuple] = []
    for _, group in groupby(rows, key=lambda r: r[0]):
        group = list(group)
        if held and len(held) + len(group) > GROUP_SUFFIXES:
            yield repeats(held)
            held = []
        held += group
    if held:
        yield repeats(held)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, copy, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "copy", "spans")), strict=True):
            words = text.encode().split()
            covered = np.zeros(len(words), bool)
            if copy:
                covered[:] = len(words) >= WINDOW
            for span in spans or ():
                for shift in (0, *span["shifts"]):
                    covered[span["start"] + shift : span["end"] + shift] = True
            left = [w for w, c in zip(words, covered, strict=True) if not c] if covered.any() else words
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "n_words", "n_removed", "kept"],
        )


def _repeated_places(texts: DataFrame, folder: str) -> DataFrame:
    """``digest`` of each text that may hold a repeat, and its ``places`` with their groups."""
    exploded = map_texts(texts, _places_of, PLACES, keep=("digest",)).select("digest", F.explode(F.arrays_zip(*PLACES.names)).alias("p"))
    exploded.select("digest", "p.*").write.mode("overwrite").parquet(folder)
    places = texts.sparkSession.read.parquet(folder)
    prefixes = places.groupBy("short", "long").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    sizes = prefixes.groupBy("short").agg(F.sum("n").alias("size"))
    group = F.when(F.col("size") <= GROUP_SUFFIXES, F.col("short")).when(F.col("n") <= GROUP_SUFFIXES, F.col("long"))
    prefixes = prefixes.join(sizes, "short").select("short", "long", group.alias("group")).checkpoint()
    side = F.broadcast(prefixes) if measured_bytes(prefixes) <= broadcast_limit(prefixes) else prefixes
    found = places.join(side, ["short", "long"])
    return found.groupBy("digest").agg(F.collect_list(F.struct("place", "low", "high", "group", "shifts")).alias("places")).checkpoint()


def remove_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed``, ``kept`` (the words that stay, as UTF-8).

    Words are what stands between ASCII white space.  A word is removed if it
    lies in 50 consecutive words that also stand in a document with a smaller
    id (an integer; NULL counts as largest).  Repeats within one document, or in
    rows with the same id, stay.  A NULL text has no words.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    use_small_batches(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), whole.alias("text"), F.md5(whole).alias("digest")
    )
    copied = rows.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    marked = lookup_join(rows, copied, ["digest"]).withColumn("copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
    texts = marked.where(~F.col("copy")).select("doc", "digest", "text")

    places = _repeated_places(texts, scratch_path(spark, "suffix-places"))
    folder = scratch_path(spark, "suffixes")
    _listed(texts, places)[0].join(places, "digest").mapInArrow(
        _suffixes, "group bigint, doc bigint, digest string, low bigint, high bigint, place bigint, words binary, shifts array<bigint>"
    ).write.mode("overwrite").parquet(folder)
    suffixes = spark.read.parquet(folder)

    in_trees = suffixes.where("group IS NOT NULL").repartition("group").sortWithinPartitions("group")
    repeats = in_trees.mapInArrow(_repeats_of_groups, "digest string, start bigint, end bigint, shifts array<bigint>")
    repeats = repeats.unionByName(_frequent_repeats(suffixes.where("group IS NULL")))

    spans = repeats.groupBy("digest").agg(F.collect_set(F.struct("start", "end", "shifts")).alias("spans")).checkpoint()
    # A later copy of a text goes as a whole, whatever its first document keeps.
    changed, same = _listed(marked, spans)
    answered = changed.join(spans, "digest", "left").select("id", "text", "copy", "spans")
    if same is not None:
        answered = answered.unionByName(same.select("id", "text", "copy", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")))
    id_type = rows.schema["id"].dataType.simpleString()
    return answered.mapInArrow(_without_repeats, f"id {id_type}, n_words bigint, n_removed bigint, kept binary").withColumnRenamed("id", id_col)


def _listed(texts: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The ``texts`` whose digest is in ``lists``, which alone need to be shuffled, and the others.

    All of them and None if the digests are too many to broadcast."""
    digests = lists.select("digest")
    if measured_bytes(digests) > broadcast_limit(digests):
        return texts, None
    return texts.join(F.broadcast(digests), "digest", "left_semi"), texts.join(F.broadcast(digests), "digest", "left_anti")
