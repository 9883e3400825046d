"""Finding training documents that hold benchmark items, also edited ones.

Smith-Waterman alignment of the words scores a passage against an item: 1 for
each word in common, -1 for each one changed, added or left out, divided by the
words of the item.  Rare pairs of neighbouring words tell which passages to align:

1. Count how many documents hold each word pair of the items.
2. e edits leave at most e + 1 unbroken pieces.  So a passage that reaches the
   wanted score holds at least a certain number of an item's pairs, and must hold
   one of any set that leaves out fewer than that.  The item's rarest pairs make
   up that set, its seeds.  No passage is lost, and common pairs are never searched.
3. Join passages and items by seed, and align them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from starmart.llm.shingles import WORD_FACTOR, sequence_hashes
from starmart.llm.text_map import map_texts
from starmart.operators.lookup import broadcast_limit, measured_bytes
from starmart.session import checkpoint_root

# Aligned share of an item from which a document counts as contaminated.
MIN_SCORE = 0.5
# Tasks turn down most pairs by their first and last bits, in tables that stay this small for any benchmark.
FILTER_BITS = 20

HASHES = T.ArrayType(T.LongType())
ITEM = T.StructType([T.StructField("item_words", HASHES), T.StructField("pairs", HASHES), T.StructField("n_seeds", T.IntegerType())])
PAIRS = T.StructType([T.StructField("pairs", HASHES)])
PASSAGES = T.StructType([
    T.StructField("passages", T.ArrayType(T.StructType([T.StructField("words", HASHES), T.StructField("seeds", HASHES)])))
])


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words, and of those followed by all pairs of neighbours."""
    words = sequence_hashes(text.lower().encode().split(), 1)  # accented capitals too
    return words, np.concatenate([words, words[:-1] * WORD_FACTOR + words[1:]])


def _items(texts: list[str]) -> tuple[list, list, list]:
    """Words, word pairs and number of seeds of each item.

    An item so short that one pair less could still reach the score has itself as its only seed."""
    words, runs = zip(*[(w.view(np.int64).tolist(), r.view(np.int64).tolist()) for w, r in map(_runs, texts)], strict=True) if texts else ((), ())
    pairs = [r[len(w) :] or w for w, r in zip(words, runs, strict=True)]  # a single word stands for itself
    return words, pairs, [len(w) - int(np.ceil(MIN_SCORE * len(w))) + 1 if len(w) > 2 else 1 for w in words]


class SeedFilter:
    """Tells whether a hash may be one of ``hashes``; never wrong if it says no."""

    def __init__(self, hashes: DataFrame):
        value = F.col(hashes.columns[0])
        self.first, self.last = (
            self._table(hashes.select(bits.alias("bits")))
            for bits in (F.shiftrightunsigned(value, 64 - FILTER_BITS), value.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
        )

    @staticmethod
    def _table(bits: DataFrame) -> np.ndarray:
        known = np.zeros(1 << FILTER_BITS, bool)
        known[[r.bits for r in bits.distinct().collect()]] = True  # 2 ** FILTER_BITS numbers at most
        return known

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.first[hashes >> np.uint64(64 - FILTER_BITS)])
        return at[self.last[hashes[at] & np.uint64((1 << FILTER_BITS) - 1)]]


def _pairs_held(known: SeedFilter):
    def find(texts: list[str]) -> tuple[list]:
        found = [runs[known.places(runs)] for _, runs in map(_runs, texts)]
        return ([list(set(f.view(np.int64).tolist())) for f in found],)

    return find


def _passages_with_seeds(known: SeedFilter, longest: int):
    """Cuts out what lies so near to a seed that an item may be aligned there."""
    reach = int(np.ceil((2 - MIN_SCORE) * longest))  # more added words cost too much

    def cut(text: str) -> list[dict] | None:
        words, runs = _runs(text)
        at = known.places(runs)
        if not len(at):
            return None
        seeds, at = runs[at].view(np.int64), at % len(words)
        order = np.argsort(at, kind="stable")
        at, seeds = at[order], seeds[order]
        signed, ends = words.view(np.int64), [*(np.flatnonzero(np.diff(at) > reach) + 1), len(at)]
        return [
            {"words": signed[max(at[a] - reach, 0) : at[b - 1] + reach + 1].tolist(), "seeds": np.unique(seeds[a:b]).tolist()}
            for a, b in zip([0, *ends], ends)
        ]

    return lambda texts: ([cut(t) for t in texts],)


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two word arrays, as a share of the item."""
    place = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + place) - place  # words that only the passage has
        best = max(best, int(row.max()))
    return best / len(item)


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, scores = [], []
        for i, (words, passage) in enumerate(zip(batch.column("item_words"), batch.column("words"), strict=True)):
            item, text = words.values.to_numpy(), passage.values.to_numpy()
            if np.isin(item, text).sum() >= MIN_SCORE * len(item) and (score := align(item, text)) >= MIN_SCORE:
                rows.append(i)
                scores.append(score)
        kept = batch.select(["row", "item"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())], names=["row", "item", "score"])


def _seeded_items(docs: DataFrame, benchmark: DataFrame, text: str) -> DataFrame:
    """``item``, ``item_words`` and ``seeds`` of each different item."""
    named = benchmark.select(F.struct(F.col("item_id").isNull().alias("no_id"), F.col("item_id").alias("id")).alias("item"), F.col("text").alias("item_text"))
    items = (
        map_texts(named, _items, ITEM, "item_text", ("item",)).where(F.size("item_words") > 0)
        .groupBy("item_words", "pairs", "n_seeds").agg(F.min("item").alias("item")).checkpoint()
    )
    known = SeedFilter(items.select(F.explode("pairs")))
    held = map_texts(docs.select(text), _pairs_held(known), PAIRS, text, ()).select(F.explode("pairs").alias("pair"))
    frequency = held.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    pairs = items.select("item", "item_words", "n_seeds", F.posexplode("pairs").alias("at", "pair"))
    ranked = pairs.join(frequency, "pair", "left").groupBy("item", "item_words", "n_seeds").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "pair"))).alias("ranked")
    )
    return ranked.select("item", "item_words", F.array_distinct(F.slice("ranked", 1, F.col("n_seeds"))["pair"]).alias("seeds")).checkpoint()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``keep`` columns, ``item_id``, ``score``, ``contaminated``.

    ``item_id`` is the benchmark item that fits best, the smallest of equals
    (a missing id last).  A document in which no item reaches ``MIN_SCORE``, or
    with a NULL or empty text, has no ``item_id`` and a score of 0.  Items of one
    or two words must stand in the text as they are; those without words are
    not searched for.
    """
    checkpoint_root(docs.sparkSession)
    items = _seeded_items(docs, benchmark, text)
    longest = items.agg(F.coalesce(F.max(F.size("item_words")), F.lit(0)).alias("n")).first().n
    index = items.select("*", F.explode("seeds").alias("seed")).withColumnRenamed("seeds", "item_seeds")
    known = SeedFilter(index.select("seed"))

    columns = tuple(dict.fromkeys([id_col, *keep]))
    numbered = docs.select(*dict.fromkeys([*columns, text]), F.monotonically_increasing_id().alias("row"))
    searched = map_texts(numbered, _passages_with_seeds(known, longest), PASSAGES, text, ("row", *columns)).checkpoint()
    passages = searched.select("row", F.inline("passages")).select("*", F.explode("seeds").alias("seed"))
    side = F.broadcast(index) if measured_bytes(index.select(F.explode("item_words"))) <= broadcast_limit(index) else index
    # A passage meets an item once, at the first of the seeds that they share.
    pairs = passages.join(side, "seed").where(F.col("seed") == F.array_min(F.array_intersect("seeds", "item_seeds")))
    item_type = items.schema["item"].dataType.simpleString()
    aligned = pairs.select("row", "item", "item_words", "words").mapInArrow(_align_pairs, f"row bigint, item {item_type}, score double")
    best = aligned.groupBy("row").agg(F.min(F.struct((-F.col("score")).alias("least"), "item")).alias("best"))
    score = F.coalesce(-F.col("best.least"), F.lit(0.0))
    return searched.drop("passages").join(best, "row", "left").select(
        *columns, F.col("best.item.id").alias("item_id"), score.alias("score"), (score >= MIN_SCORE).alias("contaminated")
    )
