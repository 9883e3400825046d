"""Counting byte-pair tokens without producing them.

A word's bytes form a linked list; a heap yields the adjacent pair of lowest
rank again and again.  The number of tokens is the number of bytes minus the
number of merges, so no token id is looked up or stored.  A word of n bytes
takes n log n steps, so very long words do no harm.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.text_map import map_texts

# How byte-level BPE cuts a text into words: contractions, then runs of letters,
# digits or signs with one space before them, then white space.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Words whose count a worker keeps in memory; beyond that the table starts anew.
REMEMBERED_WORDS = 400_000
# Symbols are numbered below this bound, so that a pair is one integer.
PAIR = 1 << 20


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1
    letters stand for themselves, the rest are numbered from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter(dict):
    """Token counts by word, worked out on first use."""

    def __init__(self, definition: bytes):
        super().__init__()
        spec = json.loads(definition)
        symbol = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = symbol.setdefault(left + right, 256 + rank)
            self.merges[symbol[left] * PAIR + symbol[right]] = rank, made
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = regex.compile(WORDS)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = self.merged_length(word.encode())
        return count

    def merged_length(self, word: bytes) -> int:
        merges, symbols, end = self.merges, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(found[0], i, pair) for i in range(end - 1) if (found := merges.get(pair := symbols[i] * PAIR + symbols[i + 1]))]
        heapify(heap)
        count = end
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= end or symbols[i] * PAIR + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = merges[pair][1], -1
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get(pair := symbols[i] * PAIR + symbols[k]):
                    heappush(heap, (found[0], i, pair))
            if (h := before[i]) >= 0 and (found := merges.get(pair := symbols[h] * PAIR + symbols[i])):
                heappush(heap, (found[0], h, pair))
        return count

    def count(self, text: str) -> int:
        parts, special = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            special = len(parts) - 1
        return special + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def counter(definition: bytes) -> TokenCounter:
    """The counter of a tokenizer, built once in each worker process."""
    return TokenCounter(definition)


COUNTED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """UTF-8 bytes and byte-level BPE tokens of every whole text.

    Adds ``n_bytes`` and ``n_tokens`` to the ``keep`` columns.  A NULL or empty
    text has 0 of both.  A special token's string inside a text counts as one
    token.  The tokenizer file is read where the job is started and sent to the
    workers (its size is fixed).
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def run(texts: list[str]) -> tuple[list, list]:
        own = counter(definition)
        return [len(t.encode()) for t in texts], [own.count(t) for t in texts]

    return map_texts(docs, run, COUNTED, text, keep)
