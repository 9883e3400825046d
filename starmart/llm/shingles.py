"""Word sequences of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd factors that mix the words of a sequence, so that their order counts.
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Words whose hash a worker keeps in memory; beyond that the table starts anew.
REMEMBERED_WORDS = 250_000


class WordHashes(dict):
    """64-bit hashes by word (bytes), worked out on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def words_of(text: str) -> list[bytes]:
    """The words between ASCII white space, A-Z in lower case."""
    return text.encode().lower().split()


def sequence_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, in text order; a shorter text is one run."""
    each = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return each
    runs = max(len(words) - length + 1, 1)
    mixed = np.zeros(runs, np.uint64)
    for k in range(min(length, len(words))):
        mixed = mixed * WORD_FACTOR + each[k : k + runs]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX_FACTOR
    return mixed ^ (mixed >> np.uint64(32))


def shingle_set(text: str, length: int) -> np.ndarray:
    """The distinct word sequences of a text, sorted."""
    return np.unique(sequence_hashes(words_of(text), length))
