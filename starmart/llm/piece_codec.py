"""SentencePiece encoding and decoding of whole texts by a table of last pieces.

Merging by score gives every prefix of a text exactly one last piece.  An
Aho-Corasick automaton reports which pieces end at each position; the one that
fits is the piece whose pair with the last piece of what stands before it
survives merging.  The ids are then read off backwards.  Time is linear in the
text, whatever its length.

No piece reaches from a word into the space after it, so words are encoded one
by one and remembered.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from starmart.llm.text_map import map_texts

SPACE = "▁"
# Entries kept in memory by a worker; beyond that a table starts anew.
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 400_000


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback, a leading space and no normaliser.

    The vocabulary and its scores come from the model file; all encoding and
    decoding is done here.
    """

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        pieces = [vocabulary.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        self.begin, self.end = vocabulary.bos_id(), vocabulary.eos_id()
        self.pieces = pieces
        self.lengths = [len(p) for p in pieces]
        self.packed = [i.to_bytes(4, "little") for i in ids]
        self.score = {pieces[i]: vocabulary.get_score(i) for i in plain}
        self.letters = {c for piece in self.score for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.score):
            raise ValueError("pieces that reach over the end of a word are not supported")
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.raw = [b""] * len(pieces)
        for i in plain:
            self.raw[i] = pieces[i].replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.spaced = {i for i in plain if pieces[i].startswith(SPACE)}
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(pieces[i], (i, len(pieces[i])))
        self.automaton.make_automaton()
        # A line break that is in no piece also ends a word.
        self.words = re.compile(" +[^ \n]*|[^ \n]+|\n" if "\n" not in self.letters else " +[^ ]*")
        self._encoded: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    def _merge(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text: best score first, then leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart, and whole, when their texts are merged; left -1: start of the text."""
        expected = [self.pieces[i] for i in (left, right) if i >= 0]
        if len(self._fits) >= REMEMBERED_PAIRS:
            self._fits.clear()
        fits = self._fits[left * len(self.pieces) + right] = self._merge("".join(expected)) == expected
        return fits

    def _encode_run(self, run: str) -> list[int]:
        """Ids of a run whose characters are all in the vocabulary."""
        fits, pieces = self._fits, len(self.pieces)
        last: list[int | None] = [None] * len(run) + [-1]  # the entry before the first stands for the start
        for at, (piece, length) in self.automaton.iter(run):
            if last[at] is None and (before := last[at - length]) is not None:
                stay = fits.get(before * pieces + piece)
                if stay or stay is None and self._compatible(before, piece):
                    last[at] = piece
        ids, at = [], len(run) - 1
        while at >= 0:
            ids.append(piece := last[at])
            at -= self.lengths[piece]
        return ids[::-1]

    def _encode_word(self, word: str) -> list[int]:
        word = word.replace(" ", SPACE)
        if self.letters.issuperset(word):
            return self._encode_run(word)
        ids: list[int] = []
        for known, run in groupby(word, self.letters.__contains__):
            run = "".join(run)
            ids += self._encode_run(run) if known else [self.byte_ids[b] for b in run.encode()]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids, begin and end included, as little-endian unsigned 32-bit integers."""
        encoded = self._encoded
        out = [self.packed[self.begin]]
        for word in self.words.findall(" " + text.replace(SPACE, " ")) if text else ():
            ids = encoded.get(word)
            if ids is None:
                if len(encoded) >= REMEMBERED_WORDS:
                    encoded.clear()
                ids = encoded[word] = b"".join(map(self.packed.__getitem__, self._encode_word(word)))
            out.append(ids)
        out.append(self.packed[self.end])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; a byte that is not valid UTF-8 becomes U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.raw.__getitem__, numbers))
        first = next((i for i in numbers if self.raw[i]), None)
        return text[first in self.spaced :].decode(errors="one-mark-per-byte")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each worker process."""
    return PieceCodec(model)


ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Adds ``n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers)
    and ``decoded`` to the ``keep`` columns.  A NULL or empty text gives the
    begin and end ids only, and an empty decoded text.  The model file is read
    where the job is started and sent to the workers (its size is fixed).
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(texts: list[str]) -> tuple[list, list, list]:
        own = codec(model)
        ids = [own.encode(t) for t in texts]
        return [len(i) // 4 for i in ids], ids, [own.decode(i) for i in ids]

    return map_texts(docs, run, ENCODED, text, keep)
