"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read a text's UTF-8 bytes, one from each side.
Together they label every byte with a language, and a document's probabilities
are the mean over its bytes.  A layer has one gate: the new state is
``g * state + (1 - g) * candidate``, both computed from the byte and the state.

The network is trained where the job is started, by backpropagation through
time, on a bounded sample of pieces of labelled documents.  Texts are then read
whole by Spark tasks, in stretches that start from an empty state.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from starmart.llm.text_map import map_texts
from starmart.operators.lookup import lookup_join

UNKNOWN = "und"
STATE = 8
# Bytes that are read from one empty state, and stretches that are read side by side.
STRETCH, SIDE_BY_SIDE = 256, 2048
# Pieces sampled for each language (about), their characters, and training steps.
SAMPLE, PIECE, STEPS, BATCH = 1500, 64, 250, 256


def squash(x: np.ndarray) -> np.ndarray:
    """A sigmoid from -1 to 1 that is several times cheaper than tanh; its slope is ``(1 - |squash|) ** 2``."""
    return x / (1 + np.abs(x))


@dataclass
class ByteTagger:
    """The network's weights: by direction the byte table and state matrix, and the output layer."""

    languages: list[str]
    seed: int = 1
    bytes_in: np.ndarray = field(init=False)
    state_in: np.ndarray = field(init=False)
    out: np.ndarray = field(init=False)
    bias: np.ndarray = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.bytes_in = rng.normal(0, 0.3, (2, 256, 2 * STATE)).astype(np.float32)
        self.state_in = rng.normal(0, 0.25, (2, STATE, 2 * STATE)).astype(np.float32)
        self.out = rng.normal(0, 0.3, (2, STATE, len(self.languages))).astype(np.float32)
        self.bias = np.zeros(len(self.languages), np.float32)

    # --- training ---

    def gradients(self, texts: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss and gradients over texts of one length: ``texts`` (rows, length), ``target`` a language per row."""
        rows, length = texts.shape
        both = np.stack([texts, texts[:, ::-1]]).transpose(2, 0, 1)  # step, direction, row
        side = np.arange(2)[:, None]
        states, gates, candidates = [np.zeros((2, rows, STATE), np.float32)], [], []
        for byte in both:
            a = self.bytes_in[side, byte] + states[-1] @ self.state_in
            a = squash(a)
            g, c = (1 + a[..., :STATE]) / 2, a[..., STATE:]
            gates.append(g)
            candidates.append(c)
            states.append(c + g * (states[-1] - c))
        read = np.stack(states[1:])
        aligned = np.stack([read[:, 0], read[::-1, 1]], axis=1)  # position, direction, row
        logits = (aligned @ self.out).sum(axis=1) + self.bias
        p = np.exp(logits - logits.max(axis=-1, keepdims=True))
        p /= p.sum(axis=-1, keepdims=True)
        loss = float(-np.log(p[:, np.arange(rows), target] + 1e-9).mean())
        p[:, np.arange(rows), target] -= 1
        p /= rows * length
        d_out = np.einsum("tdrs,trl->dsl", aligned, p)
        d_aligned = p[:, None] @ self.out.transpose(0, 2, 1)
        d_read = np.stack([d_aligned[:, 0], d_aligned[::-1, 1]], axis=1)
        d_inputs, d_matrix, back = np.zeros((length, 2, rows, 2 * STATE), self.out.dtype), np.zeros_like(self.state_in), 0
        for t in range(length - 1, -1, -1):
            g, c, h, d = gates[t], candidates[t], states[t], d_read[t] + back
            d_inputs[t] = da = np.concatenate(
                [d * (h - c) * (1 - np.abs(2 * g - 1)) ** 2 / 2, d * (1 - g) * (1 - np.abs(c)) ** 2], axis=-1
            )
            d_matrix += h.transpose(0, 2, 1) @ da
            back = d * g + da @ self.state_in.transpose(0, 2, 1)
        d_bytes = np.zeros_like(self.bytes_in)
        for k in (0, 1):  # sum what belongs to one byte value
            order = np.argsort(both[:, k], axis=None, kind="stable")
            values, starts = np.unique(both[:, k].ravel()[order], return_index=True)
            d_bytes[k, values] = np.add.reduceat(d_inputs[:, k].reshape(-1, 2 * STATE)[order], starts)
        return loss, [d_bytes, d_matrix, d_out, p.sum(axis=(0, 1))]

    def fit(self, texts: np.ndarray, target: np.ndarray, steps: int = STEPS) -> ByteTagger:
        """Adam on batches that hold each language equally often."""
        rng = np.random.default_rng(self.seed)
        members = [np.flatnonzero(target == k) for k in range(len(self.languages))]
        weights = [self.bytes_in, self.state_in, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = np.array([rng.choice(members[k]) for k in rng.integers(0, len(members), BATCH)])
            _, gradient = self.gradients(texts[chosen], target[chosen])
            rate = 0.02 * (1 - step / (steps + 1))
            for w, g, m, s in zip(weights, gradient, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    # --- reading ---

    def _label_sums(self, stretches: list[np.ndarray]) -> np.ndarray:
        """By stretch, the sum of its bytes' probabilities; longest stretch first."""
        lengths = np.array([len(s) for s in stretches])
        grid = np.zeros((lengths[0], 2, len(stretches)), np.uint8)
        for i, s in enumerate(stretches):
            grid[: len(s), 0, i], grid[: len(s), 1, i] = s, s[::-1]
        state = np.zeros((2, len(stretches), STATE), np.float32)
        logits = np.zeros((2, lengths[0], len(stretches), len(self.languages)), np.float32)
        for t in range(lengths[0]):
            k = int(np.searchsorted(-lengths, -t))  # stretches longer than t
            for d in (0, 1):
                h = state[d, :k]
                a = h @ self.state_in[d]
                a += self.bytes_in[d].take(grid[t, d, :k], axis=0)
                a /= np.abs(a) + 1
                g, c = a[:, :STATE], a[:, STATE:]
                g += 1
                g *= 0.5
                h -= c
                h *= g
                h += c
                logits[d, t, :k] = h @ self.out[d]
        position = np.arange(lengths[0])[:, None]
        mirrored = np.maximum(lengths - 1 - position, 0)
        total = logits[0] + logits[1][mirrored, np.arange(len(stretches))] + self.bias
        np.exp(total, out=total)
        total /= total.sum(axis=-1, keepdims=True)
        total *= (position < lengths)[..., None]
        return total.sum(axis=0, dtype=np.float64)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """A row of language probabilities per text; every text has a byte at least."""
        owner, stretches = [], []
        for i, text in enumerate(texts):
            data = np.frombuffer(text, np.uint8)
            stretches += np.array_split(data, -(-len(data) // STRETCH))
            owner += [i] * (len(stretches) - len(owner))
        order = np.argsort([-len(s) for s in stretches], kind="stable")
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(order), SIDE_BY_SIDE):
            some = order[at : at + SIDE_BY_SIDE]
            np.add.at(sums, np.array(owner)[some], self._label_sums([stretches[i] for i in some]))
        return sums / np.array([len(t) for t in texts])[:, None]


def held_out(id_col: Column) -> Column:
    """Documents kept from training: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def train_tagger(docs: DataFrame, text: str = "text", label: str = "lang", id_col: str = "doc_id", sample: int = SAMPLE) -> ByteTagger | None:
    """A network trained on about ``sample`` pieces of text for each language.

    Pieces start anywhere in a document.  Held-out documents, and rows without
    id, label or text, are not used.  None if no row is left.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(label).alias("language"), F.col(text).alias("text")).where(
        F.col("id").isNotNull() & F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("id"))
    )
    chance = F.pmod(F.xxhash64("id", F.lit("chosen")), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.length("text") - PIECE, F.lit(1)))
    pieces = usable.select("id", "language", chance.alias("chance"), F.substring("text", start.cast("int") + 1, F.lit(PIECE)).alias("piece"))
    counts = usable.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    chosen = lookup_join(pieces, counts, ["language"]).where(F.col("chance") * F.col("n") < sample)
    rows = sorted(chosen.select("id", "language", "piece").collect())
    if not rows:
        return None
    languages = sorted({r.language for r in rows})
    # Short pieces are repeated up to the common length.
    texts = np.stack([np.resize(np.frombuffer(r.piece.encode(), np.uint8), PIECE) for r in rows])
    return ByteTagger(languages).fit(texts, np.array([languages.index(r.language) for r in rows]))


PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``, its mean probability over all bytes.

    A text that is NULL or has no letters gets ``und`` and 0; so does every
    text if there was nothing to train on.
    """

    def run(texts: list[str]) -> tuple[list, list]:
        known = [i for i, t in enumerate(texts) if tagger and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known:
            p = tagger.probabilities([texts[i].encode() for i in known])
            for i, best, score in zip(known, p.argmax(axis=1).tolist(), p.max(axis=1).tolist(), strict=True):
                names[i], scores[i] = tagger.languages[best], min(score, 1.0)
        return names, scores

    return map_texts(docs, run, PREDICTED, text, keep)
