"""Language of a text by prediction by partial matching over its bytes.

Each language has a tree of the byte contexts seen in its training texts, up to four bytes deep; long
contexts stay in it only where they are frequent.  A byte unseen after the longest context costs an escape and is
coded in the next shorter one, down to the uniform code.  Counts are frozen after training, so the cost of a text is a sum over its bytes, and
the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import LOWER, blocks, text_bytes

#: Training texts of each language, about.
TEXTS_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: Least occurrences of a byte sequence of a length for its place in the trees; shorter ones all have one.
LEAST = {4: 4, 5: 8}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the two before it as one number; texts start after two spaces.  And the texts' bounds."""
    data, bounds = text_bytes(texts)
    now = LOWER[data].astype(np.int32)
    one, two = np.full_like(now, 32), np.full_like(now, 32)
    one[1:], two[2:] = now[:-1], now[:-2]
    starts = bounds[:-1][bounds[:-1] < len(now)]
    one[starts], two[starts] = 32, 32
    second = starts[np.isin(starts + 1, bounds, invert=True)] + 1
    two[second] = 32
    return two << 16 | one << 8 | now, bounds


def _longer(grams: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Each byte with the ``size`` - 1 before it as one number; -1 where the text has fewer."""
    now = (grams & 255).astype(np.int64)
    out = np.full(len(now), -1, dtype=np.int64)
    if len(now) >= size:
        out[size - 1:] = sum(now[i:len(now) - size + 1 + i] << 8 * (size - 1 - i) for i in range(size))
    for i in range(size - 1):
        early = bounds[:-1] + i
        out[early[early < bounds[1:]]] = -1
    return out


def byte_counts(labelled: DataFrame) -> DataFrame:
    """(lang, size, gram, n): how often each three to five bytes follow each other in the texts of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                grams, bounds = _trigrams(rows.column("text"))
                names = np.array(rows.column("lang").to_pylist(), dtype=object)
                of = np.repeat(names, np.diff(bounds))
                for size, found in ((3, grams), *((k, _longer(grams, bounds, k)) for k in LEAST)):
                    for name in sorted(set(names)):
                        gram, n = np.unique(found[(of == name) & (found >= 0)], return_counts=True)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([name] * len(gram), pa.string()), pa.array(np.full(len(gram), size, dtype=np.int32)),
                            pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "size", "gram", "n"])

    least = F.coalesce(*[F.when(F.col("size") == k, n) for k, n in LEAST.items()], F.lit(1))
    return (labelled.select("lang", "text").mapInArrow(run, "lang string, size int, gram long, n long")
            .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


@dataclass
class LongContexts:
    """Costs in bits of the frequent byte sequences of one length, and of escapes from their contexts.

    ``escape`` goes by the place of the context among the sequences one byte shorter, and ends with a 0 for none.
    """

    size: int
    grams: np.ndarray
    cost: np.ndarray
    escape: np.ndarray


@dataclass
class ContextModel:
    """Costs in bits: by known three-byte gram, and below that by escape and two-byte gram."""

    languages: list[str]
    grams: np.ndarray
    cost: np.ndarray
    escape: np.ndarray
    shorter: np.ndarray
    longer: list[LongContexts] = field(default_factory=list)

    @classmethod
    def fit(cls, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> ContextModel:
        grams = np.unique(np.concatenate([g for g, _ in counts])) if counts else np.zeros(0, dtype=np.int64)
        cost, escape, shorter = [], [], []
        for gram, n in counts:
            n = n.astype(np.float64)
            zero = np.bincount(gram & 255, weights=n, minlength=256)
            kinds, total = np.count_nonzero(zero), zero.sum()
            order0 = np.where(zero > 0, zero, kinds / 256) / (total + kinds)
            pairs = np.bincount(gram & 0xFFFF, weights=n, minlength=1 << 16).reshape(256, 256)
            order1 = _predict(pairs, order0[None, :]).ravel()
            context = np.bincount(gram >> 8, weights=n, minlength=1 << 16)
            followers = np.bincount(gram >> 8, minlength=1 << 16)
            leave = np.where(context > 0, followers / np.maximum(context + followers, 1), 1.0)
            p = leave[grams >> 8] * order1[grams & 0xFFFF]
            at = np.searchsorted(grams, gram)
            p[at] = n / (context + followers)[gram >> 8]
            cost.append(-np.log2(p))
            escape.append(-np.log2(leave))
            shorter.append(-np.log2(order1))
        pack = lambda x: np.stack(x, axis=1).astype(np.float32)
        return cls(languages, grams, pack(cost), pack(escape), pack(shorter))

    def deepen(self, size: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add the sequences of ``size`` bytes; counts go by language, sequences of one byte less are in the model."""
        grams = np.unique(np.concatenate([g for g, _ in counts]))
        n = np.zeros((len(grams), len(counts)))
        for i, (gram, seen) in enumerate(counts):
            n[np.searchsorted(grams, gram), i] = seen
        below = self.longer[-1].grams if self.longer else self.grams
        context = np.searchsorted(below, grams >> 8)
        total, kinds = np.zeros((len(below) + 1, len(counts))), np.zeros((len(below) + 1, len(counts)))
        np.add.at(total, context, n)
        np.add.at(kinds, context, n > 0)
        room = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0.0)
        # A sequence that only other languages know costs an escape and the byte in the shorter context.
        tail = [(grams >> 8 * (size - 1 - i)) & 255 for i in range(1, size)]
        lower = self._bits(np.stack(tail, axis=1).astype(np.uint8))
        cost = np.where(n > 0, -np.log2(np.maximum(n, 1) / room[context]), escape[context] + lower)
        self.longer.append(LongContexts(size, grams, cost.astype(np.float32), escape.astype(np.float32)))

    def _bits(self, sequences: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each row after the bytes before it."""
        width = sequences.shape[1]
        flat, bounds = sequences.ravel(), np.arange(len(sequences) + 1) * width
        now = flat.astype(np.int32).reshape(-1, width)
        grams = np.full(now.shape, 32 << 16 | 32 << 8, dtype=np.int32) | now
        grams[:, 1] = 32 << 16 | now[:, 0] << 8 | now[:, 1]
        grams[:, 2:] = now[:, :-2] << 16 | now[:, 1:-1] << 8 | now[:, 2:]
        return self.byte_costs(grams.ravel(), bounds, self.slots())[width - 1::width]

    def byte_costs(self, grams: np.ndarray, bounds: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Bits each language needs for each byte, given as :func:`_trigrams` does."""
        slot = slots[grams]
        bits = self.cost[slot]
        new = np.flatnonzero(slot < 0)
        bits[new] = self.escape[grams[new] >> 8] + self.shorter[grams[new] & 0xFFFF]
        for level in self.longer:
            sequence = _longer(grams, bounds, level.size)
            # Only a sequence whose context is in the tree can be in it.
            before = np.full(len(slot), -1, dtype=np.int64)
            before[1:] = slot[:-1]
            deep = np.flatnonzero((sequence >= 0) & (before >= 0))
            at = np.searchsorted(level.grams, sequence[deep])
            at[at == len(level.grams)] = 0
            known = level.grams[at] == sequence[deep] if len(level.grams) else np.zeros(len(deep), dtype=bool)
            bits[deep[~known]] += level.escape[before[deep[~known]]]
            bits[deep[known]] = level.cost[at[known]]
            slot = np.full(len(slot), -1, dtype=np.int64)
            slot[deep[known]] = at[known]
        return bits

    def slots(self) -> np.ndarray:
        table = np.full(1 << 24, -1, dtype=np.int32)
        table[self.grams] = np.arange(len(self.grams))
        return table

    def code_lengths(self, texts: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Bits each language needs for each text."""
        grams, bounds = _trigrams(texts)
        bits = self.byte_costs(grams, bounds, slots)
        out, some = np.zeros((len(texts), len(self.languages))), np.flatnonzero(np.diff(bounds))
        if len(some):
            out[some] = np.add.reduceat(bits, bounds[:-1][some], axis=0, dtype=np.float64)
        return out


def _predict(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of each column after each row: seen ones by count, others by escape times ``lower``."""
    total, kinds = counts.sum(axis=1, keepdims=True), np.count_nonzero(counts, axis=1)[:, None]
    room = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / room, np.where(total > 0, kinds / room, 1.0) * lower)


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextModel:
    """Fit on about ``per_language`` whole texts of each language (text, lang), chosen by the text's hash.

    The driver receives the counts of the byte sequences those texts hold.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return ContextModel([], np.zeros(0, dtype=np.int64), *[np.zeros((1, 0), dtype=np.float32)] * 3)
    pick = F.lit(False)
    for lang, part in shares.items():
        pick = pick | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000))
    counts = byte_counts(labelled.filter(pick)).toPandas()
    counts = counts.sort_values(["lang", "gram"])
    languages = sorted(counts["lang"].unique())
    of_size = lambda size: [(g["gram"].to_numpy(), g["n"].to_numpy()) for lang in languages for g in [counts[(counts["lang"] == lang) & (counts["size"] == size)]]]
    model = ContextModel.fit([str(k) for k in languages], of_size(3))
    for size in LEAST if languages else ():
        model.deepen(size, of_size(size))
    return model


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    seen = np.concatenate([[0], np.cumsum(_LETTER[data])])
    out = np.diff(seen[bounds]) > 0
    for i in np.flatnonzero(~out & (np.diff(bounds) > 0)):
        out[i] = any(c.isalpha() for c in texts[i].as_py())
    return out


def identify(docs: DataFrame, model: ContextModel, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its share of the total probability.

    Texts that are null or hold no letter are ``und`` with score 0, as are all texts if the model knows
    no language.  Equal code lengths go to the language first in order of name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = model.slots()
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows in blocks(batch, "text"):
                best, score = np.full(rows.num_rows, len(model.languages)), np.zeros(rows.num_rows)
                if model.languages:
                    bits = model.code_lengths(rows.column("text"), slots)
                    told = _has_letter(rows.column("text"))
                    best[told] = bits[told].argmin(axis=1)
                    ahead = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000))
                    score[told] = 1 / ahead[told].sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def id_bucket(id_col: str, n: int) -> Column:
    """Splits rows by the CRC-32 of their id as text; a null id is in bucket 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % n, F.lit(0))
