"""Periodic runs: stretches of text that repeat the same words over and over, found on grammar-compressed texts.

A block of texts is compressed by Re-Pair: frequent pairs of neighbouring symbols are replaced by new symbols,
until no pair stands twice; what is left of each text is then paired up in order.  Any run lies within some
smallest symbol and crosses the boundary between its two halves.  So each distinct symbol is searched once for
runs across its boundary; what it holds is copied to every place the symbol was derived at, and of nested finds
with one period the longest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import SPACED_WORDS, Words, blocks, mix, split_words, word_hashes

#: Fewest words in a run, and fewest repetitions of its period.
LEAST_WORDS, LEAST_TIMES = 24, 3

# Half of any run is so long that this many words next to the boundary are found again one period away.
_GRAM = 4
_BUCKETS = 20
_ODD = 0x9E3779B97F4A7C15


class _Texts:
    """Word hashes of a block with constant-time comparison of word ranges, and where four-word grams come again in their text."""

    def __init__(self, hashes: np.ndarray, text: np.ndarray):
        n = len(hashes)
        self.power, self.sums = np.full(n + 1, _ODD, dtype=np.uint64), np.zeros(n + 1, dtype=np.uint64)
        self.power[0] = 1
        self.power = np.cumprod(self.power, dtype=np.uint64)
        np.cumsum(hashes * self.power[:n], out=self.sums[1:])
        whole = text[_GRAM - 1:] == text[:max(n - _GRAM + 1, 0)]
        grams = mix(text.astype(np.uint64) + np.uint64(1))[:len(whole)]
        for i in range(_GRAM):
            grams = mix(grams ^ hashes[i:i + len(whole)])
        again = np.flatnonzero(whole & _shared_bucket(grams))
        _, group, count = np.unique(grams[again], return_inverse=True, return_counts=True)
        again, group = again[count[group] > 1], group[count[group] > 1]
        order = np.argsort(group * np.int64(n + 1) + again)
        self.places, self.ranks = again[order], (group * np.int64(n + 1) + again)[order]
        self.n, self.group = n, np.full(n + 1, -1, dtype=np.int64)
        self.group[again] = group

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from a and from b are equal, for b >= a."""
        return (self.sums[a + size] - self.sums[a]) * self.power[b - a] == self.sums[b + size] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and from b on, or before them, are equal; ``most`` at the most."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            size = (low + high + 1) // 2
            same = self.equal(a - size, b - size, size) if back else self.equal(a, b, size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low

    def twins(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(i, place) for every place in low[i]..high[i] with the same gram as at[i]."""
        some = np.flatnonzero((self.group[at] >= 0) & (low <= high))
        base = self.group[at[some]] * np.int64(self.n + 1)
        first, last = np.searchsorted(self.ranks, base + low[some]), np.searchsorted(self.ranks, base + high[some], side="right")
        which, place = _expand(first, last - first)
        return some[which], self.places[place]


def _shared_bucket(keys: np.ndarray) -> np.ndarray:
    """False for keys that surely stand once: a cheap test before sorting."""
    bucket = (keys >> np.uint64(64 - _BUCKETS)).astype(np.int64)
    return np.bincount(bucket, minlength=1 << _BUCKETS)[bucket] > 1


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers first[i] .. first[i] + count[i] - 1 of every i, beside i."""
    which = np.repeat(np.arange(len(first)), count)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]


def _repeated_pairs(symbols: np.ndarray, keys: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where to replace a pair: by falling count, so that no two of the pairs overlap."""
    same = np.concatenate([[False], symbols[1:] == symbols[:-1]])
    run = np.arange(len(symbols)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(symbols))))
    # In a row of equal symbols every second pair counts.
    at = np.flatnonzero(inside & ~(same[1:] & (run[:-1] % 2 == 1)))
    at = at[_shared_bucket(keys[at])]
    _, kind, count = np.unique(keys[at], return_inverse=True, return_counts=True)
    at, kind, count = (x[count[kind] > 1] for x in (at, kind, count[kind]))
    rank = np.zeros(len(symbols) + 1, dtype=np.int64)  # one place more, so the first pair's left neighbour is empty
    rank[at] = count * np.int64(len(symbols)) + kind + 1
    chosen = [at[:0]]
    while len(at):
        won = at[(rank[at] > rank[at - 1]) & (rank[at] > rank[at + 1])]
        chosen.append(won)
        rank[won - 1] = rank[won] = rank[won + 1] = 0
        at = at[rank[at] > 0]
    return np.sort(np.concatenate(chosen))


def _across(texts: _Texts, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, cut at its ends: (symbol, start, end, period)."""
    longest = (end - start) // LEAST_TIMES
    # The words after the middle come again one period later, or those before it one period earlier.
    after, place = texts.twins(middle, middle + 1, np.minimum(middle + longest, end - _GRAM))
    at, period = middle[after], place - middle[after]
    head = np.maximum(middle - _GRAM, 0)
    before, place = texts.twins(head, np.maximum(start, head - longest), np.where(middle - start > _GRAM, head - 1, -1))
    at, period = np.concatenate([at, place]), np.concatenate([period, head[before] - place])
    of = np.concatenate([after, before])
    left = texts.common(at, at + period, at - start[of], back=True)
    right = texts.common(at, at + period, end[of] - at - period)
    size = left + period + right
    good = size >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    return of[good], (at - left)[good], (at - left + size)[good], period[good]


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Drop finds inside another one with the same period, then finds whose words have a smaller period."""
    order = np.lexsort([-end, start, period])
    start, end, period = start[order], end[order], period[order]
    far = np.maximum.accumulate(end + period * np.int64(end.max(initial=0) + 1))
    keep = np.concatenate([[True], far[1:] > far[:-1]])[:len(start)]
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    keep = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[:len(start)]
    return start[keep], end[keep], period[keep]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run of a block's texts, in words of the block, by start and period."""
    text, symbols = words.text_of_word(), word_hashes(words)
    texts, start, frequent = _Texts(symbols, text), np.arange(len(symbols)), True
    found = [(start[:0],) * 3]
    while True:
        inside = text[start[1:]] == text[start[:-1]]
        if not inside.any():
            break
        keys = mix(mix(symbols[:-1]) + symbols[1:])
        at = _repeated_pairs(symbols, keys, inside) if frequent else start[:0]
        frequent = len(at) > 0
        if not frequent:
            place = np.arange(len(start)) - np.searchsorted(text[start], text[start])
            at = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        end = np.append(start[1:], len(text))
        # One place stands for all places of a symbol.
        _, one, kind = np.unique(keys[at], return_index=True, return_inverse=True)
        of, s, e, period = _across(texts, start[at[one]], start[at[one] + 1], end[at[one] + 1])
        if len(of):
            by_kind = np.argsort(kind, kind="stable")
            first = np.searchsorted(kind[by_kind], of)
            run, place = _expand(first, np.searchsorted(kind[by_kind], of, side="right") - first)
            shift = start[at[by_kind[place]]] - start[at[one[of[run]]]]
            found.append((s[run] + shift, e[run] + shift, period[run]))
        symbols = symbols.copy()
        symbols[at] = keys[at]
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, start = symbols[stays], start[stays]
    return _longest(*(np.concatenate(x) for x in zip(*found)))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row.

    A run is a stretch of words with smallest period p: words p apart are equal, it holds 24 words and three
    periods or more, and no neighbouring word continues it.  ``runs`` is an array of struct(start, length, period) in
    words, by start and period.  ``collapsed`` is the text with only the first period of every run left, one space
    between words.  Null and empty texts have no words and no runs.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), SPACED_WORDS)
                start, end, period = find_runs(words)
                of = np.searchsorted(words.first, start, side="right") - 1
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                gone = np.cumsum(edges)[:-1] > 0
                runs = pa.StructArray.from_arrays([pa.array(start - words.first[of]), pa.array(end - start), pa.array(period)], fields=list(run_type))
                bounds = pa.array(np.searchsorted(start, words.first).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(bounds, runs), _join(words, ~gone)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _join(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    size = np.where(kept, words.ends - words.starts + 1, 0)
    ends = np.concatenate([[0], np.cumsum(size)])
    which, source = _expand(words.starts[kept], size[kept])
    # Each word takes the byte after it along, which then becomes the space.
    out = np.append(words.data, 32).astype(np.uint8)[source]
    out[ends[1:][kept] - 1] = 32
    # The space before a text's first word belongs to the text before it: drop the last one of every text.
    bounds = ends[words.first]
    filled = np.flatnonzero(np.diff(bounds) > 0)
    out = np.delete(out, bounds[filled + 1] - 1)
    bounds = bounds - np.searchsorted(filled, np.arange(len(bounds)))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
