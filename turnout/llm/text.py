"""Words and word-sequence hashes of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Every word definition used by the corpus jobs can be told from single bytes (bytes from 0x80 up
belong to words), so a word is a run of marked bytes and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made for them take about thirty times as much memory.
BLOCK_BYTES = 2 << 20

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def _marked(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are what stands between white space.
SPACED_WORDS = _marked(WHITESPACE)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALNUM_WORDS = _marked(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Each byte with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a block of texts: byte ranges in ``data``; text ``t`` holds words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the bounds between them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batch: pa.RecordBatch, column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take ``most_bytes`` together, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def split_words(texts: pa.Array, marked: np.ndarray, lower: bool = False) -> Words:
    """Find the words of all texts; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = marked[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def cut_words(words: Words, marks: bytes) -> Words:
    """Cut words where one of ``marks`` follows an ASCII letter."""
    data, letter = words.data, np.zeros(256, dtype=bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    cuts = np.flatnonzero(~_marked(marks)[data[1:]] & letter[data[:-1]]) + 1
    cuts = cuts[~np.isin(cuts, words.starts, assume_unique=True)] if len(cuts) else cuts
    starts = np.sort(np.concatenate([words.starts, cuts]))
    ends = np.sort(np.concatenate([words.ends, cuts]))
    extra = np.searchsorted(cuts, np.append(words.starts, len(data)))
    return Words(data, starts, ends, words.first + extra[words.first])


_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64, out=out)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(10, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many ranges, equal for equal content wherever it stands.

    Prefix sums of ``value * step**position`` modulo 2**64 give each range in constant time.
    """
    n = len(values)
    # Worked out in place: each further array would take eight bytes per value.
    sums = np.zeros(n + 1, dtype=np.uint64)
    terms = sums[1:]
    terms[:] = values
    terms += np.uint64(1)
    terms *= _power_table(_STEP, n)[:n]
    np.cumsum(terms, out=terms)
    raw = (sums[ends] - sums[starts]) * _power_table(_STEP_BACK, n)[starts]
    return mix(raw ^ (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return range_hashes(words.data, words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words; grams that span two texts are included, mask them."""
    at = np.arange(max(0, len(hashes) - length + 1))
    return range_hashes(hashes, at, at + length)


def room_after(words: Words) -> np.ndarray:
    """For each word, how many words its text holds from there on."""
    return np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
