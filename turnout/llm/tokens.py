"""Token ids of many texts by a public tokenizer file, each distinct word encoded once.

For tokenizers that drop white space and never join letters with the comma, stop or mark that
follows them, encoding these pieces one by one gives the same ids as encoding the text.  Most words of a corpus repeat, so a block of
text costs one encoding per new word and one table look-up per word.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from turnout.llm.text import SPACED_WORDS, cut_words, range_hashes, split_words, text_bytes

#: Distinct words remembered by a worker before it starts afresh; about 60 bytes each.
MOST_WORDS = 2_000_000


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``; keeps the ids of words seen before.

    Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = special[0]
        self.special = [content for content, _ in special]
        self.lower = self.tokenizer.normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has: one call, special tokens as marks between words."""
        if any(s in w for w in words for s in self.special if "<" in w):
            found = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            return (np.array([i for ids in found for i in ids], dtype=np.uint32),
                    np.array([len(ids) for ids in found], dtype=np.int64))
        joined = self.tokenizer.encode_batch_fast([self.mark.join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, dtype=np.uint32)
        marks = np.flatnonzero(ids == self.mark_id)
        edges = np.concatenate([[-1], marks, [len(ids)]])
        return np.delete(ids, marks), np.diff(edges) - 1

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())]
        pools, lengths = [self.pool], []
        for i in range(0, len(words), 500):
            ids, n = self._encode_words(words[i:i + 500])
            pools.append(ids)
            lengths.append(n)
        length = np.concatenate(lengths)
        at = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate(pools)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at = np.concatenate([self.at, at])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end and the bounds between texts; null has no ids."""
        if (text_bytes(texts)[0] == ord("<")).any():  # special tokens count as they are written
            words = split_words(texts, SPACED_WORDS)
        else:
            words = cut_words(split_words(texts, SPACED_WORDS, lower=self.lower), b",.!?;:")
        if not len(words.starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        hashes = range_hashes(words.data, words.starts, words.ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MOST_WORDS:
            self._forget()
        slot = np.searchsorted(self.known, distinct)
        new = slot == len(self.known)
        new[~new] = self.known[slot[~new]] != distinct[~new]
        if new.any():
            self._learn(distinct[new], words.data, words.starts[example[new]], words.ends[example[new]])
            slot = np.searchsorted(self.known, distinct)
        slot = slot[which]
        length = self.length[slot]
        ends = np.cumsum(length)
        ids = self.pool[np.repeat(self.at[slot] - (ends - length), length) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[words.first]


def append_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, kept between batches and tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
