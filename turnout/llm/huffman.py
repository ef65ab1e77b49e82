"""Canonical length-limited Huffman codes for token ids, encoded and decoded as whole arrays."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Tokens between two bit-offset checkpoints.
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes longer than {max_bits} bits")
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, kinds = leaves, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        kinds.append(by_weight < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(kinds):
        leaf_count = int(is_leaf[:take].sum())
        lengths[:leaf_count] += 1
        take = 2 * (take - leaf_count)
    out = np.zeros(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Codes from lengths alone: shorter codes first, equal lengths by ascending id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint64)
        self.max_bits = int(self.lengths.max()) if len(ids) else 1
        room = np.uint64(1) << (np.uint64(self.max_bits) - self.lengths)
        left_aligned = np.cumsum(room) - room
        top = int(self.ids.max()) + 1 if len(ids) else 1
        self.code_of, self.length_of = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.uint64)
        self.code_of[self.ids] = left_aligned >> (np.uint64(self.max_bits) - self.lengths)
        self.length_of[self.ids] = self.lengths
        # One entry for each value of the next max_bits bits.
        self.symbols = np.repeat(self.ids, room.astype(np.int64))
        self.steps = np.repeat(self.lengths.astype(np.uint8), room.astype(np.int64))

    def encode(self, ids: np.ndarray, stride: int = STRIDE) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` end to end, first bit highest, and the bit offset of every ``stride``-th id."""
        length = self.length_of[ids]
        ends = np.cumsum(length)
        starts = ends - length
        total = int(ends[-1]) if len(ids) else 0
        out = np.zeros(total // 64 + 2, dtype=np.uint64)
        # A code touches the 64-bit word it starts in and perhaps the next one.
        word, used = starts >> np.uint64(6), (starts & np.uint64(63)) + length
        over = used > 64
        shifted = np.where(over, self.code_of[ids] >> np.where(over, used - np.uint64(64), np.uint64(0)),
                           self.code_of[ids] << np.where(over, np.uint64(0), np.uint64(64) - used))
        if total:
            first = np.flatnonzero(np.diff(word, prepend=np.uint64(2**63)))
            out[word[first]] = np.bitwise_or.reduceat(shifted, first)
            spill = np.flatnonzero(over)
            out[word[spill] + np.uint64(1)] |= self.code_of[ids[spill]] << (np.uint64(128) - used[spill])
        return out.astype(">u8").tobytes()[:(total + 7) // 8], starts[::stride].astype(np.int64)

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int, stride: int = STRIDE) -> np.ndarray:
        """The ``n`` ids in ``payload``: all stretches between checkpoints advance together, an id at a time."""
        data = np.frombuffer(payload + b"\0" * 8, dtype=np.uint8).astype(np.uint64)
        # The 32 bits from each byte on; the next code lies in them whatever its bit offset.
        ahead = (data[:-4] << np.uint64(24)) | (data[1:-3] << np.uint64(16)) | (data[2:-2] << np.uint64(8)) | data[3:-1]
        out = np.zeros((len(checkpoints), stride), dtype=np.uint32)
        at = checkpoints.astype(np.int64)
        mask = np.int64((1 << self.max_bits) - 1)
        last = len(ahead) - 1
        for i in range(min(stride, n)):
            window = ahead[np.minimum(at >> 3, last)].astype(np.int64)
            entry = (window >> (32 - self.max_bits - (at & 7))) & mask
            out[:, i] = self.symbols[np.minimum(entry, len(self.symbols) - 1)]
            at = at + self.steps[np.minimum(entry, len(self.steps) - 1)]
        return out.reshape(-1)[:n]
