"""Hashes of word ranges."""

import tracemalloc

import numpy as np

from turnout.llm import text


def test_range_hashes_take_little_memory():
    values = np.arange(1 << 20, dtype=np.uint64).astype(np.uint8)
    starts, ends = np.array([0, 256, 5]), np.array([200, 456, 5])
    text.range_hashes(values, starts, ends)  # builds the tables that are kept
    tracemalloc.start()
    first, again, _ = text.range_hashes(values, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first == again and peak < 12 * len(values)
