"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidate pairs come from anchor points.  A pair within four bits differs in at most two bits of
the lower half or at most one bit of the upper half.  In each half, the codewords of the perfect
[31,26] Hamming code are the anchors: every point lies within one bit of exactly one anchor, its
home.  Fingerprints are copied to every anchor within one bit plus the half's threshold, so each
pair meets at the home anchor of either, where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import broadcast_if_small, connected_components
from turnout.llm.text import SPACED_WORDS, blocks, split_words
from turnout.session import materialize

SHINGLE = 4
MAX_BITS = 4
HALF = (1 << 31) - 1


def _shingle_hashes(words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every ``size`` words joined by spaces, and the bounds between texts."""
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    # Words stay, the first separator after each becomes its one space.
    keep = inside.copy()
    keep[words.ends[words.ends < len(keep)]] = True
    line = np.where(inside, words.data, np.uint8(32))[keep].tobytes()
    place = np.concatenate([[0], np.cumsum(keep)])
    n = words.counts
    shingles = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], shingles)
    last = np.minimum(first + size, np.repeat(words.first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    found = [digest(line[s:e], 42) for s, e in zip(place[words.starts[first]].tolist(), (place[words.ends[last] - 1] + 1).tolist())]
    return np.array(found, dtype=np.uint64), bounds


def fingerprints_of(texts: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 if it is set in over half of the text's shingle hashes."""
    hashes, bounds = _shingle_hashes(split_words(texts, SPACED_WORDS, lower=True), size)
    out, n = np.zeros(len(texts), dtype=np.uint64), np.diff(bounds)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[:-1][some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > n[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, size: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) for every row; a text without words has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, text_col):
                fp = fingerprints_of(rows.column(text_col), size).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(fp)], names=["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col)).mapInArrow(run, "doc_id long, fp long")


def _syndrome(points: np.ndarray) -> np.ndarray:
    """XOR of the numbers (1 to 31) of the set bits: names the one bit to flip to reach the home anchor."""
    out = np.zeros(len(points), dtype=np.int64)
    for bit in range(31):
        out ^= ((points >> bit) & 1) * (bit + 1)
    return out


def _steps(reach: int) -> np.ndarray:
    """By syndrome, what to flip to reach each anchor within ``reach`` bits; short rows end in -1."""
    flips = np.array([sum(1 << b for b in c) for r in range(reach + 1) for c in combinations(range(31), r)], dtype=np.int64)
    by = _syndrome(flips)
    out = np.full((32, np.bincount(by).max()), -1, dtype=np.int64)
    for s in range(32):
        out[s, :(by == s).sum()] = flips[by == s]
    return out


def _at_anchors(points: DataFrame) -> DataFrame:
    """Copy fingerprints to the anchors of both halves: (anchor, fp, home)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = [(0, _steps(1 + 2)), (32, _steps(1 + 1))]
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                fp = batch.column(0).slice(start, 2000).to_numpy(zero_copy_only=False)
                for shift, steps in reach:
                    half = (fp >> shift) & HALF
                    point, step = np.nonzero(steps[_syndrome(half)] >= 0)
                    flip = steps[_syndrome(half)][point, step]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((half[point] ^ flip) | (shift << 32)), pa.array(fp[point]), pa.array((flip & (flip - 1)) == 0)],
                        names=["anchor", "fp", "home"])

    return points.select("fp").mapInArrow(run, "anchor long, fp long, home boolean")


def _link_group(fp: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare an anchor's home points with all its points; tie each point to the smallest of its part of the group."""
    label, bits = np.arange(len(fp)), fp.view(np.uint64)
    for h in np.flatnonzero(home):
        met = np.unique(label[np.bitwise_count(bits ^ bits[h]) <= most])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    tied = np.flatnonzero(label != np.arange(len(fp)))
    return fp[tied], fp[label[tied]]


def _links(at_anchors: DataFrame, most: int) -> DataFrame:
    """Links within ``most`` bits found at the anchors: at most one per point and anchor."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of whole anchors, which may stretch over several batches."""
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = np.searchsorted(rows[0], rows[0][-1])
            if last or (held and held[-1][0][-1] != rows[0][0]):
                yield tuple(np.concatenate(x) for x in zip(*held, tuple(c[:last] for c in rows)))
                held = []
            held.append(tuple(c[last:] for c in rows))
        if held:
            yield tuple(np.concatenate(x) for x in zip(*held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, fp, home in groups(batches):
            if not len(anchor):
                continue
            first = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
            size = np.diff(np.append(first, len(anchor)))
            found = [_link_group(fp[s:s + n], home[s:s + n], most) for s, n in
                     zip(first[(size > 1) & np.logical_or.reduceat(home, first)], size[(size > 1) & np.logical_or.reduceat(home, first)])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return (at_anchors.repartition("anchor").sortWithinPartitions("anchor", "fp").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, most: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most`` (up to 4) bits.

    Returns doc_id, fp and component_id, the smallest id in the group.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows without an id get the group's smallest id
    too, or null if no row of the group has one.  Repeated rows give one result each.
    """
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the anchors find pairs within 0 to {MAX_BITS} bits, not {most}")
    marked = materialize(fingerprints(docs, size, id_col, text_col))
    points = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(_links(_at_anchors(points), most).distinct())
    rooted = materialize(points.join(roots, points.fp == roots.node, "left")
                         .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    ids = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    component = materialize(rooted.join(broadcast_if_small(ids), "root").select("fp", "component_id"))
    return marked.join(broadcast_if_small(component), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, most: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest doc_id; rows without an id come last."""
    # Rows are told apart by id and text, as ids may be missing or repeated.
    keyed = docs.select(F.struct(*docs.columns).alias("__row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    groups = materialize(near_duplicates(keyed, size, most, id_col="key").groupBy("component_id", F.col("doc_id").alias("key"))
                         .agg(F.count(F.lit(1)).alias("n")))
    crowded = materialize(groups.groupBy("component_id").agg(F.sum("n").alias("rows")).filter("rows > 1").select("component_id"))
    members = materialize(groups.join(broadcast_if_small(crowded), "component_id", "left_semi"))
    first = (keyed.select("key", "doc_id").join(broadcast_if_small(members), "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first")).select(F.col("first.key").alias("key")))
    first = materialize(first)
    # What stays of a group is taken out with it and put back once, as it may have copies.
    copied = materialize(members.filter("n > 1").join(first, "key", "left_semi").select("key"))
    gone = materialize(members.select("key").join(first, "key", "left_anti").union(copied))
    left = keyed.join(broadcast_if_small(gone), "key", "left_anti").select("__row")
    once = keyed.join(broadcast_if_small(copied), "key", "left_semi").dropDuplicates(["key"]).select("__row")
    return left.union(once).select("__row.*")
