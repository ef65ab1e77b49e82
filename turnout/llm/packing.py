"""Pack tokenised documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm: a solution is a set of filled sequences; crossover takes over whole
well-filled sequences of the other parent, drops the sequences that now hold a document twice, and
places the displaced documents by best fit.  Pieces are dealt into blocks of bounded size, several
islands evolve every block side by side, and the islands' best solutions migrate to all islands
of the block between rounds.  What the blocks leave in poorly filled sequences is packed again in
new blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text import blocks
from turnout.llm.tokens import append_end, encoder
from turnout.session import materialize

#: Pieces packed together; a block leaves about one sequence partly filled.
BLOCK_PIECES = 4096
ISLANDS = 3
ROUNDS = 2
GENERATIONS = 6
POPULATION = 4


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``most`` tokens.

    Returns doc_id, piece, start, length, ids_crc32.  A null text is empty: one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for rows in blocks(batch, text_col):
                tokens, bounds = append_end(*words.encode(rows.column(text_col)), end_id)
                lengths = np.diff(bounds)
                n = -(-lengths // most)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * most
                length = np.minimum(np.repeat(lengths, n) - start, most)
                at = np.repeat(bounds[:-1], n) + start
                raw = tokens.astype("<u4")
                crc = [zlib.crc32(raw[s:e]) for s, e in zip(at, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_col).take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


class _Fill:
    """Sequences by free room; ``place`` puts a length where the least room stays."""

    def __init__(self, room: int):
        self.room, self.by_room, self.open = room, [[] for _ in range(room + 1)], 0
        self.bins: list[list[int]] = []

    def add_bin(self, items: list[int], free: int) -> None:
        self.bins.append(items)
        self.by_room[free].append(len(self.bins) - 1)
        self.open |= 1 << free

    def place(self, item: int, length: int) -> None:
        fitting = self.open >> length
        if not fitting:
            self.add_bin([item], self.room - length)
            return
        free = length + (fitting & -fitting).bit_length() - 1
        at = self.by_room[free].pop()
        if not self.by_room[free]:
            self.open &= ~(1 << free)
        self.bins[at].append(item)
        self.by_room[free - length].append(at)
        self.open |= 1 << (free - length)


def _assign(bins: list[list[int]], n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.int32)
    for b, items in enumerate(bins):
        out[items] = b
    return out


def _fitness(assignment: np.ndarray, lengths: np.ndarray, room: int) -> float:
    """Fewer sequences first, then the mean of squared fills, which favours full ones."""
    fill = np.bincount(assignment, weights=lengths) / room
    return float((fill ** 2).sum() / len(fill) - len(fill))


def _best_fit(lengths: np.ndarray, order: np.ndarray, room: int) -> np.ndarray:
    fill = _Fill(room)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fill.place(item, length)
    return _assign(fill.bins, len(lengths))


def _cross(mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, room: int, rng: np.random.Generator) -> np.ndarray:
    """Inject the father's well-filled sequences, drop the mother's that share a document, best-fit the rest."""
    fills = np.bincount(father, weights=lengths)
    well = np.flatnonzero(fills >= np.median(fills))
    taken = np.isin(father, rng.choice(well, size=max(1, len(well) // 2), replace=False))
    fill = _Fill(room)
    broken = np.zeros(mother.max() + 1, dtype=bool)
    broken[mother[taken]] = True
    loose = ~taken & broken[mother]
    for parent, mine in ((father, taken), (mother, ~taken & ~loose)):
        items = np.flatnonzero(mine)
        items = items[np.argsort(parent[items], kind="stable")]
        for group in np.split(items, np.flatnonzero(np.diff(parent[items])) + 1):
            if len(group):
                fill.add_bin(group.tolist(), room - int(lengths[group].sum()))
    rest = np.flatnonzero(loose)
    for item in rest[np.argsort(-lengths[rest], kind="stable")].tolist():
        fill.place(item, int(lengths[item]))
    return _assign(fill.bins, len(mother))


def evolve(lengths: np.ndarray, room: int, seed: int, elites: list[np.ndarray]) -> np.ndarray:
    """One island's round over a block: its best assignment of pieces to sequences.

    Ends early once no solution can have fewer sequences: their number equals the total length over
    the room, rounded up.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // room)
    people = list(elites)
    while len(people) < POPULATION:
        blur = rng.normal(0, 0.02 * len(people) * room, len(lengths)) if people else 0
        people.append(_best_fit(lengths, np.argsort(-(lengths + blur), kind="stable"), room))
        if people[-1].max() + 1 == least:
            return people[-1]
    score = [_fitness(p, lengths, room) for p in people]
    for _ in range(GENERATIONS * POPULATION):
        mother, father = rng.choice(len(people), size=2, replace=False)
        child = _cross(people[mother], people[father], lengths, room, rng)
        value, worst = _fitness(child, lengths, room), int(np.argmin(score))
        if value > score[worst]:
            people[worst], score[worst] = child, value
        if max(score) > -least:
            break
    return people[int(np.argmax(score))]


def _pack_blocks(pieces: DataFrame, room: int, n_pieces: int, seed: int) -> DataFrame:
    """Deal pieces into blocks, evolve each on several islands, and return the pieces with ``block``, ``bin`` and ``offset``."""
    n_blocks = max(1, -(-n_pieces // BLOCK_PIECES))

    @F.pandas_udf("array<int>")
    def island(lengths: pd.Series, block: pd.Series, number: pd.Series, elites: pd.Series) -> pd.Series:
        return pd.Series([evolve(np.asarray(size, dtype=np.int64), room, seed + 7919 * int(b) + int(k),
                                 [np.asarray(e) for e in best])
                          for size, b, k, best in zip(lengths, block, number, elites)])

    row = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    # Numbered rows deal copies of a row apart as well as different rows.
    dealt = (pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(n_blocks)))
             .groupBy("block").agg(F.collect_list(row).alias("rows")))
    state = materialize(dealt.withColumn("elites", F.array().cast("array<array<int>>")))
    for turn in range(ROUNDS):
        islands = (state.select("block", F.col("rows.length").alias("lengths"), "elites",
                                F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
                   .repartition(int(state.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block", "island"))
        best = (islands.select("block", island("lengths", "block", F.col("island") + turn * ISLANDS, "elites").alias("found"))
                .groupBy("block").agg(F.array_sort(F.collect_list(
                    F.struct(F.array_max("found").alias("last"), "found"))).alias("found")))
        state = materialize(state.drop("elites").join(best, "block").select(
            "block", "rows", F.col("found.found").alias("elites")))
    placed = state.select("block", F.explode(F.arrays_zip(F.col("rows").alias("row"), F.col("elites")[0].alias("bin"))).alias("x"))
    return placed.select("block", F.col("x.bin").alias("bin"), "x.row.*")


def pack_pieces(pieces: DataFrame, room: int) -> DataFrame:
    """Assign pieces of 1 to ``room`` tokens to sequences: adds sequence_id and offset.

    ``pieces`` is stored, as :func:`pack_documents` passes it.  No order of equal pieces matters, so
    ties need no rule; an empty table gives an empty table.
    """
    from pyspark.sql import Window

    first = _pack_blocks(pieces, room, pieces.count(), seed=1)
    by_bin = Window.partitionBy("block", "bin")
    filled = materialize(first.withColumn("fill", F.sum("length").over(by_bin)))
    loose = materialize(filled.filter(F.col("fill") < room * 0.98).drop("block", "bin", "fill"))
    second = _pack_blocks(loose, room, loose.count(), seed=2)
    kept = filled.filter(F.col("fill") >= room * 0.98).drop("fill")
    both = kept.withColumn("pass", F.lit(0)).unionByName(second.withColumn("pass", F.lit(1)))
    # block and bin stay below 2**31 each way; the pass is the lowest bit.
    numbered = both.withColumn("sequence_id", (F.col("block") * F.lit(BLOCK_PIECES * 8) + F.col("bin")) * 2 + F.col("pass"))
    in_order = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "ids_crc32")
    before = F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", before.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, room: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``room`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Only documents
    longer than ``room`` are cut.  Null texts are empty documents, rows that repeat an id are packed
    each on its own, other columns are ignored.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer, end_id, room)), room)
