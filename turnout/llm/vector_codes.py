"""Product-quantised vectors: short codes in place of embeddings, with codebooks fitted in whole numbers.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry in the
codebook of its position.  Codebooks are improved by Lloyd's rounds.  Each part keeps its entry and exact
distance between rounds: where that entry hasn't moved, only the moved entries can have come nearer, so only
those are compared; the other parts look at the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import remove_table
from turnout.session import fresh_folder

#: Scaled components stay below this, so squared distances fit 64 bits.
LARGEST = 1 << 28

_STATE = "values array<int>, entry array<smallint>, distance array<bigint>"


@dataclass
class Codebooks:
    """``entries[p]`` holds the codebook of part ``p``, one row per entry; ``moved`` tells which ones the last round changed."""

    entries: np.ndarray
    moved: np.ndarray


def _whole_numbers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest(values: np.ndarray, books: Codebooks, entry: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and its squared distance; equal distances go to the lower index.

    ``values`` is (vectors, parts, width); ``entry`` and ``distance`` are those of the round before.
    """
    entry, distance = entry.copy(), distance.copy()
    for part, (book, moved) in enumerate(zip(books.entries, books.moved)):
        fixed = ~moved[entry[:, part]]
        for rows, tried in ((np.flatnonzero(fixed), np.flatnonzero(moved)), (np.flatnonzero(~fixed), np.arange(len(book)))):
            if not len(rows) or not len(tried):
                continue
            gaps = np.stack([((values[rows, part] - book[e]) ** 2).sum(axis=1) for e in tried], axis=1)
            best = gaps.argmin(axis=1)
            gap, found = gaps[np.arange(len(rows)), best], tried[best]
            old, held = distance[rows, part], entry[rows, part]
            take = ~fixed[rows] | (gap < old) | ((gap == old) & (found < held))
            entry[rows, part] = np.where(take, found, held)
            distance[rows, part] = np.where(take, gap, old)
    return entry, distance


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width).astype(np.int64)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _assign(state: DataFrame, books: Codebooks) -> DataFrame:
    parts, _, width = books.entries.shape
    others = [f for f in state.schema.fields if f.name not in ("values", "entry", "distance")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch, "values", parts * width).reshape(-1, parts, width)
            entry, distance = nearest(values, books, _matrix(batch, "entry", parts), _matrix(batch, "distance", parts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), batch.column("values"), _lists(entry, pa.int16()), _lists(distance, pa.int64())],
                names=[*(f.name for f in others), "values", "entry", "distance"])

    return state.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), _STATE]))


def _sums(state: DataFrame, books: Codebooks) -> DataFrame:
    """(part, entry, n, total): how many parts chose each entry, and their sum by component."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            values, entry = _matrix(batch, "values", parts * width).reshape(-1, parts, width), _matrix(batch, "entry", parts)
            for part in range(parts):
                n[part] += np.bincount(entry[:, part], minlength=entries)
                np.add.at(total[part], entry[:, part], values[:, part])
        part, chosen = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(chosen), pa.array(n[part, chosen]), _lists(total[part, chosen], pa.int64())],
                                         names=["part", "entry", "n", "total"])

    found = state.select("values", "entry").mapInArrow(run, "part long, entry long, n long, total array<bigint>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))


def _improve(state: DataFrame, books: Codebooks) -> Codebooks:
    """Move every used entry to the floored mean of its parts; one small row per entry reaches the driver."""
    entries = books.entries.copy()
    for row in _sums(state, books).collect():
        entries[row["part"], row["entry"]] = np.array(row["total"], dtype=np.int64) // row["n"]
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def compress_vectors(vectors: DataFrame, vector_col: str, id_col: str, keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks on all vectors and return (codes, codebooks).

    Codes have the id, the columns in ``keep``, ``entry`` (chosen index per part) and ``distance`` (squared
    distance per part, in units of 1 / scale).  Codebooks are an array (part, entry, component).  They start as the
    parts of the vectors with the smallest ids; with fewer vectors than entries they are shorter.

    Vectors that are null or hold null or non-finite components are left out.  Repeated rows count as often as
    they stand.  Without any vector, codes and codebooks are empty.  All vectors need the same length, a multiple of
    ``parts``, and scaled components below 2**28; otherwise the job stops with an error.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(vector_col).alias("vector"))
              .filter(F.col("vector").isNotNull() & _finite(F.col("vector"))))
    exact = usable.withColumn("values", _whole_numbers(F.col("vector"), scale))
    start = exact.orderBy(F.col("id").asc_nulls_last(), "values").select("values").limit(entries).collect()
    length = len(start[0]["values"]) if start else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    fits = (F.size("values") == length) & F.forall("values", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("values").cast("array<int>")).otherwise(F.raise_error(F.lit(
        f"a vector has another length than {length}, or components too large to code")).cast("array<int>"))
    state = exact.select("id", *[f"kept_{i}" for i in range(len(keep))], checked.alias("values"),
                         F.array_repeat(F.lit(0).cast("smallint"), parts).alias("entry"), F.array_repeat(F.lit(0).cast("bigint"), parts).alias("distance"))
    first = np.array([r["values"] for r in start], dtype=np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    books = Codebooks(first, np.ones(first.shape[:2], dtype=bool))
    folder, written = fresh_folder(spark, "vector-codes"), None
    for i in range(rounds + 1 if start else 0):
        path = f"{folder}/{i}"
        _assign(state, books).write.parquet(path)
        state = spark.read.parquet(path)
        if written:
            remove_table(spark, written)
        written = path
        if i == rounds:
            break
        books = _improve(state, books)
        if not books.moved.any():
            break
    codes = state.select(F.col("id").alias(id_col), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "entry", "distance")
    return codes, books.entries
