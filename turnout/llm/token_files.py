"""A corpus as token files: ids under one Huffman code, in blocks that can be read by themselves.

The files are Parquet, so that any storage Spark can reach will do.  Folder ``codebook`` holds the
code length of each id, ``blocks`` one row per block of whole documents:

- ``part``, ``part_start``: the stretch of the id range the block belongs to, and how many ids stand before the block there
- ``doc_ids``, ``lengths``: the block's documents in order, with their number of ids
- ``checkpoints``: the bit offset of every 256th id in ``payload``
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.llm.components import remove_table
from turnout.llm.huffman import Codebook, code_lengths
from turnout.llm.text import blocks
from turnout.llm.tokens import append_end, encoder

BLOCKS = ("part int, part_start long, doc_ids array<long>, lengths array<long>, "
          "checkpoints array<long>, payload binary")


def _encode(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, low, high): each document's ids and ``end_id``, as little-endian numbers of their lower and upper 16 bits.

    Few vocabularies need the upper half, which is all zeros then and takes no room on disk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for rows in blocks(batch, "text"):
                tokens, bounds = append_end(*words.encode(rows.column("text")), end_id)
                offsets = pa.py_buffer((2 * bounds).astype(np.int64))
                half = lambda x: pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows.num_rows, [None, offsets, pa.py_buffer(x.astype("<u2"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("id"), half(tokens & 0xFFFF), half(tokens >> 16)], names=["id", "low", "high"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, low binary, high binary")


def _stored_ids(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block of encoded documents end to end, and the bounds between documents."""
    halves = []
    for name in ("low", "high"):
        part = rows.column(name).cast(pa.large_binary())
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        # Every document has an end id, so only a block without documents has no data.
        halves.append(np.frombuffer(data.slice(bounds[0], bounds[-1] - bounds[0]), dtype="<u2").astype(np.uint32) if len(part) else np.zeros(0, dtype=np.uint32))
    return halves[0] | halves[1] << np.uint32(16), (bounds - bounds[0]) // 2


def id_counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs in the encoded documents: (id, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            n = np.bincount(_stored_ids(batch)[0], minlength=len(total))
            n[:len(total)] += total
            total = n
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return encoded.select("low", "high").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's ids and ``end_id`` to new files under ``path``, in ascending ``id_col`` order.

    Null texts are empty, null ids come first, rows that repeat an id follow each other, and an
    empty table gives files without rows.  Other columns are left out.  Texts are tokenised once: their
    plain ids are stored until the code is known.  The only data that reaches the driver is the count of each
    vocabulary entry.
    """
    spark, plain = docs.sparkSession, f"{path}/plain"
    _encode(docs, tokenizer, end_id, id_col, text_col).write.parquet(plain)
    encoded = spark.read.parquet(plain)
    counts = id_counts(encoded).toPandas().sort_values("id")
    ids = counts["id"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts["n"].to_numpy(dtype=np.float64))
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(ids, lengths)], "id long, bits int") \
        .coalesce(1).write.parquet(f"{path}/codebook")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, before = Codebook(ids, lengths), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows in blocks(batch, "low"):
                tokens, bounds = _stored_ids(rows)
                payload, checkpoints = book.encode(tokens)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "part_start": before, "doc_ids": rows.column("id").to_pylist(),
                    "lengths": np.diff(bounds), "checkpoints": checkpoints, "payload": payload}], schema=schema)
                before += len(tokens)

    schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())),
                        ("payload", pa.binary())])
    (encoded.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
     .sortWithinPartitions("id").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks"))
    remove_table(spark, plain)


def _codebook(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    return book["id"].to_numpy(dtype=np.int64), book["bits"].to_numpy(dtype=np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the files: doc_id, start (ids of all documents before it) and its token ids."""
    return _read(spark, path, "tokens array<long>", pa.list_(pa.int64()), lambda ids: ids)


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens, and ids_crc32 over its little-endian 32-bit ids."""
    return _read(spark, path, "ids_crc32 long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, field: str, kind: pa.DataType, value) -> DataFrame:
    ids, bits = _codebook(spark, path)
    name = field.split()[0]
    stored = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, bits)
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch.column(c)[row]
                lengths = get("lengths").values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                tokens = book.decode(get("payload").as_py(), get("checkpoints").values.to_numpy(zero_copy_only=False),
                                     int(ends[-1]))
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), get("part").as_py(), dtype=np.int32)), get("doc_ids").values,
                    pa.array(starts + get("part_start").as_py()), pa.array(lengths),
                    pa.array([value(tokens[s:e]) for s, e in zip(starts, ends)], kind)],
                    names=["part", "doc_id", "start_in_part", "n_tokens", name])

    read = stored.mapInArrow(decode, f"part int, doc_id long, start_in_part long, n_tokens long, {field}")
    # One row for each stretch of the id range, so this running sum stays small.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return read.join(before, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                                            "n_tokens", name)
