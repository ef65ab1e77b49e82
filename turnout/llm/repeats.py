"""Remove long passages that occur more than once in a corpus.

A passage of ``WINDOW`` words is a repeat if the same words start anywhere else.  Anchors, shorter
word runs, are hashed only where the word's position modulo a period lies in a difference cover: for
any two positions, some shift below the period brings both onto the cover.  Two equal windows
therefore share an anchor at the same place inside.  Only windows that hold a repeated anchor are
then hashed in full, which settles exactly which of them repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.components import broadcast_if_small
from turnout.llm.text import SPACED_WORDS, blocks, gram_hashes, mix, room_after, split_words, word_hashes
from turnout.session import materialize

WINDOW = 35
#: A perfect difference set: every shift modulo 21 is the difference of two of its members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _spread_known(hashes: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settle repeats inside a block: marks them, and gives all but the first a hash of its own.

    So a passage that very many documents share sends one row per block to its group, not one per document.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    known, later = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    known[order[1:]] |= same
    known[order[:-1]] |= same
    later[order[1:]] = same
    return np.where(later, mix(hashes ^ mix(salt)), hashes), known


def _rows(keys: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    spread, known = _spread_known(hashes, keys.view(np.uint64) + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pa.RecordBatch.from_arrays([pa.array(spread.view(np.int64)), pa.array(keys), pa.array(at.astype(np.int32)),
                                       pa.array(known)], names=["hash", "key", "at", "known"])


#: What every pass over the texts reads.
PLACED = ("doc_id", "key", "text")
HASHED = "hash long, key long, at int, known boolean"


def _repeated(hashed: DataFrame) -> DataFrame:
    """Positions of the hashes that occur twice or more, gathered per document: (key, places)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    return (hashed.withColumn("n", n).filter("known or n > 1").groupBy("key").agg(F.collect_list("at").alias("places")))


def _hash_anchors(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covered = np.isin(np.arange(PERIOD), COVER)
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), SPACED_WORDS)
                grams = gram_hashes(word_hashes(words), length)
                at = np.arange(len(grams)) - np.repeat(words.first[:-1], words.counts)[:len(grams)]
                take = np.flatnonzero((room_after(words)[:len(grams)] >= length) & covered[at % PERIOD])
                keys = rows.column("key").to_numpy(zero_copy_only=False)
                yield _rows(keys[words.text_of_word()[take]], at[take], grams[take])

    return texts.select(*PLACED).mapInArrow(run, HASHED)


def _places(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All places of the block and the number of the text each belongs to."""
    lists = rows.column("places")
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _cover(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks the ``n`` places that lie in ``start : start + length`` for any of ``starts``."""
    edges = np.zeros(n + length + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:n] > 0


def _hash_windows(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Full hashes of the windows that hold an anchor at ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), SPACED_WORDS)
                grams = gram_hashes(word_hashes(words), window)
                places, text = _places(rows)
                lead = window - length
                # A window from s on holds the anchor at p if s <= p <= s + lead.
                near = _cover(len(words.starts) + lead, words.first[text] + places, lead + 1)[lead:len(grams) + lead]
                take = np.flatnonzero(near & (room_after(words)[:len(grams)] >= window))
                of = words.text_of_word()[take]
                keys = rows.column("key").to_numpy(zero_copy_only=False)
                yield _rows(keys[of], take - words.first[of], grams[take])

    return texts.select(*PLACED, "places").mapInArrow(run, HASHED)


def _cut(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), SPACED_WORDS)
                places, text = _places(rows)
                gone = _cover(len(words.starts), words.first[text] + places, window)
                whole = rows.column("copied").to_numpy(zero_copy_only=False).astype(bool) & (words.counts >= window)
                gone |= np.repeat(whole, words.counts)
                raw, kept = words.data.tobytes(), []
                pairs = list(zip(words.starts.tolist(), words.ends.tolist(), gone.tolist()))
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    kept.append(b" ".join([raw[s:e] for s, e, out in pairs[a:b] if not out]).decode())
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(words.counts), pa.array(np.diff(removed))],
                    names=["doc_id", "kept_text", "n_words", "n_removed"])

    return texts.select(*PLACED, "places", "copied").mapInArrow(
        run, "doc_id long, kept_text string, n_words long, n_removed long")


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a ``window``-word passage that also starts somewhere else in the corpus.

    Returns doc_id, kept_text (the words left, one space between), n_words and n_removed.  All
    occurrences go, the first included, and passages are judged on the input.  Null texts have no words.
    Rows that repeat both id and text are copies like any others: each gives a result row.
    Whole copies of a text are settled by the text's own hashes, and only one of them is searched.
    """
    length = window - PERIOD + 1
    if length < 1:
        raise ValueError(f"windows must have {PERIOD} words or more")
    content = [F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"), F.length("text").alias("h3")]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    copies = materialize(keyed.select("key", *content).groupBy("h1", "h2", "h3")
                         .agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    twins = keyed.select("key", *content).join(copies.select("h1", "h2", "h3", F.col("key").alias("first")), ["h1", "h2", "h3"])
    twins = materialize(twins.groupBy("key").agg(F.min("first").alias("first")))
    others = materialize(twins.filter("key <> first").select("key"))
    anchors = _repeated(_hash_anchors(keyed.join(broadcast_if_small(others), "key", "left_anti"), length))
    # Both joins below shuffle the same columns of the texts by key, so Spark shuffles them once.
    windows = _repeated(_hash_windows(keyed.join(anchors, "key"), window, length))
    found = keyed.join(windows, "key", "left").join(
        broadcast_if_small(twins.select("key", F.lit(True).alias("copied"))), "key", "left")
    return _cut(found.withColumn("copied", F.coalesce("copied", F.lit(False))), window)
