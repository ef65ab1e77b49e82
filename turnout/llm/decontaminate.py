"""Find benchmark text inside documents by winnowing.

Of every nine consecutive five-word grams, the one with the smallest hash is kept as a fingerprint.
Two texts that share 13 words in a row therefore share a fingerprint inside them.  Benchmark and
document fingerprints are joined, and each hit is extended word by word to the full shared run.
Benchmark items shorter than 13 words must occur whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import broadcast_if_small
from turnout.llm.text import ALNUM_WORDS, blocks, gram_hashes, room_after, split_words, word_hashes
from turnout.session import materialize

WINDOW = 13
GRAM = 5
#: Size of the filter of benchmark fingerprints that goes to every task: 2**24 bits, 2 MB, for any benchmark.
FILTER_BITS = 24

HIT = pa.struct([("hash", pa.int64()), ("size", pa.int32()), ("at", pa.list_(pa.int32())), ("gram", pa.string()),
                 ("left", pa.list_(pa.string())), ("right", pa.list_(pa.string()))])
HIT_SQL = "array<struct<hash:long,size:int,at:array<int>,gram:string,left:array<string>,right:array<string>>>"


def _winnow(grams: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Places of the smallest gram hash in each window of ``WINDOW`` words, the first among equals."""
    width = WINDOW - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)
    return np.unique((np.arange(len(least)) + least)[room[:len(least)] >= WINDOW])


def _fingerprints(rows: DataFrame, id_col: str, short_sizes: list[int] | None, bits: np.ndarray | None) -> DataFrame:
    """Per row: id, key, n_words and its fingerprints with up to eight words on each side.

    With ``short_sizes`` (documents), also looks for every run of those lengths; with ``bits``, drops
    fingerprints the benchmark surely lacks.  Without (benchmark), texts below ``WINDOW`` words give one
    fingerprint of all their words.
    """
    reach = WINDOW - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = split_words(part.column("text"), ALNUM_WORDS, lower=True)
                hashes, room, of = word_hashes(words), room_after(words), words.text_of_word()
                raw, counts = words.data.tobytes(), words.counts
                say = lambda a, b: [raw[s:e].decode() for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())]
                hits: list[list[dict]] = [[] for _ in range(part.num_rows)]

                def known(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
                    if bits is None:
                        return places
                    slot = grams[places] & np.uint64((1 << FILTER_BITS) - 1)
                    return places[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]

                grams = gram_hashes(hashes, GRAM)
                for p in known(grams, _winnow(grams, room)).tolist():
                    first, end = words.first[of[p]], words.first[of[p] + 1]
                    hits[of[p]].append({
                        "hash": int(grams[p].view(np.int64)), "size": WINDOW, "at": [p - first], "gram": " ".join(say(p, p + GRAM)),
                        "left": say(max(first, p - reach), p)[::-1], "right": say(p + GRAM, min(end, p + GRAM + reach))})
                for size in (range(1, WINDOW) if short_sizes is None else short_sizes):
                    grams = gram_hashes(hashes, size)
                    if short_sizes is None:
                        places = words.first[:-1][counts == size]
                    else:
                        places = known(grams, np.flatnonzero(room[:len(grams)] >= size))
                    found: dict[tuple[int, int], dict] = {}
                    for p in places.tolist():
                        hit = found.setdefault((int(of[p]), int(grams[p])), {
                            "hash": int(grams[p].view(np.int64)), "size": size, "at": [], "gram": None, "left": [], "right": []})
                        hit["gram"] = hit["gram"] or " ".join(say(p, p + size))
                        hit["at"].append(int(p - words.first[of[p]]))
                    for (text, _), hit in found.items():
                        hits[text].append(hit)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("key"), pa.array(counts), pa.array(hits, pa.list_(HIT))],
                    names=["id", "key", "n_words", "hits"])

    # Benchmark items may have names for ids.
    kind = "string" if short_sizes is None else "long"
    return (rows.select(F.col(id_col).cast(kind).alias("id"), F.xxhash64("text").alias("key"), F.col("text"))
            .mapInArrow(run, f"id {kind}, key long, n_words long, hits {HIT_SQL}"))


def _filter_of(items: DataFrame) -> np.ndarray:
    """Bit set of the fingerprints' low bits, as bytes; at most 512 rows of 4 kB reach the driver."""
    slot = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    parts = (items.groupBy(F.bitmap_bucket_number(slot).alias("n"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for r in parts:
        out[(r.n - 1) * 4096:(r.n - 1) * 4096 + len(r.bits)] = np.frombuffer(r.bits, dtype=np.uint8)
    return out


def _same(ours: Column, theirs: Column) -> Column:
    """How many words agree from the start of two lists."""
    first_miss = F.array_position(F.zip_with(ours, theirs, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(first_miss == 0, F.size(ours)).otherwise(first_miss - 1).cast("int")


def _covered(spans: Column) -> Column:
    """Words covered by spans (a, b), each word counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["b"]).alias("end")))["n"]


def _matches(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str) -> DataFrame:
    """Per document and fingerprint: id, key, n_words, size, and where it meets an item: that item and the spans shared with it."""
    items = materialize(_fingerprints(benchmark, item_col, None, None).select(F.col("id").alias("item"), F.explode("hits").alias("h"))
                        .select("item", "h.*").drop("at").distinct())
    short = sorted(r[0] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect())
    found = _fingerprints(docs, id_col, short, _filter_of(items))
    ours = found.select("id", "key", "n_words", F.explode_outer("hits").alias("d")).select(
        "id", "key", "n_words", F.col("d.hash").alias("hash"), F.col("d.size").alias("size"), F.col("d.gram").alias("gram"), "d")
    theirs = items.select("hash", "size", "gram", "item", F.col("left").alias("il"), F.col("right").alias("ir"), F.lit(True).alias("met"))
    hit = ours.join(broadcast_if_small(theirs), ["hash", "size", "gram"], "left")
    gram = F.when(F.col("size") < WINDOW, F.col("size")).otherwise(GRAM)
    hit = hit.select("id", "key", "n_words", "item", "d", "met", gram.alias("g"), "size",
                     _same(F.col("d.left"), F.col("il")).alias("l"), _same(F.col("d.right"), F.col("ir")).alias("r"))
    whole = F.col("met") & (F.col("l") + F.col("r") + F.col("g") >= F.col("size"))
    spans = F.when(whole, F.transform("d.at", lambda p: F.struct((p - F.col("l")).alias("a"), (p + F.col("g") + F.col("r")).alias("b"))))
    return hit.select("id", "key", "n_words", "size", spans.alias("spans"), F.when(whole, F.col("item")).alias("item"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words in shared runs), items (sorted ids) and contaminated.

    ``docs`` and ``benchmark`` have a column text; null counts as a text without words and hits nothing.
    Rows that repeat both id and text give one result row.  Items without an id count as hit but aren't
    listed.  A document is contaminated if at least a twentieth of its words is hit.
    """
    return _rated(_matches(docs, benchmark, id_col, item_col)).select("doc_id", "n_words", "n_hit", "items", "contaminated")


def _rated(matches: DataFrame, *more: Column) -> DataFrame:
    per_doc = (matches
               .groupBy("id", "key", "n_words").agg(F.flatten(F.collect_set("spans")).alias("spans"), F.collect_set("item").alias("items"), *more))
    n_hit = _covered(F.col("spans")).cast("long")
    rated = per_doc.withColumn("doc_id", F.col("id")).withColumn("n_hit", n_hit).withColumn("items", F.array_sort("items"))
    return rated.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a twentieth or more of benchmark text; ids shared by several rows stand or fall together."""
    gone = materialize(benchmark_overlap(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("gone")).distinct())
    return docs.alias("kept").join(broadcast_if_small(gone).alias("bad"), F.col("kept.doc_id").eqNullSafe(F.col("bad.gone")), "left_anti")


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def cut_words_out(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of each span (first, end), and without what stands between them and the next word."""
    at = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for first, end in sorted(spans):
        out.append(text[done:max(done, at[first][0])])
        done = max(done, at[end][0] if end < len(at) else at[-1][1])
    return "".join([*out, text[done:]])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without benchmark text: no kept document shares 13 words in a row with an item.

    A document with a twentieth or more of such text goes as a whole; from others the shared runs are cut out.  Where
    a cut brings words together that make up a new run, they are cut as well.  Items of fewer than 13 words can be
    everyday phrases: they count towards the twentieth, but stay.
    """
    runs = F.flatten(F.collect_set(F.when(F.col("size") >= WINDOW, F.col("spans")))).alias("runs")

    def found(rows: DataFrame) -> DataFrame:
        return materialize(_rated(_matches(rows, benchmark, "doc_id", "item_id"), runs).filter(F.col("contaminated") | (F.size("runs") > 0))
                           .select(F.col("id").alias("hit_id"), F.col("key").alias("hit_key"), "runs", "contaminated"))

    @F.pandas_udf("string")
    def cut(texts, runs):
        return texts.combine(runs, lambda t, r: cut_words_out(t, [(x["a"], x["b"]) for x in r]))

    def apart(rows: DataFrame, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows that hold no benchmark text, and the others with it cut out."""
        rows, hits = rows.alias("ours"), broadcast_if_small(hits).alias("hit")
        same = F.col("ours.doc_id").cast("long").eqNullSafe(F.col("hit.hit_id")) & (F.xxhash64("ours.text") == F.col("hit.hit_key"))
        shared = rows.join(hits.filter("not hit.contaminated"), same)
        kept = [cut("ours.text", "hit.runs").alias("text") if c == "text" else F.col(f"ours.`{c}`") for c in rows.columns]
        return rows.join(hits, same, "left_anti"), materialize(shared.select(*kept))

    clean, mended = apart(docs, found(docs))
    while True:
        hits = found(mended).withColumn("contaminated", F.lit(False)).filter(F.size("runs") > 0)
        if hits.isEmpty():
            return clean.unionByName(mended)
        done, mended = apart(mended, hits)
        clean = clean.unionByName(done)
