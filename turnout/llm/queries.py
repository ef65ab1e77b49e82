"""The corpus jobs over stored tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``documents.parquet``, ``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``.  Tokenizer files
are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (decontaminate, language, packing, periodic, pii, quality_lines, quality_rules, repeats, secret_spans,
                         simhash, token_files, vector_codes)
from turnout.llm.components import broadcast_if_small
from turnout.session import fresh_folder, materialize


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold benchmark text, how much of it, and of which items."""
    found = decontaminate.benchmark_overlap(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether it reads like the trusted ones."""
    trusted = _table(spark, base_dir, "labels").filter("quality = 1")
    judged = quality_rules.judge(_table(spark, base_dir, "documents"), trusted)
    return judged.select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return position, length and checksum per document."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_files.token_file_digest(spark, path)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out of the training."""
    docs = _table(spark, base_dir, "documents")
    held_out = language.id_bucket("doc_id", 4) == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document from its lines; a fifth of the labels is held out of the training."""
    docs, held_out = _table(spark, base_dir, "documents"), language.id_bucket("doc_id", 5) == 0
    model = quality_lines.train(docs, _table(spark, base_dir, "labels").filter(~held_out))
    return quality_lines.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _counts(kinds: tuple[str, ...]) -> list[Column]:
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the plain patterns' spans, and all spans."""
    docs = _table(spark, base_dir, "documents")
    found = pii.scan(docs, pii.train(docs))
    return found.select("doc_id", *_counts(pii.KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document: counts and digest of the plain patterns' spans, and all spans."""
    docs = _table(spark, base_dir, "documents")
    found = secret_spans.scan(docs, secret_spans.train(docs))
    return found.select("doc_id", *_counts(secret_spans.KINDS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short code of every embedding with its error, the error of its label's embeddings together, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, base_dir, "embeddings"), "embedding", "vec_id", keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    one = codes.select("vec_id", "label", F.aggregate("distance", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"),
                       F.array_join(F.transform("entry", lambda x: F.lower(F.lpad(F.hex(x.cast("long")), 2, "0"))), "").alias("code"))
    by_label = materialize(one.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return one.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each text: their number, the one that repeats most often, and digests of all runs and of the text without repetitions."""
    found = periodic.periodic_runs(docs)
    # Whole repetitions and the exact rest order the quotients as fractions do.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        F.floor(r["length"] / r["period"]).alias("times"), ((r["length"] % r["period"]) / r["period"]).alias("rest"),
        (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    line = lambda r: F.concat_ws("", r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
