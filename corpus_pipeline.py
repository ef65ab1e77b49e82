"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the last keep the columns of
the documents table.  ``base_dir`` holds the tables that stages look things up in: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.llm import decontaminate, packing, pii, quality_rules, simhash
from turnout.llm.queries import tokenizer_file
from turnout.session import fresh_folder


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the text statistics or read unlike trusted ones."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{base_dir}/labels.parquet").filter("quality = 1"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark text out of documents; those with a twentieth of it or more go."""
    return decontaminate.remove_benchmark_text(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.redact_documents(docs, pii.train(docs))


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 2,048 tokens; one row per piece."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark text", benchmark_text),
    ("personal data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet below the checkpoint folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
