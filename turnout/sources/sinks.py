"""Writing result tables: partitioned parquet and headed CSV folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: CSV with a header line whose texts keep quotes, backslashes, line breaks and outer spaces.
TEXT_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "nullValue": "",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _range_spread(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Range-partition on ``key`` and ``order`` before a write partitioned by ``key``.

    Range bounds come from a sample of the rows, so a key holding a large
    share of the rows is cut across many tasks while small keys share one;
    each task then writes into few ``key=`` folders, keeping the file count
    near the task count instead of tasks times keys.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order)


def write_partitioned(df: DataFrame, path: str, key: str, order: list[str]) -> None:
    """Replace ``path`` with ``df`` as parquet, one folder per value of ``key``."""
    _range_spread(df, key, order).write.mode("overwrite").partitionBy(key).parquet(path)


def folder_of(key: str | Column) -> Column:
    """A partition column for a text column that also stays in the files.

    Spark guesses the type of partition values, so a text like ``007`` or
    ``2020-01-02`` would come back as a number or date, and an empty one as
    null.  The mark in front keeps the copy text.
    """
    return F.concat(F.lit("_"), key)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of :func:`write_partitioned` with the types of ``schema``, so text keys stay text."""
    return spark.read.schema(schema).parquet(path)


def write_csv_partitioned(df: DataFrame, path: str, key: str, order: list[str], columns: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as CSV files with a header line, one folder per value of ``key``.

    Rows stand in ``order``, inside each file and from one file of a folder to
    the next by name; ``columns`` names what the files hold, all by default.  :func:`turnout.sources.headed_csv.read_headed_csv` gives
    back every text as it was, with an empty one as null.
    """
    # A key that can't be null is written in the order given; otherwise Spark sorts by the key once more.
    keyed = df.withColumn(key, F.coalesce(F.col(key).cast("string"), F.lit("")))
    held = [c for c in columns or df.columns if c != key]
    (_range_spread(keyed, key, order).sortWithinPartitions(key, *order).select(key, *held).write.mode("overwrite")
     .options(**TEXT_OPTIONS).partitionBy(key).csv(path))


def write_csv_files(df: DataFrame, path: str, key: str, order: list[str]) -> None:
    """Write one headed CSV file per value of ``key``, named by it, into the new folder ``path``.

    Characters that file names can't hold are written as ``%xx``, and a lone ``%`` stands for an empty value.  A value's rows go to one task, as they make one
    file; :func:`write_csv_partitioned` cuts large values across many.
    """
    spark, n = df.sparkSession, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = df.withColumn("_file", folder_of(F.coalesce(key, F.lit("")))).drop(key).repartition(n, "_file").sortWithinPartitions("_file", *order)
    held = [c for c in parts.columns if c not in ("_file", *order)]
    parts.select("_file", *held).write.options(**TEXT_OPTIONS).partitionBy("_file").csv(f"{path}/.parts")
    jvm = spark.sparkContext._jvm
    at = lambda *names: jvm.org.apache.hadoop.fs.Path("/".join(names))
    files = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in files.listStatus(at(path, ".parts")):
        name = folder.getPath().getName()
        if name.startswith("_file=_"):
            part, = [f.getPath() for f in files.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-")]
            # Readers skip names that start with a dot or underscore.
            stem = re.sub(r"^[._]", lambda m: f"%{ord(m[0]):02X}", name.removeprefix("_file=_")) or "%"
            files.rename(part, at(path, f"{stem}.csv"))
    files.delete(at(path, ".parts"), True)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as one folder of CSV files with a header line."""
    df.write.mode("overwrite").options(**TEXT_OPTIONS).csv(path)
