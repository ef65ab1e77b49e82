"""Text columns as integer codes, with a dictionary that turns them back.

Codes follow the order of the values.  Distinct values are dealt out in ranges, numbered inside each range
and shifted by the sizes of the ranges before, so no task sorts all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.session import stage_table


def text_columns(table: DataFrame) -> list[str]:
    return [name for name, kind in table.dtypes if kind == "string"]


def category_codes(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, code, rows) for every distinct value of the text columns.

    Codes count up from 0 in the order of the values' code points; null has code -1.
    """
    spark = table.sparkSession
    columns = columns or text_columns(table)
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = table.select(held.alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("rows"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are drawn from a sample, so the rows are stored with their place before anything counts on it.
    placed = stage_table(counts.filter("value is not null").repartitionByRange(n, "column_name", "value")
                         .sortWithinPartitions("column_name", "value")
                         .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "placed_values")
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy("column_name", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
              .select("column_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    # One row per column and range.
    coded = placed.join(F.broadcast(shifts), ["column_name", "part"]).select("column_name", "value", (F.col("place") + F.col("shift")).alias("code"), "rows")
    return coded.unionByName(counts.filter("value is null").select("column_name", "value", F.lit(-1).cast("long").alias("code"), "rows"))


def write_codes(codes: DataFrame, path: str) -> None:
    """Store a dictionary with a folder per column, so each join knows the size of its own column's part.

    :func:`category_codes` keeps a column's values together, so they are written where they are.
    """
    codes.write.partitionBy("column_name").parquet(path)


def _by_size(codes: DataFrame, columns: list[str]) -> list[str]:
    """The columns by how many values the dictionary has for them, fewest first."""
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    return sorted(columns, key=lambda c: sizes.get(c, 0))


def _look_up(table: DataFrame, codes: DataFrame, column: str, key: str, new: str) -> DataFrame:
    """``table`` with ``looked_up``: what the dictionary has in ``new`` for the column's value in ``key``."""
    one = codes.filter((F.col("column_name") == column) & (F.col("code") >= 0)).select(F.col(key).alias("looked_for"), F.col(new).alias("looked_up"))
    return table.join(one, F.col(column) == F.col("looked_for"), "left").drop("looked_for")


def encode(table: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with codes in place of the text columns; values that the dictionary lacks become null.

    Columns with few values go first: their joins need no shuffle, and the later ones then move codes instead of text.
    """
    coded = table
    for column in _by_size(codes, columns):
        coded = (_look_up(coded, codes, column, "value", "code")
                 .withColumn(column, F.when(F.col(column).isNull(), -1).otherwise(F.col("looked_up"))).drop("looked_up"))
    return coded.select(*table.columns)


def decode(coded: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """The text that :func:`encode` replaced; columns with many values go first, while the others are still codes."""
    table = coded
    for column in reversed(_by_size(codes, columns)):
        table = _look_up(table, codes, column, "code", "value").withColumn(column, F.col("looked_up")).drop("looked_up")
    return table.select(*coded.columns)


def _fingerprint(table: DataFrame) -> tuple:
    """Row count and sum of row hashes, equal for equal tables in any order; nulls count apart from empty text."""
    marked = [F.struct(F.col(c).isNull(), F.col(c)) for c in table.columns]
    return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*marked).cast("decimal(38,0)"))).first())


def store_encoded(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    """Write ``dictionary`` and ``coded`` below ``folder``, check that decoding gives the table back, and return the dictionary."""
    columns = text_columns(table)
    write_codes(category_codes(table, columns), f"{folder}/dictionary")
    codes = spark.read.schema("value string, code long, rows long, column_name string").parquet(f"{folder}/dictionary")
    encode(table, codes, columns).write.parquet(f"{folder}/coded")
    if _fingerprint(decode(spark.read.parquet(f"{folder}/coded"), codes, columns)) != _fingerprint(table):
        raise ValueError(f"the codes in {folder} don't give the table back")
    return codes.select("column_name", "value", "code", "rows")


# Codes of every text column in the order of its values.
CATEGORY_CODES_SQL = """
WITH v AS (
  SELECT unnest(['event_id', 'booking_ref', 'created_date', 'attendee_ref', 'attendee_status', 'attended']) AS column_name,
    unnest([event_id, booking_ref, created_date, attendee_ref, attendee_status, attended]) AS value
  FROM registrations
), g AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT column_name, value,
  CASE WHEN value IS NULL THEN -1
    ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY encode(value)) - 1 END AS code, rows
FROM g
"""
