"""Structured Streaming over arriving registration rows: a deduplicated table and daily bookings.

Rows arrive as files in a landing folder.  Each micro-batch is merged into a
stored table that holds one row per distinct registration (rows equal in all
columns but ``row_id`` are one, keeping the lowest ``row_id``).  Copies
share every value, ``ingested_at`` included, so a batch compares itself
only with stored rows whose ingestion time falls in the batch's own span,
and arrival in time order means those are the newest rows.

Exactly-once results survive stops and restarts.  The streaming checkpoint
records committed batches; a batch replayed after a failure finds its rows
already stored and appends nothing again.  Each stored row
remembers the batch that first brought it, so the daily-booking increments
of a batch are the rows first seen in that batch, and they are written to
that batch's own partition of an increments table, which a replay replaces
rather than adds to.  Late rows (booked long before they arrive) simply add
to the increments of their booking day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import parse_booking_date
from turnout.session import fresh_folder, materialize

REGISTRATION_SCHEMA = ("row_id long, event_id string, booking_ref string, created_date string, attendee_ref string, "
                       "attendee_status string, attended string, ingested_at timestamp")
VALUE_COLUMNS = ["event_id", "booking_ref", "created_date", "attendee_ref", "attendee_status", "attended",
                 "ingested_at"]
DEDUP_COLUMNS = ["row_id", *VALUE_COLUMNS]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if is_file(spark, source):
        return source[:-1] + "[" + source[-1] + "]"
    return source


# Stored rows are partitioned by ingestion month and sorted by ingestion time inside each file, so
# a batch's comparison reads only the row groups whose ingestion times overlap the batch.
PARTITION = "ingested_month"


def _append(rows: DataFrame, path: str) -> None:
    (rows.repartitionByRange(PARTITION, "ingested_at").sortWithinPartitions(PARTITION, "ingested_at")
     .write.mode("append").partitionBy(PARTITION).parquet(path))


def _same_values(left: str, right: str):
    cond = None
    for c in VALUE_COLUMNS:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def lowest_rows(stored: DataFrame) -> DataFrame:
    """One row for each set of equal registrations: the lowest row_id, and the batch that brought the first."""
    return stored.groupBy(*VALUE_COLUMNS).agg(F.min("row_id").alias("row_id"), F.min("first_batch").alias("first_batch"))


class RegistrationMerge:
    """``foreachBatch`` sink keeping the deduplicated table and per-batch daily increments.

    Stored rows are never rewritten.  New distinct rows are appended, and so is
    a copy that brings a lower ``row_id`` for a row already stored; readers
    take the lowest.
    """

    def __init__(self, table_path: str, increments_path: str):
        self.table_path = table_path
        self.increments_path = increments_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (batch.groupBy(*VALUE_COLUMNS).agg(F.min("row_id").alias("row_id"))
                 .withColumn("first_batch", F.lit(batch_id).cast("long"))
                 .withColumn(PARTITION, F.date_format("ingested_at", "yyyy-MM")))
        columns = [*VALUE_COLUMNS, "row_id", "first_batch", PARTITION]
        fresh = materialize(fresh.select(*columns))
        if not path_exists(spark, self.table_path):
            _append(fresh, self.table_path)
            counted = fresh
        else:
            span = fresh.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi"),
                             F.collect_set(PARTITION).alias("parts")).collect()[0]
            stored = lowest_rows(spark.read.parquet(self.table_path)
                                 .filter(F.col(PARTITION).isin(span["parts"]))
                                 .filter(F.col("ingested_at").between(span["lo"], span["hi"])))
            matched = materialize(
                fresh.alias("f").join(stored.alias("s"), _same_values("f", "s"), "left")
                .select(*[F.col(f"f.{c}") for c in columns],
                        F.col("s.row_id").alias("stored_row_id"), F.col("s.first_batch").alias("stored_batch")))
            news = matched.filter(F.col("stored_row_id").isNull() | (F.col("row_id") < F.col("stored_row_id")))
            _append(news.withColumn("first_batch", F.coalesce("stored_batch", "first_batch")).select(*columns), self.table_path)
            counted = matched.filter(F.col("stored_batch").isNull() | (F.col("stored_batch") == batch_id))
        increments = (counted.select("event_id", parse_booking_date("created_date").alias("created_date"))
                      .filter(F.col("created_date").isNotNull())
                      .groupBy("event_id", "created_date").agg(F.count(F.lit(1)).alias("bookings"))
                      .withColumn("batch_id", F.lit(batch_id).cast("long")))
        (increments.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.increments_path))


def run_registration_stream(spark: SparkSession, source: str, table_path: str, increments_path: str,
                            checkpoint_path: str, files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` and stop; a later call resumes where this one ended."""
    reader = spark.readStream.schema(REGISTRATION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(stream_path(spark, source)).writeStream
             .foreachBatch(RegistrationMerge(table_path, increments_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored deduplicated registrations."""
    return lowest_rows(spark.read.parquet(table_path)).select(*DEDUP_COLUMNS)


def daily_bookings(spark: SparkSession, increments_path: str) -> DataFrame:
    """Registrations per event and booking day, summed over every batch's increments."""
    return (spark.read.parquet(increments_path).groupBy("event_id", "created_date")
            .agg(F.sum("bookings").cast("long").alias("bookings")))


def stream_folders(spark: SparkSession, name: str) -> dict[str, str]:
    """Fresh table, increments and checkpoint folders for one stream under the shared checkpoint folder."""
    root = fresh_folder(spark, f"streams/{name}")
    return {"table": f"{root}/table", "increments": f"{root}/increments", "checkpoint": f"{root}/checkpoint"}
