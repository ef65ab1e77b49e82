"""CSV files with the header on line 1: completed registrations and the event calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import lead_days, parse_booking_date
from turnout.sources.sinks import TEXT_OPTIONS

#: Column whose first value is the date of a file's event.
EVENT_DATE = "Date of Event"

COMPLETED_COLUMNS = ["booking_ref", "created_date", "attendee_ref", "attendee_status", "attended"]


def read_headed_csv(spark: SparkSession, path: str, columns: list[str], folder_column: str | None = None) -> DataFrame:
    """The named columns of the CSV files under ``path``, as text; empty text is null.

    The header must name these columns.  ``folder_column`` comes from folders
    called ``folder_column=value``.  Texts may hold line breaks, so one task
    reads a whole file; large tables are written as many files.
    """
    names = [*columns, *([folder_column] if folder_column else [])]
    rows = (spark.read.options(**TEXT_OPTIONS).option("multiLine", True).option("enforceSchema", False)
            .schema(", ".join(f"`{c}` string" for c in names)).csv(path))
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) for c in names], "_metadata")


def completed_registrations(spark: SparkSession, registrations_path: str, calendar_path: str) -> DataFrame:
    """Completed registrations with their place in the event's files and their lead time.

    ``registrations_path`` holds a folder ``event_id=...`` per event, whose
    files follow each other by name; ``calendar_path`` has event_id and
    event_date.  ``file_row`` counts an event's lines from 0 over all its
    files: each file's first number is a running sum over one row per file.
    """
    lines = (read_headed_csv(spark, registrations_path, COMPLETED_COLUMNS, "event_id")
             .select("event_id", *COMPLETED_COLUMNS, F.col("_metadata.file_path").alias("file"),
                     F.monotonically_increasing_id().alias("seq")))
    # A file is read by one task in order, so its rows have consecutive ids.
    in_order = Window.partitionBy("event_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (lines.groupBy("event_id", "file").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
             .select("event_id", "file", (F.coalesce(F.sum("n").over(in_order), F.lit(0)) - F.col("first")).alias("shift")))
    calendar = (read_headed_csv(spark, calendar_path, ["event_id", "event_date"])
                .select("event_id", parse_booking_date("event_date").alias("event_date")))
    return (lines.join(files.drop("event_id"), "file").join(calendar, "event_id", "left")
            .withColumn("created_date", parse_booking_date("created_date"))
            .select("event_id", (F.col("seq") + F.col("shift")).alias("file_row"), *COMPLETED_COLUMNS,
                    lead_days("event_date", "created_date").alias("lead_days")))


def _unescaped(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def file_stem(name: Column) -> Column:
    """A file's name without folder and last extension.

    ``%xx`` escapes become the characters they stand for, and a lone ``%`` an empty text.
    """
    stem = F.regexp_replace(F.substring_index(name, "/", -1), r"\.[^.]*$", "")
    return F.when(stem == "%", "").otherwise(_unescaped(stem))


def dated_exports(spark: SparkSession, path: str) -> DataFrame:
    """Registrations from files that come without a calendar.

    Each file under ``path`` is one dataset named by the file.  The date of its event stands in
    column ``Date of Event`` of the first data line and holds for the whole file; without one, dates
    and lead times are null.  ``file_row`` counts a file's data lines from 0.
    """
    lines = (read_headed_csv(spark, path, [*COMPLETED_COLUMNS, EVENT_DATE])
             .select(*COMPLETED_COLUMNS, F.col(EVENT_DATE).alias("event_date"), _unescaped(F.col("_metadata.file_name")).alias("file"), F.monotonically_increasing_id().alias("seq")))
    # A file is read by one task in order, so its rows have consecutive ids.
    heads = lines.groupBy("file").agg(F.min("seq").alias("first"), F.min_by(F.struct("event_date"), "seq").alias("head"))
    return (lines.drop("event_date").join(heads, "file")
            .select(file_stem(F.col("file")).alias("dataset"), (F.col("seq") - F.col("first")).alias("file_row"), "booking_ref",
                    parse_booking_date("created_date").alias("created_date"), "attendee_ref", "attendee_status", "attended",
                    parse_booking_date("head.event_date").alias("event_date"))
            .withColumn("lead_days", lead_days("event_date", "created_date")))
