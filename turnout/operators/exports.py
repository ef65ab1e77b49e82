"""Raw registration exports: header resolution, parsing, quarantine and upsert.

An export file is stored one text line per row (``file_name, line_no,
line``).  Line 1 is a title whose first field is the event tag, line 2 the
header, and the rest are CSV data lines.  Headers differ between files, so
each file's header is resolved once into field positions (one small row per
file, from a single map-side-combined aggregation) and joined back to its
data lines.  No step gathers a file's lines into one task: a file that holds
a large share of all lines is split by adaptive skew-join handling like any
other hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.csvtext import all_empty, csv_fields, field_at, first_position
from turnout.functions.dates import parse_booking_date
from turnout.functions.labels import normalise_label, normalise_status
from turnout.operators.cleaning import dedupe_registrations
from turnout.session import materialize
from turnout.sources.sinks import folder_of

# Quarantine reasons, in the order they are checked.
QUARANTINE_REASONS = ("field_count", "no_reference", "bad_date")

# Header names matched as a whole, ignoring case.
REFERENCE_NAME = "reference"
STATUS_NAME = "attendee status"
ATTENDED_NAME = "attended"

# The batch stamp inside an export file name.
STAMP_REGEX = r"_([0-9]{8}T[0-9]{4})_"

INGEST_COLUMNS = ["file_name", "line_no", "event_id", "booking_ref", "created_date",
                  "attendee_ref", "attendee_status", "attended"]

RECORD_COLUMNS = ["booking_ref", "created_date", "attendee_status", "attended", "source"]
UPSERT_COLUMNS = ["event_id", "attendee_ref", *RECORD_COLUMNS]


def _is_booking_ref(name: Column) -> Column:
    low = F.lower(name)
    return low.contains("book") & low.contains("ref")


def _is_date(name: Column) -> Column:
    return F.lower(name).contains("date")


def _named(wanted: str):
    return lambda name: F.lower(F.trim(name)) == wanted


def _file_heads(lines: DataFrame, with_counts: bool) -> DataFrame:
    """Per file: title line, header line and, if asked, the number of non-empty data lines."""
    aggs = [F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("title"),
            F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("header")]
    if with_counts:
        aggs.append(F.count_if((F.col("line_no") > 2) & ~all_empty(csv_fields("line"))).alias("data_lines"))
    else:
        lines = lines.filter(F.col("line_no") <= 2)
    return (lines.groupBy("file_name").agg(*aggs)
            .withColumn("event_id", F.get(csv_fields("title"), 0))
            .withColumn("names", csv_fields("header")))


def resolve_export_headers(lines: DataFrame) -> DataFrame:
    """Per file: event tag, header text, booking-reference and date columns, and data line count."""
    return (_file_heads(lines, with_counts=True)
            .withColumn("booking_ref_position", first_position("names", _is_booking_ref))
            .withColumn("date_position", first_position("names", _is_date))
            .select("file_name", "event_id", "header",
                    field_at("names", "booking_ref_position").alias("booking_ref_column"),
                    "booking_ref_position",
                    field_at("names", "date_position").alias("date_column"),
                    "date_position",
                    F.col("data_lines").cast("long")))


def _header_positions(lines: DataFrame) -> DataFrame:
    """Per file: event tag, header width and the position of every field the parser reads."""
    names = F.col("names")
    return (_file_heads(lines, with_counts=False)
            .select("file_name", "event_id",
                    first_position(names, _is_booking_ref).alias("booking_ref_position"),
                    first_position(names, _is_date).alias("date_position"),
                    F.size(names).alias("width"),
                    first_position(names, _named(REFERENCE_NAME)).alias("reference_position"),
                    first_position(names, _named(STATUS_NAME)).alias("status_position"),
                    first_position(names, _named(ATTENDED_NAME)).alias("attended_position")))


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its parsed fields and the first quarantine reason, if any."""
    data = (lines.filter(F.col("line_no") > 2)
            .withColumn("fields", csv_fields("line"))
            .filter(~all_empty("fields")))
    heads = _header_positions(lines)

    def field(pos: str) -> Column:
        return F.nullif(field_at("fields", pos), F.lit(""))

    raw_date = field("date_position")
    reason = (F.when(F.coalesce(F.size("fields") != F.col("width"), F.lit(True)), F.lit("field_count"))
              .when(field("reference_position").isNull(), F.lit("no_reference"))
              .when(raw_date.isNotNull() & parse_booking_date(raw_date).isNull(), F.lit("bad_date")))
    return (data.join(heads, "file_name", "left")
            .select("file_name", "line_no", "line", "event_id",
                    field("booking_ref_position").alias("booking_ref"),
                    parse_booking_date(raw_date).alias("created_date"),
                    field("reference_position").alias("attendee_ref"),
                    F.trim(field("status_position")).alias("attendee_status"),
                    F.trim(field("attended_position")).alias("attended"),
                    reason.alias("reason")))


def ingest_registration_exports(lines: DataFrame) -> DataFrame:
    """Typed registration rows, one per valid data line (a bad date only nulls created_date)."""
    return (classify_export_lines(lines)
            .filter(F.col("reason").isNull() | (F.col("reason") == "bad_date"))
            .select(*INGEST_COLUMNS))


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become clean registrations, with the first reason."""
    return (classify_export_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def write_ingested(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write parsed rows with a folder per event and file, and the quarantined lines with one per file.

    Only what came from the files of this batch is replaced: new files of a
    known event add to it, and the same files again leave the table as it was.
    """
    event, file = folder_of("event_id").alias("event_folder"), folder_of("file_name").alias("file_folder")
    for rows, path, folders in ((ingest_registration_exports(lines), table_path, [event, file]),
                                (quarantine_export_lines(lines), quarantine_path, [file])):
        kept = rows.select("*", *folders)
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*kept.columns[len(rows.columns):]).parquet(path))


def base_records(raw_registrations: DataFrame) -> DataFrame:
    """One record per (event, attendee) from the stored registrations, copies removed.

    When distinct rows share an identity, the one ingested last wins, then
    the one with the greater row_id.
    """
    distinct_rows = dedupe_registrations(raw_registrations)
    rec = F.struct(F.col("booking_ref"), parse_booking_date("created_date").alias("created_date"),
                   F.col("attendee_status"), F.col("attended"), F.lit("base").alias("source"))
    return (distinct_rows.groupBy("event_id", "attendee_ref")
            .agg(F.max_by(rec, F.struct("ingested_at", "row_id")).alias("r"))
            .select("event_id", "attendee_ref", "r.*"))


def change_records(lines: DataFrame) -> DataFrame:
    """The latest export record per (event, attendee): last by batch stamp, file name, line."""
    rows = ingest_registration_exports(lines).filter(F.col("attendee_ref").isNotNull())
    rec = F.struct(*[F.col(c) for c in RECORD_COLUMNS[:-1]], F.col("file_name").alias("source"))
    order = F.struct(F.regexp_extract("file_name", STAMP_REGEX, 1), F.col("file_name"), F.col("line_no"))
    return (rows.groupBy("event_id", "attendee_ref")
            .agg(F.max_by(rec, order).alias("r"))
            .select("event_id", "attendee_ref", "r.*"))


def add_history_batch(lines: DataFrame, path: str) -> None:
    """Keep the attendee rows of a batch of export files for :func:`registration_history`.

    Every batch adds its rows with the time of adding.  A file that comes again takes the place of its
    earlier rows when they are read, so no folder per file is needed, however many files there are.
    """
    (ingest_registration_exports(lines).filter(F.col("attendee_ref").isNotNull())
     .withColumn("added_at", F.current_timestamp()).write.mode("append").parquet(path))


def _latest_files(changes: DataFrame) -> DataFrame:
    """The kept rows of every file as it was last added."""
    last = changes.groupBy("file_name").agg(F.max("added_at").alias("added_at"))
    return changes.join(last, ["file_name", "added_at"])


def registration_history(raw_registrations: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each attendee's registration, oldest first.

    Stored rows come first, by the time they were ingested; then the rows of
    the export files (``changes``, as :func:`add_history_batch` keeps them) by
    batch stamp, file name and line.  Rows that change nothing are left out.
    """
    keys, values = ["event_id", "attendee_ref"], RECORD_COLUMNS[:-1]
    none, stamp = F.lit(None), F.regexp_extract("file_name", STAMP_REGEX, 1)
    stored = dedupe_registrations(raw_registrations).select(
        *keys, "booking_ref", parse_booking_date("created_date").alias("created_date"), "attendee_status", "attended",
        F.lit("base").alias("source"), F.col("ingested_at").alias("recorded_at"),
        F.struct(F.lit(0).alias("exported"), F.col("ingested_at").cast("timestamp").alias("at"), F.col("row_id").cast("long").alias("row"),
                 none.cast("string").alias("stamp"), none.cast("string").alias("file"), none.cast("int").alias("line")).alias("place"))
    exported = _latest_files(changes).select(
        *keys, *values, F.col("file_name").alias("source"), F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd'T'HHmm")).alias("recorded_at"),
        F.struct(F.lit(1).alias("exported"), none.cast("timestamp").alias("at"), none.cast("long").alias("row"),
                 stamp.alias("stamp"), F.col("file_name").alias("file"), F.col("line_no").cast("int").alias("line")).alias("place"))
    rows = (stored.unionByName(exported)
            .withColumn("booking_ref", F.nullif("booking_ref", F.lit("")))
            .withColumn("attendee_status", normalise_status("attendee_status"))
            .withColumn("attended", normalise_label("attended"))
            .withColumn("now", F.struct(*values)))
    in_time = Window.partitionBy(*keys).orderBy("place")
    new = rows.withColumn("before", F.lag("now").over(in_time)).filter(~F.col("now").eqNullSafe(F.col("before")) | F.col("before").isNull())
    return new.select(*keys, F.row_number().over(in_time).alias("version"), *values, "source", "recorded_at",
                      F.lead("place").over(in_time).isNull().alias("is_current"))


def _same(a: str, b: str) -> Column:
    cond = None
    for c in RECORD_COLUMNS:
        eq = F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def merge_records(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Full outer merge on (event, attendee) with each record's fate: inserted, updated or unchanged."""
    keys = ["event_id", "attendee_ref"]
    b = base.select(*keys, F.struct(*RECORD_COLUMNS).alias("b"))
    c = changes.select(*keys, F.struct(*RECORD_COLUMNS).alias("c"))
    fate = (F.when(F.col("b").isNull(), F.lit("inserted"))
            .when(F.col("c").isNull() | _same("b", "c"), F.lit("unchanged"))
            .otherwise(F.lit("updated")))
    winner = F.when(F.col("c").isNotNull(), F.col("c")).otherwise(F.col("b"))
    return (b.join(c, keys, "full_outer")
            .select(*keys, winner.alias("w"), fate.alias("fate"))
            .select(*keys, *[F.col(f"w.{x}").alias(x) for x in RECORD_COLUMNS], "fate"))


def upsert_registrations(raw_registrations: DataFrame, lines: DataFrame) -> DataFrame:
    """Each attendee of each event with its latest record: export changes over the stored rows."""
    return merge_records(base_records(raw_registrations), change_records(lines)).select(*UPSERT_COLUMNS)


def event_standing(raw_registrations: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per event of the calendar or the records: counts by status and label, and the share of seats taken."""
    status, label = normalise_status("attendee_status"), normalise_label("attended")
    counted = {"attending": status == "Attending", "cancelled": status == "Cancelled",
               "not_attending": status == "Booker not attending", "yes": label == "Yes", "no": label == "No"}
    counts = (upsert_registrations(raw_registrations, lines).groupBy(F.col("event_id").alias("seen_id"))
              .agg(F.count(F.lit(1)).alias("records"), *[F.count_if(c).alias(n) for n, c in counted.items()]))
    both = (calendar.select("event_id", "event_name", "event_date", "capacity")
            .join(counts, F.col("event_id").eqNullSafe(F.col("seen_id")), "full_outer"))
    zero = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("records", *counted)]
    return (both.select(F.coalesce("event_id", "seen_id").alias("event_id"), "event_name", "event_date", "capacity", *zero)
            .withColumn("fill_share", F.when(F.col("capacity") > 0, F.col("attending") / F.col("capacity"))))


def _manifest(spark: SparkSession, table_path: str) -> DataFrame:
    """The version that holds each event's current records."""
    return (spark.read.parquet(f"{table_path}/manifest").groupBy("event_id")
            .agg(F.max(F.col("version").cast("long")).alias("version")))


def _publish(rows: DataFrame, table_path: str, version: int) -> None:
    """Store events as a new version, then name it in the manifest.

    Readers go by the manifest, so a stop before its one file is in place
    leaves the table as it was, and the next run writes the version anew.
    """
    stored = f"{table_path}/rows/version={version}"
    (rows.select(*UPSERT_COLUMNS, folder_of("event_id").alias("event_folder"))
     .write.mode("overwrite").partitionBy("event_folder").parquet(stored))
    (rows.sparkSession.read.parquet(stored).select("event_id").distinct()
     .coalesce(1).write.mode("overwrite").parquet(f"{table_path}/manifest/version={version}"))


def write_registration_table(raw_registrations: DataFrame, table_path: str) -> None:
    """Store the base records as a table of versioned events, the target of later merges."""
    _publish(base_records(raw_registrations), table_path, 0)


def read_registration_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current records of every event; only versions that some event still uses are read."""
    current = _manifest(spark, table_path)
    used = [r["version"] for r in current.select("version").distinct().collect()]
    if not used:
        return spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'created_date' else 'string'}" for c in UPSERT_COLUMNS))
    rows = spark.read.option("basePath", f"{table_path}/rows").parquet(*[f"{table_path}/rows/version={v}" for v in used])
    return rows.join(current, ["event_id", "version"]).select(*UPSERT_COLUMNS)


def unused_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of versions that no event uses any more; they can be removed while no merge or reader runs."""
    named = spark.read.parquet(f"{table_path}/manifest").select(F.col("version").cast("long").alias("version")).distinct()
    old = named.join(_manifest(spark, table_path), "version", "left_anti").collect()
    return sorted(f"{table_path}/{part}/version={r['version']}" for r in old for part in ("rows", "manifest"))


def merge_into_table(lines: DataFrame, table_path: str) -> DataFrame:
    """Merge export changes into the stored table; return counts per fate.

    Only events touched by the changes are merged, and stored as a new version
    if any record changed.  A repeat run over the same files finds every
    record unchanged and leaves the table as it was.
    """
    spark = lines.sparkSession
    changes = change_records(lines)
    touched = changes.select("event_id").distinct()
    table = read_registration_table(spark, table_path)
    merged = materialize(merge_records(table.join(touched, "event_id", "left_semi"), changes))
    counts = merged.groupBy("fate").agg(F.count(F.lit(1)).alias("records"))
    fate_counts = {r["fate"]: r["records"] for r in counts.collect()}
    untouched = table.join(touched, "event_id", "left_anti").count()
    if fate_counts.get("inserted", 0) or fate_counts.get("updated", 0):
        last = _manifest(spark, table_path).agg(F.max("version")).first()[0]
        _publish(merged, table_path, last + 1)
    fate_counts["unchanged"] = fate_counts.get("unchanged", 0) + untouched
    rows = [(f, int(fate_counts.get(f, 0))) for f in ("inserted", "updated", "unchanged")]
    return spark.createDataFrame(rows, "fate string, records long")
