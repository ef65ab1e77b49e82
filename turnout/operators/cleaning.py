"""De-duplication, normalisation and dirt counts of raw registrations.

Every analysis reads the cleaned table: rows equal in everything but
``row_id`` count once (keeping the lowest ``row_id``), status and label are
mapped to their canonical spelling, booking dates are parsed and each row gets
its event date and lead time.  The de-duplication is the only full shuffle of
the raw table; later steps aggregate the cleaned rows before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import lead_days, parse_booking_date
from turnout.functions.labels import normalise_label, normalise_status

RAW_VALUE_COLUMNS = ["event_id", "booking_ref", "created_date", "attendee_ref",
                     "attendee_status", "attended", "ingested_at"]

CLEAN_COLUMNS = ["row_id", "event_id", "booking_ref", "attendee_ref", "created_date",
                 "attendee_status", "attended", "event_date", "lead_days"]


def dedupe_registrations(raw: DataFrame) -> DataFrame:
    """One row per distinct registration; copies collapse onto the lowest row_id."""
    return raw.groupBy(*RAW_VALUE_COLUMNS).agg(F.min("row_id").alias("row_id"))


def normalise_registrations(distinct_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Parse dates, canonicalise status and label, and attach event date and lead days."""
    cal = calendar.select("event_id", "event_date")
    return (distinct_rows
            .select("row_id", "event_id", "booking_ref", "attendee_ref",
                    parse_booking_date("created_date").alias("created_date"),
                    normalise_status("attendee_status").alias("attendee_status"),
                    normalise_label("attended").alias("attended"))
            .join(cal, "event_id", "left")
            .withColumn("lead_days", lead_days("event_date", "created_date"))
            .select(*CLEAN_COLUMNS))


def clean_registrations(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """The cleaned registration table every analysis reads."""
    return normalise_registrations(dedupe_registrations(raw), calendar)


def dropped_copies(raw: DataFrame) -> DataFrame:
    """One row: raw rows, distinct rows and the copies de-duplication drops."""
    return (raw.groupBy(*RAW_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum("n").cast("long").alias("raw_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.col("n") - 1).cast("long").alias("dropped_copies")))


def registration_quality_report(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per event, counts of copies, missing or bad dates, odd statuses and labels, late rows."""
    grouped = (raw.groupBy(*RAW_VALUE_COLUMNS)
               .agg(F.count(F.lit(1)).alias("copies_n")))
    cal = calendar.select("event_id", "event_date")
    status_key = F.lower(F.trim(F.col("attendee_status")))
    label_key = F.lower(F.trim(F.col("attended")))
    parsed = parse_booking_date("created_date")
    return (grouped.join(cal, "event_id", "left")
            .groupBy("event_id")
            .agg(F.sum("copies_n").alias("rows"),
                 F.sum(F.col("copies_n") - 1).alias("copies"),
                 F.count_if(F.col("booking_ref").isNull()).alias("null_booking_ref"),
                 F.count_if(parsed.isNull()).alias("bad_date"),
                 F.count_if(~F.coalesce(status_key.isin("attending", "cancelled", "booker not attending"),
                                        F.lit(False))).alias("unknown_status"),
                 F.count_if(F.col("attended").isNull() | (F.trim(F.col("attended")) == "")).alias("blank_label"),
                 F.count_if(~F.col("attended").isin("Yes", "No") & label_key.isin("yes", "no")).alias("odd_label"),
                 F.count_if(lead_days("event_date", parsed) < 0).alias("late"))
            .select("event_id", F.col("rows").cast("long"), F.col("copies").cast("long"),
                    "null_booking_ref", "bad_date", "unknown_status", "blank_label", "odd_label", "late"))


# The cleaned registrations as DuckDB SQL over the stored tables; other
# queries' reference SQL starts from it.
CLEAN_REGISTRATIONS_SQL = """
SELECT d.row_id, d.event_id, d.booking_ref, d.attendee_ref,
  CASE WHEN regexp_full_match(d.created_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(d.created_raw, '%d/%m/%Y') AS DATE)
       WHEN regexp_full_match(d.created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(d.created_raw, '%Y-%m-%d') AS DATE) END AS created_date,
  CASE lower(trim(d.status_raw)) WHEN 'attending' THEN 'Attending' WHEN 'cancelled' THEN 'Cancelled'
       WHEN 'booker not attending' THEN 'Booker not attending' END AS attendee_status,
  CASE lower(trim(d.label_raw)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS attended,
  c.event_date,
  CAST(c.event_date - (CASE WHEN regexp_full_match(d.created_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(d.created_raw, '%d/%m/%Y') AS DATE)
       WHEN regexp_full_match(d.created_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(d.created_raw, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS lead_days
FROM (SELECT min(row_id) AS row_id, event_id, booking_ref, created_date AS created_raw, attendee_ref,
             attendee_status AS status_raw, attended AS label_raw
      FROM registrations
      GROUP BY event_id, booking_ref, created_date, attendee_ref, attendee_status, attended, ingested_at) d
LEFT JOIN event_calendar c ON c.event_id = d.event_id
"""


def with_clean(body: str) -> str:
    """Prefix reference SQL with the cleaned registrations as CTE ``clean``."""
    return f"WITH clean AS ({CLEAN_REGISTRATIONS_SQL})\n{body}"


# Per-event dirt counts of the raw registrations.
REGISTRATION_QUALITY_REPORT_SQL = """
WITH g AS (
  SELECT event_id, booking_ref, created_date, attendee_ref, attendee_status, attended, count(*) AS n
  FROM registrations
  GROUP BY event_id, booking_ref, created_date, attendee_ref, attendee_status, attended, ingested_at
), p AS (
  SELECT g.*, c.event_date,
    CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(created_date, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) END AS parsed
  FROM g LEFT JOIN event_calendar c USING (event_id)
)
SELECT event_id,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(n - 1) AS BIGINT) AS copies,
  count(*) FILTER (WHERE booking_ref IS NULL) AS null_booking_ref,
  count(*) FILTER (WHERE parsed IS NULL) AS bad_date,
  count(*) FILTER (WHERE coalesce(lower(trim(attendee_status)) NOT IN ('attending', 'cancelled', 'booker not attending'), TRUE)) AS unknown_status,
  count(*) FILTER (WHERE attended IS NULL OR trim(attended) = '') AS blank_label,
  count(*) FILTER (WHERE attended NOT IN ('Yes', 'No') AND lower(trim(attended)) IN ('yes', 'no')) AS odd_label,
  count(*) FILTER (WHERE event_date - parsed < 0) AS late
FROM p GROUP BY event_id
"""
