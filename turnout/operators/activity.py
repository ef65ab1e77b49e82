"""Booking activity per event: weekly spike report, booking window and label counts.

All of these first reduce cleaned registrations to one row per event and day
(or per event and lead time), so the only work proportional to the raw table
is a partially aggregated group-by; spines, windows and z-scores run on the
reduced table, whose size is bounded by events times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.dates import monday_of
from turnout.functions.stats import pop_mean, pop_sd, pop_z_at_least, pop_zscore, squared


def daily_counts(clean: DataFrame) -> DataFrame:
    """Per event and booking day: all dated rows and those with a booking reference."""
    return (clean.filter(F.col("created_date").isNotNull())
            .groupBy("event_id", "created_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("booking_ref").alias("with_ref"),
                 F.first("event_date").alias("event_date")))


def weekly_activity_report(clean: DataFrame, spike_z: int = 2, report_digits: int = 4) -> DataFrame:
    """Zero-filled weekly counts from each event's first booking, with z-scores and spike flags.

    Week 1 starts on the Monday on or before the first booking.  ``z`` uses the
    population deviation over all weeks, empty ones included.  ``report_spike``
    compares z rounded half-even to ``report_digits`` places with ``spike_z``;
    ``advert_week`` is the exact ``z >= spike_z``; ``chart_spike`` is
    ``bookings > mean + spike_z * sd``.
    """
    daily = daily_counts(clean)
    by_event = Window.partitionBy("event_id")
    weekly = (daily
              .withColumn("monday0", monday_of(F.min("created_date").over(by_event)))
              .withColumn("week_no", (F.floor(F.datediff("created_date", "monday0") / 7) + 1).cast("int"))
              .groupBy("event_id", "monday0", "week_no")
              .agg(F.sum("rows").alias("bookings")))
    spine = (weekly.groupBy("event_id", "monday0").agg(F.max("week_no").alias("last_week"))
             .select("event_id", "monday0", F.explode(F.sequence(F.lit(1), "last_week")).alias("week_no")))
    filled = (spine.join(weekly, ["event_id", "monday0", "week_no"], "left")
              .withColumn("bookings", F.coalesce("bookings", F.lit(0)).cast("long")))
    stats = (filled.withColumn("n", F.count(F.lit(1)).over(by_event))
             .withColumn("s", F.sum("bookings").over(by_event))
             .withColumn("q", F.sum(squared("bookings")).over(by_event)))
    z = pop_zscore("bookings", "n", "s", "q")
    sd = pop_sd("n", "s", "q")
    mean = pop_mean("n", "s")
    return stats.select(
        "event_id", "week_no",
        F.date_add("monday0", (F.col("week_no") - 1) * 7).alias("week_start"),
        "bookings",
        z.alias("z"),
        F.when(F.bround(z, report_digits) > spike_z, 1).otherwise(0).alias("report_spike"),
        pop_z_at_least("bookings", "n", "s", "q", spike_z).alias("advert_week"),
        pop_z_at_least("bookings", "n", "s", "q", spike_z, strict=True).alias("chart_spike"),
        mean.alias("mean"), sd.alias("sd"), (mean + spike_z * sd).alias("threshold"))


def series_bounds(clean: DataFrame) -> DataFrame:
    """Per event: first and last booking, lead range, dated rows and rows on or after the event day."""
    return (clean.filter(F.col("created_date").isNotNull())
            .groupBy("event_id")
            .agg(F.first("event_date").alias("event_date"),
                 F.min("created_date").alias("first_booking"),
                 F.max("created_date").alias("last_booking"),
                 F.min("lead_days").alias("min_lead"),
                 F.max("lead_days").alias("max_lead"),
                 F.count(F.lit(1)).alias("dated"),
                 F.count_if(F.col("lead_days") == 0).alias("on_event_day"),
                 F.count_if(F.col("lead_days") < 0).alias("after_event")))


def missing_label_counts(clean: DataFrame) -> DataFrame:
    """Per event: registrations, Yes, No and blank labels, and the blank share."""
    return (clean.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.count_if(F.col("attended") == "Yes").alias("yes"),
                 F.count_if(F.col("attended") == "No").alias("no"))
            .withColumn("blank", F.col("registrations") - F.col("yes") - F.col("no"))
            .withColumn("blank_share", F.col("blank") / F.col("registrations")))


def label_histogram_by_lead(clean: DataFrame) -> DataFrame:
    """Yes and No counts at each lead time over all events."""
    return (clean.filter(F.col("lead_days").isNotNull() & F.col("attended").isNotNull())
            .groupBy("lead_days")
            .agg(F.count_if(F.col("attended") == "Yes").alias("yes"),
                 F.count_if(F.col("attended") == "No").alias("no"))
            .withColumn("share_yes", F.col("yes") / (F.col("yes") + F.col("no"))))


def daily_attendance_pct(clean: DataFrame) -> DataFrame:
    """Per event and booking day: labelled rows and the percentage that attended."""
    return (clean.filter(F.col("created_date").isNotNull() & F.col("attended").isNotNull())
            .groupBy("event_id", "created_date")
            .agg(F.count(F.lit(1)).alias("labelled"),
                 F.count_if(F.col("attended") == "Yes").alias("yes"))
            .select("event_id", "created_date", "labelled",
                    (F.lit(100.0) * F.col("yes") / F.col("labelled")).alias("attendance_pct")))


# Weekly spike report per event.
WEEKLY_ACTIVITY_REPORT_SQL = """
, daily AS (
  SELECT event_id, created_date, count(*) AS rows FROM clean WHERE created_date IS NOT NULL GROUP BY 1, 2
), firsts AS (
  SELECT event_id, CAST(date_trunc('week', min(created_date)) AS DATE) AS monday0 FROM daily GROUP BY 1
), weekly AS (
  SELECT d.event_id, f.monday0, CAST(floor((d.created_date - f.monday0) / 7) + 1 AS INTEGER) AS week_no,
         sum(d.rows) AS bookings
  FROM daily d JOIN firsts f USING (event_id) GROUP BY 1, 2, 3
), spine AS (
  SELECT event_id, monday0, CAST(unnest(range(1, max(week_no) + 1)) AS INTEGER) AS week_no
  FROM weekly GROUP BY 1, 2
), filled AS (
  SELECT s.event_id, s.monday0, s.week_no, CAST(coalesce(w.bookings, 0) AS BIGINT) AS bookings
  FROM spine s LEFT JOIN weekly w USING (event_id, monday0, week_no)
), mom AS (
  SELECT *, CAST(count(*) OVER e AS HUGEINT) AS n, CAST(sum(bookings) OVER e AS HUGEINT) AS s,
         CAST(sum(bookings * bookings) OVER e AS HUGEINT) AS q
  FROM filled WINDOW e AS (PARTITION BY event_id)
), z AS (
  SELECT *, n * bookings - s AS d, n * q - s * s AS v FROM mom
)
SELECT event_id, week_no, CAST(monday0 + 7 * (week_no - 1) AS DATE) AS week_start, bookings,
  CASE WHEN v > 0 THEN CAST(d AS DOUBLE) / sqrt(CAST(v AS DOUBLE)) END AS z,
  CASE WHEN v > 0 AND round_even(CAST(d AS DOUBLE) / sqrt(CAST(v AS DOUBLE)), 4) > 2 THEN 1 ELSE 0 END AS report_spike,
  CASE WHEN d > 0 AND d * d >= 4 * v THEN 1 ELSE 0 END AS advert_week,
  CASE WHEN d > 0 AND d * d > 4 * v THEN 1 ELSE 0 END AS chart_spike,
  CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean,
  sqrt(CAST(v AS DOUBLE)) / CAST(n AS DOUBLE) AS sd,
  CAST(s AS DOUBLE) / CAST(n AS DOUBLE) + 2 * (sqrt(CAST(v AS DOUBLE)) / CAST(n AS DOUBLE)) AS threshold
FROM z
"""

# Booking window per event.
SERIES_BOUNDS_SQL = """
SELECT event_id, any_value(event_date) AS event_date, min(created_date) AS first_booking,
  max(created_date) AS last_booking, min(lead_days) AS min_lead, max(lead_days) AS max_lead,
  count(*) AS dated, count(*) FILTER (WHERE lead_days = 0) AS on_event_day,
  count(*) FILTER (WHERE lead_days < 0) AS after_event
FROM clean WHERE created_date IS NOT NULL GROUP BY event_id
"""

# Label counts per event.
MISSING_LABEL_COUNTS_SQL = """
SELECT event_id, count(*) AS registrations,
  count(*) FILTER (WHERE attended = 'Yes') AS yes, count(*) FILTER (WHERE attended = 'No') AS no,
  count(*) FILTER (WHERE attended IS NULL) AS blank,
  CAST(count(*) FILTER (WHERE attended IS NULL) AS DOUBLE) / count(*) AS blank_share
FROM clean GROUP BY event_id
"""

# Label histogram over lead times.
LABEL_HISTOGRAM_BY_LEAD_SQL = """
SELECT lead_days, count(*) FILTER (WHERE attended = 'Yes') AS yes, count(*) FILTER (WHERE attended = 'No') AS no,
  CAST(count(*) FILTER (WHERE attended = 'Yes') AS DOUBLE) / count(*) AS share_yes
FROM clean WHERE lead_days IS NOT NULL AND attended IS NOT NULL GROUP BY lead_days
"""

# Attendance percentage per event and booking day.
DAILY_ATTENDANCE_PCT_SQL = """
SELECT event_id, created_date, count(*) AS labelled,
  100.0 * count(*) FILTER (WHERE attended = 'Yes') / count(*) AS attendance_pct
FROM clean WHERE created_date IS NOT NULL AND attended IS NOT NULL GROUP BY 1, 2
"""
