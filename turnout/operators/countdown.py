"""Countdown series per event and their stacking into audience pools.

A day spine runs from an event's first booking to the earlier of its last
booking and the eve of the event, so a late booking can stretch the spine
with trailing empty days.  Counted bookings are rows booked before the event
day with a booking reference.  Advert weeks are weeks whose exact population
z-score over the event's countdown weeks is at least 2; every day of such a
week is an advert day.  Spikes are decided per event before pooling.

Registrations are reduced to one row per event and day first; spines, weekly
sums, windows and pool stacking then run on that reduced table, and pool
membership (one row per pool and event) is joined to it rather than to raw
registrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.stats import pop_z_at_least, pop_zscore, squared
from turnout.functions.dates import weeks_left


def _event_days(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("created_date").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("event_id", "created_date")
            .agg(F.first("event_date").alias("event_date"),
                 F.count_if((F.col("created_date") < F.col("event_date"))
                            & F.col("booking_ref").isNotNull()).alias("counted")))


def countdown_days(clean: DataFrame) -> DataFrame:
    """Zero-filled daily countdown per event: event_id, day, days_to_event, weeks_to_event, bookings."""
    days = _event_days(clean)
    bounds = (days.groupBy("event_id")
              .agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"),
                   F.first("event_date").alias("event_date"))
              .withColumn("hi", F.least("hi", F.date_sub("event_date", 1)))
              .filter(F.col("lo") <= F.col("hi")))
    spine = bounds.select("event_id", "event_date", F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = days.select("event_id", F.col("created_date").alias("day"), "counted")
    return (spine.join(counts, ["event_id", "day"], "left")
            .select("event_id", "day",
                    F.datediff("event_date", "day").alias("days_to_event"),
                    weeks_left("day", "event_date").alias("weeks_to_event"),
                    F.coalesce("counted", F.lit(0)).cast("long").alias("bookings")))


def weekly_from_days(days: DataFrame, advert_z: int = 2) -> DataFrame:
    """Weekly countdown counts with population z-scores and exact advert-week flags."""
    weekly = days.groupBy("event_id", "weeks_to_event").agg(F.sum("bookings").cast("long").alias("bookings"))
    by_event = Window.partitionBy("event_id")
    stats = (weekly.withColumn("n", F.count(F.lit(1)).over(by_event))
             .withColumn("s", F.sum("bookings").over(by_event))
             .withColumn("q", F.sum(squared("bookings")).over(by_event)))
    return stats.select("event_id", "weeks_to_event", "bookings",
                        pop_zscore("bookings", "n", "s", "q").alias("z"),
                        pop_z_at_least("bookings", "n", "s", "q", advert_z).alias("ad_week"))


def countdown_weekly_counts(clean: DataFrame, advert_z: int = 2) -> DataFrame:
    """Per event and calendar week before the event: bookings, z and advert flag."""
    return weekly_from_days(countdown_days(clean), advert_z)


def countdown_daily_counts(clean: DataFrame, advert_z: int = 2) -> DataFrame:
    """Per event and spine day: days to event, bookings and the advert flag of its week."""
    days = countdown_days(clean)
    flags = weekly_from_days(days, advert_z).select("event_id", "weeks_to_event", "ad_week")
    return (days.join(flags, ["event_id", "weeks_to_event"], "left")
            .select("event_id", "days_to_event", "bookings",
                    F.coalesce("ad_week", F.lit(0)).alias("ad")))


def drop_spike_weeks(weekly: DataFrame, z_cut: float = 1.0) -> DataFrame:
    """Keep weeks whose z is NULL or below ``z_cut``."""
    return weekly.filter(F.col("z").isNull() | (F.col("z") < z_cut))


def advert_pushes(weekly: DataFrame) -> DataFrame:
    """Per event, each unbroken run of advert weeks with its bookings beyond the event's baseline.

    The baseline is the mean of the weeks that :func:`drop_spike_weeks` keeps.
    """
    calm = F.when(F.col("z").isNull() | (F.col("z") < 1.0), F.col("bookings"))
    late_to_early = Window.partitionBy("event_id").orderBy(F.desc("weeks_to_event"))
    runs = (weekly.withColumn("baseline", F.avg(calm).over(Window.partitionBy("event_id"))).filter("ad_week = 1")
            .withColumn("run", F.col("weeks_to_event") + F.row_number().over(late_to_early)))
    pushes = runs.groupBy("event_id", "run").agg(
        F.max("weeks_to_event").alias("first_week"), F.min("weeks_to_event").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("bookings").cast("long").alias("bookings"), F.first("baseline").alias("baseline"))
    usual = F.col("weeks") * F.col("baseline")
    return (pushes.withColumn("push_no", F.row_number().over(Window.partitionBy("event_id").orderBy(F.desc("first_week"))))
            .withColumn("extra", F.col("bookings") - usual)
            .select("event_id", "push_no", "first_week", "last_week", "weeks", "bookings", "baseline", "extra",
                    F.when(usual != 0, F.col("extra") / usual).alias("uplift")))


def daily_training_table(daily: DataFrame, pools: DataFrame) -> DataFrame:
    """Stack each event's daily countdown rows into every pool of the event."""
    return (daily.join(pools, "event_id")
            .select("pool_id", "pool_name", "event_id", "days_to_event", "bookings", "ad"))


def booking_curve(training: DataFrame) -> DataFrame:
    """Per pool and day before the event, the share of an event's final bookings taken by then.

    ``training`` is the :func:`daily_training_table`.  Mean, least and greatest
    share are over all events of the pool with bookings, each weighing the
    same; an event that has not opened yet counts as 0.
    """
    event = Window.partitionBy("pool_id", "event_id")
    late = event.orderBy(F.desc("days_to_event"))
    taken = (training.withColumn("total", F.sum("bookings").over(event)).filter("total > 0")
             .withColumn("share", F.sum("bookings").over(late) / F.col("total"))
             .withColumn("next", F.coalesce(F.lead("days_to_event").over(late), F.lit(0))))
    # A row holds until the event's next one, the last until the eve of the event.
    held = (taken.filter("days_to_event > next")
            .select("pool_id", "event_id", "share", F.explode(F.sequence(F.col("next") + 1, "days_to_event")).alias("days_to_event")))
    events = taken.groupBy("pool_id").agg(F.count_distinct("event_id").alias("events"))
    # Decimals add up alike in any order, so the mean never falls towards the event.
    exact = F.sum(F.col("share").cast("decimal(20,18)")).cast("double")
    return (held.groupBy("pool_id", "days_to_event")
            .agg(exact.alias("shares"), F.min("share").alias("least"), F.max("share").alias("max_share"), F.count(F.lit(1)).alias("open"))
            .join(events, "pool_id")
            .select("pool_id", "days_to_event", "events", (F.col("shares") / F.col("events")).alias("mean_share"),
                    F.when(F.col("open") < F.col("events"), 0.0).otherwise(F.col("least")).alias("min_share"), "max_share"))


def pooled_registrations(clean: DataFrame, pools: DataFrame) -> DataFrame:
    """Each cleaned registration once per pool of its event."""
    return (clean.join(pools, "event_id")
            .select("pool_id", "pool_name", "row_id", "event_id", "created_date",
                    "attendee_status", "attended", "lead_days"))


def audience_attendance_rate(clean: DataFrame, pools: DataFrame) -> DataFrame:
    """Per pool: complete registrations, Yes among them and their share."""
    complete = (clean.filter(F.col("booking_ref").isNotNull() & F.col("created_date").isNotNull()
                             & F.col("attendee_status").isNotNull() & F.col("attended").isNotNull())
                .groupBy("event_id")
                .agg(F.count(F.lit(1)).alias("complete"),
                     F.count_if(F.col("attended") == "Yes").alias("yes")))
    return (complete.join(pools, "event_id")
            .groupBy("pool_id", "pool_name")
            .agg(F.sum("complete").cast("long").alias("complete"), F.sum("yes").cast("long").alias("yes"))
            .withColumn("rate", F.col("yes") / F.col("complete")))


# Zero-filled daily countdown per event (shared by the countdown SQL below).
_COUNTDOWN_DAYS_SQL = """
, ev_days AS (
  SELECT event_id, created_date, any_value(event_date) AS event_date,
    count(*) FILTER (WHERE created_date < event_date AND booking_ref IS NOT NULL) AS counted
  FROM clean WHERE created_date IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT event_id, any_value(event_date) AS event_date, min(created_date) AS lo,
    least(max(created_date), any_value(event_date) - 1) AS hi
  FROM ev_days GROUP BY 1
), spine AS (
  SELECT event_id, event_date, CAST(lo + CAST(unnest(range(0, hi - lo + 1)) AS INTEGER) AS DATE) AS day
  FROM bounds WHERE lo <= hi
), days AS (
  SELECT s.event_id, s.day, CAST(s.event_date - s.day AS INTEGER) AS days_to_event,
    CAST((CAST(date_trunc('week', s.event_date) AS DATE) - CAST(date_trunc('week', s.day) AS DATE)) / 7 AS INTEGER) AS weeks_to_event,
    CAST(coalesce(e.counted, 0) AS BIGINT) AS bookings
  FROM spine s LEFT JOIN ev_days e ON e.event_id = s.event_id AND e.created_date = s.day
), wk AS (
  SELECT event_id, weeks_to_event, CAST(sum(bookings) AS BIGINT) AS bookings FROM days GROUP BY 1, 2
), wmom AS (
  SELECT *, CAST(count(*) OVER e AS HUGEINT) AS n, CAST(sum(bookings) OVER e AS HUGEINT) AS s,
    CAST(sum(bookings * bookings) OVER e AS HUGEINT) AS q
  FROM wk WINDOW e AS (PARTITION BY event_id)
), weekly AS (
  SELECT event_id, weeks_to_event, bookings,
    CASE WHEN n * q - s * s > 0 THEN CAST(n * bookings - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) END AS z,
    CASE WHEN n * bookings - s > 0 AND (n * bookings - s) * (n * bookings - s) >= 4 * (n * q - s * s) THEN 1 ELSE 0 END AS ad_week
  FROM wmom
), daily AS (
  SELECT d.event_id, d.days_to_event, d.bookings, coalesce(w.ad_week, 0) AS ad
  FROM days d LEFT JOIN weekly w USING (event_id, weeks_to_event)
)
"""

# The countdown CTEs alone, for SQL built on the daily countdown.
COUNTDOWN_DAILY_BASE_SQL = _COUNTDOWN_DAYS_SQL

# Weekly countdown counts per event.
COUNTDOWN_WEEKLY_COUNTS_SQL = _COUNTDOWN_DAYS_SQL + "SELECT * FROM weekly"

# Daily countdown counts per event.
COUNTDOWN_DAILY_COUNTS_SQL = _COUNTDOWN_DAYS_SQL + "SELECT * FROM daily"

# Weekly countdown without the busy weeks.
DROP_SPIKE_WEEKS_SQL = _COUNTDOWN_DAYS_SQL + "SELECT * FROM weekly WHERE z IS NULL OR z < 1"

# Daily countdown stacked into pools.
DAILY_TRAINING_TABLE_SQL = _COUNTDOWN_DAYS_SQL + """
SELECT p.pool_id, p.pool_name, d.event_id, d.days_to_event, d.bookings, d.ad
FROM daily d JOIN (SELECT DISTINCT pool_id, pool_name, event_id FROM pool_members) p USING (event_id)
"""

# Registrations stacked into pools.
POOLED_REGISTRATIONS_SQL = """
SELECT p.pool_id, p.pool_name, c.row_id, c.event_id, c.created_date, c.attendee_status, c.attended, c.lead_days
FROM clean c JOIN (SELECT DISTINCT pool_id, pool_name, event_id FROM pool_members) p USING (event_id)
"""

# Attendance share of complete registrations per pool.
AUDIENCE_ATTENDANCE_RATE_SQL = """
SELECT p.pool_id, p.pool_name, count(*) AS complete, count(*) FILTER (WHERE c.attended = 'Yes') AS yes,
  CAST(count(*) FILTER (WHERE c.attended = 'Yes') AS DOUBLE) / count(*) AS rate
FROM clean c JOIN (SELECT DISTINCT pool_id, pool_name, event_id FROM pool_members) p USING (event_id)
WHERE c.booking_ref IS NOT NULL AND c.created_date IS NOT NULL AND c.attendee_status IS NOT NULL
  AND c.attended IS NOT NULL
GROUP BY 1, 2
"""

# Share of each event's bookings taken by each day before it, averaged per pool.
BOOKING_CURVE_SQL = """
, t AS (
  SELECT p.pool_id, d.event_id, d.days_to_event, d.bookings
  FROM daily d JOIN (SELECT DISTINCT pool_id, event_id FROM pool_members) p USING (event_id)
), e AS (
  SELECT pool_id, event_id, sum(bookings) AS total, max(days_to_event) AS longest FROM t GROUP BY 1, 2 HAVING sum(bookings) > 0
), grid AS (
  SELECT pool_id, CAST(unnest(range(1, max(longest) + 1)) AS INTEGER) AS days_to_event FROM e GROUP BY 1
), s AS (
  SELECT g.pool_id, g.days_to_event, e.event_id, coalesce(sum(t.bookings), 0) / e.total AS share
  FROM grid g JOIN e USING (pool_id)
  LEFT JOIN t ON t.pool_id = e.pool_id AND t.event_id = e.event_id AND t.days_to_event >= g.days_to_event
  GROUP BY g.pool_id, g.days_to_event, e.event_id, e.total
)
SELECT pool_id, days_to_event, count(*) AS events, avg(share) AS mean_share, min(share) AS min_share, max(share) AS max_share
FROM s GROUP BY 1, 2
"""
