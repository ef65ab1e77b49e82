"""Campaigns still open for booking: daily forecasts with planned adverts, and where they end.

Everything is seen from one day: only registrations that had reached the store by then count.  Each event's days
since its campaign opened, less what its adverts brought, are carried on by the seasonal forecaster; planned
adverts then add the event's advert effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.dates import weeks_left
from turnout.operators import forecast
from turnout.session import materialize


def advert_days(plan: DataFrame) -> DataFrame:
    """(event_id, day) of every planned push, both ends included; a push without a last day takes one day."""
    last = F.coalesce("last_day", "first_day")
    return (plan.filter(last >= F.col("first_day"))
            .select("event_id", F.explode(F.sequence("first_day", last)).alias("day")).distinct())


def known_by(registrations: DataFrame, as_of: str) -> DataFrame:
    """Raw registrations that had reached the store before the day ``as_of``."""
    return registrations.filter(F.col("ingested_at") < F.lit(as_of).cast(dict(registrations.dtypes)["ingested_at"]))


def _history(clean: DataFrame, calendar: DataFrame, adverts: DataFrame, as_of: Column) -> DataFrame:
    """Bookings and advert flag of each day since an event's campaign opened, up to the eve of the event or of ``as_of``."""
    end = F.date_sub(F.least("event_date", as_of), 1)
    days = (calendar.filter(F.col("campaign_start") <= end)
            .select("event_id", F.explode(F.sequence("campaign_start", end)).alias("day")))
    booked = clean.groupBy("event_id", F.col("created_date").alias("day")).agg(F.count(F.lit(1)).alias("y"))
    return (days.join(booked, ["event_id", "day"], "left").join(adverts.withColumn("ad", F.lit(1.0)), ["event_id", "day"], "left")
            .select("event_id", "day", F.coalesce("y", F.lit(0)).cast("double").alias("y"), F.coalesce("ad", F.lit(0.0)).alias("ad")))


def advert_effects(history: DataFrame) -> DataFrame:
    """Per event the bookings an advert day adds (``effect``), and over its ``n`` days the sums of bookings and squares without it.

    The effect is fitted to changes from day to day, so a campaign's slow rise doesn't count as an advert's.
    Events whose past has no change of the flag take ``shared``, the effect over all others together.
    """
    in_time = Window.partitionBy("event_id").orderBy("day")
    change = lambda c: F.col(c) - F.lag(c).over(in_time)
    sums = (history.withColumn("dy", change("y")).withColumn("da", change("ad")).groupBy("event_id")
            .agg(F.coalesce(F.sum(F.col("dy") * F.col("da")), F.lit(0.0)).alias("yx"), F.coalesce(F.sum(F.col("da") * F.col("da")), F.lit(0.0)).alias("xx"),
                 F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy"), F.sum("ad").alias("ads"),
                 F.sum(F.col("y") * F.col("ad")).alias("ya"), F.count(F.lit(1)).alias("n")))
    everyone = Window.partitionBy()  # one row per event
    shared = F.coalesce(F.try_divide(F.sum("yx").over(everyone), F.sum("xx").over(everyone)), F.lit(0.0))
    fitted = sums.withColumn("shared", shared).withColumn("effect", F.coalesce(F.try_divide("yx", "xx"), F.col("shared")))
    calm, squares = F.col("y") - F.col("effect") * F.col("ads"), F.col("yy") - 2 * F.col("effect") * F.col("ya") + F.col("effect") ** 2 * F.col("ads")
    return fitted.select("event_id", "effect", "shared", calm.alias("calm"), squares.alias("squares"), "n")


def forecast_open_campaigns(clean: DataFrame, calendar: DataFrame, plan: DataFrame, as_of: str) -> DataFrame:
    """For each event open on ``as_of``, the bookings expected on each day that is left, with 95% bounds.

    ``clean`` holds the registrations known by then (:func:`known_by`).  ``base`` is the forecast without future
    adverts and never below 0; an advert day adds ``ad_effect``, one value per event.  An event whose campaign opens
    on ``as_of`` gets the mean day of all others.
    """
    today = F.lit(as_of).cast("date")
    adverts = materialize(advert_days(plan))
    history = materialize(_history(clean, calendar, adverts, today))
    effects = materialize(advert_effects(history))
    open_events = calendar.filter((F.col("campaign_start") <= today) & (F.col("event_date") > today)).select("event_id", "event_date")
    days = (open_events.select("*", F.explode(F.sequence(today, F.date_sub("event_date", 1))).alias("day"))
            .withColumn("step", F.datediff("day", today) + 1))
    past = (history.join(open_events, "event_id").join(effects.select("event_id", "effect"), "event_id")
            .select("event_id", "day", (F.col("y") - F.col("effect") * F.col("ad")).alias("y"), F.lit("train").alias("part")))
    both = past.unionByName(days.select("event_id", "day", F.lit(None).cast("double").alias("y"), F.lit("test").alias("part")))
    order = Window.partitionBy("event_id").orderBy("day")
    rows = materialize(both.select(F.col("event_id").alias("pool_id"), F.row_number().over(order).alias("pos"), "y", F.lit(0.0).alias("ad"), "part"))
    ahead = forecast.arima(rows, True).select(F.col("pool_id").alias("event_id"), "step", "forecast", "variance")
    per_day = lambda c: F.coalesce(F.try_divide(F.sum(c), F.sum("n")), F.lit(0.0))
    usual = effects.agg(per_day("calm").alias("mean"), per_day("squares").alias("square"), F.coalesce(F.max("shared"), F.lit(0.0)).alias("shared"))
    known = clean.groupBy("event_id").agg(F.count(F.lit(1)).alias("known"))
    # One row of totals.
    joined = (days.join(ahead, ["event_id", "step"], "left").join(effects.select("event_id", "effect"), "event_id", "left").join(known, "event_id", "left")
              .join(adverts.withColumn("ad", F.lit(1)), ["event_id", "day"], "left").crossJoin(F.broadcast(usual)))
    base = F.greatest(F.coalesce("forecast", "mean"), F.lit(0.0))
    least = F.min("base").over(Window.partitionBy("event_id"))
    spread = forecast.Z95 * F.sqrt(F.greatest(F.coalesce("variance", F.col("square") - F.col("mean") ** 2), F.lit(0.0)))
    return (joined.select("event_id", "day", F.datediff("event_date", "day").alias("days_to_event"), F.coalesce("known", F.lit(0)).cast("long").alias("known"),
                          F.coalesce("ad", F.lit(0)).alias("ad"), base.alias("base"), F.coalesce("effect", "shared").alias("effect"), spread.alias("spread"))
            # An advert that seems to cost bookings can't cost more than there are.
            .withColumn("ad_effect", F.greatest(F.col("effect"), -least)).withColumn("forecast", F.col("base") + F.col("ad") * F.col("ad_effect"))
            .select("event_id", "day", "days_to_event", "known", "ad", "base", "ad_effect", "forecast",
                    F.greatest(F.col("forecast") - F.col("spread"), F.lit(0.0)).alias("lower"), (F.col("forecast") + F.col("spread")).alias("upper")))


def show_rates(clean: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """Per audience the complete registrations of past events and the Yes among them; also their totals over all events."""
    complete = (F.col("booking_ref").isNotNull() & F.col("created_date").isNotNull() & F.col("attendee_status").isNotNull()
                & F.col("attended").isNotNull())
    past = calendar.filter(F.col("event_date") < F.lit(as_of).cast("date")).select("event_id", "audience")
    counts = (clean.filter(complete).groupBy("event_id").agg(F.count(F.lit(1)).alias("complete"), F.count_if(F.col("attended") == "Yes").alias("yes"))
              .join(past, "event_id").groupBy("audience").agg(F.sum("complete").alias("complete"), F.sum("yes").alias("yes")))
    everyone = Window.partitionBy()  # one row per audience
    return counts.select("audience", "complete", "yes", F.sum("complete").over(everyone).alias("all_complete"), F.sum("yes").over(everyone).alias("all_yes"))


def campaign_outlook(forecasts: DataFrame, clean: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """Per open event: expected final bookings and attendees, and the first day on which its seats are gone.

    ``forecasts`` has the days of :func:`forecast_open_campaigns`; ``clean`` holds the registrations known by then.
    Attendance follows past events of the same audience, or all past events where there are none.
    """
    rates = materialize(show_rates(clean, calendar, as_of))
    overall = rates.agg(F.try_divide(F.max("all_yes"), F.max("all_complete")).alias("overall"))
    by_audience = rates.filter("audience is not null").select("audience", F.try_divide("yes", "complete").alias("rate"))
    # Seats are compared with running totals; a campaign has a bounded number of days.
    taken = F.col("known") + F.sum("forecast").over(Window.partitionBy("event_id").orderBy("day"))
    days = (forecasts.withColumn("taken", taken)
            .join(calendar.select("event_id", "event_date", "audience", "capacity"), "event_id"))
    start = F.lit(as_of).cast("date")
    ends = days.groupBy("event_id", "event_date", "audience", "capacity", "known").agg(
        F.sum("forecast").alias("remaining"), F.min(F.when(F.col("taken") >= F.col("capacity"), F.col("day"))).alias("full_day"))
    bookings, rate = F.col("known") + F.col("remaining"), F.coalesce("rate", "overall")
    return (ends.join(by_audience, "audience", "left").crossJoin(F.broadcast(overall))  # one row
            .select("event_id", "event_date", "known", "remaining", bookings.alias("bookings"), rate.alias("show_rate"),
                    (bookings * rate).alias("attendees"), "capacity",
                    F.when(F.col("known") >= F.col("capacity"), start).otherwise(F.col("full_day")).alias("full_on")))


def advert_detection_check(weekly: DataFrame, calendar: DataFrame, plan: DataFrame) -> DataFrame:
    """Per event, how many planned pushes show as spikes in the weekly bookings, and how many spikes a push explains.

    ``weekly`` has the weekly countdown counts.  A push counts once, in all weeks that its days lie in.
    """
    last = F.coalesce("last_day", "first_day")
    pushes = (plan.filter(last >= F.col("first_day")).join(calendar.select("event_id", "event_date"), "event_id")
              .select("event_id", "plan_id", F.explode(F.sequence(weeks_left(last, F.col("event_date")), weeks_left(F.col("first_day"), F.col("event_date")))).alias("weeks_to_event")))
    met = materialize(weekly.join(pushes, ["event_id", "weeks_to_event"]).select("event_id", "weeks_to_event", "plan_id", "ad_week"))
    found = met.groupBy("event_id", "plan_id").agg(F.max("ad_week").alias("spike")).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("pushes"), F.sum("spike").cast("long").alias("found"))
    touched = met.select("event_id", "weeks_to_event", F.lit(True).alias("touched")).distinct()
    weeks = weekly.join(touched, ["event_id", "weeks_to_event"], "left").withColumn("touched", F.coalesce("touched", F.lit(False)))
    counts = weeks.groupBy("event_id").agg(
        F.sum("ad_week").cast("long").alias("spikes"), F.count_if((F.col("ad_week") == 1) & F.col("touched")).alias("explained"),
        F.avg(F.when(F.col("touched"), F.col("bookings"))).alias("on"), F.avg(F.when(~F.col("touched"), F.col("bookings"))).alias("off"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (counts.join(found, "event_id", "left").select("event_id", zero("pushes"), zero("found"), "spikes", "explained", "on", "off")
            .select("event_id", "pushes", "found", "spikes", "explained", F.try_divide("found", "pushes").alias("found_share"),
                    F.try_divide("explained", "spikes").alias("explained_share"), (F.try_divide("on", "off") - 1).alias("uplift")))


# Planned pushes against the spikes of the weekly countdown; follows the shared countdown SQL.
ADVERT_DETECTION_CHECK_SQL = """
, pushes AS (
  SELECT p.event_id, p.plan_id, date_trunc('week', p.first_day) AS lo, coalesce(p.last_day, p.first_day) AS hi, c.event_date
  FROM advert_plan p JOIN event_calendar c USING (event_id) WHERE coalesce(p.last_day, p.first_day) >= p.first_day
), met AS (
  SELECT w.event_id, w.weeks_to_event, w.ad_week, p.plan_id
  FROM weekly w JOIN pushes p ON p.event_id = w.event_id
    AND date_trunc('week', p.event_date) - to_days(7 * w.weeks_to_event) BETWEEN p.lo AND p.hi
), f AS (
  SELECT event_id, count(*) AS pushes, sum(spike) AS found
  FROM (SELECT event_id, plan_id, max(ad_week) AS spike FROM met GROUP BY 1, 2) GROUP BY 1
), w AS (
  SELECT w.*, (w.event_id, w.weeks_to_event) IN (SELECT (event_id, weeks_to_event) FROM met) AS touched FROM weekly w
), s AS (
  SELECT event_id, sum(ad_week) AS spikes, count(*) FILTER (WHERE ad_week = 1 AND touched) AS explained,
    avg(bookings) FILTER (WHERE touched) AS busy, avg(bookings) FILTER (WHERE NOT touched) AS calm
  FROM w GROUP BY 1
)
SELECT s.event_id, coalesce(pushes, 0) AS pushes, coalesce(found, 0) AS found, spikes, explained,
  CASE WHEN pushes > 0 THEN found / pushes END AS found_share, CASE WHEN spikes > 0 THEN explained / spikes END AS explained_share,
  CASE WHEN calm <> 0 THEN busy / calm - 1 END AS uplift
FROM s LEFT JOIN f USING (event_id)
"""
