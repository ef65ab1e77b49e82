"""Booking-forecast requests: validation, the day horizon, predicted totals and attendees.

A request is a form with a campaign start, an event day, the day the forecast
is asked for, the bookings taken so far and an audience.  Every field is text
until validated; the first broken rule is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import DAY_FIRST_REGEX
from turnout.operators.imputation import logistic_probability

# Validation outcomes, in the order the rules are checked.
REASONS = ("missing_field", "bad_date", "same_start_event", "start_before_1900",
           "event_not_after_start", "as_of_outside", "empty_horizon", "bad_count",
           "unknown_audience", "ok")

# Bookings so far: digits without a leading zero, 1 to 99999.
COUNT_REGEX = r"^[1-9][0-9]{0,4}$"

REQUEST_FIELDS = ("start_date", "event_date", "as_of_date", "bookings", "audience")


def _day(c):
    return F.when(c.rlike(DAY_FIRST_REGEX), F.try_to_date(c, "d/M/yyyy"))


def pool_lookup(pools: DataFrame) -> DataFrame:
    """Lower-case pool name to pool id."""
    return (pools.select(F.lower(F.col("pool_name")).alias("audience_key"), "pool_id")
            .groupBy("audience_key").agg(F.min("pool_id").alias("pool_id")))


def validate_prediction_requests(requests: DataFrame, pools: DataFrame) -> DataFrame:
    """Each request with the first rule it breaks, or ``ok`` and its parsed values."""
    trimmed = requests.select("request_id", *[F.trim(F.col(c)).alias(c) for c in REQUEST_FIELDS])
    names = pool_lookup(pools)
    parsed = (trimmed.join(names, F.lower(trimmed["audience"]) == names["audience_key"], "left")
              .withColumn("s", _day(F.col("start_date")))
              .withColumn("e", _day(F.col("event_date")))
              .withColumn("a", _day(F.col("as_of_date"))))
    missing = None
    for c in REQUEST_FIELDS:
        cond = F.col(c).isNull() | (F.col(c) == "")
        missing = cond if missing is None else missing | cond
    s, e, a = F.col("s"), F.col("e"), F.col("a")
    reason = (F.when(missing, "missing_field")
              .when(s.isNull() | e.isNull() | a.isNull(), "bad_date")
              .when(s == e, "same_start_event")
              .when(F.year(s) < 1900, "start_before_1900")
              .when(e < s, "event_not_after_start")
              .when((a < s) | (a > e), "as_of_outside")
              .when(a == e, "empty_horizon")
              .when(~F.col("bookings").rlike(COUNT_REGEX), "bad_count")
              .when(F.col("pool_id").isNull(), "unknown_audience")
              .otherwise("ok"))
    ok = F.col("reason") == "ok"
    return (parsed.withColumn("reason", reason)
            .select("request_id", "reason",
                    F.when(ok, s).alias("start"), F.when(ok, e).alias("event"), F.when(ok, a).alias("as_of"),
                    F.when(ok, F.col("bookings").cast("int")).alias("bookings"),
                    F.when(ok, F.col("pool_id")).alias("pool_id")))


def forecast_horizon(valid: DataFrame) -> DataFrame:
    """One row per valid request and day from start to the eve of the event."""
    return (valid.filter(F.col("reason") == "ok")
            .select("request_id", "as_of",
                    F.posexplode(F.sequence("start", F.date_sub("event", 1))).alias("pos", "day"))
            .select("request_id", "day", (F.col("pos") + 1).cast("int").alias("day_no"),
                    (F.col("day") >= F.col("as_of")).alias("remaining"), F.lit(0).alias("ad")))


def request_outcomes(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Requests per validation outcome and normalised audience, with first and last submission."""
    return (validated.select("request_id", "reason")
            .join(requests.select("request_id", "audience", "submitted_at"), "request_id")
            .groupBy("reason", F.lower(F.trim(F.col("audience"))).alias("audience_key"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("submitted_at").alias("first_submitted"),
                 F.max("submitted_at").alias("last_submitted")))


def _day_no_sum(first: Column, last: Column) -> Column:
    """Sum of the whole numbers from ``first`` to ``last`` (0 when ``last < first``)."""
    n = F.greatest(last - first + 1, F.lit(0)).cast("double")
    return n * (first + last).cast("double") / 2


def predict_totals(requests: DataFrame, models: DataFrame, advert_days: int = 7) -> DataFrame:
    """Current bookings plus remaining daily predictions, without and with an advert.

    ``models`` has ``pool_id, b_day, b_ad, ad_effect``.  Horizon day ``d``
    (day 1 is the campaign start, the last day the eve of the event) is
    predicted ``b_day * d`` (no advert on the horizon), and the days from the
    request's current date on remain.  The advert multiplies the first
    ``advert_days`` remaining predictions by ``1 + ad_effect``.  Remaining
    days are a run of consecutive day numbers, so both sums are arithmetic
    series per request: no row per day is built.  Totals are rounded half-even.
    A pool without a model, having no days to learn from, adds no bookings.
    """
    last = F.datediff("event", "start")
    first = F.datediff("as_of", "start") + 1
    advert_last = F.least(last, first + F.lit(advert_days - 1))
    rest = F.col("b_day") * _day_no_sum(first, last)
    rest_ad = rest + F.col("ad_effect") * F.col("b_day") * _day_no_sum(first, advert_last)
    return (requests.filter(F.col("reason") == "ok")
            .join(models.select("pool_id", "b_day", "ad_effect"), "pool_id", "left").fillna(0.0, ["b_day", "ad_effect"])
            .select("request_id", "pool_id", "bookings",
                    (F.col("bookings") + rest).alias("total_no_ad"),
                    (F.col("bookings") + rest_ad).alias("total_with_ad"))
            .withColumn("bookings_no_ad", F.bround("total_no_ad", 0).cast("long"))
            .withColumn("bookings_with_ad", F.bround("total_with_ad", 0).cast("long")))


def expected_attendees(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Rounded predicted totals times the pool's attendance rate, floored, for both scenarios."""
    return (totals.join(rates.select("pool_id", "rate"), "pool_id", "left")
            .select("request_id", "pool_id", "bookings_no_ad", "bookings_with_ad", "rate",
                    F.floor(F.col("bookings_no_ad") * F.col("rate")).cast("long").alias("attendees_no_ad"),
                    F.floor(F.col("bookings_with_ad") * F.col("rate")).cast("long").alias("attendees_with_ad")))


# Request validation over the stored request forms.
VALIDATE_PREDICTION_REQUESTS_SQL = """
WITH t AS (
  SELECT request_id, trim(start_date) AS start_date, trim(event_date) AS event_date,
    trim(as_of_date) AS as_of_date, trim(bookings) AS bookings, trim(audience) AS audience
  FROM prediction_requests
), names AS (
  SELECT lower(pool_name) AS audience_key, min(pool_id) AS pool_id FROM pool_members GROUP BY 1
), p AS (
  SELECT t.*, n.pool_id,
    CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(start_date, '%d/%m/%Y') AS DATE) END AS s,
    CASE WHEN regexp_full_match(event_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(event_date, '%d/%m/%Y') AS DATE) END AS e,
    CASE WHEN regexp_full_match(as_of_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(as_of_date, '%d/%m/%Y') AS DATE) END AS a
  FROM t LEFT JOIN names n ON lower(t.audience) = n.audience_key
), r AS (
  SELECT *, CASE
    WHEN start_date IS NULL OR start_date = '' OR event_date IS NULL OR event_date = '' OR as_of_date IS NULL
      OR as_of_date = '' OR bookings IS NULL OR bookings = '' OR audience IS NULL OR audience = '' THEN 'missing_field'
    WHEN s IS NULL OR e IS NULL OR a IS NULL THEN 'bad_date'
    WHEN s = e THEN 'same_start_event'
    WHEN year(s) < 1900 THEN 'start_before_1900'
    WHEN e < s THEN 'event_not_after_start'
    WHEN a < s OR a > e THEN 'as_of_outside'
    WHEN a = e THEN 'empty_horizon'
    WHEN NOT regexp_full_match(bookings, '[1-9][0-9]{0,4}') THEN 'bad_count'
    WHEN pool_id IS NULL THEN 'unknown_audience'
    ELSE 'ok' END AS reason
  FROM p
)
SELECT request_id, reason,
  CASE WHEN reason = 'ok' THEN s END AS start, CASE WHEN reason = 'ok' THEN e END AS event,
  CASE WHEN reason = 'ok' THEN a END AS as_of,
  CASE WHEN reason = 'ok' THEN CAST(bookings AS INTEGER) END AS bookings,
  CASE WHEN reason = 'ok' THEN pool_id END AS pool_id
FROM r
"""

# Day horizon of every valid request.
FORECAST_HORIZON_SQL = f"""
WITH v AS ({VALIDATE_PREDICTION_REQUESTS_SQL})
SELECT request_id, CAST(start + CAST(i AS INTEGER) AS DATE) AS day, CAST(i + 1 AS INTEGER) AS day_no,
  CAST(start + CAST(i AS INTEGER) AS DATE) >= as_of AS remaining, 0 AS ad
FROM (SELECT *, unnest(range(0, event - start)) AS i FROM v WHERE reason = 'ok')
"""

# Requests per outcome and audience.
REQUEST_OUTCOMES_SQL = f"""
WITH v AS ({VALIDATE_PREDICTION_REQUESTS_SQL})
SELECT v.reason, lower(trim(r.audience)) AS audience_key, count(*) AS requests,
  min(r.submitted_at) AS first_submitted, max(r.submitted_at) AS last_submitted
FROM v JOIN prediction_requests r USING (request_id) GROUP BY 1, 2
"""


def weighted_attendance(horizon: DataFrame, requests: DataFrame, models: DataFrame,
                        attendance_models: DataFrame) -> DataFrame:
    """Per request: forecast daily bookings weighted by each day's predicted attendance probability.

    ``models`` has the pool's booking coefficients ``b_day, b_ad``;
    ``attendance_models`` the pool's logistic attendance model on lead days
    (``pool_id, a, b, kind``).  A remaining day's lead is the days from it to
    the event.  Returns the forecast bookings, the expected attendees among
    them and their percentage.
    """
    lead = F.datediff(F.col("event"), F.col("day")).cast("double")
    # The models have one row per pool, so they meet the requests and not their days.
    modelled = (requests.filter(F.col("reason") == "ok").select("request_id", "pool_id", "event")
                .join(F.broadcast(models.select("pool_id", "b_day", "b_ad")), "pool_id", "left").fillna(0.0, ["b_day", "b_ad"])
                .join(F.broadcast(attendance_models.select("pool_id", "a", "b", "kind")), "pool_id", "left"))
    # Spark takes the days for no larger than the requests they are made from, and would broadcast them.
    days = (horizon.filter(F.col("remaining"))
            .join(modelled.hint("shuffle_hash"), "request_id")
            .withColumn("pred", F.col("b_day") * F.col("day_no") + F.col("b_ad") * F.col("ad"))
            .withColumn("p_attend", logistic_probability(F.col("kind"), F.col("a"), F.col("b"), lead)))
    return (days.groupBy("request_id", "pool_id")
            .agg(F.sum("pred").alias("forecast_bookings"),
                 F.sum(F.col("pred") * F.col("p_attend")).alias("expected_attendees"))
            .withColumn("attendance_pct", F.when(F.col("forecast_bookings") != 0,
                                                 F.lit(100.0) * F.col("expected_attendees") / F.col("forecast_bookings"))))
