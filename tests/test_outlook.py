"""Forecasts of open campaigns with planned adverts, on made-up events with known daily bookings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from turnout.operators import classify, outlook
from turnout.plans import queries as Q

AS_OF = "2023-10-01"
DAY = dt.timedelta(1)


def made_up_campaigns(spark, a=4, c=3, extra_plan=()):
    """Events that get ``a`` bookings a day, or ``a + c`` on an advert day."""
    day = dt.date(2023, 10, 1)
    calendar = [("A", day - 60 * DAY, day + 12 * DAY, "x", 300), ("B", day - 20 * DAY, day + 5 * DAY, "x", None), ("C", day, day + 3 * DAY, None, 1),
                ("past", day - 90 * DAY, day - 30 * DAY, "x", 10), ("later", day + DAY, day + 30 * DAY, "x", 10)]
    plan = [(1, "A", day - 50 * DAY, day - 47 * DAY), (2, "A", day - 48 * DAY, None), (3, "A", day + 2 * DAY, day + 3 * DAY),
            (4, "past", day - 80 * DAY, day - 76 * DAY), (5, "B", day + DAY, None), (6, "B", day - 3 * DAY, day - 4 * DAY), *extra_plan]
    pushed = {(e, f + i * DAY) for _, e, f, l in plan for i in range(((l or f) - f).days + 1)}
    rows = []
    for event, start, end, *_ in calendar:
        for i in range((min(end, day) - start).days):
            when = start + i * DAY
            rows += [(len(rows) + k, event, "b", "Yes" if k % 2 else "No", when, end) for k in range(a + c * ((event, when) in pushed))]
    clean = spark.createDataFrame(rows, "row_id long, event_id string, booking_ref string, attended string, created_date date, event_date date")
    clean = clean.withColumn("attendee_status", F.lit("Attending"))
    return (clean, spark.createDataFrame(calendar, "event_id string, campaign_start date, event_date date, audience string, capacity long"),
            spark.createDataFrame(plan, "plan_id long, event_id string, first_day date, last_day date"))


def test_steady_bookings_are_carried_on(spark):
    clean, calendar, plan = made_up_campaigns(spark)
    rows = outlook.forecast_open_campaigns(clean, calendar, plan, AS_OF).collect()
    assert {(r["event_id"], r["days_to_event"]) for r in rows} == {(e, i + 1) for e, n in (("A", 12), ("B", 5), ("C", 3)) for i in range(n)}
    for r in rows:
        assert r["base"] == pytest.approx(4, rel=0.01) and r["ad_effect"] == pytest.approx(3, rel=0.01)
        assert r["forecast"] == r["base"] + r["ad"] * r["ad_effect"] and r["lower"] <= r["forecast"] <= r["upper"]
    assert sorted((r["event_id"], r["day"].day) for r in rows if r["ad"]) == [("A", 3), ("A", 4), ("B", 2)]


def test_outlook_adds_up(spark):
    clean, calendar, plan = made_up_campaigns(spark)
    days = outlook.forecast_open_campaigns(clean, calendar, plan, AS_OF)
    found = {r["event_id"]: r for r in outlook.campaign_outlook(days, clean, calendar, AS_OF).collect()}
    known = 60 * 4 + 4 * 3
    assert found["A"]["known"] == known and found["A"]["bookings"] == pytest.approx(known + 12 * 4 + 2 * 3, rel=0.01)
    # 252 known; 300 seats are reached on the eleventh day: ten days of 4 and two adverts of 3 make 46.
    assert found["A"]["full_on"] == dt.date(2023, 10, 11) and found["B"]["full_on"] is None
    assert found["C"]["known"] == 0 and found["C"]["full_on"] == dt.date(2023, 10, 1)
    past = clean.filter("event_id = 'past'")
    rate = past.filter("attended = 'Yes'").count() / past.count()
    assert all(r["show_rate"] == pytest.approx(rate) and r["attendees"] == pytest.approx(rate * r["bookings"]) for r in found.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_an_advert_adds_its_effect_and_later_rows_change_nothing(spark, folder):
    base = table_dir(folder)
    raw, calendar = spark.read.parquet(f"{base}/registrations.parquet"), spark.read.parquet(f"{base}/event_calendar.parquet")
    plan = spark.read.parquet(f"{base}/advert_plan.parquet").select("plan_id", "event_id", "first_day", "last_day")
    from turnout.operators.cleaning import clean_registrations
    before = {(r["event_id"], r["day"]): r for r in Q.forecast_open_campaigns(spark, base).collect()}
    assert before and all(0 <= r["lower"] <= r["forecast"] <= r["upper"] for r in before.values())
    event, day = next(k for k, r in sorted(before.items()) if not r["ad"])
    more = plan.unionByName(spark.createDataFrame([(-1, event, day, day)], plan.schema))
    known = clean_registrations(outlook.known_by(raw, AS_OF).unionByName(outlook.known_by(raw.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 9 years")), AS_OF)), calendar)
    after = {(r["event_id"], r["day"]): r for r in outlook.forecast_open_campaigns(known, calendar, more, AS_OF).collect()}
    for key, r in after.items():
        assert r["base"] == pytest.approx(before[key]["base"]) and r["ad"] == int(key == (event, day)) + before[key]["ad"]
    assert after[event, day]["forecast"] - before[event, day]["forecast"] == pytest.approx(before[event, day]["ad_effect"])


def test_hidden_labels_are_filled_and_counted(spark):
    rows = [(i, "E", "b", f"a{i}", "Attending" if i % 3 else "Cancelled", ("Yes" if i % 3 else "No") if i % 5 else None, i % 40) for i in range(200)]
    clean = spark.createDataFrame(rows, "row_id long, event_id string, booking_ref string, attendee_ref string, attendee_status string, attended string, lead_days int")
    clean = clean.withColumn("event_date", F.lit("2023-05-01").cast("date")).withColumn("created_date", F.expr("date_sub(event_date, lead_days)"))
    found = {r["method"]: r for r in classify.compare_imputations(clean).collect()}
    assert set(found) == {"mode", "knn", "logistic", "linear"}
    # 160 labels are known, so 32 are hidden; status tells every label here.
    assert {r["test_rows"] for r in found.values()} == {32} and (found["mode"]["filled"], found["mode"]["accuracy"], found["mode"]["f1"]) == (32, 1.0, 1.0)
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["filled"] for r in found.values())
    none = classify.compare_imputations(clean.withColumn("attended", F.lit(None).cast("string"))).collect()
    assert len(none) == 4 and {(r["test_rows"], r["filled"], r["accuracy"], r["f1"]) for r in none} == {(0, 0, None, 0.0)}


def test_days_of_requests_are_never_broadcast(spark):
    """Requests become many days each; a broadcast of those would pass through the driver."""
    from turnout.operators import planning
    day = dt.date(2024, 1, 1)
    valid = spark.createDataFrame([(i, "ok", day, day + 9 * DAY, day + 4 * DAY, 5, i % 3) for i in range(6)],
                                  "request_id long, reason string, start date, event date, as_of date, bookings int, pool_id int")
    models = spark.createDataFrame([(0, 2.0, 1.0), (1, 1.0, 0.0)], "pool_id int, b_day double, b_ad double")
    attendance = spark.createDataFrame([(0, None, None, "all_yes"), (1, 0.0, 0.0, "fit")], "pool_id int, a double, b double, kind string")
    out = planning.weighted_attendance(planning.forecast_horizon(valid), valid, models, attendance)
    within = None
    for line in out._jdf.queryExecution().sparkPlan().toString().splitlines() + out._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        within = None if within is not None and depth <= within else within
        within = depth if within is None and "BroadcastExchange" in line else within
        assert within is None or "Generate" not in line
    # Days 5 to 9 remain: their numbers add up to 35.
    assert {r["request_id"]: (r["forecast_bookings"], r["expected_attendees"]) for r in out.collect()} == {
        i: ((70.0, 70.0), (35.0, 17.5), (0.0, None))[i % 3] for i in range(6)}
