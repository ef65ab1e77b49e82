"""Forecasters on made-up series with known structure, and the per-pool backtest tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnout.operators import forecast, planning
from turnout.plans import queries as Q
from tests.conftest import table_dir


def split_of(spark, series, test_days=28):
    """A split series table from arrays per pool, given as (values, advert flags)."""
    rows = [(pool, len(y) - i, dt.date(2020, 1, 1) + dt.timedelta(i), float(v), int(a), "test" if i >= len(y) - test_days else "train")
            for pool, (y, ad) in series.items() for i, (v, a) in enumerate(zip(y, ad))]
    return spark.createDataFrame(rows, "pool_id int, t_minus int, created_date date, registrations double, ad int, split string")


def test_orders_and_forecasts_of_known_series(spark):
    rng = np.random.default_rng(3)
    n, t = 600, np.arange(600)
    ar = np.zeros(n)
    for i, e in enumerate(rng.normal(size=n)):
        ar[i] = 0.7 * ar[i - 1] + e
    none, ad = np.zeros(n, int), (rng.random(n) < 0.1).astype(int)
    series = {1: (ar, none), 2: (np.cumsum(rng.normal(size=n)), none),
              3: (20 + 0.05 * t + 5 * np.sin(2 * np.pi * t / 7) + 10 * ad + rng.normal(0, 1, n), ad),
              **{10 + k: (50 + rng.normal(size=n), none) for k in range(12)}}
    back = forecast.backtest(split_of(spark, series)).toPandas()
    spec = back.dropna(subset=["spec"]).groupby(["model", "pool_id"]).spec.first()
    assert spec["arima"][1] == "(1,0,0)"
    assert spec["arima"][2].split(",")[1] == "1"
    # White noise needs no terms; the criterion errs in a few of a hundred series.
    assert sum(spec["arima"][10 + k] == "(0,0,0)" for k in range(12)) >= 10
    assert sum(spec["sarimax"][10 + k] == "(0,0,0)(0,0,0)7" for k in range(12)) >= 10
    test = back[back.part == "test"]
    rmse = ((test.forecast - test.actual) ** 2).groupby([test.model, test.pool_id]).mean() ** 0.5
    assert rmse["sarimax"][3] < 2 and rmse["holt_winters"][3] < 5
    held = ((test.actual >= test.lower) & (test.actual <= test.upper)).groupby(test.model).mean()
    assert held["arima"] > 0.85 and held["sarimax"] > 0.85
    walk = test[(test.model == "arima") & (test.pool_id == 2)].sort_values("t_minus", ascending=False)
    assert (walk.upper - walk.lower).is_monotonic_increasing


def test_smoothing_matches_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 30, 60).astype(float)
    level, trend = y[:7].mean(), (y[7:14].mean() - y[:7].mean()) / 7
    season, sse, (a, b, g) = list(y[:7] - level), 0.0, (0.3, 0.1, 0.2)
    for x in y:
        s = season.pop(0)
        e = x - level - trend - s
        level, trend, sse = level + trend + a * e, trend + a * b * e, sse + e * e
        season.append(s + g * e)
    got = spark.createDataFrame([(y.tolist(),)], "y array<double>").select(
        forecast._smooth(F.col("y"), F.lit(a), F.lit(b), F.lit(g)).alias("s")).first().s
    np.testing.assert_allclose([got.level, got.trend, got.sse, *got.season], [level, trend, sse, *season])


def test_refined_smoothing_weights_are_stationary(spark):
    rng = np.random.default_rng(8)
    made_up = [(k, (np.cumsum(rng.normal(size=90)) * k + rng.normal(size=90) + 3 * np.sin(np.arange(90) * 2 * np.pi / 7)).tolist()) for k in range(3)]
    series = spark.createDataFrame(made_up, "k int, y array<double>").withColumn("w", forecast._refine(F.col("y"), F.lit(0.25), F.lit(0.05), F.lit(0.2))).cache()
    sse = lambda a, b, g: forecast._smooth(F.col("y"), a, b, g)["sse"]
    a, b, g = F.col("w.a"), F.col("w.b"), F.col("w.g")
    share, near = g / F.greatest(1 - a, F.lit(1e-9)), 0.004
    moved = [sse(p, q, r * (1 - p)) for sign in (-near, near)
             for p, q, r in ((a + sign, b, share), (a, b + sign, share), (a, b, share + sign))]
    allowed = [F.col("ok")[i] for i in range(6)]
    ok = F.array(*[(x + sign).between(0, 1) for sign in (-near, near) for x in (a, b, share)])
    rows = series.withColumn("ok", ok).select(sse(F.lit(0.25), F.lit(0.05), F.lit(0.2)).alias("start"), sse(a, b, g).alias("end"), "w",
                                              F.array(*[F.when(o, m) for o, m in zip(allowed, moved)]).alias("near")).collect()
    for r in rows:
        assert r.end < r.start
        assert min(x for x in r.near if x is not None) >= r.end * (1 - 1e-6), r


def test_stepwise_order_has_no_better_neighbour():
    rng = np.random.default_rng(2)
    for _ in range(20):
        # Made-up sums of products: a value, its lags and the shocks' lags.
        table = rng.normal(size=(120, 2 * forecast.MOST_LAGS + 1 + 2 * forecast.MOST_WEEKS))
        table[:, 0] += table[:, rng.integers(1, table.shape[1], 3)] @ [0.4, 0.3, -0.3]
        m = table.T @ table
        (criterion, _, order, *_), scored = forecast.best_order(m, 120, True)
        for at, most in enumerate((5, 5, 2, 2)):
            for move in (-1, 1):
                near = [*order]
                near[at] += move
                if 0 <= near[at] <= most:
                    assert forecast.score_order(m, 120, tuple(near))[0] >= criterion
        assert scored < 324 / 3


def test_improved_weights_follow_a_plain_recursion(spark):
    def innovations(w, own, shock, coef):
        e = np.zeros(len(w))
        for t in range(len(w)):
            e[t] = (w[t] - sum(c * w[t - k] for k, c in zip(own, coef) if t >= k)
                    - sum(c * e[t - k] for k, c in zip(shock, coef[len(own):]) if t >= k))
        return e

    rng = np.random.default_rng(4)
    shocks, w = rng.normal(size=300), np.zeros(300)
    for t in range(300):
        w[t] = 0.6 * w[t - 1] + shocks[t] + 0.5 * shocks[t - 1] + 0.3 * shocks[t - 7] if t > 6 else shocks[t]
    models = {1: ([1], [1, 7], [0.3, 0.2, 0.1]), 2: ([1, 2], [], [0.1, 0.1]), 3: ([], [], [])}
    rows = spark.createDataFrame([(k, w.tolist(), *v) for k, v in models.items()],
                                 "pool_id int, w array<double>, own array<int>, shock array<int>, coef array<double>")
    for r in forecast.improve(rows).collect():
        own, shock, start = models[r.pool_id]
        e = innovations(w, own, shock, r.coef)
        np.testing.assert_allclose(r.e, e, atol=1e-9)
        assert r.sse <= (innovations(w, own, shock, start) ** 2).sum() + 1e-9
        for i in range(len(start)):
            for move in (-0.01, 0.01):
                near = np.array(r.coef)
                near[i] += move
                assert (innovations(w, own, shock, near) ** 2).sum() > r.sse
        if r.pool_id == 1:
            np.testing.assert_allclose(r.coef, [0.6, 0.5, 0.3], atol=0.15)


def test_weekly_differences_of_known_series(spark):
    rng = np.random.default_rng(6)
    n, none = 400, np.zeros(400, int)
    series = {}
    for k in range(6):
        wander, lasting = rng.normal(size=n), rng.normal(size=n)
        for t in range(7, n):
            wander[t] += wander[t - 7]
            lasting[t] += 0.5 * lasting[t - 1]
        series |= {k: (wander, none), 10 + k: (lasting, none), 20 + k: (np.cumsum(rng.normal(size=n)), none)}
    rows = forecast.series_rows(split_of(spark, series))
    got = {r.pool_id: r.weekly for r in forecast._differenced(rows, True).groupBy("pool_id").agg(F.max("weekly").alias("weekly")).collect()}
    assert got == {k: int(k < 10) for k in series}


def test_short_and_empty_series_keep_their_rows(spark):
    short = {1: ([3, 5], [0, 0]), 2: ([0] * 20, [0] * 20), 3: ([4, 1, 7, 2, 9], [0, 1, 0, 0, 1])}
    back = forecast.backtest(split_of(spark, short, test_days=1)).toPandas()
    assert len(back) == 27 * 3
    assert back[back.part == "test"].forecast.notna().all()
    assert (back[(back.pool_id == 2) & (back.part == "test")].forecast.abs() < 1e-9).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_covers_every_row_and_model(spark, folder):
    split = Q.countdown_holdout_split(spark, table_dir(folder))
    want = split.groupBy("pool_id", "split").count().toPandas()
    back = forecast.backtest(split)
    got = back.groupBy("model", "pool_id", "part").count().toPandas()
    for model in forecast.MODELS:
        part = got[got.model == model]
        assert sorted(zip(part.pool_id, part.part, part["count"])) == sorted(zip(want.pool_id, want.split, want["count"]))
    compared = forecast.compare(back).toPandas()
    assert (compared.rmse ** 2 - compared.mse).abs().max() < 1e-6 * max(1.0, compared.mse.max())
    assert np.isfinite(compared.rmse).all()


def test_predicted_totals_match_day_by_day_sums(spark):
    # Made-up requests: current date on the start day, three days before the event, mid-campaign.
    d = dt.date
    requests = spark.createDataFrame(
        [(1, "ok", d(2024, 1, 1), d(2024, 3, 1), d(2024, 1, 1), 10, 1),
         (2, "ok", d(2024, 1, 1), d(2024, 1, 20), d(2024, 1, 17), 5, 2),
         (3, "ok", d(2023, 12, 25), d(2024, 2, 10), d(2024, 1, 9), 0, 1),
         (4, "bad_date", None, None, None, None, None)],
        "request_id int, reason string, start date, event date, as_of date, bookings int, pool_id int")
    models = spark.createDataFrame([(1, 0.37, 2.0, 0.25), (2, 1.5, -1.0, -0.4)],
                                   "pool_id int, b_day double, b_ad double, ad_effect double")
    got = {r["request_id"]: r for r in planning.predict_totals(requests, models).collect()}
    coef = {r["pool_id"]: r for r in models.collect()}
    for r in requests.filter("reason = 'ok'").collect():
        m = coef[r["pool_id"]]
        days = [(r["start"] + dt.timedelta(i), i + 1) for i in range((r["event"] - r["start"]).days)]
        remaining = [n for day, n in days if day >= r["as_of"]]
        rest = sum(m["b_day"] * n for n in remaining)
        rest_ad = sum(m["b_day"] * n * ((1 + m["ad_effect"]) if k < 7 else 1) for k, n in enumerate(remaining))
        out = got[r["request_id"]]
        assert abs(out["total_no_ad"] - (r["bookings"] + rest)) < 1e-9
        assert abs(out["total_with_ad"] - (r["bookings"] + rest_ad)) < 1e-9
    assert set(got) == {1, 2, 3}
