"""Models on several features against brute force, optimality conditions and the one-feature models."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from turnout.operators import drivers, imputation, regression, segments
from turnout.plans import queries as Q


def made_up_cells(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        lead, size, day = rng.randrange(-3, 60), rng.choice([1, 1, 2, 5]), rng.randrange(1, 8)
        rows.append((lead, size, day, *rng.choice([(1, 0), (0, 1), (2, 1)])) if lead < 30 else (lead, size, day, int(size < 3), int(size > 2) + int(day == 7)))
    return rows


CELLS = "lead_days int, group_size long, weekday int, yes long, no long"


def test_logistic_weights_are_optimal(spark):
    rows = made_up_cells(4)
    cells = spark.createDataFrame(rows, CELLS).repartition(3)
    features = {"lead_days": F.col("lead_days"), "group_size": F.col("group_size")} | drivers.indicators("weekday", "weekday", list(range(1, 8)))
    w, used = drivers.fit_logistic(cells, features, F.col("yes"), F.col("no"))
    x = np.array([[r[0], r[1], *(float(r[2] == d) for d in range(1, 8)), 1.0] for r in rows])
    yes, no = (np.array([r[i] for r in rows], dtype=float) for i in (3, 4))
    p = 1 / (1 + np.exp(-x @ w))
    slope = x.T @ ((yes + no) * p - yes) + np.append(w[:-1], 0)
    assert np.abs(slope).max() < 1e-6
    assert used.tolist() == ((x != 0).T @ (yes + no)).tolist()


def test_one_feature_gives_the_lead_time_model(spark):
    cells = spark.createDataFrame(made_up_cells(5), CELLS)
    w, _ = drivers.fit_logistic(cells, {"lead_days": F.col("lead_days")}, F.col("yes"), F.col("no"))
    rows = cells.select("lead_days", F.explode(F.concat(F.array_repeat(F.lit(1), F.col("yes").cast("int")), F.array_repeat(F.lit(0), F.col("no").cast("int")))).alias("y"))
    one = imputation.fit_logistic(rows, None, "lead_days", "y").first()
    assert w == pytest.approx([one["b"], one["a"]], abs=1e-6)


def test_one_label_has_no_weights(spark):
    cells = spark.createDataFrame([(1, 1, 1, 3, 0), (2, 1, 2, 1, 0)], CELLS)
    w, used = drivers.fit_logistic(cells, {"lead_days": F.col("lead_days")}, F.col("yes"), F.col("no"))
    assert np.isnan(w).all() and used.tolist() == [4, 4]
    assert drivers.fit_logistic(cells.limit(0), {"lead_days": F.col("lead_days")}, F.col("yes"), F.col("no")) is None


@pytest.mark.parametrize("alpha,ratio", [(0.1, 0.5), (2.0, 0.9), (0.01, 1.0)])
def test_elastic_net_optimality(alpha, ratio):
    rng = np.random.default_rng(7)
    x = np.c_[rng.integers(1, 200, 400), rng.integers(0, 2, 400), np.eye(7)[rng.integers(0, 7, 400)], np.zeros(400)].astype(float)
    y = rng.poisson(3 + 4 * x[:, 1] + 2 * x[:, 4])
    both = np.c_[x, y]
    b = drivers.enet_minimum(both.T @ both, len(x), alpha, ratio)
    pull = x.T @ (y - x @ b) / len(x) - alpha * (1 - ratio) * b
    assert np.abs(pull[b != 0] - alpha * ratio * np.sign(b[b != 0])).max() < 1e-8
    assert (np.abs(pull[b == 0]) <= alpha * ratio + 1e-9).all() and b[-1] == 0


def test_two_features_give_the_closed_form(spark):
    daily = Q.daily_training(spark, table_dir("sf0.001"))
    wide = drivers.fit_elastic_net(regression.with_day_index(daily, ["pool_id"], 1), {"b_day": F.col("day_index"), "b_ad": F.col("ad")},
                                   F.col("bookings"), ["pool_id"], 0.1, 0.5)
    got = {(r["pool_id"], r["feature"]): r["coefficient"] for r in wide.collect()}
    for r in regression.fit_elastic_net(daily, 0.1, 0.5).collect():
        assert (got[r["pool_id"], "b_day"], got[r["pool_id"], "b_ad"]) == pytest.approx((r["b_day"], r["b_ad"]), abs=1e-9)


def plain_segments(rows, depth=5, least=20):
    """Recursive split by trying every value; rows are (features, yes, no)."""
    impurity = lambda part: (lambda y, n: 2 * y * (n - y) / n if n else 0.0)(sum(r[3] for r in part), sum(r[3] + r[4] for r in part))
    size = lambda part: sum(r[3] + r[4] for r in part)
    own, found = impurity(rows), []
    for f in range(3) if depth else ():
        for v in sorted({r[f] for r in rows}):
            low, high = [r for r in rows if r[f] <= v], [r for r in rows if r[f] > v]
            total = impurity(low) + impurity(high)
            if size(low) >= least and size(high) >= least and own - total > 1e-9 * own:
                found.append((total, f, v, low, high))
    if not found:
        return [(size(rows), sum(r[3] for r in rows))]
    best = min(t[0] for t in found)
    _, f, v, low, high = min((t for t in found if t[0] - best <= 1e-9 * own), key=lambda t: t[1:3])
    return plain_segments(low, depth - 1, least) + plain_segments(high, depth - 1, least)


@pytest.mark.parametrize("seed", [1, 2])
def test_segments_equal_a_search_of_every_split(spark, seed):
    rows = made_up_cells(seed)
    cells = spark.createDataFrame(rows, CELLS).repartition(4)
    grown = segments.grow(cells, segments.FEATURES)
    counts = segments.labelled(cells, grown).groupBy("segment").agg(F.sum(F.col("yes") + F.col("no")), F.sum("yes")).orderBy("segment").collect()
    assert [tuple(r)[1:] for r in counts] == plain_segments(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_over_stored_tables(spark, folder):
    base = table_dir(folder)
    clean = Q.cleaned(spark, base).filter("attended is not null and lead_days is not null").collect()
    found = {r["feature"]: r for r in Q.attendance_drivers(spark, base).collect()}
    assert found["intercept"]["rows"] == len(clean)
    assert found["weekday=3"]["rows"] == sum(r["created_date"].isoweekday() == 3 for r in clean)
    assert all(math.isclose(r["odds_ratio"], math.exp(r["weight"])) for r in found.values())
    parts = Q.attendance_segments(spark, base).collect()
    assert sum(r["rows"] for r in parts) == len(clean) and [r["segment"] for r in parts] == list(range(1, len(parts) + 1))
    pools = Q.booking_drivers(spark, base).groupBy("pool_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("feature").alias("k")).collect()
    assert pools and all(r["n"] == r["k"] == 21 for r in pools)
