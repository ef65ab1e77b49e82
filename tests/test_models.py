"""Lead-time models against brute-force versions on small tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnout.operators import classify as C
from turnout.operators import imputation as I
from turnout.operators import neighbours as N
from turnout.plans import queries as Q
from tests.conftest import table_dir

FOLDERS = ["sf0.001", "odd"]


def brute_vote(train_v, train_y, q, k):
    d = np.abs(np.asarray(train_v, float) - q)
    order = np.argsort(d, kind="stable")
    if len(d) <= k:
        return int(np.sum(train_y == 1) > np.sum(train_y == 0))
    kth = d[order[k - 1]]
    nearer = d < kth
    at = d == kth
    r = k - nearer.sum()
    yes = (train_y[nearer] == 1).sum() + r * (train_y[at] == 1).sum() / at.sum()
    no = (train_y[nearer] == 0).sum() + r * (train_y[at] == 0).sum() / at.sum()
    return int(yes > no)


def test_vote_and_sweep_match_brute_force(spark):
    # Made-up lead times and labels, with ties and repeated values.
    rng = np.random.default_rng(3)
    tv = rng.integers(0, 40, 300)
    ty = (rng.random(300) < 0.3 + tv / 100).astype(int)
    train = spark.createDataFrame(pd.DataFrame({"v": tv, "y": ty}))
    queries = spark.createDataFrame(pd.DataFrame({"q": np.arange(-3, 45).astype(float)}))
    hist = N.label_histogram(train, "v", "y")
    sweep = {(r["q"], r["k"]): r["pred"] for r in N.vote_sweep(hist, queries, 60).collect()}
    for k in (1, 2, 7, 47, 60):
        got = {r["q"]: r["pred"] for r in N.vote(hist, queries, k).collect()}
        for q in range(-3, 45):
            want = brute_vote(tv, ty, q, k)
            assert got[float(q)] == want, (k, q)
            assert sweep[(float(q), k)] == want, (k, q)


def test_vote_with_fewer_rows_than_k(spark):
    train = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (9, 0)], "v int, y int")
    queries = spark.createDataFrame([(0.0,), (5.0,)], "q double")
    got = {r["q"]: r["pred"] for r in N.vote(N.label_histogram(train, "v", "y"), queries, 47).collect()}
    assert got == {0.0: 0, 5.0: 0}


def test_nearest_value_majority_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    tv = rng.choice(np.arange(0, 200, 3), 400)
    ty = rng.integers(0, 2, 400)
    df = pd.DataFrame({"v": tv, "y": ty})
    counts = df.groupby("v")["y"].agg(["sum", "count"])
    values = counts.index.to_numpy()
    hist = N.label_histogram(spark.createDataFrame(df), "v", "y")
    queries = spark.createDataFrame(pd.DataFrame({"q": np.arange(-5, 210).astype(float)}))
    got = {r["q"]: r["pred"] for r in N.nearest_value_majority(hist, queries).collect()}
    for q in range(-5, 210):
        d = np.abs(values - q)
        v = values[np.flatnonzero(d == d.min())[0]]
        yes = counts.loc[v, "sum"]
        want = int(yes > counts.loc[v, "count"] - yes)
        assert got[float(q)] == want, q


@pytest.mark.parametrize("folder", FOLDERS)
def test_classify_tree_matches_brute_force(spark, folder):
    clean = Q.cleaned(spark, table_dir(folder))
    rows = C.split(C.labelled_rows(clean)).toPandas()
    train = rows[~rows["is_test"]]
    counts = train.groupby("lead_days")["y"].agg(["sum", "count"])
    values = counts.index.to_numpy()

    def predict(x):
        d = np.abs(values - x)
        v = values[np.flatnonzero(d == d.min())[0]]
        return int(counts.loc[v, "sum"] * 2 > counts.loc[v, "count"])
    rows["pred"] = rows["lead_days"].map(predict)
    test = rows[rows["is_test"]]
    tp = int(((test.y == 1) & (test.pred == 1)).sum())
    fp = int(((test.y == 0) & (test.pred == 1)).sum())
    fn = int(((test.y == 1) & (test.pred == 0)).sum())
    got = C.classify_tree(clean).collect()[0]
    assert got["n_test"] == math.ceil(0.2 * len(rows))
    assert (got["tp"], got["fp"], got["fn"]) == (tp, fp, fn)
    assert got["train_accuracy"] == pytest.approx((train.y == rows.loc[train.index, "pred"]).mean())
    report = {r["label_class"]: r for r in C.attendance_class_report(clean).collect()}
    assert report["Yes"]["support"] == tp + fn
    assert report["weighted"]["support"] == len(test)


def test_split_takes_least_digests(spark):
    clean = Q.cleaned(spark, table_dir("sf0.001"))
    rows = C.split(C.labelled_rows(clean)).toPandas()
    import hashlib
    rows["d"] = [hashlib.md5(f"42:{a}".encode()).hexdigest() for a in rows["attendee_ref"]]
    rows = rows.sort_values(["d", "attendee_ref", "row_id"])
    n_test = math.ceil(0.2 * len(rows))
    assert rows["is_test"].tolist() == [True] * n_test + [False] * (len(rows) - n_test)


def logistic_gradient(x, y, a, b):
    p = 1 / (1 + np.exp(-(a + b * x)))
    return np.array([np.sum(p - y), np.sum((p - y) * x) + b])


@pytest.mark.parametrize("folder", FOLDERS)
def test_logistic_fit_is_stationary(spark, folder):
    clean = Q.cleaned(spark, table_dir(folder))
    labelled = C.labelled_rows(clean)
    models = I.fit_logistic(labelled, "event_id", "lead_days", "y").toPandas()
    rows = labelled.select("event_id", "lead_days", "y").toPandas()
    for m in models.itertuples():
        r = rows[rows.event_id == m.grp]
        if m.kind != "fit":
            assert r.y.nunique() == 1
            continue
        g = logistic_gradient(r.lead_days.to_numpy(float), r.y.to_numpy(float), m.a, m.b)
        assert np.abs(g).max() < 1e-6 * max(1.0, len(r))


@pytest.mark.parametrize("folder", FOLDERS)
def test_impute_logistic_rows(spark, folder):
    clean = Q.cleaned(spark, table_dir(folder))
    got = I.impute_logistic(clean).toPandas()
    blanks = clean.filter(F.col("attended").isNull() & F.col("lead_days").isNotNull()).count()
    assert len(got) == blanks and got.row_id.is_unique
    filled = got.dropna(subset=["p_yes"])
    assert ((filled.p_yes > 0.5) == (filled.attended == "Yes")).all()


def test_smote_balances_and_interpolates(spark):
    # Made-up training rows: a minority class spread over a few lead times.
    rows = [(i, v, 1) for i, v in enumerate([3, 3, 3, 5, 8, 20, 21, 40])]
    rows += [(100 + i, i % 50, 0) for i in range(60)]
    train = spark.createDataFrame(rows, "row_id long, lead_days int, y int")
    out = N.smote(train, "row_id", "lead_days", "y").toPandas()
    assert (out.y == 1).sum() == (out.y == 0).sum() == 60
    synth = out[out.synthetic]
    assert len(synth) == 52
    assert synth.lead_days.between(3, 40).all()
    again = N.smote(train, "row_id", "lead_days", "y").toPandas()
    pd.testing.assert_frame_equal(out.sort_values("row_id").reset_index(drop=True),
                                  again.sort_values("row_id").reset_index(drop=True))


def test_forest_is_repeatable(spark):
    clean = Q.cleaned(spark, table_dir("sf0.001"))
    a = C.classify_forest(clean, trees=10).collect()
    b = C.classify_forest(clean, trees=10).collect()
    assert a == b
    assert 0.0 <= a[0]["test_accuracy"] <= 1.0


def row_tree(x, y, depth, min_split, min_leaf, at):
    """Brute-force tree grown from rows: the prediction at ``at``, trying every cut of every feature."""
    if depth == 0 or len(y) < min_split:
        return y.mean()
    cuts = [(((y[m] - y[m].mean()) ** 2).sum() + ((y[~m] - y[~m].mean()) ** 2).sum(), f, (a + b) / 2)
            for f in (0, 1) for a, b in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:])
            for m in [x[:, f] <= a] if min(m.sum(), (~m).sum()) >= min_leaf]
    if not cuts or min(cuts)[0] >= ((y - y.mean()) ** 2).sum() - 1e-9:
        return y.mean()
    _, f, t = min(cuts)
    side = x[:, f] <= t if at[f] <= t else x[:, f] > t
    return row_tree(x[side], y[side], depth - 1, min_split, min_leaf, at)


def test_tree_from_cells_equals_tree_from_rows(spark):
    from turnout.operators import trees as TR
    # Made-up daily rows: a step in day index and an advert lift.
    rng = np.random.default_rng(7)
    x = np.c_[rng.integers(0, 40, 300), rng.random(300) < 0.2].astype(int)
    y = np.where(x[:, 0] > 20, 80, 20) + 60 * x[:, 1] + rng.integers(0, 15, 300)
    rows = spark.createDataFrame(pd.DataFrame({"pool_id": 1, "day_index": x[:, 0], "ad": x[:, 1], "bookings": y}))
    found = TR.cells(rows, ["pool_id"]).toPandas()
    cx, sums = TR._parts(found)
    assert sums[:, 0].sum() == 300 and len(found) == len(np.unique(x, axis=0))
    deep = TR.grow(cx, sums, 10, 10, 5)
    for depth in (1, 2, 3, 10):
        want = [row_tree(x, y.astype(float), depth, 10, 5, at) for at in cx]
        np.testing.assert_allclose(TR.predict(deep, cx, depth), want)


def test_tree_queries_cover_every_pool(spark):
    from turnout.operators import regression, trees as TR
    # Made-up pools: a step in the bookings, a single day, and one with no bookings.
    days = [(1, d, 50 if d < 30 else 10) for d in range(1, 80)] + [(2, 1, 4)] + [(3, d, 0) for d in range(1, 30)]
    rows = regression.with_day_index(spark.createDataFrame(
        [(p, f"E{p}", d, n, int(d % 9 == 0)) for p, d, n in days],
        "pool_id int, event_id string, days_to_event int, bookings long, ad int"))
    tuned = TR.tune_regression_tree(rows)
    assert sorted(r["pool_id"] for r in tuned.collect()) == [1, 2, 3]
    scores = {r["pool_id"]: r for r in TR.cross_validate_tree(rows, tuned).collect()}
    assert sorted(scores) == [1, 2, 3] and scores[1]["mse"] < 120 and scores[3]["mse"] == 0
    held = regression.stratified_split(rows, regression.ROW_KEYS, ["pool_id"])
    got = TR.predict_holdout(held).toPandas()
    assert len(got) == held.filter("is_test").count()


def test_folds_and_strata_follow_plain_ranks(spark):
    import hashlib
    from turnout.operators import sampling as S
    # Made-up rows in groups smaller and larger than the number of folds.
    rows = pd.DataFrame([(g, i, i % 13, int(i % 5 == 0)) for g, n in ((1, 4), (2, 10), (3, 137)) for i in range(n)], columns=["g", "i", "v", "ad"])
    df = spark.createDataFrame(rows)
    rows["d"] = [hashlib.md5(f"1:{i}".encode()).hexdigest() for i in rows.i]
    for got, order in ((S.digest_folds(df, ["i"], ["g"]), ["d", "i"]), (S.ordered_folds(df, "v", ["i"], ["g"]), ["v", "i"])):
        fold = {(r["g"], r["i"]): r["fold"] for r in got.collect()}
        for g, part in rows.sort_values(order).groupby("g"):
            want = np.concatenate([[k + 1] * len(b) for k, b in enumerate(np.array_split(part.i, 10))])
            assert [fold[g, i] for i in part.i] == want.tolist()
    test = S.stratified_split(df, ["i"], ["g"]).filter("is_test").toPandas()
    assert test.groupby("g").size().to_dict() == {1: 1, 2: 2, 3: 28}
    for (g, ad), part in rows.sort_values(["d", "i"]).groupby(["g", "ad"]):
        chosen = set(test[(test.g == g) & (test.ad == ad)].i)
        assert chosen == set(part.i[:len(chosen)])


def test_logistic_on_oversampled_days(spark):
    clean = Q.cleaned(spark, table_dir("sf0.001"))
    train = C.oversampled(C.split(C.labelled_rows(clean)).filter("NOT is_test")).toPandas()
    assert train.lead_days.dtype.kind == "i" and (train.y == 1).sum() == (train.y == 0).sum()
    got = C.evaluate_logistic_smote(clean).first()
    g = logistic_gradient(train.lead_days.to_numpy(float), train.y.to_numpy(float), got["intercept"], got["slope"])
    assert np.abs(g).max() < 1e-6 * len(train)
    z = got["intercept"] + got["slope"] * train.lead_days
    assert got["train_accuracy"] == pytest.approx(((z > 0) == (train.y == 1)).mean())
    # With one label only, the model gives it to every row.
    only = C.evaluate_logistic_smote(clean.filter("attended = 'Yes'")).first()
    assert only["test_accuracy"] == 1.0 and only["slope"] is None


def test_elastic_net_gives_every_pool_a_model(spark):
    from turnout.operators import regression
    # Pools: one day, two days, no bookings at all, and an ordinary one; no pool has adverts.
    days = [(1, 1, 4), *[(2, d, d) for d in (1, 2)], *[(3, d, 0) for d in range(1, 30)], *[(4, d, 40 - d) for d in range(1, 40)]]
    daily = spark.createDataFrame([(p, f"pool {p}", f"E{p}", d, n, 0) for p, d, n in days],
                                  "pool_id int, pool_name string, event_id string, days_to_event int, bookings long, ad int")
    models = {r["pool_id"]: r for r in regression.booking_models(daily).collect()}
    assert sorted(models) == [1, 2, 3, 4]
    assert models[3]["b_day"] == 0 and abs(models[4]["b_day"] - 1) < 0.05
    assert regression.fit_elastic_net(daily, ratio=1.0).count() == 4


def test_advert_pushes(spark):
    from turnout.operators.countdown import advert_pushes
    weeks = [(9, 2, -1.0, 0), (8, 20, 2.5, 1), (7, 22, 2.8, 1), (6, 4, -0.8, 0), (5, 30, 3.0, 1), (4, 10, 1.5, 0)]
    weekly = spark.createDataFrame([("E", *w) for w in weeks], "event_id string, weeks_to_event int, bookings long, z double, ad_week int")
    assert [tuple(r) for r in advert_pushes(weekly).orderBy("push_no").collect()] == [
        ("E", 1, 8, 7, 2, 42, 3.0, 36.0, 6.0), ("E", 2, 5, 5, 1, 30, 3.0, 27.0, 9.0)]


def test_squared_counts_beyond_64_bits(spark):
    from turnout.operators.countdown import weekly_from_days
    days = spark.createDataFrame([("E", w, 4_000_000_000 + w) for w in range(1, 9)], "event_id string, weeks_to_event int, bookings long")
    assert weekly_from_days(days).count() == 8


def test_hidden_labels_are_stored_without_needless_columns(spark, monkeypatch):
    """The table that four methods read has only what they use."""
    stored, real = [], C.stage_table
    monkeypatch.setattr(C, "stage_table", lambda df, name: stored.append(df.columns) or real(df, name))
    assert Q.compare_imputations(spark, table_dir("sf0.001")).count() == 4
    assert len(stored) == 1 and not {"booking_ref", "event_date"} & set(stored[0])
