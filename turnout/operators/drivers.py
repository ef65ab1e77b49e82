"""Models on any number of features: what drives attendance and daily bookings.

Rows are first counted by their traits, so models learn from distinct combinations.  A fit needs only sums of
products of the features; tasks add them up as small matrices, and only their totals leave Spark's tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from turnout.operators.regression import with_day_index
from turnout.session import materialize

Features = dict[str, Column]


def indicators(name: str, column: str | Column, values: list) -> Features:
    """One 0/1 feature ``name=value`` per value."""
    column = F.col(column) if isinstance(column, str) else column
    return {f"{name}={v}": F.when(column == v, 1).otherwise(0) for v in values}


def _vector(features: Features) -> Column:
    return F.array(*[c.cast("double") for c in features.values()])


def _summed(rows: DataFrame, by: list[str], part: Callable[[np.ndarray, pd.DataFrame], np.ndarray]) -> DataFrame:
    """(by..., total): ``part`` of the feature matrix ``x`` and its rows, added up over all rows of a group."""
    def run(batches):
        sums: dict = {}
        for pdf in batches:
            for key, mine in pdf.groupby(by, dropna=False) if by else [((), pdf)]:
                if len(mine):
                    sums[key] = sums.get(key, 0) + part(np.stack(mine["x"].to_numpy()), mine)
        if sums:
            yield pd.DataFrame(list(sums), columns=by, index=range(len(sums))).assign(total=[v.tolist() for v in sums.values()])

    kinds = dict(rows.dtypes)
    parts = rows.mapInPandas(run, ", ".join([*(f"{c} {kinds[c]}" for c in by), "total array<double>"]))
    cells = parts.select(*by, F.posexplode("total").alias("i", "v")).groupBy(*by, "i").agg(F.sum("v").alias("v"))
    return cells.groupBy(*by).agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda c: c["v"]).alias("total"))


def fit_logistic(rows: DataFrame, features: Features, yes: Column, no: Column, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray] | None:
    """(weights, rows per feature) of P(Yes) = 1 / (1 + exp(-(a + weights @ features))), with ``a`` last.

    Minimises the log loss plus ``ridge`` / 2 times the squared weights; ``a`` is free and nothing is scaled.
    ``yes`` and ``no`` count the labels of a row.  Each Newton step is one pass that adds up the gradient and the
    matrix of second derivatives.  The weights are null if only one label is present; without rows there's no result.
    """
    cells = materialize(rows.select(_vector(features).alias("x"), yes.cast("double").alias("yes"), no.cast("double").alias("no")))
    k = len(features) + 1
    penalty = np.append(np.full(k - 1, ridge), 0.0)

    def totals(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        def part(x, pdf):
            x, y, n = np.c_[x, np.ones(len(x))], pdf["yes"].to_numpy(), pdf["no"].to_numpy()
            z = x @ w
            p = np.exp(-np.logaddexp(0, -z))
            loss = y @ np.logaddexp(0, -z) + n @ np.logaddexp(0, z)
            return np.concatenate([[loss, y.sum(), n.sum()], x.T @ ((y + n) * p - y), (x.T * ((y + n) * p * (1 - p)) @ x).ravel(), (x != 0).T @ (y + n)])
        got = _summed(cells, [], part).collect()
        if not got or not got[0]["total"]:
            return np.inf, np.zeros(3), np.zeros(0), np.zeros(0)
        t = np.array(got[0]["total"])
        return (t[0] + penalty @ w ** 2 / 2, t[1:3], t[3:3 + k] + penalty * w, t[3 + k:])

    w = np.zeros(k)
    loss, labels, slope, rest = totals(w)
    if not len(rest):
        return None
    if not labels.all():
        return np.full(k, np.nan), rest[k * k:]
    for _ in range(60):
        bend = rest[:k * k].reshape(k, k) + np.diag(penalty)
        scale = 1 / np.sqrt(np.maximum(np.diag(bend), 1e-300))
        step = scale * np.linalg.lstsq(bend * np.outer(scale, scale), slope * scale, rcond=1e-15)[0]
        if step @ slope <= 1e-20 * max(loss, 1):
            break
        new = totals(w - step)
        while new[0] > loss * (1 + 1e-12) and np.abs(step).max() > 1e-12:
            step = step / 2
            new = totals(w - step)
        w, (loss, _, slope, rest) = w - step, new
    return w, rest[k * k:]


def booking_traits(clean: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled registrations with a lead time, counted by their traits and the columns in ``keep``.

    Columns: lead_days, group_size (registrations of the same booking), attending, weekday of the booking day
    (Monday is 1), audience (empty if unknown), yes and no.
    """
    booking = ["event_id", "booking_ref"]
    sizes = clean.filter("booking_ref is not null").groupBy(*booking).agg(F.count(F.lit(1)).alias("size"))
    audience = calendar.select("event_id", F.coalesce("audience", F.lit("")).alias("audience"))
    rows = clean.filter("attended is not null and lead_days is not null").join(sizes, booking, "left").join(audience, "event_id")
    return (rows.groupBy("lead_days", F.coalesce("size", F.lit(1)).alias("group_size"),
                         F.when(F.col("attendee_status") == "Attending", 1).otherwise(0).alias("attending"),
                         (F.weekday("created_date") + 1).alias("weekday"), "audience", *keep)
            .agg(F.count_if(F.col("attended") == "Yes").alias("yes"), F.count_if(F.col("attended") == "No").alias("no")))


def attendance_drivers(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """One attendance model on all traits of a booking: each feature's rows, weight and odds ratio."""
    traits = materialize(booking_traits(clean, calendar))
    audiences = sorted(r[0] for r in traits.select("audience").distinct().collect())
    features = {c: F.col(c) for c in ("lead_days", "group_size", "attending")} | indicators("weekday", "weekday", list(range(1, 8)))
    features |= indicators("audience", "audience", audiences)
    fitted = fit_logistic(traits, features, F.col("yes"), F.col("no"))
    known = lambda x: None if np.isnan(x) else float(x)
    rows = [(n, int(c), known(w), known(np.exp(w))) for n, w, c in zip([*features, "intercept"], *fitted)] if fitted else []
    return clean.sparkSession.createDataFrame(rows, "feature string, rows long, weight double, odds_ratio double")


def enet_minimum(gram: np.ndarray, n: float, alpha: float, ratio: float) -> np.ndarray:
    """Coefficients that minimise SSE/(2n) + alpha*ratio*L1 + alpha*(1-ratio)*L2**2/2, exactly 0 where the optimum is.

    ``gram`` has the sums of products of all features and, last, the target.  Coordinate descent finds which
    coefficients are used; their values then solve a linear system, accepted once the optimality conditions hold.
    """
    k = len(gram) - 1
    g, c, l1, l2 = gram[:k, :k] / n, gram[:k, k] / n, alpha * ratio, alpha * (1 - ratio)
    b = np.zeros(k)
    for sweep in range(100_000):
        before = b.copy()
        for j in range(k):
            pull = c[j] - g[j] @ b + g[j, j] * b[j]
            b[j] = np.sign(pull) * max(abs(pull) - l1, 0) / (g[j, j] + l2) if abs(pull) > l1 else 0.0
        if sweep % 20 == 19 or np.array_equal(b, before):
            used = np.flatnonzero(b)
            exact = np.zeros(k)
            exact[used] = np.linalg.lstsq(g[np.ix_(used, used)] + l2 * np.eye(len(used)), c[used] - l1 * np.sign(b[used]), rcond=None)[0]
            rest = np.abs(c - g @ exact)
            rest[used] = 0
            if (np.sign(exact[used]) == np.sign(b[used])).all() and (rest <= l1 + 1e-12 * np.abs(c).max(initial=0)).all():
                return exact
            if np.array_equal(b, before):
                break
    return b


def fit_elastic_net(rows: DataFrame, features: Features, target: Column, by: list[str], alpha: float, ratio: float) -> DataFrame:
    """(by..., feature, days, coefficient) of the no-intercept elastic net per group; ``days`` counts rows where a feature isn't 0."""
    k = len(features) + 1

    def part(x, _):
        return np.concatenate([(x.T @ x).ravel(), (x[:, :-1] != 0).sum(axis=0), [len(x)]])

    @F.pandas_udf(ArrayType(DoubleType()))
    def solve(total: pd.Series) -> pd.Series:
        return total.map(lambda t: enet_minimum(np.array(t[:k * k]).reshape(k, k), t[-1], alpha, ratio))

    sums = _summed(rows.select(*by, _vector(features | {"": target}).alias("x")), by, part)
    names = F.array(*[F.lit(n) for n in features])
    listed = F.arrays_zip(names.alias("feature"), F.slice("total", k * k + 1, k - 1).alias("days"), solve("total").alias("coefficient"))
    return (sums.select(*by, F.explode(listed).alias("f"))
            .select(*by, "f.feature", F.col("f.days").cast("long").alias("days"), "f.coefficient"))


def booking_drivers(daily: DataFrame, calendar: DataFrame, alpha: float = 0.1, ratio: float = 0.5) -> DataFrame:
    """Per pool, how campaign progress, adverts, weekday and month move daily bookings.

    ``daily`` is the daily training table.
    """
    days = (with_day_index(daily, ["pool_id"], 1).join(calendar.select("event_id", "event_date"), "event_id")
            .withColumn("day", F.expr("date_sub(event_date, days_to_event)")))
    features = {"day_index": F.col("day_index"), "ad": F.col("ad")} | indicators("weekday", F.weekday("day") + 1, list(range(1, 8)))
    features |= indicators("month", F.month("day"), list(range(1, 13)))
    return fit_elastic_net(days, features, F.col("bookings"), ["pool_id"], alpha, ratio)
