"""Per-pool backtests of three daily-booking forecasters.

Each pool's countdown series is split into training rows and the test rows
nearest the event.  Spark does the work: lags are window columns, regressions
are solved from grouped sums of products, and recursions run as array
expressions; Python only solves one small linear system per candidate order.
A series has one row per booking day, so windows and arrays are bounded by
the length of a campaign.

* ``holt_winters``: additive trend and weekly season; the best smoothing weights
  of a grid, moved on until no small change lowers the squared one-step error.
* ``arima``: differencing from a unit-root test, then a stepwise search over up to
  five lags of the series and of the shocks, by the Bayesian information criterion.
* ``sarimax``: the same on what the advert flag leaves, with up to two weekly
  lags of each kind beside the daily ones, and a weekly difference by its own test.

The search takes the residuals of a long autoregression for the shocks, so each
candidate is a linear regression and all are compared on the same rows.  The
chosen model's weights are then improved towards the greatest likelihood given
the days before the series, which count as average; that keeps short series in.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from turnout.session import materialize, spread_groups, stage_table

MODELS = ("holt_winters", "arima", "sarimax")
WEEK = 7
MOST_LAGS = 5
MOST_WEEKS = 2
#: Lags of the autoregression whose residuals stand for the shocks.
LONG_LAGS = 8
#: The furthest day a forecast looks back: two weekly lags, a weekly and two daily differences.
REACH = MOST_WEEKS * WEEK + WEEK + 2
#: 5% point of the unit-root statistic with a constant.
UNIT_ROOT = -2.86
#: 5% point of the weekly unit-root statistic.
WEEKLY_ROOT = -1.85
#: A season counts as fixed, and is differenced away too, if day changes correlate more than this with those of the week before.
WEEKLY = 0.64
#: Rounds in which the weights of all chosen models are improved, and the shares of each step that are tried.
ROUNDS = 3
STEPS = (1.0, 0.5, 0.2, 0.05)
Z95 = 1.959963984540054

LEVEL_WEIGHTS = tuple(x / 20 for x in range(1, 20, 2))
TREND_WEIGHTS = (0.0, 0.05, 0.1, 0.2, 0.4)
SEASON_WEIGHTS = (0.0, 0.05, 0.1, 0.2, 0.4, 0.6)
#: Smoothing weights move by the first of these at most; below the second they stay.
FIRST_MOVE, LAST_MOVE = 0.05, 0.002
MOST_MOVES = 100


def _pool():
    return Window.partitionBy("pool_id")


def _in_time():
    return _pool().orderBy("pos")


def series_rows(split_series: DataFrame) -> DataFrame:
    """The series in time order: ``pos`` from 1, value ``y``, advert flag and part.

    Booking days that share a T-minus stay separate rows, so each row keeps its own part.
    """
    order = _pool().orderBy(F.desc("t_minus"), F.asc_nulls_first("created_date"))
    return split_series.select("pool_id", "t_minus", "created_date", F.row_number().over(order).alias("pos"),
                               F.col("registrations").cast("double").alias("y"), F.col("ad").cast("double").alias("ad"),
                               F.col("split").alias("part"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _smooth(y: Column, a: Column, b: Column, g: Column) -> Column:
    """Level, trend, coming week's season and squared one-step errors after smoothing ``y``."""
    week, second = F.slice(y, 1, WEEK), F.slice(y, WEEK + 1, WEEK)
    level = _total(week) / F.size(week)
    trend = F.coalesce(F.try_divide(_total(second), F.size(second)) - level, F.lit(0.0)) / WEEK
    season = F.transform(F.sequence(F.lit(0), F.lit(WEEK - 1)), lambda i: F.coalesce(F.get(y, i) - level, F.lit(0.0)))

    def state(level, trend, season, sse):
        return F.struct(level.alias("level"), trend.alias("trend"), season.alias("season"), sse.alias("sse"))

    def step(s, x):
        miss = x - s["level"] - s["trend"] - s["season"][0]
        return state(s["level"] + s["trend"] + a * miss, s["trend"] + a * b * miss,
                     F.concat(F.slice(s["season"], 2, WEEK - 1), F.array(s["season"][0] + g * miss)), s["sse"] + miss * miss)

    return F.aggregate(y, state(level, trend, season, F.lit(0.0)), step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _refine(y: Column, a: Column, b: Column, g: Column) -> Column:
    """Weights a, b and g from which no small change of one lowers the squared error.

    The season's weight moves as a share of 1 - a, so every weight has fixed bounds.
    """
    names = ("a", "b", "share")

    def point(a, b, share):
        return F.struct(_smooth(y, a, b, share * (1 - a))["sse"].alias("sse"), a.alias("a"), b.alias("b"), share.alias("share"))

    def round_(s, _):
        moved = [[F.greatest(F.lit(0.0), F.least(F.lit(1.0), s["at"][n] + sign * s["move"])) if n == name else s["at"][n] for n in names]
                 for name in names for sign in (-1, 1)]
        found = F.array_min(F.transform(F.array(*[F.struct(*[v.alias(n) for v, n in zip(m, names)]) for m in moved]),
                                        lambda w: point(w["a"], w["b"], w["share"])))
        after = _let(found, lambda x: F.when(x["sse"] < s["at"]["sse"], F.struct(x.alias("at"), F.least(2 * s["move"], F.lit(FIRST_MOVE)).alias("move")))
                     .otherwise(F.struct(s["at"].alias("at"), (s["move"] / 2).alias("move"))))
        return F.when(s["move"] < LAST_MOVE, s).otherwise(after)

    start = F.struct(point(a, b, F.least(g / (1 - a), F.lit(1.0))).alias("at"), F.lit(FIRST_MOVE).alias("move"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_MOVES)), start, round_,
                       lambda s: F.struct(s["at"]["a"].alias("a"), s["at"]["b"].alias("b"), (s["at"]["share"] * (1 - s["at"]["a"])).alias("g")))


def holt_winters(rows: DataFrame) -> DataFrame:
    """Per pool and step after training: forecast and its variance, the weights chosen and their mean squared error."""
    series = rows.groupBy("pool_id").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("part") == "train", F.struct("pos", "y")))), lambda x: x["y"]).alias("ys"),
        F.count_if(F.col("part") == "test").cast("int").alias("h"))
    grid = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("abg", w)])
                     for w in product(LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS) if w[0] + w[2] <= 1])
    tried = spread_groups(series.filter((F.size("ys") > 0) & (F.col("h") > 0)).select("*", F.explode(grid).alias("w")), "pool_id", "w")
    smooth = lambda: _smooth(F.col("ys"), F.col("w.a"), F.col("w.b"), F.col("w.g"))
    chosen = tried.select("pool_id", "w", smooth()["sse"].alias("sse")).groupBy("pool_id").agg(F.min_by("w", F.struct("sse", "w")).alias("w"))
    best = (spread_groups(series.join(chosen, "pool_id"), "pool_id").withColumn("w", _refine(F.col("ys"), F.col("w.a"), F.col("w.b"), F.col("w.g")))
            .select("pool_id", "h", "w", F.size("ys").alias("n"), smooth().alias("end")))
    a, b, g, mse = F.col("w.a"), F.col("w.b"), F.col("w.g"), F.col("end.sse") / F.col("n")
    carried = lambda j: a * (1 + j * b) + F.when(j % WEEK == 0, g).otherwise(0.0)
    later = F.when(F.col("step") > 1, F.sequence(F.lit(1), F.col("step") - 1)).otherwise(F.array().cast("array<int>"))
    return (best.select("*", F.explode(F.sequence(F.lit(1), F.col("h"))).alias("step"))
            .select("pool_id", "step",
                    (F.col("end.level") + F.col("step") * F.col("end.trend") + F.get("end.season", (F.col("step") - 1) % WEEK)).alias("forecast"),
                    (mse * (1 + _total(F.transform(later, lambda j: carried(j) * carried(j))))).alias("variance"),
                    F.format_string("level=%.3f trend=%.3f season=%.3f", a, b, g).alias("spec"), mse.alias("criterion")))


def _products(*cols: Column) -> Column:
    """Sums of the products of all pairs of columns: the normal equations of any regression among them."""
    return F.array(*[F.sum(a * b) for i, a in enumerate(cols) for b in cols[i:]])


def _matrix(products: np.ndarray) -> np.ndarray:
    k = int((np.sqrt(8 * len(products) + 1) - 1) / 2)
    out = np.zeros((k, k))
    out[np.triu_indices(k)] = products
    return out + np.triu(out, 1).T


def _regress(m: np.ndarray, on: list[int]) -> tuple[np.ndarray, float]:
    """Coefficients and squared error of column 0 on the columns ``on``."""
    coef = np.linalg.lstsq(m[np.ix_(on, on)], m[on, 0], rcond=1e-10)[0] if on else np.zeros(0)
    return coef, max(float(m[0, 0] - coef @ m[on, 0]), 0.0)


@F.pandas_udf(DoubleType())
def _unit_root(products: pd.Series, n: pd.Series) -> pd.Series:
    """t value of the level (column 1) in a regression of the change; null if there are too few rows."""
    out = []
    for p, rows in zip(products, n):
        m = _matrix(p) if p is not None and rows > 0 else np.zeros((1, 1))
        on = list(range(1, len(m)))
        if rows <= len(m) or np.linalg.matrix_rank(m[1:, 1:]) < len(on):
            out.append(None)
            continue
        coef, sse = _regress(m, on)
        out.append(coef[0] / np.sqrt(max(sse, 1e-12) / (rows - len(on)) * np.linalg.inv(m[1:, 1:])[0, 0]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(ArrayType(DoubleType()))
def _coefficients(products: pd.Series) -> pd.Series:
    return products.map(lambda p: _regress(_matrix(p), list(range(1, len(_matrix(p)))))[0])


def _settles(weights: np.ndarray) -> bool:
    """Whether a recursion on its own earlier values, with these weights by lag from 1, dies out."""
    return not np.any(weights) or np.abs(np.roots(np.r_[1.0, -weights])).max() < 0.999


def _by_lag(lags: list[int], coef: np.ndarray) -> np.ndarray:
    out = np.zeros(MOST_WEEKS * WEEK)
    out[np.asarray(lags, int) - 1] = coef
    return out


def _usable(own: list[int], shock: list[int], coef: np.ndarray) -> bool:
    return _settles(_by_lag(own, coef[:len(own)])) and _settles(-_by_lag(shock, coef[len(own):]))


def score_order(m: np.ndarray, n: int, order: tuple) -> tuple:
    """Criterion of an order, the number of its terms, the order, its lags of both kinds and their weights.

    The criterion is infinite for a model that explodes or has too few rows.  Columns of ``m``: the value, its daily
    lags, the shocks' daily lags, then both kinds' weekly lags.
    """
    p, q, ws, wq = order
    own, shock = ([*range(1, a + 1), *(WEEK * k for k in range(1, b + 1))] for a, b in ((p, ws), (q, wq)))
    first = 2 * MOST_LAGS + 1
    on = [*range(1, p + 1), *range(first, first + ws), *range(MOST_LAGS + 1, MOST_LAGS + 1 + q),
          *range(first + MOST_WEEKS, first + MOST_WEEKS + wq)]
    if on and len(on) + 1 >= n:
        return np.inf, len(on), order, own, shock, np.zeros(len(on))
    coef, sse = _regress(m, on)
    criterion = n * np.log(max(sse / n, 1e-12)) + np.log(n) * (len(on) + 1)
    return criterion if _usable(own, shock, coef) else np.inf, len(on), order, own, shock, coef


def best_order(m: np.ndarray, n: int, seasonal: bool) -> tuple[tuple, int]:
    """The order that no neighbour betters, as :func:`score_order` gives it, and how many orders were scored.

    A neighbour has one more or one less lag of one kind, or of both daily or both weekly kinds.
    """
    most = (MOST_LAGS, MOST_LAGS, *[MOST_WEEKS if seasonal else 0] * 2)
    steps = [(1, 0, 0, 0), (0, 1, 0, 0), (1, 1, 0, 0), (1, -1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 1, 1), (0, 0, 1, -1)]
    scored: dict[tuple, tuple] = {}
    frontier = {tuple(map(min, o, most)) for o in ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (1, 1, 0, 0), (2, 2, 1, 1))}
    while frontier:
        scored |= {o: score_order(m, n, o) for o in frontier}
        best = min(scored.values(), key=lambda x: x[:3])
        near = {tuple(a + sign * b for a, b in zip(best[2], step)) for step in steps for sign in (-1, 1)}
        frontier = {o for o in near if all(0 <= a <= b for a, b in zip(o, most))} - scored.keys()
    return best, len(scored)


def _search(seasonal: bool):
    @F.pandas_udf("spec string, own array<int>, shock array<int>, coef array<double>")
    def search(products: pd.Series, n: pd.Series, d: pd.Series, weekly: pd.Series) -> pd.DataFrame:
        out = []
        for m, rows, a, b in zip(products, n, d, weekly):
            (_, _, (p, q, ws, wq), own, shock, coef), _ = best_order(_matrix(m), int(rows), seasonal)
            out.append((f"({p},{a},{q})" + (f"({ws},{b},{wq}){WEEK}" if seasonal else ""), own, shock, coef.tolist()))
        return pd.DataFrame(out, columns=["spec", "own", "shock", "coef"])
    return search


@F.pandas_udf(StructType([StructField(c, ArrayType(DoubleType())) for c in ("own", "shock")]))
def _on_levels(own: pd.Series, shock: pd.Series, coef: pd.Series, d: pd.Series, weekly: pd.Series) -> pd.DataFrame:
    """A model's weights by lag, for the series before differencing: differences become weights of earlier days."""
    out = []
    for o, s, c, days, weeks in zip(own, shock, coef, d, weekly):
        lags = np.r_[1.0, -_by_lag(o, c[:len(o)])]
        for gap in [1] * int(days) + [WEEK] * int(weeks):
            lags = np.convolve(lags, np.r_[1.0, np.zeros(gap - 1), -1.0])
        pad = lambda x: np.r_[x, np.zeros(REACH)][:REACH].tolist()
        out.append((pad(-lags[1:]), pad(_by_lag(s, c[len(o):]))))
    return pd.DataFrame(out, columns=["own", "shock"])


def _shift(values: Column, k: Column) -> Column:
    return F.slice(F.concat(F.array_repeat(F.lit(0.0), k), values), F.lit(1), F.size(values))


def _unwind(values: Column, shock: Column) -> Column:
    """Take from each value the weighted earlier results; ``shock`` holds lags ``k`` and weights ``c``."""
    def step(out, x):
        carried = F.aggregate(shock, F.lit(0.0), lambda s, t: s + t["c"] * F.coalesce(F.get(out, t["k"] - 1), F.lit(0.0)))
        return F.concat(F.array(x - carried), out)
    return F.reverse(F.aggregate(values, F.array().cast("array<double>"), step))


def _terms(coef: Column) -> tuple[Column, Column]:
    pair = lambda k, c: F.struct(k.alias("k"), c.alias("c"))
    return (F.zip_with("own", F.slice(coef, F.lit(1), F.size("own")), pair),
            F.zip_with("shock", F.slice(coef, F.size("own") + 1, F.size("shock")), pair))


def _beyond_own(w: Column, own: Column) -> Column:
    return F.aggregate(own, w, lambda left, t: F.zip_with(left, _shift(w, t["k"]), lambda a, b: a - t["c"] * b))


def _innovations(w: Column, coef: Column) -> Column:
    """What each day brings beyond the model's one-step forecast."""
    own, shock = _terms(coef)
    return _unwind(_beyond_own(w, own), shock)


def _misfit(w: Column, coef: Column) -> Column:
    """The sum of squares of the innovations, keeping only those that later days look back to."""
    own, shock = _terms(coef)

    def step(s, x):
        carried = F.aggregate(shock, F.lit(0.0), lambda a, t: a + t["c"] * F.coalesce(F.get(s["e"], t["k"] - 1), F.lit(0.0)))
        return _let(x - carried, lambda e: F.struct(F.slice(F.concat(F.array(e), s["e"]), 1, MOST_WEEKS * WEEK).alias("e"), (s["sse"] + e * e).alias("sse")))

    start = F.struct(F.array().cast("array<double>").alias("e"), F.lit(0.0).alias("sse"))
    return F.aggregate(_beyond_own(w, own), start, step, lambda s: s["sse"])


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def _moves(products: pd.Series, own: pd.Series, shock: pd.Series, coef: pd.Series) -> pd.Series:
    """Weights a part of the way along the least squares step, without those that explode."""
    out = []
    for p, o, s, c in zip(products, own, shock, coef):
        m = _matrix(p)
        step = _regress(m, list(range(1, len(m))))[0] if np.isfinite(m).all() else np.zeros(len(m) - 1)
        out.append([(c + share * step).tolist() for share in STEPS if _usable(o, s, c + share * step)])
    return pd.Series(out)


def improve(models: DataFrame) -> DataFrame:
    """Raise each model's likelihood given the days before its series, and add its squared error ``sse``.

    ``models`` has the differenced series ``w``, the lags ``own`` and ``shock`` and their weights ``coef``.  Every round
    regresses the innovations on their slopes and keeps the best step, or none, so the error never rises.
    """
    w, coef = F.col("w"), F.col("coef")
    keep = models.columns
    models = stage_table(models, "orders")
    for _ in range(ROUNDS):
        own, shock = _terms(coef)
        slopes = F.concat(F.array("e"), F.transform(own, lambda t: _shift(F.col("v"), t["k"])), F.transform(shock, lambda t: _shift(F.col("u"), t["k"])))
        dot = lambda a, b: _total(F.zip_with(a, b, lambda x, y: x * y))
        pairs = F.flatten(F.transform("z", lambda a, i: F.transform(F.slice("z", i + 1, F.size("z")), lambda b: dot(a, b))))
        tried = F.transform(F.concat(F.array(coef), F.col("moves")), lambda c: F.struct(_misfit(w, c).alias("sse"), c.alias("coef")))
        sloped = (models.withColumn("e", _innovations(w, coef)).withColumn("v", _unwind(w, shock)).withColumn("u", _unwind(F.col("e"), shock))
                  .withColumn("z", slopes).withColumn("p", pairs))
        # The shuffles keep the optimizer from merging the array expressions with the Python step between them.
        stepped = spread_groups(sloped.select(*keep, "p"), "pool_id").withColumn("moves", _moves("p", "own", "shock", "coef"))
        stepped = spread_groups(stepped, "pool_id", "moves").withColumn("coef", F.array_min(tried)["coef"])
        models = stage_table(stepped.select(keep), "orders")
    return models.withColumn("e", _innovations(w, coef)).withColumn("sse", _total(F.transform("e", lambda x: x * x)))


def _before(c: str, k: int) -> Column:
    """The value ``k`` rows earlier; average (0) before the series."""
    return F.coalesce(F.lag(c, k).over(_in_time()), F.lit(0.0))


def _change(c: str, k: int = 1) -> Column:
    return F.col(c) - F.lag(c, k).over(_in_time())


def _weekly_root(rows: DataFrame) -> DataFrame:
    """Per pool the t value of the day change a week ago in a regression of the weekly difference's change.

    Near 0 the season wanders and needs a weekly difference; far below it returns to its old shape.
    """
    both = rows.withColumn("week", _change("x", WEEK)).withColumn("c", _change("week")).withColumn("week_before", F.lag("week", 1).over(_in_time()))
    both = both.select("pool_id", "c", "dx_week", "week_before", *[F.lag("c", k).over(_in_time()).alias(f"c{k}") for k in (1, 2)]).dropna()
    return (both.groupBy("pool_id").agg(_products(*map(F.col, ("c", "dx_week", "week_before", "c1", "c2"))).alias("p"), F.count(F.lit(1)).alias("n"))
            .select("pool_id", _unit_root("p", "n").alias("weekly_t")))


def _differenced(train: DataFrame, seasonal: bool) -> DataFrame:
    """Training rows with ``x`` (centred, without the advert effect) and ``w``, its differences.

    Also per pool: advert effect, centre, daily (``d``) and weekly differences.
    """
    rows = train.withColumn("dy", _change("y")).withColumn("da", _change("ad"))
    effect = F.try_divide(F.sum(F.col("dy") * F.col("da")).over(_pool()), F.sum(F.col("da") * F.col("da")).over(_pool()))
    rows = (rows.withColumn("effect", F.coalesce(effect, F.lit(0.0)) if seasonal else F.lit(0.0))
            .withColumn("x", F.col("y") - F.col("effect") * F.col("ad")).withColumn("centre", F.avg("x").over(_pool()))
            .withColumn("x", F.col("x") - F.col("centre")).withColumn("dx", _change("x")))
    both = lambda a, b: F.sum(F.when(F.col("dx_week").isNotNull(), F.col(a) * F.col(b))).over(_pool())
    alike = F.try_divide(both("dx", "dx_week"), F.sqrt(both("dx", "dx") * both("dx_week", "dx_week")))
    rows = rows.withColumn("dx_week", F.lag("dx", WEEK).over(_in_time()))
    if seasonal:
        differs = F.coalesce((F.col("alike") > WEEKLY) | (F.col("weekly_t") > WEEKLY_ROOT), F.lit(False))
        rows = rows.withColumn("alike", alike).join(_weekly_root(rows), "pool_id", "left").withColumn("weekly", differs.cast("int"))
    else:
        rows = rows.withColumn("weekly", F.lit(0))
    rows = (rows
            .withColumn("w0", F.when(F.col("weekly") == 1, _change("x", WEEK)).otherwise(F.col("x")))
            .withColumn("w1", _change("w0")).withColumn("w2", _change("w1")).withColumn("w3", _change("w2")))
    for k in (0, 1):
        rows = rows.select("*", F.lag(f"w{k}", 1).over(_in_time()).alias(f"level{k}"),
                           *[F.lag(f"w{k + 1}", j).over(_in_time()).alias(f"change{k}_{j}") for j in (1, 2)])
    rows = materialize(rows)

    def test(k: int) -> DataFrame:
        cols = [f"w{k + 1}", f"level{k}", f"change{k}_1", f"change{k}_2"]
        return (rows.dropna(subset=cols).groupBy("pool_id").agg(_products(*map(F.col, cols), F.lit(1.0)).alias("p"), F.count(F.lit(1)).alias("n"))
                .select("pool_id", _unit_root("p", "n").alias(f"t{k}")))

    stays = lambda k: F.coalesce(F.col(f"t{k}") < UNIT_ROOT, F.lit(True))
    d = F.when(stays(0), 0).when(stays(1), 1).otherwise(2)
    return (rows.join(test(0), "pool_id", "left").join(test(1), "pool_id", "left").withColumn("d", d)
            .withColumn("w", F.when(F.col("d") == 0, F.col("w0")).when(F.col("d") == 1, F.col("w1")).otherwise(F.col("w2")))
            .select("pool_id", "pos", "x", "effect", "centre", "weekly", "d", F.coalesce("w", F.lit(0.0)).alias("w"), F.col("w").isNotNull().alias("counts")))


def _run(own: Column, shock: Column, values: Column, shocks: Column, steps: Column) -> Column:
    """Carry a series on for ``steps`` days without new shocks; arrays hold the latest day first."""
    dot = lambda a, b: _total(F.zip_with(a, b, lambda x, y: x * y))
    state = lambda v, e, out: F.struct(v.alias("v"), e.alias("e"), out.alias("out"))
    push = lambda new, old: F.concat(F.array(new), F.slice(old, 1, REACH - 1))

    def step(s, _):
        new = dot(own, s["v"]) + dot(shock, s["e"])
        return state(push(new, s["v"]), push(F.lit(0.0), s["e"]), F.concat(s["out"], F.array(new)))

    return F.aggregate(F.sequence(F.lit(1), steps), state(values, shocks, F.array().cast("array<double>")), step, lambda s: s["out"])


def arima(rows: DataFrame, seasonal: bool) -> DataFrame:
    """Per pool and step after training: forecast and its variance, the order chosen and its criterion."""
    horizon = rows.groupBy("pool_id").agg(F.count_if(F.col("part") == "test").cast("int").alias("h")).filter("h > 0")
    days = materialize(_differenced(rows.filter("part = 'train'"), seasonal))
    lags = [*range(1, LONG_LAGS + 1), *([MOST_WEEKS * WEEK] if seasonal else [])]
    days = days.withColumn("past", F.array(*[_before("w", k) for k in lags]))
    long = (days.filter("counts").groupBy("pool_id").agg(_products(F.col("w"), *[F.get("past", F.lit(i)) for i in range(len(lags))]).alias("p"))
            .select("pool_id", _coefficients("p").alias("long")))
    fitted = _total(F.zip_with("long", "past", lambda a, b: a * b))
    days = materialize(days.join(long, "pool_id").withColumn("e", F.when(F.col("counts"), F.col("w") - fitted).otherwise(0.0)).drop("past", "long"))
    weeks = [WEEK * k for k in range(1, MOST_WEEKS + 1)]
    terms = [("w", range(1, MOST_LAGS + 1)), ("e", range(1, MOST_LAGS + 1)), ("w", weeks), ("e", weeks)][:4 if seasonal else 2]
    named = [(f"{c}_{k}", _before(c, k)) for c, ks in terms for k in ks]
    models = (days.select("pool_id", "d", "weekly", "counts", "w", *[c.alias(n) for n, c in named]).filter("counts")
              .groupBy("pool_id", "d", "weekly").agg(_products(F.col("w"), *[F.col(n) for n, _ in named]).alias("p"), F.count(F.lit(1)).alias("n"))
              .select("pool_id", "d", "weekly", _search(seasonal)("p", "n", "d", "weekly").alias("m")).select("pool_id", "d", "weekly", "m.*"))
    series = (days.groupBy("pool_id", "effect", "centre").agg(F.array_sort(F.collect_list(F.struct("pos", "x", "w", "counts"))).alias("days"))
              .select("pool_id", "effect", "centre", F.col("days.x").alias("x"), F.transform(F.filter("days", lambda r: r["counts"]), lambda r: r["w"]).alias("w")))
    n, k = F.size("w"), F.size("coef")
    models = (improve(spread_groups(series.join(models, "pool_id"), "pool_id"))
              .withColumn("variance", F.col("sse") / n).withColumn("criterion", n * F.log(F.greatest("variance", F.lit(1e-12))) + F.log(n) * (k + 1))
              .withColumn("by_lag", _on_levels("own", "shock", "coef", "d", "weekly")))
    none = F.array_repeat(F.lit(0.0), REACH)
    last = lambda c: F.slice(F.concat(F.reverse(c), none), 1, REACH)
    one = F.concat(F.array(F.lit(1.0)), F.slice(none, 1, REACH - 1))
    run = lambda v, e: _run(F.col("by_lag.own"), F.col("by_lag.shock"), v, e, F.col("h"))
    ahead = (models.join(horizon, "pool_id")
             .select("pool_id", "effect", "centre", "spec", "criterion", "variance", run(last("x"), last("e")).alias("mean"), run(one, one).alias("echo"))
             .select("*", F.posexplode("mean").alias("i", "value")))
    echoes = _total(F.transform(F.slice("echo", F.lit(1), F.col("i")), lambda x: x * x))
    return ahead.select("pool_id", (F.col("i") + 1).alias("step"), (F.col("centre") + F.col("value")).alias("forecast"),
                        (F.col("variance") * (1 + echoes)).alias("variance"),
                        F.col("spec"), "criterion", "effect")


def backtest(split_series: DataFrame, models=MODELS) -> DataFrame:
    """Per pool and model: the training rows, and the test rows with forecasts and 95% bounds.

    Every row of the series appears once per model.  Without training rows forecasts are null.
    """
    rows = materialize(series_rows(split_series))
    first = F.count_if(F.col("part") == "train").over(_pool())
    steps = rows.withColumn("step", (F.col("pos") - first).cast("int"))
    out = []
    for model in models:
        ahead = (holt_winters(rows).withColumn("effect", F.lit(0.0)) if model == "holt_winters" else arima(rows, model == "sarimax"))
        forecast, spread = F.col("forecast") + F.col("effect") * F.col("ad"), Z95 * F.sqrt("variance")
        out.append(steps.join(ahead, ["pool_id", "step"], "left")
                   .select("pool_id", F.lit(model).alias("model"), "t_minus", "created_date", "part", F.col("y").alias("actual"),
                           forecast.alias("forecast"), (forecast - spread).alias("lower"), (forecast + spread).alias("upper"), "spec", "criterion"))
    return reduce(DataFrame.unionByName, out)


def forecasts(backtested: DataFrame, model: str) -> DataFrame:
    """Test-day forecasts of one model."""
    return (backtested.filter((F.col("model") == model) & (F.col("part") == "test"))
            .select("pool_id", "t_minus", "created_date", "actual", "forecast", "lower", "upper"))


def orders(backtested: DataFrame, model: str) -> DataFrame:
    """The chosen specification and its criterion per pool; null for a pool without test or training rows."""
    return (backtested.filter(F.col("model") == model).groupBy("pool_id")
            .agg(F.max("spec").alias("spec"), F.max("criterion").alias("criterion"),
                 F.count_if(F.col("part") == "train").alias("train_days")))


def compare(backtested: DataFrame) -> DataFrame:
    """Per pool and model: RMSE, MAE, MSE and RMSE and MAE as shares of the test range."""
    test = backtested.filter(F.col("part") == "test")
    e = F.col("forecast") - F.col("actual")
    m = test.groupBy("pool_id", "model").agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        (F.max("actual") - F.min("actual")).alias("range"), F.count(F.lit(1)).alias("test_days"))
    rng = F.when(F.col("range") > 0, F.col("range"))
    return m.select("pool_id", "model", "test_days", F.sqrt("mse").alias("rmse"), "mae", "mse",
                    (F.sqrt("mse") / rng).alias("rel_rmse"), (F.col("mae") / rng).alias("rel_mae"))
