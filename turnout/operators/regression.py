"""Daily-booking regressions per audience pool: OLS, cross-validation and elastic net.

The features are a day index (days since the pool's longest campaign
opened) and the advert flag; the target is daily bookings.  Both models are
fitted without an intercept from five exact moments per group
(``Σx1², Σx1x2, Σx2², Σx1y, Σx2y``), so a fit, a fold, or a whole penalty
grid costs one aggregation over the daily table and a few Column
expressions; no model passes through the driver.

The two-feature elastic net is solved exactly: each of the candidate
supports and sign patterns gives a linear system, and the consistent
candidate with the least objective is the minimiser of the convex problem.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.metrics import REGRESSION_METRIC_COLUMNS, mean_over_folds, regression_metrics
from turnout.operators.sampling import digest_folds, stratified_split
from turnout.session import materialize

POOL = ["pool_id"]
ROW_KEYS = ["event_id", "days_to_event"]
MOMENTS = ["n", "s11", "s12", "s22", "s1y", "s2y", "syy"]

# Elastic-net L1 ratios searched, and the number of penalties per ratio.
ENET_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 0.99)
ENET_ALPHAS = 100
# Smallest penalty of the path as a share of the largest.
ENET_ALPHA_SPAN = 1e-3


def with_day_index(daily: DataFrame, by: list[str] = POOL, base: int = 0) -> DataFrame:
    """``day_index`` = the group's greatest days_to_event minus the row's, plus ``base``."""
    longest = daily.groupBy(*by).agg(F.max("days_to_event").alias("_longest"))
    # One row per group: adaptive execution broadcasts it while small.
    return (daily.join(longest, by)
            .select(*daily.columns, (F.col("_longest") - F.col("days_to_event") + base).alias("day_index")))


def moments(df: DataFrame, by: list[str], x1: str = "day_index", x2: str = "ad", y: str = "bookings") -> DataFrame:
    """Exact sums of squares and cross products per group."""
    a, b, t = (F.col(c).cast("decimal(38,0)") for c in (x1, x2, y))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(a * a).alias("s11"), F.sum(a * b).alias("s12"),
                               F.sum(b * b).alias("s22"), F.sum(a * t).alias("s1y"), F.sum(b * t).alias("s2y"),
                               F.sum(t * t).alias("syy"))


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(38,0)")


def ols_coefficients(prefix: str = "") -> tuple[Column, Column]:
    """No-intercept least squares from moment columns; NULL when the normal equations are singular."""
    s11, s12, s22, s1y, s2y = (_dec(prefix + c) for c in ("s11", "s12", "s22", "s1y", "s2y"))
    det = s11 * s22 - s12 * s12
    ok = det != 0
    b1 = F.when(ok, (s22 * s1y - s12 * s2y).cast("double") / det.cast("double"))
    b2 = F.when(ok, (s11 * s2y - s12 * s1y).cast("double") / det.cast("double"))
    return b1, b2


def fit_ols(daily: DataFrame, by: list[str] = POOL) -> DataFrame:
    """Per group: rows used and the no-intercept coefficients of day index and advert flag."""
    m = moments(with_day_index(daily, by, 0), by)
    b1, b2 = ols_coefficients()
    return m.select(*by, F.col("n").alias("rows"), b1.alias("b_day"), b2.alias("b_ad"))


def _fold_moments(folded: DataFrame, by: list[str]) -> DataFrame:
    """Moments of each fold and of the rows outside it."""
    per_fold = moments(folded, [*by, "fold"])
    totals = per_fold.groupBy(*by).agg(*[F.sum(c).alias("t_" + c) for c in MOMENTS])
    return (per_fold.join(totals, by)
            .select(*by, "fold", *MOMENTS, *[(F.col("t_" + c) - F.col(c)).alias("tr_" + c) for c in MOMENTS]))


def cross_validate_ols(daily: DataFrame, by: list[str] = POOL, k: int = 10, seed: int = 1) -> DataFrame:
    """Per group: mean over ``k`` digest-ordered folds of the held-out error metrics."""
    rows = digest_folds(with_day_index(daily, by, 0), ROW_KEYS, by, k, seed)
    b1, b2 = ols_coefficients("tr_")
    coefs = _fold_moments(rows, by).select(*by, "fold", b1.alias("b_day"), b2.alias("b_ad"))
    scored = (rows.join(coefs, [*by, "fold"])
              .withColumn("pred", F.col("b_day") * F.col("day_index") + F.col("b_ad") * F.col("ad")))
    per_fold = regression_metrics(scored, [*by, "fold"], y="bookings")
    return mean_over_folds(per_fold, by)


# Columns that hold the shared terms of the elastic-net candidates while ``sol`` is built.
_ENET_TERMS = ["_n", "_l1", "_l2", "_m11", "_m12", "_m22", "_c1", "_c2", "_det", "_z1", "_z2",
               *[f"_b{i}{j}" for i in (1, 2) for j in range(4)]]


def with_enet_solution(df: DataFrame, alpha: Column, ratio: Column, prefix: str = "") -> DataFrame:
    """Add ``sol``, the minimiser of ``SSE/(2n) + alpha*r*L1 + alpha*(1-r)*L2²/2`` as ``struct(objective, b_day, b_ad)``.

    The optimum lies at the origin, on one axis, or in one sign quadrant;
    each of those seven candidates is solved in closed form from the moment
    sums and the feasible one with the least objective wins.  The terms the
    candidates share are computed once as columns, so each candidate refers
    to them instead of repeating their expressions.
    """
    def raw(c):
        return F.col(prefix + c).cast("double")

    def col(c):
        return F.col(c)

    s11, s12, s22, s1y, s2y, syy = (raw(c) for c in ("s11", "s12", "s22", "s1y", "s2y", "syy"))
    n, l1, l2 = col("_n"), col("_l1"), col("_l2")
    m11, m12, m22, c1, c2, det = (col(c) for c in ("_m11", "_m12", "_m22", "_c1", "_c2", "_det"))

    def soft(c):
        return F.signum(c) * F.greatest(F.abs(c) - l1, F.lit(0.0))

    zero = F.lit(0.0)
    signs = [(1.0, 1.0), (1.0, -1.0), (-1.0, 1.0), (-1.0, -1.0)]
    staged = (df.select("*", raw("n").alias("_n"), (alpha * ratio).alias("_l1"),
                        (alpha * (F.lit(1.0) - ratio)).alias("_l2"))
              .select("*", (s11 / n + l2).alias("_m11"), (s12 / n).alias("_m12"), (s22 / n + l2).alias("_m22"),
                      (s1y / n).alias("_c1"), (s2y / n).alias("_c2"))
              .select("*", (m11 * m22 - m12 * m12).alias("_det"),
                      F.when(m11 > 0, soft(c1) / m11).otherwise(zero).alias("_z1"),
                      F.when(m22 > 0, soft(c2) / m22).otherwise(zero).alias("_z2")))
    quadrants = []
    for j, (e1, e2) in enumerate(signs):
        r1, r2 = c1 - l1 * e1, c2 - l1 * e2
        quadrants += [F.try_divide(m22 * r1 - m12 * r2, det).alias(f"_b1{j}"), F.try_divide(m11 * r2 - m12 * r1, det).alias(f"_b2{j}")]
    staged = staged.select("*", *quadrants)

    def objective(b1, b2):
        sse = syy - 2 * (b1 * s1y + b2 * s2y) + b1 * b1 * s11 + 2 * b1 * b2 * s12 + b2 * b2 * s22
        return sse / (2 * n) + l1 * (F.abs(b1) + F.abs(b2)) + l2 * (b1 * b1 + b2 * b2) / 2

    def cand(b1, b2, valid):
        return F.when(valid, F.struct(objective(b1, b2).alias("objective"), b1.alias("b_day"), b2.alias("b_ad")))

    cands = [cand(zero, zero, F.lit(True)), cand(col("_z1"), zero, F.lit(True)), cand(zero, col("_z2"), F.lit(True))]
    for j, (e1, e2) in enumerate(signs):
        b1, b2 = col(f"_b1{j}"), col(f"_b2{j}")
        cands.append(cand(b1, b2, (det > 0) & (F.signum(b1) == e1) & (F.signum(b2) == e2)))
    return (staged.withColumn("sol", F.array_min(F.filter(F.array(*cands), lambda x: x.isNotNull())))
            .drop(*_ENET_TERMS))


def fit_elastic_net(daily: DataFrame, alpha: float = 0.1, ratio: float = 0.5, by: list[str] = POOL) -> DataFrame:
    """Per group: the exact no-intercept, unscaled elastic-net fit and its objective."""
    m = moments(with_day_index(daily, by, 1), by)
    return (with_enet_solution(m, F.lit(float(alpha)), F.lit(float(ratio)))
            .select(*by, F.col("n").alias("rows"), "sol.b_day", "sol.b_ad", "sol.objective"))


def _held_out_mse(b1: Column, b2: Column) -> Column:
    sse = (F.col("syy") - 2 * (b1 * F.col("s1y") + b2 * F.col("s2y")) + b1 * b1 * F.col("s11")
           + 2 * b1 * b2 * F.col("s12") + b2 * b2 * F.col("s22"))
    return sse / F.col("n")


def penalty_grid(train_moments: DataFrame, by: list[str]) -> DataFrame:
    """Per group, ratio and position: the log-spaced penalty path from the largest useful penalty down."""
    ratios = F.array(*[F.struct(F.lit(i).alias("ratio_idx"), F.lit(r).alias("ratio"))
                       for i, r in enumerate(ENET_RATIOS)])
    step = math.log10(ENET_ALPHA_SPAN) / (ENET_ALPHAS - 1)
    return (train_moments
            .select(*by, F.greatest(F.abs(F.col("s1y")), F.abs(F.col("s2y"))).cast("double").alias("xy_max"),
                    F.col("n").cast("double").alias("n_rows"), F.explode(ratios).alias("r"))
            .select(*by, "r.ratio_idx", "r.ratio", (F.col("xy_max") / (F.col("n_rows") * F.col("r.ratio"))).alias("a_max"),
                    F.explode(F.sequence(F.lit(0), F.lit(ENET_ALPHAS - 1))).alias("alpha_idx"))
            .withColumn("alpha", F.col("a_max") * F.pow(F.lit(10.0), F.col("alpha_idx") * F.lit(step)))
            .drop("a_max"))


def _with_settings(moments_and_choice: DataFrame) -> DataFrame:
    """Fill a missing choice with the first ratio and the penalty from which on both coefficients are 0."""
    least = F.greatest(F.abs("s1y"), F.abs("s2y")).cast("double") / (F.col("n") * F.lit(ENET_RATIOS[0]))
    return (moments_and_choice.withColumn("ratio", F.coalesce("ratio", F.lit(ENET_RATIOS[0])))
            .withColumn("alpha", F.coalesce("alpha", least)))


def tune_elastic_net(train: DataFrame, by: list[str] = POOL, k: int = 10, seed: int = 1) -> DataFrame:
    """Per group: ratio and penalty with the least mean held-out MSE over ``k`` folds, refitted on all rows.

    ``train`` carries ``day_index``.  Folds are contiguous blocks in digest
    order.  Mean errors are rounded to 10 significant places before the
    choice, and ties go to the earlier ratio and the larger penalty.  A group
    with too few rows for any fold gets the penalty that sets both
    coefficients to 0, as does one without bookings.
    """
    folded = digest_folds(train, ROW_KEYS, by, k, seed)
    fm = _fold_moments(folded, by).filter(F.col("tr_n") > 0)
    # One row per group, read by the penalty grid and by the refit.
    total = materialize(moments(train, by))
    grid = penalty_grid(total, by)
    scored = (with_enet_solution(fm.join(grid, by), F.col("alpha"), F.col("ratio"), "tr_")
              .withColumn("mse", _held_out_mse(F.col("sol.b_day"), F.col("sol.b_ad"))))
    cv = (scored.groupBy(*by, "ratio_idx", "ratio", "alpha_idx", "alpha").agg(F.avg("mse").alias("cv_mse"))
          .withColumn("cv_key", F.expr("cast(format_string('%.10e', cv_mse) as double)")))
    best = (cv.groupBy(*by)
            .agg(F.min_by(F.struct("ratio", "alpha", "cv_mse"), F.struct("cv_key", "ratio_idx", "alpha_idx")).alias("b"),
                 F.count(F.lit(1)).alias("candidates"))
            .select(*by, "b.ratio", "b.alpha", "b.cv_mse", "candidates"))
    refit = (with_enet_solution(_with_settings(total.join(best, by, "left")), F.col("alpha"), F.col("ratio"))
             .select(*by, F.col("n").alias("rows"), "ratio", "alpha", "cv_mse", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                     "sol.b_day", "sol.b_ad", "sol.objective"))
    return refit


def split_daily(daily: DataFrame, base: int, by: list[str] = POOL, seed: int = 1) -> DataFrame:
    """Daily training rows with ``day_index`` and a stratified 80/20 ``is_test`` flag by advert day.

    Computed once: both sides of the split are read by several plans.  The
    table is one row per pool, event and campaign day, not per registration.
    """
    return materialize(stratified_split(with_day_index(daily, by, base), ROW_KEYS, by, "ad", 0.2, seed))


def evaluate_elastic_net(daily: DataFrame, by: list[str] = POOL) -> DataFrame:
    """Per group: tuned settings on the 80% part, then holdout metrics and advert effect on the 20%."""
    rows = split_daily(daily, 1, by)
    # One row per group, read by the scoring and the report.
    model = materialize(tune_elastic_net(rows.filter(~F.col("is_test")), by))
    test = rows.filter(F.col("is_test"))
    scored = (test.join(model.select(*by, "b_day", "b_ad"), by)
              .withColumn("pred", F.col("b_day") * F.col("day_index") + F.col("b_ad") * F.col("ad")))
    metrics = regression_metrics(scored, by, y="bookings").withColumnRenamed("n", "test_rows")
    return (model.select(*by, F.col("rows").alias("train_rows"), "ratio", "alpha", "b_day", "b_ad")
            .join(metrics, by, "left")
            .select(*by, "train_rows", "test_rows", "ratio", "alpha", "b_day", "b_ad", *REGRESSION_METRIC_COLUMNS))


def booking_models(daily: DataFrame, by: list[str] = POOL) -> DataFrame:
    """Per group: settings tuned on the 80% part, coefficients refitted on every row, holdout advert effect."""
    evaluated = evaluate_elastic_net(daily, by)
    everything = moments(with_day_index(daily, by, 1), by)
    chosen = _with_settings(everything.join(evaluated.select(*by, "ratio", "alpha", "ad_effect"), by, "left"))
    return (with_enet_solution(chosen, F.col("alpha"), F.col("ratio"))
            .select(*by, "ratio", "alpha", "sol.b_day", "sol.b_ad",
                    F.coalesce("ad_effect", F.lit(0.0)).alias("ad_effect")))


def holdout_predictions(rows: DataFrame, by: list[str] = POOL, tree_predictions: DataFrame | None = None) -> DataFrame:
    """Per group and model: day index, actual, prediction and advert flag on the stratified holdout days.

    ``rows`` is the table of :func:`split_daily` with days counted from 0; the elastic net counts from 1.
    ``tree_predictions`` adds another model's rows in the same columns.  Without training rows in the
    group predictions are null.
    """
    b1, b2 = ols_coefficients()
    ols = moments(rows.filter(~F.col("is_test")), by).select(*by, b1.alias("b_day"), b2.alias("b_ad"))
    from_one = rows.withColumn("day_index", F.col("day_index") + 1)
    net = tune_elastic_net(from_one.filter(~F.col("is_test")), by).select(*by, "b_day", "b_ad")

    def predicted(days: DataFrame, model: DataFrame, name: str) -> DataFrame:
        return (days.filter(F.col("is_test")).join(model, by, "left")
                .select(*by, F.lit(name).alias("model"), *ROW_KEYS, "day_index", F.col("bookings").alias("actual"),
                        (F.col("b_day") * F.col("day_index") + F.col("b_ad") * F.col("ad")).alias("prediction"), "ad"))

    out = predicted(rows, ols, "ols").unionByName(predicted(from_one, net, "elastic_net"))
    return out if tree_predictions is None else out.unionByName(tree_predictions)


# Moments of the pooled daily table (shared by the regression SQL below).
_POOL_DAILY_SQL = """
, pdays AS (
  SELECT p.pool_id, d.event_id, d.days_to_event, d.bookings, d.ad,
    max(d.days_to_event) OVER (PARTITION BY p.pool_id) - d.days_to_event AS day_index
  FROM daily d JOIN (SELECT DISTINCT pool_id, pool_name, event_id FROM pool_members) p USING (event_id)
)
"""

# No-intercept least squares per pool.
FIT_OLS_DAILY_SQL = _POOL_DAILY_SQL + """
, m AS (
  SELECT pool_id, count(*) AS n, CAST(sum(day_index * day_index) AS HUGEINT) AS s11,
    CAST(sum(day_index * ad) AS HUGEINT) AS s12, CAST(sum(ad * ad) AS HUGEINT) AS s22,
    CAST(sum(day_index * bookings) AS HUGEINT) AS s1y, CAST(sum(ad * bookings) AS HUGEINT) AS s2y
  FROM pdays GROUP BY pool_id
)
SELECT pool_id, n AS rows,
  CASE WHEN s11 * s22 - s12 * s12 <> 0 THEN CAST(s22 * s1y - s12 * s2y AS DOUBLE) / CAST(s11 * s22 - s12 * s12 AS DOUBLE) END AS b_day,
  CASE WHEN s11 * s22 - s12 * s12 <> 0 THEN CAST(s11 * s2y - s12 * s1y AS DOUBLE) / CAST(s11 * s22 - s12 * s12 AS DOUBLE) END AS b_ad
FROM m
"""

# Ten-fold cross-validated error of the no-intercept regression per pool.
CROSS_VALIDATE_OLS_SQL = _POOL_DAILY_SQL + """
, f AS (
  SELECT *, ntile(10) OVER (PARTITION BY pool_id ORDER BY md5('1:' || event_id || ':' || CAST(days_to_event AS VARCHAR)),
                            event_id, days_to_event) AS fold
  FROM pdays
), fm AS (
  SELECT pool_id, fold, CAST(sum(day_index * day_index) AS HUGEINT) AS s11, CAST(sum(day_index * ad) AS HUGEINT) AS s12,
    CAST(sum(ad * ad) AS HUGEINT) AS s22, CAST(sum(day_index * bookings) AS HUGEINT) AS s1y,
    CAST(sum(ad * bookings) AS HUGEINT) AS s2y
  FROM f GROUP BY 1, 2
), tr AS (
  SELECT pool_id, fold,
    sum(s11) OVER p - s11 AS a11, sum(s12) OVER p - s12 AS a12, sum(s22) OVER p - s22 AS a22,
    sum(s1y) OVER p - s1y AS a1y, sum(s2y) OVER p - s2y AS a2y
  FROM fm WINDOW p AS (PARTITION BY pool_id)
), coef AS (
  SELECT pool_id, fold,
    CASE WHEN a11 * a22 - a12 * a12 <> 0 THEN CAST(a22 * a1y - a12 * a2y AS DOUBLE) / CAST(a11 * a22 - a12 * a12 AS DOUBLE) END AS b1,
    CASE WHEN a11 * a22 - a12 * a12 <> 0 THEN CAST(a11 * a2y - a12 * a1y AS DOUBLE) / CAST(a11 * a22 - a12 * a12 AS DOUBLE) END AS b2
  FROM tr
), sc AS (
  SELECT f.pool_id, f.fold, f.bookings AS y, f.ad, c.b1 * f.day_index + c.b2 * f.ad AS pred
  FROM f JOIN coef c USING (pool_id, fold)
), pf AS (
  SELECT pool_id, fold, avg((pred - y) * (pred - y)) AS mse, avg(abs(pred - y)) AS mae,
    var_pop(CAST(y AS DOUBLE)) AS var_y, CAST(max(y) - min(y) AS DOUBLE) AS range_y,
    avg(CASE WHEN ad = 1 THEN pred END) AS pa, avg(CASE WHEN ad <> 1 THEN pred END) AS po,
    count(*) FILTER (WHERE ad = 1) AS ad_rows
  FROM sc GROUP BY 1, 2
), pm AS (
  SELECT pool_id, mse, sqrt(mse) AS rmse, mae,
    1 - CASE WHEN var_y > 0 THEN mse / var_y END AS r2,
    CASE WHEN var_y > 0 THEN mse / var_y END AS rel_mse,
    CASE WHEN range_y > 0 THEN mae / range_y END AS rel_mae,
    100 * (1 - CASE WHEN range_y > 0 THEN mae / range_y END) AS pct_accuracy,
    CASE WHEN ad_rows = 0 THEN 0.0 WHEN po <> 0 THEN pa / po - 1 END AS ad_effect
  FROM pf
)
SELECT pool_id, avg(mse) AS mse, avg(rmse) AS rmse, avg(mae) AS mae, avg(r2) AS r2, avg(rel_mse) AS rel_mse,
  avg(rel_mae) AS rel_mae, avg(pct_accuracy) AS pct_accuracy, avg(ad_effect) AS ad_effect
FROM pm GROUP BY pool_id
"""


def fit_elastic_net_sql(alpha: float = 0.1, ratio: float = 0.5) -> str:
    """Exact elastic-net fit per pool for one penalty setting, as candidate supports and signs."""
    l1 = alpha * ratio
    l2 = alpha * (1 - ratio)
    return _POOL_DAILY_SQL.replace("- d.days_to_event AS day_index", "- d.days_to_event + 1 AS day_index") + f"""
, m AS (
  SELECT pool_id, CAST(count(*) AS DOUBLE) AS n, CAST(sum(day_index * day_index) AS DOUBLE) AS s11,
    CAST(sum(day_index * ad) AS DOUBLE) AS s12, CAST(sum(ad * ad) AS DOUBLE) AS s22,
    CAST(sum(day_index * bookings) AS DOUBLE) AS s1y, CAST(sum(ad * bookings) AS DOUBLE) AS s2y,
    CAST(sum(bookings * bookings) AS DOUBLE) AS syy
  FROM pdays GROUP BY pool_id
), q AS (
  SELECT *, s11 / n + {l2!r} AS m11, s12 / n AS m12, s22 / n + {l2!r} AS m22, s1y / n AS c1, s2y / n AS c2 FROM m
), cands AS (
  SELECT pool_id, n, s11, s12, s22, s1y, s2y, syy, 0.0 AS b1, 0.0 AS b2 FROM q
  UNION ALL
  SELECT pool_id, n, s11, s12, s22, s1y, s2y, syy,
    CASE WHEN m11 > 0 THEN sign(c1) * greatest(abs(c1) - {l1!r}, 0.0) / m11 ELSE 0.0 END, 0.0 FROM q
  UNION ALL
  SELECT pool_id, n, s11, s12, s22, s1y, s2y, syy,
    0.0, CASE WHEN m22 > 0 THEN sign(c2) * greatest(abs(c2) - {l1!r}, 0.0) / m22 ELSE 0.0 END FROM q
  UNION ALL
  SELECT pool_id, n, s11, s12, s22, s1y, s2y, syy, b1, b2 FROM (
    SELECT q.*, s.s1, s.s2,
      (m22 * (c1 - {l1!r} * s.s1) - m12 * (c2 - {l1!r} * s.s2)) / (m11 * m22 - m12 * m12) AS b1,
      (m11 * (c2 - {l1!r} * s.s2) - m12 * (c1 - {l1!r} * s.s1)) / (m11 * m22 - m12 * m12) AS b2
    FROM q, (VALUES (1.0, 1.0), (1.0, -1.0), (-1.0, 1.0), (-1.0, -1.0)) s(s1, s2)
    WHERE m11 * m22 - m12 * m12 > 0)
  WHERE sign(b1) = s1 AND sign(b2) = s2
), obj AS (
  SELECT pool_id, CAST(n AS BIGINT) AS rows, b1, b2,
    (syy - 2 * (b1 * s1y + b2 * s2y) + b1 * b1 * s11 + 2 * b1 * b2 * s12 + b2 * b2 * s22) / (2 * n)
      + {l1!r} * (abs(b1) + abs(b2)) + {l2!r} * (b1 * b1 + b2 * b2) / 2 AS objective
  FROM cands
)
SELECT pool_id, any_value(rows) AS rows, arg_min(b1, objective) AS b_day, arg_min(b2, objective) AS b_ad,
  min(objective) AS objective
FROM obj GROUP BY pool_id
"""
