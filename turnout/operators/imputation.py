"""Filling blank attendance labels: status mode, lead-time neighbours, trend line, logistic model.

Every method learns from labelled registrations and fills the blanks, keeping
observed labels.  The learners work on aggregates (counts per status group,
per lead day or per booking day), so the registration table is scanned once
and the per-row result is a join of the rows with a small fitted table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.labels import encode_status
from turnout.operators import neighbours as N

# Neighbours that vote on a blank label.
KNN_K = 47

IMPUTED_COLUMNS = ["row_id", "event_id", "attendee_ref", "attended", "imputed"]


def impute_mode(clean: DataFrame) -> DataFrame:
    """Blank labels take the most common label of their status group over all events (ties to No)."""
    rows = clean.withColumn("grp", encode_status("attendee_status"))
    modes = (rows.filter(F.col("grp").isNotNull() & F.col("attended").isNotNull())
             .groupBy("grp")
             .agg(F.when(F.count_if(F.col("attended") == "Yes") > F.count_if(F.col("attended") == "No"), "Yes")
                  .otherwise("No").alias("mode")))
    # At most two rows, one per status group.
    filled = rows.join(F.broadcast(modes), "grp", "left")
    return filled.select("row_id", "event_id", "attendee_ref",
                         F.coalesce("attended", "mode").alias("attended"),
                         (F.col("attended").isNull() & F.col("mode").isNotNull()).alias("imputed"))


def impute_knn(clean: DataFrame, k: int = KNN_K) -> DataFrame:
    """Blank labels of rows booked on or before the event day take the k-nearest lead-time vote."""
    rows = clean.filter(F.col("lead_days") >= 0).withColumn("y", N.label_code("attended"))
    hist = N.label_histogram(rows.filter(F.col("y").isNotNull()), "lead_days", "y")
    queries = N.as_query(rows.filter(F.col("y").isNull()), "lead_days")
    votes = N.vote(hist, queries, k).select("q", "pred")
    return (N.score(rows, votes, "lead_days")
            .select("row_id", "event_id", "attendee_ref",
                    F.coalesce(F.col("attended"), F.when(F.col("pred") == 1, "Yes").when(F.col("pred") == 0, "No"))
                    .alias("attended"),
                    (F.col("attended").isNull() & F.col("pred").isNotNull()).alias("imputed")))


def attendance_after_imputation(imputed: DataFrame) -> DataFrame:
    """Per event: rows, Yes rows and attendance percentage of the completed labels."""
    return (imputed.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("attended") == "Yes").alias("yes"))
            .withColumn("attendance_pct", F.lit(100.0) * F.col("yes") / F.col("rows")))


def trend_points(clean: DataFrame) -> DataFrame:
    """Per event and booking day: registrations and Yes share used by the attendance trend.

    Per event only rows up to the first (by row_id) booked on the event day
    count; of those, rows with a date, a status and a label.
    """
    cutoff = (clean.filter(F.col("lead_days") == 0).groupBy("event_id")
              .agg(F.min("row_id").alias("cutoff")))
    kept = (clean.join(cutoff, "event_id", "left")
            .filter(F.col("cutoff").isNull() | (F.col("row_id") <= F.col("cutoff")))
            .filter(F.col("created_date").isNotNull() & F.col("attendee_status").isNotNull()
                    & F.col("attended").isNotNull() & F.col("lead_days").isNotNull()))
    return (kept.groupBy("event_id", "created_date", "lead_days")
            .agg(F.count(F.lit(1)).alias("w"), F.count_if(F.col("attended") == "Yes").alias("yes"))
            .withColumn("pct", F.lit(100.0) * F.col("yes") / F.col("w")))


def attendance_trend(clean: DataFrame) -> DataFrame:
    """Per event: least-squares line of the day's attendance percentage on lead days, one point per row."""
    days = trend_points(clean)
    x, y, w = F.col("lead_days").cast("double"), F.col("pct"), F.col("w").cast("double")
    m = days.groupBy("event_id").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
        F.min("pct").alias("lo"), F.max("pct").alias("hi"))
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    slope = F.when(sxx_c > 0, sxy_c / sxx_c)
    fit = (m.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")))
    err = y - (F.col("intercept") + F.col("slope") * x)
    quality = (days.join(fit.select("event_id", "intercept", "slope", (F.col("sy") / F.col("n")).alias("ybar")),
                         "event_id")
               .groupBy("event_id")
               .agg(F.sum(w * err * err).alias("sse"), F.sum(w * F.abs(err)).alias("sae"),
                    F.sum(w * (y - F.col("ybar")) * (y - F.col("ybar"))).alias("sst")))
    return (fit.join(quality, "event_id")
            .select("event_id", F.col("n").cast("long").alias("points"), "intercept", "slope",
                    F.when(F.col("slope").isNotNull() & (F.col("sst") > 0), 1 - F.col("sse") / F.col("sst")).alias("r2"),
                    F.when(F.col("slope").isNotNull(), F.col("sae") / F.col("n")).alias("mae"))
            .join(m.select("event_id", (F.col("hi") - F.col("lo")).alias("range")), "event_id")
            .withColumn("rel_mae", F.when(F.col("range") > 0, F.col("mae") / F.col("range")))
            .drop("range"))


def impute_linear(clean: DataFrame, trend: DataFrame) -> DataFrame:
    """Blank rows with a lead time get the trend line's percentage; Yes when it reaches 50."""
    lines = trend.filter(F.col("slope").isNotNull()).select("event_id", "intercept", "slope")
    pct = F.col("intercept") + F.col("slope") * F.col("lead_days")
    return (clean.filter(F.col("attended").isNull() & F.col("lead_days").isNotNull())
            .join(lines, "event_id")
            .select("row_id", "event_id", pct.alias("pct"),
                    F.when(pct >= 50, "Yes").otherwise("No").alias("attended")))


LOGIT_SCHEMA = "grp string, a double, b double, kind string"


def fit_logistic_counts(x: np.ndarray, yes: np.ndarray, no: np.ndarray, penalty: float = 1.0,
                        iterations: int = 100) -> tuple[float, float]:
    """Minimise ``sum log loss + penalty * b**2 / 2`` over counts of Yes and No at each x.

    Newton's method with step halving; the objective is strictly convex in
    ``b`` and convex in ``a``, and with both labels present the optimum is
    unique and finite.
    """
    x = x.astype(float)
    yes = yes.astype(float)
    no = no.astype(float)
    n = yes + no

    def objective(a, b):
        z = a + b * x
        return float(np.sum(yes * np.logaddexp(0, -z) + no * np.logaddexp(0, z)) + penalty * b * b / 2)

    a = float(np.log(yes.sum() / no.sum()))
    b = 0.0
    f = objective(a, b)
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(a + b * x)))
        r = n * p - yes
        g = np.array([r.sum(), (r * x).sum() + penalty * b])
        wgt = n * p * (1 - p)
        h = np.array([[wgt.sum(), (wgt * x).sum()], [(wgt * x).sum(), (wgt * x * x).sum() + penalty]])
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = g / max(np.abs(np.diag(h)).max(), 1.0)
        t = 1.0
        while True:
            na, nb = a - t * step[0], b - t * step[1]
            nf = objective(na, nb)
            if nf <= f or t < 1e-12:
                break
            t /= 2
        done = abs(f - nf) <= 1e-15 * max(1.0, abs(f))
        a, b, f = na, nb, nf
        if done or np.abs(g).max() < 1e-10:
            break
    return a, b


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    grp = pdf["grp"].iloc[0]
    yes, no = pdf["yes"].to_numpy(), pdf["no"].to_numpy()
    if yes.sum() == 0 or no.sum() == 0:
        kind = "all_yes" if yes.sum() > 0 else "all_no"
        return pd.DataFrame({"grp": [grp], "a": [np.nan], "b": [np.nan], "kind": [kind]})
    a, b = fit_logistic_counts(pdf["v"].to_numpy(), yes, no)
    return pd.DataFrame({"grp": [grp], "a": [a], "b": [b], "kind": ["fit"]})


def fit_logistic(rows: DataFrame, group: str | None, value: str, label: str) -> DataFrame:
    """Per group: the penalised logistic fit of ``label`` (1/0) on ``value``.

    The rows are first reduced to Yes and No counts per distinct value, so a
    group handed to the solver holds one row per distinct lead time however
    many registrations it has.  Groups with one label class get ``kind``
    ``all_yes`` or ``all_no`` and no coefficients.
    """
    g = F.col(group).cast("string") if group else F.lit("all")
    hist = N.label_histogram(rows.withColumn("grp", g), value, label, ["grp"])
    return hist.groupBy("grp").applyInPandas(_fit_group, LOGIT_SCHEMA)


def logistic_probability(model_kind, a, b, x):
    """P(Yes) of a fitted model; 1 or 0 for one-class groups."""
    z = a + b * x
    return (F.when(model_kind == "fit", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
            .when(model_kind == "all_yes", F.lit(1.0)).when(model_kind == "all_no", F.lit(0.0)))


def event_logistic_models(clean: DataFrame) -> DataFrame:
    """Per event with labelled rows: the logistic model of attendance on lead time (one row per event)."""
    labelled = (clean.filter(F.col("lead_days").isNotNull())
                .withColumn("y", N.label_code("attended")).filter(F.col("y").isNotNull()))
    return fit_logistic(labelled, "event_id", "lead_days", "y").withColumnRenamed("grp", "event_id")


def _logistic_p_yes() -> Column:
    return logistic_probability(F.col("kind"), F.col("a"), F.col("b"), F.col("lead_days").cast("double"))


def impute_logistic(clean: DataFrame) -> DataFrame:
    """Per event, blank rows with a lead time get P(Yes) from the event's logistic model."""
    p = _logistic_p_yes()
    return (clean.filter(F.col("attended").isNull() & F.col("lead_days").isNotNull())
            .join(event_logistic_models(clean), "event_id", "left")
            .select("row_id", "event_id", "lead_days", p.alias("p_yes"),
                    F.when(p > 0.5, "Yes").when(p.isNotNull(), "No").alias("attended")))


def complete_logistic(clean: DataFrame) -> DataFrame:
    """Every cleaned registration with its label: the observed one, else the logistic fill.

    The per-event models are one row per event, so the join meets a table
    bounded by the number of events, not a second copy of the registrations.
    """
    p = F.when(F.col("attended").isNull() & F.col("lead_days").isNotNull(), _logistic_p_yes())
    fill = F.when(p > 0.5, "Yes").when(p.isNotNull(), "No")
    return (clean.join(event_logistic_models(clean), "event_id", "left")
            .select("row_id", "event_id", "attendee_ref", "lead_days", p.alias("p_yes"),
                    F.coalesce(F.col("attended"), fill).alias("attended"),
                    (F.col("attended").isNull() & fill.isNotNull()).alias("imputed")))


# Mode imputation as DuckDB SQL over the cleaned registrations.
IMPUTE_MODE_SQL = """
, g AS (
  SELECT *, CASE attendee_status WHEN 'Attending' THEN 1 WHEN 'Cancelled' THEN 0
                                 WHEN 'Booker not attending' THEN 0 END AS grp
  FROM clean
), m AS (
  SELECT grp, CASE WHEN count(*) FILTER (WHERE attended = 'Yes') > count(*) FILTER (WHERE attended = 'No')
                   THEN 'Yes' ELSE 'No' END AS mode
  FROM g WHERE grp IS NOT NULL AND attended IS NOT NULL GROUP BY grp
)
SELECT row_id, event_id, attendee_ref, coalesce(attended, mode) AS attended,
  attended IS NULL AND mode IS NOT NULL AS imputed
FROM g LEFT JOIN m USING (grp)
"""

# Neighbour vote over every labelled lead day (all pairs of distinct values).
IMPUTE_KNN_SQL = """
, base AS (SELECT * FROM clean WHERE lead_days >= 0),
lab AS (
  SELECT lead_days AS v, count(*) FILTER (WHERE attended = 'Yes') AS yes, count(*) FILTER (WHERE attended = 'No') AS no
  FROM base WHERE attended IS NOT NULL GROUP BY 1
), q AS (SELECT DISTINCT lead_days AS q FROM base WHERE attended IS NULL),
d AS (SELECT q, abs(v - q) AS dist, sum(yes) AS yes, sum(no) AS no FROM q, lab GROUP BY q, dist),
c AS (
  SELECT *, yes + no AS t,
    coalesce(sum(yes + no) OVER (PARTITION BY q ORDER BY dist ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM d
), v AS (
  SELECT q, sum(least(t, 47 - before) * (yes - no) / t) AS margin FROM c WHERE before < 47 GROUP BY q
)
SELECT b.row_id, b.event_id, b.attendee_ref,
  coalesce(b.attended, CASE WHEN v.margin > 0 THEN 'Yes' WHEN v.margin IS NOT NULL THEN 'No' END) AS attended,
  b.attended IS NULL AND v.margin IS NOT NULL AS imputed
FROM base b LEFT JOIN v ON v.q = b.lead_days
"""

# Per-event percentages after the neighbour vote.
ATTENDANCE_AFTER_IMPUTATION_SQL = IMPUTE_KNN_SQL.replace(
    "SELECT b.row_id, b.event_id, b.attendee_ref,", ", filled AS (SELECT b.row_id, b.event_id, b.attendee_ref,") + """)
SELECT event_id, count(*) AS rows, count(*) FILTER (WHERE attended = 'Yes') AS yes,
  100.0 * count(*) FILTER (WHERE attended = 'Yes') / count(*) AS attendance_pct
FROM filled GROUP BY event_id
"""

# Attendance trend line per event, one point per registration.
ATTENDANCE_TREND_SQL = """
, cut AS (SELECT event_id, min(row_id) AS cutoff FROM clean WHERE lead_days = 0 GROUP BY 1),
kept AS (
  SELECT c.* FROM clean c LEFT JOIN cut USING (event_id)
  WHERE (cutoff IS NULL OR row_id <= cutoff) AND created_date IS NOT NULL AND attendee_status IS NOT NULL
    AND attended IS NOT NULL AND lead_days IS NOT NULL
), pts AS (
  SELECT event_id, CAST(lead_days AS DOUBLE) AS x,
    100.0 * avg(CASE WHEN attended = 'Yes' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY event_id, created_date) AS y
  FROM kept
), fit AS (
  SELECT event_id, count(*) AS points,
    CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
    avg(y) AS ybar, max(y) - min(y) AS rng
  FROM pts GROUP BY event_id
), q AS (
  SELECT p.event_id, sum((y - intercept - slope * x) ^ 2) AS sse, avg(abs(y - intercept - slope * x)) AS mae,
    sum((y - ybar) ^ 2) AS sst
  FROM pts p JOIN fit USING (event_id) GROUP BY 1
)
SELECT event_id, points, intercept, slope,
  CASE WHEN slope IS NOT NULL AND sst > 0 THEN 1 - sse / sst END AS r2,
  CASE WHEN slope IS NOT NULL THEN mae END AS mae,
  CASE WHEN slope IS NOT NULL AND rng > 0 THEN mae / rng END AS rel_mae
FROM fit JOIN q USING (event_id)
"""

# Trend-line imputation of blank labels.
IMPUTE_LINEAR_SQL = ATTENDANCE_TREND_SQL.replace(
    "SELECT event_id, points, intercept, slope,\n", ", trend AS (SELECT event_id, points, intercept, slope,\n", 1) + """)
SELECT c.row_id, c.event_id, t.intercept + t.slope * c.lead_days AS pct,
  CASE WHEN t.intercept + t.slope * c.lead_days >= 50 THEN 'Yes' ELSE 'No' END AS attended
FROM clean c JOIN trend t USING (event_id)
WHERE c.attended IS NULL AND c.lead_days IS NOT NULL AND t.slope IS NOT NULL
"""
