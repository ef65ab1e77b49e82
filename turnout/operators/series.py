"""Daily registration series by pool and by event, and their countdown holdout split.

Pool series merge events that share a booking date: the day's count sums
every event of the pool and its T-minus is that of the row with the lowest
``(event_ord, row_id)``.  Registrations are reduced to one row per event and
booking date before they are stacked into pools, so stacking multiplies only
the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.stats import sample_z_above, sample_zscore, squared


def _before_event_days(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select("event_id", "event_ord")
    return (clean.filter(F.col("created_date") < F.col("event_date"))
            .groupBy("event_id", "created_date")
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"),
                 (F.first("lead_days") - 1).alias("t_minus"))
            .join(cal, "event_id", "left"))


def daily_pool_registrations(clean: DataFrame, calendar: DataFrame, pools: DataFrame,
                             advert_z: int = 2) -> DataFrame:
    """Per pool: daily counts indexed by T-minus, sample z, advert days, zero-filled T-minus gaps."""
    days = _before_event_days(clean, calendar)
    pooled = (days.join(pools.select("pool_id", "event_id"), "event_id")
              .groupBy("pool_id", "created_date")
              .agg(F.sum("n").cast("long").alias("registrations"),
                   F.min_by("t_minus", F.struct("event_ord", "first_row")).alias("t_minus")))
    by_pool = Window.partitionBy("pool_id")
    scored = (pooled.withColumn("cnt", F.count(F.lit(1)).over(by_pool))
              .withColumn("s", F.sum("registrations").over(by_pool))
              .withColumn("q", F.sum(squared("registrations")).over(by_pool))
              .select("pool_id", "t_minus", "created_date", "registrations",
                      sample_zscore("registrations", "cnt", "s", "q").alias("z"),
                      sample_z_above("registrations", "cnt", "s", "q", advert_z).alias("ad")))
    bounds = scored.groupBy("pool_id").agg(F.min("t_minus").alias("lo"), F.max("t_minus").alias("hi"))
    all_t = bounds.select("pool_id", F.explode(F.sequence("lo", "hi")).alias("t_minus"))
    gaps = (all_t.join(scored.select("pool_id", "t_minus"), ["pool_id", "t_minus"], "left_anti")
            .select("pool_id", "t_minus", F.lit(None).cast("date").alias("created_date"),
                    F.lit(0).cast("long").alias("registrations"), F.lit(0.0).alias("z"), F.lit(0).alias("ad")))
    return scored.unionByName(gaps)


def event_daily_series(clean: DataFrame) -> DataFrame:
    """Per event: registrations for every T-minus from 0 to the event's greatest, zero-filled."""
    counts = (clean.filter(F.col("created_date") < F.col("event_date"))
              .groupBy("event_id", (F.col("lead_days") - 1).alias("t_minus"))
              .agg(F.count(F.lit(1)).alias("registrations")))
    spine = (counts.groupBy("event_id").agg(F.max("t_minus").alias("hi"))
             .select("event_id", F.explode(F.sequence(F.lit(0), "hi")).alias("t_minus")))
    return (spine.join(counts, ["event_id", "t_minus"], "left")
            .select("event_id", "t_minus", F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations")))


def countdown_holdout_split(series: DataFrame, by: str = "pool_id", train_ratio: float = 0.8) -> DataFrame:
    """Mark the ``floor(n * (1 - ratio))`` rows nearest the event of each series as test rows.

    The test size is computed in double precision, so 10 rows give 1 test row.
    Rows are ordered in time: descending T-minus, then booking date with NULLs first.
    """
    w = Window.partitionBy(by)
    ordered = Window.partitionBy(by).orderBy(F.col("t_minus").desc(), F.col("created_date").asc_nulls_first())
    test_n = F.floor(F.col("n") * (F.lit(1.0) - F.lit(float(train_ratio))))
    return (series.withColumn("n", F.count(F.lit(1)).over(w))
            .withColumn("pos", F.row_number().over(ordered))
            .withColumn("split", F.when(F.col("pos") > F.col("n") - test_n, F.lit("test")).otherwise(F.lit("train")))
            .drop("n", "pos", "z"))


# Pool daily series (shared by the two queries below).
_DAILY_POOL_SQL = """
, ed AS (
  SELECT c.event_id, c.created_date, count(*) AS n, min(c.row_id) AS first_row,
    any_value(c.lead_days) - 1 AS t_minus, any_value(k.event_ord) AS event_ord
  FROM clean c LEFT JOIN event_calendar k USING (event_id)
  WHERE c.created_date < c.event_date GROUP BY 1, 2
), pooled AS (
  SELECT p.pool_id, e.created_date, CAST(sum(e.n) AS BIGINT) AS registrations,
    arg_min(e.t_minus, (e.event_ord, e.first_row)) AS t_minus
  FROM ed e JOIN (SELECT DISTINCT pool_id, event_id FROM pool_members) p USING (event_id) GROUP BY 1, 2
), mom AS (
  SELECT *, CAST(count(*) OVER w AS HUGEINT) AS cnt, CAST(sum(registrations) OVER w AS HUGEINT) AS s,
    CAST(sum(registrations * registrations) OVER w AS HUGEINT) AS q
  FROM pooled WINDOW w AS (PARTITION BY pool_id)
), scored AS (
  SELECT pool_id, t_minus, created_date, registrations,
    CASE WHEN cnt > 1 AND cnt * q - s * s > 0 THEN CAST(cnt * registrations - s AS DOUBLE)
         / sqrt(CAST(cnt AS DOUBLE) * CAST(cnt * q - s * s AS DOUBLE) / (CAST(cnt AS DOUBLE) - 1)) END AS z,
    CASE WHEN cnt > 1 AND cnt * q - s * s > 0 AND cnt * registrations - s > 0
          AND (cnt * registrations - s) * (cnt * registrations - s) * (cnt - 1) > 4 * cnt * (cnt * q - s * s)
         THEN 1 ELSE 0 END AS ad
  FROM mom
), gaps AS (
  SELECT pool_id, CAST(unnest(range(min(t_minus), max(t_minus) + 1)) AS INTEGER) AS t_minus FROM scored GROUP BY 1
), series AS (
  SELECT * FROM scored
  UNION ALL
  SELECT g.pool_id, g.t_minus, CAST(NULL AS DATE), CAST(0 AS BIGINT), 0.0, 0
  FROM gaps g WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.pool_id = g.pool_id AND s.t_minus = g.t_minus)
)
"""

# Per-pool daily registration series with gaps filled.
DAILY_POOL_REGISTRATIONS_SQL = _DAILY_POOL_SQL + "SELECT * FROM series"

# Countdown holdout split of the pool series.
COUNTDOWN_HOLDOUT_SPLIT_SQL = _DAILY_POOL_SQL + """
SELECT pool_id, t_minus, created_date, registrations, ad,
  CASE WHEN row_number() OVER (PARTITION BY pool_id ORDER BY t_minus DESC, created_date ASC NULLS FIRST)
            > count(*) OVER (PARTITION BY pool_id) - floor(count(*) OVER (PARTITION BY pool_id) * (1.0::DOUBLE - 0.8::DOUBLE))
       THEN 'test' ELSE 'train' END AS split
FROM series
"""

# Per-event regular daily countdown series.
EVENT_DAILY_SERIES_SQL = """
, c AS (
  SELECT event_id, lead_days - 1 AS t_minus, count(*) AS registrations
  FROM clean WHERE created_date < event_date GROUP BY 1, 2
), sp AS (
  SELECT event_id, CAST(unnest(range(0, max(t_minus) + 1)) AS INTEGER) AS t_minus FROM c GROUP BY 1
)
SELECT sp.event_id, sp.t_minus, CAST(coalesce(c.registrations, 0) AS BIGINT) AS registrations
FROM sp LEFT JOIN c USING (event_id, t_minus)
"""
