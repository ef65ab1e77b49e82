"""Holdout comparison of attendance models on several traits of a booking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators import drivers, forest, segments
from turnout.operators.sampling import holdout_split
from turnout.session import materialize

TRAITS = ("lead_days", "group_size", "attending", "weekday")


def _tree_share(train: DataFrame) -> Column:
    """The share of Yes in a row's segment of one tree."""
    found = segments.grow(train, TRAITS)
    counts = segments.labelled(train, found).groupBy("segment").agg((F.sum("yes") / F.sum(F.col("yes") + F.col("no"))).alias("p"))
    share = {r["segment"]: r["p"] for r in counts.collect()}
    return F.coalesce(*[F.when(s.holds(), share[i]) for i, s in enumerate(found) if i in share], F.lit(None).cast("double"))


def _logistic_share(train: DataFrame) -> Column:
    features = {t: F.col(t) for t in TRAITS[:3]} | drivers.indicators("weekday", "weekday", list(range(1, 8)))
    fitted = drivers.fit_logistic(train, features, F.col("yes"), F.col("no"))
    if fitted is None:
        return F.lit(None).cast("double")
    if fitted[0][-1] != fitted[0][-1]:  # one label only
        return F.lit(float(train.filter("yes > 0").count() > 0))
    score = sum((float(w) * c for w, c in zip(fitted[0], features.values())), F.lit(float(fitted[0][-1])))
    return 1 / (1 + F.exp(-score))


def compare_attendance_models(clean: DataFrame, calendar: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Accuracy, F1 and log loss of a logistic model, one tree and a forest on registrations kept out of their training.

    All three learn from lead time, group size, status and weekday.
    """
    known = clean.filter("attended is not null and lead_days is not null").select("row_id", "attendee_ref")
    flags = holdout_split(known, "attendee_ref", [], test_share, seed, tiebreak=["row_id"]).select("row_id", "is_test")
    cells = materialize(drivers.booking_traits(clean.join(flags, "row_id", "left"), calendar, ("is_test",)).groupBy(*TRAITS, "is_test")
                        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    train, test = cells.filter("not is_test").drop("is_test"), cells.filter("is_test").drop("is_test")
    shares = {"logistic": test.withColumn("p", _logistic_share(train)), "tree": test.withColumn("p", _tree_share(train)),
              "forest": test.join(forest.forest_share(test, forest.grow_forest(train, TRAITS), TRAITS), list(TRAITS))}
    rows = reduce(DataFrame.unionByName, [s.withColumn("model", F.lit(m)) for m, s in shares.items()]).filter("p is not null")
    yes, sure = F.col("p") > 0.5, F.least(F.greatest("p", F.lit(1e-6)), F.lit(1 - 1e-6))
    count = lambda label, said: F.sum(F.when(said, F.col(label)).otherwise(0))
    m = rows.groupBy("model").agg(count("yes", yes).alias("tp"), count("no", yes).alias("fp"), count("yes", ~yes).alias("fn"), count("no", ~yes).alias("tn"),
                                  (-F.sum(F.col("yes") * F.log(sure) + F.col("no") * F.log(1 - sure))).alias("loss"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return m.select("model", n.alias("test_rows"), ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
                    F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).alias("f1"),
                    (F.col("loss") / n).alias("log_loss"))
