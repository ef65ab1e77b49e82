"""Nearest-neighbour votes and minority oversampling on one numeric feature.

The feature (lead time) is one number, so the labelled rows are first
aggregated into a histogram of distinct values with Yes and No counts; every
later step works on distinct values, never on pairs of rows.

The k nearest labelled rows of a query value lie among the k distinct
values just below it and the k distinct values at or above it, because each
distinct value holds at least one row.  Each query therefore meets exactly
``2k`` candidate values through an equi-join on value positions, which is
exact and needs no cross join.  Positions are computed in two levels: a
running count over integer buckets (one row per distinct whole day) gives
each bucket's offset, and values are ranked only inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.sampling import seeded_digest, take_least


def label_histogram(rows: DataFrame, value: str, label: str, by: list[str] | None = None,
                    weight: str | None = None) -> DataFrame:
    """Per group and distinct value: Yes (``label`` = 1) and No counts, optionally weighted."""
    by = by or []
    w = F.col(weight) if weight else F.lit(1)
    return (rows.groupBy(*by, F.col(value).cast("double").alias("v"))
            .agg(F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("yes"),
                 F.sum(F.when(F.col(label) == 0, w).otherwise(0)).alias("no"))
            .filter((F.col("yes") + F.col("no")) > 0))


def _bucket_offsets(hist: DataFrame, queries: DataFrame, by: list[str]) -> DataFrame:
    """Per group and whole-number bucket: distinct values in all lower buckets."""
    from_hist = hist.groupBy(*by, F.floor("v").alias("bucket")).agg(F.count(F.lit(1)).alias("size"))
    from_queries = queries.select(*by, F.floor("q").alias("bucket"), F.lit(0).cast("long").alias("size"))
    sizes = from_hist.unionByName(from_queries).groupBy(*by, "bucket").agg(F.sum("size").alias("size"))
    order = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("bucket")
    return sizes.withColumn("before", F.coalesce(
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def with_positions(hist: DataFrame, offsets: DataFrame, by: list[str]) -> DataFrame:
    """1-based position ``p`` of each distinct value in value order within its group."""
    inner = Window.partitionBy(*by, "bucket").orderBy("v")
    return (hist.withColumn("bucket", F.floor("v"))
            .join(offsets.select(*by, "bucket", "before"), [*by, "bucket"])
            .withColumn("p", F.col("before") + F.row_number().over(inner))
            .drop("bucket", "before"))


def candidates(hist: DataFrame, queries: DataFrame, k: int, by: list[str] | None = None) -> DataFrame:
    """For each whole-number query value ``q``: the ``2k`` nearest distinct values by position.

    Returns ``by, q, v, yes, no, dist``.  ``queries`` holds distinct ``by, q``.
    """
    by = by or []
    offsets = _bucket_offsets(hist, queries, by)
    positioned = with_positions(hist, offsets, by)
    first_at_or_above = (queries.withColumn("bucket", F.floor("q"))
                         .join(offsets.select(*by, "bucket", "before"), [*by, "bucket"])
                         .select(*by, "q", (F.col("before") + 1).alias("i")))
    spread = first_at_or_above.select(*by, "q", F.explode(F.sequence(F.col("i") - k, F.col("i") + k - 1)).alias("p"))
    return (spread.join(positioned, [*by, "p"])
            .select(*by, "q", "v", "yes", "no", F.abs(F.col("v") - F.col("q")).alias("dist")))


def _distance_groups(cands: DataFrame, by: list[str]) -> DataFrame:
    """Candidates summed per distance, with the counts of all nearer candidates."""
    g = (cands.groupBy(*by, "q", "dist").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
         .withColumn("t", F.col("yes") + F.col("no")))
    nearer = Window.partitionBy(*by, "q").orderBy("dist").rowsBetween(Window.unboundedPreceding, -1)
    return (g.withColumn("before", F.coalesce(F.sum("t").over(nearer), F.lit(0)))
            .withColumn("diff_before", F.coalesce(F.sum(F.col("yes") - F.col("no")).over(nearer), F.lit(0))))


def vote(hist: DataFrame, queries: DataFrame, k: int, by: list[str] | None = None) -> DataFrame:
    """Per query value: the k-nearest vote, ``pred`` 1 (Yes) or 0, and the Yes and No votes.

    Rows nearer than the k-th smallest distance vote once each; rows at
    that distance share the remaining votes in proportion to their labels.
    Yes needs strictly more Yes votes than No votes.  With fewer than k
    labelled rows all of them vote.
    """
    by = by or []
    g = _distance_groups(candidates(hist, queries, k, by), by).filter(F.col("before") < k)
    take = F.least(F.col("t"), F.lit(k) - F.col("before"))
    scored = g.groupBy(*by, "q").agg(
        F.sum(take * F.col("yes") / F.col("t")).alias("yes_votes"),
        F.sum(take * F.col("no") / F.col("t")).alias("no_votes"),
        F.sum(take * (F.col("yes") - F.col("no")) / F.col("t")).alias("margin"))
    return scored.withColumn("pred", F.when(F.col("margin") > 0, 1).otherwise(0)).drop("margin")


def vote_sweep(hist: DataFrame, queries: DataFrame, k_max: int, by: list[str] | None = None) -> DataFrame:
    """Per query value and every k from 1 to ``k_max``: the k-nearest vote ``pred``.

    Each k has exactly one boundary distance, so each (query, k) pair is
    produced by one distance group: the one whose cumulative count first
    reaches k (or the farthest, when fewer than k rows are labelled).
    """
    by = by or []
    g = _distance_groups(candidates(hist, queries, k_max, by), by).filter(F.col("before") < k_max)
    last = Window.partitionBy(*by, "q").orderBy(F.col("dist").desc())
    g = g.withColumn("is_last", F.row_number().over(last) == 1)
    upper = F.when(F.col("is_last"), F.lit(k_max)).otherwise(F.least(F.col("before") + F.col("t"), F.lit(k_max)))
    rows = g.select(*by, "q", "yes", "no", "t", "before", "diff_before",
                    F.explode(F.sequence(F.col("before") + 1, upper)).alias("k"))
    take = F.least(F.col("t"), F.col("k") - F.col("before"))
    margin = F.col("diff_before") + take * (F.col("yes") - F.col("no")) / F.col("t")
    return rows.select(*by, "q", "k", F.when(margin > 0, 1).otherwise(0).alias("pred"))


def _nearest_minority(minority_hist: DataFrame, neighbours: int, by: list[str]) -> DataFrame:
    """Per distinct minority value: the values of its ``neighbours`` nearest other minority rows."""
    hist = minority_hist.select(*by, "v", (F.col("yes") + F.col("no")).alias("yes"), F.lit(0).alias("no"))
    queries = minority_hist.select(*by, F.col("v").alias("q")).distinct()
    cands = (candidates(hist, queries, neighbours + 1, by)
             .withColumn("others", F.when(F.col("dist") == 0, F.col("yes") - 1).otherwise(F.col("yes")))
             .filter(F.col("others") > 0))
    near = (cands.groupBy(*by, "q")
            .agg(F.array_sort(F.collect_list(F.struct("dist", "v", "others"))).alias("c")))
    expanded = F.flatten(F.transform("c", lambda x: F.array_repeat(x["v"], F.least(x["others"], F.lit(neighbours)).cast("int"))))
    return near.select(*by, F.col("q").alias("v"), F.slice(expanded, 1, neighbours).alias("nn"))


def smote(train: DataFrame, key: str, value: str, label: str, by: list[str] | None = None,
          neighbours: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic minority rows until both labels are equally frequent.

    Synthetic rows are dealt round-robin to the minority rows in digest
    order; each moves its base value a seeded uniform share of the way to
    one of the base value's ``neighbours`` nearest minority rows, chosen by
    a seeded digest.  Whole-number values stay whole: the fraction is cut off.
    Output: ``by, key, value, label, synthetic``, with ``value`` typed as in ``train``.
    """
    by = by or []
    kind = train.schema[value].dataType
    sizes = train.groupBy(*by).agg(F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) == 0).alias("n0"))
    minority = F.when(F.col("n1") < F.col("n0"), 1).otherwise(0)
    plan = sizes.select(*by, minority.alias("minority"),
                        F.abs(F.col("n1") - F.col("n0")).alias("extra"),
                        F.least("n1", "n0").alias("n_min"))
    base = (train.join(plan, by) if by else train.crossJoin(F.broadcast(plan)))
    base = base.filter((F.col(label) == F.col("minority")) & (F.col("n_min") > 0))

    def quota(bucket_sizes):
        joined = bucket_sizes.join(plan.select(*by, "extra", "n_min"), by) if by else bucket_sizes.crossJoin(
            F.broadcast(plan.select("extra", "n_min")))
        return joined.withColumn("quota", F.col("extra") % F.col("n_min")).drop("extra", "n_min")

    dealt = take_least(base, by, seeded_digest(seed, key), [key], quota)
    share = (F.floor(F.col("extra") / F.col("n_min")) + F.when(F.col("taken"), 1).otherwise(0)).cast("int")
    nn = _nearest_minority(label_histogram(base, value, label, by), neighbours, by)
    synth = (dealt.withColumn("share", share).filter(F.col("share") > 0)
             .withColumn("v", F.col(value).cast("double"))
             .join(nn, [*by, "v"], "left")
             .select(*by, key, "v", label, F.explode(F.sequence(F.lit(1), F.col("share"))).alias("j"), "nn"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("j"), F.lit("neighbour")), F.greatest(F.size("nn"), F.lit(1)))
    gap = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("j"), F.lit("gap")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    target = F.coalesce(F.try_element_at("nn", (pick + 1).cast("int")), F.col("v"))
    synthetic = synth.select(*by, F.concat(F.col(key).cast("string"), F.lit("#"), F.col("j").cast("string")).alias(key),
                             (F.col("v") + gap * (target - F.col("v"))).cast(kind).alias(value), label,
                             F.lit(True).alias("synthetic"))
    original = train.select(*by, F.col(key).cast("string").alias(key), value,
                            label, F.lit(False).alias("synthetic"))
    return original.unionByName(synthetic)


def nearest_value_majority(hist: DataFrame, queries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per query value: the majority label at the nearest distinct value (midway goes lower, ties to No)."""
    by = by or []
    cands = candidates(hist, queries, 1, by)
    best = Window.partitionBy(*by, "q").orderBy("dist", "v")
    return (cands.withColumn("r", F.row_number().over(best)).filter(F.col("r") == 1)
            .select(*by, "q", F.when(F.col("yes") > F.col("no"), 1).otherwise(0).alias("pred")))


def score(rows: DataFrame, predictions: DataFrame, value: str, by: list[str] | None = None,
          extra: list[str] | None = None) -> DataFrame:
    """Join per-value predictions back onto rows by value."""
    by = by or []
    keys = [*by, *(extra or [])]
    return rows.withColumn("q", F.col(value).cast("double")).join(predictions, [*keys, "q"], "left")


def as_query(rows: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Distinct query values ``by, q`` of some rows."""
    by = by or []
    return rows.select(*by, F.col(value).cast("double").alias("q")).filter(F.col("q").isNotNull()).distinct()


def label_code(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "Yes", 1).when(col == "No", 0)
