"""Reproducible splits, folds and class rebalancing.

Row choice is driven by an MD5 digest of a seed and a row key, so the same
rows are chosen on every engine and at every partitioning; no split depends
on ``randomSplit`` sampling or on task order.  Sizes follow fixed rules:
``ceil(0.2 n)`` holdout rows, largest-remainder quotas per stratum, and
ten contiguous folds whose first ``n mod 10`` blocks hold one row more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def seeded_digest(seed, *keys) -> Column:
    """Lower-case hex MD5 of ``seed:key1:key2...``."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    return F.md5(F.concat(*parts))


# Hex digits of the digest prefix that buckets rows for exact ranking.
BUCKET_DIGITS = 3


def _over(cols):
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def take_least(df: DataFrame, groups: list[str], digest: Column, tiebreak: list[str],
               quota: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``taken``: true for the ``quota`` rows of each group with the least ``(digest, tiebreak)``.

    Rows are bucketed by a digest prefix.  ``quota`` receives the bucket
    sizes (``groups, _bucket, _size``) and adds a ``quota`` column per group;
    bucket offsets come from running sums of the sizes, and rows are ranked
    only inside their bucket, so no task sorts a whole group.
    """
    d = df.withColumn("_digest", digest).withColumn("_bucket", F.substring("_digest", 1, BUCKET_DIGITS))
    sizes = d.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = (quota(sizes)
               .withColumn("_before", F.coalesce(F.sum("_size").over(
                   _over(groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*groups, "_bucket", "_before", "quota"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy("_digest", *tiebreak)
    # Without groups the offsets hold at most 16**BUCKET_DIGITS rows, whatever the
    # size of the data, and are broadcast; per group they grow with the number of
    # groups, so adaptive execution picks the join from their measured size.
    offsets = offsets if groups else F.broadcast(offsets)
    return (d.join(offsets, [*groups, "_bucket"])
            .withColumn("taken", (F.col("_before") + F.row_number().over(inner)) <= F.col("quota"))
            .drop("_digest", "_bucket", "_before", "quota"))


def with_positions(df: DataFrame, groups: list[str], bucket: Column, order: list) -> DataFrame:
    """Add ``_pos``, the 1-based place of each row in its group by ``(bucket, order)``, and ``_n``, the group's rows.

    Rows are ranked inside their bucket only; the rows before a bucket come
    from running sums of the bucket sizes, so no task sorts a whole group.
    """
    d = df.withColumn("_bucket", bucket)
    sizes = d.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        *groups, "_bucket", F.sum("_size").over(_over(groups)).alias("_n"),
        F.coalesce(F.sum("_size").over(_over(groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (d.join(offsets, [*groups, "_bucket"])
            .withColumn("_pos", F.col("_before") + F.row_number().over(inner)).drop("_bucket", "_before"))


def _fold_of_position(k: int) -> Column:
    """``k`` contiguous blocks of positions; the first ``n mod k`` hold one row more."""
    small, more = F.floor(F.col("_n") / k), F.col("_n") % k
    wide = more * (small + 1)
    fold = F.when(F.col("_pos") <= wide, F.ceil(F.col("_pos") / (small + 1))).otherwise(
        more + F.ceil(F.try_divide(F.col("_pos") - wide, small)))
    return fold.cast("int")


def holdout_split(df: DataFrame, key: str, by: list[str] | None = None, test_share: float = 0.2,
                  seed: int = 42, tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``is_test``: the ``ceil(test_share * n)`` rows of each group with the least digest of the key."""
    by = by or []

    def quota(sizes):
        return sizes.withColumn("quota", F.ceil(F.sum("_size").over(_over(by)) * F.lit(float(test_share))))
    return (take_least(df, by, seeded_digest(seed, key), [key, *(tiebreak or [])], quota)
            .withColumnRenamed("taken", "is_test"))


def stratified_split(df: DataFrame, keys: list[str], by: list[str], strata: str = "ad",
                     test_share: float = 0.2, seed: int = 1) -> DataFrame:
    """Add ``is_test`` so each group's test rows keep the share of every stratum.

    The group gets ``ceil(test_share * n)`` test rows; they are dealt to strata
    by largest remainder of ``n_test * m / n`` (ties to the larger stratum
    value), and each stratum gives the rows with the least digest.
    """
    sizes = (df.groupBy(*by, strata).agg(F.count(F.lit(1)).alias("m"))
             .withColumn("n", F.sum("m").over(Window.partitionBy(*by)))
             .withColumn("n_test", F.ceil(F.col("n") * F.lit(float(test_share))))
             .withColumn("exact", F.col("n_test") * F.col("m") / F.col("n"))
             .withColumn("base", F.floor("exact"))
             .withColumn("left", F.col("n_test") - F.sum("base").over(Window.partitionBy(*by)))
             .withColumn("pos", F.row_number().over(
                 Window.partitionBy(*by).orderBy((F.col("exact") - F.col("base")).desc(), F.col(strata).desc())))
             .withColumn("quota", F.col("base") + F.when(F.col("pos") <= F.col("left"), 1).otherwise(0))
             .select(*by, strata, "quota"))
    digest = seeded_digest(seed, *keys)
    ranked = with_positions(df.withColumn("_digest", digest), [*by, strata], F.substring("_digest", 1, BUCKET_DIGITS),
                            ["_digest", *keys])
    # One row per group and stratum: left to adaptive execution, which broadcasts it while small.
    return (ranked.join(sizes, [*by, strata])
            .withColumn("is_test", F.col("_pos") <= F.col("quota"))
            .drop("_digest", "_pos", "_n", "quota"))


def digest_folds(df: DataFrame, keys: list[str], by: list[str], k: int = 10, seed: int = 1) -> DataFrame:
    """Add ``fold`` 1..k: contiguous blocks in digest order, the first ``n mod k`` one row larger."""
    ranked = with_positions(df.withColumn("_digest", seeded_digest(seed, *keys)), by,
                            F.substring("_digest", 1, BUCKET_DIGITS), ["_digest", *keys])
    return ranked.withColumn("fold", _fold_of_position(k)).drop("_digest", "_pos", "_n")


def ordered_folds(df: DataFrame, first: str, then: list[str], by: list[str], k: int = 10) -> DataFrame:
    """Add ``fold`` 1..k as contiguous blocks in the order of ``first``, then ``then`` (time blocks)."""
    return with_positions(df, by, F.col(first), then).withColumn("fold", _fold_of_position(k)).drop("_pos", "_n")


def undersample(df: DataFrame, key: str, label: str, by: list[str] | None = None, seed: int = 7,
                tiebreak: list[str] | None = None) -> DataFrame:
    """Cut every class to the size of the smallest class, keeping the rows with the least digest."""
    by = by or []

    def quota(sizes):
        return (sizes.withColumn("_m", F.sum("_size").over(_over([*by, label])))
                .withColumn("quota", F.min("_m").over(_over(by))).drop("_m"))
    return (take_least(df, [*by, label], seeded_digest(seed, key), [key, *(tiebreak or [])], quota)
            .filter(F.col("taken")).drop("taken"))
