"""Random forests on several whole-number features, grown level by level for all trees at once.

Rows are counted by their features first.  Every tree weighs these cells by its own draws and lets each node
choose among a few features.  Draws and choices follow from hashes of what they are for, so a forest is the same
at any partitioning.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.session import materialize


def _weighed(cells: DataFrame, features: tuple[str, ...], trees: int, seed: int) -> DataFrame:
    """Cells per tree with label counts as a bootstrap draws them: each row some Poisson(1) times."""
    def draw(batches):
        for pdf in batches:
            made = [np.random.default_rng([seed, t, k & 0x7FFFFFFFFFFFFFFF]).poisson([y, n]) for t, k, y, n in zip(pdf["tree"], pdf["key"], pdf["yes"], pdf["no"])]
            drawn = np.array(made, dtype=np.int64).reshape(-1, 2)
            yield pd.DataFrame({"tree": pdf["tree"], **{f: pdf[f] for f in features}, "yes": drawn[:, 0], "no": drawn[:, 1]})

    longs = [F.col(f).cast("long").alias(f) for f in features]
    each = cells.select(F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), *longs, F.xxhash64(*longs).alias("key"),
                        F.col("yes").cast("long").alias("yes"), F.col("no").cast("long").alias("no"))
    schema = ", ".join(["tree int", *(f"{f} long" for f in features), "yes long", "no long"])
    return each.mapInPandas(draw, schema).filter("yes + no > 0")


def _chosen(features: tuple[str, ...], tries: int, seed: int) -> Column:
    """Numbers of the features that a node may split on."""
    order = F.array_sort(F.array(*[F.struct(F.xxhash64(F.lit(seed), "tree", "node", F.lit(i)).alias("h"), F.lit(i).alias("f")) for i in range(len(features))]))
    return F.transform(F.slice(order, 1, tries), lambda x: x["f"])


def _value(features: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*[F.col(f).cast("long") for f in features]), number)


def grow_forest(cells: DataFrame, features: tuple[str, ...], trees: int = 40, depth: int = 8, least_rows: int = 10, tries: int | None = None,
                seed: int = 42) -> DataFrame:
    """Nodes of all trees: (tree, node, f, v, share).

    Node 1 is the root, and node n sends rows with feature ``f`` up to ``v`` to 2n and others to 2n + 1; ``share`` is
    the share of Yes in it.  Leaves have null ``f``.  ``tries`` features are open to each node, by default the
    rounded root of their number.
    """
    tries = tries or max(1, round(len(features) ** 0.5))
    rows = materialize(_weighed(cells, features, trees, seed).withColumn("node", F.lit(1).cast("long")))
    levels = []
    for level in range(depth + 1):
        shares = rows.groupBy("tree", "node").agg((F.sum("yes") / F.sum(F.col("yes") + F.col("no"))).alias("share"))
        if level == depth:
            levels.append(shares.select("tree", "node", F.lit(None).cast("int").alias("f"), F.lit(None).cast("long").alias("v"), "share"))
            break
        counts = (rows.select("tree", "node", *features, "yes", "no", F.explode(_chosen(features, tries, seed)).alias("f"))
                  .groupBy("tree", "node", "f", _value(features, F.col("f")).alias("v")).agg(F.sum("yes").alias("yes"), F.sum(F.col("yes") + F.col("no")).alias("n")))
        whole = Window.partitionBy("tree", "node", "f")
        low = whole.orderBy("v")
        sides = counts.select("tree", "node", "f", "v", F.sum("yes").over(low).alias("y1"), F.sum("n").over(low).alias("n1"),
                              F.sum("yes").over(whole).alias("y"), F.sum("n").over(whole).alias("n"))
        mixed = lambda y, n: y * (n - y) / n
        y2, n2 = F.col("y") - F.col("y1"), F.col("n") - F.col("n1")
        best = (sides.filter((F.col("n1") >= least_rows) & (n2 >= least_rows))
                .withColumn("sum", mixed(F.col("y1"), F.col("n1")) + mixed(y2, n2)).filter(F.col("sum") < mixed(F.col("y"), F.col("n")) * (1 - 1e-9))
                .groupBy("tree", "node").agg(F.min(F.struct("sum", "f", "v")).alias("m")).select("tree", "node", "m.f", "m.v"))
        nodes = materialize(shares.join(best, ["tree", "node"], "left").select("tree", "node", "f", "v", "share"))
        levels.append(nodes)
        split = nodes.filter("f is not null")
        if split.isEmpty():
            break
        # At most one row per tree and node.
        rows = materialize(rows.join(F.broadcast(split.drop("share")), ["tree", "node"])
                           .withColumn("node", 2 * F.col("node") + F.when(_value(features, F.col("f")) > F.col("v"), 1).otherwise(0)).drop("f", "v"))
    return materialize(reduce(DataFrame.unionByName, levels))


def forest_share(cells: DataFrame, forest: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Distinct feature values with ``p``, the mean over the trees of their leaf's share of Yes."""
    values = cells.select(*features).distinct()
    trees = forest.select("tree").distinct()
    # The model is small: trees times nodes.
    at = values.crossJoin(F.broadcast(trees)).withColumn("node", F.lit(1).cast("long"))
    depth = int(np.log2(forest.agg(F.max("node")).first()[0] or 1))
    split = F.broadcast(forest.filter("f is not null").select("tree", "node", "f", "v"))
    for _ in range(depth):
        down = 2 * F.col("node") + F.when(_value(features, F.col("f")) > F.col("v"), 1).otherwise(0)
        at = at.join(split, ["tree", "node"], "left").withColumn("node", F.when(F.col("f").isNull(), F.col("node")).otherwise(down)).drop("f", "v")
    return at.join(F.broadcast(forest.select("tree", "node", "share")), ["tree", "node"]).groupBy(*features).agg(F.avg("share").alias("p"))
