"""Connected components of a graph given as links, and joins that broadcast a table only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.session import materialize

#: Rows of a few numbers up to which a stored table is sent to every executor; about 16 MB.
SMALL_ROWS = 500_000


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast of a stored table of short rows if it has few; otherwise leave the join to shuffle."""
    return F.broadcast(stored) if stored.count() <= SMALL_ROWS else stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, root), without the roots themselves.

    ``links`` has columns a and b.  Each round lets every link jump to the smallest known neighbour of
    its lower end, then ties all lower neighbours of a node to the smallest one.  The number of links
    never grows, and rounds grow with the logarithm of the longest path.  Links of a node with
    itself, repeated links and links with null are harmless.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        lowest = materialize(edges.groupBy("a").agg(F.min("b").alias("m")))
        up = lowest.select(F.col("a").alias("b"), F.col("m").alias("jump"))
        jumped = edges.join(up, "b", "left").select("a", F.coalesce("jump", "b").alias("b"), F.col("jump").isNotNull().alias("moved"))
        if edges.count() == lowest.count() and jumped.filter("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        jumped = materialize(jumped.select("a", "b").distinct())
        lowest = jumped.groupBy("a").agg(F.min("b").alias("m"))
        tied = jumped.join(lowest, "a")
        edges = materialize(tied.select("a", F.col("m").alias("b"))
                            .union(tied.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a stored table that the calling job wrote itself and has replaced by a later one."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
