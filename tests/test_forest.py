"""Forests on several features: repeatable, and better than one tree on noisy data."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from turnout.operators import forest, segments
from turnout.plans import queries as Q

FEATURES = ("a", "b", "c", "d")


def made_up(spark, n, seed):
    """Noisy labels: the chance of a Yes rises smoothly with the sum of four features."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rng.randrange(20) for _ in FEATURES]
        yes = int(rng.random() < 0.1 + 0.8 * (sum(x) > 38 + rng.gauss(0, 6)))
        rows.append((*x, yes, 1 - yes))
    return spark.createDataFrame(rows, ", ".join([*(f"{f} int" for f in FEATURES), "yes long", "no long"]))


def loss(scored):
    return scored.agg(F.avg((F.col("p") - F.col("yes")) ** 2)).first()[0]


def test_forest_beats_one_tree_and_repeats(spark):
    train, test = made_up(spark, 1500, 1), made_up(spark, 600, 2)
    grown = forest.grow_forest(train, FEATURES, trees=25, depth=6)
    other = forest.grow_forest(train.repartition(7, "c"), FEATURES, trees=25, depth=6)
    keys = lambda f: {(r["tree"], r["node"]): (r["f"], r["v"], pytest.approx(r["share"])) for r in f.collect()}
    assert keys(grown) == keys(other)
    many = test.join(forest.forest_share(test, grown, FEATURES), list(FEATURES))
    assert many.count() == 600
    tree = segments.grow(train, FEATURES, depth=6)
    shares = segments.labelled(train, tree).groupBy("segment").agg(F.avg("yes").alias("p"))
    assert loss(many) < loss(segments.labelled(test, tree).join(shares, "segment"))


def test_pure_and_missing_labels(spark):
    one = spark.createDataFrame([(1, 1, 1, 1, 5, 0), (2, 1, 1, 1, 30, 0)], "a int, b int, c int, d int, yes long, no long")
    grown = forest.grow_forest(one, FEATURES, trees=3)
    assert {(r["node"], r["f"], r["share"]) for r in grown.collect()} == {(1, None, 1.0)}
    assert {r["p"] for r in forest.forest_share(one, grown, FEATURES).collect()} == {1.0}
    assert forest.grow_forest(one.limit(0), FEATURES, trees=3).count() == 0


def test_models_are_compared_on_the_same_rows(spark):
    found = {r["model"]: r for r in Q.compare_attendance_models(spark, table_dir("sf0.001")).collect()}
    assert set(found) == {"logistic", "tree", "forest"} and len({r["test_rows"] for r in found.values()}) == 1
    assert all(0.5 < r["accuracy"] <= 1 for r in found.values())
