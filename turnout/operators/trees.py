"""Per-pool regression trees of daily bookings on day index and advert flag.

Both features take few values, so Spark first reduces the daily rows to one
cell per pool, fold, day index and advert flag with its count, sum and sum of
squares.  Squared-error splits need nothing else, so trees grown from cells
equal trees grown from rows, and what a task receives is bounded by the
length of a campaign, not by events or registrations.  Greedy splits do not
depend on the depth limit: for each split and leaf size one tree grown to the
deepest limit gives every shallower candidate by truncation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.stats import squared
from turnout.operators.metrics import REGRESSION_METRIC_COLUMNS, mean_over_folds, regression_metrics
from turnout.operators.regression import ROW_KEYS
from turnout.operators.sampling import digest_folds, ordered_folds
from turnout.session import materialize, spread_groups

# Searched tree limits: depth, least rows to split a node, least rows in a leaf.
DEPTHS = tuple(range(2, 11))
SPLIT_SIZES = (5, 10, 15, 20)
LEAF_SIZES = (5, 10, 15, 20)
FOLDS = 10

# Limits of the single fixed-setting tree.
FIXED_DEPTH = 5
FIXED_SPLIT = 10
FIXED_LEAF = 5

FEATURES = ["day_index", "ad"]
LIMITS = ["max_depth", "min_samples_split", "min_samples_leaf"]
SUMS = ["n", "s", "q"]


def cells(rows: DataFrame, by: list[str]) -> DataFrame:
    """Count, sum and sum of squares of the bookings per group, day index and advert flag."""
    return rows.groupBy(*by, *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("bookings").cast("double").alias("s"),
        F.sum(squared("bookings")).cast("double").alias("q"))


def grow(x: np.ndarray, sums: np.ndarray, max_depth: int, min_split: int, min_leaf: int) -> list:
    """Greedy squared-error tree over cells ``x`` with rows ``(n, s, q)`` in ``sums``.

    Nodes are ``[feature, threshold, left, right, mean, depth]``; feature -1 marks a leaf.
    """
    nodes: list = []

    def error(part):
        return part[..., 2] - part[..., 1] ** 2 / part[..., 0]

    def build(idx, depth):
        whole = sums[idx].sum(axis=0)
        node = len(nodes)
        nodes.append([-1, 0.0, -1, -1, float(whole[1] / whole[0]), depth])
        if depth >= max_depth or whole[0] < max(min_split, 2 * min_leaf):
            return node
        best = (float(error(whole)) - 1e-9, None, None)
        for f in range(x.shape[1]):
            order = idx[np.argsort(x[idx, f], kind="stable")]
            xs, left = x[order, f], np.cumsum(sums[order], axis=0)[:-1]
            right = whole - left
            cut = np.flatnonzero((xs[1:] != xs[:-1]) & (left[:, 0] >= min_leaf) & (right[:, 0] >= min_leaf))
            if len(cut):
                total = error(left[cut]) + error(right[cut])
                j = int(np.argmin(total))
                if total[j] < best[0] - 1e-9:
                    best = (float(total[j]), f, float((xs[cut[j]] + xs[cut[j] + 1]) / 2))
        _, f, threshold = best
        if f is not None:
            low = x[idx, f] <= threshold
            nodes[node][:2] = f, threshold
            nodes[node][2] = build(idx[low], depth + 1)
            nodes[node][3] = build(idx[~low], depth + 1)
        return node

    build(np.arange(len(x)), 0)
    return nodes


def predict(nodes: list, x: np.ndarray, depth_limit: int) -> np.ndarray:
    """Predictions of the tree truncated at ``depth_limit``."""
    out = np.empty(len(x))
    todo = [(0, np.arange(len(x)))]
    while todo:
        node, idx = todo.pop()
        f, threshold, left, right, mean, depth = nodes[node]
        if f < 0 or depth >= depth_limit:
            out[idx] = mean
        else:
            low = x[idx, f] <= threshold
            todo += [(left, idx[low]), (right, idx[~low])]
    return out


def leaves(nodes: list, depth_limit: int) -> int:
    return sum(1 for f, *_, d in nodes if (f < 0 and d <= depth_limit) or d == depth_limit)


def _parts(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[FEATURES].to_numpy(float), pdf[SUMS].to_numpy(float)


def _fold_layout(folded: DataFrame) -> DataFrame:
    """Cells once per fold: held out in their own fold, training in the others."""
    return (cells(folded, ["pool_id", "fold"]).withColumnRenamed("fold", "own_fold")
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(FOLDS))).alias("fold"))
            .withColumn("held_out", F.col("fold") == F.col("own_fold")).drop("own_fold"))


GRID_SCHEMA = "pool_id int, fold int, max_depth int, min_samples_split int, min_samples_leaf int, mse double"


def _grid_fold(pdf: pd.DataFrame) -> pd.DataFrame:
    held = pdf["held_out"].to_numpy()
    (x, sums), (xt, test) = _parts(pdf[~held]), _parts(pdf[held])
    found = []
    if len(x) and len(xt):
        for split in SPLIT_SIZES:
            for leaf in LEAF_SIZES:
                tree = grow(x, sums, max(DEPTHS), split, leaf)
                for depth in DEPTHS:
                    p = predict(tree, xt, depth)
                    sse = float((test[:, 2] - 2 * p * test[:, 1] + p * p * test[:, 0]).sum())
                    found.append((int(pdf["pool_id"].iloc[0]), int(pdf["fold"].iloc[0]), depth, split, leaf, sse / test[:, 0].sum()))
    return pd.DataFrame(found, columns=["pool_id", "fold", *LIMITS, "mse"])


def tune_regression_tree(rows: DataFrame) -> DataFrame:
    """Per pool: the depth, split and leaf sizes with the least mean MSE over ten time-block folds.

    ``rows`` are daily rows with ``day_index``.  Ties, told at ten significant
    places, go to the shallower tree, then the larger split and leaf sizes.  A
    pool with too few rows for two folds gets the smallest tree and no error.
    """
    folded = ordered_folds(rows, "day_index", ROW_KEYS, ["pool_id"], FOLDS)
    grid = (spread_groups(_fold_layout(folded), "pool_id", "fold")
            .groupBy("pool_id", "fold").applyInPandas(_grid_fold, GRID_SCHEMA))
    cv = grid.groupBy("pool_id", *LIMITS).agg(F.avg("mse").alias("cv_mse"))
    order = F.struct(F.expr("cast(format_string('%.10e', cv_mse) as double)"), F.col("max_depth"),
                     -F.col("min_samples_split"), -F.col("min_samples_leaf"))
    best = cv.groupBy("pool_id").agg(F.min_by(F.struct(*LIMITS, "cv_mse"), order).alias("b"),
                                     F.count(F.lit(1)).alias("candidates"))
    least = dict(zip(LIMITS, (DEPTHS[0], SPLIT_SIZES[-1], LEAF_SIZES[-1])))
    return (rows.select("pool_id").distinct().join(best, "pool_id", "left")
            .select("pool_id", *[F.coalesce(f"b.{c}", F.lit(v)).alias(c) for c, v in least.items()], "b.cv_mse",
                    F.coalesce("candidates", F.lit(0)).alias("candidates")))


FIT_SCHEMA = ("pool_id int, rows long, max_depth int, min_samples_split int, min_samples_leaf int, leaves int, "
              "train_mse double, train_r2 double, ad_effect double")


def _fit_pool(pdf: pd.DataFrame) -> pd.DataFrame:
    x, sums = _parts(pdf)
    depth, split, leaf = (int(pdf[c].iloc[0]) for c in LIMITS)
    tree = grow(x, sums, depth, split, leaf)
    p, (n, s, q) = predict(tree, x, depth), sums.T
    total = n.sum()
    mse, var = float((q - 2 * p * s + p * p * n).sum() / total), float(q.sum() / total - (s.sum() / total) ** 2)
    ad = x[:, 1] == 1
    effect = 0.0
    if ad.any() and (~ad).any() and (usual := np.average(p[~ad], weights=n[~ad])) != 0:
        effect = float(np.average(p[ad], weights=n[ad]) / usual - 1)
    return pd.DataFrame([(int(pdf["pool_id"].iloc[0]), int(total), depth, split, leaf, leaves(tree, depth),
                          mse, 1 - mse / var if var > 0 else None, effect)],
                        columns=["pool_id", "rows", *LIMITS, "leaves", "train_mse", "train_r2", "ad_effect"])


def fit_regression_tree(rows: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Per pool: a tree with the given limits (the fixed defaults when none are given) fitted to all rows."""
    found = cells(rows, ["pool_id"])
    if limits is None:
        found = found.select("*", *[F.lit(v).alias(c) for c, v in zip(LIMITS, (FIXED_DEPTH, FIXED_SPLIT, FIXED_LEAF))])
    else:
        found = found.join(limits.select("pool_id", *LIMITS), "pool_id")
    return spread_groups(found, "pool_id").groupBy("pool_id").applyInPandas(_fit_pool, FIT_SCHEMA)


def _predict_held_out(pdf: pd.DataFrame) -> pd.DataFrame:
    held = pdf["held_out"].to_numpy()
    out = pdf.loc[held, ["pool_id", "fold", *FEATURES]].copy()
    out["pred"] = np.nan
    if held.any() and not held.all():
        depth, split, leaf = (int(pdf[c].iloc[0]) for c in LIMITS)
        out["pred"] = predict(grow(*_parts(pdf[~held]), depth, split, leaf), out[FEATURES].to_numpy(float), depth)
    return out


def _held_out_predictions(layout: DataFrame, tuned: DataFrame) -> DataFrame:
    """Per pool, fold and held-out cell, the prediction of the tree grown from the other cells."""
    return (spread_groups(layout.join(tuned.select("pool_id", *LIMITS), "pool_id"), "pool_id", "fold")
            .groupBy("pool_id", "fold")
            .applyInPandas(_predict_held_out, "pool_id int, fold int, day_index int, ad int, pred double"))


def cross_validate_tree(rows: DataFrame, tuned: DataFrame, seed: int = 1) -> DataFrame:
    """Per pool: mean over ten digest-ordered folds of the tuned tree's held-out errors and advert effect."""
    folded = digest_folds(rows, ROW_KEYS, ["pool_id"], FOLDS, seed)
    scored = folded.join(_held_out_predictions(_fold_layout(folded), tuned), ["pool_id", "fold", *FEATURES])
    per_fold = regression_metrics(scored, ["pool_id", "fold"], y="bookings")
    return (mean_over_folds(per_fold, ["pool_id"]).join(tuned.select("pool_id", *LIMITS), "pool_id")
            .select("pool_id", *LIMITS, *REGRESSION_METRIC_COLUMNS))


def predict_holdout(rows: DataFrame) -> DataFrame:
    """Predictions for the ``is_test`` rows by the tree tuned on and grown from the other rows; null without any."""
    tuned = materialize(tune_regression_tree(rows.filter(~F.col("is_test"))))
    layout = cells(rows, ["pool_id", "is_test"]).withColumnRenamed("is_test", "held_out").withColumn("fold", F.lit(1))
    return (rows.filter("is_test").join(_held_out_predictions(layout, tuned).drop("fold"), ["pool_id", *FEATURES], "left")
            .select("pool_id", F.lit("tree").alias("model"), *ROW_KEYS, "day_index", F.col("bookings").alias("actual"),
                    F.col("pred").alias("prediction"), "ad"))
