"""Attendance classifiers on lead time and their holdout evaluation.

All models share one reproducible 80/20 split of the labelled registrations
(least MD5 digests of the attendee reference go to the test side).  Models
on the single lead-time feature learn from per-value label counts, so
their cost follows the number of distinct lead days rather than rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.labels import encode_status
from turnout.operators import imputation
from turnout.operators import neighbours as N
from turnout.operators.imputation import KNN_K, fit_logistic, logistic_probability
from turnout.operators.metrics import class_report, classification_metrics
from turnout.operators.sampling import holdout_split, undersample
from turnout.session import materialize, stage_table

SPLIT_SEED = 42
TEST_SHARE = 0.2
FOREST_TREES = 100
FOREST_SEED = 42
SWEEP_K_MAX = 439

SCORE_COLUMNS = ["n_train", "n_test", "train_accuracy", "test_accuracy", "f1", "tn", "fp", "fn", "tp"]


def labelled_rows(clean: DataFrame, on_or_before_event: bool = False) -> DataFrame:
    """Labelled registrations with a lead time, label coded ``y`` (Yes 1, No 0)."""
    rows = clean.filter(F.col("lead_days").isNotNull())
    if on_or_before_event:
        rows = rows.filter(F.col("lead_days") >= 0)
    return rows.withColumn("y", N.label_code("attended")).filter(F.col("y").isNotNull())


def split(rows: DataFrame) -> DataFrame:
    """Add ``is_test``: ceil(20%) of rows by least digest of ``42:attendee_ref``.

    The split rows are narrow (keys, lead time, label) and are written to the
    checkpoint folder once, so every model and metric below reads them
    instead of recomputing the cleaning and the split.
    """
    narrow = rows.select("row_id", "event_id", "attendee_ref", "lead_days", "y",
                         *[c for c in ("grp",) if c in rows.columns])
    return materialize(holdout_split(narrow, "attendee_ref", [], TEST_SHARE, SPLIT_SEED, tiebreak=["row_id"]))


def oversampled(train: DataFrame) -> DataFrame:
    """Training rows with synthetic minority rows, computed once."""
    return materialize(N.smote(train, "row_id", "lead_days", "y", seed=SPLIT_SEED))


def summary(scored: DataFrame) -> DataFrame:
    """One row of sizes, train and test accuracy, test F1 and test confusion counts."""
    m = classification_metrics(scored.withColumn("side", F.when(F.col("is_test"), "test").otherwise("train")),
                               ["side"], y="y", pred="pred")
    test = m.filter(F.col("side") == "test")
    train = m.filter(F.col("side") == "train").select(F.col("n").alias("n_train"),
                                                      F.col("accuracy").alias("train_accuracy"))
    return (train.crossJoin(test)
            .select(F.col("n_train").cast("long"), F.col("n").cast("long").alias("n_test"), "train_accuracy",
                    F.col("accuracy").alias("test_accuracy"), "f1",
                    *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")]))


def tree_scored(clean: DataFrame) -> DataFrame:
    """Split rows with the fully grown one-feature tree's prediction ``pred``."""
    rows = split(labelled_rows(clean))
    hist = N.label_histogram(rows.filter(~F.col("is_test")), "lead_days", "y")
    preds = N.nearest_value_majority(hist, N.as_query(rows, "lead_days"))
    return N.score(rows, preds, "lead_days")


def classify_tree(clean: DataFrame) -> DataFrame:
    return summary(tree_scored(clean))


def attendance_class_report(clean: DataFrame) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the tree on its test rows."""
    test = tree_scored(clean).filter(F.col("is_test")).withColumn("all", F.lit(1))
    confusion = classification_metrics(test, ["all"], y="y", pred="pred")
    return class_report(confusion, ["all"]).drop("all")


def classify_logistic(clean: DataFrame) -> DataFrame:
    """The penalised logistic model fitted to training rows, scored on both sides."""
    rows = split(labelled_rows(clean))
    model = fit_logistic(rows.filter(~F.col("is_test")), None, "lead_days", "y").drop("grp")
    p = logistic_probability(F.col("kind"), F.col("a"), F.col("b"), F.col("lead_days").cast("double"))
    # One fitted row.
    scored = rows.crossJoin(F.broadcast(model)).withColumn("pred", F.when(p > 0.5, 1).otherwise(0))
    return summary(scored)


POISSON_SCHEMA = "tree int, v double, yes long, no long"


def _poisson_draws(batches, seed: int):
    """Bootstrap weights per tree and value: Poisson draws with the value's Yes and No counts as means."""
    for pdf in batches:
        yes = np.empty(len(pdf), dtype=np.int64)
        no = np.empty(len(pdf), dtype=np.int64)
        for i, (tree, v, y, n) in enumerate(zip(pdf["tree"], pdf["v"], pdf["yes"], pdf["no"])):
            rng = np.random.default_rng([seed, int(tree), int(np.float64(v).view(np.int64)) & 0x7FFFFFFFFFFFFFFF])
            yes[i], no[i] = rng.poisson([y, n])
        yield pd.DataFrame({"tree": pdf["tree"].astype("int32"), "v": pdf["v"], "yes": yes, "no": no})


def forest_probability(train: DataFrame, queries: DataFrame, trees: int, seed: int) -> DataFrame:
    """Per query value: the mean over ``trees`` bootstrapped trees of the leaf's Yes share.

    A fully grown tree on one feature puts every distinct training value in
    its own leaf and sends a query to the nearest value (midway goes lower).
    Drawing each row Poisson(1) times, as bagging does, gives a value's
    label count a Poisson law with the observed count as mean, so each
    tree's weighted histogram is drawn per value instead of per row.
    """
    hist = N.label_histogram(train, "lead_days", "y")
    per_tree = hist.select(F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), "v", "yes", "no")
    weighted = (per_tree.mapInPandas(lambda it: _poisson_draws(it, seed), POISSON_SCHEMA)
                .filter((F.col("yes") + F.col("no")) > 0))
    tree_queries = queries.select(F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"), "q")
    cands = N.candidates(weighted, tree_queries, 1, ["tree"])
    best = Window.partitionBy("tree", "q").orderBy("dist", "v")
    leaf = (cands.withColumn("r", F.row_number().over(best)).filter(F.col("r") == 1)
            .select("tree", "q", (F.col("yes") / (F.col("yes") + F.col("no"))).alias("p")))
    return (leaf.groupBy("q").agg(F.avg("p").alias("p_yes"))
            .withColumn("pred", F.when(F.col("p_yes") > 0.5, 1).otherwise(0)))


def classify_forest(clean: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> DataFrame:
    """A bootstrapped forest of fully grown trees, scored on both sides of the split."""
    rows = split(labelled_rows(clean))
    preds = forest_probability(rows.filter(~F.col("is_test")), N.as_query(rows, "lead_days"), trees, seed)
    return summary(N.score(rows, preds.select("q", "pred"), "lead_days"))


def compare_imputations(clean: DataFrame) -> DataFrame:
    """Hide a fifth of the known labels, fill them by each imputation method, and compare.

    One row per method; rows a method leaves blank count in ``test_rows`` only.
    ``clean`` is read twice, so it should be a stored table.
    """
    known = clean.filter(F.col("attended").isNotNull() & (F.col("lead_days") >= 0)).select("row_id", "attendee_ref", N.label_code("attended").alias("y"))
    hidden = materialize(holdout_split(known, "attendee_ref", [], TEST_SHARE, SPLIT_SEED, tiebreak=["row_id"]).filter("is_test").select("row_id", "y"))
    read = clean.select("row_id", "event_id", "attendee_ref", "created_date", "attendee_status", "attended", "lead_days")
    left = stage_table(read.join(hidden.select("row_id", F.lit(True).alias("hide")), "row_id", "left")
                       .withColumn("attended", F.when(F.col("hide").isNull(), F.col("attended"))).drop("hide"), "labels_left")
    # Only filled blanks can be hidden labels; the other two methods return nothing else.
    filled = {"mode": imputation.impute_mode(left).filter("imputed"), "knn": imputation.impute_knn(left).filter("imputed"), "logistic": imputation.impute_logistic(left),
              "linear": imputation.impute_linear(left, imputation.attendance_trend(left))}
    rows = reduce(DataFrame.unionByName, [f.select("row_id", F.lit(m).alias("method"), N.label_code("attended").alias("pred")) for m, f in filled.items()])
    hits = {n: F.count_if((F.col("y") == y) & (F.col("pred") == p)).alias(n) for n, y, p in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))}
    counts = rows.join(hidden, "row_id").groupBy("method").agg(*hits.values())
    methods = clean.sparkSession.createDataFrame([(m,) for m in filled], "method string")
    # Four methods, and one row of totals.
    out = methods.join(counts, "method", "left").crossJoin(F.broadcast(hidden.agg(F.count(F.lit(1)).alias("test_rows")))).na.fill(0, list(hits))
    tn, fp, fn, tp = map(F.col, hits)
    out = out.withColumn("filled", tn + fp + fn + tp)
    return out.select("method", "test_rows", "filled", F.try_divide(tp + tn, "filled").alias("accuracy"),
                      F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias("f1"), *hits)


def evaluate_logistic_smote(clean: DataFrame) -> DataFrame:
    """Logistic model on oversampled training rows: training accuracy, holdout metrics, class report.

    With a single label in training the model always gives that label and has no coefficients.
    """
    rows = split(labelled_rows(clean))
    train = oversampled(rows.filter(~F.col("is_test")))
    # One fitted row, read by the scoring and the report.
    model = F.broadcast(materialize(fit_logistic(train, None, "lead_days", "y").drop("grp")))
    p = logistic_probability(F.col("kind"), F.col("a"), F.col("b"), F.col("lead_days").cast("double"))
    scored = (train.select("y", "lead_days", F.lit(False).alias("is_test"))
              .unionByName(rows.filter(F.col("is_test")).select("y", "lead_days", F.lit(True).alias("is_test")))
              .crossJoin(model).withColumn("pred", F.when(p > 0.5, 1).otherwise(0)))
    overall = summary(scored)
    confusion = classification_metrics(scored.filter(F.col("is_test")).withColumn("all", F.lit(1)), ["all"],
                                       y="y", pred="pred")
    report = class_report(confusion, ["all"]).drop("all")
    return (report.crossJoin(overall.select("n_train", "n_test", "train_accuracy", "test_accuracy"))
            .crossJoin(model.select(F.col("a").alias("intercept"), F.col("b").alias("slope"))))


def _knn_scored(train: DataFrame, test: DataFrame, value: str, k: int) -> DataFrame:
    hist = N.label_histogram(train, value, "y")
    votes = N.vote(hist, N.as_query(test, value), k).select("q", "pred")
    return N.score(test, votes, value)


def evaluate_knn(clean: DataFrame, k: int = KNN_K) -> DataFrame:
    """Holdout metrics of the k-neighbour vote trained as is and after oversampling."""
    rows = split(labelled_rows(clean, on_or_before_event=True))
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    plain = _knn_scored(train, test, "lead_days", k).withColumn("variant", F.lit("plain"))
    over = oversampled(train)
    smoted = _knn_scored(over, test, "lead_days", k).withColumn("variant", F.lit("smote"))
    cols = ["variant", "y", "pred"]
    return classification_metrics(plain.select(*cols).unionByName(smoted.select(*cols)), ["variant"],
                                  y="y", pred="pred")


def knn_sweep(clean: DataFrame, k_max: int = SWEEP_K_MAX) -> DataFrame:
    """Accuracy and F1 of the neighbour vote for every k from 1 to ``k_max`` on one oversampled split."""
    rows = split(labelled_rows(clean, on_or_before_event=True))
    over = oversampled(rows.filter(~F.col("is_test")))
    test = rows.filter(F.col("is_test"))
    hist = N.label_histogram(over, "lead_days", "y")
    preds = N.vote_sweep(hist, N.as_query(test, "lead_days"), k_max)
    test_hist = (test.groupBy(F.col("lead_days").cast("double").alias("q"))
                 .agg(F.count_if(F.col("y") == 1).alias("n1"), F.count_if(F.col("y") == 0).alias("n0")))
    per_k = (preds.join(test_hist, "q").groupBy("k")
             .agg(F.sum(F.when(F.col("pred") == 1, F.col("n1")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("pred") == 1, F.col("n0")).otherwise(0)).alias("fp"),
                  F.sum(F.when(F.col("pred") == 0, F.col("n1")).otherwise(0)).alias("fn"),
                  F.sum(F.when(F.col("pred") == 0, F.col("n0")).otherwise(0)).alias("tn")))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return per_k.select("k", ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
                        F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(0.0).alias("f1"),
                        *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")])


def smote_balance(clean: DataFrame) -> DataFrame:
    """The training rows of the neighbour-vote split with synthetic minority rows added."""
    rows = split(labelled_rows(clean, on_or_before_event=True))
    return N.smote(rows.filter(~F.col("is_test")), "row_id", "lead_days", "y", seed=SPLIT_SEED)


def evaluate_mode(clean: DataFrame) -> DataFrame:
    """Holdout metrics of status-group mode imputation, on all test rows and on class-balanced test rows."""
    rows = split(clean.withColumn("grp", encode_status("attendee_status"))
                 .withColumn("y", N.label_code("attended"))
                 .filter(F.col("y").isNotNull() & F.col("grp").isNotNull()))
    modes = (rows.filter(~F.col("is_test")).groupBy("grp")
             .agg(F.when(F.sum("y") * 2 > F.count(F.lit(1)), 1).otherwise(0).alias("pred")))
    # At most two rows, one per status group; groups unseen in training can't be scored.
    test = rows.filter(F.col("is_test")).join(F.broadcast(modes), "grp")
    balanced = undersample(test, "attendee_ref", "y", seed=7, tiebreak=["row_id"])
    cols = ["variant", "y", "pred"]
    both = (test.withColumn("variant", F.lit("all")).select(*cols)
            .unionByName(balanced.withColumn("variant", F.lit("undersampled")).select(*cols)))
    return classification_metrics(both, ["variant"], y="y", pred="pred")
