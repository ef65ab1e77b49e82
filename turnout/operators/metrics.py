"""Model quality metrics as grouped aggregates, so one pass scores every pool, fold or candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regression_metrics(scored: DataFrame, by: list[str], y: str = "y", pred: str = "pred",
                       ad: str = "ad") -> DataFrame:
    """MSE, RMSE, MAE, R², relative MSE and MAE, % accuracy and advert effect per group.

    R² is ``1 - SSE/SST`` around the group's own mean; relative MSE divides by
    the population variance and relative MAE by the range of the actuals;
    the advert effect is the mean prediction on advert rows over the mean on
    the other rows, minus one, and 0 when the group has no advert row.
    Undefined ratios are NULL.
    """
    e = _c(pred) - _c(y)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(_c(y).cast("double")).alias("var_y"),
        (F.max(y) - F.min(y)).cast("double").alias("range_y"),
        F.avg(F.when(_c(ad) == 1, _c(pred))).alias("pred_ad"),
        F.avg(F.when(_c(ad) != 1, _c(pred))).alias("pred_other"),
        F.count_if(_c(ad) == 1).alias("ad_rows"))
    rel_mse = F.try_divide(F.col("mse"), F.when(F.col("var_y") > 0, F.col("var_y")))
    rel_mae = F.try_divide(F.col("mae"), F.when(F.col("range_y") > 0, F.col("range_y")))
    return agg.select(
        *by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - rel_mse).alias("r2"), rel_mse.alias("rel_mse"), rel_mae.alias("rel_mae"),
        (F.lit(100.0) * (F.lit(1.0) - rel_mae)).alias("pct_accuracy"),
        F.when(F.col("ad_rows") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("pred_ad"), F.when(F.col("pred_other") != 0, F.col("pred_other"))) - 1)
        .alias("ad_effect"))


REGRESSION_METRIC_COLUMNS = ["mse", "rmse", "mae", "r2", "rel_mse", "rel_mae", "pct_accuracy", "ad_effect"]


def mean_over_folds(per_fold: DataFrame, by: list[str], columns=REGRESSION_METRIC_COLUMNS) -> DataFrame:
    """Unweighted mean of per-fold metrics; NULLs are skipped."""
    return per_fold.groupBy(*by).agg(*[F.avg(c).alias(c) for c in columns])


def classification_metrics(scored: DataFrame, by: list[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Accuracy, binary F1 with 1 as positive (0 when undefined) and the confusion counts."""
    yc, pc = _c(y), _c(pred)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.select(*by, "n", F.try_divide(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                      F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).alias("f1"),
                      "tn", "fp", "fn", "tp")


def class_report(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means.

    ``confusion`` has ``tn, fp, fn, tp`` per group, with class 1 as Yes.
    """
    def per_class(name, correct, predicted, actual):
        p = F.when(predicted > 0, correct / predicted).otherwise(F.lit(0.0))
        r = F.when(actual > 0, correct / actual).otherwise(F.lit(0.0))
        f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        return F.struct(F.lit(name).alias("label_class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), actual.cast("long").alias("support"))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    classes = confusion.select(*by, F.array(per_class("No", tn, tn + fn, tn + fp),
                                            per_class("Yes", tp, tp + fp, tp + fn)).alias("cls"))
    rows = classes.select(*by, F.explode("cls").alias("c")).select(*by, "c.*")
    total = F.sum("support")
    means = rows.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.cast("long").alias("support"))
    macro = means.select(*by, F.lit("macro").alias("label_class"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = means.select(*by, F.lit("weighted").alias("label_class"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return rows.unionByName(macro).unionByName(weighted)
