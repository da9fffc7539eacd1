"""Evaluation of scored rows: confusion metrics, log loss, ROC and precision-recall curves.

Curves aggregate rows by (group, distinct score) first, so their windows run over
at most the number of distinct scores per group, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROB_CLIP = 1e-15


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str]) -> DataFrame:
    """n, accuracy, precision, recall and F1 per group; a zero denominator gives 0."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )
    precision = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("accuracy", _safe(F.col("tp") + F.col("tn"), F.col("n")))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .select(*by, "n", "accuracy", "precision", "recall", "f1")
    )


def log_loss(df: DataFrame, label: str, prob: str, by: Sequence[str]) -> DataFrame:
    """Mean cross-entropy with probabilities clipped ``1e-15`` from each end."""
    q = F.least(F.greatest(F.col(prob).cast("double"), F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    y = F.col(label).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss")
    )


def _cumulative(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Per group and distinct score: rows at or above it that are positive / negative."""
    per = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    w = Window.partitionBy(*by).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*by)
    return (
        per.withColumn("tp", F.sum("_pos").over(w))
        .withColumn("fp", F.sum("_neg").over(w))
        .withColumn("P", F.sum("_pos").over(tot))
        .withColumn("N", F.sum("_neg").over(tot))
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Trapezoid area under (0,0) then (fpr, tpr) at each distinct score, descending.

    Tied scores are one point; NULL when a group has no positives or no negatives.
    """
    c = _cumulative(df, label, score, by)
    c = c.withColumn("tpr", F.try_divide(F.col("tp"), F.col("P"))).withColumn("fpr", F.try_divide(F.col("fp"), F.col("N")))
    w = Window.partitionBy(*by).orderBy(F.desc(score))
    prev_t = F.coalesce(F.lag("tpr").over(w), F.lit(0.0))
    prev_f = F.coalesce(F.lag("fpr").over(w), F.lit(0.0))
    c = c.withColumn("_area", (F.col("fpr") - prev_f) * (F.col("tpr") + prev_t) / 2)
    out = c.groupBy(*by).agg(
        (F.count(F.lit(1)) + 1).alias("points"),
        F.sum("_area").alias("_auc"),
        F.max("P").alias("_P"),
        F.max("N").alias("_N"),
    )
    return out.select(*by, "points", F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc")).alias("auc"))


def pr_curve(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Precision and recall with rows scoring at or above each distinct score predicted positive."""
    c = _cumulative(df, label, score, by)
    return c.select(
        *by,
        F.col(score).cast("double").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def threshold_for_recall(df: DataFrame, label: str, score: str, by: Sequence[str], least: float = 0.95) -> DataFrame:
    """Per group, the highest distinct score that as a threshold gives a recall above ``least``,
    with the metrics it gives; NULL in groups without positives."""
    c = _cumulative(df, label, score, by)
    able = F.when(F.try_divide("tp", "P") > least, F.struct(F.col(score).alias("threshold"), "tp", "fp", "P", "N"))
    cut = c.groupBy(*by).agg(F.max(able).alias("_cut")).select(*by, "_cut.*")
    rate = lambda num, den: F.when(den > 0, num / den).when(den == 0, F.lit(0.0))
    precision, recall = rate(F.col("tp"), F.col("tp") + F.col("fp")), rate(F.col("tp"), F.col("P"))
    return cut.select(
        *by,
        F.col("threshold").cast("double").alias("threshold"),
        rate(F.col("tp") + F.col("N") - F.col("fp"), F.col("P") + F.col("N")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        rate(2 * precision * recall, precision + recall).alias("f1"),
    )


def logistic_score(x: Column, centre: float, digits: int = 2) -> Column:
    """``round(sigmoid(ln(x) - centre), digits)``; 0 when ``x < 1``."""
    return F.when(x < 1, F.lit(0.0)).otherwise(F.round(F.lit(1.0) / (1 + F.exp(-(F.log(x) - centre))), digits))
