"""Classification metrics as grouped aggregates: confusion counts, rates, exact ROC-AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ranks import running_totals


def apply_threshold(df: DataFrame, prob_col: str, threshold: float, out: str = "churn_pred") -> DataFrame:
    """1 when the probability is strictly above the threshold, else 0."""
    return df.withColumn(out, (F.col(prob_col) > F.lit(threshold)).cast("int"))


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """n, tp, fp, tn, fn, accuracy, precision, recall, f1 of class 1 (zero denominators give 0)."""
    by = by or []
    y, p = F.col(label), F.col(pred)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y != 1) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y != 1) & (p != 1)).cast("long").alias("tn"),
        F.count_if((y == 1) & (p != 1)).cast("long").alias("fn"),
    )
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    return counts.select(
        *by,
        "n", "tp", "fp", "tn", "fn",
        _safe(tp + tn, F.col("n")).alias("accuracy"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
        _safe(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Exact ROC-AUC per group: share of (positive, negative) pairs ordered right, ties half.

    Rows are first collapsed to one per (group, score) with positive and
    negative counts, so tied scores move together; the negatives below each
    score come from a distributed running total. Null AUC for a one-class group.
    """
    by = by or []
    per_score = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    cum = running_totals(per_score, by, score, ["neg"], ranges=ranges)
    twice = F.col("pos") * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg"))
    agg = cum.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(twice).alias("twice_ordered"),
    )
    return agg.select(
        *by,
        "n_pos",
        "n_neg",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("twice_ordered").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg")),
        ).alias("roc_auc"),
    )
