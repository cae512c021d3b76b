"""Evaluation operators: counting, key alignment, accuracy, cross-entropy and epoch roll-ups.

DataFrame in, DataFrame out; every measure is an aggregate, so nothing is
collected to compute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convframe.functions.columns import logsumexp
from convframe.functions.tensors import is_correct


class AlignmentError(ValueError):
    """Predictions and labels do not pair one to one by key."""


def count_images(df: DataFrame) -> DataFrame:
    """One row: the number of rows (``n_images``)."""
    return df.agg(F.count("*").alias("n_images"))


def align_labels(preds: DataFrame, labels: DataFrame, key: str = "image_id", strict: bool = True) -> DataFrame:
    """Pair each prediction with its label by ``key`` (never by position).

    With ``strict``, a duplicate key on either side or a key present on only
    one side raises ``AlignmentError``; the check is one aggregate over a
    full outer join of the two key sets.
    """
    if strict:
        pk = preds.groupBy(key).agg(F.count("*").alias("np"))
        lk = labels.groupBy(key).agg(F.count("*").alias("nl"))
        bad = pk.join(lk, key, "full_outer").agg(
            F.count_if(F.col("np").isNull() | F.col("nl").isNull()).alias("unmatched"),
            F.count_if((F.col("np") > 1) | (F.col("nl") > 1)).alias("duplicated"),
        ).first()
        if bad["unmatched"] or bad["duplicated"]:
            raise AlignmentError(f"{bad['unmatched']} unmatched and {bad['duplicated']} duplicated keys")
    return preds.join(labels, key, "inner")


def accuracy(df: DataFrame, predicted: str = "predicted_class", label: str = "label") -> DataFrame:
    """One row: ``n_images``, ``n_correct`` and ``accuracy_pct`` (a percentage; null with no rows)."""
    agg = df.agg(F.count("*").alias("n_images"), F.count_if(is_correct(predicted, label)).alias("n_correct"))
    return agg.withColumn(
        "accuracy_pct", F.when(F.col("n_images") > 0, 100.0 * F.col("n_correct") / F.col("n_images"))
    )


def cross_entropy(df: DataFrame, label: str = "label", logits: str | None = "logits", probs: str | None = None,
                  clip: float = 1e-7) -> DataFrame:
    """One row: ``n`` and ``mean_loss``, the mean of -ln p[label] over rows with integer labels.

    From logits the loss is ``logsumexp(z) - z[label]`` (no overflow); from
    probabilities they are clipped to ``[clip, 1 - clip]`` first.
    """
    if probs is None:
        loss = logsumexp(logits) - F.get(F.col(logits), F.col(label)).cast("double")
    else:
        p = F.get(F.col(probs), F.col(label)).cast("double")
        loss = -F.log(F.least(F.greatest(p, F.lit(clip)), F.lit(1.0 - clip)))
    return df.agg(F.count("*").alias("n"), F.avg(loss).alias("mean_loss"))


def epoch_metrics(step_log: DataFrame) -> DataFrame:
    """Per epoch: rows, loss (row-weighted) and accuracy (a 0-1 fraction) from a step log
    ``(epoch, step, n, loss_sum, n_correct)``."""
    agg = step_log.groupBy("epoch").agg(
        F.sum("n").cast("long").alias("n"), F.sum("loss_sum").alias("_l"), F.sum("n_correct").alias("_c")
    )
    return agg.select("epoch", "n", (F.col("_l") / F.col("n")).alias("loss"), (F.col("_c") / F.col("n")).alias("accuracy"))
