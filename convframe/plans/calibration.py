"""Temperatures that make each model's confidences match its accuracy.

A temperature T turns a vector of probabilities p into p^(1/T), scaled to sum to 1.
The mean loss is convex in 1/T, so a safeguarded Newton search finds the best value.
All models are searched together: each step is one aggregation over the pairs of
predictions and labels, which returns one row per model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.plans.predictions import prediction_pairs
from convframe.session import checkpointed

COLDEST, HOTTEST = 0.05, 20.0
#: Least probability that a prediction is taken to mean.
FLOOR = 1e-7
TEMPERATURES = "model_id long, n long, temperature double, loss_before double, loss_after double"


@dataclass
class Search:
    """The stretch of 1/T that holds a model's least loss, and the place tried next."""

    low: float = 1 / HOTTEST
    high: float = 1 / COLDEST
    sharpness: float = 1.0
    loss: float = 0.0
    first_loss: float | None = None
    n: int = 0
    done: bool = False

    def learn(self, n: int, loss: float, slope: float, curve: float, tolerance: float) -> None:
        """Take in the loss and its first two derivatives at ``sharpness`` and choose the next place."""
        at, self.n, self.loss = self.sharpness, n, loss
        if self.first_loss is None:
            self.first_loss = loss
        if slope > 0:
            self.high = at
        else:
            self.low = at
        # A convex loss can't fall by more than its slope times the width that is left.
        if abs(slope) * (self.high - self.low) <= tolerance:
            self.done = True
            return
        step = at - slope / curve if curve > 0 else (self.low if slope > 0 else self.high)
        if self.low < step < self.high:
            self.sharpness = step
        elif (slope > 0 and self.low == 1 / HOTTEST) or (slope <= 0 and self.high == 1 / COLDEST):
            self.sharpness = self.low if slope > 0 else self.high
        else:
            self.sharpness = (self.low * self.high) ** 0.5


def losses(pairs: DataFrame, sharpness: DataFrame) -> DataFrame:
    """Per model: n, mean loss at its ``sharpness`` (1/T), and the loss's first and second derivative.

    ``pairs`` holds model_id, label and ``logs``, the logarithms of the clipped probabilities.
    """
    b, label = F.col("sharpness"), F.get("logs", F.col("label"))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("s0", "s1", "s2")])

    def add(total, z):
        weight = F.exp(b * z)
        return F.struct((total.s0 + weight).alias("s0"), (total.s1 + weight * z).alias("s1"),
                        (total.s2 + weight * z * z).alias("s2"))

    rows = pairs.join(sharpness, "model_id").withColumn("sums", F.aggregate("logs", zero, add))
    mean = F.col("sums.s1") / F.col("sums.s0")
    return rows.groupBy("model_id").agg(
        F.count("*").alias("n"), F.avg(F.log("sums.s0") - b * label).alias("loss"), F.avg(mean - label).alias("slope"),
        F.avg(F.col("sums.s2") / F.col("sums.s0") - mean * mean).alias("curve"))


def fit_temperatures(pairs: DataFrame, tolerance: float = 1e-7, max_steps: int = 200) -> DataFrame:
    """Best temperature between 0.05 and 20 of every ``model_id`` in ``pairs`` (model_id, label, prediction).

    The loss is at most ``tolerance`` above the least one in that range. Rows
    with an unusable prediction must have been left out.
    """
    spark = pairs.sparkSession
    clipped = F.transform("prediction", lambda p: F.log(F.greatest(F.least(p.cast("double"), F.lit(1.0)), F.lit(FLOOR))))
    pairs = checkpointed(pairs.select("model_id", "label", clipped.alias("logs")))
    models = {r.model_id: Search() for r in pairs.select("model_id").distinct().collect()}
    for _ in range(max_steps):
        open_models = [(m, s.sharpness) for m, s in models.items() if not s.done]
        if not open_models:
            break
        for r in losses(pairs, spark.createDataFrame(open_models, "model_id long, sharpness double")).collect():
            models[r.model_id].learn(r.n, r.loss, r.slope, r.curve, tolerance)
    return spark.createDataFrame([
        (m, s.n, 1 / s.sharpness, s.first_loss, s.loss) if s.loss <= s.first_loss else (m, s.n, 1.0, s.first_loss, s.first_loss)
        for m, s in models.items()], TEMPERATURES)


def fit_temperature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One temperature per model in the prediction log, fitted on its current predictions of labelled images.

    Dividing a model's log-probabilities by its temperature corrects its
    confidence and leaves every predicted class as it is.
    """
    pairs = prediction_pairs(spark, data_dir).where(F.col("predicted_class").isNotNull())
    return fit_temperatures(pairs.select("model_id", "label", "prediction"))
