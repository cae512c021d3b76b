"""Scoring, evaluation and feature-extraction jobs built on the forward-pass operator.

Each job loads one saved model (checked against its registry row first),
broadcasts it, and runs ``forward_pass`` as a ``mapInArrow`` over the
projected image column. Labels meet predictions by ``image_id`` joins.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.functions.columns import (
    IMAGE_SIZE,
    has_nan_element,
    has_null_element,
    logsumexp,
    out_of_range,
    reshape_hwc,
    unwrap_label,
)
from convframe.operators.scoring import forward_pass, score
from convframe.session import work_dir
from convframe.sources.images import valid_current_images
from convframe.sources.models import load_model
from convframe.sources.tables import read_table

log = logging.getLogger(__name__)


def staged_reason(data: str = "data", size: int = IMAGE_SIZE) -> F.Column:
    """First reason a staged feature vector cannot be scored; null when it can."""
    d = F.col(data)
    return (
        F.when(d.isNull(), F.lit("null_data"))
        .when(F.size(d) != size, F.lit("bad_length"))
        .when(has_null_element(d), F.lit("null_value"))
        .when(has_nan_element(d), F.lit("nan_value"))
        .when(out_of_range(d), F.lit("out_of_range"))
    )


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged rows (exact repeats once) with their rejection reason."""
    staged = read_table(spark, data_dir, "staged_images").dropDuplicates(["image_id"])
    return staged.withColumn("reason", staged_reason())


def valid_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(spark, data_dir).where(F.col("reason").isNull()).select("image_id", "data", "y_true")


def score_staged_images(
    spark: SparkSession, data_dir: str, model_id: int = 2, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Score every valid staged image and write ``(image_id, prediction, predicted_class)``.

    Rows that cannot be scored go to ``<out>/quarantine`` with a reason; the
    predictions go to ``<out>/predictions``; both are replaced.
    """
    out = (out_dir or work_dir(spark, "staged_scores")).rstrip("/")
    model = load_model(spark, data_dir, model_id, model_dir)
    # One de-duplication pass feeds both the quarantine and the scoring.
    rows = staged_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows.where(F.col("reason").isNotNull()).select("image_id", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    preds = score(rows.where(F.col("reason").isNull()), model, "data", keep=["image_id"])
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    rows.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def evaluate_staged_images(spark: SparkSession, data_dir: str, model_id: int = 2, model_dir: str | None = None) -> DataFrame:
    """Accuracy of a saved model on the staged table against the labels stored in it."""
    model = load_model(spark, data_dir, model_id, model_dir)
    rows = staged_rows(spark, data_dir).withColumn("label", unwrap_label("y_true"))
    usable_flag = F.col("reason").isNull() & F.col("label").isNotNull()
    rows = rows.withColumn("usable", usable_flag)
    preds = score(rows.where(F.col("usable")).select("image_id", "data"), model, "data", keep=["image_id"])
    j = rows.select("image_id", "usable", "label").join(
        preds.select("image_id", "predicted_class"), "image_id", "left"
    )
    stats = j.agg(
        F.count_if("usable").alias("n_images"),
        F.count_if(F.col("usable") & (F.col("predicted_class") == F.col("label"))).alias("n_correct"),
        F.count_if(~F.col("usable")).alias("skipped"),
    )
    return stats.select(
        "n_images", "n_correct",
        F.when(F.col("n_images") > 0, 100.0 * F.col("n_correct") / F.col("n_images")).alias("accuracy_pct"),
        "skipped",
    )


def image_logits(spark: SparkSession, data_dir: str, model_id: int = 2, model_dir: str | None = None) -> DataFrame:
    """Raw class scores (before softmax) for every valid staged image."""
    model = load_model(spark, data_dir, model_id, model_dir)
    return forward_pass(valid_staged(spark, data_dir), model, "data", "logits", keep=["image_id"])


def conv_feature_maps(spark: SparkSession, data_dir: str, model_id: int = 2) -> DataFrame:
    """Raw convolution outputs (26x26x32, channels last) for every valid staged image."""
    model = load_model(spark, data_dir, model_id)
    return forward_pass(
        valid_staged(spark, data_dir), model, "data", "conv", keep=["image_id"], out_col="features", block_rows=64
    )


def pooled_features(spark: SparkSession, data_dir: str, model_id: int = 2) -> DataFrame:
    """ReLU-activated, 2x2 max-pooled convolution features (13x13x32) of every valid staged image."""
    model = load_model(spark, data_dir, model_id)
    return forward_pass(
        valid_staged(spark, data_dir), model, "data", "pooled", keep=["image_id"], out_col="features"
    )


def _image_vectors(spark: SparkSession, data_dir: str, split: str | None = None, extra: list[str] | None = None):
    cols = ["split", "label", "pixels", *(extra or [])]
    imgs = valid_current_images(spark, data_dir, cols, split=split)
    return imgs.withColumn("pixels", F.col("pixels").cast("array<float>"))


def hidden_activations(spark: SparkSession, data_dir: str, model_id: int = 2, model_dir: str | None = None) -> DataFrame:
    """100-unit hidden-layer embedding of every valid current image."""
    model = load_model(spark, data_dir, model_id, model_dir)
    imgs = _image_vectors(spark, data_dir)
    return forward_pass(imgs, model, "pixels", "hidden", keep=["image_id", "split", "label"])


def dead_hidden_units(spark: SparkSession, data_dir: str, model_id: int = 2) -> DataFrame:
    """Hidden units that never activate on any valid current image."""
    h = hidden_activations(spark, data_dir, model_id)
    units = h.select(F.posexplode("hidden").alias("unit", "v"))
    agg = units.groupBy("unit").agg(
        F.count_if(F.col("v") > 0).alias("active_images"), F.avg(F.col("v").cast("double")).alias("mean_activation")
    )
    return agg.select(
        F.col("unit").cast("int").alias("unit"), "active_images", "mean_activation",
        (F.col("active_images") == 0).alias("dead"),
    )


def _test_logits(spark: SparkSession, data_dir: str, model_id: int, extra: list[str] | None = None) -> DataFrame:
    model = load_model(spark, data_dir, model_id)
    imgs = _image_vectors(spark, data_dir, split="test", extra=extra)
    z = forward_pass(
        imgs, model, "pixels", "logits", keep=["image_id", "label", *(extra or [])], out_type="double"
    )
    loss = logsumexp("logits") - F.get(F.col("logits"), F.col("label"))
    pred = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    return z.withColumn("loss", loss).withColumn("predicted_class", pred)


def cross_entropy_loss(spark: SparkSession, data_dir: str, model_id: int = 2) -> DataFrame:
    """Mean cross-entropy of a saved model on the valid current test images."""
    z = _test_logits(spark, data_dir, model_id)
    return z.agg(F.count("*").alias("n"), F.avg("loss").alias("mean_loss"))


def hardest_test_images(spark: SparkSession, data_dir: str, model_id: int = 2, k: int = 100) -> DataFrame:
    """The k test images with the largest loss under a saved model.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no task sees all test images.
    """
    z = _test_logits(spark, data_dir, model_id, extra=["source"])
    top = z.orderBy(F.col("loss").desc(), F.col("image_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("loss").desc(), F.col("image_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "image_id", "source", "label", "predicted_class", "loss"
    )


def evaluate_model(spark: SparkSession, data_dir: str, model_id: int = 2, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Stage the test images, score them, write and re-read the predictions, and measure accuracy.

    ``model_dir`` evaluates a model that a training job saved. The flow keeps every hand-off on shared storage: ``<out>/staged``
    (image_id, data, y_true), ``<out>/predictions`` (image_id, prediction).
    Predictions meet labels by ``image_id``.
    """
    from convframe.plans.images import stage_test_images

    out = (out_dir or work_dir(spark, "evaluate_model")).rstrip("/")
    model = load_model(spark, data_dir, model_id, model_dir)
    staged = stage_test_images(spark, data_dir, f"{out}/staged")
    log.info("evaluate_model: %d staged test images", staged.count())
    preds = score(staged.select("image_id", "data"), model, "data", keep=["image_id"])
    preds.select("image_id", "prediction").write.mode("overwrite").parquet(f"{out}/predictions")
    back = spark.read.parquet(f"{out}/predictions")
    decoded = back.select("image_id", (F.array_position("prediction", F.array_max("prediction")) - 1).alias("pc"))
    labels = spark.read.parquet(f"{out}/staged").select("image_id", unwrap_label("y_true").alias("label"))
    j = labels.join(decoded, "image_id", "left")
    stats = j.agg(F.count("*").alias("n_images"), F.count_if(F.col("pc") == F.col("label")).alias("n_correct"))
    return stats.select(
        "n_images", "n_correct",
        F.when(F.col("n_images") > 0, 100.0 * F.col("n_correct") / F.col("n_images")).alias("accuracy_pct"),
    )


def incremental_candidates(spark: SparkSession, data_dir: str, log_df: DataFrame, model_id: int) -> DataFrame:
    tests = valid_current_images(spark, data_dir, ["pixels"], split="test")
    seen = log_df.where(F.col("model_id") == model_id).select("image_id")
    return tests.join(seen, "image_id", "left_anti").withColumn("pixels", F.col("pixels").cast("array<float>"))


def incremental_scoring(
    spark: SparkSession, data_dir: str, model_id: int = 2, log_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Score valid current test images that have no logged prediction from ``model_id`` yet.

    With ``log_dir`` the prediction log is read from that folder instead of
    ``data_dir`` and the new rows are appended to it with a ``scored_at``, so
    running again returns nothing.
    """
    from convframe.sources.tables import PREDICTION_LOG

    model = load_model(spark, data_dir, model_id, model_dir)
    if log_dir:
        log_df = spark.read.schema(PREDICTION_LOG).parquet(log_dir)
    else:
        log_df = read_table(spark, data_dir, "prediction_log")
    cand = incremental_candidates(spark, data_dir, log_df, model_id)
    preds = score(cand, model, "pixels", keep=["image_id"]).select(
        "image_id", F.lit(model_id).cast("long").alias("model_id"), "prediction", "predicted_class"
    )
    if not log_dir:
        return preds
    staging = work_dir(spark, "incremental_scores")
    preds.write.mode("overwrite").parquet(staging)
    new = spark.read.parquet(staging)
    new.select("image_id", "model_id", F.current_timestamp().alias("scored_at"), "prediction").write.mode(
        "append"
    ).parquet(log_dir)
    return new


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid current image as a nested 28x28x1 array, channels last."""
    imgs = valid_current_images(spark, data_dir, ["pixels"])
    return imgs.select("image_id", reshape_hwc("pixels").alias("image"))


RESHAPE_IMAGES_SQL = r"""
WITH cur AS (
  SELECT *, lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS split_norm FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1),
valid AS (
  SELECT * FROM cur
  WHERE split_norm IN ('train', 'test') AND label BETWEEN 0 AND 9 AND pixels IS NOT NULL AND len(pixels) = 784
    AND height * width * channels = 784 AND len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) = 0)
SELECT image_id,
  list_transform(range(28), lambda r: list_transform(range(28), lambda c: [pixels[r * 28 + c + 1]])) AS image
FROM valid"""
