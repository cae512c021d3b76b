"""Image versions: validation reasons and the current version of every image.

The landed ``images`` table holds re-deliveries and corrections. The current
version of an image is its row with the largest ``ingested_at``; rows equal in
``(image_id, ingested_at)`` are copies, so the choice among ties is immaterial.

Design for scale:

* Validation flags are computed before any shuffle, row by row, so jobs that
  do not need pixels drop the 784-value arrays at the scan and shuffle only a
  few narrow columns.
* The current version is a ``max_by`` aggregate keyed by ``image_id``. Its
  partial (map-side) aggregation collapses every partition's copies of a key
  before the exchange, so one image delivered a very large number of times
  costs one row per map task, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.functions.columns import (
    IMAGE_SIZE,
    has_null_element,
    label_ok,
    norm_text,
    out_of_range,
    shape_ok,
    split_ok,
)
from convframe.sources.tables import read_table

REASONS = ["bad_split", "bad_label", "null_pixels", "bad_length", "null_pixel_value", "pixel_out_of_range"]


def invalid_reason() -> Column:
    """The first failing validation check of a row, in a fixed order; null when the row is valid."""
    sp = norm_text("split")
    px = F.col("pixels")
    return (
        F.when(~split_ok(sp), F.lit("bad_split"))
        .when(~label_ok("label"), F.lit("bad_label"))
        .when(px.isNull(), F.lit("null_pixels"))
        .when((F.size(px) != IMAGE_SIZE) | ~shape_ok(), F.lit("bad_length"))
        .when(has_null_element(px), F.lit("null_pixel_value"))
        .when(out_of_range(px), F.lit("pixel_out_of_range"))
    )


def annotated_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table plus ``split_norm``, ``reason`` and ``valid``, computed per row."""
    df = read_table(spark, data_dir, "images")
    return df.withColumn("split_norm", norm_text("split")).withColumn("reason", invalid_reason()).withColumn(
        "valid", F.col("reason").isNull()
    )


def latest_by(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the row with the largest ``order_col`` (map-side combined)."""
    cols = [c for c in value_cols if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_versions(spark: SparkSession, data_dir: str, columns: list[str], only: DataFrame | None = None) -> DataFrame:
    """Current version of every image, keeping only ``columns`` (plus ``image_id``).

    Available derived columns: ``split_norm``, ``reason``, ``valid``. Leaving
    ``pixels`` out keeps the arrays out of the shuffle entirely.
    """
    df = annotated_images(spark, data_dir)
    wanted = list(dict.fromkeys(["ingested_at", *columns]))
    df = df.select("image_id", *wanted)
    if only is not None:
        df = df.join(only.select("image_id"), "image_id", "left_semi")
    return latest_by(df, ["image_id"], "ingested_at", wanted)


def valid_current_images(
    spark: SparkSession, data_dir: str, columns: list[str], split: str | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Valid current images, optionally of one normalised split or of the few ids in ``only``.

    ``label`` comes back as ``int`` and ``split`` as the normalised split.
    """
    base = [c for c in columns if c not in ("split", "label")]
    cur = current_versions(spark, data_dir, ["valid", "split_norm", "label", *base], only)
    cur = cur.where(F.col("valid"))
    if split is not None:
        cur = cur.where(F.col("split_norm") == split)
    out = cur.withColumn("label", F.col("label").cast("int")).withColumn("split", F.col("split_norm"))
    return out.select("image_id", *columns)


def read_images(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Current valid images of one split: ``image_id, label int, pixels array<smallint>``."""
    return valid_current_images(spark, data_dir, ["label", "pixels"], split=split)
