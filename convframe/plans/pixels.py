"""Pixel statistics of the valid current images: class means, histograms, ink quantiles, distinct contents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.functions.columns import IMAGE_SIZE
from convframe.operators.vectors import vector_sums
from convframe.session import ship_package
from convframe.sources.images import valid_current_images

VALID_SQL = r"""
cur AS (
  SELECT *, lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS split_norm FROM images
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) = 1),
valid AS (
  SELECT image_id, source, split_norm AS split, CAST(label AS INTEGER) AS label, pixels FROM cur
  WHERE split_norm IN ('train', 'test') AND label BETWEEN 0 AND 9 AND pixels IS NOT NULL AND len(pixels) = 784
    AND height * width * channels = 784 AND len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) = 0)"""


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training image of each digit class, pixel by pixel."""
    train = valid_current_images(spark, data_dir, ["label", "pixels"], split="train")
    sums = vector_sums(train, "label", "pixels", IMAGE_SIZE)
    return sums.select(
        F.col("label").cast("int").alias("label"), "n",
        F.transform("sums", lambda s: s / F.col("n")).alias("mean_pixels"),
    )


CLASS_MEAN_IMAGES_SQL = "WITH" + VALID_SQL + """,
u AS (SELECT label, unnest(pixels) AS v, generate_subscripts(pixels, 1) AS p FROM valid WHERE split = 'train'),
m AS (SELECT label, p, avg(CAST(v AS DOUBLE)) AS mv FROM u GROUP BY 1, 2),
n AS (SELECT label, count(*) AS n FROM valid WHERE split = 'train' GROUP BY 1)
SELECT m.label, n.n, list(mv ORDER BY p) AS mean_pixels FROM m JOIN n USING (label) GROUP BY m.label, n.n"""


def pixel_histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel intensity counts per digit class over all valid current images.

    Each task counts with one ``bincount`` per Arrow batch and emits at most
    10 x 256 partial counts, so the shuffle is independent of image count.
    """
    ship_package(spark)
    imgs = valid_current_images(spark, data_dir, ["label", "pixels"])

    def counts(batches):
        acc = np.zeros(10 * 256, dtype=np.int64)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            lab = rb.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            px = np.asarray(rb.column("pixels").flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
            key = np.repeat(lab, IMAGE_SIZE) * 256 + px
            acc += np.bincount(key, minlength=10 * 256)
        nz = np.flatnonzero(acc)
        if len(nz):
            yield pa.RecordBatch.from_arrays(
                [pa.array((nz // 256).astype(np.int32)), pa.array((nz % 256).astype(np.int32)), pa.array(acc[nz])],
                names=["label", "value", "n"],
            )

    parts = imgs.select("label", "pixels").mapInArrow(counts, "label int, value int, n long")
    return parts.groupBy("label", "value").agg(F.sum("n").alias("n"))


PIXEL_HISTOGRAM_BY_LABEL_SQL = "WITH" + VALID_SQL + """
SELECT label, CAST(v AS INTEGER) AS value, count(*) AS n
FROM (SELECT label, unnest(pixels) AS v FROM valid) GROUP BY 1, 2"""


def approx_ink_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of bright-pixel counts (pixels above 127) per class, from a quantile sketch."""
    imgs = valid_current_images(spark, data_dir, ["label", "pixels"])
    ink = imgs.select("label", F.size(F.filter("pixels", lambda v: v > 127)).alias("ink"))
    q = ink.groupBy("label").agg(
        F.count("*").alias("images"), F.percentile_approx("ink", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("label", "images", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


APPROX_INK_QUANTILES_SQL = "WITH" + VALID_SQL + """,
i AS (SELECT label, len(list_filter(pixels, lambda v: v > 127)) AS ink FROM valid),
g AS (SELECT label, count(*) AS images, list_sort(list(ink)) AS s FROM i GROUP BY 1)
SELECT label, images, CAST(s[CAST(ceil(0.5 * images) AS INTEGER)] AS INTEGER) AS p50,
  CAST(s[CAST(ceil(0.9 * images) AS INTEGER)] AS INTEGER) AS p90 FROM g"""


def approx_distinct_pixel_images(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per source: valid current images and a HyperLogLog estimate of their distinct pixel contents.

    The sketch takes a 64-bit hash of each pixel array; ``rsd`` 1% keeps the
    estimate well within 5% of the exact count.
    """
    imgs = valid_current_images(spark, data_dir, ["source", "pixels"])
    return imgs.groupBy("source").agg(
        F.count("*").alias("images"),
        F.approx_count_distinct(F.xxhash64("pixels"), rsd).cast("double").alias("approx_distinct"),
    )
