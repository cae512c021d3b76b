"""Main directions of variation of the images.

One pass over the pixels adds up each task's Gram matrix and pixel sums in a tree;
the driver decomposes the resulting covariance matrix, whose size depends on the
image size alone. A second pass writes every image's coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.functions.columns import IMAGE_SIZE
from convframe.operators.reduction import tree_sum
from convframe.operators.vectors import to_matrix
from convframe.session import checkpointed, work_dir
from convframe.sources.images import valid_current_images

#: Variances below this share of their sum are rounding errors.
NEGLIGIBLE = 1e-9
COMPONENTS = "component int, variance double, share double, cumulative_share double"


def principal_components(df: DataFrame, vec_col: str, width: int, k: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """(n, mean, variances, directions, total variance) of a column of vectors with ``width`` whole numbers each.

    ``directions`` has one unit column per component, by falling variance.
    Sums of whole numbers are exact, so the result doesn't depend on partitions.
    """

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                x = to_matrix(batch.column(0).slice(start, 2048), width)
                yield np.array([len(x)]), x.sum(0), x.T @ x

    n, sums, products = tree_sum(df.select(vec_col), gram, [(1,), (width,), (width, width)])
    if not n[0]:
        return 0, np.zeros(width), np.zeros(k), np.zeros((width, k)), 0.0
    mean = sums / n[0]
    covariance = products / n[0] - np.outer(mean, mean)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    total = float(np.trace(covariance))
    return int(n[0]), mean, np.where(variances < NEGLIGIBLE * total, 0.0, variances), directions, total


def coordinates(df: DataFrame, vec_col: str, mean: np.ndarray, directions: np.ndarray, keep: str) -> DataFrame:
    """``keep`` and the coordinates of each row's vector along ``directions``, measured from ``mean``."""
    width = len(mean)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (to_matrix(batch.column(1), width) - mean) @ directions
            offsets = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(places.ravel()))],
                names=[keep, "coordinates"])

    return df.select(keep, vec_col).mapInArrow(project, f"{keep} {df.schema[keep].dataType.simpleString()}, coordinates array<double>")


def pixel_principal_components(spark: SparkSession, data_dir: str, k: int = 50, out_dir: str | None = None) -> DataFrame:
    """The ``k`` main directions of variation of all valid current images, with the variance each explains.

    Writes ``<out>/mean`` (one row), ``<out>/components`` (a unit direction per
    component) and ``<out>/coordinates`` (image_id and ``k`` coordinates).
    """
    if not 1 <= k <= IMAGE_SIZE:
        raise ValueError(f"k must lie between 1 and {IMAGE_SIZE}, not {k}")
    out = (out_dir or work_dir(spark, "pixel_components")).rstrip("/")
    images = checkpointed(valid_current_images(spark, data_dir, ["pixels"]))
    n, mean, variances, directions, total = principal_components(images, "pixels", IMAGE_SIZE, k)
    coordinates(images, "pixels", mean, directions, "image_id").write.mode("overwrite").parquet(f"{out}/coordinates")
    spark.createDataFrame([(n, mean.tolist())], "n long, mean array<double>").write.mode("overwrite").parquet(f"{out}/mean")
    shares = variances / total if total else np.full(k, np.nan)
    rows = [(i, float(v), float(s) if total else None, float(c) if total else None, d.tolist())
            for i, (v, s, c, d) in enumerate(zip(variances, shares, np.cumsum(shares), directions.T, strict=True), 1)]
    spark.createDataFrame(rows if n else [], f"{COMPONENTS}, direction array<double>").write.mode("overwrite").parquet(
        f"{out}/components")
    return spark.read.parquet(f"{out}/components").drop("direction").orderBy("component")
