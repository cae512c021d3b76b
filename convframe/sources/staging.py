"""The scoring hand-off tables: staged datasets and prediction tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.functions.columns import unwrap_label

STAGED = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("data", T.ArrayType(T.FloatType())),
    T.StructField("y_true", T.ArrayType(T.FloatType())),
])
PREDICTIONS = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("prediction", T.ArrayType(T.FloatType())),
])


def stage_dataset(df: DataFrame, uri: str, id_col: str = "image_id") -> int:
    """Write one row per image as (image_id, data float[784], y_true float[1]), replacing earlier output.

    ``df`` holds ``pixels`` and ``label``. Returns the staged row count,
    read from the written table.
    """
    staged = df.select(
        F.col(id_col).alias("image_id"),
        F.col("pixels").cast("array<float>").alias("data"),
        F.array(F.col("label").cast("float")).alias("y_true"),
    )
    staged.write.mode("overwrite").parquet(uri)
    return df.sparkSession.read.schema(STAGED).parquet(uri).count()


def scan_dataset(spark: SparkSession, uri: str) -> DataFrame:
    """Read a staged table with its declared schema and unwrap the label to an int."""
    return spark.read.schema(STAGED).parquet(uri).withColumn("label", unwrap_label("y_true"))


def write_predictions(df: DataFrame, uri: str) -> None:
    """Write (image_id, prediction) rows, replacing earlier output."""
    df.select("image_id", "prediction").write.mode("overwrite").parquet(uri)


def read_predictions(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).parquet(uri)
