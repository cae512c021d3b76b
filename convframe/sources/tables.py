"""Declared schemas of the workload's tables and readers that use them.

Every reader passes an explicit schema, so a file with a drifted footer fails
at read time instead of silently changing types downstream, and Spark skips
schema inference over the footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_uri", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.ShortType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STAGED_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("data", T.ArrayType(T.FloatType())),
    T.StructField("y_true", T.ArrayType(T.FloatType())),
])

PREDICTION_LOG = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("prediction", T.ArrayType(T.FloatType())),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_model_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("input_height", T.IntegerType()),
    T.StructField("input_width", T.IntegerType()),
    T.StructField("input_channels", T.IntegerType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("input_scale", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("num_slots", T.IntegerType()),
    T.StructField("optimizer", T.StringType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("nodes", T.IntegerType()),
    T.StructField("num_slots", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("mode", T.StringType()),
])

STEP_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("worker", T.IntegerType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "images": IMAGES,
    "staged_images": STAGED_IMAGES,
    "prediction_log": PREDICTION_LOG,
    "model_registry": MODEL_REGISTRY,
    "model_weights": MODEL_WEIGHTS,
    "training_runs": TRAINING_RUNS,
    "step_log": STEP_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of its files, in file order, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name))
