"""Saved models: the registry row (specification) and the weights table.

A model is stored as rows ``(model_id, tensor, shape, values)`` plus one
registry row. Loading checks names, shapes and value counts with a Spark
aggregate over the light columns first; only a model that passes has its
values pulled, and its size is then fixed by the architecture (542,230
floats, 2.2 MB, for the digit network), which is what makes broadcasting it
safe.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.operators.network import DEFAULT_SPEC, TENSOR_NAMES, NetworkSpec
from convframe.sources.tables import MODEL_REGISTRY, MODEL_WEIGHTS, read_table

CHECK_ORDER = ["not_registered", "bad_spec", "missing_tensor", "conflicting_tensor", "bad_shape", "value_count"]


class ModelError(ValueError):
    """A model that cannot be loaded: unregistered, wrong spec, or tensors missing or malformed."""


@dataclass
class Model:
    model_id: int
    spec: NetworkSpec
    params: dict


def expected_shapes(spec: NetworkSpec = DEFAULT_SPEC) -> dict[str, list[int]]:
    return {k: list(v) for k, v in spec.shapes().items()}


def weight_checks(registry: DataFrame, weights: DataFrame, spec: NetworkSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per model id in either table: registered, tensors, params, ok, reason.

    Reads only ``shape``, the length of ``values`` and a hash of them; identical repeated
    weight rows count once, and one name with two different rows conflicts.
    """
    shapes = expected_shapes(spec)
    # Rows are compared by shape, length and a 64-bit hash of their values, so
    # the arrays themselves never cross the shuffle.
    w = weights.select(
        "model_id", "tensor", "shape", F.size("values").alias("n_values"), F.xxhash64("values").alias("vh")
    ).dropDuplicates(["model_id", "tensor", "shape", "n_values", "vh"])
    shape_map = F.create_map(*[x for k, v in shapes.items() for x in (F.lit(k), F.array(*[F.lit(d) for d in v]))])
    prod = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d)
    w = w.withColumn("exp_shape", shape_map[F.col("tensor")]).withColumn("prod", prod)
    per_model = w.groupBy("model_id").agg(
        F.count_distinct(F.when(F.col("tensor").isin(*shapes), F.col("tensor"))).alias("known"),
        F.count_distinct("tensor").alias("tensors"),
        F.count("*").alias("rows"),
        F.sum("n_values").cast("long").alias("params"),
        F.count_if(F.col("exp_shape").isNotNull() & (F.col("shape") != F.col("exp_shape"))).alias("bad_shapes"),
        F.count_if(F.col("n_values") != F.col("prod")).alias("bad_counts"),
    )
    reg = registry.select(
        "model_id",
        F.lit(True).alias("registered"),
        (
            (F.col("input_height") == spec.height)
            & (F.col("input_width") == spec.width)
            & (F.col("input_channels") == spec.channels)
            & (F.col("num_classes") == spec.classes)
        ).alias("spec_ok"),
    )
    j = reg.join(per_model, "model_id", "full_outer")
    reason = (
        F.when(F.col("registered").isNull(), F.lit("not_registered"))
        .when(~F.coalesce(F.col("spec_ok"), F.lit(False)), F.lit("bad_spec"))
        .when(F.coalesce(F.col("known"), F.lit(0)) < len(shapes), F.lit("missing_tensor"))
        .when(F.col("rows") > F.col("tensors"), F.lit("conflicting_tensor"))
        .when(F.col("bad_shapes") > 0, F.lit("bad_shape"))
        .when(F.col("bad_counts") > 0, F.lit("value_count"))
    )
    return j.select(
        "model_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("tensors"), F.lit(0)).cast("long").alias("tensors"),
        F.coalesce(F.col("params"), F.lit(0)).cast("long").alias("params"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def spec_of(registry_row, base: NetworkSpec = DEFAULT_SPEC) -> NetworkSpec:
    return replace(
        base,
        height=int(registry_row["input_height"]),
        width=int(registry_row["input_width"]),
        channels=int(registry_row["input_channels"]),
        classes=int(registry_row["num_classes"]),
        input_scale=float(registry_row["input_scale"]),
    )


def load_model_tables(registry: DataFrame, weights: DataFrame, model_id: int) -> Model:
    """Check one model against its registry spec, then pull its (bounded) tensors."""
    checks = weight_checks(registry.where(F.col("model_id") == model_id), weights.where(F.col("model_id") == model_id))
    rows = checks.collect()
    if not rows:
        raise ModelError(f"model {model_id}: not_registered")
    if not rows[0]["ok"]:
        raise ModelError(f"model {model_id}: {rows[0]['reason']}")
    reg = registry.where(F.col("model_id") == model_id).first()
    spec = spec_of(reg)
    tensors = (
        weights.where(F.col("model_id") == model_id)
        .select("tensor", "values")
        .dropDuplicates(["tensor"])
        .toArrow()
    )
    shapes = spec.shapes()
    params = {}
    for i in range(tensors.num_rows):
        name = tensors.column("tensor")[i].as_py()
        if name in shapes:
            vals = tensors.column("values")[i].values.to_numpy(zero_copy_only=False)
            params[name] = np.asarray(vals, dtype=np.float32).reshape(shapes[name]).copy()
    missing = [t for t in TENSOR_NAMES if t not in params]
    if missing:
        raise ModelError(f"model {model_id}: missing_tensor {missing}")
    return Model(model_id, spec, params)


def load_model(spark: SparkSession, data_dir: str, model_id: int, model_dir: str | None = None) -> Model:
    """Load a registered model from the ``model_registry`` and ``model_weights`` tables of ``data_dir``.

    With ``model_dir``, a folder that ``save_model`` or a training job wrote,
    the model saved there is loaded and ``model_id`` is not used.
    """
    if model_dir:
        registry, weights = read_saved(spark, model_dir)
        return load_model_tables(registry, weights, int(registry.first()["model_id"]))
    return load_model_tables(
        read_table(spark, data_dir, "model_registry"), read_table(spark, data_dir, "model_weights"), model_id
    )


def model_tables(spark: SparkSession, model: Model, name: str = "", parent_model_id: int | None = None,
                 extra: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Weights rows and one registry row for a model held in memory."""
    rows = [
        (int(model.model_id), t, [int(d) for d in model.params[t].shape],
         model.params[t].astype(np.float32).ravel().tolist())
        for t in TENSOR_NAMES
    ]
    weights = spark.createDataFrame(rows, MODEL_WEIGHTS)
    e = extra or {}
    s = model.spec
    reg_row = [(
        int(model.model_id), name or f"model-{model.model_id}", parent_model_id, None, s.height, s.width,
        s.channels, s.classes, float(s.input_scale), e.get("epochs"), int(e.get("batch_size", 32)),
        e.get("num_slots"), e.get("optimizer", "adam"), e.get("learning_rate"), e.get("status", "ready"),
    )]
    registry = spark.createDataFrame(reg_row, MODEL_REGISTRY).withColumn("created_at", F.current_timestamp())
    return weights, registry.select(*MODEL_REGISTRY.fieldNames())


def save_model(spark: SparkSession, model: Model, out_dir: str, **kwargs) -> None:
    """Write ``<out>/weights`` and ``<out>/registry`` for one model, replacing earlier output."""
    weights, registry = model_tables(spark, model, **kwargs)
    weights.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/weights")
    registry.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/registry")


def read_saved(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    base = out_dir.rstrip("/")
    return (
        spark.read.schema(MODEL_REGISTRY).parquet(f"{base}/registry"),
        spark.read.schema(MODEL_WEIGHTS).parquet(f"{base}/weights"),
    )


EVAL_SCHEMA = T.StructType([
    T.StructField("n_images", T.LongType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("accuracy_pct", T.DoubleType()),
])
