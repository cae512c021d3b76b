"""Jobs over saved models: validation, tensor statistics, checkpoint deltas, save and load.

Tensor values are processed with Spark's array functions or explode plus
aggregate, so no tensor is pulled to the driver for inspection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.session import work_dir
from convframe.sources.models import read_saved, weight_checks
from convframe.sources.tables import read_table

log = logging.getLogger(__name__)


def validate_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every saved model before loading: registered, six tensors once each, shapes, value counts."""
    return weight_checks(read_table(spark, data_dir, "model_registry"), read_table(spark, data_dir, "model_weights"))


VALIDATE_MODEL_WEIGHTS_SQL = r"""
WITH w AS (SELECT DISTINCT model_id, tensor, shape, "values" FROM model_weights),
e AS (
  SELECT * FROM (VALUES ('conv_kernel', [3, 3, 1, 32]), ('conv_bias', [32]), ('hidden_kernel', [5408, 100]),
    ('hidden_bias', [100]), ('output_kernel', [100, 10]), ('output_bias', [10])) t(tensor, exp_shape)),
pm AS (
  SELECT w.model_id, count(DISTINCT CASE WHEN e.tensor IS NOT NULL THEN w.tensor END) AS known,
    count(DISTINCT w.tensor) AS tensors, count(*) AS nrows, CAST(sum(len(w."values")) AS BIGINT) AS params,
    count(*) FILTER (WHERE e.exp_shape IS NOT NULL AND w.shape <> CAST(e.exp_shape AS INTEGER[])) AS bad_shapes,
    count(*) FILTER (WHERE len(w."values") <> list_reduce(w.shape, lambda a, b: a * b)) AS bad_counts
  FROM w LEFT JOIN e ON e.tensor = w.tensor GROUP BY 1),
r AS (
  SELECT model_id, true AS registered,
    (input_height = 28 AND input_width = 28 AND input_channels = 1 AND num_classes = 10) AS spec_ok
  FROM model_registry),
j AS (
  SELECT coalesce(r.model_id, pm.model_id) AS model_id, coalesce(r.registered, false) AS registered,
    coalesce(pm.tensors, 0) AS tensors, coalesce(pm.params, 0) AS params,
    CASE WHEN r.registered IS NULL THEN 'not_registered'
         WHEN NOT coalesce(r.spec_ok, false) THEN 'bad_spec'
         WHEN coalesce(pm.known, 0) < 6 THEN 'missing_tensor'
         WHEN pm.nrows > pm.tensors THEN 'conflicting_tensor'
         WHEN pm.bad_shapes > 0 THEN 'bad_shape'
         WHEN pm.bad_counts > 0 THEN 'value_count' END AS reason
  FROM r FULL OUTER JOIN pm ON r.model_id = pm.model_id)
SELECT model_id, registered, tensors, params, reason IS NULL AS ok, reason FROM j"""


def weight_tensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the values of every stored weight tensor (NaNs counted, then left out)."""
    w = read_table(spark, data_dir, "model_weights").dropDuplicates(["model_id", "tensor"])
    vals = w.select("model_id", "tensor", F.size("values").alias("n_values"), F.explode_outer("values").alias("v"))
    v = F.col("v").cast("double")
    ok = F.when(~F.isnan(v), v)
    agg = vals.groupBy("model_id", "tensor").agg(
        F.first("n_values").cast("long").alias("n_values"),
        F.count_if(F.isnan(v)).alias("nan_values"),
        F.avg(ok).alias("mean"),
        F.stddev_pop(ok).alias("std"),
        F.min(ok).alias("min_value"),
        F.max(ok).alias("max_value"),
        F.sqrt(F.sum(ok * ok)).alias("l2_norm"),
        F.avg(F.when(ok.isNotNull(), (ok == 0).cast("double"))).alias("zero_share"),
    )
    return agg


WEIGHT_TENSOR_STATS_SQL = r"""
WITH w AS (SELECT DISTINCT model_id, tensor, "values" FROM model_weights),
u AS (SELECT model_id, tensor, len("values") AS n_values, CAST(unnest("values") AS DOUBLE) AS v FROM w),
f AS (SELECT *, CASE WHEN NOT isnan(v) THEN v END AS ok FROM u)
SELECT model_id, tensor, CAST(any_value(n_values) AS BIGINT) AS n_values,
  count(*) FILTER (WHERE isnan(v)) AS nan_values, avg(ok) AS mean, stddev_pop(ok) AS std,
  min(ok) AS min_value, max(ok) AS max_value, sqrt(sum(ok * ok)) AS l2_norm,
  avg(CASE WHEN ok IS NOT NULL THEN CAST(ok = 0 AS DOUBLE) END) AS zero_share
FROM f GROUP BY 1, 2"""


def checkpoint_weight_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's tensors moved from the checkpoint it continues."""
    reg = read_table(spark, data_dir, "model_registry").where(F.col("parent_model_id").isNotNull())
    w = read_table(spark, data_dir, "model_weights").dropDuplicates(["model_id", "tensor"]).select(
        "model_id", "tensor", "values"
    )
    child = w.alias("c")
    parent = w.alias("p")
    pairs = (
        reg.select("model_id", "parent_model_id")
        .join(child, "model_id")
        .join(
            parent,
            (F.col("p.model_id") == F.col("parent_model_id")) & (F.col("p.tensor") == F.col("c.tensor")),
        )
        .where(F.size("c.values") == F.size("p.values"))
    )
    diff = F.zip_with("c.values", "p.values", lambda a, b: a.cast("double") - b.cast("double"))
    sq = F.aggregate(diff, F.lit(0.0), lambda acc, d: acc + d * d)
    mx = F.array_max(F.transform(diff, lambda d: F.abs(d)))
    pnorm = F.sqrt(F.aggregate("p.values", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    out = pairs.select(
        F.col("c.model_id").alias("model_id"), "parent_model_id", F.col("c.tensor").alias("tensor"),
        F.sqrt(sq).alias("l2_diff"), mx.alias("max_abs_diff"), pnorm.alias("_pn"),
    )
    return out.select(
        "model_id", "parent_model_id", "tensor", "l2_diff", "max_abs_diff",
        F.when(F.col("_pn") != 0, F.col("l2_diff") / F.col("_pn")).alias("relative_change"),
    )


CHECKPOINT_WEIGHT_DELTA_SQL = r"""
WITH w AS (SELECT DISTINCT model_id, tensor, "values" FROM model_weights),
pr AS (
  SELECT r.model_id, r.parent_model_id, c.tensor, c."values" AS cv, p."values" AS pv
  FROM model_registry r JOIN w c ON c.model_id = r.model_id
  JOIN w p ON p.model_id = r.parent_model_id AND p.tensor = c.tensor
  WHERE r.parent_model_id IS NOT NULL AND len(c."values") = len(p."values")),
u AS (
  SELECT model_id, parent_model_id, tensor, CAST(unnest(cv) AS DOUBLE) AS a, CAST(unnest(pv) AS DOUBLE) AS b FROM pr),
s AS (
  SELECT model_id, parent_model_id, tensor, sqrt(sum((a - b) * (a - b))) AS l2_diff, max(abs(a - b)) AS max_abs_diff,
    sqrt(sum(b * b)) AS pn
  FROM u GROUP BY 1, 2, 3)
SELECT model_id, parent_model_id, tensor, l2_diff, max_abs_diff, CASE WHEN pn <> 0 THEN l2_diff / pn END AS relative_change
FROM s"""


def save_and_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist every loadable registered model as tables, read them back, and summarise each tensor.

    Writes ``<out>/weights`` (model_id, tensor, shape, values),
    ``<out>/registry`` (one specification row per model) and
    ``<out>/rejected`` (models failing the shape check, with the reason),
    each replacing earlier output. The summary is computed from the copy
    read back, so it shows what a later load sees.
    """
    out = (out_dir or work_dir(spark, "saved_models")).rstrip("/")
    registry = read_table(spark, data_dir, "model_registry")
    weights = read_table(spark, data_dir, "model_weights")
    checks = weight_checks(registry, weights).join(registry.select("model_id"), "model_id", "left_semi")
    ok_ids = checks.where(F.col("ok")).select("model_id")
    checks.where(~F.col("ok")).select("model_id", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    good = weights.join(ok_ids, "model_id", "left_semi").dropDuplicates(["model_id", "tensor"])
    good.write.mode("overwrite").parquet(f"{out}/weights")
    registry.join(ok_ids, "model_id", "left_semi").write.mode("overwrite").parquet(f"{out}/registry")
    _, back = read_saved(spark, out)
    for r in spark.read.parquet(f"{out}/rejected").collect():
        log.warning("model %s not saved: %s", r["model_id"], r["reason"])
    return back.select(
        "model_id", "tensor", "shape", F.size("values").cast("long").alias("n_values"),
        F.aggregate("values", F.lit(0.0), lambda acc, v: acc + v.cast("double")).alias("value_sum"),
        F.array_max("values").alias("value_max"),
    )


SAVE_AND_LOAD_MODEL_SQL = VALIDATE_MODEL_WEIGHTS_SQL.replace(
    "SELECT model_id, registered, tensors, params, reason IS NULL AS ok, reason FROM j",
    """, ok AS (SELECT model_id FROM j WHERE reason IS NULL AND registered)
SELECT w.model_id, w.tensor, w.shape, CAST(len(w."values") AS BIGINT) AS n_values,
  list_sum(list_transform(w."values", lambda x: CAST(x AS DOUBLE))) AS value_sum, list_max(w."values") AS value_max
FROM (SELECT DISTINCT model_id, tensor, shape, "values" FROM model_weights) w JOIN ok USING (model_id)""",
)
