"""Network layers as DataFrame operators over flat array columns.

Each layer adds a column to a table of any size: ``relu`` and ``softmax``
are built-in column expressions; ``conv2d``, ``max_pool2d`` and ``dense`` are
``mapInArrow`` stages that turn an Arrow batch into one matrix and apply the
layer with one matrix product, with the (small) kernel broadcast. Chaining
them reproduces ``forward_pass``; feature maps stay in the table, which is
what distributed feature extraction needs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.functions import columns as C
from convframe.operators import network as net
from convframe.operators.scoring import _list_to_matrix, _matrix_to_list
from convframe.session import ship_package


def map_array_column(
    df: DataFrame, col: str, out_col: str, in_width: int, fn: Callable[[np.ndarray], np.ndarray],
    payload=None, out_type: str = "double", block_rows: int = 256,
) -> DataFrame:
    """Append ``out_col = fn(matrix of col)`` for every row, keeping all other columns.

    ``payload`` (kernels, shapes) is broadcast once and passed to ``fn`` as
    its second argument.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(payload)
    arrow_out = pa.float64() if out_type == "double" else pa.float32()
    names = df.columns

    def run(batches, _bc=bc):
        p = _bc.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            mat = _list_to_matrix(rb.column(col), in_width)
            for s in range(0, rb.num_rows, block_rows):
                e = min(s + block_rows, rb.num_rows)
                res = fn(mat[s:e], p)
                cols = [rb.column(n).slice(s, e - s) for n in names] + [_matrix_to_list(res, arrow_out)]
                yield pa.RecordBatch.from_arrays(cols, names=[*names, out_col])

    elem = T.DoubleType() if out_type == "double" else T.FloatType()
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(elem))])
    return df.mapInArrow(run, schema)


def _conv(x: np.ndarray, p) -> np.ndarray:
    (h, w, c), kernel, bias = p
    v = net.conv2d(x.reshape(-1, h, w, c), kernel, bias)
    return v.reshape(len(x), -1)


def conv2d(df: DataFrame, col: str, out_col: str, kernel: np.ndarray, bias: np.ndarray,
           shape: tuple[int, int, int] = (28, 28, 1)) -> DataFrame:
    """Valid 3-D cross-correlation, stride 1, kernel (k, k, c, f) not flipped; output flattened channels last."""
    h, w, c = shape
    return map_array_column(df, col, out_col, h * w * c, _conv, (shape, np.asarray(kernel), np.asarray(bias)))


def _pool(x: np.ndarray, p) -> np.ndarray:
    (h, w, c), pool = p
    return net.max_pool2d(x.reshape(-1, h, w, c), pool).reshape(len(x), -1)


def max_pool2d(df: DataFrame, col: str, out_col: str, shape: tuple[int, int, int], pool: int = 2) -> DataFrame:
    """Maximum of each pool x pool block per channel, stride pool; an odd edge is dropped."""
    h, w, c = shape
    return map_array_column(df, col, out_col, h * w * c, _pool, (shape, pool))


def _dense(x: np.ndarray, p) -> np.ndarray:
    kernel, bias = p
    return x @ kernel + bias


def dense(df: DataFrame, col: str, out_col: str, kernel: np.ndarray, bias: np.ndarray) -> DataFrame:
    """``y = x W + b`` with ``W`` shaped (inputs, outputs)."""
    kernel = np.asarray(kernel, dtype=np.float64)
    return map_array_column(df, col, out_col, kernel.shape[0], _dense, (kernel, np.asarray(bias, np.float64)))


def relu(col: str | Column) -> Column:
    """Element-wise ``max(v, 0)``."""
    return C.relu(col)


def softmax(col: str | Column) -> Column:
    """Probabilities from logits; the maximum is subtracted first, so large logits do not overflow."""
    return C.softmax(col)


def network_forward(df: DataFrame, col: str, params: dict, spec: net.NetworkSpec = net.DEFAULT_SPEC) -> DataFrame:
    """The whole network as a chain of the layer operators, adding ``probs``."""
    h, w, c = spec.height, spec.width, spec.channels
    x = df.withColumn("_x", F.transform(col, lambda v: v.cast("double") * F.lit(spec.input_scale)))
    x = conv2d(x, "_x", "_conv", params["conv_kernel"], params["conv_bias"], (h, w, c))
    x = x.withColumn("_act", relu("_conv"))
    x = max_pool2d(x, "_act", "_pool", (spec.conv_h, spec.conv_w, spec.filters), spec.pool)
    x = dense(x, "_pool", "_hid", params["hidden_kernel"], params["hidden_bias"]).withColumn("_hid", relu("_hid"))
    x = dense(x, "_hid", "_logits", params["output_kernel"], params["output_bias"])
    return x.withColumn("probs", softmax("_logits")).drop("_x", "_conv", "_act", "_pool", "_hid", "_logits")
