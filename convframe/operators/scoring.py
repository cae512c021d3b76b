"""Batch inference as a Spark operator.

``forward_pass`` adds the network's output (or an intermediate layer) to a
DataFrame of flat image vectors. It is a ``mapInArrow`` over the selected
columns only: every task receives Arrow record batches, turns the list column
into one (rows, 784) matrix without per-row Python, runs the network on slices
of at most ``block_rows`` rows (one matrix product per layer per slice) and
yields Arrow batches back. The weights travel once per executor as a
broadcast variable; nothing but the bounded model goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.operators import network
from convframe.session import ship_package
from convframe.sources.models import Model

STAGE_WIDTH = {"conv": None, "pooled": None, "hidden": None, "logits": None, "probs": None}


def _list_to_matrix(col: pa.Array, width: int, dtype=np.float64) -> np.ndarray:
    """A list<number> Arrow column of equal-length rows as a (rows, width) matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    values = col.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=dtype).reshape(len(col), width)


def _matrix_to_list(mat: np.ndarray, arrow_type=pa.float32()) -> pa.Array:
    rows, width = mat.shape
    offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32))
    values = pa.array(mat.astype(arrow_type.to_pandas_dtype(), copy=False).ravel(), type=arrow_type)
    return pa.ListArray.from_arrays(offsets, values)


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over partitions whose number follows the size of the data.

    The network costs far more per image than moving its pixels, so few or
    uneven partitions left by earlier steps would idle most cores. Adaptive
    execution keeps at least one partition per core where there is enough data,
    and splits partitions beyond its advisory size.
    """
    return df.hint("rebalance")


def broadcast_model(spark: SparkSession, model: Model):
    return spark.sparkContext.broadcast({"spec": model.spec, "params": model.params})


def forward_pass(
    df: DataFrame,
    model: Model,
    input_col: str,
    output: str = "probs",
    keep: list[str] | None = None,
    out_col: str | None = None,
    out_type: str = "float",
    with_class: bool = False,
    block_rows: int = 256,
    dtype=np.float64,
) -> DataFrame:
    """Append the network's ``output`` stage for every row's flat image vector.

    ``df[input_col]`` must hold exactly H*W*C non-null values per row (callers
    filter invalid rows first). ``keep`` columns are carried through
    unchanged. With ``with_class`` a ``predicted_class`` column holds the first
    index of the largest output.
    """
    spark = df.sparkSession
    ship_package(spark)
    keep = keep or []
    out_col = out_col or output
    bc = broadcast_model(spark, model)
    width = model.spec.input_size
    arrow_out = pa.float64() if out_type == "double" else pa.float32()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from convframe.operators import network as net

        state = bc.value
        spec = state["spec"]
        params = {k: v.astype(dtype) for k, v in state["params"].items()}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            mat = _list_to_matrix(batch.column(input_col), width, dtype)
            for start in range(0, batch.num_rows, block_rows):
                stop = min(start + block_rows, batch.num_rows)
                res = net.forward(params, mat[start:stop], spec, output)
                cols = [batch.column(k).slice(start, stop - start) for k in keep]
                cols.append(_matrix_to_list(res, arrow_out))
                names = [*keep, out_col]
                if with_class:
                    cols.append(pa.array(res.argmax(axis=1).astype(np.int32)))
                    names.append("predicted_class")
                yield pa.RecordBatch.from_arrays(cols, names=names)

    src = spread_rows(df.select(*keep, *([] if input_col in keep else [input_col])))
    fields = [src.schema[k].simpleString().replace(":", " ", 1) for k in keep]
    ddl = ", ".join([*fields, f"{out_col} array<{out_type}>"] + (["predicted_class int"] if with_class else []))
    return src.mapInArrow(run, ddl)


def score(df: DataFrame, model: Model, input_col: str, keep: list[str]) -> DataFrame:
    """Class probabilities (``prediction``) and ``predicted_class`` per row."""
    return forward_pass(df, model, input_col, "probs", keep=keep, out_col="prediction", with_class=True)


def as_float_vector(col: str) -> F.Column:
    return F.col(col).cast("array<float>")


__all__ = ["forward_pass", "score", "broadcast_model", "network", "as_float_vector"]
