"""Element-wise sums of arrays over all partitions of a table, added up in a tree.

Each task folds its rows into a few arrays of fixed shape, so what is shuffled
depends on the shapes and on the number of partitions, never on the rows. The
partitions' arrays are first added in about as many groups as the square root of
the cluster's cores, then the groups' sums are added; every adding task holds one
running total. The driver receives one set of arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from convframe.session import ship_package

PACKED = "slot int, packed binary"


def _packed(slot: int, arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([arrays.tobytes()], pa.binary())],
                                      names=["slot", "packed"])


def partial_sums(df: DataFrame, fold: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]],
                 dtype: type = np.float64) -> DataFrame:
    """One row of packed sums for every group of partitions; ``fold`` yields a tuple of arrays for each batch or more."""
    ship_package(df.sparkSession)
    slots = isqrt(max(1, df.sparkSession.sparkContext.defaultParallelism - 1)) + 1

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for arrays in fold(batches):
            flat = np.concatenate([np.ravel(a) for a in arrays]).astype(dtype, copy=False)
            total = flat if total is None else total + flat
        if total is not None:
            yield _packed(TaskContext.get().partitionId() % slots, total)

    return df.mapInArrow(partition, PACKED)


def tree_sum(df: DataFrame, fold: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]],
             shapes: list[tuple[int, ...]], dtype: type = np.float64) -> list[np.ndarray]:
    """Sums over all rows of ``df`` of the arrays that ``fold`` yields; zeros where there are no rows.

    ``fold`` reads a partition's Arrow batches and yields tuples of arrays with
    the given ``shapes``, one tuple for each stretch of rows it has summed.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, slot = None, 0
        for batch in batches:
            for slot, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(packed.as_buffer(), dtype)
                total = own.copy() if total is None else np.add(total, own, out=total)
        yield _packed(0 if slot is None else slot, total)

    groups = partial_sums(df, fold, dtype).groupBy("slot").applyInArrow(add, PACKED)
    rows = groups.groupBy().applyInArrow(add, PACKED).collect()
    sizes = [int(np.prod(shape)) for shape in shapes]
    flat = np.frombuffer(bytes(rows[0].packed), dtype) if rows else np.zeros(sum(sizes), dtype)
    ends = np.cumsum(sizes)
    return [flat[end - size : end].reshape(shape) for end, size, shape in zip(ends, sizes, shapes, strict=True)]
