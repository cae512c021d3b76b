"""Links within large groups of similar sets, counted inside tasks and never listed pair by pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import arrow_schema

#: Most sets and items, on average, of a block; a task compares two blocks.
BLOCK_SETS = 2048
BLOCK_ITEMS = 1 << 21


def shared_counts(rows: list[np.ndarray]) -> np.ndarray:
    """A square matrix of how many values each two of the rows share."""
    n = len(rows)
    counts = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    _, place, times = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    owner, starts = owner[order], np.cumsum(times) - times
    common = times > max(n // 16, 8)
    # Values that many rows have are counted by matrix products, the others by their few pairs of rows.
    frequent = np.flatnonzero(common)
    for low in range(0, len(frequent), 1024):
        part = frequent[low : low + 1024]
        has = np.zeros((n, len(part)), np.float32)
        for column, value in enumerate(part):
            has[owner[starts[value] : starts[value] + times[value]], column] = 1
        counts += has @ has.T
    for size in np.unique(times[~common & (times > 1)]):
        first = starts[times == size]
        step = max(1, (1 << 20) // size**2)
        for low in range(0, len(first), step):
            own = owner[first[low : low + step, None] + np.arange(size)]
            np.add.at(counts.reshape(-1), (own[:, :, None] * n + own[:, None, :]).ravel(), np.float32(1))
    return counts


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        edge = np.array([start] if root[start] < 0 else [], np.int64)
        while len(edge):
            root[edge] = start
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
    return root


def crowd_links(members: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """(set, near, n_links) for the sets that have links within their crowds.

    ``members`` holds distinct rows (crowd, set, size), ``items`` one row (set,
    items) per set. Two sets may share several crowds; their link counts in the
    smallest of these only. ``near`` is a set that ``set`` is connected to, so
    that these rows connect whatever the links do. A set may have several rows.
    """
    crowds = members.groupBy("set").agg(F.collect_list("crowd").alias("crowds"))
    blocks = members.groupBy("crowd").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ITEMS)).alias("blocks"))
    placed = members.join(blocks, "crowd").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("crowd", "set", "block", F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high"))
    fields = T.StructType([T.StructField(name, T.LongType()) for name in ("set", "near", "n_links")])
    arrow = arrow_schema(fields)

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        crowd, low, high = (k.as_py() for k in key)
        earlier = [own[own < crowd] for own in map(np.asarray, rows.column("crowds").to_pylist())]
        block = rows.column("block").to_numpy()
        fresh = shared_counts(earlier) == 0
        np.fill_diagonal(fresh, False)
        if low != high:
            fresh &= block[:, None] != block
        if fresh.any():
            sets = [r.values.to_numpy() for r in rows.column("items")]
            sizes = np.array([len(s) for s in sets], float)
            for own, size, shared in zip(fresh, sizes, shared_counts(sets), strict=True):
                own &= shared / (size + sizes - shared) >= threshold
        keys, n_links = rows.column("set").to_numpy(), fresh.sum(axis=1)
        found = n_links > 0
        return pa.table([keys[found], keys[first_reached(fresh)][found], n_links[found]], schema=arrow)

    return placed.join(crowds, "set").join(items, "set").groupBy("crowd", "low", "high").applyInArrow(compare, fields)
