"""Vector operators over array columns: keyed sums, nearest centroid, blocked exact 1-NN, LSH.

All arithmetic runs in NumPy inside ``mapInArrow`` / ``applyInArrow`` tasks on
Arrow batches; Spark does the partitioning and shuffles. Nothing data-sized
reaches the driver: only centroid tables (bounded by the number of classes or
clusters) are collected and broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convframe.session import checkpointed, ship_package


def to_matrix(col, width: int, dtype=np.float64) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    return np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=dtype).reshape(len(col), width)


def vector_sums(df: DataFrame, key: str, vec_col: str, width: int) -> DataFrame:
    """Per key: row count ``n`` and element-wise ``sums`` (array<double>) of a fixed-width vector column.

    Each task adds its rows per key in NumPy (a map-side combine), so the
    shuffle carries one partial vector per key per partition.
    """
    ship_package(df.sparkSession)
    src = df.select(F.col(key).cast("long").alias("k"), vec_col)

    def partial(batches, _w=width, _c=vec_col):
        acc: dict[int, np.ndarray] = {}
        cnt: dict[int, int] = {}
        for rb in batches:
            if rb.num_rows == 0:
                continue
            keys = rb.column("k").to_numpy(zero_copy_only=False)
            mat = to_matrix(rb.column(_c), _w)
            for k in np.unique(keys):
                sel = keys == k
                acc[int(k)] = acc.get(int(k), 0) + mat[sel].sum(axis=0)
                cnt[int(k)] = cnt.get(int(k), 0) + int(sel.sum())
        if acc:
            ks = sorted(acc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ks, pa.int64()), pa.array([cnt[k] for k in ks], pa.int64()),
                 pa.array([acc[k] for k in ks], pa.list_(pa.float64()))],
                names=["k", "n", "sums"],
            )

    parts = src.mapInArrow(partial, "k long, n long, sums array<double>")

    def combine(tbl: pa.Table) -> pa.Table:
        sums = to_matrix(tbl.column("sums"), width).sum(axis=0)
        return pa.table({"k": pa.array([tbl.column("k")[0].as_py()], pa.int64()),
                         "n": pa.array([int(pc_sum(tbl.column("n")))], pa.int64()),
                         "sums": pa.array([sums], pa.list_(pa.float64()))})

    return parts.groupBy("k").applyInArrow(combine, "k long, n long, sums array<double>").withColumnRenamed("k", key)


def pc_sum(col) -> int:
    return int(np.asarray(col.to_numpy(zero_copy_only=False)).sum())


def nearest_centroid(
    df: DataFrame, vec_col: str, width: int, centroids: np.ndarray, keep: list[str], out_col: str = "cluster"
) -> DataFrame:
    """Index of the nearest centroid (squared Euclidean, ties to the smaller index) for every row.

    ``centroids`` is a small (k, width) matrix, broadcast once.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))
    src = df.select(*keep, *([] if vec_col in keep else [vec_col]))

    def assign(batches, _bc=bc, _w=width):
        c = _bc.value
        cn = (c * c).sum(axis=1)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = to_matrix(rb.column(vec_col), _w)
            d = (x * x).sum(axis=1)[:, None] + cn[None, :] - 2.0 * (x @ c.T)
            best = d.argmin(axis=1)
            srt = np.sort(d, axis=1)
            gap = srt[:, 1] - srt[:, 0] if d.shape[1] > 1 else np.full(len(d), np.inf)
            cols = [rb.column(k) for k in keep] + [
                pa.array(best.astype(np.int32)), pa.array(d[np.arange(len(d)), best]), pa.array(gap)
            ]
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, out_col, "distance", "gap"])

    fields = [src.schema[k].simpleString().replace(":", " ", 1) for k in keep]
    ddl = ", ".join([*fields, f"{out_col} int", "distance double", "gap double"])
    return src.mapInArrow(assign, ddl)


#: Rows from which the directions of the search bound are taken, and the number of directions.
BASIS_ROWS, DIRECTIONS = 4096, 48


def search_basis(refs: DataFrame, vec_col: str, width: int, directions: int = DIRECTIONS) -> tuple[np.ndarray, np.ndarray]:
    """Centre and main directions (width, d) of a bounded number of rows; they decide the speed of a search, not its result."""
    rows = to_matrix(refs.select(vec_col).limit(BASIS_ROWS).toArrow().column(0), width)
    if len(rows) == 0:
        return np.zeros(width), np.zeros((width, 0))
    centre = rows.mean(axis=0)
    _, found = np.linalg.eigh((rows - centre).T @ (rows - centre))
    return centre, np.ascontiguousarray(found[:, ::-1][:, :directions])


def short_vectors(x: np.ndarray, basis: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Coordinates along the main directions and the length of the rest, by row.

    Two short vectors are never further apart than the full ones, but for rounding.
    """
    centre, directions = basis
    along = (x - centre) @ directions
    rest = np.square(x - centre).sum(axis=1) - np.square(along).sum(axis=1)
    return np.column_stack([along, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)


def _packed_blocks(df: DataFrame, id_col: str, vec_col: str, width: int, blocks: int, basis) -> DataFrame:
    """About ``blocks`` rows, each with the ids, vectors and short vectors of a block of rows as bytes."""
    kind = np.dtype({"tinyint": "i1", "smallint": "i2", "int": "i4", "float": "f4"}.get(
        df.schema[vec_col].dataType.elementType.simpleString(), "f8"))

    def pack(batches):
        ids, vectors, short = [], [], []
        for rb in batches:
            if rb.num_rows:
                x = to_matrix(rb.column(1), width)
                ids.append(rb.column(0).to_numpy().astype(np.int64))
                vectors.append(x.astype(kind))
                short.append(short_vectors(x, basis.value))
        if ids:
            order = np.argsort(np.concatenate(ids), kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate(part)[order].tobytes()], pa.binary()) for part in (ids, vectors, short)],
                names=["ids", "vectors", "short"])

    rows = df.select(F.col(id_col).alias("id"), vec_col).repartition(blocks, "id")
    return checkpointed(rows.mapInArrow(pack, "ids binary, vectors binary, short binary")), kind


def _nearest_in_block(x, short_x, y, short_y, ids, least, nearest) -> None:
    """Lower ``least`` and ``nearest`` of the queries ``x`` in place where a row of ``y`` (in order of ``ids``) is nearer."""
    norms = np.square(short_y).sum(axis=1)
    slack = 4e-5 * float(norms.max()) + 1
    # One product gives the distances of the short vectors, but for the query's own part.
    turned = np.vstack([short_y.T, norms[None, :]])
    for low in range(0, len(x), 64):
        rows = slice(low, low + 64)
        own = np.square(short_x[rows]).sum(axis=1)
        bound = np.column_stack([-2 * short_x[rows], np.ones_like(own)]) @ turned
        limit = least[rows]
        if np.isinf(limit).any():
            limit = np.square(x[rows].astype(np.float64) - y[bound.argmin(axis=1)]).sum(axis=1)
        limit = (limit - own + 4e-5 * own + slack).astype(np.float32)
        near, other = np.divmod(np.flatnonzero(bound <= limit[:, None]), len(y))
        if len(near) > bound.size // 32:
            full, all_rows = x[rows].astype(np.float64), y.astype(np.float64)
            exact = np.square(full).sum(axis=1)[:, None] + np.square(all_rows).sum(axis=1) - 2.0 * (full @ all_rows.T)
            best, distance = exact.argmin(axis=1), exact.min(axis=1)
            near, other = np.arange(len(full)), best
        else:
            distance = np.concatenate([np.empty(0), *(
                np.square(x[low + near[s : s + 4096]].astype(np.float64) - y[other[s : s + 4096]]).sum(axis=1)
                for s in range(0, len(near), 4096))])
        order = np.lexsort((ids[other], distance, near))
        near, other, distance = near[order], other[order], distance[order]
        head = np.flatnonzero(np.diff(near, prepend=-1))
        query, distance, other = low + near[head], distance[head], ids[other[head]]
        better = (distance < least[query]) | ((distance == least[query]) & (other < nearest[query]))
        least[query[better]], nearest[query[better]] = distance[better], other[better]


def nearest_neighbors(
    queries: DataFrame,
    refs: DataFrame,
    q_id: str,
    r_id: str,
    vec_col: str,
    width: int,
    q_blocks: int = 4,
    r_blocks: int = 4,
) -> DataFrame:
    """Exact nearest row of ``refs`` (squared Euclidean, ties to the smaller id) for every query row.

    Block nested-loop join: queries are packed into about ``q_blocks`` rows and
    ``refs`` into about ``r_blocks``, each written once, and a cross join brings
    every two blocks together. Its tasks read the written blocks, so neither
    copies of rows nor pairs are shuffled or stored. Within two blocks, short
    vectors give a lower bound for every distance, and only pairs that
    may be nearest are compared in full. A final aggregation keeps the best
    over the ``refs`` blocks. Integer pixel vectors give exact distances.
    """
    spark = queries.sparkSession
    ship_package(spark)
    basis = spark.sparkContext.broadcast(search_basis(refs, vec_col, width))
    q, q_kind = _packed_blocks(queries, q_id, vec_col, width, q_blocks, basis)
    r, r_kind = _packed_blocks(refs, r_id, vec_col, width, r_blocks, basis)
    # Some blocks of refs share a partition, so that a query's best distance so far spares work in the next.
    r = r.coalesce(max(1, min(r_blocks, max(spark.sparkContext.defaultParallelism, r_blocks // 4))))

    def best(batches):
        own, state = None, None
        for rb in batches:
            for q_ids, q_vectors, q_short, r_ids, r_vectors, r_short in zip(*rb.columns, strict=True):
                key = q_ids.as_buffer()
                if own is None or not own.equals(key):
                    if state is not None:
                        yield result(*state)
                    # A copy, as the batch is gone when the next one is read.
                    own = pa.py_buffer(key.to_pybytes())
                    state = np.frombuffer(own, np.int64), np.full(len(own) // 8, np.inf), np.zeros(len(own) // 8, np.int64)
                ids = np.frombuffer(r_ids.as_buffer(), np.int64)
                _nearest_in_block(
                    np.frombuffer(q_vectors.as_buffer(), q_kind).reshape(-1, width),
                    np.frombuffer(q_short.as_buffer(), np.float32).reshape(len(state[0]), -1),
                    np.frombuffer(r_vectors.as_buffer(), r_kind).reshape(-1, width),
                    np.frombuffer(r_short.as_buffer(), np.float32).reshape(len(ids), -1), ids, state[1], state[2])
        if state is not None:
            yield result(*state)

    def result(ids, least, nearest):
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(nearest), pa.array(np.rint(least).astype(np.int64))],
                                          names=["qid", "rid", "distance"])

    pairs = q.crossJoin(r.toDF("r_ids", "r_vectors", "r_short"))
    cand = pairs.mapInArrow(best, "qid long, rid long, distance long")
    top = cand.groupBy("qid").agg(F.min(F.struct("distance", "rid")).alias("b"))
    return top.select(F.col("qid").alias(q_id), F.col("b.rid").alias(r_id), F.col("b.distance").alias("distance"))


def lsh_signatures(
    df: DataFrame, id_col: str, vec_col: str, width: int, bucket: float, k: int, tables: int, seed: int = 17,
    basis: tuple[np.ndarray, np.ndarray] | None = None,
) -> DataFrame:
    """Euclidean LSH: per table, ``k`` concatenated bucketed random projections floor((a.x + b) / w).

    Returns ``(id, table, sig)`` rows, one per table, where ``sig`` is the
    table's k bucket numbers. With a ``basis`` (``search_basis``) the rows also
    hold their short vector as bytes in ``short``.
    """
    spark = df.sparkSession
    ship_package(spark)
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(width, k * tables))
    b = rng.uniform(0, bucket, size=k * tables)
    bc = spark.sparkContext.broadcast((a, b, basis))
    src = df.select(F.col(id_col).alias("id"), vec_col)

    def sig(batches, _bc=bc):
        aa, bb, main = _bc.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = to_matrix(rb.column(vec_col), width)
            h = np.floor((x @ aa + bb) / bucket).astype(np.int64).reshape(len(x), tables, k)
            ids = np.repeat(rb.column("id").to_numpy(), tables)
            tab = np.tile(np.arange(tables, dtype=np.int32), len(x))
            flat = h.reshape(-1, k)
            offsets = pa.array(np.arange(0, (len(flat) + 1) * k, k, dtype=np.int32))
            columns = [pa.array(ids), pa.array(tab), pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))]
            if main is not None:
                short = pa.array([row.tobytes() for row in short_vectors(x, main)], pa.binary())
                columns.append(short.take(pa.array(np.repeat(np.arange(len(x)), tables))))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "tbl", "sig", "short"][: len(columns)])

    return src.mapInArrow(sig, "id long, tbl int, sig array<long>" + (", short binary" if basis else ""))
