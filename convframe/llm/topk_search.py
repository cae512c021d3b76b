"""Exact search for the largest inner products by reading sorted lists, without random access.

Vectors are stored in blocks; a block holds one list per dimension with its rows
sorted by their value there. For a query, dimensions with a positive weight are
read from their largest value down and those with a negative weight from their
smallest value up. What has been read so far bounds every row's score: an unread
value lies between the place where reading stands and the far end of its list. A
query stops reading once all rows but a few have an upper bound below its k-th best
lower bound; the scores of the few are then resolved exactly. All queries of a slice
read a block's lists together, so that bounds come from matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import arrow_schema, map_batches, saved
from convframe.llm.whitening import usable_vectors
from convframe.operators.vectors import to_matrix
from convframe.session import ship_package
from convframe.sources.tables import table_path

#: Rows of a block; places in its lists fit 16 bits.
BLOCK_ROWS = 8192
#: Queries that read a block together, and those whose bounds are held at a time.
SLICE_ROWS = 4096
BOUND_ROWS = 256
#: Shares of each list that have been read when bounds are compared.
DEPTHS = (0.5, 0.75, 1.0)
#: Larger entries could bring scores that don't fit 64 bits.
LARGEST = 2.0**20
RESULT = "query_id long, rank int, {} long, score long"


def sorted_lists(vectors: DataFrame, id_col: str, vec_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of integer vectors as lists sorted by value, one per dimension.

    Columns: ids, places (rows in list order, dimension after dimension) and
    values (in the same order).
    """
    schema = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("places", T.BinaryType()),
                           T.StructField("values", T.BinaryType())])
    arrow = arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            x = to_matrix(rows.column(1), len(rows.column(1)[0]), np.int64)
            places = np.argsort(x, axis=0, kind="stable")
            values = np.take_along_axis(x, places, 0)
            small = np.result_type(np.min_scalar_type(int(x.min())), np.min_scalar_type(int(x.max())), np.int8)
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (
                rows.column(0).to_numpy(), places.T.astype(np.uint16), values.T.astype(small))], schema=arrow)

        for batch in batches:
            kept.append(batch)
            while sum(b.num_rows for b in kept) >= block_rows:
                rows = pa.Table.from_batches(kept)
                yield block(rows.slice(0, block_rows))
                kept = rows.slice(block_rows).to_batches()
        if any(b.num_rows for b in kept):
            yield block(pa.Table.from_batches(kept))

    return vectors.select(F.col(id_col).cast("long"), vec_col).mapInArrow(cut, schema)


class ListReader:
    """What has been read of a block's lists from one end, as bounds of every value."""

    def __init__(self, places: np.ndarray, values: np.ndarray, from_top: bool) -> None:
        self.places, self.values = (places[:, ::-1], values[:, ::-1]) if from_top else (places, values)
        self.read = np.zeros(values.shape, bool)
        self.known = np.zeros(values.shape)
        self.depth = 0

    def advance(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Read on to ``depth``; bounds of each value on this side and on the far side, by dimension and row."""
        new = self.places[:, self.depth : depth]
        np.put_along_axis(self.read, new, True, 1)
        np.put_along_axis(self.known, new, self.values[:, self.depth : depth], 1)
        self.depth = depth
        reached, end = self.values[:, depth - 1 : depth], self.values[:, -1:]
        return np.where(self.read, self.known, reached), np.where(self.read, self.known, end)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, places: np.ndarray, values: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's ``k`` best rows of a block, its own id left out, ties to smaller ids."""
    up, down = ListReader(places, values, True), ListReader(places, values, False)
    plus, minus = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    # Rounding can't push a row out of the race.
    slack = 1e-12 * np.abs(queries).astype(float).sum(1) * max(1.0, float(np.abs(values.astype(float)).max()))
    n, enough = len(ids), max(8 * k, 64)
    racing, found = np.arange(len(queries)), []
    for share in DEPTHS:
        depth = max(1, int(np.ceil(share * n)))
        (high, high_end), (low, low_end) = up.advance(depth), down.advance(depth)
        going_on = [racing[:0]]
        for start in range(0, len(racing), BOUND_ROWS):
            some = racing[start : start + BOUND_ROWS]
            other = ids != query_ids[some, None]
            least = np.where(other, plus[some] @ high_end + minus[some] @ low_end, -np.inf)
            bar = np.partition(least, n - k, 1)[:, n - k] if n > k else np.full(len(some), -np.inf)
            alive = (plus[some] @ high + minus[some] @ low >= (bar - 2 * slack[some])[:, None]) & other
            # At the full depth nothing is left to read, so all that are still in the race get settled.
            done = (alive.sum(1) <= enough) | (depth == n)
            row, column = np.nonzero(alive[done])
            found.append((some[done][row], column))
            going_on.append(some[~done])
        racing = np.concatenate(going_on)
        if not len(racing):
            break
    query, column = (np.concatenate(part) for part in zip(*found, strict=True))
    x = np.empty(values.shape, np.int64)
    np.put_along_axis(x, places, values, 1)
    score = np.empty(len(query), np.int64)
    for start in range(0, len(query), 65536):
        part = slice(start, start + 65536)
        score[part] = np.einsum("ij,ij->i", queries[query[part]], x.T[column[part]])
    order = np.lexsort((ids[column], -score, query))
    query, column, score = query[order], column[order], score[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query_ids[query[best]], ids[column[best]], score[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of every query with all ``vectors``: query_id, rank, vec_id, score.

    Both tables hold integer vectors of one length whose products fit 64 bits.
    Rows with the query's own id are left out, equal scores go to the smaller id,
    repeated rows are ranked each, and fewer vectors give fewer ranks. Of query
    rows with one id the smallest vector is searched. Rows without an id take no
    part. Slices of queries meet blocks of vectors by key, so both tables may be
    of any size.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    blocks = saved(sorted_lists(vectors.where(F.col(id_col).isNotNull()), id_col, vec_col).withColumn(
        "block", F.monotonically_increasing_id()), "sorted-lists")
    asked = queries.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(vec_col).alias(vec_col))
    packed = [T.StructField("ids", T.BinaryType()), T.StructField("vectors", T.BinaryType())]

    def pack(batch: pa.RecordBatch) -> dict:
        ids, x = batch.column(0).to_numpy(), to_matrix(batch.column(1), len(batch.column(1)[0]), np.int64)
        starts = range(0, len(ids), SLICE_ROWS)
        return {"ids": [ids[i : i + SLICE_ROWS].tobytes() for i in starts],
                "vectors": [x[i : i + SLICE_ROWS].tobytes() for i in starts]}

    slices = saved(map_batches(asked.select(F.col(id_col).cast("long"), vec_col), pack, packed).withColumn(
        "slice", F.monotonically_increasing_id()), "query-slices")
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", id_col, "score")])
    arrow = arrow_schema(schema)

    def search(asked: pa.Table, lists: pa.Table) -> pa.Table:
        found = []
        for block in lists.select(["ids", "places", "values"]).to_pylist():
            ids = np.frombuffer(block["ids"], np.int64)
            places = np.frombuffer(block["places"], np.uint16).reshape(-1, len(ids)).astype(np.int64)
            values = np.frombuffer(block["values"], f"i{len(block['values']) // places.size}").reshape(places.shape)
            for own in asked.select(["ids", "vectors"]).to_pylist():
                query_ids = np.frombuffer(own["ids"], np.int64)
                wanted = np.frombuffer(own["vectors"], np.int64).reshape(len(query_ids), -1)
                found.append(pa.table(list(search_block(query_ids, wanted, ids, places, values, k)), schema=arrow))
        return pa.concat_tables([arrow.empty_table(), *found])

    # Every slice meets every block once: both are dealt over a grid, so that a task's share stays small.
    n_slices, n_blocks = slices.count(), blocks.count()
    if not n_slices or not n_blocks:
        return spark.createDataFrame([], RESULT.format(id_col))

    def cell(name: str, count: int, other: str, others: int) -> list:
        return [F.pmod(F.xxhash64(name), F.lit(count)).alias(name),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)]

    grid = slices.select("ids", "vectors", *cell("slice", n_slices, "block", n_blocks)).groupBy("slice", "block").cogroup(
        blocks.select("ids", "places", "values", *cell("block", n_blocks, "slice", n_slices)).groupBy("slice", "block"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    best = grid.applyInArrow(search, schema).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", F.col("rank").cast("int"), id_col, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of ``embeddings`` that score highest with each whose id is divisible by 50, in steps of 1/256.

    Vectors that are null or hold null or non-finite entries take no part.
    """
    table = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "embedding", LARGEST)
    steps = F.transform("embedding", lambda c: F.floor(256 * c.cast("double")).cast("long"))
    vectors = saved(table.select("vec_id", steps.alias("vector")), "embedding-steps")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
