"""Shared steps of the text operators: batch functions over text, span digests, written tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from convframe.session import ship_package, work_dir
from convframe.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The table outlives any executor, so later jobs never recompute what led to it,
    and the shuffle files of the write are dropped at its end.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


#: Arrow bytes that a batch function sees at once; what it builds from them is many times larger.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, in parts of at most ``size`` bytes or one row."""
    if batch.num_rows < 2 or batch.nbytes <= size:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), size)
        yield from slices(batch.slice(half), size)


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, pa.Array | list]], fields: list[T.StructField],
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``fn`` to the rows of ``df``, some megabytes at a time; it returns the columns named in ``fields``."""
    ship_package(df.sparkSession)
    schema = T.StructType(fields)
    arrow = arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, slice_bytes)):
            if batch.num_rows:
                columns = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [_as_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def _as_array(values: pa.Array | list, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], added: Iterable[str]) -> DataFrame:
    """The rows that ``step`` leaves of ``docs``, with the columns of ``docs`` alone.

    Columns that are named like one that ``step`` adds or replaces get another name meanwhile.
    """
    own = {name: f"_own_{i}" for i, name in enumerate(docs.columns) if name in set(added)}
    left = step(docs.withColumnsRenamed(own))
    return left.select(*[left[own.get(name, name)].alias(name) for name in docs.columns])


class WordHashes(dict):
    """64-bit hashes of words, the same in every process, kept for words seen before."""

    #: Bytes of words and their entries that are kept at most.
    LIMIT = 64 << 20
    ENTRY = 170

    def __init__(self) -> None:
        super().__init__()
        self.room = self.LIMIT

    def __missing__(self, word: bytes) -> int:
        self.room -= len(word) + self.ENTRY
        if self.room < 0:
            self.clear()
            self.room = self.LIMIT - len(word) - self.ENTRY
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one array per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def span_list(spans: Iterable[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then in the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
