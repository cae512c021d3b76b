"""Near-duplicate texts by a chosen-path join of their word shingles.

A text is the set of its runs of five words, and two texts are linked if the
Jaccard similarity of their sets is at least the threshold. Candidates come
from chosen paths: every set samples a few of its shingles with a hash that all
sets share, so similar sets sample common ones and meet in the bucket of that
shingle. A bucket that is still too large is split again by further sampled
shingles. Small buckets are compared pair by pair. Sets that stay together on
the last level share several random shingles; all such buckets with the same
first set form a crowd, whose sets are compared in blocks within tasks, so that
thousands of near copies never become millions of rows. The process is repeated
with new samples until the chance to miss a pair falls below the target. Every
link is checked on the whole sets.

Texts with equal sets count as one set, so copies never meet each other.
Linked sets form classes, found by passing the smallest label along the links.
"""

from __future__ import annotations

from functools import partial
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.crowds import crowd_links
from convframe.llm.phrase_index import split_words
from convframe.llm.textops import (WordHashes, arrow_schema, documents, keeping_columns, list_array, map_batches, mix,
                                   saved)

#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 16
#: Times a large bucket is split.
LEVELS = 3


def shingles(text: str | None, hashes: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word runs; a shorter text is one run."""
    words = hashes.of(split_words(text))
    n = len(words) - width + 1
    if n < 1:
        words, n = np.r_[words, np.zeros(1 - n, np.uint64)] if len(words) else words, min(len(words), 1)
    runs = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        runs = mix(runs + words[i : i + n] + np.uint64(i))
    return np.unique(runs)


def runs_for(threshold: float, recall: float) -> int:
    """Repetitions after which a pair at the threshold has met on the last level with probability ``recall``.

    A set keeps 1 / threshold shingles per level on average. A pair shares the
    least when one set contains the other: then one shingle per level is left in
    common on average, so each level is one step of a critical branching process.
    """
    shared = 1.0
    lost = 0.0
    for _ in range(LEVELS):
        lost = exp(-shared * (1 - lost))
    return ceil(log(1 - recall) / log(lost))


def chosen_paths(items: np.ndarray, runs: int, threshold: float) -> list[np.ndarray]:
    """The paths of the set on each level."""
    limit = np.uint64(min(2.0**64 - 2048, 2.0**64 / (threshold * len(items))))
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64))
    levels = []
    for _ in range(LEVELS):
        drawn = mix(paths[:, None] ^ items)
        parent, item = np.nonzero(drawn <= limit)
        # The draw itself names the path: it depends on the parent path and the shingle.
        paths = mix(drawn[parent, item])
        levels.append(paths)
    return levels


def text_sets(docs: DataFrame, id_col: str, text_col: str, runs: int, threshold: float) -> DataFrame:
    """Per row: its id, a hash of the row, a hash of its shingle set and the chosen paths."""
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("row", T.LongType()),
              T.StructField("set", T.LongType()), T.StructField("size", T.IntegerType())]
    fields += [T.StructField(f"paths{k}", T.ArrayType(T.LongType())) for k in range(LEVELS)]
    hashes = WordHashes()

    def measure(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, hashes) for t in batch.column(2).to_pylist()]
        empty = [np.empty(0, np.uint64)] * LEVELS
        paths = [chosen_paths(s, runs, threshold) if len(s) else empty for s in sets]
        out = {id_col: batch.column(0), "row": batch.column(1), "size": [len(s) for s in sets],
               "set": [set_key(s) for s in sets]}
        for k in range(LEVELS):
            out[f"paths{k}"] = list_array([p[k].view(np.int64) for p in paths], pa.int64())
        return out

    return map_batches(docs.select(id_col, F.xxhash64(id_col, text_col).alias("row"), text_col), measure, fields)


def set_key(items: np.ndarray) -> int | None:
    """One 64-bit hash of a sorted set; none for a text without words."""
    return int(mix(np.array([mix(items + np.arange(len(items), dtype=np.uint64)).sum()], np.uint64)).view(np.int64)[0]) if len(items) else None


def _step(level: Column, path: Column) -> Column:
    return F.struct(level.alias("level"), path.alias("path"))


def _candidates(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b), a < b, of sets that met in a small bucket, and the members (crowd, set, size) of crowds."""
    members = sets.where("set is not null").groupBy("set").agg(
        F.first("size").alias("size"), *[F.first(f"paths{k}").alias(f"paths{k}") for k in range(LEVELS)])
    steps = F.flatten(F.array(*[F.transform(f"paths{k}", partial(_step, F.lit(k))) for k in range(LEVELS)]))
    visits = saved(members.select("set", "size", F.explode(steps).alias("step")).select("set", "size", "step.*"), "paths")
    buckets = saved(visits.groupBy("path").agg(F.count("*").alias("n"), F.min("set").alias("first")).where("n > 1"),
                    "buckets")
    met = saved(visits.join(buckets, "path"), "met")
    # A small bucket also covers the buckets that it was split into; those add no pairs.
    small = met.where(F.col("n") <= SMALL_BUCKET)
    left, right = (small.select("path", F.col("set").alias(s), F.col("size").alias(f"size_{s}")) for s in "ab")
    fits = F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
    pairs = left.join(right, "path").where((F.col("a") < F.col("b")) & fits).select("a", "b")
    crowded = met.where((F.col("n") > SMALL_BUCKET) & (F.col("level") == LEVELS - 1))
    return pairs.distinct(), crowded.select(F.col("first").alias("crowd"), "set", "size").distinct()


def _key_bits(keys: DataFrame) -> np.ndarray:
    """A bit for each of 2**27 ranges of the hash space, set where ``keys`` has a value: 16 MB at any scale."""
    fields = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("bits", T.BinaryType())])
    arrow = arrow_schema(fields)

    def pack(rows: pa.Table) -> pa.Table:
        own = np.zeros(1 << 15, bool)
        own[rows.column("bit").to_numpy()] = True
        return pa.table([[rows.column("chunk")[0].as_py()], [np.packbits(own).tobytes()]], schema=arrow)

    place = F.shiftrightunsigned("set", 37)
    bits = keys.select(F.shiftright(place, 15).alias("chunk"), place.bitwiseAND((1 << 15) - 1).alias("bit")).distinct()
    found = np.zeros((1 << 12, 1 << 12), np.uint8)
    for row in bits.groupBy("chunk").applyInArrow(pack, fields).toLocalIterator():
        found[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _set_items(docs: DataFrame, text_col: str, wanted: np.ndarray) -> DataFrame:
    """(set, items): the shingles of each text whose set's bit is wanted, as 32-bit hashes."""
    fields = [T.StructField("set", T.LongType()), T.StructField("items", T.ArrayType(T.IntegerType()))]
    hashes, bits = WordHashes(), docs.sparkSession.sparkContext.broadcast(wanted)

    def measure(batch: pa.RecordBatch) -> dict:
        keys, sets = [], []
        for text in batch.column(0).to_pylist():
            items = shingles(text, hashes)
            if len(items):
                place = (key := set_key(items)) % 2**64 >> 37
                if bits.value[place >> 3] >> (7 - place % 8) & 1:
                    keys.append(key)
                    sets.append((items >> np.uint64(32)).astype(np.uint32).view(np.int32))
        return {"set": keys, "items": list_array(sets, pa.int32())}

    return map_batches(docs.select(text_col), measure, fields)


def similar_sets(docs: DataFrame, sets: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """(set, near, n_links): links to other sets, and one that connects them.

    A set has a row for each link found in small buckets, and one for all its
    links found together within a block of a crowd.
    """
    pairs, members = _candidates(sets, threshold)
    pairs, members = saved(pairs, "candidates"), saved(members, "crowds")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).union(members.select("set")).distinct()
    items = _set_items(docs, text_col, _key_bits(wanted)).join(wanted, "set", "left_semi").groupBy("set").agg(F.first("items").alias("items"))
    items = saved(items, "items")
    # Sets of one crowd are compared there.
    one, other = (members.select(F.col("set").alias(s), "crowd") for s in "ab")
    apart = pairs.join(pairs.join(one, "a").join(other, ["b", "crowd"]).select("a", "b"), ["a", "b"], "left_anti")
    one, other = (items.select(F.col("set").alias(s), F.col("items").alias(f"items_{s}")) for s in "ab")
    both = apart.join(other, "b").join(one, "a")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    jaccard = shared / (F.size("items_a") + F.size("items_b") - shared)
    links = saved(both.where(jaccard >= threshold).select("a", "b"), "links")
    single = links.union(links.select("b", "a")).toDF("set", "near").withColumn("n_links", F.lit(1).cast("long"))
    return saved(single.union(crowd_links(members, items, threshold)), "all-links")


def connected_classes(links: DataFrame) -> DataFrame:
    """(set, root): the smallest set that each linked set is connected to.

    Each round hands every set the smallest label among its neighbours, then
    the label of that label, so long chains shrink by half at least.
    """
    edges = links.select("set", "near").where("set != near")
    edges = saved(edges.union(edges.select("near", "set")).distinct(), "edges")
    labels = saved(edges.groupBy("set").agg(F.least(F.col("set"), F.min("near")).alias("root")), "labels")
    while True:
        heard = edges.join(labels.select(F.col("set").alias("near"), "root"), "near").groupBy("set").agg(
            F.min("root").alias("heard"))
        lower = labels.join(heard, "set").select("set", F.col("root").alias("old"), F.least("root", "heard").alias("mid"))
        jump = labels.select(F.col("set").alias("mid"), F.col("root").alias("next"))
        moved = saved(lower.join(jump, "mid").select("set", "old", F.least("mid", "next").alias("root")), "labels")
        labels = moved.select("set", "root")
        if moved.where("root != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``row`` (a hash of id and text), ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest id of the class, ``n_copies`` the other rows
    with the same shingles, ``n_links`` the links to different sets of shingles.
    A text without words links to nothing and its class is its own id. Null ids
    take part; the class of null ids alone is null. Other columns are not carried.
    """
    sets = saved(text_sets(docs, id_col, text_col, runs_for(threshold, recall), threshold), "sets")
    links = similar_sets(docs, sets, text_col, threshold)
    roots = connected_classes(links)
    degree = links.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    own = sets.where("set is not null").groupBy("set").agg(F.min(id_col).alias("least"), F.count("*").alias("n_rows"))
    known = own.join(roots, "set", "left").join(degree, "set", "left").withColumn("root", F.coalesce("root", "set"))
    known = saved(known, "known")
    classes = known.groupBy("root").agg(F.min("least").alias("class_id"))
    known = known.join(classes, "root").select("set", "class_id", (F.col("n_rows") - 1).alias("n_copies"),
                                               F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sets.select(id_col, "row", "set").join(known, "set", "left").select(
        id_col, "row", F.when(F.col("set").isNull(), F.col(id_col)).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col("set").isNotNull().alias("has_words"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class: the one with the smallest id. All columns stay.

    Rows that repeat both id and text become one. Texts without words stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("has_words")
    row = F.struct(F.col(id_col).alias("id"), F.col("row"))
    first = found.groupBy("class_id").agg(F.min(row).alias("_row"))
    spare = found.select(row.alias("_row")).distinct().join(first, "_row", "left_anti")

    def thin(own: DataFrame) -> DataFrame:
        marked = own.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row")))
        return marked.join(spare, "_row", "left_anti").dropDuplicates(["_row"])

    return keeping_columns(docs, thin, ["_row"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class and its links."""
    return near_duplicates(documents(spark, data_dir)).select("doc_id", "class_id", "n_copies", "n_links")
