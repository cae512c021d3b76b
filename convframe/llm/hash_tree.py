"""Shards chosen by a weighted hash tree of regions, racks and shards.

A row descends the tree by its key. At every node each child draws a number
from a hash of (key, child), scaled by the child's weight, and the lowest draw
wins, so a child wins a share of the keys equal to its share of the weight. A
child's draw depends on nothing but the key and its own weight: when a subtree
gains weight, keys move only into it, and when it loses weight, only out of it;
choices in all other subtrees stay as they were.

Everything is a DataFrame expression. The slots inside a shard are numbered in
small blocks whose sizes are summed, so no shard has to be sorted as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convframe.llm.textops import documents, saved


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place in the tree and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(n_shards: int = 40, n_regions: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``n_shards`` shards of equal weight dealt over regions and racks."""
    return [
        Shard(i, f"region{i % n_regions}", f"rack{i // n_regions % racks_per_region}") for i in range(n_shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    The new region is the only subtree whose weight changes, so rows move only
    into the new shard. (A shard added to an existing rack would also draw rows
    into its neighbours, as the weight of its whole region grows.)
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def shard_column(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of ``key``. Equal keys, null among them, share a shard."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for s in tree:
        if s.weight > 0:
            for level, path in enumerate((("", s.region), (s.region, f"{s.region}/{s.rack}"),
                                          (f"{s.region}/{s.rack}", str(s.number)))):
                children = levels[level].setdefault(path[0], {})
                children[path[1]] = children.get(path[1], 0.0) + s.weight
    if not levels[0]:
        raise ValueError("the tree has no shard with a positive weight")
    node = F.lit("")
    for children in levels:
        table = F.from_json(
            F.lit(json.dumps({p: [{"id": c, "weight": w} for c, w in sorted(cs.items())] for p, cs in children.items()})),
            "map<string,array<struct<id:string,weight:double>>>")
        draws = F.transform(table[node], lambda c: F.struct(_draw(key, c["id"], c["weight"]).alias("draw"), c["id"].alias("id")))
        node = F.array_min(draws)["id"]
    return node.cast("int")


def _draw(key: Column, child: Column, weight: Column) -> Column:
    """An exponential draw with the child's weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def number_slots(df: DataFrame, group_col: str, out_col: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Rows are written once with the partition they came from; each (group,
    partition) block is numbered on its own and starts where the earlier
    blocks of its group end. Rows whose group is null form one group.
    """
    block = [group_col, "_block"]
    rows = saved(df.withColumn("_block", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()),
                 "slots")
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*block).count().select(
        *block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("_row"))
    # Null groups would not join, so blocks meet by a struct, which is never null.
    key = F.struct(*block)
    rows, offsets = rows.withColumn("_key", key), offsets.select(key.alias("_key"), "_before")
    return (rows.withColumn("_inside", inside).join(offsets, "_key")
            .withColumn(out_col, F.col("_before") + F.col("_inside") - 1)
            .drop("_key", "_block", "_row", "_before", "_inside"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard out of 40, its slot there, and its shard once one more is added.

    Size counts the text's UTF-8 bytes plus 16; a null text counts as empty.
    """
    tree = even_tree(40)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_column(F.col("doc_id"), tree).alias("shard"),
        shard_column(F.col("doc_id"), add_shard(tree)).alias("grown_shard"),
    )
    return number_slots(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
