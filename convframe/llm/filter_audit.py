"""What every order of a set of document filters removes, read off decision diagrams.

Each document fails some of the filters. Documents are first counted by part and
set of failed filters, so whatever the table's size a part has at most one row per
such set. From these counts a diagram is built for each part: its levels are the
filters in one order, a node's two branches lead to the documents that pass and
fail its filter, and its leaves hold the counts. The branch that passes everything
tells what is left after each filter. Other orders come from swapping two
neighbouring levels, which rebuilds only the nodes of the upper one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import factorial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import arrow_schema, documents
from convframe.session import ship_package
from convframe.sources.tables import table_path

#: All orders of more filters than this would be too many to list.
MAX_FILTERS = 8


class Diagram:
    """Counts of documents by failed filters, as a diagram whose levels can be swapped.

    A node is a list of its passing branch, its failing branch and the total
    below it; a leaf is a vector of counts and an empty branch is None.
    """

    def __init__(self, counts: dict[int, np.ndarray], n_filters: int) -> None:
        self.order = list(range(n_filters))
        self.levels: list[list[list]] = [[] for _ in self.order]
        self.zero = np.zeros_like(next(iter(counts.values())))
        self.root = self._build(counts, 0)

    def _build(self, counts: dict[int, np.ndarray], level: int):
        if not counts:
            return None
        if level == len(self.order):
            return sum(counts.values())
        passed = self._build({m: c for m, c in counts.items() if not m >> level & 1}, level + 1)
        failed = self._build({m: c for m, c in counts.items() if m >> level & 1}, level + 1)
        return self._node(level, passed, failed)

    def _node(self, level: int, passed, failed):
        if passed is None and failed is None:
            return None
        node = [passed, failed, self.total(passed) + self.total(failed)]
        self.levels[level].append(node)
        return node

    def total(self, branch) -> np.ndarray:
        if branch is None:
            return self.zero
        return branch[2] if isinstance(branch, list) else branch

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it.

        Nodes of the upper level stay in place, so nothing above them changes.
        """
        self.levels[level + 1] = []
        for node in self.levels[level]:
            (pp, pf), (fp, ff) = (branch[:2] if branch else (None, None) for branch in node[:2])
            node[0] = self._node(level + 1, pp, fp)
            node[1] = self._node(level + 1, pf, ff)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(filter, kept, removed) of each level on the branch that passes all filters so far."""
        branch = self.root
        for name in self.order:
            passed, failed = branch[:2] if branch else (None, None)
            yield name, self.total(passed), self.total(failed)
            branch = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, one after another, to pass through every order of ``n`` levels once."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), False
    while True:
        # The last level travels through all places between two swaps of the others.
        yield from range(n - 1) if down else range(n - 2, -1, -1)
        down = not down
        step = next(inner, None)
        if step is None:
            return
        yield step + (1 if down else 0)


def failure_counts(docs: DataFrame, failures: dict[str, Column], part: Column, tallies: dict[str, Column],
                   copies_of: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """Documents by ``part`` and set of failed filters: part, failed (bit i: filter i), n and a count per tally.

    With ``copies_of``, one more filter stands last: it fails every row whose
    value equals that of a row with a smaller id. Of rows that share the
    smallest id one passes; rows without an id come last. Conditions and
    tallies that are null count as false.
    """
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())]
    flags = {f"_t{i}": F.coalesce(c, F.lit(False)) for i, c in enumerate(tallies.values())}
    rows = docs.select(part.alias("part"), reduce(add, bits, F.lit(0)).alias("failed"), F.col(id_col).alias("_id"),
                       *[c.alias(n) for n, c in flags.items()], *([copies_of.alias("_value")] if copies_of is not None else []))
    keys = ["part", "failed", *flags]
    if copies_of is None:
        counted = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    else:
        # Copies are counted before they meet, so a value that many rows share brings few rows to one task.
        groups = rows.groupBy("_value", *keys).agg(F.count("*").alias("_n"), F.min("_id").alias("_id"))
        first = F.row_number().over(Window.partitionBy("_value").orderBy(F.asc_nulls_last("_id"), *keys)) == 1
        one = F.when(first, 1).otherwise(0)
        copy = 1 << len(failures)
        counted = groups.withColumn("_one", one).select(
            "part", *flags, F.explode(F.array(
                F.struct(F.col("failed"), F.col("_one").cast("long").alias("n")),
                F.struct((F.col("failed") + copy).alias("failed"), (F.col("_n") - F.col("_one")).alias("n")))).alias("_c"),
        ).select("part", *flags, "_c.*").where("n > 0")
    sums = [F.sum(F.when(F.col(f), F.col("n")).otherwise(0)).alias(name) for f, name in zip(flags, tallies, strict=True)]
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), *sums)


def audit_orders(counts: DataFrame, names: str, tallies: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``names`` gives each filter one letter. Columns: part, filter_order, step
    (from 1), kept (after the step), removed (by it), redundant (fail its filter
    but went earlier), unique_fails (fail no other filter), ``<tally>_lost``
    (removed here) and shapley (removed by its filter, summed over all orders).
    Without documents there are no rows.
    """
    n_filters = len(names)
    if not 1 <= n_filters <= MAX_FILTERS:
        raise ValueError(f"from 1 to {MAX_FILTERS} filters can be audited, not {n_filters}")
    ship_package(counts.sparkSession)
    long = [*("kept removed redundant unique_fails".split()), *(f"{t}_lost" for t in tallies), "shapley"]
    schema = T.StructType([
        counts.schema["part"], T.StructField("filter_order", T.StringType()), T.StructField("step", T.IntegerType()),
        *(T.StructField(name, T.LongType()) for name in long)])
    arrow = arrow_schema(schema)

    def audit(table: pa.Table) -> pa.Table:
        vectors = np.stack([table.column(c).to_numpy() for c in ("n", *tallies)], 1)
        by_failed = dict(zip(table.column("failed").to_pylist(), vectors, strict=True))
        failing = [sum(int(v[0]) for m, v in by_failed.items() if m >> i & 1) for i in range(n_filters)]
        alone = [int(by_failed[1 << i][0]) if 1 << i in by_failed else 0 for i in range(n_filters)]
        diagram, shapley, rows = Diagram(by_failed, n_filters), [0] * n_filters, []
        swaps = neighbour_swaps(n_filters)
        for _ in range(factorial(n_filters)):
            order = "".join(names[i] for i in diagram.order)
            for step, (i, kept, removed) in enumerate(diagram.steps(), 1):
                gone = int(removed[0])
                shapley[i] += gone
                rows.append((i, order, step, int(kept[0]), gone, failing[i] - gone, alone[i], *map(int, removed[1:])))
            if (level := next(swaps, None)) is not None:
                diagram.swap(level)
        columns = list(zip(*rows, strict=True))
        part = pa.array(table.column("part").to_pylist()[:1] * len(rows), arrow[0].type)
        return pa.table([part, *columns[1:], [shapley[i] for i in columns[0]]], schema=arrow)

    return counts.groupBy("part").applyInArrow(audit, schema)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five filters on the documents of each language, in all 120 orders.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals; D: a
    symbol of ``#$%&*|``; E: the text of a document with a smaller id. Null texts
    are empty and a null language is the empty string. ``labels`` tells how many
    good and toxic documents each step loses.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    measured = documents(spark, data_dir).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"),
        capitals.alias("capitals"), F.length(text).alias("length"), text.rlike(r"[#$%&*|]").alias("symbols"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality", "toxic")
    counts = failure_counts(
        measured.join(labels, "doc_id", "left"),
        {"A": F.col("words") < 100, "B": 100 * F.col("different").cast("long") < 80 * F.col("words").cast("long"),
         "C": 100 * F.col("capitals").cast("long") > 10 * F.col("length").cast("long"), "D": F.col("symbols")},
        F.col("part"), {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}, copies_of=F.col("digest"))
    return audit_orders(counts, "ABCDE", ["good", "toxic"])
