"""Quality filter learned as a decision list of threshold rules.

Each document is reduced to a few statistics. From labelled documents,
sequential covering learns one rule at a time: a rule grows by the threshold
condition with the best gain until it covers no good document of the growing
half, is then pruned back to the prefix that does best on the held-back half,
and the documents it covers are set aside before the next rule is learned. The
result reads as a list of conditions in order and is applied as one conditional
expression of Spark columns.

Words that mark rejected documents are learned too. Each document names a word
once, with the word before its first occurrence, and equal pairs count once: a
long text on one subject counts no more than a short one, and a text that was
copied a thousand times counts like a single copy. Where a language builds such
words from one stem, the stem is learned in place of its many forms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.phrase_index import split_words
from convframe.llm.textops import documents, keeping_columns, map_batches, saved
from convframe.sources.tables import table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Labelled documents that rules and words are learned from, at most; chosen by a hash of the id.
MAX_LABELLED = 20_000
#: Characters of a stem.
STEM = range(3, 9)
#: Marker words kept, at most, strongest first.
MAX_MARKERS = 1_000

_BLANKS = " \t\n\v\f\r"
_NOT_CAPITAL = bytes(c for c in range(256) if not 65 <= c <= 90)


class Marked(dict):
    """Whether a word is a marker or begins with a marked stem (``stem*``), kept for words seen before."""

    LIMIT = 500_000

    def __init__(self, markers: frozenset[str]) -> None:
        super().__init__()
        self.markers = markers

    def __missing__(self, word: bytes) -> bool:
        text = word.decode("utf-8", "replace")
        found = text in self.markers or any(text[:n] + "*" in self.markers for n in STEM if n < len(text))
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = found
        return found


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or at most) ``value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.feature) > self.value if self.above else F.col(self.feature) <= self.value

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.value if self.above else values <= self.value


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more, the first included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    found = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
    if not len(found):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[order[found]] += 1
    edges[width:] -= edges[: len(edges) - width].copy() if width < len(edges) else 0
    return int((np.cumsum(edges)[: len(words)] > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of one text; a null text has no words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    doubled = 0
    for line in text.split("\n"):
        if line.strip(_BLANKS):
            doubled += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, "#*$%&|<>")), doubled,
            repeated_words(words))


def with_statistics(docs: DataFrame, markers: frozenset[str], text_col: str = "text",
                    keep_text: bool = True) -> DataFrame:
    """``docs`` with ``COUNTS``, ``n_upper`` (capitals A-Z) and ``n_markers`` (marker words) added.

    Columns of these names in ``docs`` are replaced. All rows stay.
    """
    names = [*COUNTS, "n_upper", "n_markers"]
    kept = [c for c in docs.columns if c not in names]
    fields = [docs.schema[c] for c in kept if keep_text or c != text_col]
    fields += [T.StructField(n, T.LongType()) for n in names]
    words = docs.sparkSession.sparkContext.broadcast(markers)

    def measure(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(kept, batch.columns, strict=True))
        marked, rows = Marked(words.value).__getitem__, []
        for text in columns[text_col].to_pylist():
            upper = len((text or "").encode("utf-8", "surrogatepass").translate(None, _NOT_CAPITAL))
            rows.append((*text_counts(text), upper, sum(map(marked, split_words(text)))))
        return columns | {n: list(v) for n, v in zip(names, zip(*rows, strict=True), strict=True)}

    return map_batches(docs.select(*kept), measure, fields)


def with_features(counts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Shares per word or character that rules may use, and their names."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    features = {
        "_words": F.col("n_words").cast("double"), "_word_length": F.col("word_chars") / words,
        "_symbols": F.col("n_symbols") / words, "_dup_lines": F.col("n_dup_lines") / words,
        "_repeats": F.col("n_repeat_words") / words, "_upper": F.col("n_upper") / chars,
        "_markers": F.col("n_markers").cast("double"),
    }
    return counts.withColumns(features), list(features)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """(text, bad) of at most ``max_rows`` labelled documents; bad means low quality or toxic."""
    bad = (F.coalesce(F.col("quality"), F.lit(1)) == 0) | (F.coalesce(F.col("toxic"), F.lit(0)) == 1)
    chosen = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(bad).alias("bad")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    ids = docs.select("doc_id", "text").where("doc_id is not null")
    # Repeated ids keep one text each, so a repeated row can't outgrow the sample.
    rows = ids.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("bad").alias("bad"))
    return saved(rows, "labelled").select("text", "bad")


def marker_words(sample: DataFrame, least: float = 15.0, share: float = 0.9, support: float = 0.03,
                 max_words: int = MAX_MARKERS) -> frozenset[str]:
    """Words, and stems of longer words as ``stem*``, that occur almost only in bad documents.

    ``least`` is the log-likelihood gain over the overall share of bad
    documents that a word needs, ``share`` its own share of bad ones and
    ``support`` the share of all bad documents that hold it.
    """
    fields = [T.StructField("word", T.BinaryType()), T.StructField("before", T.BinaryType()),
              T.StructField("bad", T.BooleanType())]

    def pairs(batch: pa.RecordBatch) -> dict:
        found = set()
        for text, bad in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = split_words(text)
            first = dict(zip(words[:0:-1], words[-2::-1], strict=True))
            found.update((word, before, bad) for word, before in first.items())
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return {f.name: list(c) for f, c in zip(fields, columns, strict=True)}

    # Word pairs take many times the bytes of their text, so few texts are taken apart at once.
    seen = map_batches(sample, pairs, fields, slice_bytes=1 << 20).distinct().groupBy("word").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
    seen = saved(seen.withColumn("word", F.decode("word", "UTF-8")), "markers")
    n, k = seen.agg(F.sum("n"), F.sum("k")).first()
    n_bad = sample.where("bad").count()
    if not k or k == n:
        return frozenset()
    a, b = F.col("k"), F.col("n") - F.col("k")
    gain = a * F.log(a / F.col("n") / (k / n)) + F.when(b > 0, b * F.log(b / F.col("n") / (1 - k / n))).otherwise(0.0)
    stems = seen.select(F.explode(F.array(*[
        F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM])).alias("word"), "n", "k")
    seen = seen.union(stems.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k")))
    rows = seen.where((a >= share * F.col("n")) & (a >= support * n_bad)).withColumn("gain", gain).where(F.col("gain") >= least)
    return frozenset(r.word for r in rows.orderBy(F.desc("gain"), "word").limit(max_words).collect())


def _conditions(values: np.ndarray, names: list[str]) -> list[tuple[Condition, np.ndarray]]:
    """Candidate thresholds of each feature with the rows they cover."""
    found = []
    for i, name in enumerate(names):
        cuts = np.unique(np.quantile(values[:, i], np.linspace(0, 1, 65)[:-1], method="lower"))
        found += [(c, c.holds(values[:, i])) for v in cuts for c in (Condition(name, True, float(v)),
                                                                     Condition(name, False, float(v)))]
    return found


def learn_rules(values: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9,
                max_conditions: int = 4) -> list[tuple[Condition, ...]]:
    """Ordered rules for bad rows, by sequential covering.

    A rule is kept if at least ``precision`` of the held-back rows that it
    covers are bad; rows covered by a rule that fails are set aside all the same.
    """
    rules: list[tuple[Condition, ...]] = []
    if not len(bad):
        return rules
    held = np.arange(len(bad)) % 3 == 2
    options = _conditions(values, names)
    left = np.ones(len(bad), bool)
    while (left & bad & ~held).any():
        grow, covers = left & ~held, [left]
        rule: list[Condition] = []
        while len(rule) < max_conditions and (grow & ~bad).any():
            p, n = (grow & bad).sum(), grow.sum()
            best, gain = None, 1e-9
            for option in options:
                q, m = (grow & option[1] & bad).sum(), (grow & option[1]).sum()
                if q and (g := q * (log(q / m) - log(p / n))) > gain:
                    best, gain = option, g
            if best is None:
                break
            rule.append(best[0])
            grow = grow & best[1]
            covers.append(covers[-1] & best[1])
        # Pruning keeps the shortest prefix with the best share of bad minus good held-back rows.
        worth = [((c & held & bad).sum() - (c & held & ~bad).sum()) / max(1, (c & held).sum()) for c in covers[1:]]
        if not rule:
            break
        size = int(np.argmax(worth)) + 1
        if worth[size - 1] >= 2 * precision - 1:
            rules.append(tuple(rule[:size]))
        else:
            size = len(rule)
        left &= ~covers[size]
    return rules


def rule_column(rules: list[tuple[Condition, ...]]) -> Column:
    """The number of the first rule that holds, from 1, or 0; one ordered conditional expression."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(and_, (c.column() for c in rule)), F.lit(number)).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, keep_text: bool = True, **options) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``rule`` (0: none) and ``kept``.

    ``labels`` has doc_id, quality and toxic (1: yes) for some documents; null
    labels count as good. A text of under ten words, or with over a fifth of
    its words in repeated windows, fails whatever the rules say. Without usable
    labels no rule is learned. Null texts have no words and fail. Every row is
    judged, repeated ones too.
    """
    sample = labelled_sample(docs, labels)
    markers = marker_words(sample)
    known, names = with_features(with_statistics(sample, markers, keep_text=False))
    # Sorted, so that the rules don't depend on the order in which tasks end.
    rows = np.array(sorted(tuple(r) for r in known.select(*names, "bad").collect()), float)
    rows = rows.reshape(-1, len(names) + 1)
    rules = learn_rules(rows[:, :-1], rows[:, -1] == 1, names, **options)
    judged, names = with_features(with_statistics(docs, markers, keep_text=keep_text))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("rule", rule_column(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0)).drop(*names, "n_upper", "n_markers")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps; all columns stay."""
    added = (*COUNTS, "n_upper", "n_markers", "base_failed", "rule", "kept")
    return keeping_columns(docs, lambda own: judge_quality(own, labels, **options).where("kept"), added)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the learned rules keep it."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    judged = judge_quality(documents(spark, data_dir).select("doc_id", "text"), labels, keep_text=False)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
