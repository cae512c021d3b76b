"""Benchmark passages in training text, found with a distributed positional inverted index.

Every Spark task indexes the documents it holds, one Arrow batch at a time: the
index is the sorted list of (term, position) postings of the batch, with
positions running on from document to document. A benchmark item is cut into
windows of ten consecutive words. For each window the posting list of its
rarest term in the index is taken first, shifted by the term's offset in the
window, and intersected with the shifted lists of the other terms from rare to
common. With ``slop`` 0 this leaves exact phrases; a larger ``slop`` lets every
word lie that many places off and gives proximity matches.

Only the benchmark is sent to the workers, in blocks of a fixed number of
words that are searched one after another, so neither table has to fit
anywhere as a whole and the documents are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import documents, keeping_columns, map_batches
from convframe.sources.tables import table_path

#: Letters A-Z become lower case; every other ASCII character that is no digit or letter separates words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Candidate positions held at once while lists are intersected.
_CHUNK = 1 << 20

ADDED = ("n_words", "matches")
MATCH = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
])


def split_words(text: str | None) -> list[bytes]:
    """Words as UTF-8: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """A block of benchmark items as numbered terms and windows."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int) -> None:
        self.terms: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], list[int]] = {}
        self.items = [item for item, _ in items]
        for at, (_, words) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words]
            for i in range(max(1, len(ids) - width + 1)):
                owners = rows.setdefault(tuple(ids[i : i + width]), [])
                if not owners or owners[-1] != at:
                    owners.append(at)
        self.owners = list(rows.values())
        # Windows of one length are searched together; only items shorter than the width have other lengths.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        keys = list(rows)
        for length in {len(k) for k in keys}:
            own = [i for i, k in enumerate(keys) if len(k) == length]
            self.by_length[length] = (np.array(own), np.array([keys[i] for i in own], np.int64))


class PostingIndex:
    """Postings of the known terms in a run of documents, as one sorted array of term * size + position."""

    def __init__(self, ids: np.ndarray, n_terms: int) -> None:
        self.size = len(ids) + 1
        at = np.flatnonzero(ids >= 0)
        self.postings = np.sort(ids[at] * self.size + at)
        self.first = np.searchsorted(self.postings, np.arange(n_terms + 1) * self.size)
        self.counts = np.diff(self.first)

    def search(self, windows: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window row, start position) of every occurrence of the windows."""
        counts = self.counts[windows]
        alive = np.flatnonzero(counts.min(axis=1) > 0)
        order = np.argsort(counts[alive], axis=1, kind="stable")
        sizes = counts[alive, order[:, 0]]
        ends = np.cumsum(sizes)
        # The rarest term's postings of all windows form one long list, taken in chunks.
        for low in range(0, int(ends[-1]) if len(ends) else 0, _CHUNK):
            nth = np.arange(low, min(low + _CHUNK, int(ends[-1])))
            row = np.searchsorted(ends, nth, side="right")
            first = order[row, 0]
            term = windows[alive[row], first]
            start = self.postings[self.first[term] + nth - (ends - sizes)[row]] - term * self.size - first
            for step in range(1, windows.shape[1]):
                offset = order[row, step]
                term = windows[alive[row], offset]
                low_key = term * self.size + np.maximum(start + offset - slop, 0)
                found = np.searchsorted(self.postings, low_key)
                hit = np.append(self.postings, -1)[found]
                keep = (hit >= low_key) & (hit <= term * self.size + start + offset + slop)
                row, start = row[keep], start[keep]
            yield alive[row], start


def _search_batch(texts: list[str | None], phrases: Phrases, slop: int) -> tuple[list[int], list[list[dict]]]:
    """Words per text, and the merged ranges of words that each item's windows cover in it."""
    ids, begins, at = [], [], 0
    get = phrases.terms.get
    for text in texts:
        words = split_words(text)
        begins.append(at)
        ids.append(np.fromiter(map(get, words, repeat(-1)), np.int64, len(words)))
        # A gap wider than any window and slop keeps matches inside one document.
        gap = max(phrases.by_length, default=0) + 2 * slop
        ids.append(np.full(gap, -1))
        at += len(words) + gap
    index = PostingIndex(np.concatenate(ids), len(phrases.terms))
    spans: dict[tuple[int, int], set[tuple[int, int]]] = {}
    starts = np.array(begins)
    for length, (numbers, windows) in phrases.by_length.items():
        for row, start in index.search(windows, slop):
            doc = np.searchsorted(starts, np.maximum(start, 0), side="right") - 1
            for r, d, s in zip(numbers[row].tolist(), doc.tolist(), (start - starts[doc]).tolist(), strict=True):
                for item in phrases.owners[r]:
                    spans.setdefault((d, item), set()).add((max(s, 0), s + length))
    sizes = [len(w) for w in ids[::2]]
    found: list[list[dict]] = [[] for _ in texts]
    for (d, item), ranges in spans.items():
        merged: list[list[int]] = []
        for s, e in sorted(ranges):
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        found[d] += [{"item_id": phrases.items[item], "start": s, "end": min(e, sizes[d])} for s, e in merged]
    return sizes, found


def item_blocks(items: DataFrame, id_col: str, text_col: str, width: int, block_words: int) -> Iterator[Phrases]:
    """The items in blocks of about ``block_words`` words; at most one block is held at a time."""
    block, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = split_words(text)
        if words:
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield Phrases(block, width)
            block, size = [], 0
    if block:
        yield Phrases(block, width)


def find_phrases(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id",
                 item_text_col: str = "text", width: int = 10, slop: int = 0,
                 block_words: int = 200_000, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: (item_id, start, end) word ranges covered by item windows.

    ``slop`` 0 gives exact phrases, more gives proximity matches. An item of
    fewer than ``width`` words is one window; items without words match
    nothing. Null texts have no words. ``keep_text=False`` leaves the text out of
    the result. Repeated documents are each searched;
    columns named ``n_words`` or ``matches`` in ``docs`` are replaced. No
    items, or no documents, give empty ``matches`` or no rows.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ADDED]
    out = docs.select(*kept, F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(T.ArrayType(MATCH)).alias("matches"))
    blocks = item_blocks(items, item_id_col, item_text_col, width, block_words)
    phrases = next(blocks, None) or Phrases([], width)
    while phrases:
        later = next(blocks, None)
        # The text is read by every block; past the last one it is only carried if asked for.
        fields = [f for f in out.schema.fields if later or keep_text or f.name != text_col]
        out = _search_block(out, spark.sparkContext.broadcast(phrases), text_col, slop, fields)
        phrases = later
    return out


def _search_block(docs: DataFrame, phrases: Broadcast, text_col: str, slop: int,
                  fields: list[T.StructField]) -> DataFrame:
    names = docs.columns

    def search(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(names, batch.columns, strict=True))
        sizes, found = _search_batch(columns[text_col].to_pylist(), phrases.value, slop)
        earlier = columns["matches"].to_pylist()
        return columns | {"n_words": sizes, "matches": [a + b for a, b in zip(earlier, found, strict=True)]}

    return map_batches(docs, search, fields)


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a window of any item; all columns stay."""
    return keeping_columns(docs, lambda own: find_phrases(own, items, **options).where(F.size("matches") == 0), ADDED)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items that occur in it."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_phrases(docs, spark.read.parquet(table_path(data_dir, "benchmark")), keep_text=False)
    fields = [docs.schema["doc_id"]]
    fields += [T.StructField(c, T.LongType()) for c in ("n_words", "n_hit", "n_items")]
    fields += [T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType())]

    def digest(batch: pa.RecordBatch) -> dict:
        hits, items = [], []
        for matches in batch.column(2).to_pylist():
            n = last = 0
            for m in sorted(matches, key=lambda m: m["start"]):
                n += max(0, m["end"] - max(m["start"], last))
                last = max(last, m["end"])
            hits.append(n)
            items.append(sorted({m["item_id"] for m in matches if m["item_id"] is not None}))
        return {
            "doc_id": batch.column(0), "n_words": batch.column(1), "n_hit": hits, "n_items": [len(i) for i in items],
            "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items],
            "contaminated": [n > 0 for n in hits],
        }

    return map_batches(found, digest, fields)
