"""Personal data in text: fixed patterns plus a character tagger trained on them.

E-mail addresses, IP addresses, payment cards and phone numbers in their
standard forms are found by pattern and check digits. Those spans label the
training windows of a character tagger, which then finds the same kinds of data
in forms that the patterns miss, such as phone numbers without a country
prefix or addresses with blanks in them. Every kind holds a digit or an ``@``, so the tagger reads only the
passages around those characters; the rest of a text can hold no span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.char_tagger import CharTagger, char_classes
from convframe.llm.textops import documents, map_batches, saved, sha256_hex, span_list

KINDS = ("email", "ip", "card", "phone", "tagged")
#: Windows that the tagger is trained on, at most; chosen by a hash of their text within each kind.
MAX_WINDOWS = 3_000
WIDTH = 96
#: Characters read on either side of a digit or ``@``.
MARGIN = 16

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match can only begin where a run of digits begins, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@" + _DOMAIN.pattern)
_HINT = re.compile(r"[0-9@]")
_PASSAGE = re.compile(r"[0-9@](?:[^0-9@]{0,%d}[0-9@])*" % (2 * MARGIN))


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a string of digits is right."""
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[tuple[str, int, int]]:
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            spans.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", free)
    return spans


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans in standard form as (kind, start, end) in code points."""
    if not _HINT.search(text):
        return []
    spans = _emails(text)
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(m[0]) <= 37 and 12 <= len(number := digits(m[0])) <= 19 and passes_luhn(number):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return spans


def passages(text: str) -> list[tuple[int, int]]:
    """The stretches around digits and ``@``, as (start, end)."""
    return [(max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)) for m in _PASSAGE.finditer(text)]


def training_windows(docs: DataFrame, text_col: str = "text", max_windows: int = MAX_WINDOWS) -> list[tuple[str, list[int]]]:
    """At most ``max_windows`` distinct passages with a tag per character, from the patterns.

    Each kind of span has the same share of them, and so have passages without
    a span, however common or rare they are in the texts.
    """
    fields = [T.StructField("kind", T.IntegerType()), T.StructField("rank", T.LongType()),
              T.StructField("passage", T.StringType()), T.StructField("tags", T.ArrayType(T.IntegerType()))]
    share = max_windows // len(KINDS)

    def cut(batch: pa.RecordBatch) -> dict:
        found: list[dict[str, list[int]]] = [{} for _ in KINDS]
        for text in batch.column(0).to_pylist():
            if not text or not _HINT.search(text):
                continue
            tags = np.zeros(len(text), np.int64)
            for kind, start, end in find_patterns(text):
                tags[start:end] = KINDS.index(kind) + 1
            for start, end in passages(text):
                for at in range(start, end, WIDTH):
                    own = tags[at : min(end, at + WIDTH)].tolist()
                    for kind in set(own) - {0} or {0}:
                        found[kind][text[at : min(end, at + WIDTH)]] = own
        rows = []
        for kind, windows in enumerate(found):
            # No other passage of the batch can be among the lowest of the whole table.
            ranked = ((xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) >> 1, p) for p in windows)
            rows += [(kind, rank, p, windows[p]) for rank, p in nsmallest(share, ranked)]
        return {f.name: [r[i] for r in rows] for i, f in enumerate(fields)}

    windows = saved(map_batches(docs.select(text_col), cut, fields), "tagger-windows")
    chosen: dict[tuple[int, str], list[int]] = {}
    for kind in [*range(1, len(KINDS)), 0]:
        own = windows.where(F.col("kind") == kind).groupBy("rank", "passage").agg(F.min("tags").alias("tags"))
        for r in own.orderBy("rank", "passage").limit(share).collect():
            chosen.setdefault((r.rank, r.passage), r.tags)
    return [(passage, tags) for (_, passage), tags in sorted(chosen.items())]


def loosened(kind: str, text: str, form: int) -> str:
    """A span in one of three forms that people write and the patterns miss."""
    if kind == "phone":
        # Without the country, without the plus sign, or with zeros in its place.
        return (text[text.find(" ") + 1 :], text[1:], f"00{text[1:]}")[form] if text[0] == "+" else text
    if kind == "card":
        number = digits(text)
        return (" . ", ".", "/")[form].join(number[i : i + 4] for i in range(0, len(number), 4))
    if kind == "email":
        name, _, host = text.partition("@")
        return (f"{name} @ {host}", f"{name} @ {host.replace('.', ' . ')}", f"{name}@{host.replace('.', ' . ')}")[form]
    return text.replace(".", (" . ", ". ", " .")[form])


def _loosened_window(text: str, tags: list[int], form: int) -> tuple[str, list[int]]:
    """A labelled window with each of its spans rewritten, cut to ``WIDTH`` characters."""
    edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
    parts, marks = [], []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        part = text[start:end]
        # A span that the window cuts off stays as it is.
        if tags[start] and start and end < len(text):
            part = loosened(KINDS[tags[start] - 1], part, form)
        parts.append(part)
        marks += [tags[start]] * len(part)
    return "".join(parts)[:WIDTH], marks[:WIDTH]


def train_tagger(windows: list[tuple[str, list[int]]], steps: int = 300) -> CharTagger | None:
    """A tagger of the labelled windows; the spans of two in three are rewritten in looser forms."""
    if not any(any(tags) for _, tags in windows):
        return None
    rows = [_loosened_window(text, tags, n // 3 % 3) if n % 3 and tags else (text, tags) for n, (text, tags) in enumerate(windows)]
    x, y = np.stack([char_classes(t.ljust(WIDTH)) for t, _ in rows]), np.zeros((len(rows), WIDTH), np.int64)
    for i, (_, tags) in enumerate(rows):
        y[i, : len(tags)] = tags
    tagger = CharTagger(len(KINDS))
    # Half of each batch should hold spans, however rare they are in the text.
    marked = np.flatnonzero(y.any(axis=1))
    order = np.r_[np.arange(len(x)), np.resize(marked, max(0, len(x) - 2 * len(marked)))]
    tagger.fit(x[order], y[order], steps)
    return tagger


def _plausible(kind: str, text: str) -> bool:
    number, close = digits(text), "".join(text.split())
    if kind == "email":
        return bool(_EMAIL.fullmatch(close))
    if kind == "ip":
        return bool(_IP.fullmatch(close)) and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in close.split("."))
    return 12 <= len(number) <= 19 and passes_luhn(number) if kind == "card" else 9 <= len(number) <= 15


def _uncovered(start: int, end: int, covered: bytearray) -> Iterator[tuple[int, int]]:
    """The stretches of a span whose characters are not marked in ``covered``."""
    while 0 <= (start := covered.find(0, start, end)):
        stop = covered.find(1, start, end)
        yield start, stop if stop >= 0 else end
        start = stop if stop >= 0 else end


def tagged_spans(texts: list[str], known: list[list[tuple[str, int, int]]], tagger: CharTagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds beside the known ones, trimmed to whole words and checked by kind."""
    where = [(i, start, end) for i, text in enumerate(texts) if _HINT.search(text) for start, end in passages(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    covered = [bytearray(len(text)) for text in texts]
    for marks, spans in zip(covered, known, strict=True):
        for _, start, end in spans:
            marks[start:end] = b"\1" * (end - start)
    for (i, low, high), tags in zip(where, tagger.tag([texts[i][a:b] for i, a, b in where], WIDTH), strict=True):
        edges = np.flatnonzero(np.r_[True, np.diff(tags) != 0, True])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            for start, end in _uncovered(low + a, low + b, covered[i]) if tags[a] else ():
                part = texts[i][start:end]
                start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
                alone = not texts[i][max(0, start - 1) : start].isalnum() and not texts[i][end : end + 1].isalnum()
                if start < end and alone and _plausible(KINDS[tags[a] - 1], part.strip()):
                    found[i].append(("tagged", start, end))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tagger: CharTagger | None = None) -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of (kind, start, end).

    Without a ``tagger`` one is trained on windows of ``docs`` itself; if these
    hold no pattern at all, only the patterns are used. Null and empty texts
    have no spans. Repeated rows and null ids stay; other columns are not
    carried. No rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(training_windows(docs, text_col)))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    fields = [docs.schema[id_col], T.StructField("found", T.ArrayType(span))]

    def scan(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = [find_patterns(t) for t in texts]
        if shared.value:
            found = [a + b for a, b in zip(found, tagged_spans(texts, found, shared.value), strict=True)]
        return {id_col: batch.column(0), "found": [[{"kind": k, "start": s, "end": e} for k, s, e in f] for f in found]}

    return map_batches(docs.select(id_col, text_col), scan, fields)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per pattern, a digest of the pattern spans and all spans."""
    found = find_personal_data(documents(spark, data_dir))
    fields = [found.schema["doc_id"], *[T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:4]],
              T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]

    def digest(batch: pa.RecordBatch) -> dict:
        rows = [[(s["kind"], s["start"], s["end"]) for s in r] for r in batch.column(1).to_pylist()]
        out = {"doc_id": batch.column(0), "spans": [span_list(r, KINDS) for r in rows]}
        out |= {f"n_{k}": [sum(s[0] == k for s in r) for r in rows] for k in KINDS[:4]}
        out["base_sha256"] = [sha256_hex(span_list([s for s in r if s[0] != "tagged"], KINDS)) for r in rows]
        return out

    return map_batches(found, digest, fields)
