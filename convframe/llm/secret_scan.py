"""Credentials in text: fixed patterns plus sliding-window entropy.

Known shapes (assignments, access keys, hex strings) are matched by pattern.
Strings of unknown shape are found by how random they look: within each
maximal run of a character class, a window of fixed width slides one
character at a time, keeping the count of every character in it, so that the
Shannon entropy of each window costs constant work. A pattern's match divides a
run, and the windows slide over what lies on either side of it. Windows at or above the
class's threshold are merged into spans. Strings that match an allow-list
(identifiers and alphabets that look random but are public) are left out.

Rows are independent: the scan is one pass without a shuffle, and its memory
is that of one batch of texts.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from convframe.llm.textops import documents, map_batches, sha256_hex, span_list

KINDS = ("assign", "access", "hex", "entropy")

_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters that no pattern covers, in a mask of the text.
_FREE = re.compile(rb"\0+")

#: Character classes: a maximal run, the window's width and the least entropy in bits per character.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{20,}"), 20, 3.0),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.9),
)

#: Strings that look random but are public: UUIDs, alphabets, inline images, placeholders, paths and compounds.
ALLOW = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i:.*(abcdefghij|0123456789).*)",
    r"(iVBORw0KGgo|R0lGOD|/9j/).*",
    r"(?i:.*(example|placeholder|your[_-]).*)",
    r"[A-Za-z_/=-]+",
)


def random_spans(run: str, width: int, bits: float) -> list[tuple[int, int]]:
    """Merged windows of ``width`` characters whose entropy is at least ``bits``, as (start, end) in ``run``."""
    # Entropy is log2(width) - sum(c log2 c) / width, so only that sum is carried along.
    most = width * (log2(width) - bits)
    term = [0.0] + [c * log2(c) for c in range(1, width + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(run, 1):
        if end > width:
            gone = run[end - width - 1]
            c = counts[gone]
            counts[gone] = c - 1
            total += term[c - 1] - term[c]
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += term[c + 1] - term[c]
        if end >= width and total <= most + 1e-9:
            if spans and spans[-1][1] >= end - width:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - width, end))
    return spans


def find_secrets(text: str, allow: re.Pattern[str]) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end) in code points.

    Patterns come first. Entropy windows slide over each stretch of a run that
    no pattern covers, and a stretch is judged as if it stood alone.
    """
    spans: list[tuple[str, int, int]] = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    covered = bytearray(len(text)) if spans else None
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)

    def public(part: str) -> bool:
        return part.isalpha() or part.isdigit() or bool(allow.fullmatch(part))

    random: list[tuple[int, int]] = []
    for pattern, width, bits in CLASSES:
        for m in pattern.finditer(text):
            if public(m[0]):
                continue
            for free in _FREE.finditer(covered, *m.span()) if covered else (m,):
                start, end = free.span()
                if end - start >= width and (free is m or not public(text[start:end])):
                    random += [(start + a, start + b) for a, b in random_spans(text[start:end], width, bits)]
    last = -1
    for start, end in sorted(random):
        # Windows of both classes may find the same string.
        if start < last:
            spans[-1] = ("entropy", spans[-1][1], max(last, end))
        else:
            spans.append(("entropy", start, end))
        last = spans[-1][2]
    return spans


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of (kind, start, end).

    A null or empty text has no secrets. Repeated rows and null ids stay as
    they are; other columns are not carried. No rows give no rows.
    """
    one = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType())])
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("secrets", T.ArrayType(one))]
    allowed = "|".join(f"(?:{a})" for a in allow) or r"(?!)"

    def scan(batch: pa.RecordBatch) -> dict:
        pattern = re.compile(allowed)
        found = [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "", pattern)]
            for t in batch.column(1).to_pylist()
        ]
        return {id_col: batch.column(0), "secrets": found}

    return map_batches(docs.select(id_col, text_col), scan, fields)


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", text_col: str = "text",
                   allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; overlapping spans become one mask.

    All rows and columns stay. Null texts stay null.
    """
    allowed = "|".join(f"(?:{a})" for a in allow) or r"(?!)"
    names = docs.columns

    def mask_text(text: str, pattern: re.Pattern[str]) -> str:
        parts, last = [], 0
        for _, start, end in sorted(find_secrets(text, pattern), key=lambda s: s[1]):
            if start >= last:
                parts += [text[last:start], mask]
            last = max(last, end)
        return "".join(parts) + text[last:] if parts else text

    def scan(batch: pa.RecordBatch) -> dict:
        pattern = re.compile(allowed)
        columns = dict(zip(names, batch.columns, strict=True))
        columns[text_col] = [t and mask_text(t, pattern) for t in columns[text_col].to_pylist()]
        return columns

    return map_batches(docs, scan, docs.schema.fields)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document: counts per pattern, a digest of the pattern spans and all spans."""
    docs = documents(spark, data_dir)
    found = scan_secrets(docs)
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType)]
    fields += [T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]]
    fields += [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]

    def digest(batch: pa.RecordBatch) -> dict:
        rows = [[(s["kind"], s["start"], s["end"]) for s in r] for r in batch.column(1).to_pylist()]
        out = {"doc_id": batch.column(0), "spans": [span_list(r, KINDS) for r in rows]}
        out |= {f"n_{k}": [sum(s[0] == k for s in r) for r in rows] for k in KINDS[:3]}
        out["base_sha256"] = [sha256_hex(span_list([s for s in r if s[0] != "entropy"], KINDS)) for r in rows]
        return out

    return map_batches(found, digest, fields)
