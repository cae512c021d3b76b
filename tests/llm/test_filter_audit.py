"""The filter audit against applying every order of the filters one after another."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from convframe.llm import filter_audit as audit
from convframe.sources.tables import table_path


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_swaps_reach_every_order_once(n):
    order, seen = list(range(n)), set()
    seen.add(tuple(order))
    for level in audit.neighbour_swaps(n):
        order[level : level + 2] = order[level + 1], order[level]
        assert tuple(order) not in seen
        seen.add(tuple(order))
    assert seen == set(itertools.permutations(range(n)))


def _by_hand(rows, names):
    """rows: (part, failed letters, good, toxic); every order is applied to the rows themselves."""
    want = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        over_all, steps = Counter(), {}
        for order in itertools.permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                over_all[name] += len(gone)
                steps[part, "".join(order), step] = (
                    name, len(left), len(gone), sum(name in r[1] for r in own) - len(gone), sum(r[1] == name for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone))
        want |= {key: (*value[1:], over_all[value[0]]) for key, value in steps.items()}
    return want


def _rows(df):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in df.collect()}


def test_document_audit_matches_every_order_applied_by_hand(spark, odd):
    docs = spark.read.parquet(table_path(odd, "documents")).select("doc_id", "text", "lang").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(table_path(odd, "labels")).collect()}
    seen, rows = set(), []
    for doc in sorted(docs):
        text, label = doc.text or "", labels.get(doc.doc_id)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = [("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
                  ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text)),
                  ("E", text in seen)]
        seen.add(text)
        rows.append((doc.lang or "", "".join(n for n, f in failed if f), bool(label and label.quality == 1),
                     bool(label and label.toxic == 1)))
    assert _rows(audit.document_filter_audit(spark, odd)) == _by_hand(rows, "ABCDE")


def test_odd_rows_and_own_tallies(spark, odd_docs):
    short = F.length("text") < 10
    counts = audit.failure_counts(odd_docs, {"short": short}, F.col("lang"), {"null": F.col("text").isNull()},
                                  copies_of=F.coalesce("text", F.lit("")))
    # The copy of row 5 and one of the two empty texts fail the second filter; a null condition does not fail the first.
    got = {(r.part, r.failed): (r.n, r["null"]) for r in counts.collect()}
    assert got == {(None, 0): (2, 0), ("en", 0): (2, 1), ("en", 3): (1, 0), ("en", 1): (1, 0), ("en", 2): (1, 0), ("de", 0): (1, 0)}
    assert audit.audit_orders(counts, "SC", ["null"]).count() == 3 * 2 * 2


def test_empty_table_and_too_many_filters(spark, no_docs):
    counts = audit.failure_counts(no_docs, {"a": F.lit(True)}, F.col("lang"), {})
    assert audit.audit_orders(counts, "A", []).count() == 0
    with pytest.raises(ValueError):
        audit.audit_orders(counts, "ABCDEFGHI", [])
