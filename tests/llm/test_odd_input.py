"""Input that real pipelines meet: clashing column names, null groups and tool arguments that models garble."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from convframe.llm import hash_tree, jaccard_join, personal_data, phrase_index, quality_rules, tool_calls


def _strict(text):
    def refuse(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def test_garbled_tool_arguments(spark):
    # The arguments are made up for the test.
    arguments = {
        "long": '{"n": 1%s}' % ("0" * 400), "half": r'{"s": "\ud800", "\udfff": {"$result": "\ud801"}}', "deep": "[" * 5000 + "]" * 5000,
        "nested": '{"a": ' * 150 + "1" + "}" * 150, "nan": '{"n": NaN}', "huge": '{"n": 1e999}', "either": '{"e": null}',
        "neither": '{"e": 1.5}'}
    tools = {"t": {"type": "object", "properties": {"n": {"type": "integer"}, "e": {"type": ["string", "null", "integer"]}}}}
    calls = spark.createDataFrame([(1, i, c, "t", a) for i, (c, a) in enumerate(arguments.items())],
                                  "conv_id int, turn int, call_id string, name string, arguments string")
    results = calls.select("conv_id", "turn", "call_id", F.lit("ok").alias("content"))
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert set(rows) == set(arguments) and all(_strict(r.record)["status"] == "linked" for r in rows.values())
    assert not rows["long"].errors and not rows["either"].errors
    assert rows["neither"].errors == ["$.e: not of type string or null or integer"]
    assert all(rows[c].errors == ["$: not JSON"] for c in ("deep", "nested", "nan", "huge"))
    assert rows["half"].errors == ["refers to an unknown call"]


def test_own_columns_survive_every_filter(spark):
    texts = [" ".join(f"w{i}{j}" for j in range(30)) for i in range(3)]
    docs = spark.createDataFrame([(i, t, f"n{i}", f"m{i}", f"r{i}", f"x{i}") for i, t in enumerate([*texts, texts[0]])],
                                 "doc_id int, text string, n_words string, matches string, rule string, _row string")
    items = spark.createDataFrame([("i", texts[1])], "item_id string, text string")
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id int, quality int, toxic int")
    rows = {r.doc_id: r for r in docs.collect()}
    for left, ids in ((phrase_index.remove_contaminated(docs, items), {0, 2, 3}), (quality_rules.keep_good(docs, labels), {0, 1, 2, 3}),
                      (jaccard_join.drop_near_duplicates(docs), {0, 1, 2})):
        assert {r.doc_id: r for r in left.collect()} == {i: rows[i] for i in ids}


def test_rows_without_a_group_are_numbered_too(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "a")], "id int, g string").repartition(3)
    got = hash_tree.number_slots(rows, "g").groupBy("g").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert {r.g: r.slots for r in got} == {"a": [0, 1], None: [0, 1]}


@pytest.mark.parametrize("text", ["10.0.0.²", "1.1.1." + "9" * 5000, "1.2.3", "@", ""])
def test_implausible_spans_are_refused(text):
    assert not any(personal_data._plausible(kind, text) for kind in ("email", "ip", "phone"))


def test_tagged_spans_keep_what_lies_beside_patterns():
    class Everything:
        def tag(self, texts, width):
            return [np.full(len(t), 4) for t in texts]

    text = "+44 20 7946 0958 / 020 7946 0959"
    found = personal_data.tagged_spans([text], [[("phone", 0, 16)]], Everything())
    assert [text[s:e] for _, s, e in found[0]] == ["/ 020 7946 0959"]


@pytest.mark.parametrize("kind, span", [("email", "a.b@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"),
                                        ("phone", "+44 (017) 555-7713")])
def test_loosened_spans_miss_the_patterns_but_stay_plausible(kind, span):
    # The numbers are made up for the test.
    for form in range(3):
        loose = personal_data.loosened(kind, span, form)
        assert personal_data._plausible(kind, loose) and (kind, 0, len(loose)) not in personal_data.find_patterns(loose)
