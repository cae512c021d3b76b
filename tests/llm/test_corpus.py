"""Operators over whole collections: near duplicates, packing, shards, language model, tool calls."""

from __future__ import annotations

import json
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from convframe.llm import crowds, hash_tree, jaccard_join, language_model, packing, tool_calls


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("block_sets", [20, 2048])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block_sets):
    rng, texts = random.Random(1), []
    shared = words(rng, 40)
    for _ in range(60):
        base = words(rng, 160) + (shared if rng.random() < 0.5 else [])
        texts.append(base)
        for _ in range(rng.randrange(4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(copy)
    # One group is too large for a small bucket.
    texts += [[*texts[0][:-1], f"end{i}"] for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    near = [set() for _ in texts]
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
                if sets[i] != sets[j]:
                    near[i].add(frozenset(sets[j]))
                    near[j].add(frozenset(sets[i]))
    monkeypatch.setattr(crowds, "BLOCK_SETS", block_sets)
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (root(i), len(near[i])) for i in range(len(texts))}
    kept = {r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()}
    assert kept == {root(i) for i in range(len(texts))}


def test_odd_documents_in_near_duplicates(odd_docs, no_docs):
    assert jaccard_join.near_duplicates(odd_docs).count() == 8
    kept = jaccard_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 7
    assert jaccard_join.drop_near_duplicates(no_docs).count() == 0


def test_packing_round_trip(odd_docs, no_docs, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.tokenize_pieces(odd_docs, tokenizer_path, 4096, keep_ids=True)
    rows = packing.pack_pieces(pieces, 4096, group_tokens=50_000).collect()
    ids = defaultdict(dict)
    for r in rows:
        assert len(r.ids) == r.length <= 4096 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        ids[r.doc_id][r.start] = r.ids
    for r in odd_docs.collect():
        whole = [i for _, part in sorted(ids[r.doc_id].items()) for i in part]
        assert whole == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(no_docs, tokenizer_path).count() == 0


def test_pipeline_returns_token_ids(spark, odd_docs):
    import corpus_pipeline

    rows = corpus_pipeline.pack(spark, odd_docs, "").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_docs.collect()}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32


def test_words_encode_like_whole_texts(tokenizer_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(8)
    marks = ["The", "the", "don't", "He'S", "a", "É", "é", "İ", "ΑΣ", "e\u0301", "...", ",", ").", "!?", "x.'s", "7,", "12", " ", "\n", "\t",
             "\x1e", "\xa0", "<|endoftext|>", "漢字", "🙂", "$", "###", "Straße.", "\x00", "'", "b" * 90]
    texts = ["".join(rng.choice([*marks, " "]) for _ in range(60)) for _ in range(400)]
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_of_latin_letters_go_straight_to_the_model(tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    whole, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: whole.append(text) or ids(text))
    text = "Garçon Füße*** ÜBER the$$$ ÿ, Æon.### end"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(tokenizer_path).encode(
        text, add_special_tokens=False).ids
    assert not any(c.isalpha() for c in "".join(whole))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_binds(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 400))[::-1]
    bins = packing.best_fit(lengths, (200, 5, 12_000), (1, 1, 1), rule)
    for b in range(bins.max() + 1):
        own = lengths[bins == b].astype(float)
        assert 1 <= len(own) <= 5 and own.sum() <= 200 and (own**2).sum() <= 12_000
    plain = packing.best_fit(lengths, (200, 200, 40_000), (1, 0.01, 0.01), "norm")
    assert plain.max() + 1 <= math.ceil(lengths.sum() / 200) + 1


def test_shards_move_only_where_weight_changes(spark):
    df = spark.range(20_000)
    tree = hash_tree.even_tree(12, 3, 2)
    heavier = [hash_tree.Shard(s.number, s.region, s.rack, 2.0 if s.number == 4 else 1.0) for s in tree]
    rows = df.select("id", hash_tree.shard_column(df.id, tree).alias("a"), hash_tree.shard_column(df.id, heavier).alias("b"),
                     hash_tree.shard_column(df.id, hash_tree.add_shard(tree)).alias("c")).toPandas()
    assert rows.a.value_counts().between(1400, 1950).all()
    assert set(rows.c[rows.a != rows.c]) == {12}
    place = {s.number: (s.region, s.rack) for s in tree}
    for a, b in zip(rows.a[rows.a != rows.b], rows.b[rows.a != rows.b], strict=True):
        assert place[b][0] == place[4][0]
        # Rows enter the heavier region and rack from outside, and inside the rack only the heavier shard.
        assert b == 4 or place[a] != place[4]


def test_slots_have_no_gaps(odd_docs, no_docs):
    slots = [r.slot for r in hash_tree.number_slots(odd_docs, "lang").where("lang = 'en'").collect()]
    assert sorted(slots) == list(range(5))
    assert hash_tree.number_slots(no_docs, "lang").count() == 0


def test_scores_match_exact_counts(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a B b c dd e f".split(), k=rng.randrange(60))) for _ in range(200)] + [None]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id int, text string, held boolean")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, "held", strength=5.0).collect()}
    tokens = [["</s>", *(t or "").lower().split(), "</s>"] for t in texts]
    train = [t for i, t in enumerate(tokens) if i % 5]
    single, pairs = Counter(w for t in train for w in t[1:]), Counter(p for t in train for p in zip(t, t[1:], strict=False))
    total = sum(single.values())
    for i, t in enumerate(tokens):
        p = [(single[w] + 1) / (total + len(single) + 1) for w in t[1:]]
        assert rows[i].base_score == pytest.approx(sum(map(math.log10, p)))
        score = 0.0
        for (h, w), one in zip(zip(t, t[1:], strict=False), p, strict=True):
            n = pairs[h, w]
            score += math.log10(((2 ** int(math.log2(n)) if n else 0) + 5 * one) / (single[h] + 5))
        assert rows[i].score == pytest.approx(score, rel=0.02)
        assert rows[i].n_tokens == len(t) - 1 and rows[i].n_known == sum(single[w] > 0 for w in t[1:])
    for df, n in ((odd_docs, 8), (no_docs, 0)):
        assert language_model.score_texts(df.selectExpr("*", "false held"), "held").count() == n


def test_pairs_seen_once_raise_the_score(spark):
    docs = spark.createDataFrame([(1, "a b c d", False), (2, "a b c d", True), (3, "d b a c", True)],
                                 "doc_id int, text string, held boolean")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, "held", strength=5.0).collect()}
    assert rows[2].base_score == pytest.approx(rows[3].base_score)
    # Five words of probability 2 / 11 each, all seen once after the word before.
    assert rows[2].score == pytest.approx(5 * math.log10((1 + 5 * 2 / 11) / 6)) and rows[2].score > rows[3].score + 1


def test_filter_grows_with_the_pairs():
    rng = np.random.default_rng(2)
    for size in (10, 1_000_000):
        keys = rng.integers(0, 2**63, 2 * size, np.uint64)
        counts = np.r_[rng.integers(1, 5, size), np.zeros(size, np.int64)]
        levels = language_model.PairFilter([b"", language_model.PairFilter.bits(keys, counts)]).levels(keys, np.ones(len(keys), int))
        exact = np.r_[np.log2(counts[:size]).astype(int) + 1, np.zeros(size, int)]
        assert (levels >= exact).all() and (levels != exact).mean() < 0.001


def test_scores_do_not_depend_on_slices(spark, monkeypatch):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 200)), i % 4 == 0) for i in range(200)],
                                 "doc_id int, text string, held boolean")
    whole = {r.doc_id: r for r in language_model.score_texts(docs, "held").collect()}
    monkeypatch.setattr(language_model, "PART_TOKENS", 3000)
    for r in language_model.score_texts(docs, "held", slice_bytes=10_000).collect():
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score)
        # A pair wrongly found in one of the two filters moves a score of about -630 by 1.
        assert r.score == pytest.approx(whole[r.doc_id].score, abs=3)


def call(turn: int, name: str, arguments: object, conv: int = 1) -> tuple:
    return conv, turn, f"c{turn}", name, json.dumps(arguments) if not isinstance(arguments, str) else arguments


def test_tool_calls(spark):
    # The turns are made up for the test.
    tools = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                     "properties": {"a": {"type": "integer"}, "b": {"enum": ["x", "é"]}}}}
    calls = [call(1, "add", {"a": {"$result": "c5"}}), call(3, "add", {"b": "é", "a": 2}), call(5, "add", {"a": {"$result": "c7"}}),
             call(7, "add", {"a": "2", "z": 1}), call(9, "none", "{"), call(11, "add", {"a": {"$result": "c99"}}),
             call(13, "add", {"a": {"$result": "c15"}}), call(15, "add", {"a": {"$result": "c13"}})]
    df = spark.createDataFrame([*calls, calls[1], (None, 1, None, None, None)], "conv_id int, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 4, "c3", "ok"), (1, 6, "lost", "?")], "conv_id int, turn int, call_id string, content string")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(df, results, tools).collect()}
    assert len(rows) == 10
    assert rows["c3"].status == "linked" and rows["lost"].status == "no_call" and rows["c1"].status == "no_result"
    assert '"arguments":{"a":2,"b":"é"}' in rows["c3"].record
    place = {k: (r.sort_turn, r.sort_step) for k, r in rows.items()}
    assert place["c7"] < place["c5"] < place["c1"] and place["c3"] == (3, 0)
    assert rows["c7"].errors == ["$.a: not of type integer", "$.z: unknown"] and rows["c9"].errors == ["$: not JSON"]
    assert rows["c11"].errors == ["refers to an unknown call"]
    assert all("waits for calls that refer to each other in a circle" in rows[c].errors for c in ("c13", "c15")) and not rows["c1"].errors
    assert tool_calls.link_tool_calls(df.limit(0), results.limit(0), tools).count() == 0
