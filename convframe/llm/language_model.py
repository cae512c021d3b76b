"""Log-probabilities of texts under a word-pair model held in a log-frequency Bloom filter.

The texts are tokenised once and written as blocks of about a million tokens,
each a list of distinct word hashes and the tokens' places in it. Counts are
gathered over all training texts: every block sends its counts to parts of the
hash space, one task adds up each part, and the blocks get back the exact
counts of just the words they hold. Word-pair counts end in a Bloom filter that
is built in the same parts: a pair whose count reaches the n-th power of two is
entered under the levels 0 to n, and a reader probes level after level until one
is missing. The filter is broadcast in slices of bounded size, one after another;
for each slice, all blocks add up the scores of the pairs that belong to it. The
number of slices grows with the texts, and every pair is entered, so a text's
score does not get coarser with more data. A pair's probability joins its count
with the word's own probability:

    P(w | h) = (count(h, w) + strength * P(w)) / (count(h) + strength)
"""

from __future__ import annotations

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import WordHashes, arrow_schema, documents, map_batches, mix, saved

BLOCK_TOKENS = 1_000_000
#: Tokens whose counts meet in one part of the hash space.
PART_TOKENS = 2_000_000
#: At six probes about one unseen pair in 8,000 is taken for one seen once.
BITS_PER_LEVEL = 24
PROBES = 6
#: Bytes by which pairs are told apart within a part of the hash space.
PAIR_BYTES = 5
#: Tokens whose pairs are looked up at once.
PROBED_TOKENS = 1 << 17
#: Bytes in which the training count of a word is kept.
COUNT_BYTES = 6
#: Bytes of the pair filter that are broadcast at a time.
SLICE_BYTES = 16 << 20
#: The token that ends every text; it holds blanks, so no word equals it.
_END = b"end of text"
_TOP = 40


def _parts(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """The part of each sorted key; parts are ranges of the hash space."""
    return ((keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + words)


def _planes(values: np.ndarray, width: int = 4) -> bytes:
    """The low ``width`` bytes of integers, all first bytes first, so that bytes that are mostly zero compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.tobytes()


def _from_planes(packed: bytes, width: int = 4) -> np.ndarray:
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return out.view(np.int64)[:, 0]


def token_blocks(docs: DataFrame, id_col: str, text_col: str, held_col: str) -> DataFrame:
    """Blocks of texts: ids, held-out flags and token counts per text, distinct hashes, token places."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("held", T.ArrayType(T.BooleanType())),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("keys", T.BinaryType()),
        T.StructField("places", T.BinaryType()),
    ])
    hashes = WordHashes()

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {f: [] for f in schema.names}
        texts = batch.column(2).to_pylist()
        tokens, first, size = [], 0, 0
        for row, text in enumerate(texts, 1):
            # Byte strings are lowered and split by the ASCII rules alone.
            tokens.append(hashes.of([*(text or "").encode("utf-8", "surrogatepass").lower().split(), _END]))
            size += len(tokens[-1])
            if size >= BLOCK_TOKENS or row == len(texts):
                keys, places = np.unique(np.concatenate(tokens), return_inverse=True)
                out["ids"].append(batch.column(0)[first:row].to_pylist())
                out["held"].append(batch.column(1)[first:row].to_pylist())
                out["sizes"].append([len(t) for t in tokens])
                out["keys"].append(keys.tobytes())
                out["places"].append(_planes(places))
                tokens, first, size = [], row, 0
        return out

    # Blocks should get their full size, as smaller ones repeat more word pairs.
    blocks = map_batches(docs.select(id_col, held_col, text_col), cut, schema.fields, slice_bytes=16 << 20)
    return saved(blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks")


def _unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, token places, places of the tokens before, and each token's text."""
    keys = np.frombuffer(block["keys"], np.uint64)
    places = _from_planes(block["places"])
    sizes = np.array(block["sizes"])
    # Every text ends with the end token, which also stands before its first word.
    before = np.r_[places[-1:], places[:-1]]
    return keys, places, before, np.repeat(np.arange(len(sizes)), sizes)


def _split(keys: np.ndarray, counts: np.ndarray, n_parts: int) -> list[tuple[int, bytes, bytes]]:
    part = _parts(keys, n_parts)
    edges = np.searchsorted(part, np.arange(n_parts + 1))
    return [(p, keys[a:b].tobytes(), counts[a:b].tobytes()) for p, (a, b) in
            enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]


_COUNTS = [T.StructField("part", T.IntegerType()), T.StructField("keys", T.BinaryType()),
           T.StructField("counts", T.BinaryType())]


def _merged(table: pa.Table, keys: str = "keys", counts: str = "counts") -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several packed lists with the sums of their counts."""
    key = np.frombuffer(b"".join(table.column(keys).to_pylist()), np.uint64)
    return _summed(key, np.frombuffer(b"".join(table.column(counts).to_pylist()), np.int64))


def _summed(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    return key[first], np.add.reduceat(n, first) if len(first) else n


def count_words(blocks: DataFrame, n_parts: int) -> DataFrame:
    """Word counts over all training texts, one row per part."""

    def count(batch: pa.RecordBatch) -> dict:
        rows = []
        for block in batch.to_pylist():
            keys, places, _, text = _unpack(block)
            train = ~np.array(block["held"], bool)[text]
            n = np.bincount(places[train], minlength=len(keys))
            rows += _split(keys[n > 0], n[n > 0].astype(np.int64), n_parts)
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return {f.name: list(c) for f, c in zip(_COUNTS, columns, strict=True)}

    def add(table: pa.Table) -> pa.Table:
        keys, n = _merged(table)
        return pa.table([[table.column("part")[0].as_py()], [keys.tobytes()], [n.tobytes()], [len(n)], [int(n.sum())]],
                        schema=arrow)

    schema = T.StructType([*_COUNTS, T.StructField("n_keys", T.LongType()), T.StructField("total", T.LongType())])
    arrow = arrow_schema(schema)
    parts = map_batches(blocks.select("held", "sizes", "keys", "places"), count, _COUNTS)
    return saved(parts.groupBy("part").applyInArrow(add, schema), "word-counts")


class PairFilter:
    """Bloom filters of (pair, level) for some parts of the hash space, end to end."""

    def __init__(self, filters: list[bytes]) -> None:
        # A part without pairs has one empty byte.
        filters = [own or b"\0" for own in filters]
        self.sizes = np.array([8 * len(own) for own in filters], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(filters), np.uint8)

    @staticmethod
    def bits(keys: np.ndarray, counts: np.ndarray) -> bytes:
        """The filter of one part, from its pairs and their counts."""
        keys, level = keys[counts > 0], np.log2(counts[counts > 0]).astype(np.int64)
        size = np.uint64(8 * max(1, int((level + 1).sum()) * BITS_PER_LEVEL // 8))
        own = np.zeros(int(size), bool)
        for q in range(int(level.max(initial=-1)) + 1):
            entered = keys[level >= q]
            for probe in range(PROBES):
                own[probe_bits(entered, q, probe, size).astype(np.int64)] = True
        return np.packbits(own, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The number of levels under which each pair was entered in its part; 0 for unseen pairs."""
        found, alive, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(alive) and level < _TOP:
            for probe in range(PROBES):
                own = part[alive]
                at = self.starts[own] + probe_bits(keys[alive], level, probe, self.sizes[own])
                byte = self.bytes[(at >> np.uint64(3)).astype(np.int64)]
                alive = alive[(byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            level += 1
            found[alive] = level
        return found


def probe_bits(keys: np.ndarray, level: int, probe: int, bits: np.uint64 | np.ndarray) -> np.ndarray:
    return mix(keys + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % 2**64)) % bits


def pair_filters(blocks: DataFrame, n_parts: int) -> DataFrame:
    """(part, bits): the filter of each part of the hash space, from the pairs of all training texts."""

    def count(batch: pa.RecordBatch) -> dict:
        rows = []
        for block in batch.to_pylist():
            keys, places, before, text = _unpack(block)
            train = ~np.array(block["held"], bool)[text]
            pairs, n = np.unique(_pair_keys(keys[before[train]], keys[places[train]]), return_counts=True)
            edges = np.searchsorted(_parts(pairs, n_parts), np.arange(n_parts + 1)).tolist()
            rows += [(p, _planes(pairs[a:b], PAIR_BYTES), _planes(n[a:b]))
                     for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return {f.name: list(c) for f, c in zip(_COUNTS, columns, strict=True)}

    schema = T.StructType([_COUNTS[0], T.StructField("bits", T.BinaryType())])
    arrow = arrow_schema(schema)

    def build(counts: pa.Table) -> pa.Table:
        keys = [_from_planes(packed, PAIR_BYTES).view(np.uint64) for packed in counts.column("keys").to_pylist()]
        n = [_from_planes(packed) for packed in counts.column("counts").to_pylist()]
        bits = PairFilter.bits(*_summed(np.concatenate(keys), np.concatenate(n)))
        return pa.table([counts.column("part")[:1], [bits]], schema=arrow)

    counts = map_batches(blocks.select("held", "sizes", "keys", "places"), count, _COUNTS)
    return saved(counts.groupBy("part").applyInArrow(build, schema), "pair-filters")


def _probe_slice(counted: DataFrame, filters: Broadcast, parts: range, n_parts: int, n_words: int,
                 strength: float) -> DataFrame:
    """(block, sums): what the word pairs in ``parts`` of the hash space add to the score of each text of a block."""

    def probe(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"block": [], "sums": []}
        for block in batch.to_pylist():
            keys, places, before, text = _unpack(block)
            n = _from_planes(block["n"], COUNT_BYTES)
            sums = np.zeros(len(block["sizes"]))
            for start in range(0, len(places), PROBED_TOKENS):
                first, second = before[start : start + PROBED_TOKENS], places[start : start + PROBED_TOKENS]
                pairs = _pair_keys(keys[first], keys[second])
                part = _parts(pairs, n_parts) - parts.start
                own = np.flatnonzero((part >= 0) & (part < len(parts)))
                # Common pairs have many levels, so each is probed once.
                pairs, inverse = np.unique(pairs[own], return_inverse=True)
                part = _parts(pairs, n_parts) - parts.start
                levels = filters.value.levels(pairs & np.uint64(2 ** (8 * PAIR_BYTES) - 1), part)[inverse]
                n_first, n_second = n[first[own]], n[second[own]]
                both = np.minimum((1 << levels) >> 1, np.minimum(n_first, n_second))
                joint = np.log10((both + strength * (n_second + 1) / n_words) / (n_first + strength))
                sums += np.bincount(text[start + own], joint, len(sums))
            out["block"].append(block["block"])
            out["sums"].append(sums.tobytes())
        return out

    fields = [T.StructField("block", T.LongType()), T.StructField("sums", T.BinaryType())]
    return saved(map_batches(counted.select("block", "sizes", "keys", "places", "n"), probe, fields), "pair-scores")


def _word_counts(blocks: DataFrame, words: DataFrame, n_parts: int) -> DataFrame:
    """(block, part, found): the training counts of each block's distinct words, in hash order."""
    fields = [T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()), T.StructField("keys", T.BinaryType())]

    def ask(batch: pa.RecordBatch) -> dict:
        rows = []
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys = np.frombuffer(packed, np.uint64)
            rows += [(block, part, own) for part, own, _ in _split(keys, keys, n_parts)]
        return {f.name: list(c) for f, c in zip(fields, zip(*rows, strict=True), strict=True)}

    schema = T.StructType([*fields[:2], T.StructField("found", T.BinaryType())])
    arrow = arrow_schema(schema)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, n = _merged(known)
        keys, n = np.append(keys, np.uint64(2**64 - 1)), np.append(n, 0)
        found = []
        for packed in asked.column("keys").to_pylist():
            own = np.frombuffer(packed, np.uint64)
            at = np.searchsorted(keys, own)
            found.append(np.where(keys[at] == own, n[at], 0).tobytes())
        return pa.table([asked.column("block"), asked.column("part"), found], schema=arrow)

    asked = map_batches(blocks.select("block", "keys"), ask, fields)
    return asked.groupBy("part").cogroup(words.select("part", "keys", "counts").groupBy("part")).applyInArrow(answer, schema)


def _counted_blocks(blocks: DataFrame, words: DataFrame, n_parts: int, n_words: int) -> DataFrame:
    """The blocks with ``n``, the training count of each distinct word, and per text its known tokens and base score."""
    added = [T.StructField("n", T.BinaryType()), T.StructField("known", T.ArrayType(T.LongType())),
             T.StructField("base", T.ArrayType(T.DoubleType()))]
    schema = T.StructType([*blocks.schema.fields, *added])
    arrow = arrow_schema(schema)

    def count(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        _, places, _, text = _unpack(row)
        found = sorted(zip(answers.column("part").to_pylist(), answers.column("found").to_pylist(), strict=True))
        n = np.frombuffer(b"".join(own for _, own in found), np.int64)
        size = len(row["sizes"])
        row |= {"n": _planes(n, COUNT_BYTES), "known": np.bincount(text, n[places] > 0, size).astype(np.int64),
                "base": np.bincount(text, np.log10((n + 1) / n_words)[places], size)}
        return pa.table([[row[name]] for name in schema.names], schema=arrow)

    answers = _word_counts(blocks, words, n_parts)
    return saved(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, schema), "counted-blocks")


def score_texts(docs: DataFrame, held_out: str, strength: float = 2000.0, id_col: str = "doc_id",
                text_col: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Score every row of ``docs``; those where the boolean column ``held_out`` is false or null also train.

    Per row: id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (word counts with one added) and score (the
    word-pair model), both log10. Null and empty texts are one end token.
    Repeated rows are scored and counted each. Without training texts every
    token is unseen. No rows give no rows. At most about ``slice_bytes`` of
    the pair filter are broadcast at a time; scores do not depend on it.
    """
    spark = docs.sparkSession
    held = docs.select(id_col, text_col, F.coalesce(F.col(held_out), F.lit(False)).alias("_held"))
    blocks = token_blocks(held, id_col, text_col, "_held")
    n_tokens = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    n_parts = max(1, ceil(n_tokens / PART_TOKENS))
    words = count_words(blocks, n_parts)
    total, distinct = (x or 0 for x in words.agg(F.sum("total"), F.sum("n_keys")).first())
    n_words = total + distinct + 1
    counted = _counted_blocks(blocks, words, n_parts, n_words)
    filters = pair_filters(blocks, n_parts)

    filter_bytes = filters.agg(F.sum(F.length("bits"))).first()[0] or 0
    n_slices = min(n_parts, max(1, ceil(filter_bytes / slice_bytes)))
    sums = []
    for i in range(n_slices):
        parts = range(i * n_parts // n_slices, (i + 1) * n_parts // n_slices)
        own = filters.where(F.col("part").between(parts.start, parts.stop - 1))
        bits = {part: bytes(packed) for part, packed in own.collect()}
        shared = spark.sparkContext.broadcast(PairFilter([bits.pop(part, b"") for part in parts]))
        sums.append(_probe_slice(counted, shared, parts, n_parts, n_words, strength))
        shared.unpersist()

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ])
    arrow = arrow_schema(schema)

    def score(block: pa.Table, parts: pa.Table) -> pa.Table:
        ids, held, sizes, known, base = (block.column(c).combine_chunks().flatten() for c in per_text)
        joint = sum(np.frombuffer(own, np.float64) for own in sorted(parts.column("sums").to_pylist()))
        return pa.table([ids, held, sizes, known, [total] * len(ids), base, joint], schema=arrow)

    per_text = ["ids", "held", "sizes", "known", "base"]
    return counted.select("block", *per_text).groupBy("block").cogroup(
        reduce(DataFrame.unionByName, sums).groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of those whose id, as text, has no CRC-32 of 2 modulo 7."""
    docs = documents(spark, data_dir)
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held.alias("held")), "held")
