"""Training sequences packed from tokenised documents by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, as attention stays inside a document). Pieces are
placed from long to short. Among the open sequences that can take a piece under
every capacity, the one that fits best is chosen: with ``rule="norm"`` the one
whose weighted residual vector is shortest after the piece is in, with
``rule="dot"`` the one whose residual has the largest weighted dot product with
the piece's demands. If none can take it, a new sequence is opened.

Tokenised pieces are written once as a narrow table. They are then dealt
evenly, whatever their documents or sources, into groups of a fixed number of
tokens, and each group is packed on its own: a group leaves at most a few
sequences partly filled out of about a thousand, memory per task does not grow
with the input, and no group can be hot.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import arrow_schema, documents, list_array, map_batches, saved

#: Tokens packed together by one task.
GROUP_TOKENS = 1 << 22


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit integers, kept for words seen before.

    The vocabulary folds case and drops white space, and none of its tokens
    spans white space or joins a letter to a mark, so a text's ids are those of
    its words, and a word's are those of its letters and of the marks after them.
    """

    LIMIT = 800_000
    LONG = 64
    MARKS = ".,;:!?#$%&*"
    #: Letters that stay the same letter whatever stands beside them.
    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    #: A control character whose single id separates words that are encoded together.
    BREAK = "\x1e"

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.breaks = self._ids(self.BREAK)
        # Where whole words are the model's input, it can be asked for words of such letters alone.
        whole = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.model = self.tokenizer.model if whole else None
        self.inputs = {ord(c): self._input(c) for c in map(chr, range(256)) if whole and self.LETTERS.fullmatch(c)}

    def _input(self, letter: str) -> str:
        """What the model gets to see of a letter."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letter = normal.normalize_str(letter) if normal else letter
        return "".join(part for part, _ in split.pre_tokenize_str(letter)) if split else letter

    def _ids(self, text: str) -> list[int]:
        # The fast form leaves out the places of tokens in the text.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _plain(self, words: list[str]) -> None:
        """Encode words as they are, those of other characters thousands at a time where their ends can be told apart."""
        letters = [w for w in words if self.LETTERS.fullmatch(w)] if self.model is not None else []
        others = set(words).difference(letters)
        together = [w for w in others if len(self.breaks) == 1 and self.BREAK not in w]
        for word in letters:
            self[word] = array("I", [token.id for token in self.model.tokenize(word.translate(self.inputs))]).tobytes()
        for low in range(0, len(together), 5000):
            part = together[low : low + 5000]
            ids = np.array(self._ids(f" {self.BREAK} ".join([*part, ""])), "<u4")
            packed, start = ids.tobytes(), 0
            for word, end in zip(part, (4 * np.flatnonzero(ids == self.breaks[0])).tolist(), strict=True):
                self[word] = packed[start:end]
                start = end + 4
        for word in others.difference(together):
            self[word] = np.array(self._ids(word), "<u4").tobytes()

    def _parts(self, word: str) -> tuple[str, str]:
        """A word that is not of ASCII letters alone, as those it begins with, in lower case, and the marks after them."""
        core = word.rstrip(self.MARKS)
        # Lowered first, as a capital may end in a mark of its own.
        if not core[-1:].lower().isalpha():
            core = word
        return core.lower() if core.isascii() and core.isalpha() else core, word[len(core) :]

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text."""
        if len(self) > self.LIMIT:
            self.clear()
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self]
        letters = [w for w in new if w.isalpha() and w.isascii()]
        lowered = list(map(str.lower, letters))
        parts = {w: self._parts(w) for w in set(new).difference(letters)}
        self._plain([w for w in {*lowered, *chain.from_iterable(parts.values())} if w not in self])
        self.update(zip(letters, map(self.__getitem__, lowered), strict=True))
        for word, (core, marks) in parts.items():
            self[word] = self[core] + self[marks]
        # Each distinct word is looked up once; its ids are then copied to all its places.
        ids = pa.array(map(self.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(words.indices)
        for word in [w for w in new if len(w) > self.LONG]:
            self.pop(word, None)
            self.pop(parts[word][0] if word in parts else word.lower(), None)
        starts = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1]
        ends = starts[np.cumsum(pc.list_value_length(split).to_numpy())].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        return [bytes(packed[low:high]) for low, high in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1, id_col: str = "doc_id",
                    text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each document's ids, then ``end_id``, cut into pieces of at most ``capacity`` ids.

    Null texts are empty: one piece that holds ``end_id`` alone. See
    ``WordEncoder`` for what the vocabulary must do. ``keep_ids`` adds the ids themselves.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    last = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> dict:
        encoder = word_encoder(vocabulary.value)
        rows, pieces = [], []
        texts = pc.fill_null(batch.column(1), "")
        for low in range(0, len(texts), 1000):
            for row, ids in enumerate(encoder.encode(texts.slice(low, 1000)), low):
                ids += last
                for at in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    pieces.append((at, ids[at : at + 4 * capacity]))
        out = {
            id_col: batch.column(0).take(pa.array(rows, pa.int64())),
            "piece": [at // (4 * capacity) for at, _ in pieces],
            "start": [at // 4 for at, _ in pieces],
            "length": [len(p) // 4 for _, p in pieces],
            "ids_crc32": [zlib.crc32(p) for _, p in pieces],
        }
        if keep_ids:
            out["ids"] = list_array([np.frombuffer(p, "<i4") for _, p in pieces], pa.int32())
        return out

    return map_batches(docs.select(id_col, text_col), cut, fields)


def best_fit(lengths: np.ndarray, capacities: Sequence[float], weights: Sequence[float], rule: str) -> np.ndarray:
    """The sequence number of each piece; ``lengths`` are placed in the order given."""
    size = np.asarray(capacities, float)
    demand = np.column_stack([lengths, np.ones(len(lengths)), np.asarray(lengths, float) ** 2]) / size
    weight = np.asarray(weights, float)
    residual = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)
    placed = np.empty(len(lengths), np.int64)
    n_open = made = 0
    smallest = demand[:, 0].min() if len(lengths) else 0
    for i, need in enumerate(demand):
        left = residual[:n_open] - need
        fits = np.flatnonzero(left.min(axis=1) >= -1e-12) if n_open else ()
        if len(fits):
            if rule == "norm":
                best = fits[np.argmin((left[fits] ** 2) @ weight)]
            else:
                best = fits[np.argmax(residual[fits] @ (weight * need))]
            residual[best] = left[best]
        else:
            best = n_open
            residual[best], number[best] = 1 - need, made
            n_open, made = n_open + 1, made + 1
        placed[i] = number[best]
        if residual[best].min() < -1e-12 or residual[best, 0] < smallest - 1e-12:
            n_open -= 1
            residual[best], number[best] = residual[n_open], number[n_open]
    return placed


def pack_pieces(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_attention: float | None = None,
                weights: Sequence[float] = (1.0, 0.01, 0.01), rule: str = "norm",
                group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's place in its sequence, gapless from 0) to ``pieces``.

    ``pieces`` needs ``length``, at most ``capacity``. A piece that alone costs
    more attention than ``max_attention`` is an error. By default only the
    token capacity binds. Repeated rows are packed as separate pieces; no rows
    give no rows.
    """
    capacities = (capacity, max_documents or capacity, max_attention or float(capacity) ** 2)
    table = saved(pieces.drop("sequence_id", "offset", "_row").withColumn("_row", F.monotonically_increasing_id()),
                  "pieces")
    total, longest = table.agg(F.sum("length"), F.max("length")).first()
    if longest and (longest > capacity or longest**2 > capacities[2]):
        raise ValueError(f"a piece of {longest} tokens exceeds a sequence's capacity")
    groups = max(1, round((total or 0) / group_tokens))
    schema = T.StructType([*pieces.drop("sequence_id", "offset", "_row").schema.fields,
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    arrow = arrow_schema(schema)

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("_row", "ascending")])
        lengths = group.column("length").to_numpy()
        bins = best_fit(lengths, capacities, weights, rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        first = np.r_[True, np.diff(bins[order]) != 0]
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = begins - begins[first][np.cumsum(first) - 1]
        ids = (group.column("_group")[0].as_py() << 32) + bins
        group = group.drop(["_row", "_group"])
        return group.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)).cast(arrow)

    dealt = table.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, keep_ids: bool = False,
                   **options) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack the pieces into sequences of at most ``capacity`` tokens.

    ``keep_ids`` adds each piece's token ids, from which the sequences can be put together.
    """
    return pack_pieces(tokenize_pieces(docs, tokenizer_path, capacity, keep_ids=keep_ids), capacity, **options)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
