"""Tool calls in conversations: linked to their results, ordered, validated and serialised.

Calls and results are joined by conversation and call identifier. Calls whose
arguments refer to the results of other calls are placed after them: a call
keeps its own turn unless it refers to a call that is ready only later, so
that only calls logged out of order are moved. Positions are passed along such
references in rounds of joins, never by gathering a conversation in one task.
Arguments are checked against the tool's schema, and each call becomes one
line of canonical JSON: keys sorted, no blanks, non-ASCII text as it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convframe.llm.textops import map_batches, saved

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


#: Arguments may nest this deep.
MAX_DEPTH = 100
_SURROGATE = re.compile("[\ud800-\udfff]")


def encodable(text: str) -> str:
    """``text`` with lone surrogates, which no encoding can hold, as the escapes that JSON has for them."""
    return _SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical_json(value: object) -> str:
    """Strict JSON; numbers that JSON can't hold raise ``ValueError``."""
    return encodable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _too_deep(value: object) -> bool:
    level = [value]
    for _ in range(MAX_DEPTH):
        level = [v for x in level if isinstance(x, (dict, list)) for v in (x.values() if isinstance(x, dict) else x)]
        if not level:
            return False
    return True


def parse_arguments(text: str | None) -> tuple[object, str]:
    """The value of a JSON text and its canonical form; ``ValueError`` if it has none or nests too deeply."""
    try:
        value = json.loads(text or "{}")
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if _too_deep(value):
        raise ValueError("nested too deeply")
    return value, canonical_json(value)


def _is_of_type(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (kind == "number" or isinstance(value, int) or value.is_integer())
    return isinstance(value, _TYPES[kind])


def schema_errors(value: object, schema: Mapping, path: str = "$") -> list[str]:
    """How ``value`` breaks a JSON schema of type, enum, properties, required, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    if kinds and not any(_is_of_type(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not an allowed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", ()) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def references(value: object) -> list[str]:
    """Identifiers of the calls that arguments refer to, each as an object with the single key ``$result``."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return [value["$result"]]
        return sorted({r for v in value.values() for r in references(v)})
    return sorted({r for v in value for r in references(v)}) if isinstance(value, list) else []


def _without_references(value: object, schema: Mapping) -> object:
    """Arguments without the properties that another call's result will fill, and the schema to match."""
    if not isinstance(value, dict):
        return value, schema
    open_keys = {k for k, v in value.items() if isinstance(v, dict) and set(v) == {"$result"}}
    return ({k: v for k, v in value.items() if k not in open_keys},
            {**schema, "required": [r for r in schema.get("required", ()) if r not in open_keys]})


def _checked(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Calls with canonical arguments, references and schema errors."""
    fields = [*calls.schema.fields, T.StructField("needs", T.ArrayType(T.StringType())),
              T.StructField("errors", T.ArrayType(T.StringType()))]

    names = calls.columns

    def check(batch: pa.RecordBatch) -> dict:
        columns = dict(zip(names, batch.columns, strict=True))
        arguments, needs, errors = [], [], []
        for name, text in zip(columns["name"].to_pylist(), columns["arguments"].to_pylist(), strict=True):
            try:
                value, plain = parse_arguments(text)
            except ValueError:
                arguments.append(text)
                needs.append([])
                errors.append(["$: not JSON"])
                continue
            arguments.append(plain)
            needs.append([encodable(r) for r in references(value)])
            found = schema_errors(*_without_references(value, tools[name])) if name in tools else ["unknown tool"]
            errors.append([encodable(e) for e in found])
        return columns | {"arguments": arguments, "needs": needs, "errors": errors}

    return map_batches(calls, check, fields)


def _positions(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, position, cyclic): ``position`` sorts every call after all that it needs.

    A position is (turn, step). A call that needs one ready at its own turn or
    later takes that position and the next step. A round moves calls by one
    reference, so there are as many rounds as the longest run of calls logged
    out of order. References in a circle would move for ever: a conversation
    is given up once it has been moving for more rounds than it has calls that
    ever moved, and those still moving are marked.
    """
    place = F.struct(F.col("turn").alias("turn"), F.lit(0).cast("long").alias("step"))
    needs = saved(calls.select("conv_id", F.explode("needs").alias("other"), "call_id").distinct(), "needs")
    now = saved(calls.groupBy("conv_id", "call_id").agg(F.min(place).alias("position")).withColumns(
        {"moved": F.lit(False), "moving": F.lit(False), "cyclic": F.lit(False)}), "positions")
    rounds = 0
    while True:
        rounds += 1
        ready = now.select("conv_id", F.col("call_id").alias("other"), F.struct(
            F.col("position.turn").alias("turn"), (F.col("position.step") + 1).alias("step")).alias("after"))
        least = needs.join(ready, ["conv_id", "other"]).groupBy("conv_id", "call_id").agg(F.max("after").alias("after"))
        later = (F.col("after") > F.col("position")) & (F.col("after.turn") >= F.col("position.turn")) & ~F.col("cyclic")
        step = now.join(least, ["conv_id", "call_id"], "left").withColumn("moving", F.coalesce(later, F.lit(False)))
        step = saved(step.select(
            "conv_id", "call_id", F.when(F.col("moving"), F.col("after")).otherwise(F.col("position")).alias("position"),
            (F.col("moved") | F.col("moving")).alias("moved"), "moving", "cyclic"), "positions")
        moving = step.where("moving").select("conv_id").distinct()
        if moving.isEmpty():
            return step.select("conv_id", "call_id", "position", "cyclic")
        endless = step.join(moving, "conv_id", "left_semi").where("moved").groupBy("conv_id").count().where(
            F.col("count") < rounds).select("conv_id", F.lit(True).alias("endless"))
        now = step.join(endless, "conv_id", "left").withColumn(
            "cyclic", F.col("cyclic") | (F.col("moving") & F.coalesce("endless", F.lit(False)))).drop("endless")
        now = saved(now, "positions")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per call and result that belong together, and one per call or result left alone.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text). ``results``:
    conv_id, turn, call_id, content. ``tools``: the argument schema of each tool.

    Returned: conv_id, call_id, name, call_turn, result_turn, sort_turn and
    sort_step (the order inside the conversation), status (``linked``,
    ``no_result``, ``no_call``), errors, and record, the canonical JSON of all
    of these that are not null. Rows that repeat are one; a second, different
    result of a call gives a second row. Null identifiers link to nothing.
    Arguments that are no JSON, hold numbers that JSON can't or nest over 100
    deep are kept as text with an error. Calls in a circle of references, or that
    need one in it, keep the order of turns and get an error, as do references to
    calls that do not exist. Other columns are not carried.
    """
    asked = calls.select("conv_id", F.col("turn").cast("long").alias("turn"), "call_id", "name", "arguments").distinct()
    asked = saved(_checked(asked, tools), "calls")
    places = _positions(asked.where("conv_id is not null and call_id is not null"))
    broken = asked.select("conv_id", "call_id", F.explode("needs").alias("need")).join(
        places.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti").groupBy(
        "conv_id", "call_id").agg(F.lit("refers to an unknown call").alias("broken"))
    placed = asked.join(places, ["conv_id", "call_id"], "left").join(broken, ["conv_id", "call_id"], "left")
    placed = placed.select(
        "conv_id", "call_id", "name", F.col("turn").alias("call_turn"), "arguments",
        F.concat("errors", F.array_compact(F.array("broken", F.when(F.col("cyclic"), "waits for calls that refer to each other in a circle")))).alias("errors"),
        F.coalesce("position.turn", "turn").alias("sort_turn"), F.coalesce("position.step", F.lit(0)).alias("sort_step"))
    given = results.select("conv_id", "call_id", F.col("turn").cast("long").alias("result_turn"), "content").distinct()
    both = placed.withColumn("_call", F.lit(True)).join(given.withColumn("_result", F.lit(True)), ["conv_id", "call_id"], "full")
    both = both.select(
        "conv_id", "call_id", "name", "call_turn", "result_turn", F.coalesce("sort_turn", "result_turn").alias("sort_turn"),
        F.coalesce("sort_step", F.lit(0)).alias("sort_step"),
        F.when(F.col("_call").isNull(), "no_call").when(F.col("_result").isNull(), "no_result").otherwise("linked").alias("status"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), "arguments", "content")
    fields = [*[f for f in both.schema.fields if f.name not in ("arguments", "content")], T.StructField("record", T.StringType())]

    names = both.columns

    def write(batch: pa.RecordBatch) -> dict:
        records = []
        for row in batch.to_pylist():
            if row["arguments"] is not None and "$: not JSON" not in row["errors"]:
                row["arguments"] = json.loads(row["arguments"])
            records.append(canonical_json({k: v for k, v in row.items() if v is not None}))
        return dict(zip(names, batch.columns, strict=True)) | {"record": records}

    return map_batches(both, write, fields)
