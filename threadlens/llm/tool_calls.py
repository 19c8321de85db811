"""Tool calls in conversations: linked with their results, ordered, validated, and written as canonical JSON.

Input messages carry ``tool_calls`` (a list of ``id``, ``name`` and JSON
``arguments``) or, in answers of tools, ``tool_call_id``.  An argument may ask
for the result of another call with ``{"$result": "<call id>"}``.  Logs are not
always in order: what needs a result is placed after it, wherever it was
logged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import stored

NEEDED = r'"\$result"\s*:\s*"([^"\\]+)"'
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
# Halves of characters, as a log leaves them where it cuts one.
_SURROGATE = re.compile("[\ud800-\udfff]")


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spare white space and characters as they are; half characters stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _is_of(value: object, kind: str) -> bool:
    """Whether a value has a type of JSON Schema; a type that it does not define admits anything."""
    if isinstance(value, bool):
        return kind == "boolean" or kind not in _TYPES
    return isinstance(value, _TYPES.get(kind, object))


def argument_problem(arguments: object, schema: dict | None) -> str | None:
    """What is wrong with parsed arguments under a JSON Schema (types, required, enum, unknown names), if anything.

    A reference to another call's result may stand for any value.
    """
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    known = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing {name}"
    for name, value in sorted(arguments.items()):
        if name not in known:
            if not schema.get("additionalProperties", True):
                return f"unexpected {name}"
            continue
        if isinstance(value, dict) and set(value) == {"$result"}:
            continue
        kinds = known[name].get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_is_of(value, kind) for kind in kinds):
            return f"{name} is not of type {' or '.join(kinds)}"
        if "enum" in known[name] and value not in known[name]["enum"]:
            return f"{name} is not an allowed value"
    return None


def _written(batches: Iterator[pd.DataFrame], schemas: dict[str, dict]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        problems, lines = [], []
        for kind, role, text, call, name, raw, problem in zip(*(batch[c] for c in (
                "kind", "role", "_text", "call_id", "_name", "_arguments", "problem"))):
            if kind == "call":
                try:
                    arguments = json.loads(raw or "")
                    wrong = argument_problem(arguments, schemas.get(name))
                except (ValueError, RecursionError):
                    arguments, wrong = raw, "arguments are not JSON"
                problem = wrong or problem
                message = {"role": role, "tool_call": {"id": call, "name": name, "arguments": arguments}}
            elif kind == "result":
                message = {"role": role, "tool_call_id": call, "content": text}
            else:
                message = {"role": role, "content": text}
            problems.append(problem)
            lines.append(canonical_json(message))
        yield batch[["_conv", "_turn", "step", "kind", "call_id"]].assign(problem=problems, json=lines)


def _in_order(calls: DataFrame) -> DataFrame:
    """Calls with the turn and depth that put each one after the calls whose results it needs.

    Each pass settles the calls whose needs are settled; there are as many
    passes as calls in the longest chain.  What never settles is in a circle,
    or needs one that is.
    """
    needs = stored(calls.select("_conv", "_call", F.explode(F.array_distinct(
        F.regexp_extract_all("_arguments", F.lit(NEEDED), 1))).alias("_needed")), "call-needs")
    # A need for a call that was never made holds nothing up.
    made = calls.select("_conv", F.col("_call").alias("_needed"))
    open_needs = stored(needs.join(made, ["_conv", "_needed"], "left_semi"), "open-needs")
    waiting = open_needs.select("_conv", "_call").distinct()
    settled = stored(calls.join(waiting, ["_conv", "_call"], "left_anti")
                     .select("_conv", "_call", F.col("_turn").alias("_after"), F.lit(0).alias("_depth")), "settled-calls")
    while True:
        ready = open_needs.join(settled.select("_conv", F.col("_call").alias("_needed"), "_after", "_depth"),
                                ["_conv", "_needed"], "left")
        ready = ready.groupBy("_conv", "_call").agg(
            F.max("_after").alias("_after"), (F.max("_depth") + 1).alias("_depth"),
            F.max(F.col("_depth").isNull()).alias("_blocked")).filter("not _blocked").drop("_blocked")
        ready = ready.join(settled, ["_conv", "_call"], "left_anti").join(calls.select("_conv", "_call", "_turn"), ["_conv", "_call"])
        ready = stored(ready.select("_conv", "_call", F.greatest("_after", "_turn").alias("_after"), "_depth"), "settled-calls")
        if ready.isEmpty():
            return settled
        settled = stored(settled.unionByName(ready), "settled-calls")


def format_tool_conversations(messages: DataFrame, schemas: dict[str, dict], *, conv_column: str = "conv_id",
                              turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for every message, tool call and tool result, as canonical JSON.

    Returns the conversation, its turn, ``step`` (sort a conversation by it),
    ``kind`` (message, call or result), ``call_id``, ``problem`` and ``json``.
    ``problem`` is null or says why a call or result can't be trained on:
    arguments that break the tool's schema, a call without a result, a result
    without a call, a repeated id, or calls that wait for each other.  Of calls
    or results with one id in a conversation the first counts; equal rows are
    one.  Rows keep null roles and texts; a null turn comes first, and rows
    without a conversation are in none, so their calls find no result.
    """
    rows = messages.select(F.col(conv_column).alias("_conv"), F.col(turn_column).cast("long").alias("_turn"),
                           F.col(role_column).alias("role"), F.col(text_column).alias("_text"), "tool_calls", "tool_call_id")
    no_text = F.lit(None).cast("string")
    calls = rows.select("_conv", F.coalesce("_turn", F.lit(-1)).alias("_turn"), "role", F.inline("tool_calls")).select(
        "_conv", "_turn", "role", F.col("id").alias("_call"), F.col("name").alias("_name"), F.col("arguments").alias("_arguments"))
    results = rows.filter("tool_call_id IS NOT NULL").select(
        "_conv", F.coalesce("_turn", F.lit(-1)).alias("_turn"), "role", F.col("tool_call_id").alias("_call"), "_text")

    def first_of(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("_conv", "_call").agg(F.min(F.struct("_turn", *columns)).alias("_first"))

    calls, results = stored(calls.distinct(), "calls"), stored(results.distinct(), "results")
    first_calls = first_of(calls.filter("_conv IS NOT NULL AND _call IS NOT NULL"), "role", "_name", "_arguments")
    first_results = first_of(results.filter("_conv IS NOT NULL"), "role", "_text")
    placed = _in_order(stored(first_calls.select("_conv", "_call", "_first.*"), "first-calls"))

    linked = calls.withColumn("_own", F.struct("_turn", "role", "_name", "_arguments")) \
        .join(first_calls, ["_conv", "_call"], "left") \
        .join(first_results.select("_conv", "_call", F.lit(True).alias("_answered")), ["_conv", "_call"], "left") \
        .join(placed, ["_conv", "_call"], "left")
    repeated = ~F.col("_own").eqNullSafe(F.col("_first"))
    call_rows = linked.select(
        "_conv", "_turn", F.struct(F.coalesce("_after", "_turn").alias("turn"), (2 * F.coalesce("_depth", F.lit(0)) + 1).alias("depth")).alias("step"),
        F.lit("call").alias("kind"), "role", no_text.alias("_text"), F.col("_call").alias("call_id"), "_name", "_arguments",
        F.when(F.col("_first").isNotNull() & repeated, "repeated id").when(F.col("_first").isNotNull() & F.col("_depth").isNull(), "calls wait for each other")
        .when(F.col("_answered").isNull(), "no result").alias("problem"))
    answers = results.withColumn("_own", F.struct("_turn", "role", "_text")).join(first_results, ["_conv", "_call"], "left") \
        .join(placed, ["_conv", "_call"], "left") \
        .join(first_calls.select("_conv", "_call", F.lit(True).alias("_asked")), ["_conv", "_call"], "left")
    result_rows = answers.select(
        "_conv", "_turn", F.struct(F.greatest("_turn", "_after").alias("turn"), (2 * F.coalesce("_depth", F.lit(0)) + 2).alias("depth")).alias("step"),
        F.lit("result").alias("kind"), "role", "_text", F.col("_call").alias("call_id"), no_text.alias("_name"), no_text.alias("_arguments"),
        F.when(F.col("_asked").isNull(), "no call").when(~F.col("_own").eqNullSafe(F.col("_first")), "repeated id").alias("problem"))
    spoken = rows.filter("tool_call_id IS NULL AND (_text IS NOT NULL OR coalesce(size(tool_calls), 0) <= 0)").select(
        "_conv", "_turn", F.struct(F.coalesce("_turn", F.lit(-1)).alias("turn"), F.lit(0).alias("depth")).alias("step"), F.lit("message").alias("kind"),
        "role", "_text", no_text.alias("call_id"), no_text.alias("_name"), no_text.alias("_arguments"), no_text.alias("problem"))
    everything = spoken.unionByName(call_rows).unionByName(result_rows)
    conv_type = everything.schema["_conv"].dataType.simpleString()
    return everything.mapInPandas(
        lambda batches: _written(batches, schemas),
        f"_conv {conv_type}, _turn long, step struct<turn: bigint, depth: int>, kind string, call_id string, problem string, json string",
    ).withColumnsRenamed({"_conv": conv_column, "_turn": turn_column})
