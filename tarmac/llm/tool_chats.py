"""Chats with tool calls as canonical JSON lines, ready to train on.

A result belongs to the call with its identifier, wherever it was logged.  Calls
can use earlier results: an argument ``{"$result": "<call id>"}`` makes a call
depend on another one, and lines are ordered so that it comes after it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

JSON_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
              "array": list, "object": dict, "null": type(None)}


#: Halves of characters beyond U+FFFF, which are no text on their own.
HALVES = re.compile("[\ud800-\udfff]")


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; half a character becomes U+FFFD."""
    return HALVES.sub("\ufffd", json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def parse(text: str) -> object:
    def refuse(name: str):
        raise ValueError(f"{name} is no JSON")

    return json.loads(text, parse_constant=refuse)


def references(value: object) -> set[str]:
    """Identifiers of the calls whose results a JSON value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"} and isinstance(value["$result"], str):
            return {value["$result"]}
        return set().union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def fault(arguments: object, schema: dict | None) -> str | None:
    """Why the arguments don't fit a tool's JSON schema (properties with their
    types, required, additionalProperties); a result in use fits any type."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are no object"
    properties = schema.get("properties", {})
    for name in schema.get("required", []):
        if name not in arguments:
            return f"missing {name}"
    for name, value in sorted(arguments.items()):
        if name not in properties:
            if schema.get("additionalProperties", True) is False:
                return f"unexpected {name}"
            continue
        kinds = properties[name].get("type") or []
        kinds = [kinds] if isinstance(kinds, str) else kinds
        used = isinstance(value, dict) and "$result" in value and references(value)
        if kinds and not used and not any(fits(value, kind) for kind in kinds):
            return f"{name} is no {' or '.join(kinds)}"
    return None


def fits(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean" or kind not in JSON_TYPES
    return isinstance(value, JSON_TYPES.get(kind, object))


def link_tool_calls(messages: DataFrame, calls: DataFrame, results: DataFrame,
                    tools: dict[str, dict]) -> DataFrame:
    """One JSON line for each message, call and result; no row is left out.

    messages: conv_id, turn, role, text; calls: conv_id, turn, call_id, tool,
    arguments (JSON text); results: conv_id, call_id, output; ``tools`` has the
    argument schema of each tool.  Returns conv_id, turn, level, part, call_id,
    status and line; within a conversation the lines go by turn, level, part and
    call_id.  ``status`` of a call and its result is ok, unanswered, unmatched (a result
    without call), what is wrong with the arguments, or with the results they use: a
    circle (cyclic), one of a later turn (premature), or one that is missing or belongs
    to a call that is not ok itself (unfounded).  Of
    several calls or results with one identifier the smallest by turn, then value,
    are linked, and the others are duplicate.  Those without conversation or
    identifier are unidentified.  Neither of these has a level, and results that are
    linked to no call have no turn.  No conversation is gathered in one place, so
    one can be as long as the table.  Any of the tables may be empty.
    """
    @F.pandas_udf("arguments string, fault string, uses array<string>")
    def read(chunks: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for names, texts in chunks:
            rows = []
            for tool, text in zip(names, texts):
                try:
                    value = parse(text or "{}")
                    rows.append((canonical(value), fault(value, tools.get(tool)),
                                 sorted(HALVES.sub("\ufffd", name) for name in references(value))))
                except ValueError:
                    rows.append((canonical(text), "arguments are no JSON", []))
                except RecursionError:
                    rows.append((canonical(text), "arguments are nested too deeply", []))
            yield pd.DataFrame(rows, columns=["arguments", "fault", "uses"])

    key = ["conv_id", "call_id"]
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # Stored, so that a row keeps its number.
    calls, results = (materialize(t.withColumn("row_number", F.monotonically_increasing_id()))
                      for t in (calls.select(*key, "turn", "tool", "arguments"), results.select(*key, "output")))
    first_call = (calls.where(identified).groupBy(*key)
                  .agg(F.min(F.struct("turn", "tool", "arguments", "row_number")).alias("c"))
                  .select(*key, "c.turn", "c.tool", "c.row_number", read("c.tool", "c.arguments").alias("a"))
                  .select(*key, "turn", "tool", "row_number", "a.*"))
    first_call = materialize(first_call)
    first_result = materialize(
        results.where(identified).groupBy(*key)
        .agg(F.min(F.struct(F.col("output").isNull().alias("none"), "output", "row_number")).alias("r"))
        .select(*key, "r.output", F.col("r.row_number").alias("result_number"), F.lit(True).alias("answered")))
    other_calls = calls.join(first_call.select("row_number"), "row_number", "left_anti")
    other_results = results.join(first_result.select(F.col("result_number").alias("row_number")),
                                 "row_number", "left_anti")
    both = materialize(first_call.withColumn("called", F.lit(True)).join(first_result, key, "full"))
    status = (F.when(F.col("called").isNull(), "unmatched").when(F.col("fault").isNotNull(), F.col("fault"))
              .when(F.col("level").isNull(), "cyclic").when(F.col("premature"), "premature")
              .when(~F.col("founded"), "unfounded").when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    linked = both.join(levels(both.where("called")), key, "left").withColumn("status", status)

    @F.pandas_udf("string")
    def write(role: pd.Series, text: pd.Series, call_id: pd.Series, tool: pd.Series,
              arguments: pd.Series) -> pd.Series:
        lines = []
        for r, t, i, n, a in zip(role, text, call_id, tool, arguments):
            line = {"role": r, "content": t, "call_id": i, "tool": n}
            line = canonical({k: v for k, v in line.items() if v is not None})
            lines.append(line if a is None else f'{{"arguments":{a},{line[1:]}')  # the first key in order
        return pd.Series(lines, dtype=object)

    none = F.lit(None).cast("string")
    said = messages.select("conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("part"),
                           none.alias("call_id"), F.lit("ok").alias("status"), "role", "text",
                           none.alias("tool"), none.alias("arguments"))
    called = linked.where("called").select(
        "conv_id", "turn", "level", F.lit(1), "call_id", "status", F.lit("call"), none, "tool", "arguments")
    answered = linked.where("answered").select(
        "conv_id", "turn", "level", F.lit(2), "call_id", "status", F.lit("result"), "output", none, none)
    left_over = F.when(identified, "duplicate").otherwise("unidentified")
    called_too = other_calls.select("conv_id", "turn", F.lit(None), F.lit(1), "call_id", left_over, F.lit("call"), none,
                                    "tool", read("tool", "arguments")["arguments"])
    answered_too = other_results.select("conv_id", F.lit(None), F.lit(None), F.lit(2), "call_id", left_over,
                                        F.lit("result"), "output", none, none)
    return (said.union(called).union(answered).union(called_too).union(answered_too)
            .select("conv_id", "turn", "level", "part", "call_id", "status",
                    write("role", "text", "call_id", "tool", "arguments").alias("line")))


def levels(calls: DataFrame) -> DataFrame:
    """``level`` of each call: 1, or one more than the calls whose results it uses, and
    whether it is ``premature`` (uses a later turn) and ``founded`` (all it uses is sound).

    Each round finds the calls that the last ones made ready, so there are as many
    rounds as the longest chain has calls.  Calls in a circle, or after one, get no level.
    """
    key = ["conv_id", "call_id"]
    sound = F.col("fault").isNull() & F.col("answered").isNotNull()
    uses = materialize(calls.select(*key, "turn", sound.alias("sound"), F.explode("uses").alias("used")))
    free = calls.where(F.size("uses") == 0).select(*key, F.lit(1).alias("level"), F.lit(False).alias("premature"),
                                                   F.lit(True).alias("founded"), "turn", sound.alias("sound"))
    unknown = (uses.select("conv_id", F.col("used").alias("call_id")).distinct().join(calls, key, "left_anti")
               .select(*key, F.lit(0), F.lit(False), F.lit(True), F.lit(None), F.lit(False)))
    known = materialize(free.union(unknown))
    while True:
        before = known.select("conv_id", F.col("call_id").alias("used"), "level", F.col("turn").alias("used_turn"),
                              F.col("sound").alias("used_sound"))
        ready = (uses.join(before, ["conv_id", "used"], "left").groupBy(*key, "turn", "sound")
                 .agg(F.max("level").alias("level"), F.every(F.col("level").isNotNull()).alias("all"),
                      F.coalesce(F.some(F.col("used_turn") > F.col("turn")), F.lit(False)).alias("premature"),
                      F.every("used_sound").alias("founded"))
                 .where("all").join(known, key, "left_anti"))
        ready = materialize(ready.select(*key, F.col("level") + 1, "premature", "founded", "turn",
                                         F.col("sound") & F.col("founded") & ~F.col("premature")))
        if ready.isEmpty():
            return known.where("level > 0").select(*key, "level", "premature", "founded")
        known = known.union(ready)
