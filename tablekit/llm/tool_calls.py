"""Formats tool use in conversations: links calls to their results and orders them.

Calls and results meet by identifier. A call that uses results of other calls
comes after them. Arguments are checked against the tool's schema, and each call
is written as canonical JSON: keys in alphabetical order, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.storage import saved

#: Per tool, its arguments: name -> (type, required). Types are STRING, BIGINT, DOUBLE and BOOLEAN.
Schemas = dict[str, dict[str, tuple[str, bool]]]
CALL = ["conv_id", "call_id"]  # what a call is known by


def _depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: 0 without needs, else one more than the deepest need.

    Each round settles the calls whose needs are all settled, so there are as
    many rounds as the longest chain is deep. Calls in or behind a circle never
    settle and are left out; needs that no call has are ignored.
    """
    need = ["conv_id", "need"]
    ids = calls.select("conv_id", F.col("call_id").alias("need"))
    waiting = saved(calls.select(*CALL, F.explode("needs").alias("need")).distinct().join(ids, need, "left_semi"), "needs")
    ready = saved(calls.select(*CALL).join(waiting, CALL, "left_anti"), "ready-calls")
    settled, depth = ready.withColumn("depth", F.lit(0)), 0
    while not waiting.isEmpty():
        depth += 1
        met = ready.select("conv_id", F.col("call_id").alias("need"))
        left = saved(waiting.join(met, need, "left_anti"), "needs")
        ready = saved(waiting.join(met, need, "left_semi").select(*CALL).distinct().join(left, CALL, "left_anti"), "ready-calls")
        if ready.isEmpty():
            break
        waiting, settled = left, settled.union(ready.withColumn("depth", F.lit(depth)))
    return settled


def argument_error(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (a variant), or null."""
    known = F.lit("unknown tool")
    for tool, fields in schemas.items():
        checks = []
        for field, (kind, required) in fields.items():
            value = F.try_variant_get(arguments, f"$.{field}", "variant")
            found = F.schema_of_variant(value)
            accepted = [kind, "BIGINT"] if kind == "DOUBLE" else [kind]
            right = found.isin(accepted) | (found.startswith("DECIMAL") if kind == "DOUBLE" else F.lit(False))
            if required:
                checks.append(F.when(value.isNull(), f"missing {field}"))
            checks.append(F.when(value.isNotNull() & ~right, f"{field} is not {kind}"))
        names = F.json_object_keys(F.to_json(arguments))
        extra = F.array_except(names, F.array(*map(F.lit, fields)))
        checks.append(F.when(names.isNull(), "not an object").when(F.size(extra) > 0, F.concat(F.lit("unknown "), F.get(extra, F.lit(0)))))
        known = F.when(name == tool, F.coalesce(*checks)).otherwise(known)
    return known


def link(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per call and per result without a call.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), needs (ids
    of calls of the same conversation whose results it uses). ``results``:
    conv_id, turn, call_id, content. An identifier belongs to its conversation, so
    others may use it too. Of rows that repeat it there, the earliest counts; rows
    without an identifier or a conversation are left out. Returns conv_id, call_id, depth, turn, status and
    ``json``; sorting a conversation by depth, turn and call_id puts every call
    after those it needs. ``status`` is ok, no result, no call, circular, or the
    error in the arguments.
    """
    earliest = lambda rows, *columns: (
        rows.filter("call_id IS NOT NULL AND conv_id IS NOT NULL").groupBy(*CALL).agg(F.min(F.struct("turn", *columns)).alias("first"))
        .select(*CALL, "first.*"))
    calls = saved(earliest(calls, "name", "arguments", "needs"), "calls")
    results = earliest(results, "content").select(*CALL, F.col("turn").alias("result_turn"), F.lit(True).alias("answered"), "content")
    joined = (
        calls.join(_depths(calls), CALL, "left").withColumn("called", F.lit(True))
        .join(results.hint("shuffle_hash"), CALL, "full")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("parsed").isNull(), "arguments are not JSON")
        .otherwise(F.coalesce(
            argument_error(F.col("name"), F.col("parsed"), schemas),
            F.when(F.col("depth").isNull(), "circular"),
            F.when(F.col("answered").isNull(), "no result"),
            F.lit("ok"))))
    body = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return joined.select(
        "conv_id", "call_id", "depth",
        F.coalesce("turn", "result_turn").alias("turn"), status.alias("status"), body.alias("json"))
