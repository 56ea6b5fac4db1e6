"""Conversations with tool calls as canonical JSON lines, ready for training.

Calls meet their results in a join on the call's identifier, are ordered so that
each follows the calls it depends on, and are checked against the tools' schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import stored

CALL = ["conv_id", "call_id"]


def canonical(text: str) -> Column:
    """JSON with sorted keys and no white space; null if the text is no JSON."""
    return F.to_json(F.try_parse_json(text))


def call_order(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, at_turn, level`` for calls ``conv_id, turn, call_id, after``.

    Sorted by ``at_turn, level``, every call comes after those named in ``after``,
    even if the log holds them in another order. Names of unknown calls are
    ignored. Calls that depend on themselves, directly or in a circle, are left
    out. The rounds grow with the longest chain of dependencies.
    """
    known = calls.select(*CALL, F.col("turn").alias("at_turn")).groupBy(*CALL).agg(F.min("at_turn").alias("at_turn"))
    needs = calls.select(*CALL, F.explode("after").alias("needed")).distinct()
    needs = stored(needs.join(known.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]), "dependencies")
    open_calls = needs.groupBy(*CALL).agg(F.count(F.lit(1)).alias("waits"))
    done = stored(known.join(open_calls, CALL, "left_anti").withColumn("level", F.lit(0)), "ordered")
    while True:
        met = needs.join(done.select("conv_id", F.col("call_id").alias("needed"), F.struct("at_turn", "level").alias("last")), ["conv_id", "needed"])
        ready = (met.groupBy(*CALL).agg(F.count(F.lit(1)).alias("met"), F.max("last").alias("last"))
                 .join(open_calls, CALL).where("met = waits").join(known, CALL).join(done.select(*CALL), CALL, "left_anti"))
        later = F.greatest("at_turn", "last.at_turn")
        new = stored(ready.select(*CALL, later.alias("at_turn"), (F.col("last.level") + 1).alias("level")), "ordered")
        if new.isEmpty():
            return done
        done = done.union(new)


def invalid_arguments(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, problems`` for calls whose arguments break their tool's schema.

    ``schemas`` has a row per argument: ``name`` (the tool), ``field``, ``type``
    (``string``, ``number``, ``boolean``, ``array`` or ``object``) and ``required``.
    """
    given = calls.select(*CALL, "name", F.explode_outer(F.from_json("arguments", "map<string, variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    given = given.where("field is not null").select(
        *CALL, "name", "field", F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object").when(kind == "VOID", "null").otherwise("number").alias("found"))
    expected = calls.select(*CALL, "name").join(schemas, "name")
    compared = expected.join(given.drop("name"), [*CALL, "field"], "full")
    problem = (F.when(F.col("type").isNull(), F.concat(F.lit("unknown argument "), "field"))
               .when(F.col("found").isNull() & F.col("required"), F.concat(F.lit("missing argument "), "field"))
               .when(F.col("found") != F.col("type"), F.concat(F.lit("wrong type of "), "field")))
    broken = compared.select(*CALL, problem.alias("problem"))
    broken = broken.union(calls.join(schemas, "name", "left_anti").select(*CALL, F.lit("unknown tool")))
    broken = broken.union(calls.where(F.try_parse_json("arguments").isNull()).select(*CALL, F.lit("arguments are no JSON")))
    return broken.where("problem is not null").groupBy(*CALL).agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def format_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One JSON line per message and per tool call, with the call's result in it.

    ``messages`` has ``conv_id, turn, role, text, calls, call_id``: ``calls`` lists
    ``id, name, arguments`` (JSON text) and ``after`` (ids it depends on); a message
    with role ``tool`` holds the result of ``call_id``. Returns ``conv_id, at_turn,
    level, place, line, problems``; a conversation in the order of its first three
    numbers is complete, and a conversation of any size is never held in one
    task. Of several results for a call the earliest goes with it, then the smaller
    text; every other one has a line of its own that names the call, unless it is
    a copy in the same turn. Such a further result, a result without a call, and a
    call without a result, with a repeated id, in a circle or against its schema
    says so in ``problems``. Rows without conv_id or turn are kept but link with
    nothing.
    """
    calls = stored(messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name", "call.arguments", "call.after"), "calls")
    results = (messages.where("role = 'tool'").groupBy(*CALL)
               .agg(F.min(F.struct("turn", "text")).alias("result")))
    repeated = calls.groupBy(*CALL).count().where("count > 1").withColumn("repeated", F.lit("repeated call id"))
    linked = (calls.join(results, CALL, "left").join(call_order(calls), CALL, "left")
              .join(invalid_arguments(calls, schemas), CALL, "left").join(repeated.drop("count"), CALL, "left"))
    notes = F.array_compact(F.concat(
        F.coalesce("problems", F.array().cast("array<string>")),
        F.array("repeated", F.when(F.col("result").isNull(), "no result"), F.when(F.col("level").isNull(), "depends on itself"))))
    # fields are named in alphabetical order, which is the canonical one
    line = F.concat(F.lit('{"arguments":'), F.coalesce(canonical("arguments"), F.lit("null")), F.lit(","),
                    F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "name", F.col("result.text").alias("result"))), 2, 1 << 30))
    made = linked.select("conv_id", F.coalesce("at_turn", "turn").alias("at_turn"), (F.coalesce("level", F.lit(0)) + 1).alias("level"),
                         "place", line.alias("line"), notes.alias("problems"))
    taken = calls.select(*CALL).distinct().join(results, CALL).withColumnRenamed("result", "taken")
    spare = (messages.where("role = 'tool'").join(taken, CALL, "left")
             .where(F.col("taken").isNull() | ~F.struct("turn", "text").eqNullSafe(F.col("taken"))))
    further = F.col("taken").isNotNull()
    spare = spare.select("conv_id", "turn", "role", "text", F.when(further, F.col("call_id")).alias("call_id"),
                         F.array(F.when(further, "further result for a call").otherwise("result without a call")).alias("problems"))
    plain = messages.where("role is null or role <> 'tool'").select(
        "conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("call_id"), F.array().cast("array<string>").alias("problems"))
    return made.unionByName(plain.unionByName(spare).select(
        "conv_id", F.col("turn").alias("at_turn"), F.lit(0).alias("level"), F.lit(0).alias("place"),
        F.to_json(F.struct("call_id", F.col("text").alias("content"), "role")).alias("line"), "problems"))
