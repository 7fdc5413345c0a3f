"""Tool calls in chats: linked to their results, ordered, checked and serialised.

An assistant turn may hold a JSON array of calls, each with ``id``, ``name``,
``arguments`` and, if it needs the results of others, their ids in ``after``.
A tool turn holds one result, an object with ``call_id`` and ``content``.
Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.staging import stage

CALLS = "array<struct<id:string,name:string,arguments:string,after:array<string>>>"


def tool_calls(turns: DataFrame) -> DataFrame:
    """One row per call; text that is no array of calls has none."""
    calls = turns.filter("role = 'assistant' AND startswith(ltrim(text), '[')").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)).alias("item", "call")
    )
    return calls.select(
        "conv_id", F.col("call.id").alias("call_id"), "turn", "item", F.col("call.name").alias("tool"),
        F.col("call.arguments").alias("arguments"), F.coalesce("call.after", F.array().cast("array<string>")).alias("after"),
    ).filter("call_id IS NOT NULL")


def calls_meant(calls: DataFrame, asks: DataFrame) -> DataFrame:
    """Which call an id means: ``(ask, latest, first)`` for each of ``asks``.

    ``asks`` has ``conv_id, call_id, turn, place, ask``.  ``latest`` is the last
    call with that id up to there, ``first`` the first in the conversation.
    Within a turn, calls come after asks of place 0 and before those of place 2.
    """
    own = calls.select("conv_id", "call_id", "turn", F.lit(1).alias("place"), "item", "call")
    both = own.unionByName(asks.filter("conv_id IS NOT NULL"), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "call_id")
    so_far = same.orderBy("turn", "place", "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(F.when(F.col("call").isNotNull(), F.struct("turn", "item", "call"))).over(same)
    found = both.select("ask", F.last("call", ignorenulls=True).over(so_far).alias("latest"), first["call"].alias("first"))
    return found.filter("ask IS NOT NULL")


def tool_results(turns: DataFrame, calls: DataFrame) -> DataFrame:
    """The first result of each call; a result belongs to the latest earlier call with its id."""
    text = turns.filter("role = 'tool'").select("conv_id", "turn", F.from_json("text", "call_id string, content string").alias("r"))
    asks = text.filter("r.call_id IS NOT NULL").select(
        "conv_id", "r.call_id", "turn", F.lit(0).alias("place"), F.struct("turn", "r.content").alias("ask")
    )
    found = calls_meant(calls, asks).filter("latest IS NOT NULL")
    return found.groupBy(F.col("latest").alias("call")).agg(F.min("ask").alias("result"))


def call_depths(calls: DataFrame) -> DataFrame:
    """``(call, depth)``: 0 for calls that need no other, else one above those.

    A needed id means the latest call up to that turn, else the first later one.
    Ids that no call has count as met.  Calls in a circle, and those that need
    them, get no row.
    """
    ids = calls.select("call")
    asks = calls.select("conv_id", F.col("call_id").alias("_own"), "turn", F.col("call").alias("ask"), F.explode("after").alias("call_id"))
    # A call that needs its own id means an earlier call.
    asks = asks.withColumn("place", F.when(F.col("call_id") == F.col("_own"), 0).otherwise(2)).drop("_own")
    needs = calls_meant(calls, asks).select(F.col("ask").alias("call"), F.coalesce("latest", "first").alias("needed"))
    needs = stage(needs.filter("needed IS NOT NULL").distinct(), "needs")
    placed = ids.join(needs, "call", "left_anti").withColumn("depth", F.lit(0))
    if needs.isEmpty():
        return placed
    depth, placed = 0, stage(placed, "placed")
    while True:
        depth += 1
        met = placed.select(F.col("call").alias("needed"))
        waiting = needs.join(met, "needed", "left_anti").select("call")
        ready = needs.select("call").distinct().join(waiting, "call", "left_anti").join(placed, "call", "left_anti")
        ready = stage(ready.withColumn("depth", F.lit(depth)), "ready")
        if ready.isEmpty():
            return placed
        placed = placed.unionByName(ready)


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(call, problems)`` for calls whose arguments break their tool's schema.

    ``schemas`` has ``tool, parameter, type, required``; types are those of JSON
    in Spark's names (STRING, BIGINT, DOUBLE, BOOLEAN, ARRAY, OBJECT).
    """
    value = F.try_parse_json("arguments")
    given = calls.select("call", "tool", F.from_json("arguments", "map<string,variant>").alias("_given"), value.alias("_value"))
    names = given.select("call", "tool", F.explode("_given").alias("parameter", "_argument"))
    typed = names.select(
        "call", "tool", "parameter",
        F.regexp_extract(F.schema_of_variant("_argument"), r"^\w+", 0).alias("found"),
    )
    known = schemas.select("tool").distinct()
    wrong = typed.join(schemas, ["tool", "parameter"], "left").filter("type IS NULL OR type <> found").select(
        "call", F.concat(F.when(F.col("type").isNull(), "unknown ").otherwise("type of "), "parameter").alias("problem")
    )
    missing = given.join(schemas.filter("required"), "tool").filter(
        "_given IS NULL OR NOT array_contains(map_keys(_given), parameter)"
    ).select("call", F.concat(F.lit("missing "), "parameter").alias("problem"))
    strange = calls.join(known, "tool", "left_anti").select("call", F.lit("unknown tool").alias("problem"))
    broken = given.filter("_value IS NULL").select("call", F.lit("arguments are no JSON").alias("problem"))
    every = wrong.unionByName(missing).unionByName(strange).unionByName(broken)
    return every.groupBy("call").agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def link_tool_calls(turns: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each call with its result, its place in the order of work, and its canonical JSON.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id, depth, turn,
    item, call_id, tool, answered, problems, record``; sorting a conversation by
    ``depth, turn, item`` puts calls after those they need.  ``depth`` is null
    for calls in a circle.  ``record`` is JSON with sorted keys and no spaces.
    Where an id is used again in a conversation, a result belongs to the latest
    call before it.  Repeated rows count once.  Nulls, plain text and results
    without an earlier call are ignored.
    """
    # Ids may recur, so each call gets a number of its own, fixed when it is staged.
    calls = stage(tool_calls(turns).distinct().withColumn("call", F.monotonically_increasing_id()), "calls")
    # Numbers are spread evenly, so both sides are hashed, not sorted.
    linked = calls.join(tool_results(turns, calls).hint("shuffle_hash"), "call", "left")
    linked = linked.join(call_depths(calls), "call", "left").join(argument_problems(calls, schemas), "call", "left")
    value = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.array("arguments")))
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result"), "after"))
    # Arguments that are no JSON stand as a text in an array.
    record = F.concat(F.lit('{"arguments":'), value, F.lit(","), F.substring(rest, 2, 1 << 30))
    return linked.select(
        "conv_id", "depth", "turn", "item", "call_id", "tool", F.col("result").isNotNull().alias("answered"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        F.to_json(F.parse_json(record)).alias("record"),
    )
