"""Linking tool calls in chats to their results, in an order that respects what they depend on.

Everything here is built from DataFrame functions: calls and results meet in an equi-join on the call's identifier,
arguments are parsed to variants and checked against the tools' schemas, and messages are written as canonical JSON
(object keys sorted, no spaces).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakspark.llm.stored import stored

# JSON Schema types and the variant types that satisfy them.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``(call_id, level)``: 0 for calls that depend on no other, else one more than the highest level they depend on.

    ``calls`` has ``call_id`` and ``depends_on``, an array of call ids; ids that are no call, and a call's own, are
    ignored. Sorted by level, every call comes after those it depends on. Calls in a circle, or behind one, are left
    out. Each round settles one level, so there are as many rounds as the longest chain has links; only the
    dependencies still open are read again.
    """
    spark = calls.sparkSession
    ids = calls.select("call_id")
    edges = calls.select("call_id", F.explode(F.array_distinct("depends_on")).alias("needs"))
    edges = edges.filter("needs <> call_id").join(ids.select(F.col("call_id").alias("needs")), "needs", "left_semi")
    edges = stored(spark, edges.select("call_id", "needs"), "dependencies")
    settled = ids.join(edges, "call_id", "left_anti").withColumn("level", F.lit(0))
    levels = [stored(spark, settled, "level")]
    while not edges.isEmpty():
        done = levels[-1].select(F.col("call_id").alias("needs"))
        left = stored(spark, edges.join(done, "needs", "left_anti").select("call_id", "needs"), "dependencies")
        settled = edges.select("call_id").distinct().join(left, "call_id", "left_anti")
        settled = stored(spark, settled.withColumn("level", F.lit(len(levels))), "level")
        if settled.isEmpty():
            break
        levels.append(settled)
        edges = left
    return reduce(DataFrame.unionByName, levels)


def _problems(arguments: Column) -> Column:
    """What is wrong with a call's arguments, given its tool's ``types`` and ``required`` parameters."""
    given = F.map_keys(arguments)
    missing = F.transform(F.array_except("required", given), lambda p: F.concat(F.lit("missing "), p))
    unknown = F.transform(
        F.array_except(given, F.map_keys("types")), lambda p: F.concat(F.lit("unknown "), p)
    )
    pattern = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))

    def fits(entry: Column) -> Column:
        wanted = F.try_element_at("types", entry["key"])
        allowed = F.coalesce(F.try_element_at(pattern, wanted), F.lit(".*"))
        return wanted.isNull() | F.rlike(F.schema_of_variant(entry["value"]), F.concat(F.lit("^("), allowed, F.lit(")$")))

    wrong = F.transform(
        F.filter(F.map_entries(arguments), lambda e: ~fits(e)), lambda e: F.concat(F.lit("mistyped "), e["key"])
    )
    return F.array_sort(F.concat(missing, unknown, wrong))


def _node(call_id: Column) -> Column:
    """A call's name among those of all conversations."""
    return F.to_json(F.array(F.col("conv_id").cast("string"), call_id.cast("string")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``level``, ``answered``, ``problems`` and the ``message``.

    ``calls`` has ``conv_id``, ``call_id``, ``tool``, ``arguments`` (JSON text) and ``depends_on`` (array of call ids),
    ``results`` has ``call_id`` and ``content``, ``schemas`` has ``tool``, ``parameter``, ``type`` (a JSON Schema type) and
    ``required``. Within a conversation, calls sorted by ``level`` follow those they depend on; it is null for calls in
    a circle. ``message`` is the call with its arguments and result as canonical JSON; absent parts are left out.

    ``problems`` names missing, unknown and mistyped arguments, arguments that are no JSON object, and unknown tools.
    A call is known by its conversation and its id; different conversations may use the same ids. Results may have a
    ``conv_id``, too; those without that column belong to all calls with their id. Calls without an id are ignored. Of
    several calls with one id in a conversation, the first in column order counts; of several results, the first in text
    order. Results without a call are ignored, and so are other columns.
    """
    spark = calls.sparkSession
    columns = ["tool", "arguments", "depends_on"]
    calls = calls.filter("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct(*columns)).alias("c"))
    calls = stored(spark, calls.select("conv_id", "call_id", "c.*").withColumn("node", _node(F.col("call_id"))), "tool-calls")
    needs = F.transform("depends_on", _node)
    levels = dependency_levels(calls.select(F.col("node").alias("call_id"), needs.alias("depends_on")))
    own = "node" if "conv_id" in results.columns else "call_id"
    name = _node(F.col("call_id")) if own == "node" else F.col("call_id")
    results = results.filter("call_id IS NOT NULL").groupBy(name.alias(own)).agg(
        F.min("content").alias("content"), F.lit(True).alias("answered")
    )
    known = schemas.filter("tool IS NOT NULL AND parameter IS NOT NULL").dropDuplicates(["tool", "parameter"])
    known = known.groupBy("tool").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", F.coalesce("type", F.lit("any"))))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"),
    )
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    arguments = F.from_json(F.when(is_object, F.col("arguments")), "map<string, variant>")
    problems = (
        F.when(F.col("types").isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object, F.array(F.lit("arguments are no object")))
        .otherwise(_problems(arguments))
    )
    message = F.struct(
        parsed.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")
    )
    return (
        calls.join(results, own, "left")
        .join(levels.withColumnRenamed("call_id", "node"), "node", "left")
        .join(known, "tool", "left")
        .select(
            "conv_id",
            "call_id",
            "level",
            F.coalesce("answered", F.lit(False)).alias("answered"),
            problems.alias("problems"),
            F.to_json(message).alias("message"),
        )
    )
