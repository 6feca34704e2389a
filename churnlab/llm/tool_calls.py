"""Linking tool calls with their results and writing them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.sources.stage import stage

# What the type of a JSON value starts with, for each type a parameter can ask for.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT"}


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with the arguments (a variant) of a call, as sorted messages.

    ``tools`` gives the parameters of each tool: name to (type, required).
    """
    keys = F.json_object_keys(F.to_json(arguments))
    errors = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        found = [F.transform(F.array_except(keys, F.array(*map(F.lit, parameters)).cast("array<string>")),
                             lambda k: F.concat(F.lit("unexpected "), k))]
        for parameter, (kind, required) in parameters.items():
            given = F.array_contains(keys, parameter)
            actual = F.schema_of_variant(F.try_variant_get(arguments, f"$['{parameter}']", "variant"))
            wrong = given & ~F.coalesce(actual, F.lit("VOID")).rlike(f"^({TYPES[kind]})")
            missing = ~given if required else F.lit(False)
            found.append(F.when(missing, F.array(F.lit(f"missing {parameter}")))
                         .when(wrong, F.array(F.lit(f"{parameter} is not {kind}")))
                         .otherwise(F.array().cast("array<string>")))
        errors = F.when(name == tool, F.array_sort(F.concat(*found))).otherwise(errors)
    return F.when(arguments.isNull() | keys.isNull(), F.array(F.lit("not a JSON object"))).otherwise(errors)


def call_levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call: 0 without a known predecessor, else one more than ``after``'s; null in a cycle.

    Every round doubles the distance looked back, so a chain of n calls takes log n rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    paths = stage(calls.join(known.withColumn("_known", F.lit(True)), ["conv_id", "after"], "left")
                  .select("conv_id", "call_id", F.when(F.col("_known"), F.col("after")).alias("up"),
                          F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("level")), "paths")
    open_before, open_now = None, paths.where("up is not null").count()
    while open_now and open_now != open_before:
        above = paths.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"),
                             F.col("level").alias("_level"))
        paths = stage(paths.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("_up").alias("up"),
            (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level")), "paths")
        open_before, open_now = open_now, paths.where("up is not null").count()
    return paths.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call, with its result, level, argument errors and canonical JSON.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and after
    (the call whose result it uses, or null); ``results`` has conv_id, call_id,
    turn and content.  Of several calls or results with one id the earliest
    counts.  A call without a result has a null one; a result without a call
    keeps its row, with the error "no call".  Rows without an id are left out.
    Sorted by conversation, level, turn and id, every call follows what it uses.
    In canonical JSON keys are sorted and there is no white space.
    """
    ids = ["conv_id", "call_id"]
    own = F.struct("turn", "name", "arguments", "after")
    calls = (calls.dropna(subset=ids).groupBy(*ids).agg(F.min(own).alias("c")).select(*ids, "c.*"))
    answer = F.struct(F.col("turn"), F.col("content"))
    answers = results.dropna(subset=ids).groupBy(*ids).agg(F.min(answer).alias("r")).select(
        *ids, F.lit(True).alias("answered"), F.col("r.content").alias("result"))
    parsed = (calls.join(call_levels(calls), ids).withColumn("given", F.try_parse_json("arguments"))
              .withColumn("errors", argument_errors(F.col("name"), F.col("given"), tools)))
    linked = parsed.join(answers, ids, "full")
    errors = F.when(F.col("errors").isNull(), F.array(F.lit("no call"))).otherwise(F.col("errors"))
    message = F.struct(F.to_json("given").alias("arguments"), F.col("call_id").alias("id"), "name", "result")
    return linked.select(*ids, "level", "turn", "name", F.to_json("given").alias("arguments"), "result",
                         errors.alias("errors"),
                         F.to_json(F.try_parse_json(F.to_json(message))).alias("message"))
