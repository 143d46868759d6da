"""Link tool calls with their results and write them as canonical JSON.

A chat log holds what the assistant asked of tools and, elsewhere, what the tools
gave back. For training, each call is joined with its result by its identifier,
its arguments are checked against the tool's schema, and calls are put in an
order in which each comes after those whose results it uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved
from riskframe.operators.cumulative import small_side
from riskframe.session import work_path

# An argument with this text stands for the result of the call it names.
REFERENCE = r'"\$([^"\\]+)"'
# JSON types as the engine names those of parsed values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 1 for calls that use no other's result, else one more than the latest they use.

    ``calls`` has conv_id, call_id and uses (call ids). References to calls that
    don't exist are passed over. Calls that wait for each other in a circle have
    no step. There are as many rounds as the longest chain has calls.
    Each round writes the calls that it places, and reads only those of the round before.
    """
    ids = ["conv_id", "call_id"]
    spark = calls.sparkSession
    path = work_path(spark, f"steps-{uuid.uuid4().hex}")
    wanted = calls.select(*ids, F.explode("uses").alias("used")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waits = saved(wanted.join(known, ["conv_id", "used"]), "waits")
    waiting = saved(waits.groupBy(*ids).agg(F.count(F.lit(1)).alias("needed")), "waiting")
    placed, step = calls.select(*ids).join(waiting, ids, "left_anti"), 1
    while True:
        placed.write.parquet(f"{path}/step={step}")
        if waiting.isEmpty():
            break
        there = spark.read.schema(placed.schema).parquet(f"{path}/step={step}").select("conv_id", F.col("call_id").alias("used"))
        came = waits.join(there, ["conv_id", "used"]).groupBy(*ids).agg(F.count(F.lit(1)).alias("came"))
        left = saved(waiting.join(came, ids, "left").select(*ids, (F.col("needed") - F.coalesce("came", F.lit(0))).alias("needed")), "waiting")
        placed, waiting, step = left.where("needed = 0").select(*ids), left.where("needed > 0"), step + 1
        if placed.isEmpty():
            break
    return spark.read.schema(calls.select(*ids, F.lit(1).alias("step")).schema).parquet(path)


def argument_errors(arguments: Column, fields: Column) -> Column:
    """What is wrong with ``arguments`` (map of parsed values) by ``fields`` (array of field, type, required)."""
    def fits(f: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(arguments, f["field"]))
        right = F.lit(False)
        for name, pattern in TYPES.items():
            right = right | (f["type"] == name) & kind.rlike(f"^(?:{pattern})")
        return right

    given = F.map_keys(arguments)
    missing = F.transform(F.filter(fields, lambda f: f["required"] & ~F.array_contains(given, f["field"])), lambda f: F.concat(F.lit("missing "), f["field"]))
    wrong = F.transform(F.filter(fields, lambda f: F.array_contains(given, f["field"]) & ~fits(f)), lambda f: F.concat(F.lit("wrong type of "), f["field"]))
    unknown = F.transform(F.array_except(given, F.transform(fields, lambda f: f["field"])), lambda name: F.concat(F.lit("unknown "), name))
    return (F.when(fields.isNull(), F.array(F.lit("unknown tool"))).when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.concat(missing, wrong, F.array_sort(unknown))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, step, turn, call_id, errors and json.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text),
    ``results`` conv_id, call_id and content, and ``tools`` a row per argument:
    name, field, type (a JSON type) and required. In order of step and turn, each
    call of a conversation follows those whose results it uses. The JSON has
    its keys in alphabetical order and no white space between values, so equal
    calls give equal texts.

    Rows without conversation or call id can't be linked and have no step.
    If an id is repeated, the first call by turn and text stands for all. A
    call without a result has none in its JSON, and says so in its errors.
    Arguments that are no JSON stand in it as the text ``raw_arguments``.
    Results without a call are left out.
    """
    ids = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    once = (calls.where(named).groupBy(*ids).agg(F.min(F.struct("turn", "name", "arguments")).alias("first")).select(*ids, "first.*")
            .unionByName(calls.where(~named).select(*ids, "turn", "name", "arguments")))
    once = saved(once.withColumn("uses", F.coalesce(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)), F.array().cast("array<string>"))), "calls")
    answers = results.where(named).groupBy(*ids).agg(F.min("content").alias("content"))
    schemas = tools.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("field", "type", "required"))).alias("fields"))
    parsed = F.try_parse_json("arguments")
    rows = (once.join(steps(once.where(named)), ids, "left").join(answers, ids, "left").join(small_side(schemas), "name", "left")
            .withColumn("values", parsed.try_cast("map<string,variant>")))
    problems = F.concat(argument_errors(F.col("values"), F.col("fields")),
                        F.when(F.col("step").isNull(), F.array(F.lit("no order"))).otherwise(F.array()),
                        F.when(F.col("content").isNull(), F.array(F.lit("no result"))).otherwise(F.array()))
    body = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.when(parsed.isNull(), F.col("arguments")).alias("raw_arguments"), F.col("content").alias("result")))
    return rows.select("conv_id", "step", "turn", "call_id", problems.alias("errors"), body.alias("json"))
