"""Tool calls of chat conversations, linked to their results and validated.

Calls and results are hash-joined on their identifiers. A call whose arguments
name the result of another one, as ``"$<call id>"``, comes after it. How long the
chain of such references behind a call is gives the order. Chains are followed in
rounds that double the distance covered, so a chain of a thousand calls takes
about ten. Everything is keyed by conversation and call, so a conversation of any
length spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.operators.joins import join_small
from logrank.session import state_root

MAX_BROADCAST_TOOLS = 10_000

# The SQL types that a JSON value of each schema type can have.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
              "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no white space; null when ``text`` is not JSON."""
    return F.to_json(F.try_parse_json(text))


def _argument_errors(params: Column, values: Column) -> Column:
    """What the arguments ``values`` (a map) lack or have against the schema ``params``."""
    def fits(param: Column) -> Column:
        kind = F.schema_of_variant(values[param["name"]])
        allowed = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
        return F.rlike(kind, F.concat(F.lit("^("), allowed[param["type"]], F.lit(")")))

    given = F.map_keys(values)
    missing = F.filter(params, lambda p: p["required"] & ~F.array_contains(given, p["name"]))
    wrong = F.filter(params, lambda p: F.array_contains(given, p["name"]) & ~fits(p))
    unknown = F.array_except(given, F.transform(params, lambda p: p["name"]))
    return F.array_sort(F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing:"), p["name"])),
        F.transform(wrong, lambda p: F.concat(F.lit("type:"), p["name"])),
        F.transform(unknown, lambda name: F.concat(F.lit("unknown:"), name))))


def _numbered(calls: DataFrame) -> DataFrame:
    """Each distinct call once, with a number ``node`` of its own.

    ``occurrence`` counts the turns that use its identifier, ``place`` the different
    calls with that identifier in one turn.
    """
    same = Window.partitionBy("conv_id", "call_id")
    turn = Window.partitionBy("conv_id", "call_id", "turn").orderBy("name", "arguments")
    copy = Window.partitionBy("conv_id", "call_id", "turn", "name", "arguments").orderBy("name")
    return (calls.filter("conv_id IS NOT NULL AND call_id IS NOT NULL")
            .select("conv_id", "call_id", "turn", "name", "arguments",
                    F.dense_rank().over(same.orderBy("turn")).alias("occurrence"),
                    F.dense_rank().over(turn).alias("place"), F.row_number().over(copy).alias("copy"))
            .filter("copy = 1").drop("copy")
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())


def _answers(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The results of each ``occurrence`` of an identifier, numbered by ``place``.

    They are those from its turn on, up to the turn that uses the identifier again.
    """
    none = F.lit(None)
    marks = calls.select("conv_id", "call_id", "turn", "occurrence",
                         none.cast("string").alias("content"))
    rows = marks.withColumn("answer", F.lit(False)).union(results.select(
        "conv_id", "call_id", "turn", none.cast("int"), "content", F.lit(True)))
    latest = Window.partitionBy("conv_id", "call_id").orderBy(
        "turn", "answer").rowsBetween(Window.unboundedPreceding, 0)
    dealt = rows.withColumn("occurrence", F.max("occurrence").over(latest)).filter(
        "answer AND occurrence IS NOT NULL")
    order = Window.partitionBy("conv_id", "call_id", "occurrence").orderBy("turn", "content")
    return dealt.select("conv_id", "call_id", "occurrence", F.row_number().over(order).alias("place"),
                        F.struct("content").alias("answer"))


def _references(calls: DataFrame) -> DataFrame:
    """``node, needs``: the calls whose results each call's arguments name.

    An identifier means its latest other call up to the same turn, or else its first one.
    """
    names = F.regexp_extract_all("arguments", F.lit(r'[:,\[]\s*"\$([^"\\]+)"(?!\s*:)'), F.lit(1))
    none = F.lit(None).cast("long")
    asking = calls.select("conv_id", F.explode(F.array_distinct(names)).alias("call_id"), "turn",
                          F.col("node").alias("asks"), none.alias("node"))
    rows = asking.union(calls.select("conv_id", "call_id", "turn", none, "node"))
    called = F.when(F.col("node").isNotNull(), F.struct("turn", "node"))
    same = Window.partitionBy("conv_id", "call_id")
    before = same.orderBy("turn")
    now = F.max(called).over(before.rangeBetween(Window.unboundedPreceding, 0))["node"]
    earlier = F.max(called).over(before.rangeBetween(Window.unboundedPreceding, -1))["node"]
    found = rows.select("asks", now.alias("now"), earlier.alias("earlier"),
                        F.min(called).over(same)["node"].alias("first")).filter("asks IS NOT NULL")
    return found.select(F.col("asks").alias("node"), F.coalesce(
        F.when(F.col("now") != F.col("asks"), F.col("now")), "earlier", "first").alias("needs")
    ).filter("needs IS NOT NULL").distinct()


CYCLE = -1


def _depths(waits: DataFrame, longest: int) -> DataFrame:
    """``node, depth``: the length of the longest chain of ``waits`` (``node``, ``needs``)
    from each node on; null for those in or behind a cycle. Nodes that need nothing have no row.

    A row says that a node comes ``plus`` steps after what it ``needs``, or after the start
    where that is null. In each round, every row whose need waits for one other node at most
    is led on to that one. No chain is longer than ``longest``; what gets there is a cycle.
    """
    waits = waits.withColumn("plus", F.lit(1)).checkpoint()
    while True:
        state = waits.groupBy(F.col("node").alias("needs")).agg(
            F.count("needs").alias("open"), F.max("needs").alias("next"),
            F.max(F.when(F.col("needs").isNotNull(), F.col("plus"))).alias("on"),
            F.coalesce(F.max(F.when(F.col("needs").isNull(), F.col("plus"))), F.lit(0)).alias("least"))
        met = waits.join(state, "needs", "left")
        stays = F.col("needs").isNull() | (F.col("needs") == CYCLE) | (F.col("open") > 1)
        settled = F.struct(F.lit(None).cast("long").alias("needs"),
                           (F.col("plus") + F.coalesce("least", F.lit(0))).alias("plus"))
        further = F.col("plus") + F.col("on")
        onwards = F.struct(F.when(further > longest, F.lit(CYCLE)).otherwise(F.col("next"))
                           .cast("long").alias("needs"), further.alias("plus"))
        rows = (F.when(stays, F.array(F.struct("needs", "plus")))
                .when(F.col("open") == 1, F.array(settled, onwards)).otherwise(F.array(settled)))
        led = met.select("node", (~stays).alias("moved"), F.explode(rows).alias("to"))
        waits = led.groupBy("node", "to.needs").agg(
            F.max("to.plus").alias("plus"), F.max("moved").alias("moved")).checkpoint()
        if waits.filter("moved").isEmpty():
            break
        waits = waits.drop("moved")
    return waits.groupBy("node").agg(F.when(F.count("needs") == 0, F.max("plus")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its place in the order and its errors.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name`` and ``arguments``
    (JSON); ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``;
    ``schemas`` has one row per tool: ``name`` and ``params``, an array of
    ``name``, ``type`` and ``required``. Other columns are not read.

    Returns ``conv_id``, ``call_id``, ``occurrence``, ``turn``, ``depth``, ``errors``
    and ``message``, the canonical JSON of call and result. Within a conversation,
    ``depth``, ``turn``, ``call_id`` is an order in which every call follows
    those it refers to. References to calls that do not exist are plain text.

    An identifier may be used again, by a later turn or by different calls of one
    turn. Each such call has its row; ``occurrence`` numbers the turns. It gets the
    results that follow it before the identifier's next use, the first of them if
    there are several; different calls of one turn share them out in order. Rows
    repeated whole count once. A reference means the latest other call of that name
    up to the same turn, or else the first.

    Errors are ``unknown_tool``, ``invalid_json``, ``no_result``, ``cycle``
    (``depth`` is null) and ``missing:``, ``type:`` or ``unknown:`` with an
    argument's name. Null arguments are invalid JSON. Calls without a conversation
    or identifier are left out, as are results without a call.
    """
    state_root(calls.sparkSession)
    calls = _numbered(calls)
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    depths = _depths(_references(calls), longest).withColumn("waits", F.lit(True))
    tools = schemas.groupBy("name").agg(F.first("params").alias("params"))
    linked = (join_small(calls, tools, "name", "left", MAX_BROADCAST_TOOLS)
              .join(_answers(calls, results), ["conv_id", "call_id", "occurrence", "place"], "left")
              .join(depths, "node", "left")
              .withColumn("depth", F.when(F.col("waits").isNull(), 0).otherwise(F.col("depth"))))
    parsed = F.try_parse_json("arguments")
    values = F.try_variant_get(parsed, "$", "map<string,variant>")
    none = F.array().cast("array<string>")

    def flag(condition: Column, name: str) -> Column:
        return F.when(condition, F.array(F.lit(name))).otherwise(none)

    errors = F.concat(
        flag(F.col("params").isNull(), "unknown_tool"), flag(values.isNull(), "invalid_json"),
        flag(F.col("answer").isNull(), "no_result"), flag(F.col("depth").isNull(), "cycle"),
        F.coalesce(_argument_errors(F.col("params"), values), none))
    message = F.to_json(F.struct(
        F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name").alias("call"),
        F.col("answer.content").alias("result")))
    return linked.select("conv_id", "call_id", "occurrence", "turn", "depth", errors.alias("errors"),
                         message.alias("message"))
