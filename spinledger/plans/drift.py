"""Schema drift: the fields and types observed in raw responses, regardless of declared schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from spinledger.functions import json_values
from spinledger.functions.json_values import AnyValue
from spinledger.operators.shaping import with_materialized_columns
from spinledger.schemas import struct_of
from spinledger.sources.scratch import checkpoint

# Nesting levels expanded per pass. Deeper values are checkpointed and expanded in the next pass.
LEVELS_PER_PASS = 6

_RESPONSE_KEY = ["source", "id", "fetched_at"]


def field_drift(play_responses: DataFrame, feature_responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per ``source``, ``path`` and ``json_type``.

    Paths are dot-separated field names, with ``[]`` for each array. Failed responses are excluded
    and duplicate responses count once. If an object has duplicate keys, the last value is used.
    """
    plays = play_responses.select(lit("plays"), "batch_id", "fetched_at", "body")
    features = feature_responses.select(
        lit("features"), "response_id", "fetched_at", "body"
    )
    responses = plays.union(features).toDF(*_RESPONSE_KEY, "body").distinct()
    parsed = with_materialized_columns(
        responses, value=json_values.parse_tagged_object("body")
    )
    error = json_values.cast_tagged("value", struct_of(error=AnyValue()))["error"]
    pending = parsed.filter(isnotnull("value") & error.isNull()).selectExpr(
        *_RESPONSE_KEY,
        "1L AS count",
        "string(NULL) AS path",
        "'object' AS json_type",
        "value"
    )

    pass_results = []
    while not (pass_results and pending.isEmpty()):
        for _ in range(LEVELS_PER_PASS):
            pending = pending.select(
                *_RESPONSE_KEY, "count", inline(_expand_json_node())
            )
        grouped = pending.groupBy(*_RESPONSE_KEY, "path", "json_type", "value")
        nodes = checkpoint(grouped.agg(F.sum("count").alias("count")))
        pass_results.append(nodes.filter(isnull("value") & isnotnull("path")))
        pending = nodes.filter(isnotnull("value"))

    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            count_distinct("id").alias("responses"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def _expand_json_node() -> Column:
    """Return an array of the current node, with ``value`` set to null, and its direct children."""

    def build_node(path: Column, value: Column) -> Column:
        json_type = json_values.json_type(value)
        nested_value = when(value.startswith("{") | value.startswith("["), value)
        return struct(
            path.alias("path"),
            json_type.alias("json_type"),
            nested_value.alias("value"),
        )

    members = transform(
        json_values.object_members("value"),
        lambda member: build_node(
            concat_ws(".", "path", member["name"]), member["value"]
        ),
    )
    elements = transform(
        json_values.list_entries("value"),
        lambda element: build_node(concat("path", lit("[]")), element),
    )
    current_node = expr("array(struct(path, json_type, string(NULL) AS value))")
    children = when(col("json_type") == "object", members).otherwise(elements)
    return when(isnull("value"), current_node).otherwise(concat(current_node, children))
