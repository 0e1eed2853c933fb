"""Parse JSON response bodies from the music service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, size, when
from pyspark.sql.types import ArrayType, IntegerType, StructType

from spinledger.functions.json_values import AnyValue, parse_document, cast_tagged
from spinledger.operators.shaping import with_materialized_columns
from spinledger.schemas import FEATURE_ITEM, PLAY_ITEM, struct_of


def decode_play_responses(responses: DataFrame) -> DataFrame:
    """Replace each play response body with ``status``, ``error_status`` and ``entries``."""
    return _decode(responses, "items", PLAY_ITEM)


def decode_feature_responses(responses: DataFrame) -> DataFrame:
    """Replace each feature response body with ``status``, ``error_status`` and ``entries``."""
    return _decode(responses, "audio_features", FEATURE_ITEM)


def has_failed() -> Column:
    """Return a predicate for malformed or error responses. Empty responses are not failures."""
    return col("status").isin("malformed", "error")


def _decode(
    responses: DataFrame, array_field: str, entry_schema: StructType
) -> DataFrame:
    schema = struct_of(**{array_field: ArrayType(entry_schema)}, error=AnyValue())
    parsed = with_materialized_columns(
        responses, document=parse_document("body", schema)
    )
    entries = col(f"document.{array_field}")
    has_error = isnotnull("document.error")
    status = (
        when(isnull("document"), "malformed")
        .when(has_error, "error")
        .when(size(entries) > 0, "ok")
        .otherwise("empty")
    )
    decoded_columns = {
        "status": status,
        "error_status": cast_tagged("document.error", struct_of(status=IntegerType()))[
            "status"
        ],
        "entries": when(~has_error, entries),
    }
    return parsed.withColumns(decoded_columns).drop("body", "document")


def explode_entries(decoded: DataFrame) -> DataFrame:
    """Explode responses into one row per ``entry``, with a 1-based ``position``.

    A response without entries produces a single row with a null position.
    """
    exploded = decoded.selectExpr("*", "posexplode_outer(entries) AS (position, entry)")
    return exploded.withColumn("position", col("position") + 1).drop("entries")
