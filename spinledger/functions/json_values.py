"""Strict JSON parsing against a declared schema. Values of the wrong type become null.

``from_json`` is fast, but it coerces numbers to strings, and one array element of the wrong type
can make it drop the other elements. Its result is only used directly where neither can have happened.
Other documents go through the same parser one level at a time, as *tagged* text in which every
string is prefixed with a tag. Reading a tagged value as text preserves its JSON type and never fails.

The parser stops at the end of the first value. To detect trailing content, the text is wrapped in
an array, followed by a sentinel that no document can contain. If an object has duplicate keys, the
last value is used. The result does not depend on session configuration.
"""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'fault')"
)

_SENTINEL = f"x{uuid4().hex}"
_TAG = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

_AMBIGUOUS_STRING_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+|\x22-?Infinity\x22)\z)"
)


class AnyValue(StringType):
    """Schema marker for a value of any JSON type, which is kept as tagged text."""


def parse_document(text: str, schema: StructType) -> Column:
    """Parse a JSON column as ``schema``; null unless the text is exactly one complete object."""
    fallback_sql = _bind_sql(
        _tagged_object_sql(text), "document", _cast_tagged_sql("document", schema)
    )
    return expr(f"coalesce({_direct_parse_sql(text, schema)}, {fallback_sql})")


def parse_tagged_object(text: str) -> Column:
    """Convert a JSON column to tagged text; null unless it is exactly one complete object."""
    return expr(_tagged_object_sql(text))


def cast_tagged(tagged: str, schema: DataType) -> Column:
    """Cast a tagged value to ``schema``, with null wherever the JSON type does not match."""
    return expr(_cast_tagged_sql(tagged, schema))


def json_type(tagged: Column) -> Column:
    """Return the type: ``object``, ``list``, ``text``, ``boolean``, ``null`` or ``number``."""
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "list")
        .when(tagged.startswith(_TAG), "text")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def list_entries(tagged: str) -> Column:
    """Parse a tagged JSON array into its tagged elements."""
    return expr(f"from_json({tagged}, 'array<string>')")


def object_members(tagged: str) -> Column:
    """Return an array of each distinct ``name`` in a tagged object and its last tagged ``value``."""
    is_last = "size(found) - array_position(reverse(found.key), member.key) = place"
    last_per_key = f"filter(found, (member, place) -> {is_last})"
    deduped = (
        f"if(size(array_distinct(found.key)) = size(found), found, {last_per_key})"
    )
    untagged = (
        f"transform({deduped}, m -> struct(substr(m.key, 2) AS name, m.value AS value))"
    )
    members = f"map_entries(from_json({tagged}, 'map<string, string>'))"
    return expr(_bind_sql(members, "found", untagged))


def _bind_sql(value: str, name: str, expression: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _direct_parse_sql(text: str, schema: StructType) -> str:
    fields = ", ".join(
        f"`{field.name}`: {field.dataType.simpleString()}" for field in schema
    )
    wrapper_schema = (
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, fault string"
    )
    wrapped = f"""'{{"{_SENTINEL}":[' || {text} || ',{{"{_SENTINEL}":true}}]}}'"""
    document = f"get(it.{_SENTINEL}, 0)"
    sentinel = f"get(it.{_SENTINEL}, 1).{_SENTINEL}"
    error_conditions = f"{document} IS NULL", "it.fault IS NOT NULL"
    needs_fallback = " OR ".join(
        [*error_conditions, *_ambiguity_conditions(document, schema)]
    )
    values = ", ".join(f"{document}.`{name}` AS `{name}`" for name in schema.names)
    return _bind_sql(
        f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_OPTIONS})",
        "it",
        f"if({sentinel} AND ({needs_fallback}) IS NOT TRUE, struct({values}), NULL)",
    )


def _ambiguity_conditions(value: str, schema: DataType) -> Iterator[str]:
    """Yield SQL conditions that flag strings possibly coerced from another JSON type."""
    if isinstance(schema, AnyValue):
        yield f"{value} IS NOT NULL"
    elif isinstance(schema, StringType):
        yield f"{value} RLIKE r'{_AMBIGUOUS_STRING_PATTERN}'"
    elif isinstance(schema, StructType):
        for field in schema:
            yield from _ambiguity_conditions(f"{value}.`{field.name}`", field.dataType)
    elif isinstance(schema, ArrayType):
        if is_ambiguous := " OR ".join(
            _ambiguity_conditions("element", schema.elementType)
        ):
            yield f"exists({value}, element -> {is_ambiguous})"


def _tagged_object_sql(text: str) -> str:
    tagged = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"{_TAG}$1')"""
    values = f"""from_json('[' || {tagged} || ',"end"]', 'array<string>', {_STRICT_OPTIONS})"""
    is_single_object = "get(it, 1) = 'end' AND startswith(it[0], '{')"
    return _bind_sql(values, "it", f"if({is_single_object}, it[0], NULL)")


def _cast_tagged_sql(tagged: str, schema: DataType) -> str:
    if isinstance(schema, StructType):
        tagged_schema = ", ".join(f"`{_TAG}{name}` string" for name in schema.names)
        fields = [
            f"'{f.name}', {_cast_tagged_sql(f'held.`{_TAG}{f.name}`', f.dataType)}"
            for f in schema
        ]
        parsed = f"from_json({tagged}, '{tagged_schema}')"
        members = _bind_sql(parsed, "held", f"named_struct({', '.join(fields)})")
        return f"if(startswith({tagged}, '{{'), {members}, NULL)"
    if isinstance(schema, ArrayType):
        cast_entry = f"entry -> {_cast_tagged_sql('entry', schema.elementType)}"
        entries = f"transform(from_json({tagged}, 'array<string>'), {cast_entry})"
        return f"if(startswith({tagged}, '['), {entries}, NULL)"
    if isinstance(schema, AnyValue):
        return tagged
    if isinstance(schema, StringType):
        return f"if(startswith({tagged}, '{_TAG}'), substr({tagged}, 2), NULL)"
    # A number that overflows a double is returned as a quoted Infinity without a tag.
    return f"""try_cast(btrim({tagged}, '"') AS {schema.simpleString()})"""
