"""Strict JSON parsing that nulls a mistyped value without affecting the rest of the document.

Plain `from_json` ignores trailing content, can return partial results for malformed input, drops an entire array for
one bad element, coerces objects to strings and reformats numbers. This module wraps the input in an array ending in a
sentinel marker, which is parsed as the second element only if the input is exactly one JSON value.

The few documents that fail this fast path are reparsed with every value as a string, which cannot fail. Their string
and number literals are tagged first: `"a"` becomes `"|a"`, and `1.50` becomes `"1.50|"`. The first character of a value
then identifies its JSON type, and numbers keep their original formatting. For duplicate keys, the last value is used.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from instar.functions.sql import quote_identifier, quote_literal

# Field metadata entry that holds the source JSON key when it differs from the field name.
JSON_KEY = "json_key"

_END_MARKER = "end_7c1f5e0b92d4"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_fault')"
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"

# Most arrays contain only strings without escapes, which a regex reads in a fraction of the JSON parser's startup time.
_PLAIN_STRING_PATTERN = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_ARRAY_PATTERN = (
    rf"\A\[(?:{_PLAIN_STRING_PATTERN}(?:, ?{_PLAIN_STRING_PATTERN})*+)?\]\z"
)

# SQL predicates for whether `member` looks like a boolean, array or object, or like a number the parser reformatted.
_MAYBE_NON_STRING_SQL = (
    "member IN ('true', 'false') OR startswith(member, '[') OR startswith(member, '{')"
)
_MAYBE_REFORMATTED_NUMBER_SQL = (
    r"""member < ':' AND member RLIKE r'\A(0|-?\d+\.[\dE-]+|"-?Infinity")\z'"""
)


def parse_json_object(column: str, schema: StructType) -> Column:
    """Parse a string column into a struct, returning null unless it is exactly one complete JSON object.

    Unknown keys are ignored, numbers in string fields keep their original formatting, and any other type mismatch
    becomes null. An additional `mistyped` field indicates whether such a mismatch occurred.
    """
    json_sql = f"`{column}`"
    document_sql = f"quick.{_END_MARKER}[0]"
    parsed_fields = {field.name: f"{document_sql}.`{field.name}`" for field in schema}
    fallback_fields = {
        field.name: _cast_tagged_sql(f"loose.`{field.name}`", field.dataType)
        for field in schema
    }
    mistyped_sql = f"quick._fault IS NOT NULL OR {_any_string_matches_sql('loose', schema, _MAYBE_NON_STRING_SQL)}"
    fallback_sql = _bind_sql(
        "loose",
        _parse_tagged_sql(_tag_literals_sql(json_sql), schema),
        _named_struct_sql(fallback_fields | {"mistyped": mistyped_sql}),
    )
    case_sql = f"""
        CASE WHEN {_is_valid_parse_sql("quick")} AND NOT {_any_string_matches_sql(document_sql, schema, f"{_MAYBE_NON_STRING_SQL} OR {_MAYBE_REFORMATTED_NUMBER_SQL}")}
             THEN {_named_struct_sql(parsed_fields | {"mistyped": "false"})}
             WHEN {_is_object_sql(json_sql)} THEN {fallback_sql}
        END"""
    return expr(_bind_sql("quick", _parse_with_marker_sql(json_sql, schema), case_sql))


def is_object(column: str) -> Column:
    """Return whether a string is exactly one complete JSON object. Never null."""
    return expr(_is_object_sql(f"`{column}`"))


def parse_json_array(column: str) -> Column:
    """Parse a column into an array of strings, returning null unless it is exactly one complete JSON array."""
    json_sql = f"`{column}`"
    untagged_sql = f"""regexp_replace(element, r'"({_NUMBER_PATTERN})\\|"|(")\\|({_STRING_BODY_PATTERN}")', '$1$2$3')"""
    element_sql = (
        f"coalesce({_cast_tagged_sql('element', StringType())}, {untagged_sql})"
    )
    return expr(f"""
        CASE WHEN {json_sql} RLIKE r'{_PLAIN_ARRAY_PATTERN}' THEN regexp_extract_all({json_sql}, r'{_PLAIN_STRING_PATTERN}', 1)
             WHEN {_is_array_sql(json_sql)} THEN transform(from_json({_tag_literals_sql(json_sql)}, 'array<string>'), element -> {element_sql})
        END""")


def is_json_array(column: str) -> Column:
    """Return whether a string is exactly one complete JSON array, or null for null input."""
    return expr(
        f"`{column}` RLIKE r'{_PLAIN_ARRAY_PATTERN}' OR {_is_array_sql(f'`{column}`')}"
    )


def get_json_field_types(column: str) -> Column:
    """Return an object's top-level keys and their JSON types as an array of (json_key, kind) structs."""
    return expr(f"""
        array_distinct(transform(
            map_entries(from_json({_tag_literals_sql(f"`{column}`")}, 'map<string, string>')),
            member -> named_struct('json_key', substring(member.key, 2), 'kind',
                CASE coalesce(left(member.value, 1), 'n')
                    WHEN 'n' THEN 'null'
                    WHEN '|' THEN 'string'
                    WHEN 't' THEN 'boolean'
                    WHEN 'f' THEN 'boolean'
                    WHEN '[' THEN 'array'
                    WHEN '{{' THEN 'object'
                    ELSE 'number'
                END)))""")


def _bind_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _named_struct_sql(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def _key(field: StructField) -> str:
    return field.metadata.get(JSON_KEY, field.name)


def _json_keyed_type_sql(data_type: DataType) -> str:
    """Build a SQL type string that uses the source JSON keys as field names."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'{quote_identifier(_key(field))}:{_json_keyed_type_sql(field.dataType)}' for field in data_type)}>"
    return (
        f"array<{_json_keyed_type_sql(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


def _parse_with_marker_sql(json_sql: str, schema: StructType) -> str:
    element_schema = StructType([*schema, StructField(_END_MARKER, BooleanType())])
    wrapper_schema = StructType(
        [
            StructField(_END_MARKER, ArrayType(element_schema)),
            StructField("_fault", StringType()),
        ]
    )
    wrapped_sql = (
        f"""concat('{{"{_END_MARKER}":[', {json_sql}, ',{{"{_END_MARKER}":true}}]}}')"""
    )
    parsed_sql = f"from_json({wrapped_sql}, {quote_literal(_json_keyed_type_sql(wrapper_schema))}, {_STRICT_JSON_OPTIONS})"
    return (
        f"CAST({parsed_sql} AS {wrapper_schema.simpleString()})"
        if JSON_KEY in schema.json()
        else parsed_sql
    )


def _is_valid_parse_sql(parsed_sql: str) -> str:
    elements_sql = f"{parsed_sql}.{_END_MARKER}"
    return (
        f"coalesce({parsed_sql}._fault IS NULL AND size({elements_sql}) = 2 "
        f"AND get({elements_sql}, 0) IS NOT NULL AND get({elements_sql}, 1).{_END_MARKER}, false)"
    )


def _is_object_sql(json_sql: str) -> str:
    return _bind_sql(
        "skimmed",
        _parse_with_marker_sql(json_sql, StructType()),
        _is_valid_parse_sql("skimmed"),
    )


def _is_array_sql(json_sql: str) -> str:
    wrapped_sql = f"""concat('[', {json_sql}, ',["{_END_MARKER}"]]')"""
    trailing_sql = f"slice(from_json({wrapped_sql}, 'array<array<string>>', {_STRICT_JSON_OPTIONS}), 2, 2)"
    return rf"({json_sql} RLIKE r'\A\s*\[' AND {trailing_sql} <=> array(array('{_END_MARKER}')))"


def _string_arrays_sql(value: str, data_type: DataType) -> list[str]:
    """Build SQL array expressions that together cover every string field of a value."""
    if isinstance(data_type, StructType):
        return [
            sql
            for field in data_type
            for sql in _string_arrays_sql(f"{value}.`{field.name}`", field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [
            f"{value}.`{field.name}`"
            for field in data_type.elementType
            if field.dataType == StringType()
        ]
    return [f"array({value})"] if data_type == StringType() else []


def _any_string_matches_sql(
    document_sql: str, schema: StructType, condition: str
) -> str:
    """Build SQL that checks whether any string field of a document, bound as `member`, satisfies `condition`."""
    string_arrays = _string_arrays_sql(document_sql, schema)
    if not string_arrays:
        return "false"
    return f"coalesce(exists(array({', '.join(string_arrays)}), texts -> exists(texts, member -> {condition})), false)"


def _tag_literals_sql(json_sql: str) -> str:
    """Build SQL that tags the strings (including keys) and numbers in valid JSON."""
    return f"""regexp_replace({json_sql}, r'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})', '"$2|$1"')"""


def _parse_tagged_sql(tagged_sql: str, data_type: DataType) -> str:
    """Build SQL that parses a tagged array or object into the shape of `data_type`, with tagged strings as leaves."""

    def parse_nested_sql(value: str, nested_type: DataType) -> str:
        opening_bracket = {ArrayType: "[", StructType: "{"}.get(type(nested_type))
        return (
            f"IF(startswith({value}, '{opening_bracket}'), {_parse_tagged_sql(value, nested_type)}, NULL)"
            if opening_bracket
            else value
        )

    if isinstance(data_type, ArrayType):
        return f"transform(from_json({tagged_sql}, 'array<string>'), entry -> {parse_nested_sql('entry', data_type.elementType)})"
    source_fields_ddl = ",".join(
        f"{quote_identifier('|' + _key(field))}:string" for field in data_type
    )
    target_fields_ddl = ",".join(f"`{field.name}`:string" for field in data_type)
    string_struct_sql = f"CAST(from_json({tagged_sql}, {quote_literal(f'struct<{source_fields_ddl}>')}) AS struct<{target_fields_ddl}>)"
    if not any(
        isinstance(field.dataType, ArrayType | StructType) for field in data_type
    ):
        return string_struct_sql
    fields = {
        field.name: parse_nested_sql(f"texts.`{field.name}`", field.dataType)
        for field in data_type
    }
    return _bind_sql("texts", string_struct_sql, _named_struct_sql(fields))


def _cast_tagged_sql(tagged_sql: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to `data_type`, returning null on a JSON type mismatch."""
    if isinstance(data_type, ArrayType):
        return f"transform({tagged_sql}, entry -> {_cast_tagged_sql('entry', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = {
            field.name: _cast_tagged_sql(f"{tagged_sql}.`{field.name}`", field.dataType)
            for field in data_type
        }
        return f"IF({tagged_sql} IS NULL, NULL, {_named_struct_sql(fields)})"
    number_sql = f"substring_index({tagged_sql}, '|', 1)"
    if data_type == StringType():
        return f"IF(startswith({tagged_sql}, '|'), substring({tagged_sql}, 2), IF(endswith({tagged_sql}, '|'), {number_sql}, NULL))"
    return f"try_cast({tagged_sql if data_type == BooleanType() else number_sql} AS {data_type.simpleString()})"
