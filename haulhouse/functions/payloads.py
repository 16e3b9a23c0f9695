"""Strict JSON payload parsing, with the same validation for every reader.

Spark's JSON parser stops after the first value and ignores trailing content. Each payload is
therefore wrapped in an envelope, {SENTINEL: [payload, {SENTINEL: true}]}, whose sentinel key is
random so that no payload can forge it. The array has two entries and ends with the sentinel only if
the payload was exactly one value. For duplicate keys, the last value is used.
"""

import re
from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    explode,
    from_json,
    left,
    length,
    lit,
    map_entries,
    map_filter,
    nullif,
    regexp_replace,
    replace,
    size,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

_SENTINEL_KEY = f"m{token_hex(6)}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The parser returns the same text for 12 and "12". Where types matter, strings are prefixed with
# this tag before parsing. The parsed values are referred to below as "type-tagged text".
_STRING_TAG = "'"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a one-row generator so downstream filters cannot inline and recompute it."""
    return explode(array(value))


def _parse_envelope(payload: Column | str, entry_type: str) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), payload, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return from_json(
        wrapped, f"{_SENTINEL_KEY} array<{entry_type}>, unreadable string", _STRICT_JSON
    )


def _envelope_entries(envelope: Column) -> tuple[Column, Column]:
    """Return a parsed envelope's payload and sentinel entries, or nulls if it is malformed."""
    entries = when(
        envelope["unreadable"].isNull() & (size(envelope[_SENTINEL_KEY]) == 2),
        envelope[_SENTINEL_KEY],
    )
    return entries[0], entries[1]


def _unwrap_payload(envelope: Column) -> Column:
    payload, sentinel = _envelope_entries(envelope)
    return when(sentinel[_SENTINEL_KEY].isNotNull(), payload)


def is_valid_json(payload: Column | str) -> Column:
    """Return whether the payload is a valid JSON value of any type."""
    return (
        _envelope_entries(_parse_envelope(payload, "string"))[1]
        .contains(_SENTINEL_KEY)
        .eqNullSafe(True)
    )


def with_value_struct(
    df: DataFrame, output_col: str, payload_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add a struct column holding the given fields of the payload's "value" as strings.

    The struct is null unless the payload is valid JSON and "value" is an object.
    """
    fields_ddl = ", ".join(f"`{field}`: string" for field in fields)
    envelope = _parse_envelope(
        payload_col, f"struct<value: struct<{fields_ddl}>, {_SENTINEL_KEY}: boolean>"
    )
    parsed_df = df.withColumn(output_col, evaluate_once(envelope))
    return parsed_df.withColumn(
        output_col, evaluate_once(_unwrap_payload(col(output_col))["value"])
    )


def _tag_strings(payload: Column | str) -> Column:
    return regexp_replace(payload, _JSON_STRING, f'"{_STRING_TAG}$1')


def _tag_field_strings(payload: Column | str, fields: Sequence[str]) -> Column:
    """Tag at least the "value" key, the given keys and their string values in a valid payload.

    If the payload has no backslashes, every quote delimits a string and each key has only one
    representation, so the other strings can be left untagged.
    """
    if not all(re.fullmatch(r"\w+", field) for field in fields):
        return _tag_strings(payload)
    tagged = regexp_replace(
        payload, rf'"(?:{"|".join(fields)})"\s*:\s*"', f"$0{_STRING_TAG}"
    )
    for key in ("value", *fields):
        tagged = replace(tagged, lit(f'"{key}"'), lit(f'"{_STRING_TAG}{key}"'))
    return when(contains(payload, lit("\\")), _tag_strings(payload)).otherwise(tagged)


def parse_members(payload: Column | str) -> Column:
    """Parse a payload without a schema. Use `typed_value` to read the result."""
    return _parse_envelope(_tag_strings(payload), "map<string, string>")


def typed_value(members: Column) -> Column:
    """Return a valid payload's "value" as type-tagged text, or null if the key is missing."""
    matches = F.filter(
        map_entries(_unwrap_payload(members)),
        lambda e: e["key"] == f"{_STRING_TAG}value",
    )
    values = transform(matches, lambda entry: coalesce(entry["value"], lit("null")))
    return try_element_at(values, lit(-1))


def typed_fields(typed: Column) -> Column:
    """Return an object's `key`/`value` entries as type-tagged text, or null for a non-object."""
    return map_entries(
        when(typed.startswith("{"), from_json(typed, "map<string, string>"))
    )


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate the output of `typed_fields`, keeping the last entry for each key."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(fields["key"], index + 2, size(fields)), entry["key"]
        )

    has_duplicates = size(array_distinct(fields["key"])) < size(fields)
    return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(fields)


def typed_field(
    payload: Column | str, field: str, schema_fields: Sequence[str] = ()
) -> Column:
    """Extract a field under "value" as type-tagged text. The payload must be valid JSON.

    Calls with the same `schema_fields` share one parse. For an object or array, only the type of
    the result is meaningful.
    """
    fields_ddl = ", ".join(
        f"`{_STRING_TAG}{name}`: string" for name in schema_fields or [field]
    )
    tagged = _tag_field_strings(payload, schema_fields or [field])
    parsed = from_json(
        tagged, f"`{_STRING_TAG}value` struct<{fields_ddl}>", _STRICT_JSON
    )
    return parsed[f"{_STRING_TAG}value"][_STRING_TAG + field]


def json_type(typed: Column) -> Column:
    """Return the JSON type of type-tagged text: string, number, boolean, null, object or array."""
    type_by_prefix = {
        _STRING_TAG: "string",
        "t": "boolean",
        "f": "boolean",
        "{": "object",
        "[": "array",
    }
    type_expr = when(typed.isNull(), "null")
    for prefix, type_name in type_by_prefix.items():
        type_expr = type_expr.when(typed.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def as_string(typed: Column) -> Column:
    """Return the exact value of a JSON string, or null for any other type."""
    return when(typed.startswith(_STRING_TAG), substr(typed, lit(2)))


def as_number(typed: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers."""
    return typed.try_cast("double")


def as_boolean(typed: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(typed.isin("true", "false"), typed == "true")


def parse_bigint(text: Column) -> Column:
    """Parse text as a 64-bit integer, returning null if it is not one."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def might_contain(payload: Column, word: str) -> Column:
    """Return false only if no JSON value can equal `word`. Much cheaper than parsing the payload.

    Letters and digits appear in JSON either literally or as Unicode escapes.
    """
    return payload.contains(word) | payload.contains("\\u")


def unknown_fields_json(members: Column, known_fields: Sequence[str]) -> Column:
    """Serialize a variant map to JSON, excluding `known_fields`. Returns null if none remain."""
    unknown_fields = map_filter(members, lambda name, _: ~name.isin(*known_fields))
    return nullif(to_json(unknown_fields), lit("{}"))


def merge_json_objects(first: Column, second: Column) -> Column:
    """Concatenate the fields of two compact JSON objects. The second may be null or empty."""
    merged = concat(left(first, length(first) - 1), lit(","), substr(second, lit(2)))
    return when(second != "{}", merged).otherwise(first)
