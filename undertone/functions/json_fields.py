"""Typed access to schemaless JSON documents. Fields of the wrong JSON type are treated as missing, never coerced."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    btrim,
    coalesce,
    concat,
    concat_ws,
    json_object_keys,
    length,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from undertone.functions.expressions import nested_literal, if_else, let

_JSON_WHITESPACE = " \t\n\r"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches a delimiter (bracket, brace or comma), or everything up to the next delimiter outside a string.
_JSON_SEGMENT_PATTERN = r"[\[\]{},]|(?:" + _JSON_STRING_PATTERN + r'|[^"\[\]{},]++)++'

# Maps Spark type names to JSON types. Any other type Spark infers for a parsed value is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_object(doc: Column) -> Column:
    """Parse the document into a variant, or return null if it is not exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the document is wrapped in an array
    with its own hash as a sentinel, which parses as the second element only if nothing trails the object. The parser
    also rejects valid JSON nested more than 1,000 levels deep or containing a number of more than 1,000 digits.
    """
    sentinel = xxhash64(doc)
    parsed = try_parse_json(
        concat(lit("["), doc, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return if_else(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        )

    return if_else(doc.startswith("{") | doc.rlike(r"\A\s+\{"), let(parsed, unwrap))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: "string", "number", "boolean", "array", "object" or "null"."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_name = nested_literal(_JSON_TYPES, "map<string, string>")[spark_type]
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def get_field(fields: Column, path: str) -> Column:
    """Return the variant at a case-sensitive dotted path, or null if it is missing."""
    return variant_get(fields, f"$.{path}", "variant")


def members(fields: Column) -> Column:
    """Return an object's top-level fields as a map from name to variant."""
    return fields.cast("map<string, variant>")


def get_field_names(fields: Column) -> Column:
    """Return an object's top-level field names, including those with null values."""
    return map_keys(members(fields))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null. Every variant casts to string, but only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return value.try_cast("array<variant>")


def get_string_field(fields: Column, path: str) -> Column:
    """Return the JSON string at a path, or null."""
    return as_string(get_field(fields, path))


def get_number_field(fields: Column, path: str) -> Column:
    """Return the JSON number at a path as a double, or null."""
    value = get_field(fields, path)
    return when(json_type(value) == "number", value.cast("double"))


def get_string_array_field(fields: Column, path: str) -> Column:
    """Return the string elements of an array field, dropping all others."""
    return array_compact(transform(as_array(get_field(fields, path)), as_string))


def set_field(doc: Column, name: str, json_value: Column, is_present: Column) -> Column:
    """Add a top-level field to a serialized JSON object, replacing the existing field if ``is_present`` is true.

    Edits the raw text, because reserializing would turn ``5.0`` into ``5`` and lose precision in long numbers.
    """

    def upsert_field(body: Column) -> Column:
        entries = if_else(body.contains('"'), concat(body, lit(",")), body)
        filtered = let(
            regexp_extract_all(entries, lit(_JSON_SEGMENT_PATTERN), 0),
            lambda segments: _remove_member(segments, name),
        )
        other_entries = if_else(is_present, filtered, entries)
        return concat(
            lit("{"), other_entries, lit(f"{json.dumps(name)}:"), json_value, lit("}")
        )

    trimmed = btrim(doc, lit(_JSON_WHITESPACE))
    return let(
        let(trimmed, lambda json_text: substring(json_text, 2, length(json_text) - 2)),
        upsert_field,
    )


def _remove_member(segments: Column, name: str) -> Column:
    """Concatenate the segments of comma-terminated members, omitting ``name``. The accumulator holds only integers."""

    def build_state(*values: Column) -> Column:
        return struct(
            *(
                value.alias(field)
                for value, field in zip(values, ("place", "depth", "first", "last"))
            )
        )

    def update_state(state: Column, segment: Column) -> Column:
        position = state.place + 1
        is_top_level = state.depth == 0
        depth = (
            state.depth
            + segment.isin("{", "[").cast("int")
            - segment.isin("}", "]").cast("int")
        )
        keys = json_object_keys(
            concat(
                lit("{"), regexp_extract(segment, _JSON_STRING_PATTERN, 0), lit(":0}")
            )
        )
        first = if_else(
            is_top_level & (state.first == 0) & array_contains(keys, name),
            position,
            state.first,
        )
        last = if_else(
            is_top_level & (state.first > 0) & (state.last == 0) & (segment == ","),
            position,
            state.last,
        )
        return build_state(position, depth, first, last)

    def concat_remaining(state: Column) -> Column:
        return concat_ws(
            "",
            F.slice(segments, 1, state.first - 1),
            F.slice(segments, state.last + 1, state.place),
        )

    return aggregate(
        segments, build_state(*[lit(0)] * 4), update_state, concat_remaining
    )
