"""JSON parsing that accepts exactly one complete value.

``from_json`` alone ignores trailing content and returns partial results for truncated input, so a
malformed response could be accepted as a valid product. These functions wrap the text in an envelope
ending in a sentinel key, which parses with no extra keys only if the text is one complete value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    size,
    substring,
    to_json,
    transform,
    when,
)

from reelstock.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_SENTINEL_KEY = "reelstock:end-of-text"
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _parse_strict(text: Column, schema: str) -> Column:
    """Return the parsed value in a one-element array, or null on any syntax or type error."""
    envelope = concat(
        lit('{"parts":{"value":['), text, lit(f'],"{_SENTINEL_KEY}":[]}}}}')
    )
    envelope_schema = f"parts map<string,array<{schema}>>, _unparsed string"

    def unwrap(parsed: Column) -> Column:
        parts = parsed["parts"]
        keys_match = map_keys(parts) == array(lit("value"), lit(_SENTINEL_KEY))
        values = parts["value"]
        return when(
            parsed["_unparsed"].isNull() & keys_match & (size(values) == 1), values
        )

    return let(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value. Never returns null."""
    return _parse_strict(text, "string").isNotNull()


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object, without extracting fields. Never null."""
    return _parse_strict(text, "struct<>")[0].isNotNull()


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or map ``schema``; return null unless it is one valid JSON object.

    Text that matches the schema is parsed once. Other rows are parsed again to distinguish a field
    type mismatch, which nulls only that field, from malformed JSON.
    """
    permissive = from_json(text, schema, _STRICT_JSON_OPTIONS)
    return coalesce(
        _parse_strict(text, schema)[0], when(is_json_object(text), permissive)
    )


def parse_array(text: Column, item_schema: str) -> Column:
    """Parse ``text`` as an array of structs; return null unless it is one valid JSON array.

    An item that does not match ``item_schema`` keeps its position and does not affect other items.
    """
    parsed_per_item = transform(
        _parse_strict(text, "array<variant>")[0],
        lambda item: from_json(to_json(item), item_schema, _STRICT_JSON_OPTIONS),
    )
    return coalesce(_parse_strict(text, f"array<{item_schema}>")[0], parsed_per_item)


def array_length(text: Column) -> Column:
    """Return the number of items in ``text``, or null unless it is one valid JSON array."""
    return array_size(_parse_strict(text, "array<string>")[0])


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    types = create_map(
        *(lit(text) for pair in _TYPE_BY_FIRST_CHARACTER.items() for text in pair)
    )
    return coalesce(types[substring(to_json(value), 1, 1)], lit("number"))


def default_if_absent(value: Column, text: Column, key: str, default: str) -> Column:
    """Return ``value``, parsed from ``key`` of the JSON object ``text``, or ``default`` for a missing key.

    An explicit null stays null. The key check runs only for rows where ``value`` is null.
    """
    return coalesce(value, when(~array_contains(json_object_keys(text), key), default))
