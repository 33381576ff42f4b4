"""Strict JSON parsing on top of Spark's lenient parser."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# from_json ignores trailing content after the first value. To detect it, the text is wrapped in an
# array followed by this random sentinel: it is exactly one value if the sentinel is parsed second.
_END_SENTINEL = uuid.uuid4().hex

# from_json also coerces numbers to strings, so the structure of flat JSON is validated by regex.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = (
    rf'{_WHITESPACE_PATTERN}"(?>[^"\\]*)(?:\\.[^"\\]*)*+"{_WHITESPACE_PATTERN}'
)
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+\]{_WHITESPACE_PATTERN}\z"
_STRING_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_STRING_PATTERN}:{_STRING_PATTERN}(?:,{_STRING_PATTERN}:{_STRING_PATTERN})*+\}}{_WHITESPACE_PATTERN}\z"


def _parse_with_sentinel(text: Column, sentinel_json: str, element_type: str) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]"))
    return F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value."""
    return F.get(
        _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string"), 1
    ).eqNullSafe(_END_SENTINEL)


def parse_json_object(text: Column) -> Column:
    """Parse exactly one strict JSON object into a map; null for any other input.

    Non-string values are returned as compact JSON. The map retains duplicate keys, so read it
    with :func:`get_member`.
    """
    return let(
        _parse_with_sentinel(text, f'{{"{_END_SENTINEL}":null}}', "map<string,string>"),
        lambda parsed: F.when(
            F.map_contains_key(F.get(parsed, 1), _END_SENTINEL), F.get(parsed, 0)
        ),
    )


def get_member(members: Column, key: Column | str) -> Column:
    """Return the value of the key's last occurrence in a parsed object; null if it is absent."""
    position_from_end = F.array_position(F.reverse(F.map_keys(members)), key)
    return F.get(
        F.map_values(members), (F.size(members) - position_from_end).cast("int")
    )


def _sort_by_key(members: Column) -> Column:
    sorted_keys = F.sort_array(F.array_distinct(F.map_keys(members)))
    sorted_map = F.map_from_arrays(
        sorted_keys, F.transform(sorted_keys, lambda key: get_member(members, key))
    )
    return F.when(F.map_keys(members) == sorted_keys, members).otherwise(sorted_map)


def decode_options(text: Column) -> Column:
    """Parse a non-empty JSON object of strings into a map sorted by key; null for any other input."""
    members = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    return F.when(text.rlike(_STRING_OBJECT_PATTERN), let(members, _sort_by_key))


def decode_image_refs(text: Column) -> Column:
    """Parse a non-empty JSON array of strings; null for any other input."""
    return F.when(
        text.rlike(_STRING_ARRAY_PATTERN),
        F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
    )


def encode_json(collection: Column) -> Column:
    """Serialise a map or array to compact JSON; null if it is null or empty."""
    return let(collection, lambda items: F.when(F.size(items) > 0, F.to_json(items)))
