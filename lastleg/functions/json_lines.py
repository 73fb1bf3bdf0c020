"""Strict parsing of JSON lines.

Spark's JSON functions ignore any content after the first value, and they do not distinguish a
number from a quoted number. These expressions handle both cases without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get_json_object,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def has_no_trailing_content(line: Column) -> Column:
    """Return whether only whitespace follows the JSON object that starts the line. Never null.

    The fast path covers most lines: the first closing brace is the last character. Any other line is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second element
    only if the line is exactly one element, and a line cannot spoof it by containing its own hash.
    """
    is_flat = octet_length(substring_index(line, "}", 1)) == octet_length(line) - 1
    sentinel = xxhash64(line).cast("string")
    wrapped_line = concat(lit("["), line, lit(","), sentinel, lit("]"))
    return is_flat.eqNullSafe(True) | get_json_object(wrapped_line, "$[1]").eqNullSafe(
        sentinel
    )


def parse_object_members(line: Column) -> Column:
    """Parse the top-level members into a string map, or return null unless the line is exactly one JSON object.

    String values are prefixed with a space so that :func:`value_kind` can identify them. Duplicate
    keys are preserved in the map.
    """
    marked_line = regexp_replace(line, r':\s*"', "$0 ")
    return when(
        has_no_trailing_content(line),
        from_json(marked_line, "map<string,string>", STRICT_JSON),
    )


def get_last_member_value(members: Column, key: str) -> Column:
    """Return the last value for a key in a map from :func:`parse_object_members`, or null if it is missing."""
    matching_entries = F.filter(map_entries(members), lambda entry: entry["key"] == key)
    return try_element_at(matching_entries, lit(-1))["value"]


def value_kind(value: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_object_members`.

    One of null, string, object, array, boolean, integer (64-bit, written without a fraction or
    exponent) or number (any other numeric value).
    """
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull(), "integer"
        )
        .otherwise("number")
    )
