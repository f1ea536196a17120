"""Strict, lossless parsing of JSON bodies.

By default, Spark's parser accepts single quotes and trailing text, reformats unquoted numbers
and keeps both values of a duplicate key. These expressions work around that behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers keep matching linear in the length of the body.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NEXT_BARE_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)(-?\d[\d.eE+-]*+)'
_STRING_TAG = "'"


def is_json(body: Column) -> Column:
    """Check if the body is exactly one well-formed JSON value. Never returns null.

    The body is wrapped in an array with its checksum as a sentinel. The checksum only parses as
    the second and last element if the value has no trailing content.
    """
    checksum = F.crc32(body.cast("binary")).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(","), checksum, F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(F.array(checksum))


def is_json_object(body: Column) -> Column:
    """Check if the body is a well-formed JSON object. Never returns null."""
    return is_json(body) & body.rlike(r"^\s*\{")


def has_top_level_key(body: Column, key: str) -> Column:
    """Check if the body is a well-formed JSON object containing ``key``, with any value."""
    return F.array_contains(F.json_object_keys(body), key).eqNullSafe(True) & is_json(
        body
    )


def quote_numbers(body: Column) -> Column:
    """Quote the numeric literals in well-formed JSON to preserve their original formatting."""
    return F.regexp_replace(body, _NEXT_BARE_NUMBER, '$1"$2"')


def parse_as_text(body: Column, schema: str) -> Column:
    """Parse well-formed JSON into string fields. Lossless if the body satisfies ``is_flat``."""
    return F.from_json(quote_numbers(body), schema, _STRICT_JSON_OPTIONS)


def is_flat(body: Column, key: str) -> Column:
    """Conservatively check for no arrays, at most one nested object and ``key`` at most once."""

    def occurs_at_most(max_count: int, substring: str) -> Column:
        return F.octet_length(
            F.substring_index(body, substring, max_count + 1)
        ) == F.octet_length(body)

    may_have_escaped_key = body.contains("\\u006") | body.contains("\\u007")
    return (
        ~body.contains("[")
        & occurs_at_most(2, "{")
        & occurs_at_most(1, f'"{key}"')
        & ~may_have_escaped_key
    )


def last_value_per_key(parsed: Column) -> Column:
    """Deduplicate the keys of a parsed JSON object, keeping the last value for each."""
    sorted_entries = F.sort_array(
        F.transform(
            F.map_entries(parsed),
            lambda entry, index: F.struct(
                entry.key, index.alias("place"), entry.alias("entry")
            ),
        )
    )
    last_entries = F.zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, F.size(parsed)),
        lambda item, next_item: F.when(
            ~item.entry.key.eqNullSafe(next_item.entry.key), item.entry
        ),
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
    return F.when(
        has_duplicates, F.map_from_entries(F.array_compact(last_entries))
    ).otherwise(parsed)


def tag_strings(body: Column) -> Column:
    """Prefix every JSON string with a tag, so types can be recovered after parsing as text."""
    return F.regexp_replace(body, f'"({_STRING_CONTENT})"', f'"{_STRING_TAG}$1"')


def parse_tagged_fields(tagged: Column) -> Column:
    """Parse a tagged object into a map of field name to tagged value, or null for a non-object."""
    parsed = F.from_json(tagged, "map<string, string>", _STRICT_JSON_OPTIONS)
    deduplicated = let(parsed, last_value_per_key)
    return F.transform_keys(
        deduplicated, lambda key, _: F.substr(key, F.lit(len(_STRING_TAG) + 1))
    )


def untag_value(value: Column) -> Column:
    """Restore a value's original text after ``tag_strings`` followed by ``quote_numbers``."""
    nested_pattern = f'("){_STRING_TAG}({_STRING_CONTENT}")|"([^"]*+)"'
    text = F.substr(value, F.lit(len(_STRING_TAG) + 1))
    restored = F.regexp_replace(value, nested_pattern, "$1$2$3")
    return F.when(value.startswith(_STRING_TAG), text).otherwise(restored)


def tagged_type(tagged: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(_STRING_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )
