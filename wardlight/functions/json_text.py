"""Strict JSON parsing and validation. Each function takes a column name.

By default, `from_json` is too permissive for a strict load: it accepts single quotes, ignores
content after the first value, drops unknown fields, converts nested values to strings and reformats
numbers (40.70 becomes 40.7). These expressions handle those cases without leaving the JVM.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardlight.functions.text import is_blank

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON token patterns. Possessive quantifiers keep matching linear in the string length.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_CHARACTERS}"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def _is_plain_record(column: str, fields: Sequence[str]) -> Column:
    """Check a line in a single pass, accepting nearly all valid lines and no invalid ones."""
    key_pattern = "|".join(re.escape(name) for name in fields)
    entry_pattern = f'"(?:{key_pattern})"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_JSON_WHITESPACE}'
    return F.col(column).rlike(
        rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{entry_pattern}(?:,{_JSON_WHITESPACE}{entry_pattern})*+)?\}}{_JSON_WHITESPACE}\z"
    )


def _is_single_json_value(column: str) -> Column:
    """Check whether the text is exactly one JSON value.

    The text is parsed as the first element of an array that ends with its own hash as a sentinel.
    Any trailing content either makes the array malformed or displaces the sentinel.
    """
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(F.lit("["), F.col(column), F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def get_line_error(column: str, fields: Sequence[str]) -> Column:
    """Return a (`reason`, `field_name`) struct if a line is not a flat object of known fields.

    `reason` is the first of malformed, not_object, unknown_field and nested_value that applies;
    `field_name` is the first offending key in sort order. Valid and blank lines return null.
    """
    line = F.col(column)
    # Empty the string values so that only a nested value can start with a bracket.
    masked_line = F.regexp_replace(
        line, f'"({_CHARACTERS})"(?={_JSON_WHITESPACE}:)|{_STRING}', '"$1"'
    )
    entries = F.map_entries(
        F.from_json(masked_line, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    unknown_field = F.array_min(
        F.filter(entries, lambda entry: ~entry.key.isin(*fields)).key
    )
    nested_field = F.array_min(
        F.filter(entries, lambda entry: entry.value.rlike(r"\A[\[{]")).key
    )

    def make_error(reason: str, field: Column | None = None) -> Column:
        field_name = F.lit(None).cast("string") if field is None else field
        return F.struct(F.lit(reason).alias("reason"), field_name.alias("field_name"))

    return (
        F.when(_is_plain_record(column, fields) | is_blank(column), None)
        .when(~_is_single_json_value(column), make_error("malformed"))
        .when(~line.rlike(rf"\A{_JSON_WHITESPACE}\{{"), make_error("not_object"))
        .when(unknown_field.isNotNull(), make_error("unknown_field", unknown_field))
        .when(nested_field.isNotNull(), make_error("nested_value", nested_field))
    )


def _may_contain_numbers(column: str) -> Column:
    """Check for numeric field values, with rare false positives and no false negatives."""
    return F.col(column).rlike(rf'"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}-?\d')


def _quote_numbers(column: str, marker: Column | None = None) -> Column:
    """Quote each numeric literal in well-formed JSON, optionally wrapping it in `marker` first."""
    marker = F.lit("") if marker is None else marker
    replacement = F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"'))
    return F.regexp_replace(
        column, F.lit(rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})'), replacement
    )


def parse_record(column: str, schema: StructType) -> Column:
    """Parse a valid line into a struct of strings. Numbers and booleans keep their JSON text."""
    text = F.when(_may_contain_numbers(column), _quote_numbers(column)).otherwise(
        F.col(column)
    )
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def record_count(column: str) -> Column:
    """Return the record count if the text is exactly one JSON array of objects, otherwise null."""
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(
        F.lit("["), F.col(column), F.lit(',[{"seal":'), sentinel, F.lit("}]]")
    )
    parsed = F.from_json(
        wrapped, "array<array<struct<seal:string>>>", _STRICT_JSON_OPTIONS
    )

    def count_records(parts: Column) -> Column:
        records = F.get(parts, 0)
        trailer = F.get(parts, 1)
        has_sentinel = (F.size(parts) == 2) & (F.get(trailer, 0).seal == sentinel)
        all_objects = F.forall(records, lambda record: record.isNotNull())
        return F.when(has_sentinel & all_objects, F.size(records))

    # Bind the parsed value to a lambda variable so it is not re-parsed for each reference.
    return F.transform(F.array(parsed), count_records)[0]


def parse_records(column: str, schema: StructType) -> Column:
    """Parse a JSON array of objects into structs of strings; non-strings keep their JSON text.

    Numbers keep their original formatting at any depth. Before parsing, each is quoted and wrapped
    in a marker derived from the text's own hash to avoid collisions with real strings. The markers
    and added quotes are stripped afterwards.
    """

    def parse_preserving_numbers(marker: Column) -> Column:
        def strip_markers(value: Column) -> Column:
            for delimiter in (
                F.concat(F.lit('"'), marker),
                F.concat(marker, F.lit('"')),
                marker,
            ):
                value = F.replace(value, delimiter)
            return value

        return F.transform(
            F.from_json(
                _quote_numbers(column, marker), ArrayType(schema), _STRICT_JSON_OPTIONS
            ),
            lambda record: F.struct(
                *(strip_markers(record[name]).alias(name) for name in schema.names)
            ),
        )

    markers = F.array(F.format_string("#%d#", F.xxhash64(column)))
    parsed = F.from_json(column, ArrayType(schema), _STRICT_JSON_OPTIONS)
    parsed_with_numbers = F.transform(markers, parse_preserving_numbers)[0]
    return F.when(_may_contain_numbers(column), parsed_with_numbers).otherwise(parsed)
