"""Test strict JSON parsing against Python's json module, using synthetic malformed lines."""

import json

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests.support import evaluate, generate_mutations
from wardlight.functions import json_text

FIELDS = ("a", "b", "ab")
SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])
ALPHABET = "{}[]\",:\\' \t\rab01.e-nu"
LINES = [
    '{"a": "x", "b": null}',
    '{"ab":-1.50e1,"a":true}',
    ' {"a": "{\\"b\\": [1]}", "b": "10:20"} ',
    '{"\\u0061": 0.10}',
    '{"b": [1], "a": {"b": "x"}}',
    '{"z": 1, "A": 2, "a": []}',
    '{"a": NaN}',
    '{"a": 1},2',
    '[{"a": 1}]',
    '"text"',
    "null",
    "{}",
]


class JsonMembers(list):
    """Ordered key-value pairs of a JSON object, including duplicate keys."""


def strict_loads(value):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        value,
        parse_constant=reject_constant,
        parse_int=str,
        parse_float=str,
        object_pairs_hook=JsonMembers,
    )


def reference_line_error(line):
    if not line.strip():
        return None
    try:
        members = strict_loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(members, JsonMembers):
        return "not_object", None
    if unknown_fields := [name for name, _ in members if name not in FIELDS]:
        return "unknown_field", min(unknown_fields)
    if nested_fields := [name for name, value in members if isinstance(value, list)]:
        return "nested_value", min(nested_fields)
    return None


def test_line_errors_match_reference_parser(spark):
    lines = generate_mutations(LINES, ALPHABET, 20_000)
    errors = evaluate(spark, json_text.get_line_error("line", FIELDS), line=lines)
    assert dict(zip(lines, errors)) == {
        line: reference_line_error(line) for line in lines
    }


def test_parse_record_preserves_number_and_boolean_literals(spark):
    def reference_record(line):
        members = dict(strict_loads(line))
        field_values = map(members.get, FIELDS)
        return tuple(
            json.dumps(value) if isinstance(value, bool) else value
            for value in field_values
        )

    candidates = generate_mutations(LINES, ALPHABET, 20_000)
    lines = [
        line
        for line in candidates
        if line.strip() and reference_line_error(line) is None
    ]
    records = evaluate(spark, json_text.parse_record("line", SCHEMA), line=lines)
    assert dict(zip(lines, records)) == {line: reference_record(line) for line in lines}


def test_long_line_is_parsed_without_truncation(spark):
    long_text = 'say "1": 2\n' * 100_000
    line = json.dumps({"a": long_text, "b": 7})
    records = evaluate(spark, json_text.parse_record("line", SCHEMA), line=[line])
    assert records == [(long_text, "7", None)]
    errors = evaluate(
        spark, json_text.get_line_error("line", FIELDS), line=[line, line + "x"]
    )
    assert errors == [None, ("malformed", None)]


def test_record_count_requires_single_array_of_objects(spark):
    def reference_count(body):
        try:
            items = strict_loads(body)
        except ValueError:
            return None
        is_object_array = type(items) is list and all(
            isinstance(item, JsonMembers) for item in items
        )
        return len(items) if is_object_array else None

    seeds = [
        "[]",
        '[{"a": 1}, {"z": [{}]}]',
        '{"a": 1}',
        "[{}, null]",
        "[[]]",
        "[{}],[{}]",
        '[""]',
    ]
    bodies = [*generate_mutations(seeds, ALPHABET, 10_000), "null"]
    counts = evaluate(spark, json_text.record_count("body"), body=bodies)
    assert dict(zip(bodies, counts)) == {body: reference_count(body) for body in bodies}


@pytest.mark.parametrize(
    ("body", "records"),
    [
        ('[{"a": "x", "z": 1}, {}]', [("x", None, None), (None, None, None)]),
        ('[{"a": 40.70, "b": false, "ab": null}]', [("40.70", "false", None)]),
        ('[{"a": {"n": 1}, "b": [2], "ab": 1e3}]', [('{"n":1}', "[2]", "1e3")]),
        (
            '[{"a": [40.70,1e3,"5"], "b": {"n":0.12345678901234567890}, "ab": "[1.0]"}]',
            [('[40.70,1e3,"5"]', '{"n":0.12345678901234567890}', "[1.0]")],
        ),
    ],
)
def test_parse_records_returns_fields_as_strings(spark, body, records):
    assert evaluate(spark, json_text.parse_records("body", SCHEMA), body=[body]) == [
        records
    ]
