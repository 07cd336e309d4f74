"""Test scalar functions against plain Python on thousands of synthetic malformed values."""

import math
import random
import re
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.support import evaluate, generate_mutations
from wardlight.functions import geo, numbers, text, times

WHITE_SPACE = "".join(
    character
    for character in map(chr, range(0x3001))
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f"
)


def time_in(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", value or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(value)
    except ValueError:
        return None


def number_in(value):
    trimmed = (value or "").strip(WHITE_SPACE)
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed, re.ASCII)
    return float(trimmed) if match else None


def test_parse_datetime_accepts_only_valid_values_in_strict_format(spark):
    seeds = [
        "2025-03-09T02:30:00.000",
        "2024-02-29T23:59:59.000",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59.9999999",
        # These invalid values have the standard format's length, and a plain cast accepts them.
        "12025-1-01T10:00:00.000",
        "+2025-1-01T10:00:00.000",
        " 2025-1-01T10:00:00.000",
        "2025-01-01 10:00:00.000",
        "0000-01-01T10:00:00.000",
    ]
    inputs = [None, *generate_mutations(seeds, "0123456789-:.T Z+\n\x7f٣", 30_000)]
    assert evaluate(spark, times.parse_datetime("value"), value=inputs) == list(
        map(time_in, inputs)
    )


def test_parse_utc_timestamp_requires_valid_time_and_utc_offset(spark):
    seeds = ["2025-03-09T02:30:00+00:00", "2025-01-31T23:59:59.5+00:00"]
    inputs = generate_mutations(seeds, "019:+Z \n", 3000)
    expected = [
        time_in(value[:-6]) if value.endswith("+00:00") else None for value in inputs
    ]
    assert evaluate(spark, times.parse_utc_timestamp("value"), value=inputs) == expected


def test_parse_double_accepts_only_decimal_numbers(spark):
    seeds = [
        "40.7",
        "-73.95",
        " +4.07e1\u00a0",
        ".5",
        "7.",
        "0x1p3",
        "NaN",
        "-Infinity",
        "1d",
    ]
    inputs = [
        None,
        *generate_mutations(seeds, "0159.+-eExXpdf_, \t\x00\u2003٣", 30_000),
    ]
    actual = evaluate(spark, numbers.parse_double("value"), value=inputs)
    assert actual == list(map(number_in, inputs))


def test_trimming_removes_only_unicode_whitespace(spark):
    inputs = generate_mutations(
        ["", "a", "Dunmère", "two words"], WHITE_SPACE + "\x00\x1f\u200b~à!", 10_000
    )
    trimmed = [value.strip(WHITE_SPACE) for value in inputs]
    assert evaluate(spark, text.trim_whitespace("value"), value=inputs) == trimmed
    assert evaluate(spark, text.is_blank("value"), value=inputs) == [
        not value for value in trimmed
    ]
    assert evaluate(spark, text.normalize_label("value"), value=inputs) == list(
        map(str.upper, trimmed)
    )
    filled = [value or "UNKNOWN" for value in trimmed]
    assert evaluate(spark, text.fill_unknown("value"), value=inputs) == filled


def test_null_is_blank_but_stays_null_when_normalized(spark):
    inputs = [None, " "]
    assert evaluate(spark, text.is_blank("value"), value=inputs) == [True, True]
    assert evaluate(spark, text.normalize_label("value"), value=inputs) == [None, ""]
    assert evaluate(spark, text.fill_unknown("value"), value=inputs) == [
        "UNKNOWN",
        "UNKNOWN",
    ]


def test_postal_codes_are_five_ascii_digits(spark):
    inputs = [" 00123\t", "123", "001234", "００１２３", None]
    assert evaluate(spark, text.parse_postal_code("value"), value=inputs) == [
        "00123",
        *[None] * 4,
    ]


@pytest.mark.parametrize("digits", [2, 4])
def test_ratios_round_half_up_exactly(spark, digits):
    pairs = [
        (num, denom) for num in range(0, 2011, 3) for denom in (24, 200, 800, 20_000)
    ]
    pairs += [(201, 200), (9 * 10**17, 24 * 10**12)]
    numerators, denominators = zip(*pairs)
    scale = 10**digits
    expected = [
        math.floor(Fraction(*pair) * scale + Fraction(1, 2)) / scale for pair in pairs
    ]
    assert (
        evaluate(
            spark, numbers.round_ratio("a", "b", digits), a=numerators, b=denominators
        )
        == expected
    )


def test_zero_denominator_returns_null(spark):
    assert evaluate(spark, numbers.round_ratio("a", "b", 2), a=[1], b=[0]) == [None]
    assert evaluate(spark, numbers.safe_divide("a", "b"), a=[1, 1], b=[0, 4]) == [
        None,
        0.25,
    ]


def test_floor_division_rounds_towards_minus_infinity(spark):
    actual = evaluate(spark, numbers.floor_div("n", 3), n=range(-7, 8))
    assert actual == [n // 3 for n in range(-7, 8)]


def test_datetime_arithmetic_ignores_daylight_saving(spark):
    rng = random.Random(1)
    base_times = [
        datetime(2025, 3, 9, 2),
        datetime(2025, 11, 2, 1),
        datetime(1900, 1, 1),
    ]
    starts, ends = (
        [
            rng.choice(base_times) + timedelta(seconds=rng.uniform(-9000, 9000))
            for _ in range(500)
        ]
        for _ in range(2)
    )

    def floor_hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0)

    hours = [
        (floor_hour(b) - floor_hour(a)) // timedelta(hours=1)
        for a, b in zip(starts, ends)
    ]
    micros = [(ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in starts]
    assert evaluate(spark, times.hour_bucket("a"), a=starts) == list(
        map(floor_hour, starts)
    )
    assert evaluate(spark, times.day_bucket("a"), a=starts) == list(
        map(datetime.date, starts)
    )
    assert evaluate(spark, times.hours_between("a", "b"), a=starts, b=ends) == hours
    assert evaluate(spark, times.epoch_micros("a"), a=starts) == micros


def test_format_utc_timestamp_truncates_to_seconds(spark):
    timestamps = pa.array([datetime(2025, 3, 9, 2, 30, 59, 999_999, UTC)])
    assert evaluate(spark, times.format_utc_timestamp("at"), at=timestamps) == [
        "2025-03-09T02:30:59+00:00"
    ]


def test_month_starts_crosses_year_boundary():
    months = times.month_starts(date(2024, 12, 31), date(2025, 2, 1))
    assert months == [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]
    with pytest.raises(ValueError, match="before the first"):
        times.month_starts(date(2025, 2, 1), date(2025, 1, 1))


def test_distance_along_a_meridian(spark):
    origin = [{"lat": 40.0, "lon": -74.0}]
    north = [{"lat": 41.0, "lon": -74.0}]
    (metres,) = evaluate(spark, geo.distance_m("a", "b"), a=origin, b=north)
    assert metres == pytest.approx(111_194.9266)
