"""Shared Spark SQL fragments for parsing raw strings into typed values.

The rules are SQL strings because a catalog view can only be defined in SQL. The DataFrame functions
in this package wrap the same fragments, which keeps the view and the operators consistent. Every
argument is a column name or another fragment.

Parsing dominates scan cost, so each rule has a fast path of byte comparisons for well-formed
values and falls back to a regular expression or a Unicode-aware trim for the rest.
"""

from string import ascii_letters, digits

from wardlight.schema import BoundingBox

# All characters with the Unicode White_Space property, escaped for a SQL string literal.
WHITE_SPACE = (
    r"\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680\u2000\u2001\u2002\u2003"
    r"\u2004\u2005\u2006\u2007\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000"
)

# Stricter than Spark's casts, which also accept a bare date, a time zone, "NaN", "1d" and more.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _first_byte_in(expr: str, low: str, high: str) -> str:
    return f"{expr} >= '{low}' AND {expr} < '{chr(ord(high) + 1)}'"


def _ends_in(expr: str, characters: str) -> str:
    return f"contains(binary('{characters}'), substr(binary({expr}), -1))"


def _is_trivially_trimmed(expr: str) -> str:
    return (
        f"{_first_byte_in(expr, '!', 'z')} AND {_ends_in(expr, digits + ascii_letters)}"
    )


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"IF({_is_trivially_trimmed(expr)}, {expr}, btrim({expr}, '{WHITE_SPACE}'))"


def trim_or_default_sql(expr: str, default: str) -> str:
    """Build SQL that trims a string, replacing null or blank values with the literal `default`."""
    cleaned = f"coalesce(nullif(btrim({expr}, '{WHITE_SPACE}'), ''), '{default}')"
    return f"IF({_is_trivially_trimmed(expr)}, {expr}, {cleaned})"


def is_not_blank_sql(expr: str) -> str:
    """Build SQL that checks for a non-whitespace character. The result is never null."""
    starts_with_non_whitespace = _first_byte_in(expr, "!", "z")
    return rf"coalesce({starts_with_non_whitespace} OR {expr} RLIKE r'\P{{IsWhite_Space}}', false)"


def normalize_sql(expr: str) -> str:
    """Build SQL that trims and uppercases a string."""
    return f"upper({trim_sql(expr)})"


def parse_datetime_sql(expr: str) -> str:
    """Build SQL that parses a full `TIME_PATTERN` match as TIMESTAMP_NTZ; null if invalid."""
    # Fast path: a string that passes both these checks and the cast also matches the pattern.
    fast_path_check = (
        f"octet_length({expr}) = 23 AND endswith({expr}, '.000') AND {expr} >= '1' "
        f"AND substr({expr}, 5, 1) = '-' AND substr({expr}, 11, 1) = 'T'"
    )
    matches_format = rf"{fast_path_check} OR {expr} RLIKE r'{TIME_PATTERN}\z'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS TIMESTAMP_NTZ) END"


def parse_utc_timestamp_sql(expr: str) -> str:
    """Build SQL that parses `TIME_PATTERN` followed by +00:00 as TIMESTAMP_NTZ; null if invalid."""
    return (
        rf"CASE WHEN {expr} RLIKE r'{TIME_PATTERN}\+00:00\z' "
        f"THEN try_cast(substring_index({expr}, '+', 1) AS TIMESTAMP_NTZ) END"
    )


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses a `NUMBER_PATTERN` match as a double; null if invalid.

    Surrounding whitespace is ignored.
    """
    # Fast path: hex floats are the only other castable strings with these first and last bytes.
    fast_path_check = (
        f"{_first_byte_in(expr, '-', '9')} AND {_ends_in(expr, digits)} "
        f"AND NOT contains({expr}, 'x') AND NOT contains({expr}, 'X')"
    )
    padding = r"\p{IsWhite_Space}*+"
    return (
        f"try_cast(CASE WHEN {fast_path_check} THEN {expr} "
        rf"WHEN {expr} RLIKE r'\A{padding}{NUMBER_PATTERN}{padding}\z' "
        f"THEN btrim({expr}, '{WHITE_SPACE}') END AS DOUBLE)"
    )


def hours_between_sql(start: str, end: str) -> str:
    """Build SQL that counts the hour boundaries crossed between two TIMESTAMP_NTZ values."""
    days = f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))"
    return f"({days} * 24L + hour({end}) - hour({start}))"


def inside_box_sql(latitude: str, longitude: str, bbox: BoundingBox) -> str:
    """Build SQL that checks whether numeric coordinates fall within the bounding box."""
    return (
        f"({latitude} BETWEEN {bbox.south}D AND {bbox.north}D "
        f"AND {longitude} BETWEEN {bbox.west}D AND {bbox.east}D)"
    )
