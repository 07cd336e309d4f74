"""Numeric parsing, division and rounding. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions import rules


def parse_double(column: str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace; null if invalid."""
    return F.expr(rules.parse_double_sql(column))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def round_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two non-negative integers and round half up; null if the denominator is zero.

    Uses integer arithmetic because a floating-point quotient can round an exact tie such as 1.005
    either way. Only the remainder is scaled, to avoid overflow on large sums.
    """
    scale = 10**digits
    dividend = f"({numerator})"
    divisor = f"nullif({denominator}, 0)"
    integer_part = f"({dividend} DIV {divisor}) * {scale}L"
    fractional_part = (
        f"(({dividend} % {divisor}) * {2 * scale}L + {divisor}) DIV (2L * {divisor})"
    )
    return F.expr(f"({integer_part} + {fractional_part}) / {scale}D")


def floor_div(value: str, divisor: int) -> Column:
    """Divide and round towards negative infinity, so buckets have equal width around zero."""
    return F.expr(f"(({value}) - pmod({value}, {divisor}L)) DIV {divisor}L")


def quantile_at(percentiles: str, percent: int) -> Column:
    """Return the requested percentile from an array of percentiles 0 to 100."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    return F.get(percentiles, percent)
