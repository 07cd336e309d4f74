"""String cleaning and label normalization. Each function takes a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions import rules

UNKNOWN = "UNKNOWN"


def trim_whitespace(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's built-in `trim` removes only spaces."""
    return F.expr(rules.trim_sql(column))


def is_not_blank(column: str) -> Column:
    """Check whether the string contains a non-whitespace character. Never returns null."""
    return F.expr(rules.is_not_blank_sql(column))


def is_blank(column: str) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return ~is_not_blank(column)


def normalize_label(column: str) -> Column:
    """Trim and uppercase the string. Nulls and empty strings stay distinct."""
    return F.expr(rules.normalize_sql(column))


def fill_unknown(column: str) -> Column:
    """Return the trimmed string, or UNKNOWN if it is blank."""
    return F.expr(rules.trim_or_default_sql(column, UNKNOWN))


def spelling_key(column: str) -> Column:
    """Build a label's match key by trimming, uppercasing and collapsing whitespace."""
    return F.regexp_replace(normalize_label(column), r"\p{IsWhite_Space}+", " ")


def parse_postal_code(column: str) -> Column:
    """Return the trimmed string if it is exactly five ASCII digits, otherwise null."""
    code = trim_whitespace(column)
    return F.when(code.rlike(r"\A\d{5}\z"), code)
