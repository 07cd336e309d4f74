"""Date and TIMESTAMP_NTZ helpers. Columns are passed by name.

`date_trunc`, `date_format` and `timestampdiff` convert TIMESTAMP_NTZ through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These functions avoid them.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions import rules

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_datetime(column: str) -> Column:
    """Parse YYYY-MM-DDThh:mm:ss with optional fractional seconds; null if invalid."""
    return F.expr(rules.parse_datetime_sql(column))


def parse_utc_timestamp(column: str = "ingested_at") -> Column:
    """Parse an ingestion timestamp, which must end in +00:00; null if invalid."""
    return F.expr(rules.parse_utc_timestamp_sql(column))


def format_utc_timestamp(column: str) -> Column:
    """Format a time-zone-aware timestamp as a UTC ingestion timestamp, truncated to seconds."""
    utc_timestamp = f"{_EPOCH} + CAST(unix_seconds({column}) AS INTERVAL SECOND)"
    return F.expr(f"replace(CAST({utc_timestamp} AS STRING), ' ', 'T') || '+00:00'")


def time_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a TIMESTAMP_NTZ literal; `lit` would apply the system zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_bucket(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return F.col(column).cast("date")


def month_bucket(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_bucket(column), "month")


def hour_bucket(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def hours_between(start: str, end: str) -> Column:
    """Count the hour boundaries crossed: 10:59 to 11:01 is 1, and 10:01 to 10:59 is 0."""
    return F.expr(rules.hours_between_sql(start, end))


def epoch_micros(column: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for exact arithmetic and bucketing."""
    return F.expr(f"({column} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND")


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month that is `num_months` after `month`."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


def month_starts(first: date, last: date) -> list[date]:
    """Return the first day of each month from `first` to `last`, including both months."""
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    if num_months < 1:
        raise ValueError(
            f"the last month, {last:%Y-%m}, is before the first, {first:%Y-%m}"
        )
    return [add_months(first, offset) for offset in range(num_months)]
