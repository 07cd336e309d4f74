"""Filter, sort, paginate and timestamp the source rows for an extract."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import parse_datetime
from wardlight.operators.ordering import get_ordered_page, with_position
from wardlight.schema import SOURCE_COLUMNS


@dataclass(frozen=True)
class DateRange:
    """A half-open range from midnight on `start` (inclusive) to midnight on `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"the end, {self.end}, must be after the start, {self.start}"
            )


def select_source_columns(source: DataFrame) -> DataFrame:
    """Select only the columns that the source publishes."""
    return source.select(*SOURCE_COLUMNS)


def created_date_in_range(date_range: DateRange) -> Column:
    """Check whether `created_date` is in the range, assuming it is a valid timestamp.

    Valid timestamp strings sort chronologically. Comparing strings allows predicate pushdown to
    skip Parquet row groups, which a filter on the parsed value would not.
    """
    created_date = F.col("created_date")
    return (created_date >= date_range.start.isoformat()) & (
        created_date < date_range.end.isoformat()
    )


def filter_by_created_date(source: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the rows with a valid creation time in the range."""
    return source.filter(
        created_date_in_range(date_range) & parse_datetime("created_date").isNotNull()
    )


def narrow_range_to_cap(
    source: DataFrame, date_range: DateRange, max_rows: int
) -> tuple[DateRange, int]:
    """Return the range covering the earliest `max_rows` rows, and the original range's row count.

    This scans a single column, so a capped extract can avoid reading the later days in full.
    """
    day = parse_datetime("created_date").cast("date")
    daily_counts = sorted(
        filter_by_created_date(source, date_range).groupBy(day).count().collect()
    )
    running_totals = accumulate(count for _, count in daily_counts)
    end_dates = (
        day + timedelta(days=1)
        for (day, _), total in zip(daily_counts, running_totals)
        if total >= max_rows
    )
    return DateRange(date_range.start, next(end_dates, date_range.end)), sum(
        count for _, count in daily_counts
    )


def with_ingested_at(df: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Set `ingested_at` on every row to `timestamp` in UTC, defaulting to the current time."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is None:
        raise ValueError("a stamp needs a time zone")
    return df.withColumn(
        "ingested_at", F.lit(timestamp.astimezone(UTC).isoformat(timespec="seconds"))
    )


def get_source_page(df: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page in extract order: by creation time, then key, then the other columns."""
    sort_order = [F.asc_nulls_last(name) for name in ("created", *SOURCE_COLUMNS)]
    parsed = df.withColumn("created", parse_datetime("created_date"))
    return get_ordered_page(parsed, sort_order, offset, limit).drop("created")


def cap_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the earliest `max_rows` rows, or all rows without sorting if `max_rows` is 0."""
    if max_rows < 0:
        raise ValueError(f"the cap must be 0 or more, not {max_rows}")
    return get_source_page(df, 0, max_rows) if max_rows else df


def compute_page_bounds(df: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return the offset, size, and first and last sort keys of every page in extract order."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one row, not {page_size}")
    sort_keys = df.select(parse_datetime("created_date").alias("created"), "unique_key")
    numbered, total_rows = with_position(
        sort_keys, [F.asc_nulls_last(name) for name in sort_keys.columns]
    )

    position = F.col("position")
    index_in_page = position % page_size
    is_page_start = index_in_page == 0
    is_page_end = (index_in_page == page_size - 1) | (position == total_rows - 1)

    def get_boundary_value(is_boundary: Column, column: str) -> Column:
        return F.max(F.when(is_boundary, F.col(column)))

    return (
        numbered.filter(is_page_start | is_page_end)
        .groupBy((position - index_in_page).alias("page_offset"))
        .agg(
            (F.max(index_in_page) + 1).alias("row_count"),
            get_boundary_value(is_page_start, "created").alias("first_created"),
            get_boundary_value(is_page_start, "unique_key").alias("first_key"),
            get_boundary_value(is_page_end, "created").alias("last_created"),
            get_boundary_value(is_page_end, "unique_key").alias("last_key"),
        )
    )
