"""Queries that run pipeline steps in isolation to show the effect of each transformation."""

from datetime import UTC

from pyspark.sql import Column, DataFrame, SparkSession

from wardlight.analysis.sketches import closure_percentiles
from wardlight.functions import numbers, text, times
from wardlight.operators import (
    assertions,
    counting,
    extraction,
    measures,
    ordering,
    staging,
)
from wardlight.operators.reports import Slicers
from wardlight.plans.build import build_marts
from wardlight.queries import inputs
from wardlight.queries.inputs import read_raw_requests, read_staged_requests

_TIMESTAMP_COLUMNS = ("created_datetime", "closed_datetime")


def _select_inputs_and_outputs(
    rows: DataFrame, *input_columns: str, **derived_columns: Column
) -> DataFrame:
    """Select the request key, a transformation's input columns and its derived columns."""
    return rows.select(
        "unique_key",
        *input_columns,
        *(expr.alias(name) for name, expr in derived_columns.items()),
    )


def _counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return (
        read_staged_requests(spark, data_dir)
        .groupBy(*keys)
        .agg(*measures.request_counts())
    )


def select_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 21 source columns included in an extract."""
    return extraction.select_source_columns(read_raw_requests(spark, data_dir))


def filter_created_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows created in the reporting year."""
    return extraction.filter_by_created_date(
        read_raw_requests(spark, data_dir), inputs.YEAR
    )


def stamp_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report time to every source row as its ingestion timestamp."""
    ingested_at = inputs.REPORT_TIME.replace(tzinfo=UTC)
    return extraction.with_ingested_at(
        select_source_columns(spark, data_dir), ingested_at
    )


def ordered_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of 1,000 source rows in extract order."""
    return extraction.get_source_page(
        select_source_columns(spark, data_dir), offset=1000, limit=1000
    )


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a safety limit of 1,000 rows to the source data."""
    return extraction.cap_rows(select_source_columns(spark, data_dir), 1000)


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw creation date and its parsed timestamp, or null if unparseable."""
    parsed = times.parse_datetime("created_date")
    return _select_inputs_and_outputs(
        read_raw_requests(spark, data_dir), "created_date", created_datetime=parsed
    )


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw latitude and its parsed double value, or null if unparseable."""
    return _select_inputs_and_outputs(
        read_raw_requests(spark, data_dir),
        "latitude",
        degrees=numbers.parse_double("latitude"),
    )


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw and normalized borough."""
    return _select_inputs_and_outputs(
        read_raw_requests(spark, data_dir),
        "borough",
        normalized=text.normalize_label("borough"),
    )


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal code with a flag for blank values."""
    return _select_inputs_and_outputs(
        read_raw_requests(spark, data_dir),
        "incident_zip",
        is_blank=text.is_blank("incident_zip"),
    )


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw community board and its grouping label in the geography mart."""
    label = text.fill_unknown("community_board")
    return _select_inputs_and_outputs(
        read_raw_requests(spark, data_dir), "community_board", label=label
    )


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each request's creation timestamp to the day."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir),
        created_date=times.day_bucket("created_datetime"),
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each request's creation timestamp to the hour."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir),
        created_hour=times.hour_bucket("created_datetime"),
    )


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each request's creation date to the string that assertions use as the grain value."""
    day = times.day_bucket("created_datetime").cast("string")
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir), grain_value=day
    )


def hours_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clock hours from creation to closure; negative if closure precedes creation."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir),
        *_TIMESTAMP_COLUMNS,
        hours=times.hours_between(*_TIMESTAMP_COLUMNS),
    )


def days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's days to close with its creation and closure timestamps."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir), *_TIMESTAMP_COLUMNS, "days_to_close"
    )


def flag_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and `is_closed` flag, which may be inconsistent."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir), "status", "is_closed"
    )


def flag_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that were closed after their due date."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir),
        "closed_datetime",
        "due_datetime",
        "is_late",
    )


def flag_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose coordinates are within the city bounding box."""
    return _select_inputs_and_outputs(
        read_staged_requests(spark, data_dir),
        "latitude",
        "longitude",
        "has_valid_coordinates",
    )


def filter_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a valid creation timestamp, which the marts require."""
    return _select_inputs_and_outputs(
        staging.filter_valid_created_time(read_staged_requests(spark, data_dir)),
        "created_datetime",
    )


def filter_valid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a valid duration for time-to-close metrics."""
    return _select_inputs_and_outputs(
        staging.filter_valid_duration(read_staged_requests(spark, data_dir)),
        *_TIMESTAMP_COLUMNS,
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per intake channel."""
    return counting.count_by(
        read_raw_requests(spark, data_dir), ["open_data_channel_type"]
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intake channel's share of all rows."""
    return counting.with_share_of_total(count_by(spark, data_dir))


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location type's percentage of all rows."""
    return counting.with_percent_of_total(
        counting.count_by(read_raw_requests(spark, data_dir), ["location_type"])
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cities by request count descending, then by name."""
    city_counts = counting.count_by(read_raw_requests(spark, data_dir), ["city"])
    return city_counts.orderBy(*ordering.descending_order("request_count", ["city"]))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent descriptors."""
    descriptor_counts = counting.count_by(
        read_raw_requests(spark, data_dir), ["descriptor"]
    )
    return ordering.top_k(descriptor_counts, "request_count", 25, ties=["descriptor"])


def having_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are duplicated within a single fetch (same `ingested_at`)."""
    return counting.having_count(
        read_raw_requests(spark, data_dir), ["unique_key", "ingested_at"]
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postal codes and police precincts per borough."""
    area_columns = ["incident_zip", "police_precinct"]
    return counting.distinct_counts(
        read_staged_requests(spark, data_dir), ["borough"], area_columns
    )


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum key, creation timestamp and days to close per agency."""
    columns = ["unique_key", "created_datetime", "days_to_close"]
    return counting.min_max(read_staged_requests(spark, data_dir), ["agency"], columns)


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed, open, late and valid-coordinate rows per status to show status/flag mismatches."""
    return _counts(spark, data_dir, "status")


def closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure and late rates per intake channel."""
    counts = _counts(spark, data_dir, "open_data_channel_type")
    return counts.withColumns(measures.closure_rates()).drop(*measures.COUNTS)


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of open to closed requests per complaint type; null if none are closed."""
    ratio = numbers.safe_divide("open_request_count", "closed_request_count")
    counts = _counts(spark, data_dir, "complaint_type")
    return counts.select("complaint_type", ratio.alias("open_per_closed"))


def round_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's valid-coordinate share, rounded exactly to four decimals."""
    share = numbers.round_ratio("valid_coordinate_count", "request_count", 4)
    counts = _counts(spark, data_dir, "complaint_type")
    return counts.select("complaint_type", share.alias("located_share"))


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days to close per borough."""
    summary = measures.summarize(read_staged_requests(spark, data_dir), ["borough"])
    return summary.select("borough", "avg_days_to_close")


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of days to close per borough."""
    percentiles = {"p25": 25, "median": 50, "p75": 75, "p90": 90}
    histograms = measures.build_duration_histograms(
        read_staged_requests(spark, data_dir), ["borough"]
    )
    percentile_columns = (
        measures.rounded_days(f"{p}_hours").alias(f"{p}_days_to_close")
        for p in percentiles
    )
    return measures.summarize_histograms(histograms, ["borough"], percentiles).select(
        "borough", *percentile_columns
    )


def quantile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract p50, p90 and p99 days to close from each borough's approximate percentiles."""
    approx_percentiles = closure_percentiles(
        read_staged_requests(spark, data_dir), by="borough"
    )
    percentile_columns = (
        numbers.quantile_at("percentiles", p).alias(f"p{p}_days") for p in (50, 90, 99)
    )
    return approx_percentiles.select("borough", *percentile_columns)


def sum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily borough mart's counts to monthly totals."""
    mart = inputs.materialize_mart(spark, data_dir, "mart_daily_borough")
    return counting.sum_counts(
        mart, [times.month_bucket("created_date").alias("month_start")]
    )


def slice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the geography mart to the reporting year, two boroughs and one agency."""
    slicers = Slicers(
        inputs.FIRST_DAY,
        inputs.LAST_DAY,
        borough=["ALDERWYCK", "CORVANE"],
        agency=["QHW"],
    )
    return slicers.apply(
        inputs.materialize_mart(spark, data_dir, "mart_daily_geography", layout=True)
    )


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the counts from three marts with different grains."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    marts = build_marts(warehouse, names=tuple(assertions.SIGN_CHECKED_MARTS))
    return assertions.union_mart_counts(marts)
