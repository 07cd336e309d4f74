"""Data profiling for the raw table. Labels are counted as stored to expose quality issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.geo import inside_box
from wardlight.functions.numbers import parse_double
from wardlight.functions.text import is_blank
from wardlight.functions.times import hour_bucket, parse_datetime
from wardlight.operators.counting import count_by, having_count, with_percent_of_total
from wardlight.operators.measures import closure_hours, percentile_hours, rounded_days
from wardlight.operators.ordering import descending_order
from wardlight.operators.staging import filter_valid_created_time, stage_requests
from wardlight.schema import CITY_BOUNDING_BOX, BoundingBox

# Columns whose missing values affect the marts and reports.
PROFILED_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "status",
    "due_date",
    "community_board",
    "council_district",
    "borough",
    "latitude",
    "longitude",
)
_TIMESTAMP_COLUMNS = ("created_date", "closed_date", "due_date")
_COORDINATE_COLUMNS = ("latitude", "longitude")

Metrics = dict[str, Column]


def _profile(raw: DataFrame, metrics: Metrics) -> DataFrame:
    """Aggregate raw columns and their `parsed_` versions to one row of `total_rows` and metrics."""
    parsed_df = raw.withColumns(
        {
            **{f"parsed_{name}": parse_datetime(name) for name in _TIMESTAMP_COLUMNS},
            **{f"parsed_{name}": parse_double(name) for name in _COORDINATE_COLUMNS},
        }
    )
    metrics = {"total_rows": F.count("*"), **metrics}
    return parsed_df.agg(*(expr.alias(name) for name, expr in metrics.items()))


def _profile_with_keys(raw: DataFrame, metrics: Metrics) -> DataFrame:
    """Run `_profile`, adding distinct and duplicate key counts before the other metrics.

    Distinct keys are counted in a separate scan. In a single aggregation, every other metric
    would be shuffled once per key.
    """
    distinct_key_count = raw.agg(F.count_distinct("unique_key")).scalar()
    profile_df = _profile(raw, metrics).withColumn(
        "distinct_unique_keys", distinct_key_count
    )
    return profile_df.selectExpr(
        "total_rows",
        "distinct_unique_keys",
        "total_rows - distinct_unique_keys AS duplicate_unique_key_rows",
        *metrics,
    )


def _date_coverage_metrics() -> Metrics:
    return {
        "min_created_datetime": F.min("parsed_created_date"),
        "max_created_datetime": F.max("parsed_created_date"),
        "rows_missing_created_date": F.expr("count_if(created_date IS NULL)"),
    }


def _missing_value_metrics(columns: Sequence[str]) -> Metrics:
    return {f"missing_{name}": F.count_if(is_blank(name)) for name in columns}


def _parse_failure_metrics(columns: Sequence[str]) -> Metrics:
    return {
        f"unparseable_{name}": F.expr(
            f"count_if({name} IS NOT NULL AND parsed_{name} IS NULL)"
        )
        for name in columns
    }


def _date_order_metrics() -> Metrics:
    return {
        "closed_before_created": F.expr(
            "count_if(parsed_closed_date < parsed_created_date)"
        ),
        "due_before_created": F.expr("count_if(parsed_due_date < parsed_created_date)"),
    }


def _out_of_bounds_metrics(box: BoundingBox) -> Metrics:
    both_parsed = F.expr("parsed_latitude IS NOT NULL AND parsed_longitude IS NOT NULL")
    out_of_bounds = ~inside_box("parsed_latitude", "parsed_longitude", box)
    return {"coordinates_outside_bounds": F.count_if(both_parsed & out_of_bounds)}


def keys(raw: DataFrame) -> DataFrame:
    """Count rows, distinct keys and duplicates. Every null key counts as a duplicate."""
    return _profile_with_keys(raw, {})


def date_coverage(raw: DataFrame) -> DataFrame:
    """Return the range of creation timestamps and counts of null and unparseable values."""
    return _profile(
        raw, {**_date_coverage_metrics(), **_parse_failure_metrics(["created_date"])}
    )


def profile_missing_values(
    raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Count the blank values in each column."""
    return _profile(raw, _missing_value_metrics(columns))


def profile_date_validity(raw: DataFrame) -> DataFrame:
    """Count unparseable timestamps, and closed and due dates that precede creation."""
    return _profile(
        raw, {**_parse_failure_metrics(_TIMESTAMP_COLUMNS), **_date_order_metrics()}
    )


def coordinates(raw: DataFrame, box: BoundingBox = CITY_BOUNDING_BOX) -> DataFrame:
    """Count missing, unparseable and out-of-bounds coordinates.

    Blank strings count as both missing and unparseable.
    """
    return _profile(
        raw,
        {
            **_missing_value_metrics(_COORDINATE_COLUMNS),
            **_parse_failure_metrics(_COORDINATE_COLUMNS),
            **_out_of_bounds_metrics(box),
        },
    )


def validation(raw: DataFrame, box: BoundingBox = CITY_BOUNDING_BOX) -> DataFrame:
    """Return the key, coverage, missing value, date and coordinate profiles as one row."""
    metrics = {
        **_date_coverage_metrics(),
        **_missing_value_metrics(PROFILED_COLUMNS),
        **_parse_failure_metrics([*_TIMESTAMP_COLUMNS, *_COORDINATE_COLUMNS]),
        **_date_order_metrics(),
        **_out_of_bounds_metrics(box),
    }
    return _profile_with_keys(raw, metrics)


def after_load(raw: DataFrame) -> DataFrame:
    """Run a post-load sanity check without parsing values. Only nulls count as missing."""
    metrics = {
        "min_created_date": F.min("created_date"),
        "max_created_date": F.max("created_date"),
        "rows_missing_closed_date": F.expr("count_if(closed_date IS NULL)"),
        "rows_missing_coordinates": F.expr(
            "count_if(latitude IS NULL OR longitude IS NULL)"
        ),
    }
    return _profile_with_keys(raw, metrics).drop("duplicate_unique_key_rows")


def schema(table: DataFrame) -> DataFrame:
    """Return the name, type, nullability and ordinal position of each column."""
    column_metadata = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().upper()).alias("data_type"),
            F.lit("YES" if field.nullable else "NO").alias("is_nullable"),
            F.lit(position).cast("long").alias("ordinal_position"),
        )
        for position, field in enumerate(table.schema, start=1)
    )
    return table.sparkSession.tvf.inline(F.array(*column_metadata))


def value_counts(
    raw: DataFrame, labels: Sequence[str], top: int | None = None
) -> DataFrame:
    """Count rows per value, largest first. Percentages are of the full table, even with `top`."""
    counts_df = with_percent_of_total(count_by(raw, labels))
    sorted_df = counts_df.orderBy(*descending_order("request_count", labels))
    return sorted_df if top is None else sorted_df.limit(top)


def closure_time(raw: DataFrame) -> DataFrame:
    """Summarize days to close: count, min, quartiles, 90th percentile and max."""
    percentiles = {"p25": 25, "median": 50, "p75": 75, "p90": 90}
    stats_df = stage_requests(raw).agg(
        F.count("days_to_close").alias("durations"),
        F.min(closure_hours()).alias("min_hours"),
        *percentile_hours(percentiles),
        F.max(closure_hours()).alias("max_hours"),
    )
    stat_names = ["min", *percentiles, "max"]
    return stats_df.select(
        F.col("durations").alias("closed_records_with_valid_dates"),
        *(
            rounded_days(f"{name}_hours").alias(f"{name}_days_to_close")
            for name in stat_names
        ),
    )


def hourly_volume(raw: DataFrame) -> DataFrame:
    """Count requests per creation hour, in time order. Hours without requests are omitted."""
    hour = hour_bucket("created_datetime").alias("created_hour")
    return count_by(filter_valid_created_time(stage_requests(raw)), [hour]).orderBy(
        "created_hour"
    )


def duplicate_keys(raw: DataFrame, top: int = 100) -> DataFrame:
    """Return the most frequently duplicated keys, treating all nulls as one key."""
    order = [F.desc("row_count"), F.asc_nulls_first("unique_key")]
    return having_count(raw, ["unique_key"]).orderBy(*order).limit(top)
