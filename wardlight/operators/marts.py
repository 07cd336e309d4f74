"""The five reporting marts. Each counts all rows with a valid creation time, duplicates included."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import day_bucket, hour_bucket
from wardlight.operators.counting import with_share_of_total
from wardlight.operators.measures import CLOSURE_RATES, CLOSURE_TIMES, COUNTS, summarize
from wardlight.operators.staging import filter_valid_created_time, normalize_labels

DETAIL_LABELS = ("borough", "agency", "agency_name", "complaint_type", "status")
GEOGRAPHY_LABELS = (
    "borough",
    "council_district",
    "community_board",
    "agency",
    "agency_name",
    "complaint_type",
)
# The staging columns that the marts read.
MART_INPUTS = (
    "created_datetime",
    *GEOGRAPHY_LABELS,
    "status",
    "is_closed",
    "has_valid_coordinates",
    "days_to_close",
    "is_late",
)


def with_created_date(staged: DataFrame) -> DataFrame:
    """Keep requests with a valid creation time and set `created_date` to the day of creation."""
    return filter_valid_created_time(staged).withColumn(
        "created_date", day_bucket("created_datetime")
    )


def hourly_detail(staged: DataFrame) -> DataFrame:
    """Aggregate volume and closure measures by hour, borough, agency, complaint type and status."""
    df = with_created_date(staged).withColumn(
        "created_hour", hour_bucket("created_datetime")
    )
    keys = ["created_date", "created_hour", *DETAIL_LABELS]
    return summarize(df, keys).drop("p90_days_to_close")


def daily_borough(staged: DataFrame) -> DataFrame:
    """Aggregate volume and closure measures by day and borough.

    Null and empty boroughs form separate groups.
    """
    return summarize(with_created_date(staged), ["created_date", "borough"])


def _build_all_time_mart(
    staged: DataFrame, keys: Sequence[str], reach: Sequence[str]
) -> DataFrame:
    # The unpartitioned window sees only one row per group and avoids a second scan for the total.
    total = F.sum("request_count").over(Window.partitionBy())
    mart = with_share_of_total(
        summarize(filter_valid_created_time(staged), keys, distinct=reach), total
    )
    distinct_count_columns = (f"{name}_count" for name in reach)
    return mart.select(
        *keys,
        *COUNTS,
        *distinct_count_columns,
        *CLOSURE_TIMES,
        "request_share",
        *CLOSURE_RATES,
    )


def complaint_type(staged: DataFrame) -> DataFrame:
    """Aggregate volume, share and closure measures by complaint type.

    Includes distinct counts of boroughs and agencies.
    """
    return _build_all_time_mart(staged, ["complaint_type"], reach=["borough", "agency"])


def agency_performance(staged: DataFrame) -> DataFrame:
    """Aggregate volume, share and closure measures by agency and agency name.

    Includes distinct counts of complaint types and boroughs.
    """
    return _build_all_time_mart(
        staged, ["agency", "agency_name"], reach=["complaint_type", "borough"]
    )


def daily_geography(staged: DataFrame) -> DataFrame:
    """Aggregate volume and closure measures by day, area, agency and complaint type.

    Blank labels are replaced with UNKNOWN.
    """
    df = normalize_labels(with_created_date(staged), *GEOGRAPHY_LABELS)
    return summarize(df, ["created_date", *GEOGRAPHY_LABELS])


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_hourly_detail": hourly_detail,
    "mart_daily_borough": daily_borough,
    "mart_complaint_type": complaint_type,
    "mart_agency_performance": agency_performance,
    "mart_daily_geography": daily_geography,
}
