"""Backlog and due date metrics based on the latest version of each request.

Unlike the closure times in the marts, these analyses include requests that are still open.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import safe_divide
from wardlight.functions.times import (
    day_bucket,
    hours_between,
    month_bucket,
    parse_utc_timestamp,
    time_literal,
)
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_without_pushdown,
    normalize_labels,
)
from wardlight.operators.versions import current_requests
from wardlight.scratch import materialize


def _current(raw_df: DataFrame, *columns: str) -> DataFrame:
    return normalize_labels(
        current_requests(raw_df, ["agency", "closed_date", *columns]), "agency"
    )


def daily_open_backlog(
    raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened, closed and still-open requests per agency and day over an inclusive date range.

    Closed requests without a valid close time are excluded, as they would never leave the backlog.
    """
    if end_date < start_date:
        raise ValueError(f"the last day, {end_date}, is before the first, {start_date}")
    # Clamp out-of-range dates to the day before `start_date` or the day after `end_date`.
    lower_bound = F.lit(start_date - timedelta(days=1))
    upper_bound = F.lit(end_date + timedelta(days=1))
    clamped_date = F.least(F.greatest(day_bucket("at"), lower_bound), upper_bound)
    events_expr = (
        "stack(2, created_datetime, true, closed_datetime, false) AS (at, opens)"
    )
    is_open_or_has_duration = F.expr("NOT is_closed OR days_to_close IS NOT NULL")
    daily_counts_df = materialize(
        filter_without_pushdown(
            filter_valid_created_time(_current(raw_df, "created_date")),
            is_open_or_has_duration,
        )
        .selectExpr("agency", events_expr)
        .filter("at IS NOT NULL")
        .groupBy("agency", clamped_date.alias("calendar_date"))
        .agg(
            F.expr("count_if(opens) AS opened_count"),
            F.expr("count_if(NOT opens) AS closed_count"),
        ),
        "flows",
    )
    date_spine = F.explode(F.sequence(lower_bound, F.lit(end_date)))
    cumulative_window = Window.partitionBy("agency").orderBy("calendar_date")
    return (
        daily_counts_df.select("agency")
        .distinct()
        .withColumn("calendar_date", date_spine)
        .join(daily_counts_df, ["agency", "calendar_date"], "left")
        .fillna(0)
        .withColumn(
            "backlog_count",
            F.expr("sum(opened_count - closed_count)").over(cumulative_window),
        )
        .filter(F.col("calendar_date") >= start_date)
    )


def backlog_aging(
    raw_df: DataFrame,
    report_time: datetime,
    band_starts: Sequence[int] = (0, 7, 30, 90),
) -> DataFrame:
    """Return open and overdue counts and the oldest request per agency and age band (whole days)."""
    report_ts = time_literal(report_time)
    age_band = F.lit(f"{band_starts[-1]}+")
    for start, end in reversed(list(pairwise(band_starts))):
        is_below_band_end = report_ts - F.col("created_datetime") < F.make_dt_interval(
            F.lit(end)
        )
        age_band = F.when(is_below_band_end, f"{start}-{end - 1}").otherwise(age_band)
    return (
        _current(raw_df, "created_date", "due_date")
        .filter(~F.col("is_closed") & (F.col("created_datetime") < report_ts))
        .groupBy("agency", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_request_count"),
            F.count_if(F.col("due_datetime") < report_ts).alias("overdue_count"),
            F.expr(
                "min(struct(created_datetime, unique_key)).unique_key AS oldest_key"
            ),
        )
    )


def due_date_compliance(raw_df: DataFrame, report_time: datetime) -> DataFrame:
    """Aggregate the outcomes of requests due before `report_time` by agency and due month."""
    return (
        _current(raw_df, "due_date")
        .filter(F.col("due_datetime") < time_literal(report_time))
        .groupBy("agency", month_bucket("due_datetime").alias("due_month"))
        .agg(
            F.expr("count(*) AS due_count"),
            F.expr("count_if(NOT is_late) AS on_time_count"),
            F.expr("count_if(is_late) AS late_count"),
            F.expr("count_if(NOT is_closed) AS still_open_count"),
            F.expr("count_if(is_closed AND is_late IS NULL) AS unknown_count"),
        )
        .withColumn(
            "on_time_share", safe_divide("on_time_count", "due_count - unknown_count")
        )
    )


def closure_survival(
    raw_df: DataFrame, after_days: Sequence[int] = (1, 3, 7, 14, 30, 90)
) -> DataFrame:
    """Compute per-agency Kaplan-Meier estimates of the share still open at each of `after_days`.

    Open requests are right-censored at their latest ingestion time.
    """
    max_hours = 24 * max(after_days) + 1
    end_time = F.when(F.col("is_closed"), F.col("closed_datetime")).otherwise(
        parse_utc_timestamp()
    )
    duration_counts_df = (
        _current(raw_df, "created_date", "ingested_at")
        .withColumn("until", end_time)
        .filter("until >= created_datetime")
        .withColumn(
            "hours",
            F.least(hours_between("created_datetime", "until"), F.lit(max_hours)),
        )
        .groupBy("agency", "hours")
        .agg(F.count("*").alias("ended"), F.count_if("is_closed").alias("closed"))
    )
    at_risk = F.sum("ended").over(Window.partitionBy("agency").orderBy(F.desc("hours")))
    return (
        duration_counts_df.withColumn("at_risk", at_risk)
        .withColumn("after_days", F.explode(F.lit(list(after_days))))
        .withColumn("closed", F.expr("IF(hours <= 24 * after_days, closed, 0)"))
        .groupBy("agency", "after_days")
        .agg(
            F.sum("ended").alias("request_count"),
            F.sum("closed").alias("closed_count"),
            F.product(F.expr("(at_risk - closed) / at_risk")).alias("still_open_share"),
        )
    )
