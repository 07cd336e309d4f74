"""Volume and closure metrics over time and across every combination of the report's slicers."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import month_bucket, month_starts
from wardlight.operators.counting import count_by, sum_counts
from wardlight.operators.marts import with_created_date
from wardlight.operators.measures import (
    COUNTS,
    VOLUME_COUNTS,
    merge_histograms,
    summarize_histograms,
    sum_columns,
    build_duration_histograms,
    with_closure_measures,
)
from wardlight.operators.staging import filter_valid_created_time, normalize_labels
from wardlight.scratch import materialize, materialize_with_metrics


def _with_month_start(staged: DataFrame, labels: Sequence[str]) -> DataFrame:
    requests = normalize_labels(filter_valid_created_time(staged), *labels)
    return requests.withColumn("month_start", month_bucket("created_datetime"))


def slicer_totals(
    staged: DataFrame, labels: Sequence[str] = ("borough", "agency", "complaint_type")
) -> DataFrame:
    """Compute counts and exact quantiles for every subset of month and labels; null keys mean all.

    Medians are not additive, but histograms are, so the cube is built from the finest-grain
    histograms.
    """
    keys = ["month_start", *labels]
    subsets = (
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    )
    cube = (
        build_duration_histograms(_with_month_start(staged, labels), keys)
        .groupingSets([[*subset, "hours"] for subset in subsets], *keys, "hours")
        .agg(*sum_columns(COUNTS))
    )
    totals = with_closure_measures(summarize_histograms(cube, keys))
    return totals.select(
        *keys, *VOLUME_COUNTS, "median_days_to_close", "p90_days_to_close"
    )


def rolling_monthly_trends(
    staged: DataFrame, start_date: date, end_date: date, window_months: int = 3
) -> DataFrame:
    """Compute monthly change, rolling volume and rolling median closure time per complaint type.

    Months without requests are included, and months before `start_date` contribute to the metrics.
    """
    keys = ["complaint_type", "month_start"]
    histograms = materialize(
        build_duration_histograms(_with_month_start(staged, ["complaint_type"]), keys),
        "tallies",
    )
    monthly_counts = sum_counts(histograms, keys, ["request_count"])
    previous_counts = monthly_counts.selectExpr(
        "complaint_type",
        "add_months(month_start, 1) AS month_start",
        "request_count AS previous",
    )
    shifted_histograms = histograms.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    ).withColumn("month_start", F.add_months("month_start", F.col("age")))
    rolling_metrics = summarize_histograms(
        merge_histograms(shifted_histograms, keys), keys
    ).selectExpr(
        *keys,
        "request_count AS rolling_count",
        "median_hours / 24D AS rolling_median_days",
    )
    months = F.explode(F.lit(month_starts(start_date, end_date)))
    month_spine = (
        monthly_counts.select("complaint_type")
        .distinct()
        .withColumn("month_start", months)
    )
    return (
        month_spine.join(monthly_counts, keys, "left")
        .join(previous_counts, keys, "left")
        .join(rolling_metrics, keys, "left")
        .fillna(0, ["request_count", "rolling_count"])
        .selectExpr(
            *keys,
            "request_count",
            "(request_count - previous) / previous AS change_share",
            "rolling_count",
            "rolling_median_days",
        )
    )


def complaint_spikes(
    staged: DataFrame,
    baseline_days: int = 28,
    min_requests: int = 5,
    min_score: int = 3,
) -> DataFrame:
    """Detect spikes in daily request volume per borough and complaint type.

    The score is a z-score against the preceding `baseline_days`, including days with no requests,
    with the standard deviation floored at 1. Days without a full baseline in the table are skipped.
    """
    group_keys = ["borough", "complaint_type"]
    counts = count_by(
        normalize_labels(with_created_date(staged), *group_keys),
        ["created_date", *group_keys],
    )
    daily_counts, metrics = materialize_with_metrics(
        counts.withColumn("day", F.unix_date("created_date")),
        "daily",
        first_day=F.min("day"),
    )
    baseline_window = (
        Window.partitionBy(*group_keys).orderBy("day").rangeBetween(-baseline_days, -1)
    )
    decimal_count = F.col("request_count").cast("decimal(14, 0)")
    baseline_sums = {
        "total": F.sum(decimal_count).over(baseline_window),
        "squares": F.sum(decimal_count * decimal_count).over(baseline_window),
    }
    days = baseline_days
    # Scaling the excess by days and the variance by days^2 gives integers, which compare exactly.
    return (
        daily_counts.withColumns(
            {name: F.coalesce(value, F.lit(0)) for name, value in baseline_sums.items()}
        )
        .filter(
            f"request_count >= {min_requests} AND day >= {metrics['first_day'] or 0} + {days}"
        )
        .selectExpr(
            "*",
            f"{days} * request_count - total AS excess",
            f"{days} * squares - total * total AS spread",
        )
        .filter(
            f"excess > {min_score * days} AND excess * excess > {min_score**2} * spread"
        )
        .selectExpr(
            "created_date",
            *group_keys,
            "request_count",
            f"double(total) / {days} AS baseline_mean",
            f"sqrt(spread) / {days} AS baseline_sd",
            f"double(excess) / greatest(sqrt(spread), {days}) AS score",
        )
    )
