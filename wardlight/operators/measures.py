"""Compute request counts, closure times and closure rates at any grain.

Durations are whole hours, so a group's requests reduce to a histogram: one row of counts per
distinct duration. Histograms support partial aggregation before the shuffle, merge across batches
and grains, and give exact quantiles. Their size is bounded by the time span, not the request count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import round_ratio

_COUNT_EXPRESSIONS = {
    "request_count": "count(*)",
    "closed_request_count": "count_if(is_closed)",
    "open_request_count": "count_if(NOT is_closed)",
    "late_request_count": "count_if(is_late)",
    "valid_coordinate_count": "count_if(has_valid_coordinates)",
}
COUNTS = tuple(_COUNT_EXPRESSIONS)
VOLUME_COUNTS = ("request_count", "closed_request_count", "open_request_count")
OUTCOME_COUNTS = (*VOLUME_COUNTS, "late_request_count")
CLOSURE_TIMES = ("avg_days_to_close", "median_days_to_close", "p90_days_to_close")
CLOSURE_RATES = ("closed_request_share", "late_closed_request_share")
MEASURES = (*COUNTS, *CLOSURE_TIMES, *CLOSURE_RATES)

DEFAULT_PERCENTILES = {"median": 50, "p90": 90}

_CLOSURE_HOURS_SQL = "CAST(days_to_close * 24 + 0.5D AS BIGINT)"


def closure_hours() -> Column:
    """Convert a staged request's `days_to_close` back to the whole hours it was computed from."""
    return F.expr(_CLOSURE_HOURS_SQL)


def request_counts(names: Sequence[str] = COUNTS) -> list[Column]:
    """Return aggregates that count total, closed, open, late and geolocated staged requests."""
    return [F.expr(f"{_COUNT_EXPRESSIONS[name]} AS {name}") for name in names]


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that sum pre-aggregated counts, keeping their column names."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def build_duration_histograms(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count requests by group and duration. `hours` is null for requests with no duration."""
    return staged.groupBy(*keys, closure_hours().alias("hours")).agg(*request_counts())


def merge_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up histograms to the grain of `keys`."""
    return histograms.groupBy(*keys, "hours").agg(*sum_columns(COUNTS))


def summarize_histograms(
    histograms: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Return one row per group with its counts, `duration_count`, `total_hours` and `<name>_hours`.

    Uses the nearest-rank method, with no interpolation: percentile p of n durations is the value at
    rank ceil(p * n / 100).
    """
    # Put a hash first so the window sort compares one number instead of several label columns.
    group_keys = ["group_hash", *keys]
    ordered_window = Window.partitionBy(*group_keys).orderBy("hours")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duration_count = F.expr("sum(IF(hours IS NULL, 0, request_count))")
    ranked = histograms.withColumn("group_hash", F.xxhash64(*keys)).withColumns(
        {
            "top_rank": duration_count.over(cumulative_window),
            "last_rank": duration_count.over(full_window),
        }
    )
    totals = ranked.groupBy(*group_keys).agg(
        *sum_columns(COUNTS),
        F.coalesce(duration_count, F.lit(0)).alias("duration_count"),
        F.expr("sum(hours * request_count) AS total_hours"),
        *(
            F.expr(
                f"min(IF(100 * top_rank >= {percent} * last_rank, hours, NULL)) AS {name}_hours"
            )
            for name, percent in percentiles.items()
        ),
    )
    return totals.drop("group_hash")


def percentile_hours(
    percentiles: Mapping[str, int] = DEFAULT_PERCENTILES,
) -> list[Column]:
    """Return the `<name>_hours` of `summarize_histograms` as aggregates over staged requests.

    Spark keeps each group's histogram in a single aggregation buffer shared by all percentiles.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in percentiles.values())
    percentiles_sql = f"percentile_disc(array({fractions})) WITHIN GROUP (ORDER BY {_CLOSURE_HOURS_SQL})"
    return [
        F.expr(f"bigint({percentiles_sql}[{i}]) AS {name}_hours")
        for i, name in enumerate(percentiles)
    ]


def rounded_days(hours: str) -> Column:
    """Convert whole hours to days, rounded to two decimals."""
    return round_ratio(hours, "24", 2)


def closure_rates() -> dict[str, Column]:
    """Return the closed share of all requests and the late share of closed requests.

    The late share's denominator includes closed requests that have no deadline.
    """
    return {
        "closed_request_share": round_ratio("closed_request_count", "request_count", 4),
        "late_closed_request_share": round_ratio(
            "late_request_count", "closed_request_count", 4
        ),
    }


def with_closure_measures(totals: DataFrame) -> DataFrame:
    """Add rounded closure times and rates to rows with the `summarize_histograms` output schema."""
    return totals.withColumns(
        {
            "avg_days_to_close": round_ratio("total_hours", "24 * duration_count", 2),
            "median_days_to_close": rounded_days("median_hours"),
            "p90_days_to_close": rounded_days("p90_hours"),
            **closure_rates(),
        }
    )


def summarize(
    staged: DataFrame, keys: Sequence[str], distinct: Sequence[str] = ()
) -> DataFrame:
    """Compute `MEASURES` per group, plus a non-null distinct `<column>_count` per `distinct` column.

    This is a single aggregation, so it also works on streaming DataFrames. A group's state grows
    with its distinct durations and labels, not its request count.
    """
    distinct_counts = {
        f"{name}_count": F.size(F.collect_set(name)) for name in distinct
    }
    totals = staged.groupBy(*keys).agg(
        *request_counts(),
        F.count("days_to_close").alias("duration_count"),
        F.sum(closure_hours()).alias("total_hours"),
        *percentile_hours(),
        *(count.alias(name) for name, count in distinct_counts.items()),
    )
    return with_closure_measures(totals).select(*keys, *MEASURES, *distinct_counts)
