"""Area comparisons adjusted for population, income and complaint mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import safe_divide
from wardlight.functions.text import trim_whitespace
from wardlight.operators.adjacency import (
    find_adjacent_areas,
    get_areas_with_valid_rings,
)
from wardlight.operators.counting import count_by
from wardlight.operators.measures import (
    closure_hours,
    merge_histograms,
    summarize_histograms,
    build_duration_histograms,
)
from wardlight.operators.ordering import descending_order, top_per_group
from wardlight.operators.staging import (
    filter_valid_created_time,
    normalize_labels,
    filter_valid_duration,
)
from wardlight.scratch import materialize

AREA_KEYS = ["area_type", "area_code"]
SMALL_AREA_TYPES = ("community_board", "council_district", "incident_zip")
AREA_TYPES = ("borough", *SMALL_AREA_TYPES)

_RATE_PER_10K_EXPR = (
    "IF(population > 0, 10000D * request_count / population, NULL) AS requests_per_10k"
)


def get_latest_profiles(profiles: DataFrame, area_types: Sequence[str]) -> DataFrame:
    """Return the latest profile for each area, without filling nulls from older profiles."""
    selected_profiles = profiles.filter(F.col("area_type").isin(*area_types))
    return top_per_group(
        selected_profiles, AREA_KEYS, [F.desc("survey_year"), F.desc("profile_id")], 1
    )


def request_rates(
    staged: DataFrame, profiles: DataFrame, area_types: Sequence[str] = AREA_TYPES
) -> DataFrame:
    """Compute requests per 10,000 residents for every area that has requests or a profile."""
    area_requests = normalize_labels(
        filter_valid_created_time(staged), *area_types
    ).unpivot([], list(area_types), *AREA_KEYS)
    return (
        count_by(area_requests, AREA_KEYS)
        .join(get_latest_profiles(profiles, area_types), AREA_KEYS, "full")
        .fillna({"request_count": 0})
        .selectExpr(
            *AREA_KEYS, "request_count", "survey_year", "population", _RATE_PER_10K_EXPR
        )
    )


def neighbour_contrast(
    staged: DataFrame,
    profiles: DataFrame,
    boundaries: DataFrame,
    area_types: Sequence[str] = ("community_board", "council_district"),
) -> DataFrame:
    """Compare each area's request rate with the mean rate of its adjacent areas.

    Only areas with a rate and a valid boundary are included. `local_moran` (Anselin, 1995) is
    positive in a cluster of similar areas and negative for a spatial outlier, and `pattern` gives
    the cluster or outlier type. Both are null if the area has no neighbours, or if all areas of
    the type have the same rate.
    """
    rates = materialize(
        request_rates(staged, profiles, area_types)
        .selectExpr(*AREA_KEYS, "requests_per_10k AS rate")
        .filter("rate IS NOT NULL")
        .join(get_areas_with_valid_rings(boundaries), AREA_KEYS, "left_semi"),
        "rates",
    )
    area_type_stats = rates.groupBy("area_type").agg(
        F.expr("avg(rate) AS mean"),
        F.expr("IF(min(rate) < max(rate), var_pop(rate), NULL) AS variance"),
    )
    neighbour_stats = (
        find_adjacent_areas(boundaries.join(rates, AREA_KEYS, "left_semi"))
        .join(
            rates.withColumnRenamed("area_code", "neighbour"),
            ["area_type", "neighbour"],
        )
        .groupBy(*AREA_KEYS)
        .agg(F.count("*").alias("neighbours"), F.avg("rate").alias("neighbour_rate"))
    )
    pattern = (
        "IF(rate > mean, 'high', 'low') || IF(neighbour_rate > mean, '-high', '-low')"
    )
    return (
        rates.join(neighbour_stats, AREA_KEYS, "left")
        .join(area_type_stats, "area_type")
        .withColumn(
            "local_moran", F.expr("(rate - mean) * (neighbour_rate - mean) / variance")
        )
        .selectExpr(
            *AREA_KEYS,
            "rate AS requests_per_10k",
            "zeroifnull(neighbours) AS neighbour_count",
            "neighbour_rate",
            "local_moran",
            f"IF(local_moran IS NULL, NULL, {pattern}) AS pattern",
        )
    )


def _assign_income_quintiles(
    profiles: DataFrame, area_types: Sequence[str]
) -> DataFrame:
    """Assign an income quintile (1 is lowest) to each populated area with a known median income."""
    area_type_window = Window.partitionBy("area_type")
    income_rank = (
        F.row_number().over(area_type_window.orderBy("median_income", "area_code")) - 1
    )
    quintile = (
        F.floor(5 * income_rank / F.count("*").over(area_type_window)).cast("int") + 1
    )
    return (
        get_latest_profiles(profiles, area_types)
        .filter("population > 0 AND median_income IS NOT NULL")
        .select(*AREA_KEYS, "population", quintile.alias("quintile"))
    )


def service_by_income_quintile(
    staged: DataFrame, profiles: DataFrame, area_types: Sequence[str] = SMALL_AREA_TYPES
) -> DataFrame:
    """Compute request rates, closure rates and closure times per area type and income quintile."""
    group_keys = ["area_type", "quintile"]
    areas = _assign_income_quintiles(profiles, area_types)
    outcome_columns = ["is_closed", "is_late", "has_valid_coordinates", "days_to_close"]
    area_requests = (
        filter_valid_created_time(staged)
        .withColumns({name: trim_whitespace(name) for name in area_types})
        .unpivot(outcome_columns, list(area_types), *AREA_KEYS)
    )
    service_metrics = summarize_histograms(
        merge_histograms(
            build_duration_histograms(area_requests, AREA_KEYS).join(areas, AREA_KEYS),
            group_keys,
        ),
        group_keys,
    )
    return (
        areas.groupBy(*group_keys)
        .agg(F.count("*").alias("area_count"), F.sum("population").alias("population"))
        .join(service_metrics, group_keys, "left")
        .fillna({"request_count": 0})
        .selectExpr(
            *group_keys,
            "area_count",
            "population",
            "request_count",
            _RATE_PER_10K_EXPR,
            "try_divide(closed_request_count, request_count) AS closed_request_share",
            "try_divide(late_request_count, closed_request_count) AS late_closed_request_share",
            "median_hours / 24D AS median_days_to_close",
            "p90_hours / 24D AS p90_days_to_close",
        )
    )


def mix_adjusted_closure(
    staged: DataFrame, columns: Sequence[str] = ("agency", "borough", "community_board")
) -> DataFrame:
    """Compare each label's mean closure time with the citywide expectation for its complaint mix.

    A `delay_ratio` above 1 means closure is slower than the complaint mix explains.
    """
    group_totals = materialize(
        normalize_labels(filter_valid_duration(staged), "complaint_type", *columns)
        .groupBy("complaint_type", *columns)
        .agg(F.count("*").alias("requests"), F.sum(closure_hours()).alias("hours")),
        "cells",
    )
    citywide_means = group_totals.groupBy("complaint_type").agg(
        F.expr("sum(hours) / sum(requests) AS usual_hours")
    )
    return (
        group_totals.join(citywide_means, "complaint_type")
        .unpivot(
            ["requests", "hours", "usual_hours"], list(columns), "column_name", "label"
        )
        .groupBy("column_name", "label")
        .agg(
            F.expr("sum(requests) AS request_count"),
            F.expr("sum(hours) / (24 * sum(requests)) AS observed_days"),
            F.expr(
                "sum(requests * usual_hours) / (24 * sum(requests)) AS expected_days"
            ),
        )
        .withColumn("delay_ratio", safe_divide("observed_days", "expected_days"))
    )


def distinctive_complaints(
    staged: DataFrame,
    area_column: str = "community_board",
    top: int = 5,
    min_requests: int = 5,
) -> DataFrame:
    """Return each area's top complaint types by location quotient (area share / citywide share)."""
    group_keys = [area_column, "complaint_type"]
    counts = materialize(
        count_by(
            normalize_labels(filter_valid_created_time(staged), *group_keys), group_keys
        ),
        "pairs",
    )
    total_requests = F.sum("request_count")
    scored = (
        counts.filter(F.col("request_count") >= min_requests).join(
            counts.groupBy("complaint_type").agg(total_requests.alias("of_type")),
            "complaint_type",
        )
        # Ranking within an area needs only this one division, so equal ratios tie exactly.
        .withColumn("held_here", F.expr("request_count / of_type"))
    )
    top_complaints = top_per_group(
        scored, [area_column], descending_order("held_here", ["complaint_type"]), top
    )
    concentration = (
        F.col("held_here") * counts.agg(total_requests).scalar() / F.col("of_area")
    )
    return top_complaints.join(
        counts.groupBy(area_column).agg(total_requests.alias("of_area")), area_column
    ).select(
        area_column,
        "place",
        "complaint_type",
        "request_count",
        concentration.alias("concentration"),
    )
