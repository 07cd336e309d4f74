"""Approximate aggregates from bounded-size sketches that merge without rescanning requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.geo import make_point
from wardlight.functions.text import is_not_blank
from wardlight.functions.times import day_bucket, month_bucket
from wardlight.operators.counting import count_by
from wardlight.operators.measures import closure_hours
from wardlight.operators.skew import broadcast_if_small
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_valid_coordinates,
    normalize_labels,
    filter_valid_duration,
)
from wardlight.scratch import materialize_with_metrics

# A KLL sketch of this size has a rank error of about 0.3%, and takes at most about 25 KB.
_KLL_K = 1000
# A HyperLogLog sketch of 2^14 registers has a standard error of about 0.8%, and takes 16 KB.
_HLL_BITS = 14


def closure_percentiles(
    staged: DataFrame, by: str = "agency", accuracy: int = 1000
) -> DataFrame:
    """Compute an array of closure-time `percentiles` 0 to 100, in days, for each group.

    The minimum and maximum are exact. The rest are observed values with a relative rank error of
    at most 1/`accuracy`.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in range(1, 100))
    approx_sql = f"percentile_approx(days_to_close, array({fractions}), {accuracy})"
    percentiles_sql = (
        f"concat(array(min(days_to_close)), {approx_sql}, array(max(days_to_close)))"
    )
    return (
        filter_valid_duration(staged)
        .groupBy(by)
        .agg(
            F.count("*").alias("duration_count"),
            F.expr(percentiles_sql).alias("percentiles"),
        )
    )


def duration_sketches(staged: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of closure hours per day and borough."""
    return (
        normalize_labels(filter_valid_duration(staged), "borough")
        .groupBy(day_bucket("created_datetime").alias("created_date"), "borough")
        .agg(
            F.count("*").alias("duration_count"),
            F.kll_sketch_agg_bigint(closure_hours(), _KLL_K).alias("hours"),
        )
    )


def rollup_durations(sketches: DataFrame) -> DataFrame:
    """Merge `duration_sketches` to estimate median and p90 by month, borough, both and overall."""
    merged = (
        sketches.withColumn("month_start", month_bucket("created_date"))
        .cube("month_start", "borough")
        .agg(
            F.sum("duration_count").alias("duration_count"),
            F.kll_merge_agg_bigint("hours", _KLL_K).alias("hours"),
        )
    )
    return merged.selectExpr(
        "month_start",
        "borough",
        "duration_count",
        "kll_sketch_get_quantile_bigint(hours, 0.5D) / 24D AS median_days_to_close",
        "kll_sketch_get_quantile_bigint(hours, 0.9D) / 24D AS p90_days_to_close",
    )


def distinct_sketches(staged: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of request keys and valid coordinates per month and borough."""
    key = F.when(is_not_blank("unique_key"), F.col("unique_key"))
    point_hash = F.when(
        F.col("has_valid_coordinates"), F.xxhash64("latitude", "longitude")
    )
    return (
        normalize_labels(filter_valid_created_time(staged), "borough")
        .groupBy(month_bucket("created_datetime").alias("month_start"), "borough")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(key, _HLL_BITS).alias("keys"),
            F.hll_sketch_agg(point_hash, _HLL_BITS).alias("points"),
        )
    )


def rollup_distinct(sketches: DataFrame) -> DataFrame:
    """Merge `distinct_sketches` to estimate distinct counts by month, borough, both and overall."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("keys", "points")
    )
    row_count = F.sum("row_count").alias("row_count")
    return sketches.cube("month_start", "borough").agg(row_count, *estimates)


def frequent_locations(staged: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the points that account for at least `min_share` of all rows with valid coordinates.

    A Misra-Gries summary yields a bounded candidate set with no false negatives. Only the
    candidates are then counted exactly, so the many infrequent points are never shuffled.
    """
    support = min_share * 0.9
    points = filter_valid_coordinates(staged).select(make_point().alias("point"))
    points, metrics = materialize_with_metrics(points, "points")
    total_rows = metrics["rows"]
    summary = points.select(F.xxhash64("point").alias("tag")).freqItems(
        ["tag"], support
    )
    candidates = summary.select(F.explode("tag_freqItems").alias("tag"))
    # The summary has at most 1 / support hashes, each well under 64 bytes as a row.
    candidates = broadcast_if_small(candidates, 64 * math.ceil(1 / support))
    candidate_points = points.withColumn("tag", F.xxhash64("point")).join(
        candidates, "tag", "left_semi"
    )
    return (
        count_by(candidate_points, ["point"], "approx_count")
        .filter(F.col("approx_count") >= min_share * total_rows)
        .selectExpr(
            "point.lat AS latitude",
            "point.lon AS longitude",
            "approx_count",
            f"{total_rows}L AS located_rows",
        )
    )
