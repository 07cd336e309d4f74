"""Build request version history (SCD Type 2) and point-in-time snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import fill_unknown, is_not_blank
from wardlight.functions.times import (
    month_bucket,
    month_starts,
    parse_utc_timestamp,
    time_literal,
)
from wardlight.operators.counting import sum_counts
from wardlight.operators.measures import VOLUME_COUNTS, request_counts
from wardlight.operators.skew import HOT_KEY_THRESHOLD, split_hot_keys
from wardlight.operators.versions import get_ordering_columns, newest

TRACKED_COLUMNS = ("status", "agency", "closed_date")
OBSERVED_COLUMNS = ("unique_key", *get_ordering_columns(TRACKED_COLUMNS))


def deduplicate_observations(raw: DataFrame) -> DataFrame:
    """Return the latest row per request and ingestion time. This operation is idempotent."""
    return newest(
        raw.filter(is_not_blank("ingested_at")), OBSERVED_COLUMNS, per=["ingested_at"]
    )


def _build_versions(states: DataFrame, *partition_columns: str) -> DataFrame:
    """Keep state changes, adding `version_no` and `valid_to` per request and `partition_columns`."""
    window = Window.partitionBy("unique_key", *partition_columns).orderBy("valid_from")
    return (
        states.withColumn(
            "repeats", F.col("state").eqNullSafe(F.lag("state").over(window))
        )
        .filter("NOT repeats")
        .select(
            *states.columns,
            F.row_number().over(window).alias("version_no"),
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _link_daily_versions(daily_versions: DataFrame) -> DataFrame:
    """Compute the offsets and boundaries needed to merge a request's versions across days.

    `carried` is 1 if the day's first state equals the previous day's last, `earlier_versions` counts
    the versions started before the day, and `next_start` is the first version start after it.
    """
    daily_summary = daily_versions.groupBy("unique_key", "day").agg(
        F.count("*").alias("versions"),
        F.min_by("state", "version_no").alias("first_state"),
        F.max_by("state", "version_no").alias("last_state"),
        F.min("valid_from").alias("first_from"),
        F.min("valid_to").alias("second_from"),
    )
    request_window = Window.partitionBy("unique_key")
    day_window = request_window.orderBy("day")
    later_days_window = request_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_over = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(day_window))
        .cast("int")
    )
    new_version_count = F.expr("versions - carried")
    first_start = F.expr("IF(carried = 1, second_from, first_from)")
    return daily_summary.withColumn("carried", carried_over).select(
        "unique_key",
        "day",
        "carried",
        (F.sum(new_version_count).over(day_window) - new_version_count).alias(
            "earlier_versions"
        ),
        F.min(first_start).over(later_days_window).alias("next_start"),
    )


def _build_versions_for_hot_keys(states: DataFrame) -> DataFrame:
    """Apply `_build_versions` per day and merge the results, to limit skew from hot keys.

    Each window partition holds either one day's observations or one row per day.
    """
    day = F.expr("left(valid_from, length('YYYY-MM-DD'))")
    daily_versions = _build_versions(states.withColumn("day", day), "day")
    return (
        daily_versions.join(_link_daily_versions(daily_versions), ["unique_key", "day"])
        .filter("version_no > carried")
        .selectExpr(
            *states.columns,
            "int(earlier_versions + version_no - carried) AS version_no",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )


def build_request_history(
    observations: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history from the output of `deduplicate_observations`.

    Each row covers an interval in which a request's tracked columns did not change.
    """
    states = observations.select(
        "unique_key",
        F.col("ingested_at").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )
    regular_states, hot_key_states = split_hot_keys(states, ["unique_key"], hot_rows)
    versions = _build_versions(regular_states)
    if hot_key_states is not None:
        versions = versions.unionByName(_build_versions_for_hot_keys(hot_key_states))
    validity_columns = ["valid_from", "valid_to", "valid_to IS NULL AS is_current"]
    return versions.selectExpr("unique_key", "version_no", "state.*", *validity_columns)


def build_month_end_snapshots(
    raw: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Return each agency's totals as known at midnight on the first of each month.

    Each request keeps one version per ingestion month. Versions are counted by the range of
    cut-offs they are valid for, and only those counts are exploded into months.
    """
    cutoffs = month_starts(first_cutoff, last_cutoff)
    min_cutoff = F.lit(cutoffs[0])
    max_cutoff = F.lit(cutoffs[-1])
    observations = (
        raw.withColumn("stamp", parse_utc_timestamp())
        .filter(F.col("stamp") < time_literal(cutoffs[-1]))
        .withColumn(
            "holds_from", F.greatest(F.add_months(month_bucket("stamp"), 1), min_cutoff)
        )
    )
    next_valid_from = F.lead("holds_from").over(
        Window.partitionBy("unique_key").orderBy("holds_from")
    )
    interval_counts = (
        newest(observations, ["closed_date", "agency"], per=["holds_from"])
        .select(
            "holds_from",
            F.coalesce(F.add_months(next_valid_from, -1), max_cutoff).alias("holds_to"),
            fill_unknown("agency").alias("agency"),
            is_not_blank("closed_date").alias("is_closed"),
        )
        .groupBy("holds_from", "holds_to", "agency")
        .agg(*request_counts(VOLUME_COUNTS))
    )
    months = F.expr("explode(sequence(holds_from, holds_to, INTERVAL 1 MONTH))")
    return sum_counts(
        interval_counts.withColumn("cutoff_date", months), ["cutoff_date", "agency"]
    )
