"""A forward as-of join that finds each row's next event without joining to all later events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import floor_div


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    within: int,
    slot_length: int | None = None,
) -> DataFrame:
    """Add `next_event`: the earliest event with matching keys from `since` to `since + within`.

    `df` needs a BIGINT column `since`, and `events` a struct column `event` whose first field is the
    BIGINT `at`. Both are unioned into one timeline and bucketed into short time slots. The first
    window has one row per slot and finds the first event after each slot. The second covers the
    distinct timestamps within a slot. This spreads a hot key over as many tasks as it has slots.
    `slot_length` defaults to `within` and does not affect the result.
    """
    slot_length = slot_length or max(within, 1)
    query_times = df.select(*keys, "since", F.lit(True).alias("asked"))
    event_times = events.select(*keys, F.col("event.at").alias("since"), "event")
    timeline = query_times.unionByName(
        event_times, allowMissingColumns=True
    ).withColumn("_slot", floor_div("since", slot_length))
    aggregates = F.min("event").alias("event"), F.max("asked").alias("asked")
    frame_start = Window.unboundedPreceding
    later_slots_window = (
        Window.partitionBy(*keys).orderBy(F.desc("_slot")).rowsBetween(frame_start, -1)
    )
    backfilled_events = (
        timeline.groupBy(*keys, "_slot")
        .agg(*aggregates)
        .withColumn("event", F.min("event").over(later_slots_window))
        .filter("asked AND event IS NOT NULL")
        .select(*keys, "_slot", F.col("event.at").alias("since"), "event")
    )
    lookahead_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(F.desc("since"))
        .rowsBetween(frame_start, 0)
    )
    matches = (
        timeline.unionByName(backfilled_events, allowMissingColumns=True)
        .groupBy(*keys, "_slot", "since")
        .agg(*aggregates)
        .withColumn("next_event", F.min("event").over(lookahead_window))
        .filter(f"asked AND next_event.at - since <= {within}L")
        .select(*keys, "since", "next_event")
    )
    return df.join(matches, [*keys, "since"], "left")
