"""Repeat request detection: near duplicates, recurrence after closure and chronic locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.geo import distance_m
from wardlight.functions.text import is_not_blank
from wardlight.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
)
from wardlight.operators.asof import with_next_event
from wardlight.operators.graphs import connected_components
from wardlight.operators.proximity import (
    find_earliest_neighbours,
    clique_key,
    build_clique_edges,
)
from wardlight.operators.skew import prepare_lookup
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_valid_coordinates,
    stage_requests,
    normalize_labels,
)
from wardlight.operators.versions import deduplicate_with_bloom_filter
from wardlight.scratch import materialize

_RECURRENCE_KEYS = ("latitude", "longitude", "complaint_type")


def _get_latest_located_requests(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each request's latest version if it has a valid type, location and creation time."""
    requests = stage_requests(
        deduplicate_with_bloom_filter(raw, ["created_date", *_RECURRENCE_KEYS, *also])
    )
    valid_requests = filter_valid_coordinates(
        filter_valid_created_time(requests)
    ).filter(is_not_blank("complaint_type"))
    return normalize_labels(valid_requests, "complaint_type").withColumn(
        "at", epoch_micros("created_datetime")
    )


def _build_events(raw: DataFrame) -> DataFrame:
    event_sql = (
        "struct(at, unique_key AS id, latitude AS lat, longitude AS lon) AS event"
    )
    return materialize(
        _get_latest_located_requests(raw).selectExpr(
            "complaint_type AS kind", event_sql
        ),
        "events",
    )


def nearby_duplicates(
    raw: DataFrame, radius_m: float = 100.0, window_minutes: int = 60
) -> DataFrame:
    """Match each request to the earliest prior one of its type within the radius and time window."""
    pairs = find_earliest_neighbours(
        _build_events(raw), radius_m, window_minutes * MICROS_PER_MINUTE
    )
    return pairs.select(
        F.col("later.id").alias("unique_key"),
        F.col("earliest.id").alias("original_key"),
        F.expr(f"(later.at - earliest.at) / {MICROS_PER_SECOND} AS gap_seconds"),
        distance_m("later", "earliest").alias("distance_m"),
    )


def incident_clusters(
    raw: DataFrame, radius_m: float = 100.0, window_minutes: int = 60
) -> DataFrame:
    """Cluster requests of the same type into incidents, linked transitively in space and time.

    An incident takes the key of its earliest request. The graph's nodes are cliques, small
    space-time buckets whose requests are all mutually linked, so it stays sparse regardless of
    request volume.
    """
    window_micros = window_minutes * MICROS_PER_MINUTE
    events = _build_events(raw)
    components = connected_components(
        build_clique_edges(events, radius_m, window_micros)
    )
    members = events.select(
        clique_key("event", radius_m, window_micros).alias("node"),
        "event.at",
        F.col("event.id").alias("unique_key"),
    )
    # Most requests are singletons, and excluding them keeps one side of the joins small.
    cliques = materialize(
        members.groupBy("node")
        .agg(F.expr("min(struct(at, unique_key)) AS first"), F.count("*").alias("size"))
        .join(components, "node", "left")
        .filter("size > 1 OR component IS NOT NULL")
        .selectExpr("node", "first", "size", "coalesce(component, node) AS incident"),
        "huddles",
    )
    incidents = cliques.groupBy("incident").agg(
        F.expr("min(first).unique_key AS incident_key"),
        F.sum("size").alias("incident_size"),
    )
    clique_incidents = cliques.join(prepare_lookup(incidents, "incidents"), "incident")
    incident_lookup = prepare_lookup(
        clique_incidents.select("node", "incident_key", "incident_size"), "shared"
    )
    return members.join(incident_lookup, "node", "left").selectExpr(
        "unique_key",
        "coalesce(incident_key, unique_key) AS incident_key",
        "coalesce(incident_size, 1) AS incident_size",
    )


def recurrence_after_closure(raw: DataFrame, within_hours: int = 720) -> DataFrame:
    """Measure how often and how soon closed requests recur at the same point, by agency and type."""
    closed_micros = F.when(
        F.col("days_to_close").isNotNull(), epoch_micros("closed_datetime")
    )
    requests = normalize_labels(
        _get_latest_located_requests(raw, also=["closed_date", "agency"]), "agency"
    )
    requests = materialize(
        requests.select(*_RECURRENCE_KEYS, "agency", "at", closed_micros.alias("done")),
        "reports",
    )
    closures = requests.filter("done IS NOT NULL")
    closures_with_next_event = with_next_event(
        closures.selectExpr(*_RECURRENCE_KEYS, "agency", "done", "done + 1 AS since"),
        requests.selectExpr(*_RECURRENCE_KEYS, "struct(at) AS event"),
        _RECURRENCE_KEYS,
        within=within_hours * MICROS_PER_HOUR - 1,
        slot_length=MICROS_PER_HOUR,
    )
    return closures_with_next_event.groupBy("agency", "complaint_type").agg(
        F.expr("count(*) AS closed_count"),
        F.expr("count(next_event) AS recurred_count"),
        F.expr("count(next_event) / count(*) AS recurrence_share"),
        F.expr(f"avg(next_event.at - done) / {MICROS_PER_HOUR} AS avg_hours_to_recur"),
    )


def chronic_locations(staged: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find points with the same complaint type in at least `min_streak` consecutive months."""
    month_index = F.expr(
        "year(created_datetime) * 12 + month(created_datetime) AS month"
    )
    monthly_counts = (
        normalize_labels(
            filter_valid_coordinates(filter_valid_created_time(staged)),
            "complaint_type",
        )
        .groupBy(*_RECURRENCE_KEYS, month_index)
        .agg(
            F.count("*").alias("requests"),
            F.min("created_datetime").alias("first"),
            F.max("created_datetime").alias("last"),
        )
    )
    month_window = Window.partitionBy(*_RECURRENCE_KEYS).orderBy("month")
    is_consecutive = F.lag("month").over(month_window).eqNullSafe(F.col("month") - 1)
    return (
        monthly_counts.withColumn("start", F.when(~is_consecutive, F.col("month")))
        .withColumn("streak", F.col("month") - F.max("start").over(month_window) + 1)
        .groupBy(*_RECURRENCE_KEYS)
        .agg(
            F.sum("requests").alias("request_count"),
            F.count("*").alias("active_months"),
            F.max("streak").cast("long").alias("longest_streak"),
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
        )
        .filter(F.col("longest_streak") >= min_streak)
    )
