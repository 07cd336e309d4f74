"""Test spatial, temporal and graph operators against brute-force reference implementations."""

import math
import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import raw_table, request, values
from wardlight.analysis import repeats
from wardlight.operators.asof import with_next_event
from wardlight.operators.graphs import connected_components, traverse_chains
from wardlight.operators.polygons import with_containing_areas
from wardlight.operators.proximity import (
    find_earliest_neighbours,
    build_clique_edges,
    find_nearest_site,
)


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def haversine_m(a, b):
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"])
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def random_point(rng, *std_devs):
    std_dev = rng.choice(std_devs)
    return {"lat": 40.7 + rng.gauss(0, std_dev), "lon": -73.9 + rng.gauss(0, std_dev)}


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("crowd", [2, 1000])
def test_nearest_site_matches_brute_force_in_dense_and_sparse_areas(spark, crowd):
    rng = random.Random(1)
    sites = [
        {"site": random_point(rng, 0, 1e-5, 1e-3, 0.01), "label": f"{n:03}"}
        for n in range(400)
    ]
    targets = [random_point(rng, 0, 1e-4, 3e-3, 0.02) for _ in range(150)]
    result_df = find_nearest_site(
        table(spark, ({"target": point} for point in targets)),
        table(spark, sites),
        500,
        crowd,
    )
    expected = {}
    for target in targets:
        distance, label = min(
            (haversine_m(target, row["site"]), row["label"]) for row in sites
        )
        if distance <= 500:
            expected[tuple(target.values())] = (
                label,
                pytest.approx(distance, abs=1e-6),
            )
    assert {
        row.target: (row.label, row.distance_m) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("crowd", [2, 1000])
def test_earliest_neighbour_matches_brute_force(spark, crowd):
    rng = random.Random(2)
    events = [
        {"at": rng.randrange(-15, 15), "id": i, **random_point(rng, 0, 5e-4, 1e-3)}
        for i in range(500)
    ]
    events_df = table(spark, ({"kind": "noise", "event": event} for event in events))
    result_df = find_earliest_neighbours(events_df, 100, window=10, crowd=crowd)
    expected = {}
    for earlier, later in combinations(
        sorted(events, key=lambda e: (e["at"], e["id"])), 2
    ):
        if later["at"] - earlier["at"] <= 10 and haversine_m(earlier, later) <= 100:
            expected.setdefault(later["id"], earlier["id"])
    assert dict(result_df.select("later.id", "earliest.id").collect()) == expected


def test_colocated_events_produce_linear_edge_count(spark):
    events_df = spark.range(5000).selectExpr(
        "'noise' AS kind",
        "struct(id % 20 AS at, id, 40.7D AS lat, -73.9D AS lon) AS event",
    )
    assert build_clique_edges(events_df, 100, window=10).count() < 2 * 5000


def test_search_terminates_when_dense_cluster_is_just_outside_radius(spark):
    cluster = [{"at": 0, "id": i, "lat": 40.7, "lon": -73.9} for i in range(30)]
    outlier = {"at": 1, "id": 30, "lat": 40.7009, "lon": -73.9}
    events_df = table(
        spark, ({"kind": "noise", "event": event} for event in [*cluster, outlier])
    )
    result_df = find_earliest_neighbours(
        events_df, haversine_m(cluster[0], outlier) - 1e-7, window=10
    )
    assert result_df.filter("later.id = 30").isEmpty()


def test_incident_clusters_link_reports_transitively_in_dense_areas(spark):
    rng = random.Random(3)
    reports = {}
    for i in range(700):
        point = random_point(rng, 0, 5e-5, 5e-5, 5e-3)
        point["lat"] += rng.choice([0, 0.00101, 0.00215])
        reports[f"{i:03}"] = {"hour": rng.choice([1, 2, 4]), **point}
    edges = (
        (a, b)
        for (a, first), (b, second) in combinations(reports.items(), 2)
        if abs(first["hour"] - second["hour"]) <= 1
        and haversine_m(first, second) <= 100
    )
    expected = [
        (
            key,
            min(component, key=lambda member: (reports[member]["hour"], member)),
            len(component),
        )
        for key, component in reference_components(reports, edges).items()
    ]
    rows = (
        request(
            key,
            created_date=f"2025-01-01T0{report['hour']}:30:00",
            latitude=str(report["lat"]),
            longitude=str(report["lon"]),
        )
        for key, report in reports.items()
    )
    assert values(repeats.incident_clusters(raw_table(spark, rows))) == expected


@pytest.mark.parametrize("slot_length", [None, 2])
def test_asof_join_finds_next_event_across_time_buckets(spark, slot_length):
    rng = random.Random(4)
    event_times = [rng.randrange(-100, 100) for _ in range(25)]
    left_df = table(spark, ({"key": 1, "since": since} for since in range(-120, 120)))
    events_df = table(spark, ({"key": 1, "event": {"at": ts}} for ts in event_times))
    result_df = with_next_event(left_df, events_df, ["key"], 7, slot_length).select(
        "since", "next_event.at"
    )
    assert sorted(result_df.collect()) == [
        (
            since,
            min((ts for ts in event_times if since <= ts <= since + 7), default=None),
        )
        for since in range(-120, 120)
    ]


@pytest.mark.parametrize("stars", [False, True])
def test_connected_components_on_path_star_and_random_graphs(spark, stars):
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *(tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)),
    ]
    result_df = connected_components(
        table(spark, ({"a": a, "b": b} for a, b in edges)), stars
    )
    components = result_df.groupBy("component").agg(F.collect_list("node")).collect()
    nodes = {node for edge in edges for node in edge}
    assert {frozenset(members) for _, members in components} == set(
        reference_components(nodes, edges).values()
    )


def test_chain_traversal_stops_at_first_gap(spark):
    edges = [*pairwise(range(0, 75, 2)), (1, 3), (3, 4), (80, 82)]
    edges_df = table(
        spark, ({"chain": 1, "node": src, "next": dst} for src, dst in edges)
    )
    starts_df = table(spark, ({"chain": chain, "node": 0} for chain in (1, 2)))
    visited = sorted(traverse_chains(starts_df, edges_df).collect())
    assert visited == [*((1, node) for node in range(0, 75, 2)), (2, 0)]


def test_points_are_assigned_to_first_containing_ring(spark):
    def contains(ring, point):
        crossings = sum(
            point["lon"] - a["lon"]
            < (point["lat"] - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
            for a, b in pairwise(ring)
            if (a["lat"] > point["lat"]) != (b["lat"] > point["lat"])
        )
        return crossings % 2 == 1

    rng = random.Random(6)
    box = [
        (-73.95, 40.66),
        (-73.85, 40.66),
        (-73.85, 40.71),
        (-73.95, 40.71),
        (-73.95, 40.66),
    ]
    rings = [
        *(awkward.random_concave_ring(rng) for _ in range(4)),
        [{"lon": x, "lat": y} for x, y in box],
    ]
    boundaries = (
        {
            "ring_id": ring_id,
            "area_type": "ward",
            "area_code": str(ring_id),
            "ring": ring,
        }
        for ring_id, ring in enumerate(rings)
    )
    points = [random_point(rng, 0.04) for _ in range(3000)]
    rows = ({"latitude": point["lat"], "longitude": point["lon"]} for point in points)
    result_df = with_containing_areas(
        table(spark, rows), table(spark, boundaries), {"area": "ward"}
    )
    assert {row.latitude: row.area for row in result_df.collect()} == {
        point["lat"]: next(
            (str(n) for n, ring in enumerate(rings) if contains(ring, point)), None
        )
        for point in points
    }
