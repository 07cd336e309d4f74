"""Exact proximity searches with bounded work per row in dense areas.

Search *candidates* are indexed by grid cell, and each cell is divided into *tiles*. A *probe* is a
row that queries one cell near its point. Candidates in sparse tiles are compared pairwise. Dense
tiles are never compared pairwise: each is resolved or pruned using a summary, or becomes a cell in
the next, finer pass. No results are truncated or sampled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.geo import (
    get_grid_cell,
    get_cells_in_radius,
    distance_m,
    bounding_box,
    choose_grid_resolution,
    min_distance_m,
)
from wardlight.functions.numbers import floor_div
from wardlight.operators.asof import with_next_event
from wardlight.operators.counting import union_all
from wardlight.operators.skew import (
    prepare_lookup,
    broadcast_if_small,
    materialize_with_size,
)
from wardlight.scratch import materialize, materialize_with_metrics

# A tile with more candidates than this is dense. Affects performance only, not results.
DENSE_TILE_THRESHOLD = 16

_CELL_KEYS = ["cell_y", "cell_x"]
_TILE_KEYS = ["tile_y", "tile_x"]
_LINK_COLUMNS = ["kind", "later", "event"]
_TILES_PER_SIDE = 4
_SLOTS_PER_SPAN = 8


def _explode_probe_cells(
    df: DataFrame, point_col: str, resolution: int, radius_m: float
) -> DataFrame:
    """Explode each row into one row per grid cell within `radius_m` of its point."""
    for name, cell_indices in get_cells_in_radius(
        point_col, resolution, radius_m
    ).items():
        df = df.withColumn(name, F.explode(cell_indices))
    return df


def _split_by_density(
    candidates: DataFrame, tile_keys: Sequence[str], crowd: int, *aggregates: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidates in sparse tiles and a summary per dense tile (None if none exist)."""
    tiles_df = candidates.groupBy(*tile_keys).agg(
        F.count("*").alias("members"), *aggregates
    )
    dense_tiles_df, metrics = materialize_with_size(
        tiles_df.filter(F.col("members") > crowd), "crowded"
    )
    if not metrics["rows"]:
        return candidates, None
    dense_tiles_df = broadcast_if_small(dense_tiles_df, metrics["bytes"])
    return candidates.join(dense_tiles_df, list(tile_keys), "left_anti"), dense_tiles_df


def _tiles_as_cells(df: DataFrame, *select_exprs: str) -> DataFrame:
    return df.selectExpr(*select_exprs, "tile_y AS cell_y", "tile_x AS cell_x")


def _filter_to_probed_cells(
    candidates: DataFrame, probes: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Keep only the candidates in cells that the next pass will probe."""
    probed_cells_df = prepare_lookup(probes.select(*cell_keys).distinct(), "opened")
    return materialize(
        candidates.join(probed_cells_df, cell_keys, "left_semi"), "members"
    )


def find_nearest_site(
    targets: DataFrame,
    sites: DataFrame,
    radius_m: float,
    crowd: int = DENSE_TILE_THRESHOLD,
) -> DataFrame:
    """Return the `label` and `distance_m` of the nearest `site` to each distinct `target` point.

    Targets with no site within `radius_m` are omitted, and ties go to the smallest label. A dense
    tile is refined only if it could contain a site at least as close as the best known so far.
    """
    resolution = choose_grid_resolution(radius_m)
    distinct_sites_df = sites.groupBy("site").agg(F.min("label").alias("label"))
    candidates_df = materialize(distinct_sites_df, "sites").withColumns(
        get_grid_cell("site", resolution)
    )
    points_df = (
        targets.select("target").distinct().withColumn("reach", F.lit(float(radius_m)))
    )
    probes_df = _explode_probe_cells(
        materialize(points_df, "targets"), "target", resolution, radius_m
    )
    representative_site = F.expr(
        "named_struct('lat', min(site.lat), 'lon', min_by(site.lon, site.lat))"
    )
    distance = distance_m("target", "site")

    match_dfs = []
    while True:
        resolution *= _TILES_PER_SIDE
        candidates_df = candidates_df.withColumns(
            get_grid_cell("site", resolution, "tile")
        )
        sparse_df, dense_tiles_df = _split_by_density(
            candidates_df,
            _CELL_KEYS + _TILE_KEYS,
            crowd,
            bounding_box("site").alias("extent"),
            representative_site.alias("site"),
        )
        pairs_df = probes_df.join(sparse_df, _CELL_KEYS).filter(
            distance <= F.col("reach")
        )
        match_dfs.append(
            pairs_df.select("target", distance.alias("distance_m"), "label")
        )
        if dense_tiles_df is None:
            break
        upper_bound = F.least(
            "reach", F.min(distance).over(Window.partitionBy("target"))
        )
        unresolved_df = (
            probes_df.join(dense_tiles_df, _CELL_KEYS)
            .withColumn("reach", upper_bound)
            .filter(min_distance_m("target", "extent") <= F.col("reach"))
        )
        probes_df, metrics = materialize_with_metrics(
            _tiles_as_cells(unresolved_df, "target", "reach"), "probes"
        )
        if not metrics["rows"]:
            break
        candidates_df = _filter_to_probed_cells(
            _tiles_as_cells(candidates_df, "site", "label"), probes_df, _CELL_KEYS
        )

    nearest = F.min(F.struct("distance_m", "label")).alias("best")
    return (
        union_all(match_dfs).groupBy("target").agg(nearest).select("target", "best.*")
    )


def _clique_grid(radius_m: float) -> int:
    """Return a grid resolution whose cell diagonal is at most `radius_m`."""
    return 2 * choose_grid_resolution(radius_m / math.sqrt(2))


def clique_key(event_col: str, radius_m: float, window: int) -> Column:
    """Build a space-time bucket key such that all events of a `kind` sharing it are neighbours."""
    tile = get_grid_cell(event_col, _clique_grid(radius_m), "tile")
    slot = floor_div(f"{event_col}.at", window)
    return F.struct(
        "kind", slot.alias("slot"), *(axis.alias(name) for name, axis in tile.items())
    )


def _link_earlier_neighbours(
    events: DataFrame,
    radius_m: float,
    window: int,
    crowd: int,
    filter_unresolved: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return links (`kind`, `later`, `event`) to a subset of earlier nearby events of each kind.

    A dense tile is tested using its first event in the time window. If that event is within the
    radius, it is a hit and represents the whole tile. Otherwise it is a miss, and
    `filter_unresolved(misses, hits)` selects the misses whose tiles could still change the result.
    """
    resolution = _clique_grid(radius_m)
    # The initial cells are coarser and span several time slots, so most events probe one or two.
    initial_resolution = max(1, resolution // _TILES_PER_SIDE**2)
    span_length = _SLOTS_PER_SPAN * window
    time_buckets = {
        "slot": floor_div("event.at", window),
        "span": floor_div("event.at", span_length),
    }
    candidates_df = events.withColumns(
        time_buckets | get_grid_cell("event", initial_resolution)
    )
    spans = F.sequence(
        floor_div(f"event.at - {window}L", span_length), time_buckets["span"]
    )
    queries_df = events.select(
        "kind", F.explode(spans).alias("span"), F.col("event").alias("later")
    )
    probes_df = _explode_probe_cells(queries_df, "later", initial_resolution, radius_m)
    cell_keys = ["span", *_CELL_KEYS, "kind"]
    tile_keys = ["slot", *_TILE_KEYS, "kind"]
    is_recent_slot = (floor_div("later.at", window) - F.col("slot")).between(0, 1)
    precedes_in_window = F.expr(
        f"event.at BETWEEN later.at - {window}L AND later.at AND event < later"
    )
    within_radius = distance_m("later", "event") <= radius_m

    sparse_link_dfs, hit_dfs = [], []
    while True:
        candidates_df = candidates_df.withColumns(
            get_grid_cell("event", resolution, "tile")
        )
        sparse_df, dense_tiles_df = _split_by_density(
            candidates_df,
            [*cell_keys, "slot", *_TILE_KEYS],
            crowd,
            bounding_box("event").alias("extent"),
        )
        sparse_link_dfs.append(
            probes_df.join(sparse_df, cell_keys)
            .filter(precedes_in_window & within_radius)
            .select(*_LINK_COLUMNS)
        )
        if dense_tiles_df is None:
            break
        dense_probes_df = (
            probes_df.join(dense_tiles_df, cell_keys)
            .filter(is_recent_slot & (min_distance_m("later", "extent") <= radius_m))
            .selectExpr(*tile_keys, "later", f"later.at - {window}L AS since")
        )
        first_events_df = with_next_event(
            dense_probes_df,
            candidates_df.join(dense_tiles_df, tile_keys, "left_semi"),
            tile_keys,
            window,
        )
        earlier_df = first_events_df.withColumnRenamed("next_event", "event").filter(
            precedes_in_window
        )
        tested_df = materialize(earlier_df.withColumn("hit", within_radius), "tried")
        hit_dfs.append(tested_df.filter("hit").select(*_LINK_COLUMNS))
        unresolved_df = filter_unresolved(
            tested_df.filter("NOT hit"), union_all(hit_dfs)
        )
        probes_df, metrics = materialize_with_metrics(
            _tiles_as_cells(unresolved_df, "kind", "slot AS span", "later"), "probes"
        )
        if not metrics["rows"]:
            break
        candidates_df = _tiles_as_cells(
            candidates_df, "kind", "slot", "slot AS span", "event"
        )
        candidates_df = _filter_to_probed_cells(candidates_df, probes_df, cell_keys)
        resolution *= _TILES_PER_SIDE

    return union_all([*sparse_link_dfs, *hit_dfs])


def find_earliest_neighbours(
    events: DataFrame, radius_m: float, window: int, crowd: int = DENSE_TILE_THRESHOLD
) -> DataFrame:
    """Pair each event (`later`) that has earlier neighbours of its kind with the `earliest` one.

    `events` has a `kind` and an `event` struct of (at, id, lat, lon), which is also the sort key.
    It is scanned several times, so it should be materialized. `window` is in the units of `at`.
    """

    def filter_before_earliest_hit(misses: DataFrame, hits: DataFrame) -> DataFrame:
        joined_df = misses.join(get_earliest(hits), "later", "left")
        return joined_df.filter("earliest IS NULL OR event < earliest")

    def get_earliest(links: DataFrame) -> DataFrame:
        return links.groupBy("later").agg(F.min("event").alias("earliest"))

    return get_earliest(
        _link_earlier_neighbours(
            events, radius_m, window, crowd, filter_before_earliest_hit
        )
    )


def build_clique_edges(
    events: DataFrame, radius_m: float, window: int, crowd: int = DENSE_TILE_THRESHOLD
) -> DataFrame:
    """Build edges (`a`, `b`) between the cliques of neighbouring events, without deduplicating.

    See `find_earliest_neighbours` for the requirements on `events`.
    """
    endpoints = {
        "a": clique_key("later", radius_m, window),
        "b": clique_key("event", radius_m, window),
    }

    def to_edges(links: DataFrame) -> DataFrame:
        return links.withColumns(endpoints).select(*endpoints)

    def filter_unlinked(misses: DataFrame, hits: DataFrame) -> DataFrame:
        known_edges_df = prepare_lookup(to_edges(hits).distinct(), "linked")
        return misses.withColumns(endpoints).join(
            known_edges_df, list(endpoints), "left_anti"
        )

    # Events that differ only by ID belong to the same clique, so the IDs need not be shuffled.
    without_ids_df = events.withColumn("event", F.col("event").dropFields("id"))
    return to_edges(
        _link_earlier_neighbours(
            without_ids_df, radius_m, window, crowd, filter_unlinked
        )
    )
