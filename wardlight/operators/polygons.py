"""Point-in-polygon joins between points and area boundaries.

Boundaries are converted to a grid index. Most cells lie entirely inside their areas and match
directly; only points in cells that a boundary intersects are tested against polygon edges.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.geo import get_grid_cell, make_point
from wardlight.operators.skew import prepare_lookup
from wardlight.schema import CITY_BOUNDING_BOX, BoundingBox

_CELLS_PER_DEGREE = 256
_CELL_KEYS = ["cell_y", "cell_x"]
RING_KEYS = ["ring_id", "area_type", "area_code"]


def _explode_cell_range(
    low: str, high: str, min_bound: float, max_bound: float
) -> Column:
    """Generate one row per cell index from `low` to `high` degrees, clipped to the bounds."""
    min_cell, max_cell = (
        math.floor(bound * _CELLS_PER_DEGREE) for bound in (min_bound, max_bound)
    )
    low = f"greatest(floor(greatest({low}, -360D) * {_CELLS_PER_DEGREE}), {min_cell})"
    high = f"least(floor(least({high}, 360D) * {_CELLS_PER_DEGREE}), {max_cell})"
    return F.explode(F.expr(f"IF({low} <= {high}, sequence({low}, {high}), NULL)"))


def contains_point(edges: Column, latitude: Column, longitude: Column) -> Column:
    """Test whether a ring contains a point, using eastward ray casting (the even-odd rule)."""

    def intersects_ray(edge: Column) -> Column:
        spans_lat = (latitude >= edge.south) & (latitude < edge.north)
        return spans_lat & (
            longitude < edge.south_lon + (latitude - edge.south) * edge.slope
        )

    return F.size(F.filter(edges, intersects_ray)) % 2 == 1


def explode_ring_edges(boundaries: DataFrame) -> DataFrame:
    """Return one row per edge (`a` to `b`) of each ring whose coordinates are all finite."""
    all_finite_sql = (
        "forall(ring, corner -> abs(corner.lon) + abs(corner.lat) < double('inf'))"
    )
    endpoints_sql = "inline(transform(ring, (a, i) -> struct(a AS a, ring[(i + 1) % size(ring)] AS b)))"
    return (
        boundaries.filter(all_finite_sql)
        .selectExpr(*RING_KEYS, endpoints_sql)
        .selectExpr(
            *RING_KEYS,
            "a",
            "b",
            "least(a.lat, b.lat) AS south",
            "greatest(a.lat, b.lat) AS north",
            "least(a.lon, b.lon) AS west",
            "greatest(a.lon, b.lon) AS east",
            "IF(a.lat < b.lat, a.lon, b.lon) AS south_lon",
            "try_divide(b.lon - a.lon, b.lat - a.lat) AS slope",
        )
    )


def _index_rings_by_cell(boundaries: DataFrame, box: BoundingBox) -> DataFrame:
    """Map rings to overlapping cells, with the grid row's `edges` (null for interior cells)."""
    grid_rows_df = (
        explode_ring_edges(boundaries)
        .withColumn(
            "cell_y", _explode_cell_range("south", "north", box.south, box.north)
        )
        .groupBy(*RING_KEYS, "cell_y")
        .agg(
            F.expr(
                "collect_list(struct(south, north, west, east, south_lon, slope)) AS edges"
            ),
            F.min("west").alias("west"),
            F.max("east").alias("east"),
        )
    )
    west, east = ((F.col("cell_x") + offset) / _CELLS_PER_DEGREE for offset in (0, 1))
    cell_centre = [(F.col(axis) + 0.5) / _CELLS_PER_DEGREE for axis in _CELL_KEYS]
    is_boundary_cell = F.exists(
        "edges", lambda edge: (edge.east >= west) & (edge.west <= east)
    )
    return (
        grid_rows_df.withColumn(
            "cell_x", _explode_cell_range("west", "east", box.west, box.east)
        )
        .filter(is_boundary_cell | contains_point(F.col("edges"), *cell_centre))
        .withColumn("edges", F.when(is_boundary_cell, F.col("edges")))
    )


def _min_containing_area_code(rings_col: str) -> Column:
    def ring_contains_point(ring: Column) -> Column:
        return ring.edges.isNull() | contains_point(
            ring.edges, F.col("latitude"), F.col("longitude")
        )

    first_ring = F.get(rings_col, 0)
    first_match = F.get(F.filter(rings_col, ring_contains_point), 0)
    return F.when(first_ring.edges.isNull(), first_ring.area_code).otherwise(
        first_match.area_code
    )


def with_containing_areas(
    points: DataFrame,
    boundaries: DataFrame,
    areas: Mapping[str, str],
    box: BoundingBox = CITY_BOUNDING_BOX,
) -> DataFrame:
    """Add the smallest containing area code for each output column and area type in `areas`.

    `points` must have `latitude` and `longitude` within `box`. Each point joins to at most one
    index row, and points are not shuffled unless the index is too large to broadcast. Rings with
    a missing coordinate never match.
    """

    def collect_sorted_rings(area_type: str) -> Column:
        ring = F.when(F.col("area_type") == area_type, F.struct("area_code", "edges"))
        return F.sort_array(F.collect_list(ring))

    cells_df = _index_rings_by_cell(
        boundaries.filter(F.col("area_type").isin(*areas.values())), box
    )
    ring_aggs = (
        collect_sorted_rings(area_type).alias(name) for name, area_type in areas.items()
    )
    index_df = prepare_lookup(cells_df.groupBy(*_CELL_KEYS).agg(*ring_aggs), "outlines")
    return (
        points.withColumn("_point", make_point())
        .withColumns(get_grid_cell("_point", _CELLS_PER_DEGREE))
        .join(index_df, _CELL_KEYS, "left")
        .select(
            *points.columns,
            *(_min_containing_area_code(name).alias(name) for name in areas),
        )
    )
