"""Find areas that overlap or touch, treating their boundaries as planar polygons in degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.polygons import RING_KEYS, contains_point, explode_ring_edges
from wardlight.scratch import materialize_with_metrics

# Allow for small gaps between separately digitised boundaries. This is about ten centimetres.
TOLERANCE_DEGREES = 1e-6


def _boxes_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    gaps = (
        a[low] - b[high]
        for a, b in ((left, right), (right, left))
        for low, high in (("south", "north"), ("west", "east"))
    )
    return F.greatest(*gaps) <= tolerance


def _offset(start: Column, end: Column) -> tuple[Column, Column]:
    return end.lon - start.lon, end.lat - start.lat


def _distance_to_edge(point: Column, edge: Column) -> Column:
    (x, y), (dx, dy) = _offset(edge.a, point), _offset(edge.a, edge.b)
    projection = F.zeroifnull(F.try_divide(x * dx + y * dy, dx * dx + dy * dy))
    projection = F.greatest(F.least(projection, F.lit(1.0)), F.lit(0.0))
    return F.hypot(x - projection * dx, y - projection * dy)


def _straddles(edge: Column, line: Column) -> Column:
    """Check whether the endpoints of `edge` lie on opposite sides of the line through `line`."""
    dx, dy = _offset(line.a, line.b)
    endpoint_offsets = _offset(line.a, edge.a), _offset(line.a, edge.b)
    side_a, side_b = (F.sign(dx * y - dy * x) for x, y in endpoint_offsets)
    return side_a * side_b < 0


def _edges_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    distances = (
        _distance_to_edge(a[end], b)
        for a, b in ((left, right), (right, left))
        for end in "ab"
    )
    intersects = _straddles(left, right) & _straddles(right, left)
    return _boxes_within_tolerance(left, right, tolerance) & (
        intersects | (F.least(*distances) <= tolerance)
    )


def _rings_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether a ring contains a vertex of the other or their edges are within `tolerance`."""

    def contains_vertex(outer: Column, inner: Column) -> Column:
        return contains_point(outer.edges, inner.edges[0].a.lat, inner.edges[0].a.lon)

    def is_near_right_ring(edge: Column) -> Column:
        is_near = F.exists(
            right.edges,
            lambda right_edge: _edges_within_tolerance(edge, right_edge, tolerance),
        )
        return _boxes_within_tolerance(edge, right.box, tolerance) & is_near

    return (
        contains_vertex(left, right)
        | contains_vertex(right, left)
        | F.exists(left.edges, is_near_right_ring)
    )


def _candidates(rings: DataFrame, cell_size: float, tolerance: float) -> DataFrame:
    """Return the ring pairs (one_id, other_id) whose bounding boxes are within `tolerance`.

    Only rings from different areas of the same area type are paired.
    """

    def explode_cells(low: str, high: str) -> Column:
        lower_bound = F.col(f"box.{low}") - tolerance
        upper_bound = F.col(f"box.{high}") + tolerance
        return F.explode(
            F.sequence(
                F.floor(lower_bound / cell_size), F.floor(upper_bound / cell_size)
            )
        )

    join_keys = ["area_type", "cell_y", "cell_x"]
    ring_cells = rings.withColumn("cell_y", explode_cells("south", "north"))
    ring_cells = ring_cells.withColumn("cell_x", explode_cells("west", "east"))
    left, right = (
        ring_cells.select(
            *join_keys, F.struct("ring_id", "area_code", "box").alias(side)
        )
        for side in ("one", "other")
    )
    return (
        left.join(right, join_keys)
        .filter("one.area_code < other.area_code")
        .filter(
            _boxes_within_tolerance(F.col("one.box"), F.col("other.box"), tolerance)
        )
        .selectExpr("one.ring_id AS one_id", "other.ring_id AS other_id")
        .distinct()
    )


def _get_valid_edges(boundaries: DataFrame) -> DataFrame:
    return explode_ring_edges(boundaries.filter("size(ring) >= 4"))


def get_areas_with_valid_rings(boundaries: DataFrame) -> DataFrame:
    """Return the areas that have a valid ring: at least four vertices, all of them finite."""
    return _get_valid_edges(boundaries).select("area_type", "area_code").distinct()


def find_adjacent_areas(
    boundaries: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return (area_type, area_code, neighbour) for areas at most `tolerance` degrees apart.

    Each pair appears in both directions. An area is the union of its valid rings, and one shared
    vertex is enough for adjacency. Only rings that share a grid cell are compared.
    """
    bbox_sql = "struct(min(south) AS south, max(north) AS north, min(west) AS west, max(east) AS east)"
    edges_sql = "collect_list(struct(a, b, south, north, west, east, south_lon, slope))"
    extent = F.expr("greatest(box.north - box.south, box.east - box.west)")
    rings, metrics = materialize_with_metrics(
        _get_valid_edges(boundaries)
        .groupBy(*RING_KEYS)
        .agg(F.expr(bbox_sql).alias("box"), F.expr(edges_sql).alias("edges")),
        "rings",
        mean_square=F.zeroifnull(F.avg(extent * extent)),
    )
    # Size cells by the RMS extent so the average ring covers only a few, even if ring sizes vary.
    cell_size = max(metrics["mean_square"] ** 0.5, tolerance, TOLERANCE_DEGREES)
    geometries = rings.select("ring_id", F.struct("*"))
    symmetric_pairs_sql = (
        "stack(2, one.area_code, other.area_code, other.area_code, one.area_code)"
    )
    return (
        _candidates(rings, cell_size, tolerance)
        .join(geometries.toDF("one_id", "one"), "one_id")
        .join(geometries.toDF("other_id", "other"), "other_id")
        .filter(_rings_within_tolerance(F.col("one"), F.col("other"), tolerance))
        .selectExpr("one.area_type", f"{symmetric_pairs_sql} AS (area_code, neighbour)")
        .distinct()
    )
