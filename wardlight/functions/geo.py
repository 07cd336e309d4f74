"""Distance and grid cell functions for city-scale areas away from the poles and antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.schema import CITY_BOUNDING_BOX, BoundingBox

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180

# Subtracted from distance lower bounds so floating-point error never prunes a true match.
_TOLERANCE_M = 1e-6


def inside_box(
    latitude: str, longitude: str, bbox: BoundingBox = CITY_BOUNDING_BOX
) -> Column:
    """Check whether numeric latitude and longitude columns fall within the bounding box."""
    return F.expr(rules.inside_box_sql(latitude, longitude, bbox))


def _haversine_m(delta_lat: str, delta_lon: str, cos_lat_product: str) -> Column:
    lat_term, lon_term = (
        f"pow(sin(radians({delta}) / 2), 2)" for delta in (delta_lat, delta_lon)
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_M}D * asin(sqrt({lat_term} + {cos_lat_product} * {lon_term}))"
    )


def distance_m(point: str, other: str) -> Column:
    """Return the great-circle distance in metres between two (`lat`, `lon`) struct columns."""
    return _haversine_m(
        f"{other}.lat - {point}.lat",
        f"{other}.lon - {point}.lon",
        f"cos(radians({point}.lat)) * cos(radians({other}.lat))",
    )


def make_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Combine two numeric columns into a (`lat`, `lon`) struct."""
    return F.expr(f"named_struct('lat', {latitude}, 'lon', {longitude})")


def bounding_box(point: str) -> Column:
    """Aggregate points into their minimum bounding box, as a struct with `BoundingBox` fields."""
    return F.expr(
        f"named_struct('south', min({point}.lat), 'north', max({point}.lat), "
        f"'west', min({point}.lon), 'east', max({point}.lon))"
    )


def min_distance_m(point: str, bbox: str) -> Column:
    """Return a lower bound on the distance to a bounding box; exact for a single-point box."""
    max_abs_lat = f"greatest(abs({bbox}.south), abs({bbox}.north))"
    lower_bound = _haversine_m(
        f"greatest({bbox}.south - {point}.lat, {point}.lat - {bbox}.north, 0D)",
        f"greatest({bbox}.west - {point}.lon, {point}.lon - {bbox}.east, 0D)",
        f"cos(radians({point}.lat)) * cos(radians({max_abs_lat}))",
    )
    is_point = F.expr(f"{bbox}.south = {bbox}.north AND {bbox}.west = {bbox}.east")
    return lower_bound - F.when(is_point, 0.0).otherwise(_TOLERANCE_M)


def get_grid_cell(
    point: str, cells_per_degree: int, prefix: str = "cell"
) -> dict[str, Column]:
    """Return the point's grid cell indices as the columns `<prefix>_y` and `<prefix>_x`."""
    return {
        f"{prefix}_y": F.expr(f"floor({point}.lat * {cells_per_degree}L)"),
        f"{prefix}_x": F.expr(f"floor({point}.lon * {cells_per_degree}L)"),
    }


def get_cells_in_radius(
    point: str, cells_per_degree: int, radius_m: float
) -> dict[str, Column]:
    """Return arrays of the `cell_y` and `cell_x` indices covering a circle around the point."""
    lat_radius = f"{radius_m * 1.001 / METRES_PER_DEGREE}D"
    lon_radius = f"{lat_radius} / cos(radians(abs({point}.lat) + {lat_radius}))"

    def get_cell_range(centre: str, radius_deg: str) -> Column:
        low, high = (
            f"floor(({centre} {sign} {radius_deg}) * {cells_per_degree}L)"
            for sign in "-+"
        )
        return F.expr(f"sequence({low}, {high})")

    return {
        "cell_y": get_cell_range(f"{point}.lat", lat_radius),
        "cell_x": get_cell_range(f"{point}.lon", lon_radius),
    }


def choose_grid_resolution(cell_height_m: float) -> int:
    """Return cells per degree for the finest power-of-two grid with at least this cell height.

    Power-of-two grids nest exactly.
    """
    return 2 ** max(0, math.floor(math.log2(METRES_PER_DEGREE / cell_height_m)))
