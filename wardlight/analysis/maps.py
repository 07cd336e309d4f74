"""Spatial analysis of requests: grid density, hotspots and area lookup from coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.geo import get_grid_cell, make_point
from wardlight.functions.text import is_blank, parse_postal_code, trim_whitespace
from wardlight.operators.counting import count_by, sum_counts
from wardlight.operators.graphs import connected_components
from wardlight.operators.measures import request_counts, sum_columns
from wardlight.operators.polygons import with_containing_areas
from wardlight.operators.proximity import find_nearest_site
from wardlight.operators.skew import prepare_lookup
from wardlight.operators.staging import filter_valid_coordinates, normalize_labels
from wardlight.scratch import materialize

_POINT_COLUMNS = ("unique_key", "latitude", "longitude")


def _in_cells(staged: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_columns = {
        name: axis.cast("int")
        for name, axis in get_grid_cell("point", cells_per_degree).items()
    }
    return (
        filter_valid_coordinates(staged)
        .withColumn("point", make_point())
        .withColumns(cell_columns)
    )


def grid_density(
    staged: DataFrame, levels: Sequence[int] = (32, 128, 512)
) -> DataFrame:
    """Return total and open requests and the top complaint type per zoom level and non-empty cell.

    A level is a number of cells per degree. Requests are counted once, on the finest grid, then
    rolled up to the coarser levels.
    """
    finest_level = max(levels)
    if any(level < 1 or finest_level % level for level in levels):
        raise ValueError(f"every level must divide the finest, {finest_level}")
    count_columns = ["request_count", "open_request_count"]
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    rescaled_cells = (
        normalize_labels(_in_cells(staged, finest_level), "complaint_type")
        .groupBy("cell_y", "cell_x", "complaint_type")
        .agg(*request_counts(count_columns))
        .withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .withColumn("shrink", finest_level / F.col("cells_per_degree"))
        .withColumns(
            {axis: F.expr(f"int(floor({axis} / shrink))") for axis in cell_keys[1:]}
        )
    )
    top_complaint_type = F.expr(
        "min(struct(-request_count, complaint_type)).complaint_type"
    )
    counts_by_type = sum_counts(
        rescaled_cells, [*cell_keys, "complaint_type"], count_columns
    )
    return counts_by_type.groupBy(*cell_keys).agg(
        *sum_columns(count_columns), top_complaint_type.alias("top_complaint_type")
    )


def hotspot_regions(
    staged: DataFrame, cells_per_degree: int = 256, factor: int = 2
) -> DataFrame:
    """Group each agency's hotspot cells into regions connected by an edge or corner.

    A hotspot has at least `factor` times the agency's mean request count per non-empty cell. A
    region is identified by its minimum (y, x) cell. Each window partition holds at most one
    agency's cells, so its size is bounded by the grid.
    """
    requests = normalize_labels(_in_cells(staged, cells_per_degree), "agency")
    counts = count_by(requests, ["agency", "cell_y", "cell_x"])
    agency_window = Window.partitionBy("agency")
    cell_count = F.count("*").over(agency_window)
    total_requests = F.sum("request_count").over(agency_window)
    hotspots = materialize(
        counts.withColumn(
            "busy", F.col("request_count") * cell_count >= factor * total_requests
        )
        .filter("busy")
        .selectExpr("struct(agency, cell_y, cell_x) AS node", "request_count"),
        "busy",
    )

    # Checking only the east neighbour and the three to the north finds each adjacent pair once.
    neighbours_sql = ", ".join(
        f"struct(node.agency, node.cell_y + {dy} AS cell_y, node.cell_x + {dx} AS cell_x)"
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = hotspots.selectExpr(
        "node AS a", f"explode(array({neighbours_sql})) AS b"
    ).join(hotspots.selectExpr("node AS b"), "b", "left_semi")
    region_window = Window.partitionBy(F.coalesce("component", "node"))
    first_cell = F.min("node").over(region_window)
    return hotspots.join(connected_components(edges), "node", "left").select(
        "node.*",
        "request_count",
        first_cell.cell_y.alias("region_y"),
        first_cell.cell_x.alias("region_x"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("request_count").over(region_window).alias("region_requests"),
    )


def assign_areas(staged: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Look up each geolocated request's board and district, and flag whether its labels match."""
    area_columns = {"board": "community_board", "district": "council_district"}
    points = filter_valid_coordinates(staged).select(
        *_POINT_COLUMNS, *area_columns.values()
    )
    mapped_columns = {f"mapped_{name}": column for name, column in area_columns.items()}
    match_flags = (
        (F.nullif(trim_whitespace(column), F.lit("")) == F.col(f"mapped_{name}")).alias(
            f"{name}_agrees"
        )
        for name, column in area_columns.items()
    )
    return with_containing_areas(points, boundaries, mapped_columns).select(
        *_POINT_COLUMNS, *mapped_columns, *match_flags
    )


def fill_missing_zip(staged: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Impute missing postal codes for geolocated requests from the nearest request that has one."""
    requests = filter_valid_coordinates(staged)
    missing_zip = requests.filter(is_blank("incident_zip")).select(*_POINT_COLUMNS)
    targets = materialize(missing_zip, "lacking").withColumn("target", make_point())
    donors = requests.select(
        make_point().alias("site"), parse_postal_code("incident_zip").alias("label")
    )
    nearest = find_nearest_site(targets, donors.filter("label IS NOT NULL"), radius_m)
    return targets.join(
        prepare_lookup(nearest, "nearest"), "target", "left"
    ).selectExpr(*_POINT_COLUMNS, "label AS filled_zip", "distance_m")
