"""Service request schemas and the city bounding box."""

from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType

# Request fields published by the source, in table column order.
SOURCE_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "city",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "police_precinct",
    "borough",
    "open_data_channel_type",
    "latitude",
    "longitude",
)
RAW_COLUMNS = (*SOURCE_COLUMNS, "ingested_at")

# Store raw values as strings so that a malformed date or coordinate cannot fail a load.
SOURCE_SCHEMA = StructType([StructField(name, StringType()) for name in SOURCE_COLUMNS])
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds in decimal degrees."""

    south: float
    north: float
    west: float
    east: float


# Coordinates outside these bounds are treated as invalid.
CITY_BOUNDING_BOX = BoundingBox(south=40.4, north=41.0, west=-74.3, east=-73.6)

# Storage-only columns: the load that ingested a row, and its creation month as YYYY-MM.
LOAD_COLUMN = "load_name"
MONTH_COLUMN = "created_month"
