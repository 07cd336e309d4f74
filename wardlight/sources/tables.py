"""Read input tables from a data folder, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import RAW_SCHEMA

# Explicit schemas avoid a schema inference job per read and are required for streaming reads.
SCHEMAS = {
    "service_requests": RAW_SCHEMA,
    "request_updates": RAW_SCHEMA,
    "extract_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    "api_responses": (
        "response_id BIGINT, extract_id BIGINT, start_date DATE, end_date DATE, "
        "page_offset BIGINT, page_limit INT, attempt INT, http_status INT, "
        "fetched_at TIMESTAMP_LTZ, body STRING"
    ),
    "area_profiles": (
        "profile_id BIGINT, area_type STRING, area_code STRING, survey_year INT, "
        "population BIGINT, median_income BIGINT, poverty_share DOUBLE, renter_share DOUBLE"
    ),
    "area_boundaries": (
        "ring_id BIGINT, area_type STRING, area_code STRING, "
        "ring ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>"
    ),
    "complaint_categories": "complaint_type STRING, category STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
