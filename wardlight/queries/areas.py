"""Geographic queries: service equity across areas, maps and repeat reports."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.analysis import associations, equity, maps, repeats
from wardlight.queries.inputs import read_raw_requests, read_staged_requests
from wardlight.sources.tables import read_table


def request_rates_per_10k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per 10,000 residents by borough, board, district and postal code."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    return equity.request_rates(read_staged_requests(spark, data_dir), profiles_df)


def service_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rates and closure metrics by area income quintile."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    return equity.service_by_income_quintile(
        read_staged_requests(spark, data_dir), profiles_df
    )


def neighbour_area_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request rates of neighbouring boards and districts to find clusters and outliers."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    boundaries_df = read_table(spark, data_dir, "area_boundaries")
    return equity.neighbour_contrast(
        read_staged_requests(spark, data_dir), profiles_df, boundaries_df
    )


def mix_adjusted_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agency and area closure times with the citywide baseline for their complaint mix."""
    return equity.mix_adjusted_closure(read_staged_requests(spark, data_dir))


def distinctive_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most over-represented complaint types for each community board."""
    return equity.distinctive_complaints(read_staged_requests(spark, data_dir))


def complaint_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint type pairs that co-occur by location and month, with their lift."""
    return associations.complaint_associations(read_staged_requests(spark, data_dir))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request volume and top complaint type per grid cell at three zoom levels."""
    return maps.grid_density(read_staged_requests(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's connected regions of grid cells with unusually high volume."""
    return maps.hotspot_regions(read_staged_requests(spark, data_dir))


def assign_areas_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a board and district by coordinates and compare them with its labels."""
    boundaries_df = read_table(spark, data_dir, "area_boundaries")
    return maps.assign_areas(read_staged_requests(spark, data_dir), boundaries_df)


def fill_missing_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes from the nearest request within 500 m."""
    return maps.fill_missing_zip(read_staged_requests(spark, data_dir))


def chronic_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations where the same problem is reported in three or more consecutive months."""
    return repeats.chronic_locations(read_staged_requests(spark, data_dir))


def nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that duplicate one made within 100 m in the preceding hour."""
    return repeats.nearby_duplicates(read_raw_requests(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into incidents by transitively linking those close in space and time."""
    return repeats.incident_clusters(read_raw_requests(spark, data_dir))


def recurrence_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a problem recurs at the same location within 30 days of closure."""
    return repeats.recurrence_after_closure(read_raw_requests(spark, data_dir))
