"""Queries that run a streaming job over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.scratch import new_scratch_path
from wardlight.sources.tables import SCHEMAS, table_path
from wardlight.streaming.bursts import LocationBursts
from wardlight.streaming.job import arriving_files
from wardlight.streaming.loading import LoadAndStage
from wardlight.streaming.requests import ClosureEvents, LatestVersions, OverdueRequests
from wardlight.streaming.volumes import DailyBorough, HourlyVolume, SurgeAlerts


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "service_requests"
) -> DataFrame:
    return arriving_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_load_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid extract lines and quarantine invalid ones."""
    job = LoadAndStage(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(_read_table_stream(spark, data_dir, "extract_lines"))


def stream_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily borough mart incrementally as raw rows arrive."""
    return DailyBorough(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each request from a stream of out-of-order updates."""
    job = LatestVersions(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(_read_table_stream(spark, data_dir, "request_updates"))


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per creation hour, deduplicated across two overlapping streams."""
    stream_df = _read_table_stream(spark, data_dir).union(
        _read_table_stream(spark, data_dir, "request_updates")
    )
    return HourlyVolume(spark, new_scratch_path(spark, "stream")).catch_up(stream_df)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find six-hour windows where one complaint type accounts for most of a borough's requests."""
    return SurgeAlerts(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_location_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more reports at one location, with gaps of at most one hour."""
    return LocationBursts(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_table_stream(spark, data_dir)
    )


def stream_closure_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open requests with updates that show them closed within 30 days."""
    job = ClosureEvents(spark, new_scratch_path(spark, "stream"))
    streams = _read_table_stream(spark, data_dir), _read_table_stream(
        spark, data_dir, "request_updates"
    )
    return job.catch_up(job.sightings(*streams))


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open requests that are past their deadline."""
    job = OverdueRequests(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(_read_table_stream(spark, data_dir, "request_updates"))
