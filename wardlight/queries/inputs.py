"""Shared inputs and default settings for the predefined queries."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.extraction import DateRange
from wardlight.operators.staging import stage_requests
from wardlight.plans.build import build_marts
from wardlight.schema import RAW_SCHEMA
from wardlight.scratch import new_scratch_path
from wardlight.sources.ndjson import write_lines_as_extracts
from wardlight.sources.tables import read_table, table_path
from wardlight.sources.warehouse import Warehouse

# The reporting year and the as-of time for evaluating open requests.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)
REPORT_TIME = datetime(2026, 1, 1)
YEAR = DateRange(FIRST_DAY, REPORT_TIME.date())


def read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table of appended extracts."""
    return read_table(spark, data_dir, "service_requests")


def read_request_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request updates. Each row is a complete version of a request."""
    return read_table(spark, data_dir, "request_updates")


def read_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all request versions as the union of the raw table and the updates."""
    return read_raw_requests(spark, data_dir).union(
        read_request_updates(spark, data_dir)
    )


def read_staged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table and convert it to the typed staging schema."""
    return stage_requests(read_raw_requests(spark, data_dir))


def create_extract_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the `extract_lines` table to a new folder of NDJSON files and return its path."""
    folder = new_scratch_path(spark, "extracts")
    write_lines_as_extracts(read_table(spark, data_dir, "extract_lines"), folder)
    return folder


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an isolated warehouse with a unique path and unique layer names."""
    run_id = uuid.uuid4().hex[:12]
    layers = (f"{layer}_{run_id}" for layer in ("raw", "staging", "marts"))
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), *layers)


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose raw table reads the requests in `data_dir` in place."""
    warehouse = create_empty_warehouse(spark)
    warehouse.attach(
        warehouse.raw_table, table_path(data_dir, "service_requests"), RAW_SCHEMA
    )
    return warehouse


def materialize_mart(
    spark: SparkSession, data_dir: str, name: str, layout: bool = False
) -> DataFrame:
    """Build, write and read back a mart. Set `layout` to let slicers prune monthly partitions."""
    warehouse = create_loaded_warehouse(spark, data_dir)
    mart_df = build_marts(warehouse, names=[name])[name]
    return warehouse.read(warehouse.mart_table(name), layout) if layout else mart_df
