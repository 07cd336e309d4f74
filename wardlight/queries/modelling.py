"""The staging view, the marts and the jobs that rebuild them."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.counting import union_all
from wardlight.plans import build, profiling, release
from wardlight.plans.load import LoadRefusedError
from wardlight.plans.refresh import refresh_from_files
from wardlight.queries import inputs
from wardlight.scratch import materialize, new_scratch_path
from wardlight.sources.ndjson import write_lines_as_extracts
from wardlight.sources.tables import read_table


def layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table in a new layer and read it by its qualified name."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    return warehouse.read(warehouse.raw_table)


def stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed staging view with closure, lateness, duration and location columns."""
    return build.publish_staging(inputs.create_loaded_warehouse(spark, data_dir))


def mart_hourly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart grouped by hour, borough, agency, complaint type and status."""
    return inputs.materialize_mart(spark, data_dir, "mart_hourly_detail")


def mart_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of daily volume, closure rates and closure times per borough."""
    return inputs.materialize_mart(spark, data_dir, "mart_daily_borough")


def mart_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of volume, coverage and closure metrics per complaint type."""
    return inputs.materialize_mart(spark, data_dir, "mart_complaint_type")


def mart_agency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart of volume, coverage and closure metrics per agency."""
    return inputs.materialize_mart(spark, data_dir, "mart_agency_performance")


def mart_daily_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart grouped by day, borough, district, board, agency and complaint type."""
    return inputs.materialize_mart(spark, data_dir, "mart_daily_geography")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five marts in one run and return their row counts and request totals."""
    return build.compute_mart_totals(
        build.build_marts(inputs.create_loaded_warehouse(spark, data_dir))
    )


def refresh_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from extracts to tested marts and return the summary KPIs."""
    return refresh_from_files(
        inputs.create_empty_warehouse(spark),
        inputs.create_extract_folder(spark, data_dir),
    )


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table totals after each release attempt: raw rows, all extracts, valid extracts."""
    warehouse = inputs.create_empty_warehouse(spark)
    refused_table = f"{warehouse.raw_table}_refused"

    def try_publish(attempt_no: int, source: DataFrame | str) -> DataFrame:
        bad_file_count = 0
        try:
            release.publish_release(warehouse, source)
        except LoadRefusedError:
            bad_file_count = warehouse.read(refused_table).count()
        totals_df = release.get_release_totals(warehouse).selectExpr(
            f"{attempt_no} AS attempt_no",
            "model_name",
            f"{bad_file_count} = 0 AS succeeded",
            f"{bad_file_count}L AS bad_files",
            "row_count",
            "request_count",
        )
        return materialize(totals_df, "totals")

    first_totals_df = try_publish(1, inputs.read_raw_requests(spark, data_dir))
    second_totals_df = try_publish(2, inputs.create_extract_folder(spark, data_dir))
    lines_df = read_table(spark, data_dir, "extract_lines")
    valid_path = new_scratch_path(spark, "extracts")
    if warehouse.exists(refused_table):
        lines_df = lines_df.join(
            warehouse.read(refused_table), "file_name", "left_anti"
        )
    write_lines_as_extracts(lines_df, valid_path)
    return union_all([first_totals_df, second_totals_df, try_publish(3, valid_path)])


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every warehouse column with its type, assertions, null count and description."""
    warehouse = inputs.create_empty_warehouse(spark)
    release.publish_release(warehouse, inputs.read_raw_requests(spark, data_dir))
    return profiling.build_data_dictionary(warehouse)
