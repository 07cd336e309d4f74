"""Ingestion queries that extract requests and load the extract files."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.extraction import (
    DateRange,
    filter_by_created_date,
    compute_page_bounds,
)
from wardlight.operators.skew import prepare_lookup
from wardlight.plans import consolidation, extract
from wardlight.plans.load import (
    LoadResult,
    LoadMode,
    load_extracts,
    load_new_files,
    validate_files,
)
from wardlight.plans.profiling import store_validation_report
from wardlight.queries import inputs
from wardlight.scratch import new_scratch_path
from wardlight.sources import call_log, ndjson
from wardlight.sources.tables import read_table
from wardlight.sources.warehouse import Warehouse


def _write_and_read_extract(
    spark: SparkSession, data_dir: str, dates: DateRange, cap: int
) -> DataFrame:
    extracted_at = datetime.combine(dates.end, time.min, UTC)
    folder = new_scratch_path(spark, "extracts")
    result = extract.extract_window(
        inputs.read_raw_requests(spark, data_dir), dates, folder, cap, extracted_at
    )
    return ndjson.scan_extract(spark, result.path)


def extract_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract for each completed run in the API log and return the records."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return extract.extract_logged_runs(
        responses_df, new_scratch_path(spark, "extracts")
    ).records


def extract_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, retry cost and resume point of each logged API run."""
    return call_log.audit_runs(
        call_log.replay_runs(read_table(spark, data_dir, "api_responses"))
    )


def extract_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempted and completed runs covering each day to find gaps and overlaps."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return call_log.day_coverage(responses_df, call_log.replay_runs(responses_df))


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write January's requests to an extract with extraction metadata and read it back."""
    return _write_and_read_extract(
        spark, data_dir, DateRange(inputs.FIRST_DAY, date(2025, 2, 1)), cap=0
    )


def extract_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year's earliest 1,000 requests as a sample."""
    return _write_and_read_extract(spark, data_dir, inputs.YEAR, cap=1000)


def extract_page_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the year's requests into ordered pages of 1,000 and return each page's bounds."""
    return compute_page_bounds(
        filter_by_created_date(inputs.read_raw_requests(spark, data_dir), inputs.YEAR)
    )


def ndjson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as NDJSON and read it back. The round trip must be lossless."""
    path = f"{new_scratch_path(spark, 'extracts')}/requests{ndjson.EXTRACT_SUFFIX}"
    ndjson.write_extract(inputs.read_raw_requests(spark, data_dir), path)
    return ndjson.scan_extract(spark, path)


def ndjson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows that a strict load would accept, without loading them."""
    return validate_files(read_table(spark, data_dir, "extract_lines")).accepted_rows()


def load_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract line that would cause its file to be rejected, with the reason."""
    return ndjson.bad_lines(read_table(spark, data_dir, "extract_lines")).drop("line")


def load_raw_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with the valid extracts and return it."""
    warehouse = inputs.create_empty_warehouse(spark)
    load_extracts(warehouse, inputs.create_extract_folder(spark, data_dir)).log_check()
    return warehouse.read(warehouse.raw_table)


def _append_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, LoadResult]:
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.write(
        inputs.read_raw_requests(spark, data_dir), warehouse.raw_table, "raw"
    )
    extracts_path = inputs.create_extract_folder(spark, data_dir)
    return warehouse, load_extracts(warehouse, extracts_path, mode=LoadMode.APPEND)


def load_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid extracts to a copy of the raw table and return the post-load check."""
    return _append_extracts(spark, data_dir)[1].check


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table after an append and store the report in long format."""
    warehouse, result = _append_extracts(spark, data_dir)
    return store_validation_report(warehouse, rows_loaded=result.rows_loaded).drop(
        "table_name"
    )


def load_files_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exactly-once load and return the ledger reconciling line and row counts per file."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    folder = new_scratch_path(spark, "extracts")
    ndjson.write_lines_as_extracts(lines_df, folder, in_order=True)
    warehouse = inputs.create_empty_warehouse(spark)
    load_new_files(warehouse, folder)
    ledger_df = warehouse.read(f"{warehouse.raw_table}_files")
    # Unlike the files, the source table may skip line numbers, so map bad lines back to it.
    first_bad_df = warehouse.read(f"{warehouse.raw_table}_rejected").join(
        ledger_df.selectExpr("file_name", "first_bad_line_no AS line_no"),
        ["file_name", "line_no"],
    )
    line_numbers_df = (
        lines_df.withColumn("line", ndjson.normalize_line("line"))
        .join(
            prepare_lookup(first_bad_df, "first-bad"),
            ["file_name", "line"],
            "left_semi",
        )
        .groupBy("file_name")
        .agg(F.min("line_no").alias("first_bad_line_no"))
    )
    renumbered_df = ledger_df.drop("first_bad_line_no").join(
        line_numbers_df, "file_name", "left"
    )
    return renumbered_df.select(*ledger_df.columns)


def consolidate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate a backfill, extract files and logged API runs, and return monthly row counts."""
    warehouse = inputs.create_empty_warehouse(spark)
    consolidation.consolidate(
        warehouse,
        inputs.read_raw_requests(spark, data_dir),
        inputs.FIRST_DAY,
        inputs.LAST_DAY,
        inputs.create_extract_folder(spark, data_dir),
        read_table(spark, data_dir, "api_responses"),
    )
    return consolidation.count_rows_by_origin(warehouse)
