"""Consolidate a backfill, extract files and logged runs into one raw table and report on it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import month_bucket
from wardlight.operators.counting import sum_counts
from wardlight.operators.staging import stage_requests
from wardlight.plans.backfill import PART_PREFIX, Backfill
from wardlight.plans.build import QualityResult, build_marts, check_quality
from wardlight.plans.load import LoadResult, load_logged_runs, load_new_files
from wardlight.schema import LOAD_COLUMN
from wardlight.scratch import new_scratch_path
from wardlight.sources.warehouse import Warehouse

# Raw table partition name prefix for each load type, keyed by its output count column.
_ORIGIN_PREFIXES = {
    "backfill_rows": PART_PREFIX,
    "file_rows": "files-",
    "api_rows": "runs-",
}


@dataclass(frozen=True)
class ConsolidationResult:
    """The results of this run's three loads and its data quality checks."""

    months: LoadResult
    files: LoadResult
    runs: LoadResult
    quality: QualityResult

    @property
    def complete(self) -> bool:
        """Whether no file was rejected and no run was incomplete."""
        return not (self.files.rejected or self.runs.rejected)


def consolidate(
    warehouse: Warehouse,
    source: DataFrame,
    first_month: date,
    last_month: date,
    extracts_folder: str,
    responses: DataFrame,
) -> ConsolidationResult:
    """Load missing months, files and runs into the raw table, then rebuild and validate the marts.

    Each load tracks the inputs it has processed, so reruns and restarts are idempotent.
    """
    backfill = Backfill(warehouse, new_scratch_path(warehouse.spark, "extracts"))
    row_counts = backfill.run(source, first_month, last_month)
    backfill_result = LoadResult(
        warehouse.read(warehouse.raw_table),
        sum(row_counts.values()),
        len(row_counts),
        0,
    )
    backfill_result.log_check()
    files_result = load_new_files(warehouse, extracts_folder)
    files_result.log_check()
    runs_result = load_logged_runs(warehouse, responses)
    runs_result.log_check()
    build_marts(warehouse)
    return ConsolidationResult(
        backfill_result, files_result, runs_result, check_quality(warehouse)
    )


def count_rows_by_origin(warehouse: Warehouse) -> DataFrame:
    """Return raw row counts by load type and mart totals per creation month (null if undated)."""
    raw_counts = (
        stage_requests(warehouse.read(warehouse.raw_table, layout=True))
        .groupBy(month_bucket("created_datetime").alias("month_start"))
        .agg(
            *(
                F.count_if(F.col(LOAD_COLUMN).startswith(prefix)).alias(name)
                for name, prefix in _ORIGIN_PREFIXES.items()
            ),
            F.count("*").alias("raw_rows"),
            F.count_distinct("unique_key").alias("distinct_unique_keys"),
        )
    )
    mart_counts = warehouse.read(warehouse.mart_table("mart_daily_borough")).select(
        month_bucket("created_date").alias("month_start"),
        "request_count",
        "open_request_count",
    )
    combined_df = raw_counts.unionByName(mart_counts, allowMissingColumns=True).fillna(
        0
    )
    return sum_counts(combined_df, ["month_start"], combined_df.columns[1:])
