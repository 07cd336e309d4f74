"""Table maintenance for re-ingested requests: deduplication, upserts, history and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.analysis import lifecycle
from wardlight.functions.times import add_months
from wardlight.operators import history, versions
from wardlight.plans import cleaning
from wardlight.plans.backfill import Backfill
from wardlight.plans.merging import (
    CurrentRequests,
    IncrementalDailyBorough,
    RequestHistory,
)
from wardlight.plans.star_schema import StarSchema
from wardlight.queries import inputs
from wardlight.scratch import materialize, new_scratch_path


def _build_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = materialize(
        history.deduplicate_observations(inputs.read_all_versions(spark, data_dir)),
        "observed",
    )
    return materialize(history.build_request_history(observations), "history")


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated table with each request's latest record and version count."""
    return cleaning.deduplicate(inputs.create_loaded_warehouse(spark, data_dir)).kept


def quarantine_invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's validation result, read back from the clean and quarantine tables."""
    result = cleaning.quarantine(inputs.create_loaded_warehouse(spark, data_dir))
    classified_rows = result.kept.withColumn("verdict", F.lit("clean")).unionByName(
        result.set_aside
    )
    output_columns = [
        "unique_key",
        "created_date",
        "agency",
        "complaint_type",
        "ingested_at",
        "verdict",
    ]
    return classified_rows.select(*output_columns)


def upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates and return the current requests with the merge action for each."""
    current_table = CurrentRequests(spark, new_scratch_path(spark, "current"))
    current_table.merge(inputs.read_raw_requests(spark, data_dir), batch=0)
    current_table.merge(inputs.read_request_updates(spark, data_dir), batch=1)
    return current_table.last_merge()


def refresh_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily borough mart of current requests, recomputing only the updated dates."""
    mart = IncrementalDailyBorough(spark, new_scratch_path(spark, "incremental"))
    mart.apply(inputs.read_raw_requests(spark, data_dir), batch=0)
    mart.apply(inputs.read_request_updates(spark, data_dir), batch=1)
    return mart.read()


def report_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both batches and return dimension members with stable surrogate keys and counts."""
    star_schema = StarSchema(
        inputs.create_empty_warehouse(spark), new_scratch_path(spark, "current")
    )
    star_schema.load(inputs.read_raw_requests(spark, data_dir), 1)
    star_schema.load(inputs.read_request_updates(spark, data_dir), 2)
    return star_schema.member_totals()


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status, agency and closed date history after merging the updates."""
    history_table = RequestHistory(spark, new_scratch_path(spark, "history"))
    history_table.add(inputs.read_raw_requests(spark, data_dir), batch=0)
    history_table.add(inputs.read_request_updates(spark, data_dir), batch=1)
    return history_table.read()


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request reassignments by source and destination agency."""
    return lifecycle.agency_handoffs(_build_full_history(spark, data_dir))


def reopening_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each agency's closed requests that were reopened in a later fetch."""
    return lifecycle.reopening_rates(_build_full_history(spark, data_dir))


def backfill_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year from extract to geography mart and return monthly row counts."""
    backfill = Backfill(
        inputs.create_empty_warehouse(spark), new_scratch_path(spark, "extracts")
    )
    backfill.run(
        inputs.read_raw_requests(spark, data_dir), inputs.FIRST_DAY, inputs.LAST_DAY
    )
    return backfill.summary(inputs.FIRST_DAY, inputs.LAST_DAY)


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time totals per agency as of each month end in the year."""
    cutoffs = add_months(inputs.FIRST_DAY, 1), add_months(inputs.LAST_DAY, 1)
    return history.build_month_end_snapshots(
        inputs.read_all_versions(spark, data_dir), *cutoffs
    )


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each field that merging the updates would populate, clear or modify."""
    return versions.count_field_changes(
        inputs.read_raw_requests(spark, data_dir),
        inputs.read_request_updates(spark, data_dir),
    )
