"""Data profiling queries for the raw table and data quality assertions for every layer."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import assertions, profiles
from wardlight.plans.build import build_marts, check_quality
from wardlight.queries import inputs
from wardlight.sources.tables import table_path


def validate_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize key, date coverage, missing value, date validity and coordinate checks in one row."""
    return profiles.validation(inputs.read_raw_requests(spark, data_dir))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicates."""
    return profiles.keys(inputs.read_raw_requests(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's schema as declared in its Parquet files."""
    return profiles.schema(spark.read.parquet(table_path(data_dir, "service_requests")))


def profile_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation timestamp range and counts of missing or unparseable values."""
    return profiles.date_coverage(inputs.read_raw_requests(spark, data_dir))


def profile_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values in each of the 15 columns that downstream tables rely on."""
    return profiles.profile_missing_values(inputs.read_raw_requests(spark, data_dir))


def profile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of raw status values."""
    return profiles.value_counts(inputs.read_raw_requests(spark, data_dir), ["status"])


def profile_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of raw borough values, including spelling variants."""
    return profiles.value_counts(inputs.read_raw_requests(spark, data_dir), ["borough"])


def profile_top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 agencies by row count."""
    return profiles.value_counts(
        inputs.read_raw_requests(spark, data_dir), ["agency", "agency_name"], top=20
    )


def profile_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 complaint types by row count."""
    return profiles.value_counts(
        inputs.read_raw_requests(spark, data_dir), ["complaint_type"], top=25
    )


def profile_date_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamps and closed or due dates that precede creation."""
    return profiles.profile_date_validity(inputs.read_raw_requests(spark, data_dir))


def profile_closure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of time to close across the whole table."""
    return profiles.closure_time(inputs.read_raw_requests(spark, data_dir))


def profile_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coordinates that are missing, unparseable or outside the city bounding box."""
    return profiles.coordinates(inputs.read_raw_requests(spark, data_dir))


def profile_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per creation hour to show how much of a period a load covers."""
    return profiles.hourly_volume(inputs.read_raw_requests(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 keys with the most duplicates."""
    return profiles.duplicate_keys(inputs.read_raw_requests(spark, data_dir))


def profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics computed after every load."""
    return profiles.after_load(inputs.read_raw_requests(spark, data_dir))


def assert_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a key or creation timestamp, once per failed assertion."""
    output_columns = [
        "unique_key",
        "created_date",
        "agency",
        "complaint_type",
        "ingested_at",
    ]
    return assertions.find_not_null_violations(
        inputs.read_raw_requests(spark, data_dir), output_columns
    )


def assert_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate key and whether its rows are identical or conflicting versions."""
    return assertions.find_key_conflicts(inputs.read_raw_requests(spark, data_dir))


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full staged rows with a null creation timestamp, which all marts exclude."""
    return assertions.find_null_rows(
        inputs.read_staged_requests(spark, data_dir), "created_datetime"
    )


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staging using only the key column."""
    return assertions.find_duplicate_values(
        inputs.read_staged_requests(spark, data_dir), "unique_key"
    )


def _build_and_reconcile_marts(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    marts = build_marts(warehouse, names=names)
    return assertions.reconcile(warehouse.read(warehouse.staging_view), marts)


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report marts whose totals do not match the staging row count."""
    return _build_and_reconcile_marts(spark, data_dir, *assertions.RECONCILED_MARTS)


def reconcile_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any count mismatch between staging and the daily borough mart."""
    return _build_and_reconcile_marts(spark, data_dir, "mart_daily_borough").drop(
        "model_name"
    )


def reconcile_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any count mismatch between staging and the complaint type mart."""
    return _build_and_reconcile_marts(spark, data_dir, "mart_complaint_type").drop(
        "model_name"
    )


def reconcile_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any count mismatch between staging and the agency mart."""
    return _build_and_reconcile_marts(spark, data_dir, "mart_agency_performance").drop(
        "model_name"
    )


def reconcile_daily_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any count mismatch between staging and the geography mart."""
    return _build_and_reconcile_marts(spark, data_dir, "mart_daily_geography").drop(
        "model_name"
    )


def compare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any count mismatch between staging and the hourly mart, which no assertion covers."""
    return _build_and_reconcile_marts(spark, data_dir, "mart_hourly_detail").drop(
        "model_name"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 27 assertions on the raw table, staging view and materialized marts."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    build_marts(warehouse)
    return check_quality(warehouse).report
