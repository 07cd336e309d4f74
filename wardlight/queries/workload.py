"""Workload analysis queries: complaint categories, trends, backlog and agency performance."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.analysis import backlog, labels, sampling, themes, trends
from wardlight.queries.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_TIME,
    read_all_versions,
    read_raw_requests,
    read_staged_requests,
)
from wardlight.sources.tables import read_table


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label variants that split mart groups to their most common spelling."""
    return labels.label_variants(read_raw_requests(spark, data_dir))


def monthly_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in label distributions to detect upstream changes."""
    return labels.monthly_label_drift(read_staged_requests(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request volume and closure metrics per complaint category."""
    categories = read_table(spark, data_dir, "complaint_categories")
    return labels.category_summary(read_staged_requests(spark, data_dir), categories)


def resolution_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each agency's resolution notes by outcome, e.g. fixed, nothing found or no access."""
    return themes.resolution_themes(read_raw_requests(spark, data_dir))


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and exact medians for every combination of the report's slicers."""
    return trends.slicer_totals(read_staged_requests(spark, data_dir))


def rolling_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly change and rolling three-month volume and median per complaint type."""
    return trends.rolling_monthly_trends(
        read_staged_requests(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes against the recent baseline per complaint type and borough."""
    return trends.complaint_spikes(read_staged_requests(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily inflow, outflow and open backlog for the year."""
    return backlog.daily_open_backlog(
        read_all_versions(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of each agency's open requests as of year end."""
    return backlog.backlog_aging(read_all_versions(spark, data_dir), REPORT_TIME)


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency due date compliance rates, including requests that were never closed."""
    return backlog.due_date_compliance(read_all_versions(spark, data_dir), REPORT_TIME)


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each agency's requests still open after 1 to 90 days."""
    return backlog.closure_survival(read_all_versions(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 50 requests per month and borough."""
    return sampling.stratified_sample(read_raw_requests(spark, data_dir))
