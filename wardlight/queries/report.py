"""Queries against the materialized marts for each visual in the operations report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import reports
from wardlight.operators.reports import Slicers
from wardlight.queries.inputs import FIRST_DAY, LAST_DAY, materialize_mart


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the citywide overview."""
    return reports.overview_kpis(
        materialize_mart(spark, data_dir, "mart_daily_borough")
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide daily request counts for the line chart."""
    return reports.daily_volume(materialize_mart(spark, data_dir, "mart_daily_borough"))


def borough_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's request count and average daily median days to close."""
    return reports.borough_overview(
        materialize_mart(spark, data_dir, "mart_daily_borough")
    )


def borough_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by borough for the bar chart."""
    return borough_overview(spark, data_dir).select("borough", "request_count")


def borough_median_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's average daily median days to close for the bar chart."""
    return borough_overview(spark, data_dir).select(
        "borough", "avg_median_days_to_close"
    )


def borough_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trends for three boroughs over the first half of the year."""
    slicers = Slicers(
        FIRST_DAY, date(2025, 6, 30), borough=["ALDERWYCK", "CORVANE", "DUNMÈRE"]
    )
    return reports.borough_daily_trend(
        materialize_mart(spark, data_dir, "mart_daily_borough"), slicers
    )


def borough_date_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a borough-by-date matrix of request counts for each month."""
    return reports.borough_date_matrix(
        materialize_mart(spark, data_dir, "mart_daily_borough")
    )


def complaint_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 complaint types by volume, by time to close and by backlog."""
    return reports.complaint_rankings(
        materialize_mart(spark, data_dir, "mart_complaint_type")
    )


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 complaint types by request count for the bar chart."""
    return reports.get_top_complaint_types(
        materialize_mart(spark, data_dir, "mart_complaint_type"), "volume"
    )


def slowest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 complaint types with the longest median time to close for the bar chart."""
    mart = materialize_mart(spark, data_dir, "mart_complaint_type")
    return reports.get_top_complaint_types(mart, "slowest")


def complaint_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 complaint types by open request count for the bar chart."""
    mart = materialize_mart(spark, data_dir, "mart_complaint_type")
    return reports.get_top_complaint_types(mart, "backlog")


def complaint_volume_vs_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and median days to close per complaint type for the scatter plot."""
    output_columns = ["complaint_type", "request_count", "median_days_to_close"]
    return complaint_detail(spark, data_dir).select(*output_columns)


def complaint_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for the complaint page."""
    return reports.complaint_detail(
        materialize_mart(spark, data_dir, "mart_complaint_type")
    )


def agency_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, closed and open request counts per agency code."""
    return reports.agency_volume(
        materialize_mart(spark, data_dir, "mart_agency_performance")
    )


def agency_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's median and p90 time to close for the bar charts, slowest first."""
    mart = materialize_mart(spark, data_dir, "mart_agency_performance")
    return reports.agency_chart(mart, reports.QUANTILES)


def agency_closure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's closure rate for the bar chart."""
    mart = materialize_mart(spark, data_dir, "mart_agency_performance")
    return reports.agency_chart(mart, ["closed_request_share"])


def agency_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for the agency page, with response time and closure rate ranks."""
    return reports.agency_detail(
        materialize_mart(spark, data_dir, "mart_agency_performance")
    )


def geography_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs, districts and community boards by annual request count for three agencies."""
    slicers = Slicers(FIRST_DAY, LAST_DAY, agency=["QHW", "TSB", "LPO"])
    mart = materialize_mart(spark, data_dir, "mart_daily_geography", layout=True)
    return reports.geography_ranking(mart, slicers)


def complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts per complaint type for one borough."""
    slicers = Slicers(borough=["ALDERWYCK"])
    return reports.complaint_trend(
        materialize_mart(spark, data_dir, "mart_daily_geography"), slicers
    )


def hourly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request volume by agency, day of week and hour."""
    mart = materialize_mart(spark, data_dir, "mart_hourly_detail")
    return reports.hourly_breakdown(mart, ["agency", "day_of_week", "hour_of_day"])
