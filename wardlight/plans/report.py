"""Build the operations report from the materialized marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardlight.operators import reports
from wardlight.operators.reports import NO_FILTERS, Slicers
from wardlight.sources.warehouse import Warehouse

# Report table name -> (source mart, builder function).
REPORT_TABLES: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "overview_kpis": ("mart_daily_borough", reports.overview_kpis),
    "daily_volume": ("mart_daily_borough", reports.daily_volume),
    "borough_overview": ("mart_daily_borough", reports.borough_overview),
    "borough_daily_trend": ("mart_daily_borough", reports.borough_daily_trend),
    "borough_date_matrix": ("mart_daily_borough", reports.borough_date_matrix),
    "complaint_rankings": ("mart_complaint_type", reports.complaint_rankings),
    "complaint_detail": ("mart_complaint_type", reports.complaint_detail),
    "agency_volume": ("mart_agency_performance", reports.agency_volume),
    "agency_detail": ("mart_agency_performance", reports.agency_detail),
    "geography_ranking": ("mart_daily_geography", reports.geography_ranking),
    "complaint_trend": ("mart_daily_geography", reports.complaint_trend),
    "hourly_breakdown": ("mart_hourly_detail", reports.hourly_breakdown),
}


def build_report_table(
    warehouse: Warehouse,
    name: str,
    slicers: Slicers = NO_FILTERS,
    dimensions: Sequence[str] | None = None,
) -> DataFrame:
    """Build one of the `REPORT_TABLES`, filtered by `slicers`, without reading raw or staged data.

    `dimensions` sets the grouping columns and is only supported for the hourly breakdown.
    """
    if dimensions is not None and name != "hourly_breakdown":
        raise ValueError(f"{name} has no choice of dimensions")
    mart, build_fn = REPORT_TABLES[name]
    kwargs = {} if dimensions is None else {"dimensions": dimensions}
    return build_fn(
        warehouse.read(warehouse.mart_table(mart), layout=True),
        slicers=slicers,
        **kwargs,
    )
