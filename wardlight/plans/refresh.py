"""End-to-end full refresh, from a folder of extracts to the report KPIs."""

from pyspark.sql import DataFrame

from wardlight.operators.reports import overview_kpis
from wardlight.plans.build import build_marts, check_quality
from wardlight.plans.load import load_extracts
from wardlight.sources.warehouse import Warehouse


def refresh_from_files(
    warehouse: Warehouse, extracts_path: str, raw_table: str | None = None
) -> DataFrame:
    """Overwrite the raw table, rebuild and test staging and the marts, and return a summary row.

    Every step overwrites its output, so an interrupted run can safely be rerun. Failed
    assertions are counted but do not fail the run.
    """
    load_result = load_extracts(warehouse, extracts_path, raw_table)
    load_result.log_check()
    marts = build_marts(warehouse, raw_table)
    quality_result = check_quality(warehouse, raw_table)
    return overview_kpis(marts["mart_daily_borough"]).selectExpr(
        f"{load_result.accepted}L AS files_loaded",
        f"{load_result.rejected}L AS files_rejected",
        f"{load_result.rows_loaded}L AS raw_rows",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("total_requests", "closed_requests", "open_requests")
        ),
        "closure_rate",
        "avg_median_days_to_close",
        f"{quality_result.failed_assertions}L AS failed_assertions",
    )
