"""Replace the raw table and its marts atomically to keep them consistent."""

from pyspark.sql import DataFrame

from wardlight.operators.counting import tagged_union
from wardlight.operators.marts import MARTS
from wardlight.operators.staging import stage_requests
from wardlight.plans.build import draft_marts, publish_staging
from wardlight.plans.load import (
    draft_files,
    draft_empty_ledgers,
    fail_on_invalid_files,
    validate_files,
)
from wardlight.sources import ndjson
from wardlight.sources.warehouse import Warehouse


def publish_release(
    warehouse: Warehouse, source: DataFrame | str, table: str | None = None
) -> None:
    """Overwrite the raw table from a DataFrame or a path of extracts, and rebuild the marts.

    All six tables are written first and then published atomically. Any invalid line raises
    `LoadRefusedError`. This or any other failure leaves all six tables unchanged.
    """
    table = table or warehouse.raw_table
    if isinstance(source, str):
        validation = validate_files(ndjson.read_lines(warehouse.spark, source))
        fail_on_invalid_files(warehouse, validation, table)
        raw_write, *ledger_writes = draft_files(warehouse, validation, table)
    else:
        raw_write = warehouse.draft(source, table, "raw")
        ledger_writes = draft_empty_ledgers(warehouse, table)
    warehouse.publish(
        raw_write,
        *ledger_writes,
        *draft_marts(warehouse, stage_requests(raw_write.rows)),
    )
    publish_staging(warehouse, table)


def get_release_totals(warehouse: Warehouse, table: str | None = None) -> DataFrame:
    """Count rows and dated requests per published table. The request counts should all match."""
    staged_df = stage_requests(warehouse.read(table or warehouse.raw_table))
    count_specs = {"raw": (staged_df, "count(created_datetime)")} | {
        name: (
            warehouse.read(warehouse.mart_table(name)),
            "coalesce(sum(request_count), 0)",
        )
        for name in MARTS
    }
    totals = {
        name: df.selectExpr("count(*) AS row_count", f"{count_expr} AS request_count")
        for name, (df, count_expr) in count_specs.items()
    }
    return tagged_union(totals, "model_name")
