"""Build the staging view, marts and data quality report from the raw table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.operators import assertions
from wardlight.operators.counting import tagged_union
from wardlight.operators.marts import MART_INPUTS, MARTS
from wardlight.operators.measures import COUNTS, sum_columns
from wardlight.operators.staging import STAGED_COLUMNS, build_staging_query
from wardlight.scratch import materialize, observe_metrics
from wardlight.sources.warehouse import PendingWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityResult:
    """The stored data quality report and the number of failed assertions."""

    report: DataFrame
    failed_assertions: int

    @property
    def passed(self) -> bool:
        """Whether all assertions passed."""
        return self.failed_assertions == 0


def publish_staging(warehouse: Warehouse, raw_table: str | None = None) -> DataFrame:
    """Publish the staging view over the raw table. The view reflects later loads automatically."""
    raw_table = raw_table or warehouse.raw_table
    if not warehouse.exists(raw_table):
        raise FileNotFoundError(f"load {raw_table} before staging it")
    query = build_staging_query(raw_table)
    return warehouse.publish_view(
        warehouse.staging_view, query, STAGED_COLUMNS, "staging"
    )


def ensure_staging(warehouse: Warehouse, raw_table: str | None = None) -> DataFrame:
    """Return the staging view, recreating it if the catalog did not persist across sessions."""
    if not warehouse.exists(warehouse.staging_view):
        publish_staging(warehouse, raw_table)
    return warehouse.read(warehouse.staging_view)


def draft_marts(
    warehouse: Warehouse, staged_df: DataFrame, names: Sequence[str] = tuple(MARTS)
) -> list[PendingWrite]:
    """Write the named marts in full without publishing them. Dated marts are partitioned by month."""
    builders = {name: MARTS[name] for name in names}
    if len(builders) > 1:
        # Parsing dominates the cost of a mart, so materialize the parsed input once for all marts.
        staged_df = materialize(staged_df.select(*MART_INPUTS), "staged")

    def draft(name: str) -> PendingWrite:
        mart_df = builders[name](staged_df)
        has_date_column = "created_date" in mart_df.columns
        return warehouse.draft(
            mart_df, warehouse.mart_table(name), name, monthly=has_date_column
        )

    return run_concurrently(warehouse.spark, draft, builders)


def build_marts(
    warehouse: Warehouse,
    raw_table: str | None = None,
    names: Sequence[str] = tuple(MARTS),
) -> dict[str, DataFrame]:
    """Publish the staging view, overwrite the named marts together and return the stored tables."""
    pending_writes = draft_marts(
        warehouse, publish_staging(warehouse, raw_table), names
    )
    warehouse.publish(*pending_writes)
    for draft in pending_writes:
        log.info("stored %d rows in %s", draft.row_count, draft.table)
    return {name: warehouse.read(warehouse.mart_table(name)) for name in names}


def compute_mart_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and summed count columns. The sums should match across marts."""
    agg_exprs = [F.count("*").alias("row_count"), *sum_columns(COUNTS)]
    return tagged_union(
        {name: df.agg(*agg_exprs) for name, df in marts.items()}, "model_name"
    )


def check_quality(warehouse: Warehouse, raw_table: str | None = None) -> QualityResult:
    """Run all data quality assertions on the stored tables and write the report alongside the marts."""
    raw_df = warehouse.read(raw_table or warehouse.raw_table)
    staged_df = ensure_staging(warehouse, raw_table)
    marts = {name: warehouse.read(warehouse.mart_table(name)) for name in MARTS}

    report_table = warehouse.mart_table("quality_report")
    report_df, observation = observe_metrics(
        assertions.build_quality_report(raw_df, staged_df, marts),
        failed=F.count_if(~F.col("passed")),
    )
    assertion_count = warehouse.write(report_df, report_table)
    result = QualityResult(warehouse.read(report_table), observation.get["failed"])
    log.info("%d of %d assertions failed", result.failed_assertions, assertion_count)
    return result
