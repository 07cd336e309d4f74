"""Monthly backfill of the extracts, raw table and geography mart over a long date range."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.times import (
    add_months,
    month_bucket,
    month_starts,
    parse_datetime,
)
from wardlight.operators.extraction import DateRange, filter_by_created_date
from wardlight.operators.marts import daily_geography
from wardlight.operators.staging import stage_requests
from wardlight.plans.extract import Extract, extract_windows
from wardlight.scratch import observe_metrics
from wardlight.sources.ndjson import scan_extract
from wardlight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PART_PREFIX = "month-"
_MART = "mart_daily_geography"


def _expand_to_full_months(first_month: date, last_month: date) -> DateRange:
    return DateRange(add_months(first_month, 0), add_months(last_month, 1))


class Backfill:
    """Backfills a warehouse's raw table, one load per month, and keeps its geography mart in sync.

    A single source scan writes one extract per month to `extracts`. Once its row counts reconcile,
    each month atomically replaces its partition of both tables. Months can therefore run
    concurrently, an interruption leaves no partial month, and a restart loads only missing months.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        extracts: str,
        table: str | None = None,
        months_at_once: int = 6,
    ) -> None:
        self.warehouse = warehouse
        self.extracts = extracts.rstrip("/")
        self.table = table or warehouse.raw_table
        self.months_at_once = months_at_once

    def is_done(self, month: date) -> bool:
        """Return whether the raw table has the month's backfill partition."""
        return PART_PREFIX + month.isoformat()[:7] in self.warehouse.parts(self.table)

    def run(
        self,
        source: DataFrame,
        first_month: date,
        last_month: date,
        ingested_at: datetime | None = None,
    ) -> dict[date, int]:
        """Load the missing months in the inclusive range and return the row count of each."""
        pending = [
            month
            for month in month_starts(first_month, last_month)
            if not self.is_done(month)
        ]
        return self.refresh(source, pending, ingested_at) if pending else {}

    def refresh(
        self,
        source: DataFrame,
        months: Sequence[date],
        ingested_at: datetime | None = None,
    ) -> dict[date, int]:
        """Overwrite `months`, given as month start dates, even if they are already loaded."""
        if len(set(months)) < len(months) or any(month.day != 1 for month in months):
            raise ValueError("each month must be given once, by its first day")
        windows = [_expand_to_full_months(month, month) for month in months]
        extracts = dict(
            zip(months, extract_windows(source, windows, self.extracts, ingested_at))
        )
        other_loads_df = self._other_loads()
        run_concurrently(
            self.warehouse.spark,
            lambda month: self._load(month, extracts[month], other_loads_df),
            months,
            self.months_at_once,
        )
        return {month: extract.rows_written for month, extract in extracts.items()}

    def _other_loads(self) -> DataFrame | None:
        """Return the raw rows from non-backfill loads, if any. These also feed the mart."""
        parts = [
            part for part in self.warehouse.parts(self.table) if PART_PREFIX not in part
        ]
        return self.warehouse.snapshot(self.table, parts) if parts else None

    def _load(
        self, month: date, extract: Extract, other_loads_df: DataFrame | None
    ) -> None:
        warehouse = self.warehouse
        year_month = month.isoformat()[:7]
        extract_df = scan_extract(warehouse.spark, extract.path)
        raw_write = warehouse.draft(
            extract_df, self.table, "raw", PART_PREFIX + year_month
        )
        raw_df, other_count = raw_write.rows, 0
        if other_loads_df is not None:
            same_month_df = filter_by_created_date(
                other_loads_df, _expand_to_full_months(month, month)
            )
            raw_df = raw_df.unionByName(same_month_df)
            other_count = same_month_df.count()
        mart_df, observation = observe_metrics(
            daily_geography(stage_requests(raw_df)),
            requests=F.zeroifnull(F.sum("request_count")),
        )
        mart_write = warehouse.draft(
            mart_df, warehouse.mart_table(_MART), _MART, year_month, monthly=True
        )

        counts = (
            extract.rows_written,
            raw_write.row_count,
            observation.get["requests"] - other_count,
        )
        if len(set(counts)) > 1:
            raise RuntimeError(
                f"extract, raw table and mart disagree on {year_month}: {counts}"
            )
        warehouse.publish(raw_write, mart_write)
        log.info("refreshed %s with %d rows", year_month, extract.rows_written)

    def summary(self, first_month: date, last_month: date) -> DataFrame:
        """Return the raw table and mart counts for each month in the inclusive range."""
        warehouse = self.warehouse
        raw_counts = (
            filter_by_created_date(
                warehouse.read(self.table),
                _expand_to_full_months(first_month, last_month),
            )
            .groupBy(
                F.trunc(parse_datetime("created_date").cast("date"), "month").alias(
                    "month"
                )
            )
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_distinct("unique_key").alias("distinct_unique_keys"),
            )
        )
        mart_counts = (
            warehouse.read(warehouse.mart_table(_MART))
            .groupBy(month_bucket("created_date").alias("month"))
            .agg(
                F.expr("count(*) mart_rows"),
                F.expr("sum(request_count) mart_request_count"),
            )
        )
        months_df = warehouse.spark.tvf.explode(
            F.lit(month_starts(first_month, last_month))
        ).toDF("month")
        return (
            months_df.join(raw_counts, "month", "left")
            .join(mart_counts, "month", "left")
            .fillna(0)
            .withColumnRenamed("month", "month_start")
        )
