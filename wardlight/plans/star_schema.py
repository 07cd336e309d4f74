"""A daily fact table with conformed dimensions, so all report pages can share one set of slicers.

Surrogate keys are stable, so saved slicers select the same members after every refresh.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.operators.counting import count_by, tagged_union, union_all
from wardlight.operators.marts import GEOGRAPHY_LABELS, with_created_date
from wardlight.operators.measures import request_counts, sum_columns
from wardlight.operators.ordering import with_position
from wardlight.operators.skew import broadcast_if_small
from wardlight.operators.staging import stage_requests, normalize_labels
from wardlight.plans.merging import CurrentRequests
from wardlight.scratch import materialize
from wardlight.sources.stores import NO_BATCH
from wardlight.sources.warehouse import PendingWrite, Warehouse

DIMENSIONS = {
    "geography": ["borough", "council_district", "community_board"],
    "agency": ["agency", "agency_name"],
    "complaint": ["complaint_type"],
}
FACT_COUNTS = ["request_count", "open_request_count"]


def find_foreign_key_violations(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (dimension, member_id, members) for foreign keys without exactly one match."""
    match_counts = {
        name: fact_df.selectExpr(f"{name}_id AS member_id")
        .distinct()
        .join(count_by(dim_df, ["member_id"], "members"), "member_id", "left")
        for name, dim_df in dimensions.items()
    }
    return (
        tagged_union(match_counts, "dimension")
        .fillna({"members": 0})
        .filter("members != 1")
    )


def _year_month(date_col: str) -> Column:
    return F.expr(f"left(string({date_col}), 7)")


def _in_month_range(date_col: str, first_month: str, last_month: str) -> Column:
    """Build an inclusive month range filter that supports predicate pushdown."""
    first, last = (
        F.lit(f"{month}-01").cast("date") for month in (first_month, last_month)
    )
    return F.col(date_col).between(first, F.last_day(last))


class StarSchema:
    """Maintains `dim_<name>` and `fact_daily_requests` in the marts layer from current requests.

    The requests are stored in `folder`. All four tables are published atomically, and a load
    rewrites only the monthly fact partitions that contain changed requests.
    """

    def __init__(self, warehouse: Warehouse, folder: str) -> None:
        self._warehouse = warehouse
        self._requests = CurrentRequests(warehouse.spark, folder, GEOGRAPHY_LABELS)
        self.fact_table = warehouse.mart_table("fact_daily_requests")
        self.dimension_tables = {
            name: warehouse.mart_table(f"dim_{name}") for name in DIMENSIONS
        }

    def load(self, raw_df: DataFrame, batch_id: int) -> None:
        """Merge and publish a raw batch. Batch IDs must increase; replaying a batch is a no-op."""
        # An interrupted run may have merged a batch without assigning its surrogate keys.
        self._catch_up()
        if not self._is_published(batch_id):
            self._requests.merge(raw_df, batch_id)
            self._catch_up()

    def _is_published(self, batch_id: int) -> bool:
        return f"load-{batch_id}" in self._warehouse.parts(
            self.dimension_tables["agency"]
        )

    def _extend(
        self, name: str, counts_df: DataFrame, batch_id: int
    ) -> tuple[PendingWrite, DataFrame]:
        """Return a pending write of new members, keyed in label order, and the full dimension."""
        labels = DIMENSIONS[name]
        table = self.dimension_tables[name]
        existing_df = counts_df.limit(0).selectExpr(
            "0L AS member_id", *labels, "0 AS first_load"
        )
        if self._warehouse.exists(table):
            existing_df = self._warehouse.snapshot(table)
        new_df = (
            counts_df.select(*labels).distinct().join(existing_df, labels, "left_anti")
        )
        numbered_df, _ = with_position(new_df, list(map(F.col, labels)))
        members_df = numbered_df.selectExpr(
            f"position + {existing_df.count() + 1}L AS member_id",
            *labels,
            f"{batch_id} AS first_load",
        )
        pending_write = self._warehouse.draft(
            members_df, table, part=f"load-{batch_id}"
        )
        return pending_write, existing_df.unionByName(pending_write.rows)

    def _stale_months(self) -> list[str] | None:
        """Return the months (YYYY-MM) changed by the last merge, or None without a fact table."""
        if not self._warehouse.exists(self.fact_table):
            return None
        months_df = (
            self._requests.changed_days().select(_year_month("created_date")).distinct()
        )
        return sorted(month for (month,) in months_df.collect())

    def _cells(self, months: list[str] | None) -> DataFrame:
        """Count current requests by day and labels for the given months, or all months if None."""
        requests_df = self._requests.table.read()
        if months is not None:
            in_range = (
                _in_month_range("created_day", months[0], months[-1])
                if months
                else F.lit(False)
            )
            requests_df = requests_df.filter(
                in_range & _year_month("created_day").isin(months)
            )
        staged_df = stage_requests(requests_df.select(*self._requests.columns))
        grouped = normalize_labels(
            with_created_date(staged_df), *GEOGRAPHY_LABELS
        ).groupBy("created_date", *GEOGRAPHY_LABELS)
        counts_df = grouped.agg(*request_counts(FACT_COUNTS))
        return materialize(counts_df.sortWithinPartitions("created_date"), "cells")

    def _draft_facts(
        self, fact_df: DataFrame, months: list[str] | None
    ) -> list[PendingWrite]:
        if months is None:
            return [self._warehouse.draft(fact_df, self.fact_table, monthly=True)]

        def draft_partition(month: str) -> PendingWrite:
            month_df = fact_df.filter(
                _in_month_range("created_date", month, month)
            ).hint("rebalance")
            return self._warehouse.draft(
                month_df, self.fact_table, part=month, monthly=True
            )

        return run_concurrently(self._warehouse.spark, draft_partition, months)

    def _catch_up(self) -> None:
        batch_id = self._requests.table.last_batch()
        if batch_id == NO_BATCH or self._is_published(batch_id):
            return
        months = self._stale_months()
        fact_df = counts_df = self._cells(months)
        dim_updates = run_concurrently(
            self._warehouse.spark,
            lambda name: self._extend(name, counts_df, batch_id),
            DIMENSIONS,
        )
        dimensions = {
            name: dim_df for name, (_, dim_df) in zip(DIMENSIONS, dim_updates)
        }
        for name, labels in DIMENSIONS.items():
            lookup_df = dimensions[name].selectExpr(*labels, f"member_id AS {name}_id")
            fact_df = fact_df.join(broadcast_if_small(lookup_df), labels, "left")
        fact_df = fact_df.select(
            "created_date", *(f"{name}_id" for name in DIMENSIONS), *FACT_COUNTS
        )
        fact_writes = self._draft_facts(fact_df, months)
        written_df = union_all(
            [fact_df.limit(0), *(write.rows for write in fact_writes)]
        )
        if violation := find_foreign_key_violations(written_df, dimensions).first():
            raise ValueError(
                f"load {batch_id} is not published, because of the fact id {violation}"
            )
        self._warehouse.publish(*fact_writes, *(write for write, _ in dim_updates))

    def member_totals(self) -> DataFrame:
        """Return request counts for every dimension member, with 0 for unreferenced members."""
        fact_df = self._warehouse.read(self.fact_table)
        totals = {}
        for name, dim_cols in DIMENSIONS.items():
            counts_df = fact_df.groupBy(F.col(f"{name}_id").alias("member_id")).agg(
                *sum_columns(FACT_COUNTS)
            )
            labels = (
                c if c in dim_cols else f"string(NULL) AS {c}" for c in GEOGRAPHY_LABELS
            )
            totals[name] = (
                self._warehouse.read(self.dimension_tables[name])
                .join(counts_df, "member_id", "left")
                .selectExpr("member_id", *labels, "first_load", *FACT_COUNTS)
            )
        return tagged_union(totals, "dimension").fillna(0, FACT_COUNTS)
