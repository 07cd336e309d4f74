"""Incrementally merged tables that accept out-of-order and duplicate updates.

The caller assigns increasing batch IDs. Replaying a batch under the same ID is a no-op, so an
interrupted merge can be retried. A merge writes only the rows for the keys in its batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import month_bucket, parse_datetime
from wardlight.operators import history, marts
from wardlight.operators.measures import CLOSURE_RATES, CLOSURE_TIMES, COUNTS
from wardlight.operators.skew import broadcast_if_small, materialize_with_size
from wardlight.operators.staging import stage_requests
from wardlight.operators.versions import (
    get_ordering_columns,
    filter_keyed_rows,
    filter_unkeyed_rows,
)
from wardlight.schema import RAW_COLUMNS, RAW_SCHEMA
from wardlight.sources.stores import AppendedTable, KeyedTable, PartitionedTable


def _string_columns_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} STRING" for name in columns)


def daily_borough_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the daily borough mart table, partitioned so individual months can be overwritten."""
    count_fields = (f"{name} BIGINT" for name in COUNTS)
    metric_fields = (f"{name} DOUBLE" for name in (*CLOSURE_TIMES, *CLOSURE_RATES))
    schema = ", ".join(
        ["created_date DATE", "borough STRING", *count_fields, *metric_fields]
    )
    return PartitionedTable(spark, folder, schema, month_bucket("created_date"))


class CurrentRequests:
    """Stores the latest version of each request. Stale or duplicate rows never replace newer ones."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = RAW_COLUMNS
    ) -> None:
        """Set up a table with at least `columns`, which must not change once the table exists."""
        self._order = get_ordering_columns(columns)
        self.columns = [
            name for name in RAW_COLUMNS if name in ("unique_key", *self._order)
        ]
        # Each row records its last merge action so downstream tables can refresh incrementally.
        schema = (
            f"{_string_columns_ddl(self.columns)}, update_count BIGINT, "
            "merge_batch BIGINT, merge_action STRING, created_day DATE, earlier_day DATE"
        )
        self.table = KeyedTable(spark, f"{folder}/requests", schema)
        self._unkeyed = AppendedTable(spark, f"{folder}/unkeyed", RAW_SCHEMA)

    def merge(self, raw_df: DataFrame, batch: int) -> None:
        """Upsert raw rows and store blank-key rows separately, unless the batch is already merged."""
        if not self.table.has_batch(batch):
            self._unkeyed.append(filter_unkeyed_rows(raw_df), batch)
            incoming_df = filter_keyed_rows(raw_df)
            self.table.replace(
                self._merged(self.table.matching(incoming_df), incoming_df, batch),
                batch,
            )

    def _merged(
        self, existing_df: DataFrame, incoming_df: DataFrame, batch: int
    ) -> DataFrame:
        target_df = existing_df.selectExpr(
            *self.columns, "update_count", "created_day", "true AS stored"
        )
        source_df = incoming_df.selectExpr(
            *self.columns, "1L AS update_count", "false AS stored"
        )
        latest_df = (
            target_df.unionByName(source_df, allowMissingColumns=True)
            .groupBy("unique_key")
            .agg(
                # `stored` is the final tiebreaker, so a duplicate of the stored row is not an update.
                F.max(F.struct(*self._order, "stored")).alias("newest"),
                F.sum("update_count").alias("update_count"),
                F.max("stored").alias("known"),
                F.max("created_day").alias("earlier_day"),
            )
        )
        action = F.expr(
            "IF(known, IF(newest.stored, 'unchanged', 'updated'), 'inserted')"
        )
        return latest_df.select(
            "unique_key",
            *(f"newest.{name}" for name in self.columns[1:]),
            "update_count",
            F.lit(batch).cast("long").alias("merge_batch"),
            action.alias("merge_action"),
            parse_datetime("newest.created_date").cast("date").alias("created_day"),
            "earlier_day",
        )

    def read(self) -> DataFrame:
        """Return the current rows with `update_count`, the number of rows merged for each key."""
        return self.table.read().select(*self.columns, "update_count")

    def last_merge(self) -> DataFrame:
        """Return the current rows with the `merge_action` applied to each by the latest merge."""
        action = (
            f"IF(merge_batch = {self.table.last_batch()}, merge_action, 'unchanged')"
        )
        return self.table.read().selectExpr(*self.columns, f"{action} AS merge_action")

    def changed_days(self) -> DataFrame:
        """Return the distinct old and new creation dates of requests changed by the latest merge."""
        return (
            self.table.last_rows()
            .filter("merge_action != 'unchanged'")
            .selectExpr("explode(array(created_day, earlier_day)) AS created_date")
            .dropna()
            .distinct()
        )

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from merges because their key is blank."""
        return self._unkeyed.read(up_to=self.table.last_batch())


class IncrementalDailyBorough:
    """Maintains the daily borough mart of current requests, recomputing only the changed days."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.requests = CurrentRequests(spark, folder)
        self.mart = daily_borough_table(spark, f"{folder}/mart_daily_borough")

    def read(self) -> DataFrame:
        """Return the current contents of the mart."""
        return self.mart.read()

    def apply(self, updates: DataFrame, batch: int) -> None:
        """Merge one batch of raw rows and refresh the mart."""
        # An interrupted run may have merged without refreshing, and a new merge would hide its changes.
        self._catch_up()
        self.requests.merge(updates, batch)
        self._catch_up()

    def _catch_up(self) -> None:
        batch = self.requests.table.last_batch()
        if batch <= self.mart.last_batch():
            return
        # Collect dates as strings, since sentinel values such as year 1 do not round-trip as dates.
        date_str = F.col("created_date").cast("string")
        changed_days, metrics = materialize_with_size(
            self.requests.changed_days(),
            "days",
            first=F.min(date_str),
            last=F.max(date_str),
        )
        days_lookup = broadcast_if_small(changed_days, metrics["bytes"])
        affected_requests = (
            self.requests.table.read()
            # The range filter lets the scan skip files outside the changed date range.
            .filter(F.col("created_day").between(metrics["first"], metrics["last"]))
            .join(days_lookup.toDF("created_day"), "created_day", "left_semi")
            .select(*RAW_COLUMNS)
        )
        affected_months = self.mart.parts_of(changed_days)
        unchanged_df = self.mart.read(affected_months).join(
            days_lookup, "created_date", "left_anti"
        )
        recomputed_df = marts.daily_borough(stage_requests(affected_requests))
        self.mart.replace(
            affected_months, unchanged_df.unionByName(recomputed_df), batch
        )


class RequestHistory:
    """Maintains an SCD Type 2 history of each request's versions and their validity periods.

    All observations are also stored, since a late-arriving one can split an existing version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._observed = KeyedTable(
            spark,
            f"{folder}/observations",
            _string_columns_ddl(history.OBSERVED_COLUMNS),
            ["ingested_at"],
        )
        version_ddl = _string_columns_ddl(
            [*history.TRACKED_COLUMNS, "valid_from", "valid_to"]
        )
        schema = f"unique_key STRING, version_no INT, {version_ddl}, is_current BOOLEAN"
        self._history = KeyedTable(spark, f"{folder}/history", schema, ["version_no"])

    def read(self) -> DataFrame:
        """Return the current contents of the history table."""
        return self._history.read()

    def add(self, raw_df: DataFrame, batch: int) -> None:
        """Merge raw rows, including late-arriving ones, and rebuild the affected requests' history."""
        # An interrupted run may have stored observations without updating the history.
        self._catch_up()
        if not self._observed.has_batch(batch):
            incoming_df = filter_keyed_rows(raw_df).select(*history.OBSERVED_COLUMNS)
            existing_df = self._observed.matching(incoming_df)
            self._observed.replace(
                history.deduplicate_observations(existing_df.unionByName(incoming_df)),
                batch,
            )
            self._catch_up()

    def _catch_up(self) -> None:
        batch = self._observed.last_batch()
        if batch > self._history.last_batch():
            self._history.replace(
                history.build_request_history(self._observed.last_rows()), batch
            )
