"""Detect bursts of repeated requests at the same location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import floor_div
from wardlight.functions.times import MICROS_PER_MINUTE, epoch_micros
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_valid_coordinates,
    stage_requests,
    normalize_labels,
)
from wardlight.sources.stores import PartitionedTable
from wardlight.streaming.job import StreamJob

_BURST_KEYS = ("latitude", "longitude", "complaint_type")
_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, complaint_type STRING, "
    "first_created TIMESTAMP_NTZ, last_created TIMESTAMP_NTZ, request_count BIGINT"
)
_CROSS_MONTH_PARTITION = "between_months"


def _merge_intervals(intervals_df: DataFrame, group_col: str) -> DataFrame:
    return (
        intervals_df.groupBy(*_BURST_KEYS, group_col)
        .agg(
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.sum("request_count").alias("request_count"),
        )
        .drop(group_col)
    )


class LocationBursts(StreamJob):
    """Sessionizes requests by location and complaint type using an inactivity gap.

    Every session is stored as an interval with a count, because a late request can extend it or
    merge it with the next. A burst is a session with at least `min_requests` requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 60,
        min_requests: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.min_requests = min_requests
        self._gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
        self._runs = PartitionedTable(
            spark, f"{self.folder}/runs", _SCHEMA, self._partition()
        )
        self._bursts = PartitionedTable(
            spark, f"{self.folder}/bursts", _SCHEMA, self._partition()
        )

    def _months_in_reach(self) -> tuple[Column, Column]:
        earliest = F.col("first_created") - self._gap
        latest = F.col("last_created") + self._gap
        return F.trunc(earliest.cast("date"), "month"), F.trunc(
            latest.cast("date"), "month"
        )

    def _partition(self) -> Column:
        """Return a session's month, or a shared partition if it could extend into another month."""
        start, end = self._months_in_reach()
        return F.when(start == end, start.cast("string")).otherwise(
            _CROSS_MONTH_PARTITION
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = normalize_labels(
            filter_valid_coordinates(
                filter_valid_created_time(stage_requests(stream_df))
            ),
            "complaint_type",
        )
        return requests_df.select(*_BURST_KEYS, "created_datetime")

    def _short_runs(self, requests_df: DataFrame) -> DataFrame:
        """Pre-aggregate requests into gap-sized time buckets to reduce skew from busy locations.

        Requests with the same key and bucket always belong to the same session.
        """
        intervals_df = requests_df.select(
            *_BURST_KEYS,
            F.col("created_datetime").alias("first_created"),
            F.col("created_datetime").alias("last_created"),
            F.lit(1).alias("request_count"),
            epoch_micros("created_datetime").alias("at"),
        )
        time_bucket = floor_div("at", self.gap_minutes * MICROS_PER_MINUTE)
        return _merge_intervals(intervals_df.withColumn("slot", time_bucket), "slot")

    def _merge_runs(self, sessions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_BURST_KEYS).orderBy(
            "first_created", "last_created"
        )
        prev_end = F.max("last_created").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = sessions_df.withColumn(
            "breaks", F.col("first_created") > prev_end + self._gap
        )
        return _merge_intervals(
            flagged_df.withColumn("run", F.count_if("breaks").over(window)), "run"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_df = self._hold(self._short_runs(batch_df))
        month_range = F.sequence(*self._months_in_reach(), F.expr("INTERVAL 1 MONTH"))
        months = (
            new_df.select(F.explode(month_range.cast("array<string>")))
            .distinct()
            .collect()
        )
        partitions = {_CROSS_MONTH_PARTITION, *(month for (month,) in months)}
        sessions_df = self._merge_runs(self._runs.read(partitions).unionByName(new_df))
        self._runs.replace(partitions, sessions_df, batch)
        bursts_df = self._runs.read(partitions).filter(
            F.col("request_count") >= self.min_requests
        )
        self._bursts.replace(partitions, bursts_df, batch)

    def read(self) -> DataFrame:
        return self._bursts.read()
