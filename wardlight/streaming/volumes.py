"""Streaming aggregations: the daily borough mart, hourly volume and surge alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.times import hour_bucket, month_bucket
from wardlight.operators.counting import count_by, sum_counts
from wardlight.operators.marts import daily_borough
from wardlight.operators.staging import (
    filter_valid_created_time,
    stage_requests,
    normalize_labels,
)
from wardlight.operators.versions import filter_keyed_rows
from wardlight.plans.merging import daily_borough_table
from wardlight.sources.stores import PartitionedTable
from wardlight.streaming.job import StreamJob, deduplicate_stream


def _count_by_hour(staged_df: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    return count_by(
        staged_df, [hour_bucket("created_datetime").alias("created_hour"), *labels]
    )


def _merge_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    keys = [name for name in counts.columns if name != "request_count"]
    return sum_counts(stored.unionByName(counts), keys, ["request_count"])


def _upsert_groups(mart: DataFrame, changed: DataFrame) -> DataFrame:
    join_condition = [
        mart[key].eqNullSafe(changed[key]) for key in ("created_date", "borough")
    ]
    return mart.join(changed, join_condition, "left_anti").unionByName(changed)


class DailyBorough(StreamJob):
    """Incrementally updates the daily borough mart to match a full rebuild of all rows read so far.

    The state for each day and borough holds its counts and a histogram of durations in hours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._mart = daily_borough_table(spark, f"{self.folder}/mart_daily_borough")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return daily_borough(stage_requests(stream_df))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self._mart.merge(self._hold(batch_df), _upsert_groups, batch)

    def read(self) -> DataFrame:
        return self._mart.read()


class HourlyVolume(StreamJob):
    """Counts requests per creation hour, deduplicated by key and creation time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = PartitionedTable(
            spark,
            f"{self.folder}/hourly_volume",
            "created_hour TIMESTAMP_NTZ, request_count BIGINT",
            month_bucket("created_hour"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = filter_valid_created_time(
            stage_requests(filter_keyed_rows(stream_df))
        )
        return deduplicate_stream(requests_df, ["unique_key", "created_datetime"])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self._counts.merge(self._hold(_count_by_hour(batch_df)), _merge_counts, batch)

    def read(self) -> DataFrame:
        return self._counts.read()


class SurgeAlerts(StreamJob):
    """Flags sliding windows in which one complaint type is the majority of a borough's requests.

    A window starts on every hour. Alerts are recomputed from the stored hourly counts for the
    months affected by a batch, which also retracts alerts invalidated by late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_hours: int = 6,
        min_requests: int = 5,
    ) -> None:
        if not 1 <= window_hours <= 28 * 24:
            raise ValueError("a window must last from one hour to four weeks")
        super().__init__(spark, folder)
        self.window_hours = window_hours
        self.min_requests = min_requests
        count_schema = "borough STRING, complaint_type STRING, request_count BIGINT"
        self._counts = PartitionedTable(
            spark,
            f"{self.folder}/hourly_counts",
            f"created_hour TIMESTAMP_NTZ, {count_schema}",
            month_bucket("created_hour"),
        )
        self._alerts = PartitionedTable(
            spark,
            f"{self.folder}/alerts",
            f"window_start TIMESTAMP_NTZ, {count_schema}, borough_count BIGINT",
            month_bucket("window_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = normalize_labels(
            filter_valid_created_time(stage_requests(stream_df)),
            "borough",
            "complaint_type",
        )
        return requests_df.select("created_datetime", "borough", "complaint_type")

    def _in_windows(self, counts: DataFrame) -> DataFrame:
        exploded_df = counts.selectExpr(
            "*", f"explode(sequence(0, {self.window_hours - 1})) AS age"
        )
        return exploded_df.selectExpr(
            "*", "created_hour - make_dt_interval(0, age) AS window_start"
        )

    def _surges(self, counts: DataFrame) -> DataFrame:
        keys = ["window_start", "borough"]
        window_counts_df = sum_counts(
            self._in_windows(counts), [*keys, "complaint_type"], ["request_count"]
        )
        borough_total = F.sum("request_count").over(Window.partitionBy(*keys))
        return window_counts_df.withColumn("borough_count", borough_total).filter(
            f"request_count >= {self.min_requests} AND 2 * request_count > borough_count"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        counts_df = self._hold(_count_by_hour(batch_df, ["borough", "complaint_type"]))
        self._counts.merge(counts_df, _merge_counts, batch)
        window_starts_df = self._in_windows(counts_df).select("window_start")
        months = self._alerts.parts_of(window_starts_df)
        # Also read the next month, since a window can span a month boundary.
        next_month = F.add_months(month_bucket("window_start"), 1)
        following_months = self._counts.parts_of(
            window_starts_df.select(next_month.alias("created_hour"))
        )
        surges_df = self._surges(self._counts.read(months | following_months))
        alerts_df = surges_df.filter(
            month_bucket("window_start").cast("string").isin(list(months))
        )
        self._alerts.replace(months, alerts_df, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()
