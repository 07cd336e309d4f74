"""Streaming jobs that track each request's latest version, closure and overdue status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import floor_div
from wardlight.functions.text import is_blank, is_not_blank
from wardlight.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    parse_utc_timestamp,
    time_literal,
)
from wardlight.operators.skew import prepare_lookup
from wardlight.operators.staging import stage_requests, normalize_labels
from wardlight.operators.versions import filter_keyed_rows
from wardlight.plans.merging import CurrentRequests
from wardlight.scratch import materialize, materialize_with_metrics
from wardlight.sources.stores import AppendedTable, KeyedTable, PartitionedTable
from wardlight.streaming.job import StreamJob


class LatestVersions(StreamJob):
    """Maintains each request's latest record and version count from out-of-order updates."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.requests = CurrentRequests(spark, self.folder)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.requests.merge(batch_df, batch)

    def read(self) -> DataFrame:
        return self.requests.read()


def _filter_open_due_between(
    raw_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the open requests due between `start` (inclusive) and `end` (exclusive)."""
    # Filtering on the raw string lets the scan skip files with only earlier due dates.
    candidates_df = raw_df.filter(
        is_blank("closed_date") & (F.col("due_date") >= str(start.date()))
    )
    due = F.col("due_datetime")
    return (
        normalize_labels(stage_requests(candidates_df), "agency", "complaint_type")
        .filter((due >= time_literal(start)) & (due < time_literal(end)))
        .select("unique_key", "agency", "complaint_type", "due_datetime")
    )


class OverdueRequests(StreamJob):
    """Tracks open requests that are overdue as of the watermark, the latest timestamp read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        required_cols = ["closed_date", "agency", "complaint_type", "due_date"]
        self._requests = CurrentRequests(spark, self.folder, required_cols)
        self._clock = PartitionedTable(
            spark,
            f"{self.folder}/clock",
            "before TIMESTAMP_NTZ, now TIMESTAMP_NTZ",
            F.lit("all"),
        )
        # A request that is no longer overdue leaves a tombstone row containing only its key.
        self._overdue = KeyedTable(
            spark,
            f"{self.folder}/overdue",
            "unique_key STRING, agency STRING, complaint_type STRING, due_datetime TIMESTAMP_NTZ",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._requests.columns)

    def _advance_clock(
        self, batch_df: DataFrame, batch: int
    ) -> tuple[datetime, datetime]:
        """Advance the watermark and return its values before and after this batch.

        The watermark is `datetime.min` until a timestamp has been read.
        """
        timestamps_df = batch_df.select(parse_utc_timestamp().alias("stamp"))
        combined_df = self._clock.read().unionByName(
            timestamps_df, allowMissingColumns=True
        )
        watermark_df = combined_df.selectExpr(
            "max(now) AS before", "max(coalesce(stamp, now)) AS now"
        )
        self._clock.replace({"all"}, watermark_df, batch)
        prev_watermark, watermark = self._clock.read().first()
        return prev_watermark or datetime.min, watermark or datetime.min

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self._requests.merge(batch_df, batch)
        prev_watermark, watermark = self._advance_clock(batch_df, batch)
        merged_df = self._requests.table.last_rows().select(*self._requests.columns)
        # Requests with no update in this batch can also become overdue as the watermark advances.
        newly_due_df = _filter_open_due_between(
            self._requests.read(), prev_watermark, watermark
        )
        overdue_df = _filter_open_due_between(
            merged_df, datetime.min, prev_watermark
        ).union(newly_due_df)
        existing_df = self._overdue.matching(merged_df).filter(
            "due_datetime IS NOT NULL"
        )
        deletes_df = existing_df.select("unique_key").join(
            overdue_df, "unique_key", "left_anti"
        )
        self._overdue.replace(
            overdue_df.unionByName(deletes_df, allowMissingColumns=True), batch
        )

    def read(self) -> DataFrame:
        return self._overdue.read().filter("due_datetime IS NOT NULL")


class ClosureEvents(StreamJob):
    """Joins observations of an open request to later observations of it as closed.

    Expects `ClosureEvents.sightings(requests_df, updates_df)` as input. Either side may arrive
    first and observations never expire, so they are stored in a table rather than in join state.
    Each batch's new observations are joined with the stored ones for the same keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_hours: int = 720,
        share_rows: int = 1000,
    ) -> None:
        """Keys with more than `share_rows` open or closed observations are salted across tasks."""
        super().__init__(spark, folder)
        self.share_rows = share_rows
        self.within = within_hours * MICROS_PER_HOUR
        self._seen = AppendedTable(
            spark,
            f"{self.folder}/sightings",
            "unique_key STRING, seen_at TIMESTAMP_NTZ, closed BOOLEAN, at BIGINT",
        )
        self._notices = AppendedTable(
            spark,
            f"{self.folder}/notices",
            "unique_key STRING, seen_open_at TIMESTAMP_NTZ, seen_closed_at TIMESTAMP_NTZ",
        )

    @staticmethod
    def sightings(requests_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Union open requests and closed updates into keyed, timestamped observations."""
        is_closed = is_not_blank("closed_date")
        keyed_df = filter_keyed_rows(
            requests_df.filter(~is_closed).union(updates_df.filter(is_closed))
        )
        observations_df = keyed_df.select(
            "unique_key",
            parse_utc_timestamp().alias("seen_at"),
            is_closed.alias("closed"),
        )
        return observations_df.filter("seen_at IS NOT NULL").withColumn(
            "at", epoch_micros("seen_at")
        )

    def _in_cells(self, observations_df: DataFrame) -> DataFrame:
        """Add the join salt `cell`, replicating a hot key's observations across cells.

        A hot key's open observations are hashed to the rows of a grid and its closed ones to the
        columns. Each open/closed pair then joins in exactly one cell, and every cell stays small.
        """
        axis_filters = {"rows": ~F.col("closed"), "columns": F.col("closed")}
        sizes = (
            F.ceil(F.count_if(cond) / self.share_rows).alias(axis)
            for axis, cond in axis_filters.items()
        )
        grids_df = (
            observations_df.groupBy("unique_key")
            .agg(*sizes)
            .filter("rows > 1 OR columns > 1")
        )
        salt_expr = "pmod(xxhash64(at), IF(closed, columns, rows))"
        cell_expr = (
            f"IF(closed, other * columns + {salt_expr}, {salt_expr} * columns + other)"
        )
        return (
            observations_df.join(
                prepare_lookup(grids_df, "grids"), "unique_key", "left"
            )
            .filter("rows IS NULL OR rows * columns > 0")
            .selectExpr(
                "*",
                "explode_outer(sequence(0, IF(closed, rows, columns) - 1)) AS other",
            )
            .withColumn("cell", F.expr(cell_expr))
            .select(*observations_df.columns, F.zeroifnull("cell").alias("cell"))
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join open observations in `left_df` to later closed ones in `right_df`.

        The join key includes a time bucket to avoid comparing observations that are far apart.
        """
        time_bucket = floor_div("at", self.within)
        open_df = (
            left_df.filter("NOT closed")
            .withColumn("period", time_bucket)
            .alias("first")
        )
        candidate_buckets = F.explode(F.array(time_bucket - 1, time_bucket))
        closed_df = (
            right_df.filter("closed")
            .withColumn("period", candidate_buckets)
            .alias("then")
        )
        return (
            open_df.join(closed_df, ["unique_key", "cell", "period"])
            .filter(f"then.at - first.at BETWEEN 1 AND {self.within}L")
            .selectExpr(
                "unique_key",
                "first.seen_at seen_open_at",
                "then.seen_at seen_closed_at",
            )
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        bound_exprs = {
            "since": F.min("at") - self.within,
            "until": F.max("at") + self.within,
        }
        incoming_df, bounds = materialize_with_metrics(
            batch_df.distinct(), "arrived", **bound_exprs
        )
        # Scan the stored observations once, keeping only the keys present in this batch.
        existing_df = materialize(
            self._seen.read(up_to=batch - 1)
            .filter(F.col("at").between(bounds["since"], bounds["until"]))
            .join(
                prepare_lookup(incoming_df.select("unique_key").distinct(), "keys"),
                "unique_key",
                "semi",
            ),
            "known",
        )
        new_df = self._seen.append(
            incoming_df.join(existing_df, incoming_df.columns, "left_anti"), batch
        )
        tagged_df = existing_df.selectExpr("*", "false AS new").union(
            new_df.selectExpr("*", "true AS new")
        )
        salted_df = self._in_cells(tagged_df)
        new_open_pairs_df = self._pairs(salted_df.filter("new"), salted_df)
        new_closed_pairs_df = self._pairs(
            salted_df.filter("NOT new"), salted_df.filter("new")
        )
        self._notices.append(new_open_pairs_df.union(new_closed_pairs_df), batch)

    def read(self) -> DataFrame:
        return self._notices.read()
