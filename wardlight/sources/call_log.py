"""Reconstruct extract runs by replaying the API response log.

A run starts at offset 0 and requests each page under the same retry policy as the live source. A
full page advances the offset by its record count, and a partial or empty page completes the run.
Log entries that the replay never reaches are ignored.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.json_text import parse_records, record_count
from wardlight.functions.times import format_utc_timestamp
from wardlight.operators.graphs import traverse_chains
from wardlight.schema import SOURCE_SCHEMA
from wardlight.scratch import materialize
from wardlight.sources.api import RETRY_STATUSES, RETRY_BACKOFF_SECONDS

_ATTEMPTS = range(1, len(RETRY_BACKOFF_SECONDS) + 1)


def _is_retryable(attempt: Column) -> Column:
    return attempt.http_status.isNull() | attempt.http_status.isin(*RETRY_STATUSES)


def _last_reached_attempt(attempts: Sequence[Column]) -> Column:
    """Return the last of a page's ordered attempts a run reaches; null if the first is missing."""
    first, *remaining = attempts
    if not remaining:
        return first
    should_retry = first.isNotNull() & _is_retryable(first)
    return F.coalesce(F.when(should_retry, _last_reached_attempt(remaining)), first)


def _page_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome at each logged offset, shuffling record counts rather than bodies."""
    attempt = F.struct("response_id", "attempt", "http_status", "page_limit", "records")
    deduped_attempts = [
        F.min(F.when(F.col("attempt") == number, attempt)) for number in _ATTEMPTS
    ]
    last = F.col("last")
    outcome = (
        F.when(_is_retryable(last) & (last.attempt == _ATTEMPTS[-1]), "gave_up")
        .when(_is_retryable(last), "stopped")
        .when(last.http_status != 200, "refused")
        .when(last.records.isNull(), "bad_body")
        .when((last.records == 0) | (last.records < last.page_limit), "complete")
        .otherwise("full_page")
    )
    return (
        responses.withColumn(
            "records", F.when(F.col("http_status") == 200, record_count("body"))
        )
        .groupBy("extract_id", "page_offset")
        .agg(_last_reached_attempt(deduped_attempts).alias("last"))
        .select(
            "extract_id",
            "page_offset",
            (last.attempt - 1).alias("retries"),
            "last.response_id",
            "last.records",
            outcome.alias("outcome"),
        )
    )


def replay_runs(responses: DataFrame) -> DataFrame:
    """Return the `outcome`, `retries`, `records` and response ID for each offset a run reaches."""
    pages = materialize(_page_outcomes(responses), "pages")
    start_nodes = pages.selectExpr("extract_id AS chain", "0L AS node").distinct()
    edges = pages.filter("outcome = 'full_page'").selectExpr(
        "extract_id AS chain", "page_offset AS node", "page_offset + records AS next"
    )
    reached_offsets = traverse_chains(start_nodes, edges).toDF(
        "extract_id", "page_offset"
    )
    run_pages = reached_offsets.join(pages, ["extract_id", "page_offset"], "left")
    return run_pages.fillna({"outcome": "stopped", "retries": 0})


def audit_runs(run_pages: DataFrame) -> DataFrame:
    """Summarize `replay_runs` output per run: outcome, counts, backoff time and resume offset."""
    cumulative_backoff = ", ".join(map(str, accumulate(RETRY_BACKOFF_SECONDS)))
    final_outcome = "max_by(outcome, page_offset)"
    return run_pages.groupBy("extract_id").agg(
        F.expr(f"{final_outcome} AS outcome"),
        F.count("records").alias("page_count"),
        F.expr("coalesce(sum(records), 0) AS record_count"),
        F.sum("retries").alias("retry_count"),
        F.expr(f"sum(array({cumulative_backoff})[retries]) AS wait_seconds"),
        F.expr(
            f"IF({final_outcome} = 'complete', NULL, max(page_offset)) AS resume_offset"
        ),
    )


def completed_runs(run_pages: DataFrame) -> DataFrame:
    """Return the `extract_id` of each run in `replay_runs` output that fetched its last page."""
    return run_pages.filter("outcome = 'complete'").select("extract_id")


def day_coverage(responses: DataFrame, run_pages: DataFrame) -> DataFrame:
    """Count total and completed runs covering each day, from the first requested day to the last.

    A day with no completed run must be extracted again; one with several will be loaded twice.
    The global window sorts only the days on which the counts change, so the calendar bounds its
    size. The intervals between them are split into years and repartitioned before exploding to days.
    """
    daily_deltas = (
        responses.groupBy("extract_id")
        .agg(F.min("start_date").alias("first"), F.max("end_date").alias("end"))
        .filter("first < end")
        .join(
            completed_runs(run_pages).withColumn("completed", F.lit(1)),
            "extract_id",
            "left",
        )
        .fillna({"completed": 0})
        .selectExpr("completed", "stack(2, first, 1, end, -1) AS (day, change)")
        .groupBy("day")
        .agg(
            F.expr("sum(change) AS runs"),
            F.expr("sum(change * completed) AS completed"),
        )
    )
    day_window = Window.orderBy("day")
    intervals = daily_deltas.select(
        F.unix_date("day").alias("first"),
        (F.unix_date(F.lead("day").over(day_window)) - 1).alias("last"),
        F.sum("runs").over(day_window).alias("run_count"),
        F.sum("completed").over(day_window).alias("completed_count"),
    )
    return (
        intervals.withColumn("first", F.expr("explode(sequence(first, last, 366))"))
        .repartition(responses.sparkSession.sparkContext.defaultParallelism, "first")
        .withColumn("day", F.expr("explode(sequence(first, least(first + 365, last)))"))
        .selectExpr(
            "date_from_unix_date(day) AS calendar_date", "run_count", "completed_count"
        )
    )


def completed_records(responses: DataFrame, run_pages: DataFrame) -> DataFrame:
    """Return the records of completed runs as raw rows, numbered from 1 within each run."""
    response_ids = run_pages.join(
        completed_runs(run_pages), "extract_id", "left_semi"
    ).select("response_id")
    records = responses.join(response_ids, "response_id", "left_semi").select(
        "extract_id",
        "page_offset",
        format_utc_timestamp("fetched_at").alias("ingested_at"),
        F.posexplode(parse_records("body", SOURCE_SCHEMA)).alias("place", "record"),
    )
    # An offset is the number of records before its page, so numbering needs no window.
    return records.selectExpr(
        "extract_id", "page_offset + place + 1 AS record_no", "record.*", "ingested_at"
    )
