"""Extract requests from a table, the live API or a call log to NDJSON."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.counting import union_all
from wardlight.operators.extraction import (
    DateRange,
    cap_rows,
    filter_by_created_date,
    narrow_range_to_cap,
    select_source_columns,
    with_ingested_at,
    created_date_in_range,
)
from wardlight.scratch import materialize, materialize_with_metrics
from wardlight.sources import call_log
from wardlight.sources.api import RequestApiDataSource, read_api
from wardlight.sources.ndjson import (
    EXTRACT_SUFFIX,
    to_json_line,
    write_extract,
    write_extracts,
)
from wardlight.sources.run_extracts import write_runs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """Metadata for a written extract. `cut_short` is true if the row cap truncated it."""

    path: str
    rows_written: int
    cut_short: bool = False


@dataclass(frozen=True)
class PublishedRuns:
    """The records written for a call log's completed runs, and the replayed steps of all runs."""

    records: DataFrame
    rows_written: int
    steps: DataFrame


def _default_name(date_range: DateRange) -> str:
    return f"requests_{date_range.start}_to_{date_range.end}{EXTRACT_SUFFIX}"


def _publish(
    df: DataFrame, date_range: DateRange, folder: str, name: str | None, cut_short: bool
) -> Extract:
    name = name or _default_name(date_range)
    path = f"{folder.rstrip('/')}/{name.removesuffix(EXTRACT_SUFFIX)}{EXTRACT_SUFFIX}"
    # Single-range extracts are read by people and other tools, so leave them uncompressed.
    extract = Extract(path, write_extract(df, path, compressed=False), cut_short)
    log.info("wrote %d rows to %s", extract.rows_written, path)
    if cut_short:
        log.warning(
            "the cap was reached, so the extract lacks the later rows of its range"
        )
    return extract


def extract_window(
    source: DataFrame,
    date_range: DateRange,
    folder: str,
    cap: int = 0,
    at: datetime | None = None,
    name: str | None = None,
) -> Extract:
    """Write requests created in `date_range` to one extract in `folder`, with ingestion time `at`.

    `cap` limits the output to the earliest rows; 0 means no limit. The extract is named after the
    date range unless `name` is given, and a rerun overwrites it.
    """
    scan_range, available_count = (
        narrow_range_to_cap(source, date_range, cap) if cap > 0 else (date_range, 0)
    )
    df = cap_rows(
        filter_by_created_date(select_source_columns(source), scan_range), cap
    )
    return _publish(
        with_ingested_at(df, at),
        date_range,
        folder,
        name,
        cut_short=available_count > cap,
    )


def extract_windows(
    source: DataFrame,
    windows: Sequence[DateRange],
    folder: str,
    at: datetime | None = None,
) -> list[Extract]:
    """Write one extract per date range in a single source scan. The ranges must not overlap."""
    names = [_default_name(window) for window in windows]
    full_range = DateRange(
        min(window.start for window in windows), max(window.end for window in windows)
    )
    file_name = F.coalesce(
        *(
            F.when(created_date_in_range(window), name)
            for window, name in zip(windows, names)
        )
    )
    df = with_ingested_at(
        filter_by_created_date(select_source_columns(source), full_range), at
    )
    matched_df = df.withColumn("file_name", file_name).filter("file_name IS NOT NULL")
    return [
        Extract(*written)
        for written in write_extracts(matched_df, folder, names).items()
    ]


def extract_from_api(
    spark: SparkSession,
    endpoint: str,
    date_range: DateRange,
    folder: str,
    cap: int = 0,
    page_size: int = 1000,
    token: str | None = None,
    name: str | None = None,
    source: type[RequestApiDataSource] = RequestApiDataSource,
) -> Extract:
    """Write an extract like `extract_window`, reading from the live API.

    All data is fetched before writing, so a failed run leaves the previous extract intact.
    """
    # With a cap, fetch batches of 1, 2, 4, ... days until it is exceeded. Each day has its own tasks.
    batches, row_count = [], 0
    start = date_range.start
    batch_days = 1 if cap else (date_range.end - date_range.start).days
    while start < date_range.end and not 0 < cap < row_count:
        batch_range = DateRange(
            start, start + min(timedelta(batch_days), date_range.end - start)
        )
        fetch_limit = cap - row_count + 1 if cap > 0 else cap
        api_df = read_api(
            spark,
            endpoint,
            batch_range,
            page_size,
            token,
            period_cap=fetch_limit,
            source=source,
        )
        batch_df, metrics = materialize_with_metrics(api_df, "fetched")
        batches.append(batch_df)
        start = batch_range.end
        batch_days = 2 * batch_days
        row_count = row_count + metrics["rows"]
    return _publish(
        cap_rows(union_all(batches), cap), date_range, folder, name, 0 < cap < row_count
    )


def extract_logged_runs(responses: DataFrame, folder: str) -> PublishedRuns:
    """Write each completed run of a call log as the extract `<folder>/extract_id=<id>`.

    Incomplete runs are skipped. A rerun overwrites the extracts of its completed runs and leaves
    all other extracts unchanged.
    """
    steps = materialize(call_log.replay_runs(responses), "steps")
    records, metrics = materialize_with_metrics(
        call_log.completed_records(responses, steps), "records"
    )
    # Write one blank line for each empty run so its extract is still created or overwritten.
    empty_runs = call_log.completed_runs(
        steps.filter("page_offset = 0 AND records = 0")
    )
    lines = records.select(
        "extract_id", "record_no", to_json_line().alias("line")
    ).unionByName(empty_runs.withColumn("line", F.lit("")), allowMissingColumns=True)
    write_runs(lines, folder)
    log.info("wrote %d rows to %s", metrics["rows"], folder)
    return PublishedRuns(records, metrics["rows"], steps)
