"""Tests for streaming jobs with incremental input, mid-batch failures and restarts."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_matches_sql,
    make_raw_arrow_table,
    raw_table,
    request,
    make_fetch_timestamp,
    stopping_at_note,
    values,
    write_ndjson,
)
from wardlight.queries import ingest, live
from wardlight.queries.duckdb_sql import get_query_sql
from wardlight.sources.ndjson import arriving_lines
from wardlight.sources.tables import SCHEMAS, table_path
from wardlight.streaming.bursts import LocationBursts
from wardlight.streaming.job import arriving_files
from wardlight.streaming.loading import LoadAndStage, StageExtracts
from wardlight.streaming.requests import ClosureEvents, LatestVersions, OverdueRequests
from wardlight.streaming.volumes import DailyBorough, HourlyVolume, SurgeAlerts

REQUESTS = "service_requests"
UPDATES = "request_updates"
INPUT_COMBINERS = {
    HourlyVolume: DataFrame.union,
    ClosureEvents: ClosureEvents.sightings,
}


class LandingFolder:
    """A landing directory that backs a Parquet file stream source."""

    def __init__(self, spark, folder, table=REQUESTS):
        folder.mkdir()
        self.paths = (folder / f"{index}.parquet" for index in count())
        self.stream = arriving_files(spark, str(folder), SCHEMAS[table])

    def deliver(self, table):
        pq.write_table(table, next(self.paths))
        return self.stream

    def send(self, *rows):
        return self.deliver(make_raw_arrow_table(rows))


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "query", "tables", "last_step"),
    [
        (LoadAndStage, live.stream_load_and_stage, ["extract_lines"], 2),
        (DailyBorough, live.stream_daily_borough, [REQUESTS], 1),
        (LatestVersions, live.stream_current_requests, [UPDATES], 2),
        (HourlyVolume, live.stream_hourly_volume, [REQUESTS, UPDATES], 1),
        (SurgeAlerts, live.stream_surge_alerts, [REQUESTS], 2),
        (LocationBursts, live.stream_location_bursts, [REQUESTS], 2),
        (ClosureEvents, live.stream_closure_notices, [REQUESTS, UPDATES], 2),
        (OverdueRequests, live.stream_overdue_requests, [UPDATES], 4),
    ],
)
def test_incremental_results_match_reference_after_restart(
    spark, awkward_dir, tmp_path, job, query, tables, last_step
):
    landing_folders = {
        name: LandingFolder(spark, tmp_path / name, name) for name in tables
    }
    sources = [folder.stream for folder in landing_folders.values()]
    stream_df = INPUT_COMBINERS[job](*sources) if job in INPUT_COMBINERS else sources[0]

    def process_chunk(chunk_index):
        for name, folder in landing_folders.items():
            full_table = pq.read_table(table_path(awkward_dir, name))
            folder.deliver(
                full_table.take(list(range(chunk_index, len(full_table), 3)))
            )
        return job(spark, str(tmp_path / "job")).catch_up(stream_df)

    process_chunk(0)
    with stopping_at_note(last_step):
        process_chunk(1)
    result_df = process_chunk(2)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_query_sql(query), awkward_dir)


def test_running_job_processes_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path, inbox
):
    job = HourlyVolume(spark, str(tmp_path / "job"))
    streaming_query = job.start(inbox.send(request("1")), every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        inbox.send(request("1", created_date="2025-01-01T10:00:00"), request("2"))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert values(job.read()) == [(datetime(2025, 1, 1, 10), 2)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    job = LoadAndStage(spark, str(tmp_path))
    lines_path = table_path(awkward_dir, "extract_lines")
    job.catch_up(arriving_files(spark, lines_path, SCHEMAS["extract_lines"]))
    quarantine_df = job.quarantine().drop("line")
    assert_matches_sql(
        quarantine_df, get_query_sql(ingest.load_strict_check), awkward_dir
    )


def test_stages_extracts_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = StageExtracts(spark, str(tmp_path / "job"))
    # The malformed line is synthetic test data.
    write_ndjson(landing_dir / "a.ndjson", request("1"), "", "{", request("2"))
    job.catch_up(arriving_lines(spark, str(landing_dir)))
    write_ndjson(landing_dir / "b.ndjson" / "part-0", request("3"))
    staged_df = job.catch_up(arriving_lines(spark, str(landing_dir)))

    assert values(staged_df, "unique_key") == [("1",), ("2",), ("3",)]
    quarantined_rows = values(job.quarantine(), "file_name", "line_no", "reason")
    assert quarantined_rows == [("a.ndjson", 3, "malformed")]


def test_later_rows_retract_alert_across_month_boundary(spark, tmp_path, inbox):
    job = SurgeAlerts(spark, str(tmp_path / "job"))
    surge_rows = [request(created_date="2025-01-31T23:30:00")] * 5
    other_rows = [
        request(created_date="2025-02-01T00:30:00", complaint_type=complaint_type)
        for complaint_type in "abcde"
    ]
    assert job.catch_up(inbox.send(*surge_rows)).count() == 6
    remaining_alerts_df = job.catch_up(inbox.send(*other_rows))
    assert values(remaining_alerts_df, "window_start", "borough_count") == [
        (datetime(2025, 1, 31, 18), 5)
    ]


def test_late_arriving_request_merges_bursts_across_month_boundary(
    spark, tmp_path, inbox
):
    job = LocationBursts(spark, str(tmp_path / "job"))
    timestamps = ["2025-01-31T22:30:00", "2025-02-01T01:30:00"] * 3
    assert (
        job.catch_up(
            inbox.send(*(request(created_date=ts) for ts in timestamps))
        ).count()
        == 2
    )
    job.catch_up(inbox.send(request(created_date="2025-01-31T23:30:00")))
    merged_df = job.catch_up(inbox.send(request(created_date="2025-02-01T00:30:00")))
    assert values(merged_df, "first_created", "request_count") == [
        (datetime(2025, 1, 31, 22, 30), 8)
    ]


def test_request_becomes_overdue_as_ingestion_time_advances_until_closed(
    spark, tmp_path, inbox
):
    job = OverdueRequests(spark, str(tmp_path / "job"))
    open_request = request(
        "1", due_date="2025-02-05T00:00:00", ingested_at=make_fetch_timestamp(5)
    )
    assert job.catch_up(inbox.send(open_request)).isEmpty()
    overdue_df = job.catch_up(
        inbox.send(request(None, ingested_at=make_fetch_timestamp(9)))
    )
    assert values(overdue_df, "unique_key") == [("1",)]
    closed_request = {
        **open_request,
        "closed_date": "2025-02-06T00:00:00",
        "ingested_at": make_fetch_timestamp(7),
    }
    assert job.catch_up(inbox.send(closed_request)).isEmpty()


def test_hot_key_is_split_across_cells_without_losing_closure_events(spark, tmp_path):
    def make_observations(days, closed_date):
        rows = [
            request(ingested_at=make_fetch_timestamp(day), closed_date=closed_date)
            for day in days
        ]
        return ClosureEvents.sightings(*[raw_table(spark, rows)] * 2)

    job = ClosureEvents(spark, str(tmp_path), within_hours=240, share_rows=3)
    first_batch_df = make_observations(range(1, 11), None).union(
        make_observations(range(5, 16), "x")
    )
    job.apply(first_batch_df, 0)
    job.apply(
        make_observations(range(8, 21), None).union(
            make_observations(range(12, 29), "x")
        ),
        1,
    )
    actual = sorted(
        (row.seen_open_at.day, row.seen_closed_at.day) for row in job.read().collect()
    )
    assert actual == [
        (a, b) for a in range(1, 21) for b in range(5, 29) if 0 < b - a <= 10
    ]
    assert job._in_cells(first_batch_df).select("cell").distinct().count() > 10
