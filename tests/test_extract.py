"""Test extraction from a table, the live API and the API call log."""

import gzip
import json
import sys
from dataclasses import astuple
from datetime import UTC, date, datetime
from io import BytesIO
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import raw_table, request, values
from wardlight.operators.extraction import DateRange, compute_page_bounds
from wardlight.plans.extract import (
    extract_from_api,
    extract_logged_runs,
    extract_window,
)
from wardlight.sources import api, run_extracts
from wardlight.sources.api import ApiError, PageReader, RequestApiDataSource
from wardlight.sources.call_log import audit_runs, day_coverage, replay_runs
from wardlight.sources.ndjson import scan_extract, write_extract
from wardlight.sources.tables import SCHEMAS

JANUARY = DateRange(date(2025, 1, 1), date(2025, 2, 1))
TWO_DAYS = DateRange(date(2025, 1, 1), date(2025, 1, 3))
ENDPOINT = "https://requests.invalid/data.json"


def read_output_lines(output_dir):
    parts = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part in parts for line in part.read_text("utf-8").split("\n") if line
    ]


def test_window_includes_start_and_excludes_end(spark, tmp_path):
    times = [
        "2024-12-31T23:59:59.9",
        "2025-01-01T00:00:00",
        "2025-01-15",
        "2025-02-01T00:00:00",
    ]
    source_df = raw_table(
        spark, [request(created_date=time, city="Dunmère") for time in times]
    )
    extract = extract_window(
        source_df, JANUARY, str(tmp_path), at=datetime(2025, 3, 1, tzinfo=UTC)
    )

    assert Path(extract.path).name == "requests_2025-01-01_to_2025-02-01.ndjson"
    (line,) = read_output_lines(extract.path)
    record = json.loads(line)
    assert "Dunmère" in line and list(record) == sorted(record)
    assert record["created_date"] == "2025-01-01T00:00:00"
    assert record["ingested_at"] == "2025-03-01T00:00:00+00:00"


def test_rerun_overwrites_extract_and_cap_keeps_earliest_rows(spark, tmp_path):
    source_df = raw_table(spark, [request(key) for key in ("3", None, "1", "2", "1")])
    assert extract_window(source_df, JANUARY, str(tmp_path)).rows_written == 5
    capped = extract_window(source_df, JANUARY, str(tmp_path), cap=3)
    assert values(scan_extract(spark, capped.path), "unique_key") == [
        ("1",),
        ("1",),
        ("2",),
    ]


def test_full_table_is_written_as_compressed_part_files_with_row_limit(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        "string(id) unique_key", "'Dunmère' city"
    )
    path = tmp_path / "requests.ndjson"
    assert write_extract(df, str(path)) == 300_000
    parts = [part.read_bytes() for part in sorted(path.glob("part-*"))]
    decompressed = list(map(gzip.decompress, parts))
    assert [content.count(b"\n") for content in decompressed] == [250_000, 50_000]
    assert decompressed[0].decode().startswith('{"city":"Dunmère","unique_key":"0"}\n')
    assert 5 * sum(map(len, parts)) < sum(map(len, decompressed))
    assert df.exceptAll(scan_extract(spark, str(path)).select(*df.columns)).isEmpty()


def test_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="after the start"):
        DateRange(JANUARY.start, JANUARY.start)
    with pytest.raises(ValueError, match="cap"):
        extract_window(raw_table(spark, []), JANUARY, str(tmp_path), cap=-1)
    with pytest.raises(ValueError, match="must end in .ndjson"):
        write_extract(raw_table(spark, []), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_pages_cover_every_row_once_with_duplicate_keys(spark):
    keys = ["1", *["2"] * 20, "3", None]
    pages_df = compute_page_bounds(
        raw_table(spark, map(request, keys)).repartition(5), page_size=10
    )
    assert values(pages_df, "page_offset", "row_count", "first_key", "last_key") == [
        (0, 10, "1", "2"),
        (10, 10, "2", "2"),
        (20, 3, "2", None),
    ]


class ScriptedTransport(PageReader):
    """Page reader stub that returns canned responses in order and records calls and waits."""

    def __init__(self, *responses, **options):
        defaults = {
            "endpoint": ENDPOINT,
            "start": "2025-01-01",
            "end": "2025-01-02",
            "page_size": 2,
        }
        super().__init__(
            {**defaults, "lanes": 1, "period_days": 1, "period_cap": 0, **options}
        )
        self.answers = iter(responses)
        self.calls = []
        self.waits = []

    def send(self, url):
        self.calls.append(dict(parse_qsl(urlsplit(url).query)))
        return next(self.answers)

    def wait(self, seconds):
        self.waits.append(seconds)

    def rows(self):
        batches = (
            batch for partition in self.partitions() for batch in self.read(partition)
        )
        return [row for batch in batches for row in batch.to_pylist()]


def test_pagination_stops_at_partial_page():
    reader = ScriptedTransport(
        (200, b"[{}, {}]"), (200, b'[{"latitude": 40.70, "city": true, "x": 1}]')
    )
    *_, last_row = reader.rows()
    assert [call["$offset"] for call in reader.calls] == ["0", "2"]
    assert (last_row["latitude"], last_row["city"], last_row["agency"]) == (
        "40.70",
        "true",
        None,
    )
    assert datetime.fromisoformat(last_row["ingested_at"]).tzinfo == UTC


def test_pagination_stops_once_cap_is_reached():
    reader = ScriptedTransport(*[(200, b"[{}, {}]")] * 9, period_cap=3, lanes=3)
    assert len(reader.rows()) == 4


def test_transient_failures_are_retried_with_backoff():
    reader = ScriptedTransport((429, b""), (None, b""), (200, b"[]"))
    assert (reader.rows(), reader.waits) == ([], [2, 4])


@pytest.mark.parametrize(
    ("answers", "message"),
    [
        ([(503, b"busy")] * 3, "status 503: busy"),
        ([(404, b"")], "status 404"),
        ([(200, b'{"error": true}')], "not a list of records"),
        ([(200, b"[1]")], "not a list of records"),
        ([(200, b"<html>")], "not JSON"),
    ],
)
def test_non_retryable_failures_and_exhausted_retries_raise(answers, message):
    reader = ScriptedTransport(*answers)
    with pytest.raises(ApiError, match=message):
        reader.rows()
    assert len(reader.calls) == len(answers)


def test_send_sets_token_header_and_returns_http_and_network_errors():
    page = addinfourl(BytesIO(b"[]"), {}, ENDPOINT, 200)
    http_error = HTTPError(
        ENDPOINT, 429, "Too Many Requests", {}, BytesIO(b"slow down")
    )
    # Dummy token, not a real credential.
    reader = ScriptedTransport(token="not-a-secret")
    with patch.object(
        api, "urlopen", side_effect=[page, http_error, TimeoutError("late")]
    ) as mock_urlopen:
        responses = [PageReader.send(reader, ENDPOINT) for _ in range(3)]
    assert responses == [(200, b"[]"), (429, b"slow down"), (None, b"late")]
    assert mock_urlopen.call_args.args[0].get_header("X-app-token") == "not-a-secret"
    assert "X-App-Token" not in ScriptedTransport().headers


class FakePageReader(PageReader):
    """Fake reader that serves seven records per period from ENDPOINT and 403 for other URLs."""

    def send(self, url):
        if not url.startswith(ENDPOINT):
            return 403, b""
        query = dict(parse_qsl(urlsplit(url).query))
        start = query["$where"].split("'")[1]
        keys = range(7)[int(query["$offset"]) :][: int(query["$limit"])]
        return (
            200,
            json.dumps(
                [{"unique_key": n, "created_date": start} for n in keys]
            ).encode(),
        )


class FakeApiSource(RequestApiDataSource):
    page_reader = FakePageReader


def test_api_extract_runs_on_executors_and_failure_preserves_output(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run_extract(endpoint, cap):
        return extract_from_api(
            spark,
            endpoint,
            TWO_DAYS,
            str(tmp_path),
            cap,
            page_size=2,
            source=FakeApiSource,
        )

    assert run_extract(ENDPOINT, cap=0).rows_written == 14
    assert astuple(run_extract(ENDPOINT, cap=9))[1:] == (9, True)
    capped = run_extract(ENDPOINT, cap=3)
    with pytest.raises(PySparkException, match="status 403"):
        run_extract("https://elsewhere.invalid", cap=0)
    assert values(scan_extract(spark, capped.path), "unique_key") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def make_call_log(spark, *calls):
    """Build a call log with page size 2 from (run_id, offset, status, body) tuples."""
    window = (JANUARY.start, JANUARY.end)
    fetched_at = datetime(2025, 2, 1, tzinfo=UTC)
    rows = [
        (call_id, run_id, *window, offset, 2, 1, status, fetched_at, body)
        for call_id, (run_id, offset, status, body) in enumerate(calls)
    ]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def test_only_completed_runs_are_published_and_rerun_overwrites_them(spark, tmp_path):
    full_page = '[{"unique_key": "a"}, {"unique_key": "b"}]'
    log_df = make_call_log(
        spark,
        (1, 0, 200, full_page),
        (1, 2, 200, '[{"unique_key": "c"}]'),
        (2, 0, 200, full_page),
        (2, 2, 404, None),
        (3, 0, 200, "[{}]"),
    )
    assert extract_logged_runs(log_df, str(tmp_path)).rows_written == 4
    assert {path.name for path in tmp_path.glob("extract_id=*")} == {
        "extract_id=1",
        "extract_id=3",
    }
    keys = [
        json.loads(line)["unique_key"]
        for line in read_output_lines(tmp_path / "extract_id=1")
    ]
    assert keys == ["a", "b", "c"]

    extract_logged_runs(make_call_log(spark, (1, 0, 200, "[]")), str(tmp_path))
    assert read_output_lines(tmp_path / "extract_id=1") == []
    assert len(read_output_lines(tmp_path / "extract_id=3")) == 1


def read_output_keys(output_dir):
    return [json.loads(line)["unique_key"] for line in read_output_lines(output_dir)]


def make_three_record_run(run_id):
    first_page = [{"unique_key": f"{run_id}é"}, {"unique_key": "b"}]
    last_page = [{"unique_key": "a"}]
    return [
        (run_id, 2, 200, json.dumps(last_page)),
        (run_id, 0, 200, json.dumps(first_page)),
    ]


def test_small_runs_are_published_by_tasks_without_per_run_commits(
    spark, setting, tmp_path
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    log_df = make_call_log(
        spark, *(call for run_id in range(30) for call in make_three_record_run(run_id))
    )
    with patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        assert extract_logged_runs(log_df, str(tmp_path / "a b%20")).rows_written == 90
    written = {
        path.name: read_output_keys(path) for path in (tmp_path / "a b%20").iterdir()
    }
    assert written == {
        f"extract_id={run_id}": [f"{run_id}é", "b", "a"] for run_id in range(30)
    }


def test_large_and_small_runs_overwrite_each_other(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_extracts, "LARGE_RUN_LINES", 2)
    for large_id, small_id in [(1, 2), (2, 1)]:
        log_df = make_call_log(
            spark,
            *make_three_record_run(large_id),
            (small_id, 0, 200, '[{"unique_key": "z"}]'),
        )
        extract_logged_runs(log_df, str(tmp_path))
        assert read_output_keys(tmp_path / f"extract_id={large_id}") == [
            f"{large_id}é",
            "b",
            "a",
        ]
        assert read_output_keys(tmp_path / f"extract_id={small_id}") == ["z"]


def test_runs_are_written_to_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.runs.link./lake", tmp_path.as_uri())
    extract_logged_runs(
        make_call_log(spark, *make_three_record_run(1)), "viewfs://runs/lake/extracts"
    )
    assert read_output_keys(tmp_path / "extracts/extract_id=1") == ["1é", "b", "a"]


def make_call_log_with_attempts(spark, calls, windows=None):
    """Build a call log from (run_id, offset, attempt, status, body) tuples.

    `windows` maps run IDs to (start, end) dates; other runs default to JANUARY.
    """
    fetched_at = datetime(2025, 2, 1, tzinfo=UTC)
    default_window = astuple(JANUARY)
    rows = [
        (
            call_id,
            run_id,
            *(windows or {}).get(run_id, default_window),
            offset,
            2,
            attempt,
            status,
            fetched_at,
            body,
        )
        for call_id, (run_id, offset, attempt, status, body) in enumerate(calls)
    ]
    return spark.createDataFrame(rows, SCHEMAS["api_responses"])


def test_audit_classifies_every_run_outcome(spark):
    calls = [
        *[(1, 0, 1, 429, None), (1, 0, 2, None, None), (1, 0, 3, 200, "[{},{}]")],
        *[(1, 2, 1, 200, "[]"), (1, 2, 1, 404, None), (1, 4, 1, 200, "[{}]")],
        *[(2, 0, attempt, 503, None) for attempt in (1, 2, 3)],
        *[(3, 0, 1, 200, "[{},{}]"), (3, 2, 1, 403, None), (3, 2, 2, 200, "[]")],
        *[(4, 0, 1, 200, '{"error": 1}'), (5, 0, 1, 500, None), (5, 0, 3, 200, "[]")],
    ]
    assert values(
        audit_runs(replay_runs(make_call_log_with_attempts(spark, calls)))
    ) == [
        (1, "complete", 2, 2, 2, 6, None),
        (2, "gave_up", 0, 0, 2, 6, 0),
        (3, "refused", 1, 2, 0, 0, 2),
        (4, "bad_body", 0, 0, 0, 0, 0),
        (5, "stopped", 0, 0, 0, 0, 0),
    ]


def test_day_coverage_reports_unrequested_days_as_gaps(spark):
    days = {1: (1, 3), 2: (6, 8), 3: (7, 8), 4: (20, 20)}
    windows = {
        run_id: [date(2025, 1, day) for day in bounds]
        for run_id, bounds in days.items()
    }
    calls = [(run_id, 0, 1, 404 if run_id == 2 else 200, "[]") for run_id in days]
    log_df = make_call_log_with_attempts(spark, calls, windows)
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 0),
        (4, 0, 0),
        (5, 0, 0),
        (6, 1, 0),
        (7, 2, 1),
    ]
    actual = sorted(day_coverage(log_df, replay_runs(log_df)).collect())
    assert [(day.day, *counts) for day, *counts in actual] == expected

    open_ended_df = make_call_log_with_attempts(
        spark, calls[:1], {1: (JANUARY.start, date.max)}
    )
    assert (
        day_coverage(open_ended_df, replay_runs(open_ended_df)).count()
        == (date.max - JANUARY.start).days
    )
