"""End-to-end tests that run CLI commands in the order an operator would."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_raw_arrow_table,
    request,
    sample_dir,
    values,
    write_ndjson,
)
from wardlight import cli
from wardlight.plans import profiling
from wardlight.plans.merging import IncrementalDailyBorough, RequestHistory
from wardlight.streaming.volumes import DailyBorough

JANUARY = ["--start", "2025-01-01", "--end", "2025-02-01"]


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def source(tmp_path):
    rows = [request("1"), request("1"), request("2", borough="SOUTH")]
    pq.write_table(make_raw_arrow_table(rows), tmp_path / "source.parquet")
    return ["--source", tmp_path / "source.parquet"]


@pytest.fixture
def layers(warehouse):
    return [
        *("--warehouse", warehouse.root),
        *("--raw-layer", warehouse.raw_layer),
        *("--staging-layer", warehouse.staging_layer),
        *("--marts-layer", warehouse.marts_layer),
    ]


def test_pipeline_runs_end_to_end(
    spark, warehouse, source, layers, tmp_path, capsys, caplog
):
    extract_dir = tmp_path / "extracts"
    report_dir = tmp_path / "report"
    assert run("extract", *source, *JANUARY, "--out", extract_dir, "--cap", 0) == 0
    assert run("refresh", extract_dir, *layers) == 0
    assert "after the load" in caplog.text
    assert run("profile", *layers) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("duplicate_unique_key_rows", *profiling.SECTIONS)
    )
    assert run("check", *layers) == cli.CHECKS_FAILED

    clean_table_args = ["--table", f"{warehouse.raw_table}_clean"]
    assert run("quarantine", *layers) == 0
    assert run("build", *layers, *clean_table_args) == 0
    assert run("check", *layers, *clean_table_args) == 0
    assert (
        run(
            "report",
            "borough_overview",
            *layers,
            "--borough",
            "NORTH",
            "--out",
            report_dir,
        )
        == 0
    )
    assert values(spark.read.parquet(str(report_dir))) == [("NORTH", 1, None)]


def test_rejected_commands_return_refused_exit_code(source, layers, tmp_path):
    extract_dir = tmp_path / "extracts"
    assert (
        run("extract", *source, *JANUARY, "--out", extract_dir, "--cap", -1)
        == cli.REFUSED
    )
    assert run("load", extract_dir, *layers) == cli.REFUSED
    assert run("build", *layers) == cli.REFUSED
    missing_source_args = ["--source", tmp_path / "absent"]
    assert (
        run("merge", *missing_source_args, "--folder", tmp_path, "--batch", 0)
        == cli.REFUSED
    )
    assert run("extract", *source, *JANUARY, "--out", extract_dir) == 0
    assert run("load", extract_dir, *layers, "--mode", "if-empty") == 0
    assert run("load", extract_dir, *layers, "--mode", "if-empty") == cli.REFUSED


def test_extract_is_uncapped_by_default_and_logs_truncation(spark, tmp_path, caplog):
    pq.write_table(
        make_raw_arrow_table([request(str(key)) for key in range(1200)]),
        tmp_path / "source",
    )
    extract_args = [
        "extract",
        "--source",
        tmp_path / "source",
        *JANUARY,
        "--out",
        tmp_path,
    ]
    for cap_args, expected_count in [
        ([], 1200),
        (["--cap", 1200], 1200),
        (["--cap", 1199], 1199),
    ]:
        assert run(*extract_args, "--name", "whole", *cap_args) == 0
        assert spark.read.text(str(tmp_path / "whole.ndjson")).count() == expected_count
        assert ("cap was reached" in caplog.text) == (expected_count < 1200)


def test_load_with_rejected_file_returns_nonzero_exit_code(layers, tmp_path):
    # The malformed line is synthetic test data.
    write_ndjson(tmp_path / "a.ndjson", "{")
    assert run("load", tmp_path, *layers) == cli.PARTLY_LOADED
    write_ndjson(tmp_path / "b.ndjson", "{")
    assert run("load-new", tmp_path, *layers) == cli.PARTLY_LOADED
    assert run("publish", tmp_path, *layers) == cli.REFUSED


@pytest.mark.parametrize("command", ["load-new", "backfill"])
def test_load_commands_populate_report_source_table(spark, layers, tmp_path, command):
    rows = [request("1"), request("2", status="Open")]
    input_dir = tmp_path / "inputs"
    write_ndjson(input_dir / "a.ndjson", *rows)
    pq.write_table(make_raw_arrow_table(rows), tmp_path / "source")
    month_args = [
        "--first",
        "2025-01",
        "--last",
        "2025-01",
        "--out",
        tmp_path / "monthly",
    ]
    args = (
        [input_dir]
        if command == "load-new"
        else ["--source", tmp_path / "source", *month_args]
    )
    assert run(command, *args, *layers) == 0
    assert run("build", *layers) == run("check", *layers) == 0
    report_args = ["--by", "status", "hour_of_day", "--out", tmp_path / "report"]
    assert run("report", "hourly_breakdown", *layers, *report_args) == 0
    report = values(spark.read.parquet(str(tmp_path / "report")))
    assert report == [("Open", 10, 1, 0, 1, 0), (None, 10, 1, 0, 1, 0)]


def test_merge_and_stream_write_to_their_own_directories(spark, source, tmp_path):
    merge_dir = str(tmp_path / "merged")
    stream_dir = str(tmp_path / "stream")
    for _ in range(2):
        assert run("merge", *source, "--folder", merge_dir, "--batch", 1) == 0
    run("stream", "daily_borough", *source, "--folder", stream_dir)

    daily = IncrementalDailyBorough(spark, merge_dir)
    assert values(daily.read(), "request_count") == [(1,), (1,)]
    assert values(daily.requests.read(), "update_count") == [(1,), (2,)]
    assert RequestHistory(spark, merge_dir).read().count() == 2
    assert values(DailyBorough(spark, stream_dir).read(), "request_count") == [
        (1,),
        (2,),
    ]


def test_query_prints_results_and_rejects_existing_output_path(spark, tmp_path, capsys):
    query_args = ["query", "profile_status", "--data", sample_dir("sf0.001")]
    assert run(*query_args, "--out", tmp_path) == cli.REFUSED
    assert run(*query_args) == 0
    assert "percent_of_rows" in capsys.readouterr().out
