"""Tests for atomic table publishing and the jobs that rely on it. Malformed lines are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import raw_table, request, stopping_at_note, values, write_ndjson
from tests.test_extract import make_call_log_with_attempts
from wardlight.operators.marts import MARTS
from wardlight.operators.reports import Slicers
from wardlight.plans import consolidation, profiling
from wardlight.plans.build import build_marts
from wardlight.plans.load import LoadRefusedError, load_logged_runs
from wardlight.plans.release import publish_release, get_release_totals
from wardlight.plans.report import build_report_table


@pytest.fixture
def warehouse(warehouse, tmp_path):
    return replace(warehouse, root=str(tmp_path / "it's a lake"))


def dying(rows):
    return rows.select(
        F.raise_error("died on purpose").cast("int").alias("request_count")
    )


def test_failed_overwrite_preserves_previous_table_after_restart(spark, warehouse):
    for row_count in (1, 2, 3):
        assert warehouse.write(spark.range(row_count), warehouse.raw_table) == row_count
    with pytest.raises(PySparkException, match="died on purpose"):
        warehouse.write(dying(spark.range(9)), warehouse.raw_table)
    with stopping_at_note(1):
        warehouse.write(spark.range(9), warehouse.raw_table)
    assert spark.table(warehouse.raw_table).count() == 3
    spark.sql(f"DROP TABLE {warehouse.raw_table}")
    assert values(replace(warehouse).read(warehouse.raw_table)) == [(0,), (1,), (2,)]
    with pytest.raises(ValueError, match="other columns"):
        warehouse.draft(raw_table(spark, []), warehouse.raw_table, part="more")


def test_date_slicer_prunes_month_partitions(spark, warehouse):
    days = [
        "0001-01-01",
        "2025-01-31",
        "2025-02-09",
        "2025-02-01",
        "2025-03-01",
        "9999-12-31",
    ]
    rows = [request(created_date=f"{day}T00:00:00") for day in days]
    warehouse.write(raw_table(spark, rows), warehouse.raw_table)
    assert (
        build_marts(warehouse, names=["mart_daily_borough"])[
            "mart_daily_borough"
        ].count()
        == 6
    )

    files = list(Path(warehouse.root, warehouse.marts_layer).rglob("*.parquet"))
    assert len(files) == 5
    for file in files:
        if file.parent.name != "created_month=2025-02":
            file.write_bytes(b"damaged on purpose, so that opening it fails")
    february_df = build_report_table(
        warehouse, "daily_volume", Slicers(date(2025, 2, 1), date(2025, 2, 28))
    )
    assert values(february_df, "created_date") == [
        (date(2025, 2, 1),),
        (date(2025, 2, 9),),
    ]


def test_release_publishes_all_six_tables_atomically(spark, warehouse, tmp_path):
    def get_request_counts():
        return [
            count for (count,) in values(get_release_totals(warehouse), "request_count")
        ]

    landing_dir = tmp_path / "delivery"
    publish_release(
        warehouse, raw_table(spark, [request(), request(created_date=None)])
    )
    valid_path = write_ndjson(landing_dir / "sound.ndjson", request("2"), request("3"))
    write_ndjson(landing_dir / "bad.ndjson", request("4"), "{")
    with pytest.raises(LoadRefusedError):
        publish_release(warehouse, str(landing_dir))
    rejected_df = warehouse.read(f"{warehouse.raw_table}_refused")
    assert values(rejected_df, "file_name") == [("bad.ndjson",)]
    with patch.dict(MARTS, mart_complaint_type=dying), pytest.raises(PySparkException):
        publish_release(warehouse, valid_path)
    assert get_request_counts() == [1] * 6
    publish_release(warehouse, valid_path)
    assert get_request_counts() == [2] * 6

    for layer in (warehouse.staging_layer, warehouse.marts_layer, warehouse.raw_layer):
        for table in spark.catalog.listTables(layer):
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} {layer}.{table.name}")
    columns = {
        row[:2]: row
        for row in profiling.build_data_dictionary(replace(warehouse)).collect()
    }
    assert (
        len(columns) == 122
        and len({row.model_description for row in columns.values()}) == 7
    )
    assert all(" " in row.column_description for row in columns.values())
    assert sum(row.not_null_tested for row in columns.values()) == 20
    assert columns["raw", "unique_key"][2:7] == ("STRING", True, True, 2, 0)
    assert columns["staging", "due_datetime"][2:7] == (
        "TIMESTAMP_NTZ",
        False,
        False,
        2,
        2,
    )
    assert columns["mart_daily_borough", "created_date"][2:7] == (
        "DATE",
        True,
        False,
        1,
        0,
    )


def test_consolidates_three_sources_without_duplicates_after_restart(
    spark, warehouse, tmp_path
):
    january = date(2025, 1, 1)
    source_df = raw_table(
        spark, [request("1"), request("2", created_date="2024-01-01T00:00:00")]
    )
    write_ndjson(
        tmp_path / "files" / "a.ndjson", request("1"), request("3", created_date="junk")
    )
    page = '[{"unique_key": "4", "created_date": "2025-01-09T00:00:00", "closed_date": "x"}]'
    calls = [(1, 0, 1, 200, page), (2, 0, 1, 503, None)]

    def run_consolidation():
        args = (
            source_df,
            january,
            january,
            str(tmp_path / "files"),
            make_call_log_with_attempts(spark, calls),
        )
        return consolidation.consolidate(warehouse, *args)

    with stopping_at_note(4):
        run_consolidation()
    rerun_result = run_consolidation()
    assert [
        load.rows_loaded
        for load in (rerun_result.months, rerun_result.files, rerun_result.runs)
    ] == [0, 0, 0]
    assert not rerun_result.complete and not rerun_result.quality.passed
    assert values(consolidation.count_rows_by_origin(warehouse)) == [
        (None, 0, 1, 0, 1, 1, 0, 0),
        (january, 1, 1, 1, 3, 2, 3, 2),
    ]

    retry_result = load_logged_runs(
        warehouse, make_call_log_with_attempts(spark, [*calls, (2, 0, 2, 200, page)])
    )
    assert (
        retry_result.rows_loaded,
        retry_result.rejected,
        retry_result.table.count(),
    ) == (1, 0, 5)


def test_validation_report_matches_expected_metrics(spark, warehouse):
    closed_request = request("1", status=" ", closed_date="2025-01-01T22:00:00")
    rows = [request("1"), closed_request, request(None)]
    warehouse.write(raw_table(spark, rows), warehouse.raw_table)
    report = profiling.store_validation_report(warehouse, rows_loaded=2).collect()
    actual = {row[1:5]: row[5:] for row in report}
    assert len(actual) == len(report) == 7 + 29 + 66 + 4 + 2 + 2 + 2 + 7 + 1 + 1
    assert {row.table_name for row in report} == {warehouse.raw_table}
    expected = {
        ("load_raw_append", None, None, "rows_loaded"): (2, None, None),
        ("load_raw_append", None, None, "min_created_date"): (
            None,
            None,
            rows[0]["created_date"],
        ),
        ("validate_raw_table", None, None, "max_created_datetime"): (
            None,
            datetime(2025, 1, 1, 10),
            None,
        ),
        ("profile_schema", "ingested_at", None, "ordinal_position"): (22, None, None),
        ("profile_status", None, None, "percent_of_rows"): (66.67, None, None),
        ("profile_status", " ", None, "request_count"): (1, None, None),
        ("profile_top_agencies", "AAA", None, "request_count"): (3, None, None),
        ("profile_closure_time", None, None, "p90_days_to_close"): (0.5, None, None),
        ("profile_hourly_volume", "2025-01-01T10:00:00", None, "request_count"): (
            3,
            None,
            None,
        ),
        ("profile_duplicate_keys", "1", None, "row_count"): (2, None, None),
    }
    assert {key: actual[key] for key in expected} == expected


def test_many_small_runs_are_loaded_into_few_files(spark, warehouse):
    calls = [
        (run_id, 0, 1, 200, f'[{{"unique_key": "{run_id:03}"}}]')
        for run_id in range(200)
    ]
    loaded_df = load_logged_runs(
        warehouse, make_call_log_with_attempts(spark, calls)
    ).table
    assert values(loaded_df, "unique_key") == [
        (f"{run_id:03}",) for run_id in range(200)
    ]
    assert len(loaded_df.inputFiles()) <= spark.sparkContext.defaultParallelism
