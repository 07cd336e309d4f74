"""Tests for strict loads, resumable loads and monthly backfills. Invalid lines are synthetic."""

import gzip
import json
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    raw_table,
    request,
    stopping_at_note,
    values,
    write_ndjson,
)
from wardlight.operators.marts import MARTS
from wardlight.plans.backfill import Backfill
from wardlight.plans.load import (
    LoadMode,
    LoadRefusedError,
    load_extracts,
    load_new_files,
)
from wardlight.plans.refresh import refresh_from_files
from wardlight.queries import ingest
from wardlight.sources import ndjson
from wardlight.sources.tables import SCHEMAS, table_path

EXPECTED_LEDGER = [
    ("a [1] 50%.ndjson", 3, 1, 0, None, "loaded", 2),
    ("b.ndjson", 3, 0, 2, 2, "rejected", 0),
    ("c.ndjson", 2, 0, 0, None, "loaded", 2),
]
LOADED_KEYS = [("1",), ("1",), ("3",), ("4",)]


@pytest.fixture
def extracts(tmp_path):
    """Create a valid file, a file with invalid lines, and a valid extract with two part files."""
    extracts_dir = tmp_path / "extracts"
    write_ndjson(extracts_dir / "a [1] 50%.ndjson", request("1"), " ", request("1"))
    write_ndjson(extracts_dir / "b.ndjson", request("2"), '{"colour": "red"}', "{")
    write_ndjson(extracts_dir / "c.ndjson" / "part-0", request("3"))
    write_ndjson(extracts_dir / "c.ndjson" / "part-1", '{"unique_key": 4}\r')
    return extracts_dir


def read_stored_keys(warehouse):
    return values(warehouse.read(warehouse.raw_table), "unique_key")


def test_file_with_invalid_line_is_rejected_and_logged(warehouse, extracts, caplog):
    result = load_extracts(warehouse, str(extracts))
    assert read_stored_keys(warehouse) == LOADED_KEYS
    assert "b.ndjson" in caplog.text
    assert values(
        result.check, "rows_loaded", "total_rows", "distinct_unique_keys"
    ) == [(4, 4, 3)]


def read_ledger(warehouse):
    return values(warehouse.read(f"{warehouse.raw_table}_files"))


def test_ledger_records_all_rejected_files(warehouse, tmp_path):
    file_names = sorted(f"{i}.ndjson" for i in range(130))
    for name in file_names:
        write_ndjson(tmp_path / name, "{")
    assert load_extracts(warehouse, str(tmp_path)).rejected == 130
    assert [(row[0], row[5]) for row in read_ledger(warehouse)] == [
        (name, "rejected") for name in file_names
    ]


def test_truncate_mode_overwrites_and_append_mode_adds_rows(warehouse, extracts):
    load_extracts(warehouse, str(extracts))
    load_extracts(warehouse, str(extracts / "c.ndjson"))
    assert read_stored_keys(warehouse) == [("3",), ("4",)]
    load_extracts(warehouse, str(extracts / "a [1] 50%.ndjson"), mode=LoadMode.APPEND)
    assert read_stored_keys(warehouse) == LOADED_KEYS


def test_rejected_load_leaves_table_unchanged(spark, warehouse, extracts):
    warehouse.write(raw_table(spark, []), warehouse.raw_table)
    load_extracts(warehouse, str(extracts), mode=LoadMode.IF_EMPTY)
    with pytest.raises(LoadRefusedError, match="already holds rows"):
        load_extracts(warehouse, str(extracts), mode=LoadMode.IF_EMPTY)
    with pytest.raises(LoadRefusedError, match="bad lines"):
        load_extracts(warehouse, str(extracts / "b.ndjson"), all_or_nothing=True)
    with pytest.raises(FileNotFoundError):
        load_extracts(warehouse, str(extracts / "absent"))
    assert read_stored_keys(warehouse) == LOADED_KEYS


def test_append_recovers_table_missing_from_catalog(spark, warehouse, extracts):
    load_extracts(warehouse, str(extracts))
    spark.sql(f"DROP TABLE {warehouse.raw_table}")
    result = load_extracts(warehouse, str(extracts), mode=LoadMode.APPEND)
    assert values(result.check, "rows_loaded", "total_rows") == [(4, 8)]


def test_refresh_can_be_retried_after_mart_write_failure(warehouse, extracts):
    def build_failing_mart(staged_df):
        return staged_df.select(
            F.raise_error("died on purpose").cast("int").alias("request_count")
        )

    baseline = values(refresh_from_files(warehouse, str(extracts)))
    assert baseline == [(2, 1, 4, 3, 0, 3, 0.0, None, 8)]
    with (
        patch.dict(MARTS, mart_daily_borough=build_failing_mart),
        pytest.raises(PySparkException, match="died on purpose"),
    ):
        refresh_from_files(warehouse, str(extracts))
    assert values(refresh_from_files(warehouse, str(extracts))) == baseline


def test_exported_lines_validate_the_same_as_source_table(spark, tmp_path):
    texts = ['{"city":\n"A"}', '{"city": "A\nB"}', "{}\n{}", "\ufeff{}", ""]
    lines_df = spark.createDataFrame(
        [(f"_{i}/.ndjson", text) for i, text in enumerate(texts)],
        "file_name STRING, line STRING",
    )
    ndjson.write_lines_as_extracts(lines_df, str(tmp_path / "unpacked"))
    file_results_df = ndjson.judge_files(
        ndjson.read_lines(spark, str(tmp_path / "unpacked"))
    )
    assert values(file_results_df) == values(ndjson.judge_files(lines_df))


def test_exported_lines_are_compressed_and_numbered_without_shuffle(
    spark, tmp_path, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines_df = spark.range(1, 2001).selectExpr(
        "'a' file_name", "id line_no", "repeat(id, 50) line"
    )
    ndjson.write_lines_as_extracts(lines_df, str(tmp_path / "unpacked"), in_order=True)
    assert sum(part.stat().st_size for part in tmp_path.rglob("part-*")) < 20 * 2000
    numbered_df = ndjson.with_line_numbers(
        ndjson.read_lines(spark, str(tmp_path / "unpacked"))
    )
    numbered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert values(numbered_df) == values(lines_df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    write_ndjson(tmp_path / "long.ndjson", *map(str, range(1, 3001)))
    setting("spark.sql.files.maxPartitionBytes", "1k")
    lines_df = ndjson.with_line_numbers(ndjson.read_lines(spark, str(tmp_path)))
    assert lines_df.filter("line = string(line_no)").count() == 3000


def test_each_file_is_loaded_once(warehouse, extracts):
    def load_and_get_counts():
        result = load_new_files(warehouse, str(extracts))
        return result.rows_loaded, result.accepted, result.rejected

    assert load_and_get_counts() == (4, 2, 1)
    with patch.object(
        ndjson, "read_lines", side_effect=AssertionError("opened a known file")
    ):
        assert load_and_get_counts() == (0, 0, 0)
    assert read_ledger(warehouse) == EXPECTED_LEDGER
    rejected_df = warehouse.read(f"{warehouse.raw_table}_rejected")
    assert values(rejected_df, "line_no") == [(1,), (2,), (3,)]

    write_ndjson(extracts / "d.ndjson", request("5"))
    assert load_and_get_counts() == (1, 1, 0)
    assert read_stored_keys(warehouse) == [*LOADED_KEYS, ("5",)]


@pytest.mark.parametrize("step", [1, 2])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, extracts, step
):
    with stopping_at_note(step):
        load_new_files(warehouse, str(extracts), files_per_batch=2)

    restarted = replace(warehouse)
    assert restarted.exists(restarted.raw_table) == (step == 2)
    assert step == 1 or len(read_stored_keys(restarted)) == sum(
        row[-1] for row in read_ledger(restarted)
    )
    load_new_files(restarted, str(extracts))
    assert read_ledger(restarted) == EXPECTED_LEDGER
    assert read_stored_keys(restarted) == LOADED_KEYS


def test_ledger_reports_source_line_numbers_for_exported_lines(spark, tmp_path):
    rows = [
        (1, "a", 30, "{"),
        (2, "a", 10, "{}"),
        (3, "a", 20, "[\n"),
        (4, "b", 7, "{}"),
    ]
    lines_df = spark.createDataFrame(rows, SCHEMAS["extract_lines"])
    lines_df.write.parquet(table_path(str(tmp_path), "extract_lines"))
    with patch.object(
        ndjson, "read_lines", side_effect=ndjson.read_lines
    ) as read_lines_spy:
        ledger = values(ingest.load_files_resumable(spark, str(tmp_path)))
    assert ledger == [
        ("a", 3, 0, 2, 20, "rejected", 0),
        ("b", 1, 0, 0, None, "loaded", 1),
    ]
    assert read_lines_spy.called


def test_interrupted_backfill_reruns_only_incomplete_months(spark, warehouse, tmp_path):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    timestamps = [
        "2025-01-31T23:59:59",
        "2025-02-01T00:00:00",
        "2025-02-01T09:00:00",
        "2025-02-30",
    ]
    source_df = raw_table(spark, [request(created_date=ts) for ts in timestamps])
    backfill = Backfill(warehouse, str(tmp_path), months_at_once=1)
    with stopping_at_note(2):
        backfill.run(source_df, january, march)

    assert backfill.run(source_df, january, march) == {february: 2, march: 0}
    assert backfill.run(source_df, january, march) == {}
    expected = [(january, 1, 1, 1, 1), (february, 2, 1, 1, 2), (march, 0, 0, 0, 0)]
    assert values(backfill.summary(january, march)) == expected

    with (
        patch("wardlight.plans.backfill.daily_geography", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        backfill.refresh(raw_table(spark, [request()] * 3), [january])
    assert values(backfill.summary(january, march)) == expected

    backfill.refresh(raw_table(spark, []), [january])
    assert values(backfill.summary(january, march)) == [
        (january, 0, 0, 0, 0),
        *expected[1:],
    ]


def test_backfilled_mart_month_includes_rows_from_other_loads(
    spark, warehouse, extracts
):
    january = date(2025, 1, 1)
    load_extracts(warehouse, str(extracts))
    backfill = Backfill(warehouse, str(extracts.parent / "monthly"))
    backfill.run(raw_table(spark, [request("9")]), january, january)
    assert values(backfill.summary(january, january)) == [(january, 4, 3, 1, 4)]


def test_backfill_writes_each_month_as_compressed_ndjson(spark, warehouse, tmp_path):
    rows = [
        request(str(n), created_date=f"2025-0{1 + n % 2}-05T10:00:00")
        for n in range(2000)
    ]
    months = date(2025, 1, 1), date(2025, 2, 1)
    Backfill(warehouse, str(tmp_path)).run(raw_table(spark, rows), *months)
    for month_index, month_start in enumerate(months):
        parts = [
            part.read_bytes() for part in tmp_path.glob(f"*_{month_start}_to_*/part-*")
        ]
        decompressed = b"".join(map(gzip.decompress, parts))
        keys = [
            int(json.loads(line)["unique_key"])
            for line in decompressed.splitlines()
            if line
        ]
        assert sorted(keys) == list(range(month_index, 2000, 2))
        assert 5 * sum(map(len, parts)) < len(decompressed)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
