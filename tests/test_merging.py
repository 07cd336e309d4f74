"""Tests for incremental merges, including out-of-order updates and crash recovery."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    raw_table,
    request,
    make_fetch_timestamp,
    stopping_at_note,
    values,
)
from wardlight.operators import history, marts
from wardlight.operators.staging import stage_requests
from wardlight.operators.versions import newest, filter_unkeyed_rows, with_verdict
from wardlight.plans.merging import (
    CurrentRequests,
    IncrementalDailyBorough,
    RequestHistory,
)
from wardlight.schema import RAW_COLUMNS
from wardlight.sources.files import Journal, SharedPath
from wardlight.sources.stores import AppendedTable, KeyedTable, PartitionedTable


def request_created_on(month_day, key, fetch_day, **columns):
    return request(
        key,
        created_date=f"2025-{month_day}T10:00:00",
        ingested_at=make_fetch_timestamp(fetch_day),
        **columns,
    )


@pytest.fixture
def by_tens(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT", F.expr("id DIV 10"))
    table.replace([], spark.range(8, 22), batch=0)
    return table


def test_batch_overwrites_or_clears_only_target_partitions(spark, by_tens):
    untouched_files = by_tens.read({"2"}).inputFiles()
    by_tens.replace({"0", "1"}, spark.range(1), batch=1)
    assert values(by_tens.read()) == [(0,), (20,), (21,)]
    assert by_tens.read({"2"}).inputFiles() == untouched_files

    by_tens.merge(
        spark.range(9, 11), lambda stored_df, new_df: stored_df.union(new_df), batch=2
    )
    assert {row.id for row in by_tens.read().collect()} == {0, 9, 10, 20, 21}


def test_uncommitted_replayed_or_out_of_partition_batch_leaves_table_unchanged(
    spark, by_tens
):
    rows_before = values(by_tens.read())
    with stopping_at_note(1):
        by_tens.replace({"0"}, spark.range(3), batch=1)
    by_tens.replace({"0"}, spark.range(3), batch=0)
    with pytest.raises(ValueError, match="outside the partitions"):
        by_tens.replace({"0"}, spark.range(15), batch=1)
    assert values(by_tens.read()) == rows_before


def test_appended_batch_is_visible_only_after_commit(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), "id BIGINT")
    table.append(spark.range(1), batch=0)
    with stopping_at_note(1):
        table.append(spark.range(5, 9), batch=1)
    assert values(table.read()) == [(0,)]
    table.append(spark.range(1, 2), batch=1)
    assert values(table.read()) == [(0,), (1,)]


def test_batch_id_reset_is_rejected(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in (0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(spark.range(9), batch=0)
    assert values(table.read()) == [(0,), (1,)]


def test_journal_finds_latest_entry_with_few_existence_checks(spark, tmp_path):
    for i in range(700):
        (tmp_path / f"{i:012}.json").write_text(f'{{"batch": {i}}}')
    journal = Journal(SharedPath(spark, str(tmp_path)))
    with patch.object(
        SharedPath, "exists", autospec=True, side_effect=SharedPath.exists
    ) as exists_spy:
        assert journal.state() == {"batch": 699} and exists_spy.call_count <= 20
        exists_spy.reset_mock()
        assert journal.steps() == 700 and exists_spy.call_count == 1


def test_keyed_table_compacts_runs_and_keeps_latest_rows_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "unique_key STRING, value INT", ["value"])
    table.LISTED_KEYS, expected = 3, {}
    batches = [range(40), [1, 2, 3, 4, 5], [5], [6, 50], range(30, 45), [], [1]]
    for batch_id, keys in enumerate(batches):
        rows_by_key = {
            str(key): [(str(key), batch_id)] * (1 + (key + batch_id) % 2)
            for key in keys
        }
        table.replace(
            spark.createDataFrame(sum(rows_by_key.values(), []), table.schema), batch_id
        )
        expected |= rows_by_key
        assert values(table.read()) == sorted(sum(expected.values(), []))
    assert len(table._runs()) <= 3
    for keys in (["1", "50", "absent"], ["1", "5", "44", "6"]):
        keys_df = spark.createDataFrame([(key,) for key in keys], "unique_key STRING")
        assert values(table.matching(keys_df)) == sorted(
            sum((expected.get(k, []) for k in keys), [])
        )


def test_sparse_updates_write_only_changed_rows(spark, tmp_path):
    def count_rows_by_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }

    current = CurrentRequests(spark, str(tmp_path))
    request_history = RequestHistory(spark, str(tmp_path))
    initial_df = raw_table(
        spark,
        [request_created_on("01-01", str(key), 1) for key in range(0, 10**7, 1000)],
    )
    updates_df = raw_table(
        spark,
        [request_created_on("01-01", str(key), 2) for key in range(0, 10**7, 100_000)],
    )
    current.merge(initial_df, 0)
    request_history.add(initial_df, 0)
    counts_before = count_rows_by_file()
    current.merge(updates_df, 1)
    assert (
        sum(
            count
            for path, count in count_rows_by_file().items()
            if path not in counts_before
        )
        == 100
    )
    request_history.add(updates_df, 1)
    # The history writes two observations and one version for each updated request.
    assert (
        sum(
            count
            for path, count in count_rows_by_file().items()
            if path not in counts_before
        )
        == 100 + 300
    )
    assert counts_before.items() <= count_rows_by_file().items()
    assert values(current.read().groupBy("update_count").count()) == [
        (1, 9900),
        (2, 100),
    ]


def test_merge_upserts_and_ignores_stale_rows(spark, tmp_path):
    current = CurrentRequests(spark, str(tmp_path))
    keys = ["copied", "newer", "stale", "tied", "left"]
    current.merge(
        raw_table(
            spark, [request_created_on("01-01", key, 2, status="Open") for key in keys]
        ),
        0,
    )
    updates = [
        request_created_on("01-01", "copied", 2, status="Open"),
        request_created_on("01-01", "newer", 3, status=None),
        request_created_on("01-01", "stale", 1, status="Pending"),
        request_created_on("01-01", "tied", 2, status="Pending"),
        request_created_on("01-01", "unseen", 1),
        request_created_on("01-01", " ", 3),
    ]
    current.merge(raw_table(spark, updates), 1)
    assert values(current.last_merge(), "unique_key", "status", "merge_action") == [
        ("copied", "Open", "unchanged"),
        ("left", "Open", "unchanged"),
        ("newer", None, "updated"),
        ("stale", "Open", "unchanged"),
        ("tied", "Pending", "updated"),
        ("unseen", None, "inserted"),
    ]
    assert values(current.set_aside(), "unique_key") == [(" ",)]


@pytest.mark.parametrize("step", [1, 2])
def test_retrying_interrupted_merge_is_idempotent(spark, tmp_path, step):
    first_df, second_df = (
        raw_table(spark, awkward.generate_raw_rows(150, seed)) for seed in (1, 2)
    )
    current = CurrentRequests(spark, str(tmp_path))
    current.merge(second_df, 0)
    with stopping_at_note(step):
        current.merge(first_df, 1)
    for _ in range(2):
        current.merge(first_df, 1)

    combined_df = first_df.union(second_df)
    assert values(current.read()) == values(
        newest(combined_df, update_count=F.count("*"))
    )
    assert values(current.set_aside()) == values(filter_unkeyed_rows(combined_df))
    current.merge(second_df, 2)
    assert values(current.read(), *RAW_COLUMNS) == values(newest(combined_df))


def test_created_date_change_moves_request_and_rewrites_only_affected_months(
    spark, tmp_path
):
    daily = IncrementalDailyBorough(spark, str(tmp_path))
    initial_rows = [
        request_created_on("01-05", "1", 1),
        request_created_on("01-06", "2", 1),
        request_created_on("02-07", "3", 1),
        request_created_on("03-08", "4", 1),
    ]
    daily.apply(raw_table(spark, initial_rows), 0)
    march_files = daily.mart.read({"2025-03-01"}).inputFiles()

    daily.apply(
        raw_table(
            spark,
            [request_created_on("02-07", "1", 2), request_created_on("03-08", "4", 1)],
        ),
        1,
    )
    assert values(daily.requests.changed_days()) == [
        (date(2025, 1, 5),),
        (date(2025, 2, 7),),
    ]
    assert values(daily.read(), "created_date", "request_count") == [
        (date(2025, 1, 6), 1),
        (date(2025, 2, 7), 2),
        (date(2025, 3, 8), 1),
    ]
    assert daily.mart.read({"2025-03-01"}).inputFiles() == march_files


def test_refresh_recovers_from_crash_between_merge_and_mart_update(spark, tmp_path):
    first_df, second_df = (
        raw_table(spark, awkward.generate_raw_rows(150, seed)) for seed in (1, 2)
    )
    daily = IncrementalDailyBorough(spark, str(tmp_path))
    daily.apply(first_df, 0)
    with stopping_at_note(3):
        daily.apply(second_df, 1)
    daily.apply(second_df, 1)
    combined_df = first_df.union(second_df)
    assert values(daily.read()) == values(
        marts.daily_borough(stage_requests(newest(combined_df)))
    )
    assert values(daily.requests.read()) == values(
        newest(combined_df, update_count=F.count("*"))
    )
    assert values(daily.requests.set_aside()) == values(
        filter_unkeyed_rows(combined_df)
    )


def test_late_arriving_update_splits_existing_version_after_crash(spark, tmp_path):
    request_history = RequestHistory(spark, str(tmp_path))
    request_history.add(
        raw_table(
            spark,
            [request_created_on("01-01", "1", day, status="Open") for day in (1, 2, 9)],
        ),
        0,
    )
    with stopping_at_note(2):
        request_history.add(
            raw_table(spark, [request_created_on("01-01", "1", 5, status=None)]), 1
        )
    request_history.add(raw_table(spark, []), 2)
    columns = ["version_no", "status", "valid_from", "valid_to", "is_current"]
    assert values(request_history.read(), *columns) == [
        (1, "Open", make_fetch_timestamp(1), make_fetch_timestamp(5), False),
        (2, None, make_fetch_timestamp(5), make_fetch_timestamp(9), False),
        (3, "Open", make_fetch_timestamp(9), None, True),
    ]


def test_hot_key_handling_does_not_change_history_or_verdicts(spark):
    hot_key_rows = [
        request(
            "hot",
            ingested_at=make_fetch_timestamp(day, second),
            status=str(day * second // 7 % 2),
        )
        for day in range(1, 20)
        for second in range(day % 5, 5)
    ]
    raw_df = raw_table(
        spark, [*awkward.generate_raw_rows(600, 1), *hot_key_rows]
    ).repartition(5)
    observations_df = history.deduplicate_observations(raw_df)
    expected = values(history.build_request_history(observations_df))
    assert (
        values(history.build_request_history(observations_df, hot_rows=2)) == expected
    )
    assert values(with_verdict(raw_df, hot_rows=2)) == values(with_verdict(raw_df))
