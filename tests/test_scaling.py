"""Tests for the query plan properties that jobs need in order to scale on a large cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import raw_table, request, sample_dir, values
from wardlight import scratch
from wardlight.analysis.repeats import incident_clusters
from wardlight.concurrency import run_concurrently
from wardlight.operators import ordering, skew, versions
from wardlight.operators.asof import with_next_event
from wardlight.operators.assertions import build_quality_report
from wardlight.operators.extraction import filter_by_created_date
from wardlight.operators.marts import MARTS
from wardlight.operators.reports import Slicers
from wardlight.operators.staging import filter_valid_coordinates, stage_requests
from wardlight.operators.versions import current_requests
from wardlight.queries import inputs
from wardlight.sources.files import SharedPath

# JVM methods with more bytes of bytecode than this are interpreted instead of JIT-compiled.
JIT_LIMIT = 8000


@pytest.fixture
def raw(spark):
    return inputs.read_raw_requests(spark, sample_dir("sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_staging_has_no_shuffle_or_python_udf(raw, plan):
    assert not re.search("Exchange|Python", plan(stage_requests(raw)))


def test_filter_on_parsed_columns_does_not_repeat_casts(raw, plan):
    points_df = filter_valid_coordinates(stage_requests(raw)).select(
        "latitude", "longitude"
    )
    assert plan(points_df).count("try_cast(") == 2


@pytest.mark.parametrize("name", MARTS)
def test_mart_prunes_columns_and_aggregates_before_shuffle(raw, plan, setting, name):
    setting("spark.sql.adaptive.enabled", "false")
    mart_df = MARTS[name](stage_requests(raw))
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan(mart_df), re.MULTILINE)
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "ObjectHashAggregate"
    assert not re.search("resolution_description|unique_key|Join", plan(mart_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(mart_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize("name", MARTS)
def test_mart_scans_and_shuffles_once_without_expand(raw, plan, setting, name):
    setting("spark.sql.adaptive.enabled", "false")
    plan_text = plan(MARTS[name](stage_requests(raw)), "simple")
    assert plan_text.count("FileScan") == 1 and "Expand" not in plan_text
    assert plan_text.count("hashpartitioning") == 1


def test_quality_report_scans_each_model_once_and_shuffles_keys_once(
    raw, plan, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    staged_df = stage_requests(raw)
    marts = {
        name: scratch.materialize(build_mart(staged_df.limit(0)), name)
        for name, build_mart in MARTS.items()
    }
    plan_text = plan(build_quality_report(raw, staged_df, marts), "simple")
    assert (
        plan_text.count("FileScan") == 7
        and plan_text.count("hashpartitioning(unique_key") == 1
    )


def test_date_range_and_slicer_filters_are_pushed_down(spark, raw, plan):
    assert "GreaterThanOrEqual(created_date,2025-01-01)" in plan(
        filter_by_created_date(raw, inputs.YEAR)
    )
    mart_df = inputs.materialize_mart(
        spark, sample_dir("sf0.001"), "mart_daily_borough"
    )
    plan_text = plan(
        Slicers(last_day=date(2025, 1, 31), borough=["A", "B"]).apply(mart_df)
    )
    assert (
        "LessThanOrEqual(created_date,2025-01-31)" in plan_text
        and "In(borough, [A,B])" in plan_text
    )


def test_current_requests_uses_partial_aggregation_and_column_pruning(raw, plan):
    plan_text = plan(current_requests(raw, ["agency"]))
    assert "partial_max" in plan_text and "Window" not in plan_text
    assert "descriptor" not in re.search("ReadSchema: .*", plan_text)[0]


@pytest.fixture
def few_repeats(spark):
    """Create 500 requests at one location, plus a few rows with duplicate or missing keys.

    Deduplication changes the location of key "1" by ingestion timestamp and of "2" by tie-break.
    """
    relocated_rows = [
        request("1", latitude="40.8", ingested_at="2025-03-01T00:00:00+00:00"),
        request("2", latitude="40.6", descriptor="Loud"),
    ]
    extra_rows = [request("3"), request(None), request(" ")]
    return raw_table(
        spark,
        [*(request(str(key)) for key in range(500)), *relocated_rows, *extra_rows],
    )


def test_incident_clusters_shuffle_full_rows_only_for_duplicate_keys(few_repeats):
    with patch.object(versions, "newest", wraps=versions.newest) as newest_spy:
        counts_df = (
            incident_clusters(few_repeats)
            .groupBy("incident_key", "incident_size")
            .count()
        )
    assert values(counts_df) == [("0", 498, 498), ("1", 1, 1), ("2", 1, 1)]
    assert newest_spy.call_args.args[0].count() == 6


def test_bloom_filter_false_positives_do_not_affect_deduplication(
    few_repeats, monkeypatch
):
    monkeypatch.setattr(versions, "_FILTER_WORDS", 1)
    df = few_repeats.union(few_repeats.filter("length(unique_key) = 2"))
    expected = values(versions.newest(df, ["latitude"]))
    assert values(versions.deduplicate_with_bloom_filter(df, ["latitude"])) == expected


def test_top_per_group_applies_partial_limit_before_shuffle(raw, plan):
    top_df = ordering.top_per_group(raw, ["borough"], [F.asc("unique_key")], 50)
    assert re.search(r"row_number\(\), 50, Partial", plan(top_df))


def test_broadcast_threshold_uses_bytes_not_row_count(spark, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for length, is_broadcast in [(10, True), (skew.MAX_BROADCAST_BYTES // 8, False)]:
        notes_df = spark.range(8).selectExpr(
            "id", f"array(struct(repeat(id, {length}))) AS notes"
        )
        for lookup_df in (
            skew.broadcast_if_small(notes_df),
            skew.prepare_lookup(notes_df, "notes"),
        ):
            assert (
                "Broadcast" in plan(spark.range(99).join(lookup_df, "id"))
            ) == is_broadcast


def test_split_hot_keys_keeps_groups_intact_and_handles_null_keys(spark):
    df = spark.range(100).selectExpr(
        "id", "CASE WHEN id >= 40 THEN greatest(id, 70) END AS key"
    )
    regular_df, hot_df = skew.split_hot_keys(df, ["key"], hot_rows=30)
    assert {row.id for row in hot_df.collect()} == set(range(71))
    assert {row.id for row in regular_df.collect()} == set(range(71, 100))
    assert skew.split_hot_keys(df, ["key"], hot_rows=40)[1] is None


@pytest.fixture
def skewed_rows(spark, setting):
    """Return rows skewed to one key, with AQE partition size thresholds lowered to 10 KB."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "IF(id % 99 = 0, id, 1) key", "0L since"
    )


def test_asof_join_splits_hot_key_across_tasks(spark, skewed_rows, plan):
    events_df = spark.range(100).selectExpr("id AS key", "struct(id AS at) AS event")
    joined_df = with_next_event(
        skewed_rows, events_df, ["key"], within=10, slot_length=2
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize("slot_length", [1, 7, 1000])
def test_asof_join_finds_next_event_across_time_buckets(spark, plan, slot_length):
    event_times = [-9, 0, 1, 14, 40, 41, 90]
    df = spark.range(-30, 100).selectExpr("1 AS key", "id AS since")
    events_df = spark.tvf.explode(F.lit(event_times)).selectExpr(
        "1 AS key", "struct(bigint(col) at) event"
    )
    joined_df = with_next_event(df, events_df, ["key"], 20, slot_length)
    assert dict(joined_df.select("since", "next_event.at").collect()) == {
        since: next((ts for ts in event_times if since <= ts <= since + 20), None)
        for since in range(-30, 100)
    }
    assert re.search(
        r"windowspecdefinition\((1|key#\d+), _slot#\d+L, since", plan(joined_df)
    )


def test_skew_join_applies_to_large_lookup_but_not_to_aggregate(
    skewed_rows, plan, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    counts_df = skewed_rows.groupBy("key").count()
    for right_df, is_skew_join in [
        (counts_df, False),
        (skew.prepare_lookup(counts_df, "sizes"), True),
    ]:
        joined_df = skewed_rows.join(right_df, "key", "left")
        assert len(joined_df.collect()) == 30_000
        assert ("skew=true" in plan(joined_df)) == is_skew_join


def test_deep_pagination_avoids_single_partition_sort(spark, plan):
    offset = ordering.MAX_HEAP_ROWS + 5
    page_df = ordering.get_ordered_page(
        spark.range(2 * offset), [F.desc("id")], offset, limit=2
    )
    assert values(page_df) == [(offset - 2,), (offset - 1,)]
    assert not re.search("SinglePartition|TakeOrdered", plan(page_df))


def test_page_exceeding_heap_limit_preserves_sort_order(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    size = ordering.MAX_HEAP_ROWS + 1
    page_df = ordering.get_ordered_page(
        spark.range(size + 9), [F.desc("id")], offset=0, limit=size
    )
    assert page_df.toArrow()["id"].to_pylist() == list(range(size + 8, 8, -1))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return SharedPath(spark, str(Path(df.inputFiles()[0]).parent))

    def materialize_table(label):
        return get_table_dir(scratch.materialize(spark.range(3), label))

    existing_dir = materialize_table("before")
    with scratch.scratch_scope(spark), ThreadPoolExecutor() as unscoped_pool:
        (scoped_dir,) = run_concurrently(spark, materialize_table, ["inside"])
        unscoped_dir = unscoped_pool.submit(materialize_table, "elsewhere").result()
        scratch_root = SharedPath(spark, scratch.get_scratch_root(spark))
        assert scoped_dir.exists() and scoped_dir.qualified().startswith(
            scratch_root.qualified()
        )
    assert existing_dir.exists() and unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:///shared"
