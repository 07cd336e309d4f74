"""Tests for the marts, their data quality assertions and the report built from them."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import raw_table, request, values
from wardlight.operators import assertions, marts, measures
from wardlight.operators.reports import Slicers
from wardlight.operators.staging import stage_requests
from wardlight.plans import cleaning
from wardlight.plans.build import build_marts, check_quality, compute_mart_totals
from wardlight.plans.report import REPORT_TABLES, build_report_table


def request_closed_after(hours, key="1", **columns):
    closed_at = datetime(2025, 1, 1, 10) + timedelta(hours=hours)
    return request(key, closed_date=closed_at.isoformat(), **columns)


def test_daily_borough_measures_match_hand_computed_values(spark):
    rows = [
        request_closed_after(3, due_date="2025-01-01T12:00:00"),
        request_closed_after(3, latitude=None),
        request_closed_after(48, borough=" north "),
        request(),
        request(closed_date="junk"),
        request(created_date="junk"),
    ]
    (row,) = marts.daily_borough(stage_requests(raw_table(spark, rows))).collect()
    assert row.asDict() == {
        "created_date": date(2025, 1, 1),
        "borough": "NORTH",
        "request_count": 5,
        "closed_request_count": 4,
        "open_request_count": 1,
        "late_request_count": 1,
        "valid_coordinate_count": 4,
        "avg_days_to_close": 0.75,
        "median_days_to_close": 0.13,
        "p90_days_to_close": 2.0,
        "closed_request_share": 0.8,
        "late_closed_request_share": 0.25,
    }


def test_only_geography_mart_groups_blank_labels_as_unknown(spark):
    staged_df = stage_requests(
        raw_table(spark, [request(borough=None), request(borough=" ")])
    )
    columns = ("borough", "request_count")
    assert values(marts.daily_borough(staged_df), *columns) == [("", 1), (None, 1)]
    assert values(marts.daily_geography(staged_df), *columns) == [("UNKNOWN", 2)]


def test_histogram_and_direct_percentiles_use_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        str(size): [rng.randrange(60) for _ in range(size)] for size in range(1, 101)
    }
    rows = [
        request_closed_after(hours, agency=name)
        for name, group in groups.items()
        for hours in group
    ]
    staged_df = stage_requests(raw_table(spark, rows))
    percentiles = {f"p{percent}": percent for percent in (25, 50, 75, 90, 100)}
    expected = sorted(
        (
            name,
            *(
                sorted(group)[math.ceil(p * len(group) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, group in groups.items()
    )
    histogram_summary_df = measures.summarize_histograms(
        measures.build_duration_histograms(staged_df, ["agency"]),
        ["agency"],
        percentiles,
    )
    direct_df = staged_df.groupBy("agency").agg(*measures.percentile_hours(percentiles))
    assert values(histogram_summary_df, *direct_df.columns) == expected
    assert values(direct_df) == expected


def test_rebuild_overwrites_every_mart(spark, warehouse):
    warehouse.write(
        raw_table(spark, awkward.generate_raw_rows(50, 1)), warehouse.raw_table
    )
    build_marts(warehouse)
    warehouse.write(
        raw_table(spark, [request(), request_closed_after(1)]), warehouse.raw_table
    )
    totals_df = compute_mart_totals(build_marts(warehouse))
    assert values(totals_df) == [
        (name, 1, 2, 1, 1, 0, 2) for name in sorted(marts.MARTS)
    ]


def test_quality_checks_fail_on_dirty_data_and_pass_after_quarantine(spark, warehouse):
    raw_df = raw_table(
        spark, [*awkward.generate_raw_rows(400, 1), request(None, created_date=None)]
    )
    warehouse.write(raw_df, warehouse.raw_table)
    build_marts(warehouse)
    quality = check_quality(warehouse)
    assert (quality.passed, quality.failed_assertions, quality.report.count()) == (
        False,
        12,
        27,
    )

    split = cleaning.quarantine(warehouse)
    assert values(split.kept.union(split.set_aside.drop("verdict"))) == values(raw_df)
    clean_table = f"{warehouse.raw_table}_clean"
    build_marts(warehouse, clean_table)
    assert check_quality(warehouse, clean_table).passed


def test_quality_checks_detect_corrupted_mart(spark, warehouse):
    raw_df = raw_table(spark, [request("1"), request("2")])
    warehouse.write(raw_df, warehouse.raw_table)
    build_marts(warehouse)
    corrupted_df = marts.complaint_type(stage_requests(raw_df)).withColumn(
        "request_count", F.expr("-2L")
    )
    warehouse.write(corrupted_df, warehouse.mart_table("mart_complaint_type"))
    failures_df = check_quality(warehouse).report.filter("NOT passed")
    assert values(failures_df, "model_name", "test_name", "failures") == [
        ("mart_complaint_type", "reconciles", 1),
        ("marts", "non_negative", 1),
    ]


def test_empty_mart_reconciles_unless_strict(spark):
    staged_df = stage_requests(raw_table(spark, [request(created_date=None)]))
    empty_marts = {"daily": marts.daily_borough(staged_df)}
    assert assertions.reconcile(staged_df, empty_marts).isEmpty()
    assert values(assertions.reconcile(staged_df, empty_marts, strict=True)) == [
        ("daily", 1, 0, 1)
    ]


def test_report_depends_only_on_marts_and_applies_slicers(spark, warehouse):
    rows = [
        request(
            created_date=f"2025-01-0{day}T23:59:59",
            borough=borough,
            complaint_type=borough,
        )
        for day in (1, 2, 3, 4)
        for borough in ("NORTH", "SOUTH")
    ]
    warehouse.write(raw_table(spark, rows), warehouse.raw_table)
    build_marts(warehouse)
    warehouse.write(raw_table(spark, []), warehouse.raw_table)

    assert not any(
        build_report_table(warehouse, name).isEmpty() for name in REPORT_TABLES
    )
    two_day_slicers = Slicers(date(2025, 1, 2), date(2025, 1, 3), borough=["SOUTH"])
    assert (
        build_report_table(warehouse, "overview_kpis", two_day_slicers)
        .first()
        .total_requests
        == 2
    )
    detail_df = build_report_table(
        warehouse, "complaint_detail", Slicers(complaint_type=["NORTH"])
    )
    assert values(detail_df, "request_count", "request_share") == [(4, 0.5)]
    with pytest.raises(ValueError, match="cannot be sliced by created_date"):
        build_report_table(warehouse, "agency_volume", two_day_slicers)
