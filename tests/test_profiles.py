"""Test data profiles of a small dirty table, and report rankings, against hand-computed values."""

from datetime import datetime

import pytest

from tests.support import assert_rows, raw_table, request, make_staged_df
from wardlight.operators import marts, profiles, reports

TIME_RANGE = datetime(2025, 1, 1, 10), datetime(2025, 3, 9, 2, 30)


@pytest.fixture
def raw(spark):
    rows = [
        request(
            "1", closed_date="2025-01-01T10:59:00", latitude="41.0", longitude="-74.3"
        ),
        request(
            "1", closed_date="2025-01-01T13:00:00", latitude="41.01", status="Open"
        ),
        request(
            " 1", closed_date="2025-01-03T10:00:00", due_date="2025-01-01T10:00:00"
        ),
        request(
            None, closed_date="2025-01-01T09:59:59", due_date="1900-01-01T00:00:00"
        ),
        request(None, created_date=None, closed_date="junk", latitude=" ", status=""),
        request(
            "",
            created_date="",
            due_date="2025-02-30T00:00:00",
            longitude=None,
            status="",
        ),
        request(
            "2", created_date="2025-03-09T02:30:00", longitude="west", borough="north"
        ),
    ]
    return raw_table(spark, rows)


def test_single_row_profiles(raw):
    missing_counts = (3, 2, 2, 0, 7, 0, 7, 7, 6, 4, 7, 7, 0, 1, 1)
    assert_rows(profiles.keys(raw), (7, 4, 3))
    assert_rows(profiles.date_coverage(raw), (7, *TIME_RANGE, 1, 1))
    assert_rows(profiles.profile_missing_values(raw), (7, *missing_counts))
    assert_rows(profiles.profile_date_validity(raw), (7, 1, 1, 1, 1, 1))
    assert_rows(profiles.coordinates(raw), (7, 1, 1, 1, 1, 1))
    assert_rows(
        profiles.validation(raw), (7, 4, 3, *TIME_RANGE, 1, *missing_counts, *[1] * 8)
    )
    assert_rows(profiles.after_load(raw), (7, 4, "", "2025-03-09T02:30:00", 2, 1))
    assert_rows(profiles.closure_time(raw), (3, 0.0, 0.0, 0.13, 2.0, 2.0, 2.0))


def test_value_counts_use_raw_labels_and_top_n_percentages_use_total_rows(raw):
    expected_statuses = [(None, 4, 57.14), ("", 2, 28.57), ("Open", 1, 14.29)]
    assert profiles.value_counts(raw, ["status"]).collect() == expected_statuses
    top_rows = profiles.value_counts(raw, ["borough", "status"], top=3).collect()
    assert top_rows == [
        ("NORTH", None, 3, 42.86),
        ("NORTH", "", 2, 28.57),
        ("NORTH", "Open", 1, 14.29),
    ]


def test_hourly_volume_duplicate_key_and_schema_profiles(raw):
    assert profiles.hourly_volume(raw).collect() == [
        (TIME_RANGE[0], 4),
        (datetime(2025, 3, 9, 2), 1),
    ]
    assert profiles.duplicate_keys(raw).collect() == [(None, 2), ("1", 2)]
    first_column, *_, last_column = profiles.schema(raw).collect()
    assert first_column == ("unique_key", "STRING", "YES", 1)
    assert last_column == ("ingested_at", "STRING", "YES", 22)


def test_ties_share_rank_but_not_row_number_and_nulls_sort_last(spark):
    closures = [("b", 3), ("a", 3), ("c", 2), ("c", None), ("d", None)]
    rows = [
        request(
            agency=name,
            complaint_type=name,
            borough=name,
            closed_date=day and f"2025-01-0{day}T10:00:00",
        )
        for name, day in closures
    ]
    staged_df = make_staged_df(spark, rows)
    detail_df = reports.agency_detail(marts.agency_performance(staged_df))
    ranks_df = detail_df.select("agency", "median_rank", "closed_share_rank")
    assert_rows(ranks_df, ("a", 1, 1), ("b", 1, 1), ("c", 3, 3), ("d", None, 4))

    areas_df = reports.geography_ranking(
        marts.daily_geography(staged_df), levels=["borough"]
    )
    assert_rows(
        areas_df.select("area_code", "area_rank"),
        ("C", 1),
        ("A", 2),
        ("B", 2),
        ("D", 2),
    )

    rankings_df = reports.complaint_rankings(marts.complaint_type(staged_df), top=3)
    orderings = {"volume": "cab", "slowest": "abc", "backlog": "cda"}
    expected = [
        (name, *entry)
        for name, order in orderings.items()
        for entry in enumerate(order, 1)
    ]
    assert_rows(rankings_df.select("ranking", "place", "complaint_type"), *expected)
