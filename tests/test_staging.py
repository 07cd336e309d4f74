"""Tests for the staging layer, using hand-computed expected values."""

import pytest

from tests import awkward
from tests.support import raw_table, request, values
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_valid_coordinates,
    stage_requests,
    filter_valid_duration,
)
from wardlight.plans.build import publish_staging
from wardlight.schema import BoundingBox


def timestamp_at(time_str):
    return f"2025-01-01T{time_str}:00.000" if time_str and ":" in time_str else time_str


# (created, closed, due) -> (is_closed, hours to close, is_late)
LIFECYCLE_CASES = {
    ("00:00", "12:00", "18:00"): (True, 12, False),
    ("10:59", "11:01", "11:00"): (True, 1, True),
    ("10:01", "10:59", None): (True, 0, None),
    ("10:00", "13:00", "13:00"): (True, 3, False),
    ("10:00", None, "11:00"): (False, None, None),
    ("10:00", " ", "11:00"): (False, None, None),
    ("10:00", "junk", "11:00"): (True, None, None),
    ("10:30", "10:29", "08:00"): (True, None, True),
    ("junk", "12:00", "11:00"): (True, None, True),
}
# (latitude, longitude) -> has_valid_coordinates
COORDINATE_CASES = {
    ("40.4", "-74.3"): True,
    ("41.0", "-73.6"): True,
    ("41.0001", "-73.9"): False,
    (None, "-73.9"): False,
    ("junk", None): False,
    ("junk", "-73.9"): None,
    ("", "-73.9"): None,
    ("junk", "0"): False,
}


def test_derives_closed_flag_duration_and_late_flag(spark):
    rows = [
        request(
            created_date=timestamp_at(created),
            closed_date=timestamp_at(closed),
            due_date=timestamp_at(due),
            status="Open",
        )
        for created, closed, due in LIFECYCLE_CASES
    ]
    staged_df = stage_requests(raw_table(spark, rows))
    actual = staged_df.selectExpr(
        "is_closed", "days_to_close * 24", "is_late"
    ).collect()
    assert dict(zip(LIFECYCLE_CASES, actual)) == LIFECYCLE_CASES
    assert (
        filter_valid_created_time(staged_df).count(),
        filter_valid_duration(staged_df).count(),
    ) == (8, 4)


def test_flags_coordinates_as_valid_invalid_or_unknown(spark):
    raw_df = raw_table(
        spark, [request(latitude=lat, longitude=lon) for lat, lon in COORDINATE_CASES]
    )
    actual = [row.has_valid_coordinates for row in stage_requests(raw_df).collect()]
    assert dict(zip(COORDINATE_CASES, actual)) == COORDINATE_CASES
    assert values(
        filter_valid_coordinates(
            stage_requests(raw_df, BoundingBox(41.00005, 42, -74, -73))
        ),
        "latitude",
    ) == [(41.0001,)]


def test_staging_view_matches_operator_and_reflects_later_loads(spark, warehouse):
    first_df, second_df = (
        raw_table(spark, awkward.generate_raw_rows(50, seed)) for seed in (1, 2)
    )
    warehouse.write(first_df, warehouse.raw_table)
    assert values(publish_staging(warehouse)) == values(stage_requests(first_df))

    warehouse.publish(warehouse.draft(second_df, warehouse.raw_table, part="second"))
    expected_df = stage_requests(first_df.union(second_df))
    assert values(warehouse.read(warehouse.staging_view)) == values(expected_df)

    warehouse.write(second_df, warehouse.raw_table)
    assert values(warehouse.read(warehouse.staging_view)) == values(
        stage_requests(second_df)
    )


def test_publish_staging_requires_raw_table(warehouse):
    with pytest.raises(FileNotFoundError):
        publish_staging(warehouse)


@pytest.mark.parametrize(
    "name", ["requests", "raw.a.b", "raw.../x", "raw.t; DROP TABLE t"]
)
def test_rejects_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="layer.name"):
        publish_staging(warehouse, name)
