"""Test request rates, maps and repeat reports on small tables with hand-computed results."""

from datetime import datetime

from tests.support import assert_rows, raw_table, request, make_staged_df
from wardlight.analysis import equity, maps, repeats
from wardlight.sources.tables import SCHEMAS

BOARD = "community_board"


def make_board_profiles(spark, *surveys):
    """Build community board profiles from (code, year, population, income) tuples."""
    rows = [
        (row_id, BOARD, *survey, None, None) for row_id, survey in enumerate(surveys)
    ]
    return spark.createDataFrame(rows, SCHEMAS["area_profiles"])


def request_closed_on(day, **overrides):
    return request(closed_date=f"2025-01-{day:02}T10:00:00", **overrides)


def test_rates_use_latest_profile_even_with_null_population(spark):
    surveys = [("07", 2019, 10, 1), ("07", 2023, 400, 1)]
    surveys += [("08", 2019, 10, 1), ("08", 2023, None, 1)]
    profiles = make_board_profiles(
        spark, *surveys, ("09", 2023, 0, 1), ("10", 2019, 5, 1)
    )
    rows = [request(community_board=code) for code in ("07", " 07", "7", "08", None)]
    rows.append(request(community_board="07", created_date=None))
    assert_rows(
        equity.request_rates(make_staged_df(spark, rows), profiles, [BOARD]).drop(
            "area_type"
        ),
        ("07", 2, 2023, 400, 50.0),
        ("08", 1, 2023, None, None),
        ("09", 0, 2023, 0, None),
        ("10", 0, 2019, 5, 0.0),
        ("7", 1, None, None, None),
        ("UNKNOWN", 1, None, None, None),
    )


def test_breaks_income_ties_by_code_and_keeps_quintiles_without_requests(spark):
    incomes = {"f": 1, "a": 2, "b": 2, "c": 3, "d": 4, "e": 5, "no income": None}
    profiles = make_board_profiles(
        spark, *((code, 2023, 100, income) for code, income in incomes.items())
    )
    rows = [
        request_closed_on(2, community_board="f"),
        request_closed_on(6, community_board="a ", due_date="2025-01-03T00:00:00"),
        *(request(community_board=code) for code in ("a", "a", "b", "no income")),
    ]
    result_df = equity.service_by_income_quintile(
        make_staged_df(spark, rows), profiles, [BOARD]
    )
    assert_rows(
        result_df.drop("area_type"),
        (1, 2, 200, 4, 200.0, 0.5, 0.5, 1.0, 5.0),
        (2, 1, 100, 1, 100.0, 0.0, None, None, None),
        *((quintile, 1, 100, 0, 0.0, None, None, None, None) for quintile in (3, 4, 5)),
    )


def test_agency_closure_time_is_adjusted_for_complaint_mix(spark):
    rows = [
        request_closed_on(2),
        request_closed_on(4, agency="BBB"),
        request_closed_on(11, agency="CCC", complaint_type="Tree"),
        request_closed_on(1, agency="DDD", complaint_type="Advice"),
        request(agency="still open"),
    ]
    assert_rows(
        equity.mix_adjusted_closure(make_staged_df(spark, rows), ["agency"]).drop(
            "column_name"
        ),
        ("AAA", 1, 1.0, 2.0, 0.5),
        ("BBB", 1, 3.0, 2.0, 1.5),
        ("CCC", 1, 10.0, 10.0, 1.0),
        ("DDD", 1, 0.0, 0.0, None),
    )


def test_low_count_pairs_are_included_in_totals_but_not_ranked(spark):
    pair_counts = {
        ("1", "b"): 10,
        ("1", "a"): 5,
        ("1", "c"): 5,
        ("2", "c"): 16,
        ("2", "d"): 4,
    }
    rows = [
        request(community_board=board, complaint_type=complaint)
        for (board, complaint), count in pair_counts.items()
        for _ in range(count)
    ]
    assert_rows(
        equity.distinctive_complaints(make_staged_df(spark, rows), top=2),
        ("1", 1, "a", 5, 2.0),
        ("1", 2, "b", 10, 2.0),
        ("2", 1, "c", 16, (16 / 20) / (21 / 40)),
    )


def test_grid_floors_coordinates_and_breaks_complaint_type_ties_alphabetically(spark):
    rows = [
        request_closed_on(1, latitude="40.5", longitude="-74", complaint_type="b"),
        request(
            latitude="40.501", longitude="-73.99", complaint_type="a", created_date=None
        ),
        request(latitude="40.5", longitude="-74.001", complaint_type=None),
        request(latitude="0", longitude="0"),
    ]
    assert_rows(
        maps.grid_density(make_staged_df(spark, rows), levels=(32, 128)),
        (32, 1296, -2368, 2, 1, "a"),
        (32, 1296, -2369, 1, 1, "UNKNOWN"),
        (128, 5184, -9472, 1, 0, "b"),
        (128, 5184, -9471, 1, 1, "a"),
        (128, 5184, -9473, 1, 1, "UNKNOWN"),
    )


def test_hotspots_include_cells_at_exactly_twice_the_mean_and_connect_diagonally(spark):
    y, x = 10400, -18900
    counts = {(0, 1): 4, (1, 0): 4, (3, 0): 4, **{(2, dx): 1 for dx in range(6)}}
    rows = [
        request(latitude=str((y + dy) / 256), longitude=str((x + dx) / 256))
        for (dy, dx), count in counts.items()
        for _ in range(count)
    ]
    assert_rows(
        maps.hotspot_regions(make_staged_df(spark, rows)).drop("agency"),
        (y, x + 1, 4, y, x + 1, 2, 8),
        (y + 1, x, 4, y, x + 1, 2, 8),
        (y + 3, x, 4, y + 3, x, 1, 4),
    )


def test_monthly_streak_spans_year_boundary_but_breaks_on_gap(spark):
    months_by_latitude = {
        "40.7": ["2024-11", "2025-01", "2025-01", "2025-03"],
        "4.07e1": ["2024-12"],
        "40.8": ["2025-01", "2025-02", "2025-04", "2026-03"],
    }
    rows = [
        request(latitude=latitude, created_date=f"{month}-05T00:00:00")
        for latitude, months in months_by_latitude.items()
        for month in months
    ]
    date_range = datetime(2024, 11, 5), datetime(2025, 3, 5)
    result_df = repeats.chronic_locations(make_staged_df(spark, rows))
    assert_rows(result_df, (40.7, -73.9, "Noise", 5, 4, 3, *date_range))


def test_recurrence_window_excludes_closure_time_and_includes_720_hour_limit(spark):
    follow_ups = {
        "at closure": ["2025-01-02T10:00:00"],
        "at the limit": ["2025-02-01T10:00:00"],
        "too late": ["2025-02-01T10:00:00.000001"],
        "twice": ["2025-01-02T11:30:00", "2025-01-03T00:00:00"],
    }
    rows = [
        request_closed_on(2, key=label, complaint_type=label) for label in follow_ups
    ] + [
        request(
            label + timestamp,
            complaint_type=f"{label} ",
            created_date=timestamp,
            agency="BBB",
        )
        for label, timestamps in follow_ups.items()
        for timestamp in timestamps
    ]
    rows.append(
        request_closed_on(2, key="elsewhere", complaint_type="twice", latitude="40.8")
    )
    assert_rows(
        repeats.recurrence_after_closure(raw_table(spark, rows)).drop("agency"),
        ("at closure", 1, 0, 0.0, None),
        ("at the limit", 1, 1, 1.0, 720.0),
        ("too late", 1, 0, 0.0, None),
        ("twice", 2, 1, 0.5, 1.5),
    )
