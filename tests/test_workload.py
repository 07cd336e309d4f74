"""Tests for backlog, label, trend, sampling and lifecycle analyses against hand-computed results."""

import hashlib
from datetime import date, datetime, timedelta

from tests.support import (
    assert_rows,
    raw_table,
    request,
    make_staged_df,
    make_fetch_timestamp,
    values,
)
from wardlight.analysis import backlog, labels, lifecycle, sampling, trends
from wardlight.operators import history, versions

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))
NEW_YEAR = datetime(2026, 1, 1)


def test_backlog_carries_over_older_requests_and_uses_latest_version(spark):
    rows = [
        request(
            "old", created_date="2024-06-01T00:00:00", closed_date="2025-01-02T00:00:00"
        ),
        request(
            "gone",
            created_date="2024-06-01T00:00:00",
            closed_date="2024-12-31T23:59:59",
        ),
        request("same day", closed_date="2025-01-01T10:00:00"),
        request("reopened", closed_date="2025-01-02T00:00:00"),
        request("reopened", ingested_at=make_fetch_timestamp(2)),
        request("closed later", closed_date="2025-01-04T00:00:00"),
        request("junk", closed_date="soon"),
        request("backwards", closed_date="2025-01-01T09:59:59"),
    ]
    result_df = backlog.daily_open_backlog(
        raw_table(spark, rows), JANUARY, date(2025, 1, 3)
    )
    expected = [(1, 3, 1, 3), (2, 0, 1, 2), (3, 0, 0, 2)]
    assert_rows(
        result_df, *(("AAA", date(2025, 1, day), *counts) for day, *counts in expected)
    )


def test_age_bands_use_whole_days_and_due_at_report_time_is_not_overdue(spark):
    def make_aged_request(key, due_date=None, **age):
        created_at = NEW_YEAR - timedelta(**age)
        return request(key, created_date=created_at.isoformat(), due_date=due_date)

    rows = [
        make_aged_request("now"),
        make_aged_request("a", days=7, seconds=-1, due_date="2026-01-01T00:00:00"),
        make_aged_request("c", days=7, due_date="2025-12-31T23:59:59"),
        make_aged_request("b", days=7),
        make_aged_request("d", days=90, seconds=-1),
        make_aged_request("e", days=90),
        request("closed", closed_date="junk"),
    ]
    assert_rows(
        backlog.backlog_aging(raw_table(spark, rows), NEW_YEAR),
        ("AAA", "0-6", 1, 0, "a"),
        ("AAA", "7-29", 2, 1, "b"),
        ("AAA", "30-89", 1, 0, "d"),
        ("AAA", "90+", 1, 0, "e"),
    )


def test_closing_at_deadline_is_on_time_and_unparseable_closed_date_is_unknown(spark):
    due = "2025-01-31T23:59:59"
    rows = [
        request("1", due_date=due, closed_date=due, created_date=None),
        request("2", due_date=due, closed_date=f"{due}.001"),
        request("3", due_date=due, closed_date=" "),
        request("4", due_date=due, closed_date="junk"),
        request("5", due_date="2025-02-01T00:00:00", closed_date="junk", agency=None),
        request("6", due_date="2026-01-01T00:00:00"),
    ]
    assert_rows(
        backlog.due_date_compliance(raw_table(spark, rows), NEW_YEAR),
        ("AAA", JANUARY, 4, 1, 1, 1, 1, 1 / 3),
        ("UNKNOWN", FEBRUARY, 1, 0, 0, 0, 1, None),
    )


def test_request_censored_at_closure_time_stays_in_risk_set(spark):
    rows = [
        request("1", closed_date="2025-01-02T10:59:00"),
        request("2", ingested_at="2025-01-02T10:00:00+00:00"),
        request("3", closed_date="2025-01-02T11:00:00"),
        request("4"),
        request("no stamp", ingested_at="2025-02-01"),
    ]
    result_df = backlog.closure_survival(raw_table(spark, rows), after_days=(1, 3, 90))
    assert_rows(
        result_df,
        ("AAA", 1, 4, 1, 0.75),
        ("AAA", 3, 4, 2, 0.375),
        ("AAA", 90, 4, 2, 0.375),
    )


def test_label_variants_ignore_case_and_whitespace_but_not_accents(spark):
    cities = [
        "New Town",
        " new\xa0 town",
        " new\xa0 town",
        "Ash",
        "ASH",
        "Åsh",
        "",
        " ",
        None,
    ]
    assert_rows(
        labels.label_variants(
            raw_table(spark, [request(city=city) for city in cities])
        ),
        ("city", "New Town", 1, " new\xa0 town"),
        ("city", " new\xa0 town", 2, " new\xa0 town"),
        ("city", "Ash", 1, "ASH"),
        ("city", "ASH", 1, "ASH"),
    )


def test_label_drift_requires_previous_month(spark):
    statuses_by_month = {1: ["a", "a", "a", "b"], 2: ["a", " "], 4: ["a"]}
    rows = [
        request(created_date=f"2025-0{month}-05T00:00:00", status=status)
        for month, statuses in statuses_by_month.items()
        for status in statuses
    ]
    result_df = labels.monthly_label_drift(
        make_staged_df(spark, rows), ["status", "agency"]
    )
    assert_rows(
        result_df, ("status", FEBRUARY, 0.5, 1, 1), ("agency", FEBRUARY, 0.0, 0, 0)
    )


def test_duplicate_type_mapping_counts_once_under_min_category(spark):
    category_rows = [("noise ", "Quiet"), ("NOISE", "Homes"), ("Unused", "Parks")]
    categories_df = spark.createDataFrame(
        category_rows, "complaint_type STRING, category STRING"
    )
    late_request = request(
        closed_date="2025-01-01T13:00:00", due_date="2025-01-01T12:00:00"
    )
    rows = [
        late_request,
        request(complaint_type=" Noise"),
        request(complaint_type=None, latitude=None),
    ]
    assert_rows(
        labels.category_summary(make_staged_df(spark, rows), categories_df),
        ("Homes", 2, 1, 1, 1, 2, 0.13, 0.13, 0.13, 0.5, 1.0),
        ("UNCATEGORIZED", 1, 0, 1, 0, 0, None, None, None, 0.0, None),
    )


def test_slicer_totals_compute_exact_medians_at_every_grouping_level(spark):
    closures = [("north", 2), ("North", 3), ("north", 11), (None, 21)]
    rows = [
        request(borough=borough, closed_date=f"2025-01-{day:02}T10:00:00")
        for borough, day in closures
    ]
    expected_groups = [("NORTH", 3, 3, 0, 2.0, 10.0), ("UNKNOWN", 1, 1, 0, 20.0, 20.0)]
    expected_groups.append((None, 4, 4, 0, 2.0, 20.0))
    result_df = trends.slicer_totals(make_staged_df(spark, rows), ["borough"])
    assert_rows(
        result_df,
        *((month, *group) for month in (JANUARY, None) for group in expected_groups),
    )


def test_rolling_window_includes_data_before_start_month(spark):
    december_request = request(
        created_date="2024-12-31T00:00:00", closed_date="2025-01-04T00:00:00"
    )
    rows = [
        december_request,
        december_request,
        request(closed_date="2025-01-01T22:00:00"),
    ]
    assert_rows(
        trends.rolling_monthly_trends(make_staged_df(spark, rows), JANUARY, APRIL),
        ("Noise", JANUARY, 1, -0.5, 3, 4.0),
        ("Noise", FEBRUARY, 0, -1.0, 3, 4.0),
        ("Noise", MARCH, 0, None, 1, 0.5),
        ("Noise", APRIL, 0, None, 0, None),
    )


def test_spike_requires_score_above_three_and_at_least_five_requests(spark):
    daily_counts_by_type = {
        "exactly three": [2] * 28 + [5],
        "above": [2] * 28 + [6],
        "exactly three deviations": [0, 4] * 14 + [8],
        "above the noise": [0, 4] * 14 + [9],
        "too few": [0] * 28 + [4],
        "too early": [0] * 27 + [50],
    }
    rows = [
        request(
            complaint_type=complaint_type, created_date=f"2025-01-{day:02}T00:00:00"
        )
        for complaint_type, counts in daily_counts_by_type.items()
        for day, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    assert_rows(
        trends.complaint_spikes(make_staged_df(spark, rows)),
        (date(2025, 1, 29), "NORTH", "above", 6, 2.0, 0.0, 4.0),
        (date(2025, 1, 29), "NORTH", "above the noise", 9, 2.0, 2.0, 3.5),
    )


def test_stratified_sample_selects_lowest_hashes_and_weights_sum_to_population(spark):
    keys = sorted("abcde", key=lambda key: hashlib.sha256(key.encode()).digest())
    rows = [
        *map(request, [*keys, "a", "moved", None]),
        request("undated", created_date=""),
    ]
    rows.append(request("moved", borough=" ", ingested_at=make_fetch_timestamp(2)))
    assert_rows(
        sampling.stratified_sample(raw_table(spark, rows), per_stratum=2),
        *((key, JANUARY, "NORTH", 5, 2.5) for key in keys[:2]),
        ("moved", JANUARY, "UNKNOWN", 1, 1.0),
    )


def build_history(spark, column, **values_by_key):
    rows = [
        request(key, ingested_at=make_fetch_timestamp(day), **{column: value})
        for key, observed_values in values_by_key.items()
        for day, value in enumerate(observed_values, start=1)
    ]
    return history.build_request_history(
        history.deduplicate_observations(raw_table(spark, rows))
    )


def test_handoffs_ignore_label_variants_and_blanks(spark):
    history_df = build_history(
        spark,
        "agency",
        stays=["QHW", "qhw", None, " QHW"],
        passed=[None, "QHW", "", "tsb"],
        bounced=["QHW", "TSB", "QHW", "TSB"],
    )
    assert_rows(
        lifecycle.agency_handoffs(history_df),
        ("QHW", "TSB", 3, 2),
        ("TSB", "QHW", 1, 1),
    )


def test_request_reopened_twice_counts_once(spark):
    history_df = build_history(
        spark,
        "closed_date",
        twice=["x", None, "x", " "],
        redated=[None, "x", "y"],
        open=[None],
    )
    assert_rows(lifecycle.reopening_rates(history_df), ("AAA", 2, 1, 0.5))


def test_snapshot_includes_only_rows_ingested_before_midnight_cutoff(spark):
    rows = [
        request("1", ingested_at="2024-05-01T00:00:00+00:00", created_date=None),
        request(
            "1", ingested_at="2025-02-01T00:00:00+00:00", agency="BBB", closed_date="x"
        ),
        request("2", ingested_at="2025-01-31T23:59:59+00:00"),
        request("2", ingested_at="2025-02-15T00:00:00", closed_date="x"),
        request("3", ingested_at="2025-03-01T00:00:00+00:00"),
    ]
    assert_rows(
        history.build_month_end_snapshots(raw_table(spark, rows), FEBRUARY, MARCH),
        (FEBRUARY, "AAA", 2, 0, 2),
        (MARCH, "AAA", 1, 0, 1),
        (MARCH, "BBB", 1, 1, 0),
    )


def test_counts_field_changes_only_for_newer_versions(spark):
    existing = [
        request("1"),
        request("2", ingested_at=None),
        request("same time"),
        request("left"),
    ]
    updates = [
        request(
            "1",
            ingested_at=make_fetch_timestamp(2),
            status="",
            agency=None,
            borough="north",
        ),
        request("2", status="Open"),
        request("same time", city="Ash"),
        request("new", city="Ash"),
    ]
    actual = values(
        versions.count_field_changes(
            raw_table(spark, existing), raw_table(spark, updates)
        )
    )
    assert len(actual) == 20
    changed_fields = [row for row in actual if row[1:] != (2, 0, 0, 0)]
    assert changed_fields == [
        ("agency", 2, 0, 1, 0),
        ("borough", 2, 0, 0, 1),
        ("status", 2, 2, 0, 0),
    ]
