"""Test sketches against exact results, and models against brute force or simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from statistics import fmean, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_reference_query,
    raw_table,
    request,
    sample_dir,
    values,
)
from wardlight.models import area_mix, closure, delay, forecast, routing
from wardlight.operators.staging import stage_requests
from wardlight.queries import estimates, inputs, steps
from wardlight.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def cube_by_month_and_borough(rows):
    """Group values as CUBE(month, borough) does, with None marking a rolled-up dimension."""
    return group_by_key(
        (group_key, value)
        for month, borough, value in rows
        for group_key in product([month, None], [borough, None])
    )


def quantile(sorted_values, percent):
    return sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]


def is_within_rank_tolerance(sorted_values, value, percent):
    target_rank = len(sorted_values) * percent / 100
    tolerance = len(sorted_values) / 100 + 1
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_percentile_curves_are_within_one_percent_in_rank(spark, data_dir):
    exact = group_by_key(
        run_reference_query(
            "SELECT agency, hours / 24 FROM dated WHERE hours >= 0", data_dir
        )
    )
    result_df = estimates.approx_closure_quantiles(spark, data_dir).orderBy(
        "percentile_no"
    )
    curves = group_by_key((row.agency, row) for row in result_df.collect())
    assert curves.keys() == exact.keys()
    for agency, points in curves.items():
        sorted_days, curve = sorted(exact[agency]), [
            point.days_to_close for point in points
        ]
        assert [point.duration_count for point in points] == [len(sorted_days)] * 101
        assert (curve[0], curve[-1], curve) == (
            sorted_days[0],
            sorted_days[-1],
            sorted(curve),
        )
        assert all(
            is_within_rank_tolerance(sorted_days, value, percent)
            for percent, value in enumerate(curve)
        )


def test_quantile_at_selects_percentiles_from_curve(spark, data_dir):
    durations_sql = "SELECT borough_trim, hours / 24 FROM dated WHERE hours >= 0"
    exact = group_by_key(run_reference_query(durations_sql, data_dir))
    for borough, *quantiles in steps.quantile_at(spark, data_dir).collect():
        sorted_days = sorted(exact.pop(borough))
        assert all(
            is_within_rank_tolerance(sorted_days, *pair)
            for pair in zip(quantiles, (50, 90, 99))
        )
    assert not exact


def test_merged_daily_sketches_are_within_two_percent_in_rank(spark, data_dir):
    durations_sql = (
        "SELECT month_start, borough_tidy, hours / 24 FROM dated WHERE hours >= 0"
    )
    exact = cube_by_month_and_borough(run_reference_query(durations_sql, data_dir))
    for row in estimates.approx_rollup_quantiles(spark, data_dir).collect():
        sorted_days = sorted(exact.pop((row.month_start, row.borough)))
        assert row.duration_count == len(sorted_days)
        assert (
            quantile(sorted_days, 48)
            <= row.median_days_to_close
            <= quantile(sorted_days, 52)
        )
        assert (
            quantile(sorted_days, 88)
            <= row.p90_days_to_close
            <= quantile(sorted_days, 92)
        )
    assert not exact


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    reference_sql = """
        SELECT month_start, borough_tidy, {
            key: if(unique_key_trim != '', unique_key, NULL),
            point: if(is_located, lat || ' ' || lon, NULL)}
        FROM dated"""
    exact = cube_by_month_and_borough(run_reference_query(reference_sql, data_dir))
    for row in estimates.approx_distinct_counts(spark, data_dir).collect():
        records = exact.pop((row.month_start, row.borough))
        expected = [
            len({record[name] for record in records} - {None})
            for name in ("key", "point")
        ]
        assert row.row_count == len(records)
        assert [row.approx_keys, row.approx_points] == pytest.approx(
            expected, rel=0.05, abs=2
        )
    assert not exact


def test_frequent_locations_match_exact_counts(spark, data_dir):
    counts = Counter(
        run_reference_query("SELECT lat, lon FROM requests WHERE is_located", data_dir)
    )
    total = counts.total()
    expected = [
        (*point, count, total)
        for point, count in counts.items()
        if count >= 0.0015 * total
    ]
    assert_same_rows(
        estimates.approx_frequent_locations(spark, data_dir).collect(), expected
    )


def split_train_test(data_dir, feature_sql, outcome_sql):
    """Split by creation time into training (feature, outcome) pairs and test pairs by key."""
    rows = run_reference_query(
        f"""SELECT created < '{estimates.TRAINING_END}', unique_key, {feature_sql}, {outcome_sql} AS outcome
        FROM newest_request WHERE created IS NOT NULL AND outcome IS NOT NULL""",
        data_dir,
    )
    train_set = [(feature, value) for is_train, _, feature, value in rows if is_train]
    return train_set, {
        key: (feature, value) for is_train, key, feature, value in rows if not is_train
    }


def keys_and_outcomes(test_set):
    return sorted((key, outcome) for key, (_, outcome) in test_set.items())


def fit_baseline(train_set, agg_func):
    """Aggregate training outcomes per feature value; unseen values get the overall aggregate."""
    overall = agg_func([value for _, value in train_set])
    by_feature = {
        feature: agg_func(outcomes)
        for feature, outcomes in group_by_key(train_set).items()
    }
    return defaultdict(lambda: overall, by_feature)


def test_closure_time_model_beats_agency_medians_on_holdout(spark):
    def mean_abs_log_error(pairs):
        return fmean(abs(math.log1p(24 * a) - math.log1p(24 * b)) for a, b in pairs)

    train_set, test_set = split_train_test(
        sample_dir("sf0.01"), "agency_tidy", "hours / 24"
    )
    rows = estimates.predict_days_to_close(spark, sample_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == keys_and_outcomes(test_set)
    medians = fit_baseline(train_set, median_low)
    baseline_error = mean_abs_log_error(
        (days, medians[agency]) for agency, days in test_set.values()
    )
    assert mean_abs_log_error(row[1:] for row in rows) < baseline_error


def test_lateness_model_beats_agency_late_rates_on_holdout(spark):
    train_set, test_set = split_train_test(
        sample_dir("sf0.01"), "agency_tidy", "is_late"
    )
    rows = estimates.predict_late_closure(spark, sample_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == keys_and_outcomes(test_set)
    assert all(0 <= row.late_probability <= 1 for row in rows)
    late_rates = fit_baseline(train_set, fmean)
    baseline_brier = fmean(
        (late - late_rates[agency]) ** 2 for agency, late in test_set.values()
    )
    assert (
        fmean((row.is_late - row.late_probability) ** 2 for row in rows)
        < baseline_brier
    )


def test_routing_model_is_as_accurate_as_descriptor_lookup(spark):
    agency_sql = "nullif(agency_trim, '')"
    train_set, test_set = split_train_test(
        sample_dir("sf0.01"), "descriptor_tidy", agency_sql
    )
    rows = estimates.suggest_agency(spark, sample_dir("sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == keys_and_outcomes(test_set)
    assert all(0 <= row.confidence <= 1 for row in rows)
    modes = fit_baseline(
        train_set, lambda codes: max(sorted(set(codes)), key=codes.count)
    )
    baseline_accuracy = fmean(
        code == modes[descriptor] for descriptor, code in test_set.values()
    )
    assert (
        fmean(row.actual_agency == row.predicted_agency for row in rows)
        >= baseline_accuracy - 0.01
    )


def test_saved_models_score_unseen_categories_without_target_leakage(spark, tmp_path):
    model_dir = str(tmp_path)
    due = "2025-01-03T10:00:00"
    train_df = stage_requests(
        raw_table(spark, [request(closed_date="2025-01-02T10:00:00")] * 30)
    )
    unseen = {
        "agency": "NEW",
        "complaint_type": None,
        "descriptor": "Comet",
        "due_date": due,
    }
    outcomes = [{}, {"closed_date": "2099-01-01T00:00:00", "status": "Closed"}]
    test_df = stage_requests(
        raw_table(spark, [request(**unseen, **outcome) for outcome in outcomes])
    )

    closure.train_closure_time(train_df, model_dir)
    closure.train_lateness(train_df, model_dir)
    routing.train_routing(train_df, model_dir)
    ((days,),) = set(
        values(closure.predict_closure_time(test_df, model_dir), "predicted_days")
    )
    ((probability,),) = set(
        values(closure.predict_lateness(test_df, model_dir), "late_probability")
    )
    assert days == pytest.approx(1, abs=0.01) and 0 < probability < 0.05
    assert (
        values(routing.suggest_agency(test_df, model_dir), "predicted_agency")
        == [("AAA",)] * 2
    )


def test_forecast_beats_weekday_means_without_lookahead(spark):
    start = estimates.FORECAST_START
    input_dir = sample_dir("sf0.01")
    counts = Counter(
        run_reference_query(
            "SELECT borough_tidy, agency_tidy, created_day FROM dated", input_dir
        )
    )
    rows = estimates.forecast_daily_volume(spark, input_dir).collect()

    pairs = {(borough, agency) for borough, agency, day in counts if day < start}
    keys = [
        (*pair, start + timedelta(days=offset))
        for pair in pairs
        for offset in range(28)
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, counts[key]) for key in keys
    )

    def weekday_mean(borough, agency, day):
        first_day = start + timedelta(days=(day - start).days % 7)
        return fmean(
            counts[borough, agency, first_day - timedelta(weeks=n)]
            for n in (1, 2, 3, 4)
        )

    baseline_mse = fmean((counts[key] - weekday_mean(*key)) ** 2 for key in keys)
    assert (
        fmean((row.actual_count - row.predicted_count) ** 2 for row in rows)
        < baseline_mse
    )

    history_df = inputs.read_raw_requests(spark, input_dir).filter(
        F.col("created_date") < start.isoformat()
    )
    no_lookahead_df = forecast.forecast_daily_volume(
        stage_requests(history_df), start
    ).drop("actual_count")
    assert_same_rows(
        no_lookahead_df.collect(), [(*row[:3], row.predicted_count) for row in rows]
    )


def test_forecast_handles_level_shifts_seasonality_and_outliers(spark):
    start = date(2025, 12, 1)
    rng = np.random.default_rng(1)
    # Daily request count as a function of the day offset from the forecast start (a Monday).
    scenarios = {
        "GREW IN SEPTEMBER": lambda day: 2 if day < -90 else 20,
        "GREW LATELY": lambda day: 2 if day < -25 else 20,
        "MONDAY PEAK": lambda day: 2 if day % 7 else 40,
        "OLD FLOOD": lambda day: 3000 if day == -40 else 2,
        "RECENT FLOOD": lambda day: 3000 if day == -3 else 2,
    }
    days = range(-200, 28)
    counts = {
        name: {day: volume(day) + rng.integers(3) for day in days}
        for name, volume in scenarios.items()
    }
    rows = [
        request(borough=name, created_date=f"{start + timedelta(day)}T10:00:00")
        for name, daily in counts.items()
        for day, count in daily.items()
        for _ in range(count)
    ]
    forecasts = forecast.forecast_daily_volume(
        stage_requests(raw_table(spark, rows)), start
    ).collect()
    errors = group_by_key(
        (row.borough, row.actual_count - row.predicted_count) for row in forecasts
    )
    for name, daily in counts.items():
        weekday_means = [
            fmean(daily[day - 7 * week] for week in (1, 2, 3, 4)) for day in range(7)
        ]
        baseline_error = math.hypot(
            *(daily[day] - weekday_means[day % 7] for day in range(28))
        )
        assert math.hypot(*errors[name]) <= 1.1 * baseline_error, name


def test_routing_matches_rare_descriptors_and_uses_tokens_when_unseen_or_tied(
    spark, tmp_path
):
    routes = {f"broken thing {i}": "BBB" if i % 5 else "AAA" for i in range(1000)}
    train_rows = [
        request(descriptor=text, agency=agency) for text, agency in routes.items()
    ] * 3
    train_rows += [
        request(descriptor="broken tie", agency=agency) for agency in ("AAA", "BBB")
    ]
    train_rows += [request(descriptor="loud music", agency="CCC")] * 30
    routing.train_routing(stage_requests(raw_table(spark, train_rows)), str(tmp_path))

    expected = routes | {"broken tie": "BBB", "LOUD party": "CCC"}
    test_df = stage_requests(
        raw_table(spark, [request(descriptor=text) for text in expected])
    )
    predictions_df = routing.suggest_agency(test_df, str(tmp_path))
    assert dict(values(predictions_df, "descriptor", "predicted_agency")) == expected


def test_closure_models_weight_requests_equally_and_do_not_clip_durations(
    spark, tmp_path
):
    def make_request(day, closed_after, due_after=0):
        created = datetime(2025, 1, 1) + timedelta(days=day)
        closed, due = (
            (created + timedelta(n)).isoformat() for n in (closed_after, due_after)
        )
        return request(
            created_date=created.isoformat(), closed_date=closed, due_date=due
        )

    def stage_rows(rows):
        return stage_requests(raw_table(spark, rows))

    model_dir = str(tmp_path)
    peak_rows = [make_request(0, closed_after=0)] * 300
    train_df = stage_rows(
        [*(make_request(7 * week, closed_after=100) for week in range(100)), *peak_rows]
    )
    closure.train_closure_time(train_df, model_dir)
    closure.train_lateness(train_df, model_dir)
    test_df = stage_rows(
        [make_request(0, 0, due_after=days) for days in (-1, 50, 200, 900_000)]
    )
    assert set(
        values(closure.predict_closure_time(test_df, model_dir), "predicted_days")
    ) == {(0,)}
    predictions = (
        closure.predict_lateness(test_df, model_dir).orderBy("due_datetime").collect()
    )
    assert [row.late_probability for row in predictions] == pytest.approx(
        [1, 0.25, 0, 0], abs=0.01
    )


def test_postal_areas_are_assigned_to_nearest_centroid(spark, data_dir):
    reference_sql = """SELECT incident_zip_trim, complaint_type_tidy FROM dated
        WHERE regexp_full_match(incident_zip_trim, '[0-9]{5}')"""
    by_code = group_by_key(run_reference_query(reference_sql, data_dir))
    areas = {
        code: Counter(kinds)
        for code, kinds in sorted(by_code.items())
        if len(kinds) >= 5
    }
    rows = sorted(estimates.cluster_areas_by_mix(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (code, mix.total()) for code, mix in areas.items()
    ]

    kinds = sorted(set().union(*areas.values()))
    features = np.array(
        [[mix[kind] / mix.total() for kind in kinds] for mix in areas.values()]
    )
    cluster_ids = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
    centroids = np.array(
        [features[cluster_ids == i].mean(axis=0) for i in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(cluster_ids)
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


@pytest.mark.parametrize(
    ("kinds", "numbers"), [("aaa", [1, 1, 1]), ("baab", [1, 2, 2, 1])]
)
def test_fewer_distinct_mixes_give_fewer_clusters(spark, kinds, numbers):
    rows = [
        request(incident_zip=f"0000{n}", complaint_type=kind)
        for n, kind in enumerate(kinds)
    ]
    clusters_df = area_mix.cluster_areas_by_mix(
        stage_requests(raw_table(spark, rows * 5))
    )
    assert [row[2:] for row in values(clusters_df)] == [
        (cluster_id, 0.0) for cluster_id in numbers
    ]


def one_hot_encode(labels):
    return np.array(labels)[:, None] == np.unique(labels)


def test_delay_factors_match_least_squares_solution(spark, data_dir):
    reference_sql = """SELECT community_board_tidy, complaint_type_tidy, ln(1 + hours)
        FROM dated WHERE hours >= 0"""
    boards, kinds, log_hours = zip(*run_reference_query(reference_sql, data_dir))
    names, counts = np.unique(boards, return_counts=True)
    design_matrix = np.hstack([one_hot_encode(boards), one_hot_encode(kinds)]).astype(
        float
    )
    effects = np.linalg.lstsq(design_matrix, log_hours)[0][: len(names)]
    factors = np.exp(effects - np.average(effects, weights=counts))
    assert sorted(estimates.board_delay_factors(spark, data_dir).collect()) == [
        (name, count, pytest.approx(factor, rel=1e-8))
        for name, count, factor in zip(names, counts, factors)
    ]


def test_disconnected_boards_are_centred_separately(spark):
    rows = [
        request(
            community_board=board,
            complaint_type=kind,
            closed_date=f"2025-01-01T{hour}:00:00",
        )
        for board, kind, hour in [("A", "x", 10), ("B", "x", 13), ("C", "y", 23)]
    ]
    factors_df = delay.estimate_delay_factors(stage_requests(raw_table(spark, rows)))
    assert_same_rows(
        factors_df.collect(), [("A", 1, 0.5), ("B", 1, 2.0), ("C", 1, 1.0)]
    )


def test_poverty_coefficients_match_least_squares_solution(spark, data_dir):
    reference_sql = """
        SELECT complaint_type_tidy, ln(1 + hours), poverty_share, renter_share, isodow(created) > 5
        FROM dated JOIN latest_profiles ON area_code = community_board_trim
        WHERE area_type = 'community_board' AND hours >= 0
            AND poverty_share BETWEEN 0 AND 1 AND renter_share BETWEEN 0 AND 1"""
    kinds, log_hours, *terms = zip(*run_reference_query(reference_sql, data_dir))
    solution = np.linalg.lstsq(
        np.column_stack([*terms, one_hot_encode(kinds)]), log_hours
    )[0]
    assert estimates.closure_poverty_regression(spark, data_dir).collect() == [
        (term, pytest.approx(coefficient, rel=1e-8), len(log_hours))
        for term, coefficient in zip(delay.TERMS, solution)
    ]


@pytest.mark.parametrize("boards", [("01 CORVANE",), ("01 CORVANE", "02 CORVANE")])
def test_coefficients_are_null_with_too_few_boards(spark, boards):
    input_dir = sample_dir("sf0.01")
    staged_df = inputs.read_staged_requests(spark, input_dir).filter(
        F.col("community_board").isin(*boards)
    )
    rows = delay.fit_poverty_regression(
        staged_df, read_table(spark, input_dir, "area_profiles")
    ).collect()
    assert [(row.coefficient, row.row_count > 0) for row in rows] == [(None, True)] * 3
