"""Sketches and models. Predictors are trained on January to September and tested on later data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.analysis import sketches
from wardlight.functions.text import is_not_blank, trim_whitespace
from wardlight.functions.times import time_literal
from wardlight.models import area_mix, closure, delay, forecast, routing
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_without_pushdown,
)
from wardlight.operators.versions import current_requests
from wardlight.queries.inputs import (
    create_empty_warehouse,
    read_raw_requests,
    read_staged_requests,
)
from wardlight.scratch import materialize, new_scratch_path
from wardlight.sources.tables import read_table

TRAINING_END = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 4)

_CLOSURE_INPUTS = (
    "closed_date",
    "due_date",
    "agency",
    "complaint_type",
    "community_board",
)


def _write_and_read_mart(df: DataFrame, name: str) -> DataFrame:
    warehouse = create_empty_warehouse(df.sparkSession)
    warehouse.write(df, warehouse.mart_table(name))
    return warehouse.read(warehouse.mart_table(name))


def _train_test_split(
    rows: DataFrame, columns: Sequence[str], condition: Column
) -> tuple[DataFrame, DataFrame]:
    requests_df = filter_valid_created_time(
        current_requests(rows, ["created_date", *columns])
    )
    requests_df = materialize(
        filter_without_pushdown(requests_df, condition), "requests"
    )
    is_train = F.col("created_datetime") < time_literal(TRAINING_END)
    return requests_df.filter(is_train), requests_df.filter(~is_train)


def approx_closure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's closure time distribution as 101 approximate percentiles."""
    percentiles_df = sketches.closure_percentiles(read_staged_requests(spark, data_dir))
    exploded_df = percentiles_df.select(
        "*", F.posexplode("percentiles").alias("percentile_no", "days_to_close")
    )
    return exploded_df.select(
        "agency", "percentile_no", "duration_count", "days_to_close"
    )


def approx_rollup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and p90 closure time by month and borough from stored daily sketches."""
    daily_df = sketches.duration_sketches(read_staged_requests(spark, data_dir))
    return sketches.rollup_durations(
        _write_and_read_mart(daily_df, "duration_sketches")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests and locations by month and borough from stored sketches."""
    monthly_df = sketches.distinct_sketches(read_staged_requests(spark, data_dir))
    return sketches.rollup_distinct(
        _write_and_read_mart(monthly_df, "distinct_sketches")
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations whose request volume skews their area's metrics."""
    return sketches.frequent_locations(read_staged_requests(spark, data_dir))


def predict_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual days to close for each request in the test set."""
    has_label = F.col("days_to_close").isNotNull()
    train_df, test_df = _train_test_split(
        read_raw_requests(spark, data_dir), _CLOSURE_INPUTS, has_label
    )
    model_path = new_scratch_path(spark, "model")
    closure.train_closure_time(train_df, model_path)
    scored_df = closure.predict_closure_time(test_df, model_path)
    return scored_df.selectExpr(
        "unique_key", "days_to_close AS actual_days", "predicted_days"
    )


def predict_late_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late closure probability and actual outcome for each request in the test set."""
    has_label = F.col("is_late").isNotNull()
    train_df, test_df = _train_test_split(
        read_raw_requests(spark, data_dir), _CLOSURE_INPUTS, has_label
    )
    model_path = new_scratch_path(spark, "model")
    closure.train_lateness(train_df, model_path)
    scored_df = closure.predict_lateness(test_df, model_path)
    return scored_df.select("unique_key", "is_late", "late_probability")


def suggest_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual agency for each request in the test set."""
    columns = ["agency", *routing.INPUT_COLUMNS]
    train_df, test_df = _train_test_split(
        read_raw_requests(spark, data_dir), columns, is_not_blank("agency")
    )
    model_path = new_scratch_path(spark, "model")
    routing.train_routing(train_df, model_path)
    return routing.suggest_agency(test_df, model_path).select(
        "unique_key",
        trim_whitespace("agency").alias("actual_agency"),
        "predicted_agency",
        "confidence",
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily requests per borough and agency for the last four weeks of the year."""
    return forecast.forecast_daily_volume(
        read_staged_requests(spark, data_dir), FORECAST_START
    )


def cluster_areas_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal areas into four clusters by complaint mix."""
    return area_mix.cluster_areas_by_mix(read_staged_requests(spark, data_dir))


def board_delay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each community board's relative closure time, controlling for complaint mix."""
    return delay.estimate_delay_factors(read_staged_requests(spark, data_dir))


def closure_poverty_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress closure time on poverty, renting and weekends, controlling for complaint mix."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    return delay.fit_poverty_regression(
        read_staged_requests(spark, data_dir), profiles_df
    )
