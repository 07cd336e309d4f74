"""Queries for the operations report. They read only marts, never request-level data."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import safe_divide
from wardlight.functions.times import month_bucket
from wardlight.operators.counting import sum_counts
from wardlight.operators.marts import DETAIL_LABELS
from wardlight.operators.measures import CLOSURE_RATES, OUTCOME_COUNTS, VOLUME_COUNTS
from wardlight.operators.ordering import (
    descending_order,
    top_k,
    top_per_group,
    with_ranks,
)
from wardlight.schema import LOAD_COLUMN, MONTH_COLUMN

AREA_LEVELS = ("borough", "council_district", "community_board")
SLICED_LABELS = (*AREA_LEVELS, "agency", "complaint_type")
HOURLY_DIMENSIONS = (
    "created_date",
    "created_hour",
    "day_of_week",
    "hour_of_day",
    *DETAIL_LABELS,
)
QUANTILES = ("median_days_to_close", "p90_days_to_close")
# Maps each ranking on the complaint page to the measure it is sorted by.
RANKINGS = {
    "volume": "request_count",
    "slowest": "median_days_to_close",
    "backlog": "open_request_count",
}


@dataclass(frozen=True)
class Slicers:
    """Report filters. The date range is inclusive, and an unset slicer applies no filter."""

    first_day: date | None = None
    last_day: date | None = None
    borough: Collection[str] | None = None
    council_district: Collection[str] | None = None
    community_board: Collection[str] | None = None
    agency: Collection[str] | None = None
    complaint_type: Collection[str] | None = None

    def _conditions(self) -> Iterator[tuple[str, Column]]:
        if self.first_day:
            yield "created_date", F.col("created_date") >= self.first_day
        if self.last_day:
            yield "created_date", F.col("created_date") <= self.last_day
        for label in SLICED_LABELS:
            selection = getattr(self, label)
            if selection is not None:
                allowed_values = (
                    [selection] if isinstance(selection, str) else list(selection)
                )
                yield label, F.col(label).isin(allowed_values)

    def apply(self, mart: DataFrame) -> DataFrame:
        """Filter the mart by every slicer. Predicates are pushed down to the Parquet scan.

        If the mart includes its month partition column, only the selected months are scanned.
        """
        if MONTH_COLUMN in mart.columns:
            start_date = self.first_day or date.min
            end_date = self.last_day or date.max
            mart = mart.filter(
                F.col(MONTH_COLUMN).between(str(start_date)[:7], str(end_date)[:7])
            )
        for column, condition in self._conditions():
            if column not in mart.columns:
                raise ValueError(f"this mart cannot be sliced by {column}")
            mart = mart.filter(condition)
        return mart.drop(MONTH_COLUMN, LOAD_COLUMN)


NO_FILTERS = Slicers()


def _unweighted_mean(measure: str) -> Column:
    """Average a stored, rounded measure, summing as decimal so row order has no effect."""
    sum_sql = f"CAST(sum(CAST({measure} AS DECIMAL(18, 4))) AS DOUBLE)"
    return safe_divide(sum_sql, f"count({measure})").alias(f"avg_{measure}")


def overview_kpis(daily_borough: DataFrame, slicers: Slicers = NO_FILTERS) -> DataFrame:
    """Compute the overview KPIs. `avg_` metrics average mart rows and are not citywide medians."""
    return slicers.apply(daily_borough).agg(
        F.sum("request_count").alias("total_requests"),
        F.sum("closed_request_count").alias("closed_requests"),
        F.sum("open_request_count").alias("open_requests"),
        safe_divide("sum(closed_request_count)", "sum(request_count)").alias(
            "closure_rate"
        ),
        *(_unweighted_mean(name) for name in (*QUANTILES, "closed_request_share")),
    )


def daily_volume(daily_borough: DataFrame, slicers: Slicers = NO_FILTERS) -> DataFrame:
    """Return total, closed and open request counts per day."""
    return sum_counts(slicers.apply(daily_borough), ["created_date"]).orderBy(
        "created_date"
    )


def borough_overview(
    daily_borough: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return each borough's request count and the unweighted mean of its daily medians."""
    return (
        slicers.apply(daily_borough)
        .groupBy("borough")
        .agg(
            F.sum("request_count").alias("request_count"),
            _unweighted_mean("median_days_to_close"),
        )
    )


def borough_daily_trend(
    daily_borough: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return each borough's daily counts, closure times and closure rates."""
    output_cols = [
        "borough",
        "created_date",
        *VOLUME_COUNTS,
        *QUANTILES,
        *CLOSURE_RATES,
    ]
    return (
        slicers.apply(daily_borough)
        .select(*output_cols)
        .orderBy("borough", "created_date")
    )


def borough_date_matrix(
    daily_borough: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Pivot request counts by day for each month and borough. Days without requests are null."""
    day_aggs = (
        F.expr(
            f"sum(request_count) FILTER (WHERE day(created_date) = {day}) AS day_{day:02}"
        )
        for day in range(1, 32)
    )
    return (
        slicers.apply(daily_borough)
        .groupBy(month_bucket("created_date").alias("month_start"), "borough")
        .agg(*day_aggs, F.sum("request_count").alias("total_requests"))
    )


def get_top_complaint_types(
    complaint_types: DataFrame, ranking: str, top: int = 15
) -> DataFrame:
    """Return the top complaint types for one of the `RANKINGS`, with its sort measure."""
    measure = RANKINGS[ranking]
    measure_df = complaint_types.select("complaint_type", measure)
    return top_k(measure_df, measure, top, ties=["complaint_type"])


def complaint_rankings(
    complaint_types: DataFrame, slicers: Slicers = NO_FILTERS, top: int = 15
) -> DataFrame:
    """Return all `RANKINGS` in one table, keyed by `ranking` and `place`."""
    scores_sql = ", ".join(
        f"'{name}', double({measure})" for name, measure in RANKINGS.items()
    )
    filtered_df = slicers.apply(complaint_types)
    scores_df = filtered_df.selectExpr(
        "*", f"explode(map({scores_sql})) AS (ranking, score)"
    )
    top_df = top_per_group(
        scores_df, ["ranking"], descending_order("score", ["complaint_type"]), top
    )
    output_cols = [
        "complaint_type",
        "request_count",
        "open_request_count",
        "median_days_to_close",
    ]
    return top_df.select("ranking", "place", *output_cols)


def complaint_detail(
    complaint_types: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the complaint detail table. Slicers filter rows without recomputing shares."""
    output_cols = [
        "complaint_type",
        *VOLUME_COUNTS,
        "request_share",
        *QUANTILES,
        *CLOSURE_RATES,
    ]
    return slicers.apply(complaint_types).select(*output_cols)


def agency_volume(agencies: DataFrame, slicers: Slicers = NO_FILTERS) -> DataFrame:
    """Return total, closed and open request counts per agency code, across all its names."""
    return sum_counts(slicers.apply(agencies), ["agency"])


def agency_chart(
    agencies: DataFrame, measures: Sequence[str], slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the data for an agency bar chart, sorted by the first measure descending."""
    agency_cols = ["agency", "agency_name"]
    chart_df = slicers.apply(agencies).select(*agency_cols, *measures)
    return chart_df.orderBy(*descending_order(measures[0], agency_cols))


def agency_detail(agencies: DataFrame, slicers: Slicers = NO_FILTERS) -> DataFrame:
    """Return the agency detail table, with descending ranks computed after filtering."""
    detail_df = slicers.apply(agencies).select(
        "agency",
        "agency_name",
        *VOLUME_COUNTS,
        "request_share",
        "complaint_type_count",
        *QUANTILES,
        *CLOSURE_RATES,
    )
    ranks = {
        "median_rank": "median_days_to_close",
        "p90_rank": "p90_days_to_close",
        "closed_share_rank": "closed_request_share",
    }
    return with_ranks(detail_df, ranks)


def geography_ranking(
    daily_geography: DataFrame,
    slicers: Slicers = NO_FILTERS,
    levels: Sequence[str] = AREA_LEVELS,
) -> DataFrame:
    """Return counts per area, ranked by request count within each geographic level."""
    counts_df = sum_counts(slicers.apply(daily_geography), levels)
    unpivoted_df = counts_df.unpivot(
        list(VOLUME_COUNTS), list(levels), "area_type", "area_code"
    )
    area_counts_df = sum_counts(unpivoted_df, ["area_type", "area_code"])
    return with_ranks(
        area_counts_df, {"area_rank": "request_count"}, within=["area_type"]
    )


def complaint_trend(
    daily_geography: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return daily counts per complaint type within the selected areas."""
    return sum_counts(
        slicers.apply(daily_geography), ["created_date", "complaint_type"]
    )


def hourly_breakdown(
    hourly_detail: DataFrame,
    dimensions: Sequence[str] = ("agency", "day_of_week", "hour_of_day"),
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Sum counts by any of the mart's keys, `day_of_week` (1 is Monday) and `hour_of_day`."""
    time_cols = {
        "day_of_week": F.weekday("created_date") + 1,
        "hour_of_day": F.hour("created_hour"),
    }
    return sum_counts(
        slicers.apply(hourly_detail).withColumns(time_cols), dimensions, OUTCOME_COUNTS
    )
