"""Forecast daily request volume for the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.counting import count_by, sum_counts
from wardlight.operators.marts import with_created_date
from wardlight.operators.staging import normalize_labels
from wardlight.scratch import materialize

_SERIES_KEYS = ["borough", "agency"]
# A week with this many requests has weight 0.5 in its agency's seasonality. Weights saturate at 1.
_HALF_WEIGHT_REQUESTS = 30


def _compute_weekly_seasonality(history_df: DataFrame) -> DataFrame:
    """Compute each agency's share of weekly requests per `weekday`, over its full history.

    Weeks are averaged as shares, so a volume spike counts like any other busy week. A uniform
    prior worth one week keeps a small agency's pattern from overfitting to noise.
    """
    week_window = Window.partitionBy("agency", "week")
    weighted_share = F.col("request_count") / (
        F.sum("request_count").over(week_window) + _HALF_WEIGHT_REQUESTS
    )
    shares = (
        f"(sum(IF(weekday = {day}, vote, 0)) + 1 / 7) / (sum(vote) + 1)"
        for day in range(7)
    )
    return (
        sum_counts(history_df, ["agency", "week", "weekday"], ["request_count"])
        .withColumn("vote", weighted_share)
        .groupBy("agency")
        .agg(F.expr(f"array({', '.join(shares)}) AS pattern"))
    )


def forecast_daily_volume(
    staged: DataFrame, start: date, days: int = 28, level_weeks: int = 4
) -> DataFrame:
    """Return `predicted_count` and `actual_count` per borough, agency and day from `start`.

    A series' own weekday means over the last `level_weeks` are specific but noisy. Distributing the
    same volume by the agency's long-run seasonality is stable but may be biased. Each series is
    shrunk from the first estimate towards the second to the extent that week-to-week variance
    explains their difference (James and Stein, 1961). This preserves real peaks and growth without
    clipping any counts. Rows on or after `start` do not affect predictions.
    """
    if level_weeks < 2:
        raise ValueError("noise cannot be measured on fewer than two weeks")
    day_offset = F.datediff("created_date", F.lit(start)).alias("ahead")
    daily_df = materialize(
        count_by(
            normalize_labels(with_created_date(staged), *_SERIES_KEYS),
            [*_SERIES_KEYS, day_offset],
        ),
        "daily",
    )
    history_df = daily_df.filter("ahead < 0").selectExpr(
        "*", "floor(ahead / 7) AS week", "pmod(ahead, 7) AS weekday"
    )
    recent_count = f"double(IF(week >= {-level_weeks}, request_count, 0))"
    means = ", ".join(
        f"sum(IF(weekday = {day}, {recent_count}, 0)) / {level_weeks}"
        for day in range(7)
    )

    def sum_array(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0D, (so_far, value) -> so_far + value)"

    residual_ss = (
        f"squares - {level_weeks} * {sum_array('transform(own, mean -> mean * mean)')}"
    )
    squared_distance = sum_array("zip_with(own, pooled, (a, b) -> pow(a - b, 2))")
    return (
        history_df.groupBy(*_SERIES_KEYS)
        .agg(
            F.expr(f"array({means}) AS own"),
            F.expr(f"sum(pow({recent_count}, 2)) AS squares"),
        )
        .join(_compute_weekly_seasonality(history_df), "agency")
        .withColumn(
            "pooled", F.expr(f"transform(pattern, share -> share * {sum_array('own')})")
        )
        .withColumn(
            "noise",
            F.expr(f"greatest({residual_ss}, 0) / {level_weeks * (level_weeks - 1)}"),
        )
        .withColumn("pull", F.expr(f"least(try_divide(noise, {squared_distance}), 1)"))
        .withColumn("ahead", F.expr(f"explode(sequence(0, {days - 1}))"))
        .join(daily_df, [*_SERIES_KEYS, "ahead"], "left")
        .selectExpr(
            *_SERIES_KEYS,
            f"date_add(DATE '{start}', ahead) AS forecast_date",
            "coalesce(request_count, 0) AS actual_count",
            "(1 - pull) * own[ahead % 7] + pull * pooled[ahead % 7] AS predicted_count",
        )
    )
