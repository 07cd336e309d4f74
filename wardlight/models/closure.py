"""Predict a new request's closure time and its probability of missing the deadline.

Both models use only features known at creation. The log wait time is a baseline plus one effect
per factor, fitted with medians because a few closing times are off by decades.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import MICROS_PER_MINUTE, epoch_micros
from wardlight.models.storage import load_table, store_table
from wardlight.operators.counting import count_by, union_all
from wardlight.operators.measures import closure_hours
from wardlight.operators.skew import broadcast_if_small, materialize_with_size
from wardlight.operators.staging import normalize_labels, filter_valid_duration
from wardlight.scratch import materialize

_LABELS = ("agency", "complaint_type", "community_board")
# Factors in fitting order, each with the request count at which a level's effect is shrunk by
# half. An unseen level has zero effect, so its prediction falls back on the other factors.
_SHRINKAGE_WEIGHTS = {
    "baseline": 0,
    "agency": 0.5,
    "complaint_type": 4,
    "community_board": 40,
    "weekend": 40,
}

# Residuals from the expected log wait are discretized into this many bins per log unit.
# Timestamps before creation go into a sentinel bin below all others.
_BINS_PER_UNIT = 50
_BEFORE_CREATION_BIN = -(2**31)


def _with_factors(staged: DataFrame) -> DataFrame:
    weekend = F.expr("string(weekday(date(created_datetime)) >= 5)")
    return normalize_labels(staged, *_LABELS).withColumns(
        {"baseline": F.lit("all"), "weekend": weekend}
    )


def _fit_effects(staged: DataFrame, log_wait: Column) -> DataFrame:
    """Return (factor, level, effect), fitting each factor to the remaining residual (`rest`).

    Requests are weighted equally. Rounding to two decimals bounds each median's aggregation state.
    """
    grain = [*_SHRINKAGE_WEIGHTS, F.round(log_wait, 2).alias("rest")]
    cells_df = materialize(
        count_by(_with_factors(filter_valid_duration(staged)), grain, "requests"),
        "cells",
    )
    median = F.percentile(F.round("rest", 2), 0.5, F.col("requests"))
    effect_dfs = []
    for factor, prior_weight in _SHRINKAGE_WEIGHTS.items():
        effect = median * F.sum("requests") / (F.sum("requests") + prior_weight)
        by_level_df = cells_df.groupBy(factor).agg(effect.alias("effect"))
        levels_df, size = materialize_with_size(by_level_df, "effects")
        effect_dfs.append(
            levels_df.selectExpr(
                f"'{factor}' AS factor", f"{factor} AS level", "effect"
            )
        )
        joined_df = cells_df.join(broadcast_if_small(levels_df, size["bytes"]), factor)
        cells_df = joined_df.withColumn("rest", F.expr("rest - effect")).drop("effect")
    return union_all(effect_dfs)


def _with_expected_log_wait(staged: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add `expected`, the log of the predicted median wait."""
    (baseline,) = effects_df.selectExpr(
        "sum(IF(factor = 'baseline', effect, 0))"
    ).first()
    effects_df = broadcast_if_small(effects_df)
    requests_df = _with_factors(staged).withColumn("expected", F.lit(baseline or 0.0))
    for factor in (*_LABELS, "weekend"):
        levels_df = effects_df.filter(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", "effect"
        )
        requests_df = (
            requests_df.join(levels_df, factor, "left")
            .withColumn("expected", F.expr("expected + coalesce(effect, 0)"))
            .drop("effect")
        )
    return requests_df


def train_closure_time(staged: DataFrame, folder: str) -> None:
    """Fit and save the closure-time model, using requests with a valid duration."""
    effects_df = _fit_effects(staged, F.log1p(closure_hours()))
    store_table(effects_df, folder, "closure_effects")


def predict_closure_time(staged: DataFrame, folder: str) -> DataFrame:
    """Return requests with normalized labels and `predicted_days`, the predicted median wait."""
    expected_df = _with_expected_log_wait(
        staged, load_table(staged.sparkSession, folder, "closure_effects")
    )
    predicted_days = F.expr("expm1(greatest(expected, 0D)) / 24 AS predicted_days")
    return expected_df.select(*staged.columns, predicted_days)


def _log_minutes_until(time_col: str) -> Column:
    minutes = (
        epoch_micros(time_col) - epoch_micros("created_datetime")
    ) / MICROS_PER_MINUTE
    return F.log(F.greatest(minutes, F.lit(1.0)))


def _residual_bin(time_col: str) -> Column:
    """Bin the difference between the log wait until `time_col` and the expected log wait."""
    bin_idx = F.floor(
        (_log_minutes_until(time_col) - F.col("expected")) * _BINS_PER_UNIT
    )
    is_before_creation = F.col(time_col) < F.col("created_datetime")
    return F.when(is_before_creation, _BEFORE_CREATION_BIN).when(
        ~is_before_creation, bin_idx
    )


def _estimate_survival_function(residuals_df: DataFrame) -> DataFrame:
    """Return the smoothed share of residuals above each `step`, padding the range by one bin."""
    # Bins are log-scaled, so even waits of millennia produce only a few thousand of them.
    regular_bin = f"nullif(step, {_BEFORE_CREATION_BIN})"
    histogram_df = count_by(residuals_df, ["step"], "n").agg(
        F.expr("collect_list(struct(step, n)) AS bins"),
        F.expr("zeroifnull(sum(n)) AS total"),
        F.expr(
            f"sequence(zeroifnull(min({regular_bin})) - 1, zeroifnull(max({regular_bin})) + 1) AS span"
        ),
    )
    # Residuals in the same bin are ties, so half of them count as above it.
    bin_contribution = "bin.n * (1 + sign(bin.step - step)) / 2"
    tail_count = f"aggregate(bins, 0D, (so_far, bin) -> so_far + {bin_contribution})"
    all_bins = F.explode(
        F.array_prepend("span", F.lit(_BEFORE_CREATION_BIN).cast("long"))
    )
    return histogram_df.withColumn("step", all_bins).selectExpr(
        "step", f"({tail_count} + 0.5D) / (total + 1) AS late_probability"
    )


def train_lateness(staged: DataFrame, folder: str) -> None:
    """Fit and save the lateness model, using requests with a created and a closed time.

    The model stores the expected wait and the survival function of the log residuals, so it can
    score deadline lengths never seen in training.
    """
    effects_df = _fit_effects(staged, _log_minutes_until("closed_datetime"))
    expected_df = _with_expected_log_wait(
        staged, store_table(effects_df, folder, "wait_effects")
    )
    residuals_df = expected_df.select(_residual_bin("closed_datetime").alias("step"))
    store_table(
        _estimate_survival_function(residuals_df.dropna()), folder, "overshoot_risk"
    )


def predict_lateness(staged: DataFrame, folder: str) -> DataFrame:
    """Normalize labels and add `late_probability`, null if the created or due time is missing."""
    spark, step = staged.sparkSession, F.col("step")
    survival_df = load_table(spark, folder, "overshoot_risk")
    # Clamp to the table's range: it covers all training residuals, so risk is constant outside it.
    min_bin, max_bin = (
        survival_df.filter(step != _BEFORE_CREATION_BIN)
        .agg(F.min(step), F.max(step))
        .first()
    )
    is_below_range = step.between(_BEFORE_CREATION_BIN + 1, min_bin)
    clamped = F.when(step > max_bin, max_bin).when(is_below_range, min_bin)
    return (
        _with_expected_log_wait(staged, load_table(spark, folder, "wait_effects"))
        .withColumn("step", _residual_bin("due_datetime"))
        .withColumn("step", clamped.otherwise(step))
        .join(broadcast_if_small(survival_df), "step", "left")
        .select(*staged.columns, "late_probability")
    )
