"""Least-squares models of closure time that control for complaint type.

Both model ln(1 + hours) with a fixed effect per type. The results are descriptive, not causal.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.analysis.equity import get_latest_profiles
from wardlight.functions.text import trim_whitespace
from wardlight.operators.measures import closure_hours
from wardlight.operators.staging import normalize_labels, filter_valid_duration
from wardlight.scratch import materialize, materialize_with_metrics

TERMS = ("poverty_share", "renter_share", "weekend")

# Convergence tolerance for the row-weighted root mean square of the areas' mean residuals.
_TOLERANCE = 1e-11
# Coefficients are not identifiable if terms vary less than this or are this close to collinear.
_SINGULARITY_THRESHOLD = 1e-10


def _cells(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's sufficient statistics: row count `n` and mean response `y`."""
    return (
        normalize_labels(filter_valid_duration(staged), "complaint_type")
        .groupBy("complaint_type", *keys)
        .agg(F.count("*").alias("n"), F.avg(F.log1p(closure_hours())).alias("y"))
    )


def _sum_residuals_by_area(cells_df: DataFrame) -> DataFrame:
    """Return each area's row count and `excess`, the weighted sum of `y` minus its type mean."""
    type_means_df = cells_df.groupBy("complaint_type").agg(
        F.expr("sum(n * y) / sum(n) AS type_mean")
    )
    return (
        cells_df.join(type_means_df, "complaint_type")
        .groupBy("area")
        .agg(F.sum("n").alias("size"), F.expr("sum(n * (y - type_mean)) AS excess"))
    )


def estimate_delay_factors(
    staged: DataFrame, area: str = "community_board"
) -> DataFrame:
    """Estimate each area's `delay_factor`: above 1 if the same complaint types take longer there.

    With the type effects eliminated, the area effects satisfy a sparse linear system. It is solved
    by conjugate gradients using joins over the area-by-type cells, collecting only a few sums per
    iteration. Starting from zero and preconditioning by row counts keeps the effects' row-weighted
    mean at zero within each connected component of areas linked by shared types, so the components
    never have to be computed.
    """
    requests_df = normalize_labels(staged, area).withColumnRenamed(area, "area")
    cells_df = materialize(_cells(requests_df, ["area"]), "cells")
    initial_df = _sum_residuals_by_area(cells_df).selectExpr(
        "area",
        "size",
        "0D AS effect",
        "excess AS residual",
        "excess / size AS direction",
    )
    state_df, totals = materialize_with_metrics(
        initial_df, "effects", requests=F.sum("size")
    )
    error_threshold = _TOLERANCE**2 * (totals["requests"] or 0)

    for _ in range(10 * totals["rows"] + 1):
        direction_df = cells_df.drop("y").join(
            state_df.selectExpr("area", "direction AS y"), "area"
        )
        state_df, sums = materialize_with_metrics(
            state_df.join(_sum_residuals_by_area(direction_df).drop("size"), "area"),
            "effects",
            error=F.expr("sum(residual * residual / size)"),
            curvature=F.expr("sum(direction * excess)"),
            overlap=F.expr("sum(residual * excess / size)"),
            change=F.expr("sum(excess * excess / size)"),
        )
        if not sums["error"] or sums["error"] <= error_threshold:
            return state_df.selectExpr(
                f"area AS {area}",
                "size AS request_count",
                "exp(effect) AS delay_factor",
            )
        step_size = sums["error"] / sums["curvature"]
        next_error = (
            sums["error"]
            - 2 * step_size * sums["overlap"]
            + step_size**2 * sums["change"]
        )
        residual = F.col("residual") - step_size * F.col("excess")
        momentum = max(next_error, 0.0) / sums["error"] * F.col("direction")
        state_df = state_df.select(
            "area",
            "size",
            (F.col("effect") + step_size * F.col("direction")).alias("effect"),
            residual.alias("residual"),
            (residual / F.col("size") + momentum).alias("direction"),
        )
    raise RuntimeError("the area effects did not converge")


def _demean_by_type(column: str) -> Column:
    """Subtract the complaint type's weighted mean. A window holds two cells per profiled board."""
    window = Window.partitionBy("complaint_type")
    return F.col(column) - F.expr(f"sum(n * {column})").over(window) / F.sum("n").over(
        window
    )


def _solve_normal_equations(
    cross_products: np.ndarray, sum_squares: np.ndarray
) -> list[float | None]:
    """Solve for coefficients from centred cross-products (response last); all None if singular."""
    covariance = cross_products[:, :-1]
    response = cross_products[:, -1]
    scale = np.sqrt(np.diag(covariance))
    if np.all(scale > _SINGULARITY_THRESHOLD * np.sqrt(sum_squares)):
        correlation = covariance / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > _SINGULARITY_THRESHOLD:
            return (np.linalg.solve(correlation, response / scale) / scale).tolist()
    return [None] * len(TERMS)


def fit_poverty_regression(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Regress log closure time on a board's poverty and renter shares and on weekend creation."""
    boards_df = get_latest_profiles(profiles, ["community_board"]).filter(
        "poverty_share BETWEEN 0 AND 1 AND renter_share BETWEEN 0 AND 1"
    )
    requests_df = staged.withColumns(
        {
            "area_code": trim_whitespace("community_board"),
            "weekend": F.expr("double(weekday(date(created_datetime)) >= 5)"),
        }
    )
    centred = {f"{name}_off": _demean_by_type(name) for name in (*TERMS, "y")}
    cross_product_exprs = (
        F.array(*(F.expr(f"sum(n * {term}_off * {other})") for other in centred))
        for term in TERMS
    )
    sum_square_exprs = (F.expr(f"sum(n * {term} * {term})") for term in TERMS)
    row_count, cross_products, sum_squares = (
        _cells(requests_df, ["area_code", "weekend"])
        .join(boards_df, "area_code")
        .withColumns(centred)
        .agg(F.sum("n"), F.array(*cross_product_exprs), F.array(*sum_square_exprs))
        .first()
    )
    coefficients = _solve_normal_equations(
        np.array(cross_products, dtype=float), np.array(sum_squares, dtype=float)
    )
    term_structs = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in zip(TERMS, coefficients)
    )
    coefficients_df = staged.sparkSession.tvf.inline(F.array(*term_structs))
    return coefficients_df.withColumn("row_count", F.lit(row_count or 0).cast("long"))
