"""Data quality assertions. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.times import parse_datetime
from wardlight.operators.counting import (
    count_by,
    having_count,
    row_count_subquery,
    tagged_union,
    union_all,
)
from wardlight.operators.measures import OUTCOME_COUNTS
from wardlight.operators.skew import fits_broadcast, materialize_with_size

# The non-nullable columns of each model.
REQUIRED_COLUMNS = {
    "raw": ("unique_key", "created_date"),
    "staging": ("unique_key", "created_datetime"),
    "mart_hourly_detail": ("created_date", "created_hour", "request_count"),
    "mart_daily_borough": ("created_date", "request_count"),
    "mart_complaint_type": ("complaint_type", "request_count"),
    "mart_agency_performance": ("agency", "request_count"),
    "mart_daily_geography": (
        "created_date",
        "borough",
        "council_district",
        "community_board",
        "agency",
        "complaint_type",
        "request_count",
    ),
}
# The models whose key must be unique.
KEYED_MODELS = ("raw", "staging")
# The marts whose request counts must sum to the staging row count.
RECONCILED_MARTS = (
    "mart_daily_borough",
    "mart_complaint_type",
    "mart_agency_performance",
    "mart_daily_geography",
)
# The marts checked for negative counts, each mapped to the grain column that labels its rows.
SIGN_CHECKED_MARTS = {
    "mart_daily_borough": "created_date",
    "mart_complaint_type": "complaint_type",
    "mart_agency_performance": "agency",
}


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null. Blank strings do not count as null."""
    return df.filter(F.col(column).isNull())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column` with their `row_count`."""
    return having_count(df.filter(F.col(column).isNotNull()), [column])


def find_not_null_violations(
    raw: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per raw row and not-null assertion it violates, before or after staging."""
    parsed = raw.withColumn("created_datetime", parse_datetime("created_date"))
    violations = (
        F.when(
            F.col(name).isNull(),
            F.struct(
                F.lit(model).alias("model_name"), F.lit(name).alias("column_name")
            ),
        )
        for model in KEYED_MODELS
        for name in REQUIRED_COLUMNS[model]
    )
    return parsed.select(
        F.inline(F.array_compact(F.array(*violations))), *output_columns
    )


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Count total and distinct rows per duplicate key; one distinct row means exact duplicates.

    If the duplicate keys are small enough to broadcast, only their rows are compared in full. A
    shuffle join would save nothing and would send all duplicates of a hot key to one task.
    """
    duplicate_keys, metrics = materialize_with_size(
        find_duplicate_values(raw, "unique_key"), "repeated"
    )
    candidates = raw.filter(F.col("unique_key").isNotNull())
    if fits_broadcast(metrics["bytes"]):
        candidates = candidates.join(
            F.broadcast(duplicate_keys), "unique_key", "left_semi"
        )
    return (
        count_by(candidates, raw.columns, "copies")
        .groupBy("unique_key")
        .agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_row_count")
        )
        .filter("row_count > 1")
    )


def reconcile(
    staged: DataFrame, marts: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Return the marts whose total `request_count` differs from the staging row count.

    Undated rows are staged but excluded from every mart, so even one causes a mismatch. An empty
    mart has a null sum and passes, unless `strict` is set, which treats the sum as zero.
    """
    total = F.sum("request_count")
    total = (F.coalesce(total, F.lit(0)) if strict else total).alias(
        "mart_request_count"
    )
    mart_totals = tagged_union(
        {name: mart.agg(total) for name, mart in marts.items()}, "model_name"
    )
    return (
        mart_totals.withColumn("staging_request_count", row_count_subquery(staged))
        .selectExpr(
            "model_name",
            "staging_request_count",
            "mart_request_count",
            "staging_request_count - mart_request_count AS difference",
        )
        .filter("difference != 0")
    )


def union_mart_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the counts of the sign-checked marts, labelling each row with its `grain_value`."""
    mart_counts = {
        name: marts[name].select(
            F.col(grain).cast("string").alias("grain_value"), *OUTCOME_COUNTS
        )
        for name, grain in SIGN_CHECKED_MARTS.items()
    }
    return tagged_union(mart_counts, "model_name")


def find_negative_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the mart rows that have a negative count."""
    return union_mart_counts(marts).filter(F.least(*OUTCOME_COUNTS) < 0)


def _compute_test_metrics(
    df: DataFrame, tests: Mapping[tuple[str, str, str], Column]
) -> DataFrame:
    """Compute a metric (`figure`) per model, test and column in one aggregation, one row each."""
    results = (
        F.struct(
            F.lit(model).alias("model_name"),
            F.lit(test).alias("test_name"),
            F.lit(column).alias("column_name"),
            metric.alias("figure"),
        )
        for (model, test, column), metric in tests.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _compute_keyed_model_metrics(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute test metrics and row counts for the keyed models from one aggregation by key."""
    tagged_dfs = (
        df.selectExpr(
            "unique_key",
            f"{model_id}Y AS model",
            f"{REQUIRED_COLUMNS[model][-1]} IS NULL AS undated",
        )
        for model_id, (model, df) in enumerate(models.items())
    )
    key_aggregates, tests = [], {}
    for model_id, model in enumerate(models):
        key_column, time_column = REQUIRED_COLUMNS[model]
        key_aggregates += [
            F.expr(f"count_if(model = {model_id}) AS {model}_rows"),
            F.expr(f"count_if(model = {model_id} AND undated) AS {model}_undated"),
        ]
        tests |= {
            (model, "not_null", key_column): F.expr(
                f"sum(IF({key_column} IS NULL, {model}_rows, 0))"
            ),
            (model, "not_null", time_column): F.sum(f"{model}_undated"),
            (model, "unique", key_column): F.expr(
                f"count_if({key_column} IS NOT NULL AND {model}_rows > 1)"
            ),
            (model, "total", key_column): F.sum(f"{model}_rows"),
        }
    return _compute_test_metrics(
        union_all(tagged_dfs).groupBy("unique_key").agg(*key_aggregates), tests
    )


def _compute_mart_metrics(name: str, mart: DataFrame) -> DataFrame:
    tests = {
        (name, "not_null", column): F.expr(f"count_if({column} IS NULL)")
        for column in REQUIRED_COLUMNS[name]
    }
    if name in RECONCILED_MARTS:
        tests[name, "reconciles", "request_count"] = F.sum("request_count")
    if name in SIGN_CHECKED_MARTS:
        tests["marts", "non_negative", "counts"] = F.count_if(
            F.least(*OUTCOME_COUNTS) < 0
        )
    return _compute_test_metrics(mart, tests)


def build_quality_report(
    raw: DataFrame, staged: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Report `failures` and `passed` for every assertion on the raw table, staging and the marts.

    Each model is scanned once. The unpartitioned window only covers a few dozen aggregated rows.
    """
    keyed_metrics = _compute_keyed_model_metrics(dict(zip(KEYED_MODELS, (raw, staged))))
    metrics = union_all(
        [keyed_metrics, *(_compute_mart_metrics(*item) for item in marts.items())]
    )
    staged_row_count = F.expr(
        "sum(IF(model_name = 'staging' AND test_name = 'total', figure, 0))"
    )
    failures_sql = "IF(test_name = 'reconciles', bigint(figure != staged_rows), figure)"
    return (
        metrics.withColumn("staged_rows", staged_row_count.over(Window.partitionBy()))
        .filter("test_name != 'total'")
        .groupBy("model_name", "test_name", "column_name")
        .agg(F.expr(f"coalesce(sum({failures_sql}), 0) AS failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
