"""Label spelling variants, category rollups and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import is_not_blank, normalize_label, spelling_key
from wardlight.functions.times import month_bucket
from wardlight.operators.counting import count_by
from wardlight.operators.measures import (
    MEASURES,
    merge_histograms,
    summarize_histograms,
    build_duration_histograms,
    with_closure_measures,
)
from wardlight.operators.ordering import descending_order
from wardlight.operators.staging import filter_valid_created_time, normalize_labels
from wardlight.scratch import materialize

GROUPING_LABELS = (
    "agency",
    "agency_name",
    "complaint_type",
    "status",
    "borough",
    "city",
)
DRIFT_LABELS = (
    "borough",
    "agency",
    "complaint_type",
    "status",
    "open_data_channel_type",
)


def label_variants(
    raw: DataFrame, columns: Sequence[str] = GROUPING_LABELS
) -> DataFrame:
    """Find spellings that differ only in case or spacing, with the most frequent as `preferred`."""
    unpivoted = raw.unpivot([], list(columns), "column_name", "spelling")
    spelling_counts = count_by(unpivoted, ["column_name", "spelling"], "row_count")
    variant_window = (
        Window.partitionBy("column_name", spelling_key("spelling"))
        .orderBy(*descending_order("row_count", ["spelling"]))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spelling_counts.withColumns(
            {
                "preferred": F.first("spelling").over(variant_window),
                "forms": F.count("*").over(variant_window),
            }
        )
        # Filter blanks after aggregating, so the check runs once per spelling instead of per row.
        .filter((F.col("forms") > 1) & is_not_blank("preferred")).drop("forms")
    )


def monthly_label_drift(
    staged: DataFrame, columns: Sequence[str] = DRIFT_LABELS
) -> DataFrame:
    """Measure month-over-month drift in label distributions and count new and lost labels.

    `drift` is the total variation distance: 0 for the same shares, 1 for no label in common.
    """
    requests = normalize_labels(filter_valid_created_time(staged), *columns).withColumn(
        "month", month_bucket("created_datetime")
    )
    unpivoted = requests.unpivot(["month"], list(columns), "column_name", "label")
    counts = materialize(
        count_by(unpivoted, ["column_name", "month", "label"]), "labels"
    )
    totals = counts.groupBy("column_name", "month").agg(
        F.sum("request_count").alias("total")
    )
    shares = counts.join(totals, ["column_name", "month"]).withColumn(
        "share", F.expr("request_count / total")
    )
    # Emit each share twice: for its own month, and as the baseline for the next month.
    stacked_shares = shares.selectExpr(
        "column_name",
        "label",
        "stack(2, month, share, 0D, add_months(month, 1), 0D, share) AS (month_start, now, before)",
    )
    return (
        stacked_shares.groupBy("column_name", "month_start", "label")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("column_name", "month_start")
        .agg(
            F.expr("least(sum(abs(now - before)) / 2, 1D) AS drift"),
            F.expr("count_if(before = 0) AS new_labels"),
            F.expr("count_if(now = 0) AS lost_labels"),
            F.expr("max(now) > 0 AND max(before) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


def category_summary(staged: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the mart measures per category, grouping unmapped complaint types as UNCATEGORIZED.

    Matching ignores case and surrounding whitespace. Requests are pre-aggregated into histograms
    before the lookup join.
    """
    type_key = normalize_label("complaint_type").alias("type_key")
    lookup = categories.groupBy(type_key).agg(F.min("category").alias("category"))
    histograms = (
        build_duration_histograms(filter_valid_created_time(staged), ["complaint_type"])
        .select("*", type_key)
        .join(lookup, "type_key", "left")
        .fillna({"category": "UNCATEGORIZED"})
    )
    totals = summarize_histograms(
        merge_histograms(histograms, ["category"]), ["category"]
    )
    return with_closure_measures(totals).select("category", *MEASURES)
