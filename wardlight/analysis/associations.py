"""Market basket analysis of co-located complaint types that agencies could address together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import is_not_blank
from wardlight.operators.counting import count_by
from wardlight.operators.skew import prepare_lookup
from wardlight.operators.staging import (
    filter_valid_created_time,
    filter_valid_coordinates,
    normalize_labels,
)
from wardlight.scratch import materialize, materialize_with_metrics

# Baskets with more types than this are split into blocks. Affects performance only, not results.
BLOCK_TYPES = 256

_BASKET_KEYS = ["latitude", "longitude", "month"]


def _count_cooccurrences(
    items_df: DataFrame, basket_sizes_df: DataFrame, block_types: int
) -> DataFrame:
    """Count shared baskets per type pair, self-joining large baskets by block pair to limit skew."""
    large_baskets_df = basket_sizes_df.filter(F.col("types") > block_types).select(
        *_BASKET_KEYS, F.ceil(F.col("types") / block_types).alias("blocks")
    )
    salted_df = (
        items_df.join(
            prepare_lookup(large_baskets_df, "large-baskets"), _BASKET_KEYS, "left"
        )
        .fillna({"blocks": 1})
        .withColumn("own", F.pmod(F.xxhash64("type"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
    )
    left_df = salted_df.selectExpr(
        *_BASKET_KEYS, "type AS type_a", "own AS block_a", "other AS block_b"
    )
    right_df = salted_df.selectExpr(
        *_BASKET_KEYS, "type AS type_b", "other AS block_a", "own AS block_b"
    )
    pairs_df = left_df.join(right_df, [*_BASKET_KEYS, "block_a", "block_b"]).filter(
        "type_a < type_b"
    )
    return count_by(pairs_df, ["type_a", "type_b"], "together_count")


def complaint_associations(
    staged_df: DataFrame, min_baskets: int = 3, block_types: int = BLOCK_TYPES
) -> DataFrame:
    """Return pairs of complaint types that co-occur in at least `min_baskets` baskets.

    A basket is the set of types reported at the same coordinates in one calendar month. A `lift`
    above 1 means that two types co-occur more often than they would if they were independent.
    """
    requests_df = normalize_labels(
        filter_valid_coordinates(filter_valid_created_time(staged_df)).filter(
            is_not_blank("complaint_type")
        ),
        "complaint_type",
    )
    month_expr = "year(created_datetime) * 12 + month(created_datetime) AS month"
    items_df = requests_df.selectExpr(
        "latitude", "longitude", month_expr, "complaint_type AS type"
    )
    items_df = materialize(items_df.distinct(), "items")
    basket_sizes_df, basket_metrics = materialize_with_metrics(
        count_by(items_df, _BASKET_KEYS, "types"), "baskets"
    )
    # A pair's support cannot exceed that of either type, so prune rare types before the self-join.
    type_counts_df = count_by(items_df, ["type"], "baskets").filter(
        F.col("baskets") >= min_baskets
    )
    type_counts_df = prepare_lookup(type_counts_df, "types")
    return (
        _count_cooccurrences(
            items_df.join(type_counts_df, "type", "left_semi"),
            basket_sizes_df,
            block_types,
        )
        .filter(F.col("together_count") >= min_baskets)
        .join(type_counts_df.toDF("type_a", "a_count"), "type_a")
        .join(type_counts_df.toDF("type_b", "b_count"), "type_b")
        .selectExpr(
            "type_a",
            "type_b",
            "together_count",
            "a_count",
            "b_count",
            "together_count / a_count AS a_to_b_share",
            "together_count / b_count AS b_to_a_share",
            f"together_count * {basket_metrics['rows']}D / (double(a_count) * b_count) AS lift",
        )
    )
