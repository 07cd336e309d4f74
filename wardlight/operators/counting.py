"""Generic helpers for counting rows and computing shares of a total."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import round_ratio
from wardlight.operators.measures import VOLUME_COUNTS, sum_columns


def count_by(
    df: DataFrame, keys: Sequence[str | Column], alias: str = "request_count"
) -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def having_count(df: DataFrame, keys: Sequence[str], threshold: int = 1) -> DataFrame:
    """Return the groups that have more than `threshold` rows, with their `row_count`."""
    return count_by(df, keys, "row_count").filter(F.col("row_count") > threshold)


def distinct_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact count of each column's distinct non-null values as `<column>_count`."""
    counts = (F.count_distinct(name).alias(f"{name}_count") for name in columns)
    return df.groupBy(*keys).agg(*counts)


def min_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each column's minimum and maximum per group as `min_<column>` and `max_<column>`."""
    aggregates = (
        F.expr(f"{func}({name}) AS {func}_{name}")
        for name in columns
        for func in ("min", "max")
    )
    return df.groupBy(*keys).agg(*aggregates)


def sum_counts(
    counts: DataFrame,
    keys: Sequence[str | Column],
    columns: Sequence[str] = VOLUME_COUNTS,
) -> DataFrame:
    """Roll up pre-aggregated counts to a coarser grain."""
    return counts.groupBy(*keys).agg(*sum_columns(columns))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery for use in another DataFrame."""
    return df.agg(F.count("*")).scalar()


def _with_total(counts: DataFrame, total: Column | None) -> DataFrame:
    if total is None:
        total = counts.agg(F.sum("request_count")).scalar()
    return counts.withColumn("grand_total", total)


def with_share_of_total(counts: DataFrame, total: Column | None = None) -> DataFrame:
    """Add `request_share`: `request_count` / `total` (default: the column sum), to four decimals."""
    share = round_ratio("request_count", "grand_total", 4)
    return (
        _with_total(counts, total)
        .withColumn("request_share", share)
        .drop("grand_total")
    )


def with_percent_of_total(counts: DataFrame, total: Column | None = None) -> DataFrame:
    """Add `percent_of_rows`: the share of the total as a percentage, to two decimals."""
    percent = round_ratio("100 * request_count", "grand_total", 2)
    return (
        _with_total(counts, total)
        .withColumn("percent_of_rows", percent)
        .drop("grand_total")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, recording each row's source name in a leading `tag_column`."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )
