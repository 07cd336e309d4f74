"""Row numbering, pagination, ranking and top-k operators that avoid single-partition sorts."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.scratch import materialize

# Maximum number of leading rows to fetch with one bounded heap per task.
MAX_HEAP_ROWS = 100_000

# Number of low bits in which `monotonically_increasing_id` stores the per-partition row number.
_ROW_BITS = 33


def descending_order(by: str, ties: Sequence[str]) -> list[Column]:
    """Build a total ordering: `by` descending, then tie-breakers ascending, nulls always last."""
    return [F.desc_nulls_last(by), *(F.asc_nulls_last(name) for name in ties)]


def top_k(df: DataFrame, by: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the `k` rows with the largest values of `by`."""
    return df.orderBy(*descending_order(by, ties)).limit(k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    For limits up to 1,000, Spark applies the row number filter within each task before the
    shuffle, so a hot key shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_position(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return `df` with a 0-based global `position` in the given order, and its row count.

    Rows are range-partitioned and numbered per partition; only partition sizes are collected.
    Ties are split by source partition ID so that duplicate rows do not cause skew.
    """
    indexed_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
        .withColumn("_id", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_counts = (
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_counts, initial=0)
    )
    position = (
        F.get(F.expr(f"array({offsets_sql})"), partition_id)
        + F.col("_id") % 2**_ROW_BITS
    )
    return indexed_df.withColumn("position", position).drop("_id"), sum(
        row_counts.values()
    )


def get_ordered_page(
    df: DataFrame, order: Sequence[Column], offset: int, limit: int
) -> DataFrame:
    """Return up to `limit` rows in the given order, skipping the first `offset` rows."""
    if offset < 0 or limit < 1:
        raise ValueError(f"no page has offset {offset} and limit {limit}")
    if offset + limit <= MAX_HEAP_ROWS:
        return df.orderBy(*order).offset(offset).limit(limit)
    indexed_df, _ = with_position(df, order)
    page_df = indexed_df.filter(F.col("position").between(offset, offset + limit - 1))
    return page_df.orderBy("position").drop("position")


def with_ranks(
    df: DataFrame, ranks: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank column for each output name and measure in `ranks`.

    The rank is 1 plus the number of rows with a greater value, or null for a null value. Only
    distinct values are sorted; counts and rounded metrics have low cardinality even in big tables.
    """
    value_counts_df = (
        df.unpivot(list(within), list(ranks.values()), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*within, "measure", "value")
        .count()
    )
    window = Window.partitionBy(*within, "measure").orderBy(F.desc("value"))
    ranked_df = value_counts_df.withColumn(
        "rank", F.sum("count").over(window) - F.col("count") + 1
    )
    result_df = df
    for name, measure in ranks.items():
        lookup_df = ranked_df.filter(F.col("measure") == measure).select(
            *within,
            F.col("value").alias(measure),
            F.col("rank").cast("int").alias(name),
        )
        result_df = result_df.join(lookup_df, [*within, measure], "left")
    return result_df.select(*df.columns, *ranks)
