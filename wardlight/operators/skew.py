"""Data skew helpers: size-based broadcast decisions and hot key detection."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wardlight.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
# A key with more rows than this is not sent to one task. Affects performance only, not results.
HOT_KEY_THRESHOLD = 10_000

# Spark's memory overhead per hash table row and per value.
_ROW_BYTES, _VALUE_BYTES = 32, 8


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
    payload_bytes = F.lit(0).cast("long")
    if isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            payload_bytes,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value).cast("long")
    return F.zeroifnull(payload_bytes) + _VALUE_BYTES


def _estimate_table_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory broadcast size of `df`."""
    column_sizes = (
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    )
    return F.zeroifnull(F.sum(sum(column_sizes, F.lit(_ROW_BYTES))))


def materialize_with_size(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize_with_metrics`, adding the `bytes` estimate for `broadcast_if_small`."""
    return materialize_with_metrics(
        df, label, bytes=_estimate_table_bytes(df), **aggregates
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint only if `df` is small enough; otherwise the join shuffles.

    If `size_bytes` is not given, `df` is scanned once to estimate it.
    """
    size_bytes = (
        df.agg(_estimate_table_bytes(df)).first()[0]
        if size_bytes is None
        else size_bytes
    )
    return F.broadcast(df) if fits_broadcast(size_bytes) else df


def prepare_lookup(df: DataFrame, label: str) -> DataFrame:
    """Prepare `df` as the lookup side of a join with potentially skewed keys.

    It is materialized, then broadcast if small enough. Otherwise, both sides of the join now read
    directly from a shuffle. Adaptive query execution splits skewed partitions only in that case,
    not when one side retains the partitioning of an upstream aggregation.
    """
    materialized_df, metrics = materialize_with_size(df, label)
    return broadcast_if_small(materialized_df, metrics["bytes"])


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (None if there are none).

    This lets a job process most rows with a single cheap window and use extra shuffles only for
    skewed keys. Null is treated like any other key.
    """
    # Wrap the keys in a struct for a null-safe join: structs with null fields compare as equal.
    keyed_df = df.withColumn("_group", F.struct(*keys))
    hot_counts_df = df.groupBy(*keys).count().filter(F.col("count") > hot_rows)
    hot_keys_df, metrics = materialize_with_size(
        hot_counts_df.select(F.struct(*keys).alias("_group")), "hot"
    )
    if not metrics["rows"]:
        return df, None
    hot_keys_df = broadcast_if_small(hot_keys_df, metrics["bytes"])
    return (
        keyed_df.join(hot_keys_df, "_group", "left_anti").drop("_group"),
        keyed_df.join(hot_keys_df, "_group", "left_semi").drop("_group"),
    )
