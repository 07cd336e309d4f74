"""Deduplication of raw rows. Rows that share a non-blank key are versions of one request.

The latest version has the greatest `ingested_at` string. Ties are broken by the greatest values in
the other columns, in table order, with null lowest. This is a total order, so results are
deterministic regardless of input row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import is_blank, is_not_blank
from wardlight.functions.times import parse_datetime
from wardlight.operators.skew import HOT_KEY_THRESHOLD, prepare_lookup, split_hot_keys
from wardlight.operators.staging import stage_requests
from wardlight.schema import RAW_COLUMNS, SOURCE_COLUMNS

VALUE_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "unique_key")
VERSION_ORDER = ("ingested_at", *VALUE_COLUMNS)

# Number of 64-bit words in the duplicate-key Bloom filter, small enough to always broadcast.
_FILTER_WORDS = 1 << 19


def get_ordering_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the sort columns needed to determine the latest values of `columns`.

    Later sort columns only break ties between rows that already match on every requested
    column, so they do not need to be read or shuffled.
    """
    last_index = max(
        VERSION_ORDER.index(name) for name in columns if name in VERSION_ORDER
    )
    return VERSION_ORDER[: last_index + 1]


def filter_keyed_rows(raw: DataFrame) -> DataFrame:
    """Return the rows with a non-blank `unique_key`."""
    return raw.filter(is_not_blank("unique_key"))


def filter_unkeyed_rows(raw: DataFrame) -> DataFrame:
    """Return the rows with a blank `unique_key`."""
    return raw.filter(is_blank("unique_key"))


def newest(
    raw: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    per: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` of the latest row for each `unique_key` and `per` group, plus `aggregates`.

    Uses an aggregation rather than a window so hot keys are partially aggregated before the shuffle.
    """
    group_keys = ["unique_key", *per]
    latest_version = F.max(F.struct(*get_ordering_columns(columns))).alias("version")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    values = (f"version.{name}" for name in columns if name not in group_keys)
    return (
        filter_keyed_rows(raw)
        .groupBy(*group_keys)
        .agg(latest_version, *agg_exprs)
        .select(*group_keys, *values, *aggregates)
    )


def deduplicate_with_bloom_filter(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like `newest`, optimized for a stored table in which most keys are unique.

    Only key hashes are shuffled to find duplicates and build a Bloom filter of them. Rows that the
    filter rules out skip the shuffle. False positives are harmless, as they form single-row groups.
    """
    hashed_df = filter_keyed_rows(raw).withColumn("_hash", F.xxhash64("unique_key"))
    word_index = F.expr(f"pmod(_hash >> 12, {_FILTER_WORDS})")
    bit_mask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63))"
    )
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter("count > 1")
    bloom_df = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = hashed_df.withColumn("_word", word_index).join(
        prepare_lookup(bloom_df, "repeated"), "_word", "left"
    )
    may_be_duplicate = F.zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    latest_df = newest(joined_df.filter(may_be_duplicate), columns)
    return latest_df.union(
        joined_df.filter(~may_be_duplicate).select(*latest_df.columns)
    )


def current_requests(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stage the latest version of each request, using only the given raw columns."""
    return stage_requests(newest(raw, columns))


def _mark_superseded(rows: DataFrame, *salt_columns: Column) -> DataFrame:
    """Mark rows with a null `verdict` as superseded, except the latest for each key and salt."""
    window = Window.partitionBy("unique_key", "verdict", *salt_columns)
    row_num = F.row_number().over(
        window.orderBy(*map(F.desc_nulls_last, VERSION_ORDER))
    )
    return rows.withColumn(
        "verdict", F.coalesce("verdict", F.when(row_num > 1, "superseded"))
    )


def _mark_superseded_two_phase(rows: DataFrame) -> DataFrame:
    """Apply `_mark_superseded` to hot keys: within each partition first, then across partitions."""
    partition_id = F.col("origin")
    partial_df = _mark_superseded(
        rows.withColumn("origin", F.spark_partition_id()), partition_id
    )
    return _mark_superseded(
        partial_df, F.when(F.col("verdict").isNotNull(), partition_id)
    ).drop("origin")


def with_verdict(raw: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Add a `verdict` column: the row's first validation error, otherwise `clean` or `superseded`.

    Exactly one copy of each request's latest valid row is marked clean.
    """
    validation_error = (
        F.when(is_blank("unique_key"), "missing_key")
        .when(parse_datetime("created_date").isNull(), "bad_created_date")
        .when(F.col("agency").isNull(), "missing_agency")
        .when(F.col("complaint_type").isNull(), "missing_complaint_type")
    )
    regular_df, hot_df = split_hot_keys(
        raw.withColumn("verdict", validation_error), ["unique_key"], hot_rows
    )
    classified_df = _mark_superseded(regular_df)
    if hot_df is not None:
        classified_df = classified_df.unionByName(_mark_superseded_two_phase(hot_df))
    return classified_df.fillna({"verdict": "clean"})


def count_field_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per column, the requests whose value a newer update would fill, clear or alter."""

    def get_latest_struct(raw: DataFrame, alias: str) -> DataFrame:
        return newest(raw).select("unique_key", F.struct(*VERSION_ORDER).alias(alias))

    joined_df = (
        get_latest_struct(stored, "old")
        .join(get_latest_struct(updates, "new"), "unique_key")
        .filter(
            "coalesce(new.ingested_at > old.ingested_at, new.ingested_at IS NOT NULL)"
        )
    )
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in VALUE_COLUMNS
    )
    unpivoted_df = joined_df.selectExpr(
        f"stack({len(VALUE_COLUMNS)}, {stack_args}) AS (column_name, before, after)",
        "true AS compared",
    )
    column_names_df = stored.sparkSession.tvf.explode(F.lit(list(VALUE_COLUMNS))).toDF(
        "column_name"
    )
    return (
        unpivoted_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("count(compared) AS compared_count"),
            F.expr("count_if(before IS NULL AND after IS NOT NULL) AS filled_count"),
            F.expr("count_if(before IS NOT NULL AND after IS NULL) AS cleared_count"),
            F.expr("count_if(before != after) AS altered_count"),
        )
    )
