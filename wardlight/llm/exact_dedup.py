"""Exact deduplication using an extendible hash index, built with DataFrame functions only.

Each text is keyed by its 64-bit hash. The directory maps the first `depth` bits of a key to a
bucket, so each bucket covers a key range. While any bucket holds too many bytes of distinct text,
the directory doubles and the oversized buckets split. Rows are then partitioned by bucket. Within a
partition, texts with the same key are compared byte by byte, and distinct texts become separate
links in the key's collision chain, so a hash collision never merges two texts.

Splitting cannot separate duplicates of the same text, so a bucket skewed by duplicates is salted
into overflow pages that are partitioned independently. Only the head (first row) of each link on
each page is compared across pages.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.scratch import materialize_with_metrics, new_scratch_path

BUCKET_BYTES = 1 << 20
# Cap the broadcast directory at 2**20 slots. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 20
# Per-entry overhead, so that empty texts also count toward the bucket size.
ENTRY_BYTES = 64

_LINK_COLUMNS = ["bucket", "page", "key", "link"]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    # The pattern skips single spaces, which are by far the most common case and need no change.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _hash_key(text: Column, key_bits: int) -> Column:
    return F.xxhash64(normalize_whitespace(text)).bitwiseAND(
        F.lit(-1 << (64 - key_bits))
    )


def _key_prefix(key: Column, depth: int) -> Column:
    # Shift in two steps because the JVM treats a shift by 64 as a shift by 0.
    return F.shiftright(F.shiftrightunsigned(key, 1), 63 - depth)


def _build_hash_directory(
    keyed_docs: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return the directory (slot, local_depth, bucket, pages) and its global depth.

    Only keys and sizes are shuffled, not the texts.
    """
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long") + ENTRY_BYTES
    # Cap each key's size so that a single large text cannot cause endless bucket splits.
    capped_size = F.least(F.max(size), F.lit(max(bucket_bytes // 4, 1)))
    size_aggs = [F.sum(name).alias(name) for name in ("distinct_bytes", "all_bytes")]
    prefix_sizes, corpus_metrics = materialize_with_metrics(
        keyed_docs.groupBy("key")
        .agg(capped_size.alias("distinct_bytes"), F.sum(size).alias("all_bytes"))
        .groupBy(_key_prefix(F.col("key"), MAX_DEPTH).alias("prefix"))
        .agg(*size_aggs),
        "key-loads",
        distinct_bytes=F.sum("distinct_bytes"),
    )
    # Start at this depth, since the average bucket would be oversized at any lower one.
    min_buckets = max((corpus_metrics["distinct_bytes"] or 0) / bucket_bytes, 1)
    depth = min(math.floor(math.log2(min_buckets)), MAX_DEPTH)
    directory = keyed_docs.sparkSession.range(1 << depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    slot = F.col("slot")
    bucket_window = Window.partitionBy("bucket")
    while True:
        by_slot = prefix_sizes.groupBy(
            F.shiftright("prefix", MAX_DEPTH - depth).alias("slot")
        )
        directory, metrics = materialize_with_metrics(
            directory.join(F.broadcast(by_slot.agg(*size_aggs)), "slot", "left")
            .withColumn(
                "bucket", slot - slot % F.expr(f"shiftleft(1L, {depth} - local_depth)")
            )
            .withColumn(
                "distinct_bytes",
                F.sum(F.zeroifnull("distinct_bytes")).over(bucket_window),
            )
            .withColumn(
                "all_bytes", F.sum(F.zeroifnull("all_bytes")).over(bucket_window)
            ),
            "directory",
            fullest=F.max("distinct_bytes"),
        )
        if metrics["fullest"] <= bucket_bytes or depth == MAX_DEPTH:
            break
        needs_split = (F.col("distinct_bytes") > bucket_bytes).cast("int")
        directory = directory.select(
            F.explode(F.array(2 * slot, 2 * slot + 1)).alias("slot"),
            (F.col("local_depth") + needs_split).alias("local_depth"),
        )
        depth += 1
    page_bytes = 2 * F.greatest("distinct_bytes", F.lit(bucket_bytes))
    num_pages = F.greatest(F.ceil(F.col("all_bytes") / page_bytes), F.lit(1))
    return (
        directory.select("slot", "local_depth", "bucket", num_pages.alias("pages")),
        depth,
    )


def _assign_chain_links(bucketed_docs: DataFrame) -> DataFrame:
    """Repartition by bucket and page, sort once, and assign duplicates to the same chain link."""
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    keep_order = F.asc_nulls_last("doc_id"), "spelling"
    dedup_window = Window.partitionBy("bucket", "page", "key", "content").orderBy(
        *keep_order
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_docs.repartition("bucket", "page")
        .select(
            "*",
            F.col("row.doc_id").alias("doc_id"),
            normalize_whitespace(F.col("row.text")).cast("binary").alias("content"),
            F.xxhash64("row.text").alias("spelling"),
        )
        .sortWithinPartitions("bucket", "page", "key", "content", *keep_order)
        .select(
            "*",
            F.first("doc_id").over(group_window).alias("keep_id"),
            F.count("*").over(group_window).alias("group_size"),
            (F.row_number().over(dedup_window) == 1).alias("head"),
        )
        .withColumn("link", F.dense_rank().over(chain_window))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("row", F.when(F.col("head"), F.col("row")))
        .drop("content", "spelling")
    )


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index consisting of a directory and one entry per document.

    The head of each chain link stores its full row, so the deduplicated corpus can be read from
    the index and texts are shuffled only once.
    """

    directory: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ) -> "HashIndex":
        """Build the index in a new `folder` on shared storage, defaulting to a scratch path.

        `bucket_bytes` and `key_bits` do not affect results. Shorter keys cause more collisions.
        """
        if bucket_bytes < 1 or not 1 <= key_bits <= 64:
            raise ValueError("a bucket needs room, and a key has 1 to 64 bits")
        folder = folder or new_scratch_path(docs.sparkSession, "hash-index")
        keyed_docs = docs.select(
            F.struct("*").alias("row"), _hash_key(F.col("text"), key_bits).alias("key")
        )
        directory, depth = _build_hash_directory(keyed_docs, bucket_bytes)
        directory.write.parquet(f"{folder}/directory")
        # Salt with the source partition ID so that even identical rows can spread across pages.
        salt = F.xxhash64("row.doc_id", F.spark_partition_id())
        bucketed_docs = (
            keyed_docs.withColumn("slot", _key_prefix(F.col("key"), depth))
            .join(F.broadcast(directory), "slot", "left")
            .select(
                "bucket",
                F.pmod(salt, "pages").alias("page"),
                (F.col("pages") > 1).alias("overflows"),
                "key",
                "row",
            )
        )
        _assign_chain_links(bucketed_docs).write.parquet(
            f"{folder}/entries", compression="zstd"
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Load an index that `build` wrote to `folder`."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("directory", "entries")
            )
        )

    def _heads_across_pages(self) -> DataFrame:
        """Return overflow page heads with `keep_id`, `group_size` and `leads` across all pages."""
        dedup_window = Window.partitionBy("key", "content").orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("row.text"), "page"
        )
        group_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.entries.filter("overflows AND head")
            .withColumn(
                "content", normalize_whitespace(F.col("row.text")).cast("binary")
            )
            .select(
                *_LINK_COLUMNS,
                "row",
                F.first("doc_id").over(group_window).alias("keep_id"),
                F.sum("group_size").over(group_window).alias("group_size"),
                (F.row_number().over(dedup_window) == 1).alias("leads"),
            )
        )

    def groups(self) -> DataFrame:
        """Return one row per document with doc_id, keep_id, group_size, kept and text_sha256.

        Texts are duplicates if they match after `normalize_whitespace`, which does not trim them.
        Exactly one row per group is kept: the one with the smallest ID, with nulls sorted last.
        A repeated row counts as a regular duplicate, although its `keep_id` may be its own ID.
        """
        single_page_entries = self.entries.filter("NOT overflows").withColumn(
            "leads", F.lit(True)
        )
        overflow_entries = (
            self.entries.filter("overflows")
            .drop("keep_id", "group_size")
            .join(self._heads_across_pages().drop("row"), _LINK_COLUMNS)
        )
        return single_page_entries.unionByName(overflow_entries).selectExpr(
            "doc_id", "keep_id", "group_size", "head AND leads AS kept", "text_sha256"
        )

    def kept_documents(self) -> DataFrame:
        """Return the documents that `groups` marks as kept, with all columns unchanged."""
        single_page_rows = self.entries.filter("head AND NOT overflows").select("row")
        overflow_rows = self._heads_across_pages().filter("leads").select("row")
        return single_page_rows.union(overflow_rows).select("row.*")
