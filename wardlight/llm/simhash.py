"""Near-duplicate detection with SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_texts
from wardlight.llm.byte_index import find_near_duplicate_groups
from wardlight.operators.skew import (
    prepare_lookup,
    broadcast_if_small,
    materialize_with_size,
)
from wardlight.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Number of shingle hashes whose bits are counted in one batch.
SHINGLES_PER_BATCH = 50_000


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text with fewer than `shingle_words` words forms one shingle, and a text with no words
    has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    return map_texts(
        text,
        lambda texts: [
            _simhash(doc_text, shingle_words) for doc_text in texts.to_pylist()
        ],
        "BIGINT",
    )


def with_components(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id`, the lowest `doc_id` in each row's connected component.

    The input needs `doc_id` and `fingerprint` columns. Fingerprints are deduplicated before the
    search, so exact duplicates do not add to its cost.
    """
    materialized_df = materialize(fingerprints_df, "fingerprints")
    distinct_df, metrics = materialize_with_metrics(
        materialized_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        ),
        "distinct-fingerprints",
    )
    components_df = find_near_duplicate_groups(
        distinct_df, metrics["rows"], max_distance
    )
    grouped_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint")),
        "grouped-fingerprints",
    )
    component_ids_df = grouped_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labeled_df = grouped_df.join(
        prepare_lookup(component_ids_df, "group-names"), "component"
    )
    lookup_df = prepare_lookup(
        labeled_df.select("fingerprint", "component_id"), "groups"
    )
    return (
        materialized_df.drop("component_id")
        .join(lookup_df, "fingerprint", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every input row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. The zero
    fingerprint of empty texts is treated like any other. Null ids are ignored when choosing
    `component_id`, so it is null for a group that has only null ids.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    grouped_df = with_components(docs_df.select("doc_id", fingerprint), max_distance)
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id documents of each group in `near_duplicate_groups`, with all columns.

    With unique ids, this keeps one row per group. Rows with the same id and text are deduplicated.
    Different texts that share the lowest id, or whose group has only null ids, tie and are all kept.

    The lookup table holds only the keys of dropped or duplicated rows. If it is small enough to
    broadcast, no text is shuffled; otherwise each text is shuffled once.
    """
    row_key = F.struct(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    grouped_df = with_components(
        docs_df.select("doc_id", row_key.alias("identity"), fingerprint), max_distance
    )
    duplicate_keys_df, metrics = materialize_with_size(
        grouped_df.groupBy("identity")
        .agg(
            F.expr("bool_or(doc_id <=> component_id) AS stays"),
            F.count("*").alias("copies"),
        )
        .filter("NOT stays OR copies > 1")
        .drop("copies"),
        "near-copies",
        repeated=F.count_if("stays"),
    )
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df, metrics["bytes"])
    keyed_df = docs_df.select(F.struct("*").alias("row"), row_key.alias("identity"))
    deduplicated_df = keyed_df.join(duplicate_keys_df, "identity", "left_anti")
    if metrics["repeated"]:
        exact_duplicates_df = keyed_df.join(
            duplicate_keys_df.filter("stays"), "identity", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates_df.dropDuplicates(["identity"])
        )
    return deduplicated_df.select("row.*")
