"""Cluster 64-bit fingerprints by Hamming distance using a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index has a
posting list of fingerprints for each (position, byte). Scanning the posting lists counts the bytes
each pair shares. Pairs that reach the guaranteed minimum become candidates, and their exact
distance is then verified.

A single index has only 2,048 posting lists, so scanning it would take quadratic time. The index is
therefore sharded by the first few bytes a pair shares, and each shard indexes the later positions.
Every near-duplicate pair appears in at least one shard. Candidate pairs are never shuffled: a task
emits at most one edge per entry, which is enough to preserve the components it found.

A shard skewed by many near-duplicates is split into blocks, which are first searched independently.
This already connects most of them into one component, the shard's *core*, whose members never need
to be compared with each other. The *non-core* entries then probe a growing number of blocks until
they join the core or have probed every block. This preserves connectivity without enumerating all
pairs in a large cluster.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import chunk_by_cost, concat_ranges
from wardlight.operators.graphs import connected_components
from wardlight.operators.skew import (
    prepare_lookup,
    broadcast_if_small,
    materialize_with_size,
)
from wardlight.scratch import materialize

POSITIONS = 8
BLOCK_ROWS = 1024
# Each pass multiplies the total number of blocks probed by non-core entries by this factor.
REACH_GROWTH = 16
# Small searches are grouped into batches of about this many entries.
BATCH_ROWS = 16_384
# Number of fingerprint co-occurrences a task counts at a time.
TALLY_STEP = 500_000


def shard_width(num_fingerprints: int, min_matches: int, block_rows: int) -> int:
    """Return the shard key width in bytes, capped at `min_matches - 1`.

    Uses two bytes, or more if the average shard would otherwise overflow a block.
    """
    required_width = math.ceil(math.log(max(2 * num_fingerprints / block_rows, 1), 256))
    return min(max(required_width, 2), min_matches - 1)


def _build_index_entries(
    fingerprints: DataFrame, width: int, min_matches: int
) -> DataFrame:
    """Explode each fingerprint into one entry per possible set of first matching byte positions."""
    entry_exprs = []
    for index, positions in enumerate(
        combinations(range(POSITIONS - min_matches + width), width)
    ):
        mask = sum(0xFF << 8 * position for position in positions)
        shard = f"xxhash64({index}, fingerprint & {mask}L)"
        entry_exprs.append(
            f"struct({shard} AS shard, {max(positions, default=-1) + 1}Y AS listed_from)"
        )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(entry_exprs)}))"
    )


def _assign_blocks(entries: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Split skewed shards into blocks and return the entries and the maximum block count.

    The added `block` and `blocks` columns are null for shards that fit in a single block.
    """
    skewed_shards, metrics = materialize_with_size(
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1"),
        "crowded-shards",
        most=F.zeroifnull(F.max("blocks")),
    )
    with_counts = entries.join(
        broadcast_if_small(skewed_shards, metrics["bytes"]), "shard", "left"
    )
    block = F.pmod(F.xxhash64("shard", "fingerprint"), "blocks")
    return with_counts.withColumn("block", block), metrics["most"]


def _mark_core_components(
    skewed_entries: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Label entries with their component (`node`) and `in_core`, dropping fully connected shards.

    The core starts as the shard's largest component and only grows. If two fingerprints end up in
    different components, one was therefore non-core in every pass and has probed the other.
    """
    members = skewed_entries.drop("node").join(
        components.toDF("fingerprint", "node"), "fingerprint", "left"
    )
    members = members.withColumn("node", F.coalesce("node", "fingerprint")).drop(
        "batches"
    )
    core = F.max(F.struct("in_core", "size", "node"))
    num_batches = F.ceil((F.sum("size") - core["size"]) / block_rows)
    cores = (
        members.groupBy("shard", "node")
        .agg(F.max("in_core").alias("in_core"), F.count("*").alias("size"))
        .groupBy("shard")
        .agg(core["node"].alias("core"), num_batches.alias("batches"))
        .filter("batches > 0")
    )
    with_core = members.join(prepare_lookup(cores, "cores"), "shard")
    return materialize(
        with_core.withColumn("in_core", F.expr("node = core")).drop("core"), "crowds"
    )


def _build_block_searches(
    skewed_entries: DataFrame, first: int, last: int
) -> DataFrame:
    """Pair each batch of a shard's non-core entries with each block from `first` through `last`."""
    probe_entries = (
        skewed_entries.filter("NOT in_core")
        .withColumn("batch", F.pmod(F.xxhash64("fingerprint"), "batches"))
        .withColumn(
            "block", F.expr(f"explode(sequence({first}L, least({last}, blocks - 1)))")
        )
        .withColumn("probing", F.lit(True))
    )
    target_entries = (
        skewed_entries.filter(F.col("block").between(first, last))
        .withColumn("batch", F.expr("explode(sequence(0L, batches - 1))"))
        .withColumn("probing", F.lit(False))
    )
    return probe_entries.unionByName(target_entries)


def _count_shared_postings(
    fingerprints: np.ndarray,
    search_ids: np.ndarray,
    listed_from: np.ndarray,
    probes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left index, right index, shared posting list count) arrays in chunks.

    Each pair consists of one of the first `probes` entries and a later entry in the same search.
    """
    search_idx = np.unique(search_ids, return_inverse=True)[1]
    entry_idx, position = np.nonzero(np.arange(POSITIONS) >= listed_from[:, None])
    keys = (search_idx[entry_idx] * POSITIONS + position) * 256 + (
        fingerprints[entry_idx] >> 8 * position & 0xFF
    )
    order = np.argsort(keys, kind="stable")
    postings = entry_idx[order]
    posting_idx = np.empty_like(order)
    posting_idx[order] = np.arange(len(order))
    num_following = np.searchsorted(keys[order], keys, "right") - posting_idx - 1
    for chunk in chunk_by_cost(
        np.bincount(entry_idx, num_following)[:probes], TALLY_STEP
    ):
        scan_range = slice(*np.searchsorted(entry_idx, (chunk.start, chunk.stop)))
        left = np.repeat(entry_idx[scan_range], num_following[scan_range])
        right = postings[
            concat_ranges(posting_idx[scan_range] + 1, num_following[scan_range])
        ]
        pairs, counts = np.unique(left * len(fingerprints) + right, return_counts=True)
        yield *np.divmod(pairs, len(fingerprints)), counts


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place, using union-find with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _search(entries: DataFrame, min_tally: int, max_distance: int) -> DataFrame:
    """Find near-duplicates within each (shard, block, batch) and return (node, component) rows."""

    def find_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by([("probing", "descending")])
        fingerprints, search_ids, listed_from, is_probe = (
            table[name].to_numpy()
            for name in ("fingerprint", "search", "listed_from", "probing")
        )
        nodes, node_idx = np.unique(table["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right, counts in _count_shared_postings(
            fingerprints, search_ids, listed_from, is_probe.sum()
        ):
            left = left[counts >= min_tally]
            right = right[counts >= min_tally]
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= max_distance
            _union_sets(roots, node_idx[left[is_match]], node_idx[right[is_match]])
        is_non_root = nodes[roots] != nodes
        return pa.table({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})

    num_search_batches = max(math.ceil(entries.count() / BATCH_ROWS), 1)
    search_id = F.xxhash64("shard", "block", "batch").alias("search")
    edges = (
        entries.select("fingerprint", "node", "listed_from", "probing", search_id)
        .withColumn("lot", F.pmod("search", F.lit(num_search_batches)))
        .groupBy("lot")
        .applyInArrow(find_edges, "a BIGINT, b BIGINT")
    )
    return materialize(connected_components(edges, stars=True), "linked")


def _merged(components: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the `components` that `updates` connects and add any newly linked fingerprints."""
    joined = components.join(
        broadcast_if_small(updates.toDF("component", "name")), "component", "left"
    )
    relabeled = joined.select(
        "node", F.coalesce("name", "component").alias("component")
    )
    return materialize(relabeled.union(updates).distinct(), "linked")


def find_near_duplicate_groups(
    fingerprints: DataFrame, count: int, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (node, component) rows connecting all pairs within Hamming distance `max_distance`.

    `fingerprints` holds `count` distinct `fingerprint` values. Those with no near-duplicate are
    omitted from the result. `count` and `block_rows` affect performance only, never the result.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            "only fingerprints within 0 to 7 bits are sure to share a byte"
        )
    min_matches = POSITIONS - max_distance
    width = shard_width(count, min_matches, block_rows)
    entries, max_blocks = _assign_blocks(
        _build_index_entries(fingerprints, width, min_matches), block_rows
    )
    initial_searches = entries.selectExpr(
        "*", "fingerprint AS node", "0L AS batch", "true AS probing"
    )
    components = _search(initial_searches, min_matches - width, max_distance)

    skewed_entries = entries.withColumn("in_core", F.lit(False))
    blocks_probed = 0
    while blocks_probed < max_blocks:
        block_limit = max(blocks_probed, 1) * REACH_GROWTH
        skewed_entries = _mark_core_components(
            skewed_entries.filter(F.col("blocks") > blocks_probed),
            components,
            block_rows,
        )
        updates = _search(
            _build_block_searches(skewed_entries, blocks_probed, block_limit - 1),
            min_matches - width,
            max_distance,
        )
        components = _merged(components, updates)
        blocks_probed = block_limit
    return components
