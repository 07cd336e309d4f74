"""Test SimHash near-duplicate groups against brute-force pairwise fingerprint comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
    replace_random_words,
)
from tests.support import assert_same_rows, values
from wardlight.llm import byte_index
from wardlight.llm.byte_index import find_near_duplicate_groups
from wardlight.llm.simhash import drop_near_duplicates, near_duplicate_groups
from wardlight.operators import skew

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, replace_random_words(prose(n % 8, 300), n // 8, seed=n))
        for n in range(64)
    ),
    (200, prose(1, 300).upper().replace("É", "é").replace("Ü", "ü")),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def close_pairs(hashes, max_distance):
    return (
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [to_signed_int64(reference_simhash(text)) for _, text in ROWS]
    groups = reference_components(fingerprints, close_pairs(fingerprints, 4))
    doc_fps = [(doc_id, fp) for (doc_id, _), fp in zip(ROWS, fingerprints)]
    return [
        (
            doc_id,
            fp,
            min(
                (d for d, f in doc_fps if f in groups[fp] and d is not None),
                default=None,
            ),
        )
        for doc_id, fp in doc_fps
    ]


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    result_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, ROWS))
    )
    assert_same_rows(result_df.collect(), expected)
    assert (
        len({fp for _, fp, _ in expected})
        > len({group_id for *_, group_id in expected}) + 5
    )


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def broadcasts(request, monkeypatch, setting):
    """Run with and without broadcast joins, returning whether they are enabled."""
    if not request.param:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param


def test_texts_are_shuffled_at_most_once(spark, broadcasts, capsys):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [(n, prose(n % 3, 50)) for n in range(6)])
    )
    deduped_df.explain()
    # A shuffle join has one exchange for the documents and one for the lookup table.
    assert capsys.readouterr().out.count("hashpartitioning") == (0 if broadcasts else 2)
    assert sorted(values(deduped_df, "doc_id")) == [(0,), (1,), (2,)]


def test_deduplication_keeps_one_row_with_lowest_id_per_group(
    spark, expected, broadcasts
):
    docs = with_clashing_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(ROWS, expected) if doc_id == group_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), canonical_rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def flip_bits(value, bits):
    return to_signed_int64(value % 2**64 ^ sum(1 << bit for bit in bits))


@pytest.fixture(scope="module")
def hard_prints():
    """Build pairs differing by one bit in each of 1-8 bytes, plus a cluster sharing five bytes."""
    rng, fingerprints = random.Random(1), set()
    for num_flips in list(range(1, 9)) * 25:
        base = to_signed_int64(rng.getrandbits(64))
        bits = [8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_flips)]
        fingerprints |= {base, flip_bits(base, bits)}
    return sorted(
        fingerprints | {flip_bits(5, rng.sample(range(40, 64), 8)) for _ in range(500)}
    )


@pytest.mark.parametrize(
    ("distance", "block_rows", "count"),
    [
        (4, 2048, 900),
        (4, 40, 900),
        (4, 2048, 10**11),
        (0, 2048, 900),
        (6, 40, 900),
        (7, 100, 900),
    ],
)
def test_components_match_brute_force_regardless_of_sharding(
    spark, hard_prints, distance, block_rows, count
):
    df = spark.createDataFrame([(fp,) for fp in hard_prints], "fingerprint BIGINT")
    actual = reference_components(
        hard_prints, values(find_near_duplicate_groups(df, count, distance, block_rows))
    )
    assert actual == reference_components(
        hard_prints, close_pairs(hard_prints, distance)
    )


@pytest.fixture
def searches(monkeypatch):
    """Spy on `_search`, recording entry and probe counts per shard, block and batch."""
    sizes, original_search = [], byte_index._search

    def search_spy(entries, *limits):
        grouped = entries.groupBy("shard", "block", "batch")
        sizes.extend(
            row[3:]
            for row in grouped.agg(F.count("*"), F.count_if("probing")).collect()
        )
        return original_search(entries, *limits)

    monkeypatch.setattr(byte_index, "_search", search_spy)
    return sizes


def test_skewed_shard_is_split_into_bounded_blocks(
    spark, hard_prints, searches, monkeypatch
):
    monkeypatch.setattr(byte_index, "REACH_GROWTH", 3)
    df = spark.createDataFrame([(fp,) for fp in hard_prints], "fingerprint BIGINT")
    actual = reference_components(
        hard_prints, values(find_near_duplicate_groups(df, 900, 4, block_rows=40))
    )
    assert actual == reference_components(hard_prints, close_pairs(hard_prints, 4))
    assert max(entries for entries, _ in searches) < 120


def test_dense_cluster_is_grouped_without_all_pairs_comparison(spark, searches):
    cluster_df = spark.range(4096).select(F.shiftleft("id", 50).alias("fingerprint"))
    groups_df = find_near_duplicate_groups(cluster_df, 4096, 4, block_rows=64)
    assert values(groups_df.groupBy("component").count(), "count") == [(4096,)]
    brute_force_comparisons = 15 * 4096**2
    assert (
        sum(entries * probes for entries, probes in searches)
        < brute_force_comparisons / 50
    )


def test_shared_posting_count_equals_shared_byte_count(monkeypatch):
    monkeypatch.setattr(byte_index, "TALLY_STEP", 50)
    raw = np.random.default_rng(1).integers(254, 256, (30, 8), np.uint8)
    zeros = np.zeros(30, np.int64)
    chunks = byte_index._count_shared_postings(
        raw.view(np.int64).ravel(), zeros, zeros, probes=30
    )
    actual = {(a, b): count for chunk in chunks for a, b, count in zip(*chunk)}
    shared_byte_counts = {
        (a, b): sum(raw[a] == raw[b]) for b in range(30) for a in range(b)
    }
    assert actual == {
        pair: count for pair, count in shared_byte_counts.items() if count
    }
