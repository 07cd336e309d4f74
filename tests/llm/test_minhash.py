"""Test one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, evaluate
from wardlight.llm.minhash import DIRECT_PROBES, OnePermutationMinHash, as_hex


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text, donor_bins):
    """Compute 64 bins of 8 bits. `donor_bins` lists each bin's probe order for densification."""
    min_hashes = {}
    for shingle in shingles(text):
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        bin_index = (to_signed_int64(shingle_hash) >> 58) + 32
        min_hashes[bin_index] = min(
            min_hashes.get(bin_index, shingle_hash), shingle_hash
        )
    low_bytes = bytes(
        next(min_hashes[n] for n in (i, *donor_bins[i]) if n in min_hashes) & 255
        for i in range(64)
    )
    return [
        int.from_bytes(low_bytes[i : i + 8], "little", signed=True)
        for i in range(0, 64, 8)
    ]


def test_fingerprints_match_reference_implementation(spark):
    probes_df = spark.range(64).selectExpr(
        f"transform(sequence(0, {DIRECT_PROBES - 1}), attempt -> hash(int(id), attempt) & 63)",
        "transform(sequence(0, 63), bin -> xxhash64(int(id), bigint(bin - 32)))",
    )
    donor_bins = [
        [*direct, *sorted(range(64), key=keys.__getitem__)]
        for direct, keys in probes_df.collect()
    ]
    rows = [*EDGE_CASE_ROWS, *((100 + n, prose(n, n)) for n in range(1, 200, 7))]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    result_df = OnePermutationMinHash(bins=64, bits=8).with_fingerprints(docs)
    assert result_df.columns == docs.columns
    expected = [
        (doc_id, reference_fingerprint(text, donor_bins)) for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "fingerprint").collect(), expected)


def likeness(spark, minhash, pairs):
    left, right = (minhash.fingerprint(F.col(name)) for name in "ab")
    return evaluate(
        spark, minhash.likeness(left, right), **dict(zip("ab", zip(*pairs)))
    )


@pytest.mark.parametrize(("bits", "words"), [(4, 12), (4, 900), (1, 40)])
def test_jaccard_estimates_are_unbiased_even_with_mostly_empty_bins(spark, bits, words):
    pairs = []
    for seed in range(80):
        prefix = prose(seed, words)
        suffixes = (prose(seed + offset, seed % 7 * words // 9) for offset in (99, 999))
        pairs.append([f"{prefix} {suffix}" for suffix in suffixes])
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    estimates = likeness(spark, OnePermutationMinHash(bits=bits), pairs)
    errors = [estimate - expected for estimate, expected in zip(estimates, exact)]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.22


def test_similarity_of_equal_empty_and_unrelated_texts(spark):
    pairs = [("A b", "a\n b "), (None, " "), ("", prose(1)), (prose(1), prose(2))]
    same, both_empty, one_empty, unrelated = likeness(
        spark, OnePermutationMinHash(), pairs
    )
    assert same == both_empty == 1 and 0 <= one_empty < 0.07 and 0 <= unrelated < 0.07


def test_fingerprints_are_packed_without_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = OnePermutationMinHash().with_fingerprints(docs)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert {
        len(text)
        for (text,) in result_df.select(as_hex(F.col("fingerprint"))).collect()
    } == {256}
    assert OnePermutationMinHash().with_fingerprints(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        OnePermutationMinHash(bins=100)
