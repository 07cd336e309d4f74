"""Test Poisson replication against a direct inverse-CDF implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support import values
from wardlight.llm.mixing import mix_sources, compute_sampling_rates


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus with one dominant source, two smaller ones and some null sources."""
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 8000 THEN 'news' WHEN id < 8500 THEN 'law' END"
    return spark.range(9000).selectExpr(
        "id doc_id", "string(id) text", f"{source_expr} source"
    )


def poisson_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def expected_copies(docs, rates, seed=0):
    rows = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text")
    ).collect()
    return +Counter(
        {
            doc_id: poisson_quantile((h % 2**64 >> 11) / 2**53, rates[src])
            for doc_id, src, h in rows
        }
    )


def test_copy_counts_match_poisson_quantiles_and_source_weights(corpus):
    mixed_rows = mix_sources(
        corpus, {"web": 2, "news": 1, "law": 5, "absent": 9}, 1
    ).collect()
    rates = {"web": 1 / 3, "news": 0.5, "law": 10, None: 2}
    assert {row.source: row.repetition_rate for row in mixed_rows} == pytest.approx(
        rates
    )
    assert Counter(row.doc_id for row in mixed_rows) == expected_copies(corpus, rates)
    expected_counts = {"web": 2000, "news": 1000, "law": 5000, None: 1000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected_counts, rel=0.1
    )


def test_row_order_is_random_and_depends_only_on_seed(corpus):
    def get_row_order(docs, seed):
        return [
            (row.doc_id, row.copy)
            for row in mix_sources(docs, {}, 1, seed=seed).collect()
        ]

    baseline = get_row_order(corpus, seed=1)
    assert (
        baseline
        == get_row_order(corpus.repartition(7), seed=1)
        != get_row_order(corpus, seed=2)
    )
    assert len(set(baseline)) == len(baseline)
    ascending_count = sum(prev < curr for prev, curr in zip(baseline, baseline[1:]))
    assert ascending_count / len(baseline) == pytest.approx(0.5, abs=0.02)


def test_heavy_upsampling_does_not_underflow_or_lose_copies(corpus):
    docs = corpus.withColumn("source", F.expr("IF(doc_id < 2, 'rare', 'rest')"))
    actual = values(mix_sources(docs, {"rare": 1}), "doc_id", "copy")
    expected = expected_copies(docs.filter("doc_id < 2"), {"rare": 4500})
    assert sorted(actual) == [
        (doc_id, i) for doc_id in (0, 1) for i in range(expected[doc_id])
    ]


def test_sampling_rates_support_size_column_and_multiple_epochs(spark):
    rows = [("long", 30), ("long", None), ("short", 5), ("short", 5), ("void", 0)]
    docs = spark.createDataFrame(rows, "source STRING, tokens INT")
    rates_df = compute_sampling_rates(docs, {}, 1, epochs=3, size=F.col("tokens"))
    assert values(rates_df) == [("long", 2.0), ("short", 6.0), ("void", 0.0)]
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"long": -1})


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn("source", F.lit("web"))
    )
    mixed_df = mix_sources(docs, {"web": 1}, epochs=12, annotate=False)
    assert mixed_df.columns == docs.columns
    assert set(values(mixed_df, "doc_id", "text", "copy.own")) == {
        (*row, 1) for row in EDGE_CASE_ROWS
    }
    assert dict(mix_sources(docs, {"web": 1}).dtypes)["copy"] == "bigint"


def test_empty_input_or_zero_total_weight_returns_no_rows(corpus):
    assert mix_sources(corpus.limit(0), {"web": 1}).isEmpty()
    assert mix_sources(corpus, {"absent": 1}).isEmpty()
