"""Tests for the extendible hash index against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values
from wardlight.llm import exact_dedup
from wardlight.llm.exact_dedup import HashIndex

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, prose(i % 150, 20)) for i in range(200)),
    *((1000 + i, "a hot\n" + " " * (i % 3) + "text") for i in range(400)),
    *[(999, "a hot text")] * 100,
]


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc, ids[0], len(ids), i == 0, digest) for i, doc in enumerate(ids)
        )


def test_small_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    HashIndex.build(
        make_documents_df(spark, ROWS, 5), str(tmp_path / "index"), bucket_bytes=2000
    )
    index = HashIndex.open(spark, str(tmp_path / "index"))
    assert_same_rows(index.groups().collect(), reference_dedup(ROWS))
    expected_ids = [
        (doc_id,) for doc_id, _, _, is_first, _ in reference_dedup(ROWS) if is_first
    ]
    assert_same_rows(index.kept_documents().select("doc_id").collect(), expected_ids)

    slots = sorted(index.directory.collect())
    global_depth = max(slot.local_depth for slot in slots)
    assert [slot.slot for slot in slots] == list(range(2**global_depth))
    assert min(slot.local_depth for slot in slots) < global_depth
    for slot in slots:
        assert slot.bucket == slot.slot - slot.slot % 2 ** (
            global_depth - slot.local_depth
        )
    for bucket, key in index.entries.select("bucket", "key").collect():
        assert slots[key % 2**64 >> 64 - global_depth].bucket == bucket
    assert (
        index.entries.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 150
    )


def test_hash_collisions_are_chained_and_resolved_by_content(spark):
    index = HashIndex.build(make_documents_df(spark, ROWS), key_bits=2)
    assert index.entries.agg(F.max("link")).first()[0] > 10
    assert_same_rows(index.groups().collect(), reference_dedup(ROWS))


def test_dedup_preserves_original_text_and_all_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(2, "a b"), (1, "a\n\tb"), (3, " a b")])
    )
    deduped_df = HashIndex.build(docs).kept_documents()
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text", "key.own") == [
        (1, "a\n\tb", 1),
        (3, " a b", 1),
    ]


def test_empty_input_builds_empty_index(spark):
    index = HashIndex.build(make_documents_df(spark, []))
    assert index.groups().isEmpty() and index.kept_documents().isEmpty()


def test_assign_chain_links_uses_one_shuffle_one_sort_and_no_python_udfs(spark):
    df = spark.range(9).selectExpr(
        "id bucket", "id page", "id key", "struct(id doc_id, string(id) text) row"
    )
    operators = re.findall(
        r"Exchange|Sort |Python|Arrow",
        get_executed_plan(exact_dedup._assign_chain_links(df)),
    )
    assert operators == ["Sort ", "Exchange"]
