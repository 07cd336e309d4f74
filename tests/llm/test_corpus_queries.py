"""Integration tests for the predefined corpus queries and the pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_simhash import close_pairs, reference_components, reference_simhash
from tests.support import assert_same_rows, sample_dir, values
from wardlight.llm import queries
from wardlight.llm.__main__ import main
from wardlight.llm.token_store import TokenStore
from wardlight.scratch import materialize
from wardlight.sources.tables import table_path


@pytest.fixture(scope="module")
def folder():
    return sample_dir("sf0.01")


def read_column_by_key(folder, table, key_column, value_column):
    columns = pq.read_table(table_path(folder, table)).to_pydict()
    return dict(zip(columns[key_column], columns[value_column]))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_key(folder, "documents", "doc_id", "text")


def test_exact_dedup_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(folder, 'documents')}'"
        )
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.exact_dedup(spark, folder).collect(), expected)


def test_html_extraction_returns_article_text_for_each_page(spark, folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_column_by_key(folder, "pages", "page_id", "html")
    actual = queries.html_extraction(spark, folder).select("page_id", "text").collect()
    assert dict(actual) == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }


def test_toxicity_precision_and_recall_on_holdout_set(spark):
    labels = read_column_by_key(sample_dir("sf0.1"), "labels", "doc_id", "toxic")
    scored = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_token_digests_match_reference_tokenizers(spark, folder, texts):
    def tokenize_texts(file_name):
        tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(file_name))
        encodings = tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
        return sorted(zip(texts, (encoding.ids for encoding in encodings)))

    offset, expected_store = 0, []
    for doc_id, ids in tokenize_texts("word_bpe_49k.json"):
        expected_store.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_files(spark, folder).collect(), expected_store)

    def digest(data):
        return hashlib.sha256(data).hexdigest()

    expected_bpe = [
        (doc_id, len(ids), digest(np.array(ids, "<u4")), digest(texts[doc_id].encode()))
        for doc_id, ids in tokenize_texts("byte_bpe_50k.json")
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, folder).collect(), expected_bpe)


def test_license_scan_detects_notices_without_false_positives(spark, folder, texts):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    for doc_id, licenses, _ in queries.license_scan(spark, folder).collect():
        text = " ".join(texts[doc_id].split())
        assert licenses == sorted(
            spdx_id for notice, spdx_id in notices.items() if notice in text
        )


def test_token_count_is_at_least_word_count(spark, folder, texts):
    counts = queries.token_counts(spark, folder).collect()
    assert sorted(row.doc_id for row in counts) == sorted(texts)
    assert all(
        row.n_tokens >= row.n_words >= len(texts[row.doc_id].split()) for row in counts
    )


def test_cli_output_persists_after_job_completes(spark, tmp_path):
    folder = sample_dir("sf0.001")
    doc_ids = values(queries.read_corpus_table(spark, folder), "doc_id")
    for job in ("minhash_fingerprints", "byte_bpe_ids", "token_store"):
        main([job, "--data", folder, "--out", out := str(tmp_path / job)])
        is_store = job == "token_store"
        output_df = (
            TokenStore.open(spark, out).read() if is_store else spark.read.parquet(out)
        )
        assert values(output_df, "doc_id") == doc_ids


def test_each_pipeline_stage_produces_expected_output(spark, folder, texts):
    docs = queries.read_corpus_table(spark, folder)
    columns, doc_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        doc_ids[name] = sorted(doc_id for (doc_id,) in docs.select("doc_id").collect())

    non_toxic_df = queries.toxicity_scores(spark, folder).filter("predicted = 0")
    assert doc_ids["toxicity"] == sorted(row.doc_id for row in non_toxic_df.collect())
    first_ids = {
        re.sub(r"[ \t-\r]+", " ", texts[doc]): doc
        for doc in reversed(doc_ids["toxicity"])
    }
    assert doc_ids["exact_dedup"] == sorted(first_ids.values())
    id_by_hash = {
        reference_simhash(texts[doc]): doc for doc in reversed(doc_ids["exact_dedup"])
    }
    clusters = reference_components(id_by_hash, close_pairs(id_by_hash, 4)).values()
    assert doc_ids["simhash_near_dedup"] == sorted(
        {min(map(id_by_hash.get, c)) for c in clusters}
    )
    assert (
        len(texts)
        > len(doc_ids["toxicity"])
        > len(first_ids)
        > len(doc_ids["simhash_near_dedup"])
    )
    assert set(doc_ids["source_mixture"]) < set(doc_ids["simhash_near_dedup"])
    assert doc_ids["byte_bpe"] == doc_ids["source_mixture"]
    assert values(docs.select("round_trips").distinct()) == [(True,)]
    source_counts = Counter(source for (source,) in docs.select("source").collect())
    assert source_counts["src0"] / source_counts.total() == pytest.approx(
        4 / 26, abs=0.04
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, folder, tmp_path, rows):
    tables = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "labels": [{"doc_id": doc_id, "toxic": None} for doc_id, _ in rows],
    }
    for name, records in tables.items():
        schema = pq.read_schema(table_path(folder, name))
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(tmp_path), name)
        )
    corpus_pipeline.main(["--data", str(tmp_path), "--out", str(tmp_path / "ids")])
    result = spark.read.parquet(str(tmp_path / "ids")).collect()
    assert all(row.round_trips for row in result) and bool(result) == bool(rows)
