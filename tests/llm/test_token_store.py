"""Test token stores against the tokenizers library, corrupting files to test integrity checks."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values
from wardlight.llm.queries import get_tokenizer_path
from wardlight.llm.token_store import TokenStore, _Serializer

ROWS = [*EDGE_CASE_ROWS, *((1000 - seed, prose(seed, 25)) for seed in range(600))]


def word_tokenizer_path():
    return get_tokenizer_path("word_bpe_49k.json")


def reference_token_rows(rows, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes()


@pytest.fixture(
    scope="module", params=[[], ["ab"]], ids=["as published", "with an added word"]
)
def by_words_and_whole(request):
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    tokenizer.add_tokens(request.param)
    return [
        _Serializer(tokenizer.to_str(), 1, word_by_word)
        for word_by_word in (True, False)
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.text("abSßÉµª'.,  \n\u0301")
)
def test_per_word_tokenization_matches_full_text_tokenization(by_words_and_whole, text):
    word_serializer, text_serializer = by_words_and_whole
    assert word_serializer(pa.array([text.encode()])) == text_serializer(
        pa.array([text.encode()])
    )


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / "a store"
    docs = with_clashing_columns(make_documents_df(session, ROWS))
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    session.conf.set(coalesce_conf_key, "false")
    try:
        TokenStore.write(
            docs, str(path), word_tokenizer_path(), end_id=1, word_by_word=True
        )
    finally:
        session.conf.unset(coalesce_conf_key)
    return path


def test_all_rows_round_trip_in_doc_id_order(spark, folder):
    # Simulate a partial shard file left behind by a lost executor.
    (folder / "shards" / "00000000-999999.bin").write_bytes(b"half a frame")
    store = TokenStore.open(spark, str(folder))
    actual = store.read().orderBy("start").collect()
    expected = reference_token_rows(ROWS, word_tokenizer_path(), 1)
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.token_ids) for row in actual], expected
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    end_offsets = np.cumsum([row.n_tokens for row in actual]).tolist()
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]
    assert store.manifest["n_tokens"] == end_offsets[-1]
    locations = store.index.orderBy("start").select("file", "offset").collect()
    assert locations == sorted(locations) and len({file for file, _ in locations}) > 1


def test_short_document_supports_random_access_and_dictionary_compression(
    spark, folder
):
    store = TokenStore.open(spark, str(folder))
    (entry,) = store.index.filter("doc_id = 700").collect()
    frame = (folder / entry.file).read_bytes()[entry.offset :][: entry.length]
    dictionary = zstandard.ZstdCompressionDict(store.dictionary)
    token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert len(frame) < 0.9 * len(zstandard.compress(token_bytes))
    (row,) = store.read(F.col("doc_id") == 700).collect()
    assert row.token_ids == np.frombuffer(token_bytes, "<u2").astype("<u4").tobytes()


def test_round_trips_full_text_with_32_bit_ids_and_detects_corruption(spark, tmp_path):
    rows = [(1, "two  spaces\n"), (2, None)]
    path = get_tokenizer_path("byte_bpe_50k.json")
    store = TokenStore.write(
        make_documents_df(spark, rows), str(tmp_path / "store"), path, end_id=70_000
    )
    actual = values(store.read(), "doc_id", "n_tokens", "token_ids")
    assert actual == list(reference_token_rows(rows, path, 70_000))

    shard = Path(tmp_path, "store", store.index.first().file)
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        store.read().collect()
    Path(tmp_path, "store", "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(spark, str(tmp_path / "store"))


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore.write(
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        word_tokenizer_path(),
        end_id=1,
    )
    assert store.read().collect() == [] and store.manifest["n_tokens"] == 0


def test_raises_on_existing_path_missing_store_or_incompatible_tokenizer(
    spark, tmp_path
):
    docs = make_documents_df(spark, [])
    byte_bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(tmp_path), word_tokenizer_path(), end_id=1)
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="keeps white space"):
        TokenStore.write(
            docs, str(tmp_path / "store"), byte_bpe_path, end_id=1, word_by_word=True
        )
