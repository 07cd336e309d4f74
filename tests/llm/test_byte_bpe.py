"""Tests that the serialised SentencePiece model matches tiktoken and round-trips text."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from wardlight.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    _Codec,
    read_ranks,
    serialize_model,
)
from wardlight.llm.queries import get_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    token_ranks = read_ranks(get_tokenizer_path(request.param))
    return _Codec(serialize_model(token_ranks), SPLIT_PATTERN), make_reference_encoder(
        token_ranks
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("aab  \n\t's.é0\xa0\x1c　"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codecs, text):
    codec, reference_encode = codecs
    actual = codec.round_trip(
        pa.array([b"skipped", text.encode(), b"", text.encode()])[1:]
    )
    expected = [
        {"token_ids": reference_encode(s), "decoded": s.encode()}
        for s in (text, "", text)
    ]
    assert actual.to_pylist() == expected


def test_edge_case_rows_round_trip_with_fused_or_separate_steps(spark, ranks):
    bpe = ByteBpe(ranks)
    reference_encode = make_reference_encoder(ranks)
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    expected = [
        (
            doc_id,
            reference_encode(text),
            len(reference_encode(text)) // 4,
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    for result_df in (bpe.round_trip(docs), bpe.decode(bpe.encode(docs))):
        assert result_df.columns == docs.columns
        rows = result_df.select("doc_id", "token_ids", "n_tokens", "decoded").collect()
        assert_same_rows(rows, expected)
    assert get_executed_plan(bpe.round_trip(docs)).count("ArrowEvalPython") == 1
    assert bpe.round_trip(make_documents_df(spark, [])).collect() == []


def test_pieces_are_scored_by_negative_rank_and_ties_merge_leftmost():
    model = serialize_model({**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258})
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [processor.get_score(token_id) for token_id in (1, 256, 258)] == [
        -1,
        -256,
        -258,
    ]
    encoded = (
        _Codec(model, SPLIT_PATTERN).encode(pa.array([b"abc", b"aaa"])).to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [97, 256],
        [258, 97],
    ]


def test_rejects_invalid_vocabularies_and_unknown_token_ids(spark):
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="without a gap"):
        ByteBpe({**BYTE_RANKS, b"ab": 300})
    with pytest.raises(PythonException, match="no id 256"):
        ByteBpe(BYTE_RANKS).decode(
            spark.sql("SELECT X'00010000' AS token_ids")
        ).collect()
