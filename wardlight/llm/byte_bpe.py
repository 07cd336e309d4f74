"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose concatenation scores highest, taking the leftmost on a
tie. With each byte mapped to a character, each token scored by its negative rank and normalization
disabled, the merges match byte-level BPE exactly. The model is serialized directly, without
training.
"""

import base64
import struct
from collections.abc import Mapping
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    WordCache,
    unpack_binary_array,
    pack_binary_array,
    concat_groups,
    map_texts,
    cache_per_worker,
)

# Pre-tokenization pattern for the published rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup tables for ASCII whitespace bytes and for bytes that can start any UTF-8 whitespace.
_IS_SPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SPACE_LEAD_BYTE = _IS_SPACE_BYTE | np.isin(
    np.arange(256), list(b"\xc2\xe1\xe2\xe3")
)

# Map byte b to the letter U+0100 + b. None of these is whitespace or special to SentencePiece.
_TO_LETTERS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {letter: byte for byte, letter in _TO_LETTERS.items()}

# Field numbers and enum values from SentencePiece's protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_spaces": 4,
    "escape_spaces": 5,
}
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_LETTERS)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_protobuf(
    field_numbers: Mapping[str, int], **fields: bytes | float | int
) -> bytes:
    """Encode the given fields in the protobuf wire format."""
    parts = []
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            parts += _encode_varint(tag | 2), _encode_varint(len(value)), value
        elif isinstance(value, float):
            parts += _encode_varint(tag | 5), struct.pack("<f", value)
        else:
            parts += _encode_varint(tag), _encode_varint(value)
    return b"".join(parts)


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece BPE model in which each token's ID is its rank."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must count up from 0 without a gap")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    # Pieces cannot be empty, so an empty token gets a placeholder that never occurs in mapped text.
    pieces = [
        _encode_protobuf(
            _PIECE_FIELDS,
            piece=(_token_to_piece(token) or "<empty>").encode(),
            score=-float(rank),
        )
        for rank, token in enumerate(sorted(ranks, key=ranks.get))
    ]
    pieces.append(_encode_protobuf(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE))
    trainer = _encode_protobuf(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL,
        vocab_size=len(pieces),
        unk_id=len(ranks),
    )
    normalizer = _encode_protobuf(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=0,
        remove_extra_spaces=0,
        escape_spaces=0,
    )
    encoded_pieces = b"".join(
        _encode_protobuf(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return encoded_pieces + _encode_protobuf(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )


def _words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into cacheable words and return the flattened words and per-text offsets.

    `SPLIT_PATTERN` always starts a new match at the last character of a whitespace run, so
    splitting there does not change the pre-tokens.
    """
    data, offsets = unpack_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE_BYTE[data[:-1]] & ~_IS_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class _Codec:
    """Encoder and decoder for a loaded model. Token IDs are packed as little-endian uint32."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._encoded = WordCache(self._encode, pa.binary())
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        tokens = (
            piece.removeprefix("<empty>").translate(_TO_BYTES) for piece in pieces
        )
        self._tokens = pa.array([token.encode("latin-1") for token in tokens])

    def _encode(self, texts: list[str]) -> list[bytes]:
        pre_tokenized = [
            self._pattern.findall(text, concurrent=False) for text in texts
        ]
        mapped = [
            _token_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokenized)
        ]
        id_lists = self._processor.encode(mapped, num_threads=1)
        packed_ids = (struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists)
        return [
            b"".join(islice(packed_ids, len(pre_tokens)))
            for pre_tokens in pre_tokenized
        ]

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._encoded(texts)
        words, offsets = _words(texts)
        return concat_groups(self._encoded(words), offsets)

    def decode(self, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = unpack_binary_array(packed_ids)
        if (offsets % 4).any():
            raise ValueError("packed ids take four bytes each")
        ids = data.view("<u4")
        if ids.max(initial=0) >= len(self._tokens):
            raise ValueError(f"the vocabulary has no id {ids.max()}")
        return concat_groups(self._tokens.take(ids), offsets // 4)

    def round_trip(self, texts: pa.BinaryArray) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


class ByteBpe:
    """Byte-level BPE tokenizer that processes DataFrames row by row, without a shuffle.

    `token_ids` is a binary column of little-endian uint32 values, which a training data loader can
    read with `numpy.frombuffer`. Special tokens are not recognized and are encoded as ordinary
    text. All rows are preserved, including duplicates. Empty or null text encodes to an empty ID
    sequence, which decodes to empty bytes.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not capture groups")
        self.model = serialize_model(ranks)
        self.pattern = pattern

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text`, adding the `token_ids` and `n_tokens` columns."""
        get_codec = cache_per_worker(
            docs.sparkSession, _Codec, self.model, self.pattern
        )
        ids = map_texts(
            F.col("text"), lambda texts: get_codec().encode(texts), "BINARY"
        )
        return _with_token_count(docs.withColumn("token_ids", ids))

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode `token_ids` into a binary `decoded` column. Unknown IDs raise an error."""
        get_codec = cache_per_worker(
            tokens.sparkSession, _Codec, self.model, self.pattern
        )
        decoded = map_texts(
            F.col("token_ids"), lambda ids: get_codec().decode(ids), "BINARY"
        )
        return tokens.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
        get_codec = cache_per_worker(
            docs.sparkSession, _Codec, self.model, self.pattern
        )
        result = map_texts(
            F.col("text"),
            lambda texts: get_codec().round_trip(texts),
            "token_ids BINARY, decoded BINARY",
        )
        return _with_token_count(
            docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
        )


def _with_token_count(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("n_tokens", F.expr("length(token_ids) DIV 4"))
