"""Compressed binary storage for token ids, with random access to individual documents.

Each document's ids are one zstandard frame. A short frame has too little history to compress well,
so all frames share a dictionary trained on serialised id arrays. A store has this layout:

    dictionary.zdict   the shared dictionary
    shards/*.bin       concatenated frames, sorted by doc_id within and across files
    index/             Parquet: doc_id, start, n_tokens, file, offset and length of every frame
    manifest.json      the id dtype, the dictionary's SHA-256 and totals; written last

Each task attempt writes its own shard, and only shards referenced by the index are read, so a lost
executor leaves at worst an orphaned file. Tasks access the folder through Arrow's file systems,
which support shared mounts, HDFS and the common object stores.
"""

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wardlight.llm.batches import (
    SLICE_BYTES,
    WordCache,
    concat_groups,
    map_texts,
    cache_per_worker,
    iter_slices,
    split_words,
    decode_utf8,
)
from wardlight.scratch import materialize
from wardlight.sources.files import SharedPath

DICTIONARY_BYTES = 112 << 10
DICTIONARY_DOCUMENTS = 2000
# The dictionary is for short documents, and is trained on texts of at most this many bytes.
SHORT_TEXT_BYTES = 8192
COMPRESSION_LEVEL = 3

# A plain word consists of Latin-1 letters and an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")

_INDEX_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("doc_id", "start", "n_tokens", "offset", "length")
    ]
)
_READ_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
    + [("token_ids", pa.binary())]
)


def _open_folder(folder: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop path."""
    if folder.startswith("file:"):
        return fs.SubTreeFileSystem(folder.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return fs.SubTreeFileSystem(path, filesystem)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


class _Serializer:
    """Encodes texts as little-endian token id arrays: 16-bit if all ids fit, otherwise 32-bit."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._code = (
            "H" if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16 else "I"
        )
        self.id_type = np.dtype(f"<{self._code}")
        self._end = self._packed([end_id])
        probe = " one  two,\tthree\r\n4 "
        if word_by_word and self._encode([probe])[0] != b"".join(
            self._encode(probe.split())
        ):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot work word by word"
            )
        self._words = (
            WordCache(self._word_encoder(), pa.binary()) if word_by_word else None
        )

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._packed(encoding.ids) for encoding in encodings]

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def _word_encoder(self) -> Callable[[list[str]], list[bytes]]:
        """Return a fast word encoder if it matches `_encode` on probe words, else `_encode`.

        Normalization and pre-tokenization dominate the library's run time. If they work per letter
        and do not split plain words, the fast path replaces them with a translation table.
        """
        translation_table = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        suffix_ids = dict(zip(["", *_PUNCTUATION], self._encode(["", *_PUNCTUATION])))
        tokenize = self._tokenizer.model.tokenize

        def encode_plain(letters: str, suffix: str) -> bytes:
            tokens = tokenize(letters.translate(translation_table))
            return self._packed([token.id for token in tokens]) + suffix_ids[suffix]

        def encode(words: list[str]) -> list[bytes]:
            matches = list(map(_PLAIN_WORD.fullmatch, words))
            others = iter(
                self._encode([word for word, match in zip(words, matches) if not match])
            )
            return [
                encode_plain(*match.groups()) if match else next(others)
                for match in matches
            ]

        probes = [
            f"{letter}a{2 * letter}{suffix}"
            for letter in _LETTERS
            for suffix in suffix_ids
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes.append(10 * _LETTERS)
        return encode if encode(probes) == self._encode(probes) else self._encode

    def __call__(self, texts: pa.BinaryArray) -> list[bytes]:
        if self._words is None:
            return [self._encode([text])[0] + self._end for text in decode_utf8(texts)]
        words, offsets = split_words(texts)
        return [
            ids + self._end
            for ids in concat_groups(self._words(words), offsets).to_pylist()
        ]


def _get_task_serializer(*settings: str | int | bool) -> _Serializer:
    # Spark already runs a task on every core, so the library must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Serializer(*settings)


def _train_dictionary(
    docs: DataFrame, serializer: Callable[[], _Serializer], max_docs: int
) -> bytes:
    short_df = docs.where(F.octet_length("text") <= SHORT_TEXT_BYTES)
    # Materialize first: a Python UDF above the limit would turn Spark's top-k into a full sort.
    sample_df = materialize(
        short_df.orderBy(F.xxhash64("doc_id", "text")).limit(max_docs), "short-texts"
    )
    serialized = map_texts(F.col("text"), lambda texts: serializer()(texts), "BINARY")
    samples = sorted({bytes(ids) for (ids,) in sample_df.select(serialized).collect()})
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Zstandard accepts any bytes as a raw content dictionary.
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _write_shards(
    sorted_df: DataFrame,
    folder: str,
    serializer: Callable[[], _Serializer],
    dictionary: bytes,
) -> DataFrame:
    """Write one shard per partition and return index rows, with `start` relative to the shard."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"shards/{task.partitionId():08d}-{task.taskAttemptId()}.bin"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        start = offset = 0
        with _open_folder(folder).open_output_stream(
            path, buffer_size=SLICE_BYTES
        ) as shard:
            for batch in batches:
                doc_ids, rows = iter(batch["doc_id"].to_pylist()), []
                for texts in iter_slices(batch["text"]):
                    for ids in serializer()(texts):
                        n_tokens = len(ids) // serializer().id_type.itemsize
                        length = shard.write(compressor.compress(ids))
                        rows.append(
                            (path, next(doc_ids), start, n_tokens, offset, length)
                        )
                        start, offset = start + n_tokens, offset + length
                yield _to_record_batch(rows, _INDEX_SCHEMA)

    return materialize(
        sorted_df.mapInArrow(write_shard, from_arrow_schema(_INDEX_SCHEMA)), "frames"
    )


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. `start` in its index is a document's global token offset."""

    folder: str
    manifest: dict
    dictionary: bytes
    index: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        word_by_word: bool = False,
        dictionary_documents: int = DICTIONARY_DOCUMENTS,
    ) -> "TokenStore":
        """Encode every text with a `tokenizers` file, append `end_id` and store it in a new folder.

        An empty or null text encodes to just `end_id`. Every row is stored: rows sharing a doc_id
        are ordered by text hash, and null ids sort last. The dictionary is trained on at most
        `dictionary_documents` short texts, which affects file size but never the token ids.

        For a tokenizer that splits on whitespace and drops it, `word_by_word` gives the same ids
        several times faster, by encoding each distinct word only once.
        """
        spark = docs.sparkSession
        root = SharedPath(spark, folder)
        if root.exists():
            raise FileExistsError(f"{folder} exists; a token store needs a new folder")
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        id_type = _Serializer(tokenizer_json, end_id, word_by_word).id_type
        serializer = cache_per_worker(
            spark, _get_task_serializer, tokenizer_json, end_id, word_by_word
        )
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

        dictionary = _train_dictionary(docs, serializer, dictionary_documents)
        filesystem = _open_folder(root.qualified())
        filesystem.create_dir("shards")
        with filesystem.open_output_stream("dictionary.zdict") as stream:
            stream.write(dictionary)

        id_order = F.asc_nulls_last("doc_id")
        # Salt with the text hash and source partition to spread a skewed doc_id across shards.
        sorted_df = (
            docs.withColumns(
                {"lot": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(id_order, "lot", "origin")
            .sortWithinPartitions(id_order, "lot")
            .select("doc_id", "text")
        )
        frames_df = _write_shards(sorted_df, root.qualified(), serializer, dictionary)

        # Safe to collect: one row per shard, and at most one shard per shuffle partition.
        token_counts = dict(sorted(frames_df.groupBy("file").sum("n_tokens").collect()))
        shard_starts = list(
            zip(token_counts, accumulate(token_counts.values(), initial=0))
        )
        shard_starts_df = spark.createDataFrame(
            shard_starts, "file STRING, before BIGINT"
        )
        index_df = frames_df.join(F.broadcast(shard_starts_df), "file").selectExpr(
            "doc_id", "before + start AS start", "n_tokens", "file", "offset", "length"
        )
        index_df.write.parquet(str(root / "index"))
        manifest = {
            "id_type": id_type.str,
            "end_id": end_id,
            "n_tokens": sum(token_counts.values()),
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        }
        (root / "manifest.json").create_note(json.dumps(manifest, indent=2))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in `folder`. Raise if it is incomplete or its dictionary hash differs."""
        root = SharedPath(spark, folder)
        if not (root / "manifest.json").exists():
            raise FileNotFoundError(f"{folder} holds no finished token store")
        manifest = json.loads((root / "manifest.json").read_note())
        with _open_folder(root.qualified()).open_input_stream(
            "dictionary.zdict"
        ) as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder} is not the one its frames were made with"
            )
        index_df = spark.read.parquet(str(root / "index"))
        return cls(root.qualified(), manifest, dictionary, index_df)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read doc_id, start, n_tokens and token_ids per document, optionally filtered by `where`.

        The predicate is applied to the index, so only matching frames are fetched. `token_ids`
        is binary: little-endian unsigned 32-bit integers. A corrupt frame fails its checksum.
        """
        folder = self.folder
        dictionary = self.dictionary
        id_type = self.manifest["id_type"]

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem = _open_folder(folder)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            entries = (entry for batch in batches for entry in batch.to_pylist())
            rows, buffered_bytes = [], 0
            for path, shard_entries in groupby(entries, itemgetter("file")):
                with filesystem.open_input_file(path) as shard:
                    for entry in shard_entries:
                        frame = shard.read_at(entry["length"], entry["offset"])
                        ids = np.frombuffer(
                            decompressor.decompress(frame), id_type
                        ).astype("<u4")
                        rows.append(
                            (entry["doc_id"], entry["start"], len(ids), ids.tobytes())
                        )
                        buffered_bytes += ids.nbytes
                        if buffered_bytes >= SLICE_BYTES:
                            yield _to_record_batch(rows, _READ_SCHEMA)
                            rows, buffered_bytes = [], 0
            yield _to_record_batch(rows, _READ_SCHEMA)

        index_df = self.index if where is None else self.index.where(where)
        # The index is much smaller than the frames, so its size must not determine parallelism.
        n_partitions = int(
            index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sorted_df = index_df.repartitionByRange(
            n_partitions, "start"
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(read_frames, from_arrow_schema(_READ_SCHEMA))
