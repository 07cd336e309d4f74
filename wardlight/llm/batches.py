"""Utilities for applying Python functions to a text column with bounded memory usage."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardlight.llm.arrays import chunk_by_cost

# Target number of text bytes processed at a time, regardless of Spark's batch size.
SLICE_BYTES = 6 << 20
WORD_CACHE_BYTES = 48 << 20
# Maximum number of uncached words converted to Python objects at a time.
WORDS_PER_STEP = 4096

Value = TypeVar("Value")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode binary texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        text.decode("utf-8", "replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def iter_slices(texts: pa.Array) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of whole texts, about `SLICE_BYTES` each. Nulls become empty."""
    for chunk in chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield texts[chunk].cast(pa.binary()).fill_null(b"")


def split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets.

    Leading or trailing whitespace produces an empty word, so every text has at least one word.
    """
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    return word_lists.values.view(pa.binary()), word_lists.offsets.to_numpy()


def unpack_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous data bytes and the value offsets into them."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying `data`. Inverse of `unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.BinaryArray, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between each pair of consecutive `group_offsets`."""
    data, offsets = unpack_binary_array(values)
    return pack_binary_array(data, offsets[group_offsets])


def map_texts(
    text: Column,
    func: Callable[[pa.BinaryArray], Sequence | pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF with the DDL type `return_type`.

    `func` receives a slice of UTF-8 encoded texts and must return one value per text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(func(texts), arrow_type)

    return map_batches(text.cast("binary"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Value], *args: Any
) -> Callable[[], Value]:
    """Return a getter for tasks that calls `factory(*args)` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data that does not grow with the corpus, such
    as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Value:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_or_create


class WordCache:
    """Memoizes an expensive function over arrays of words, computing it once per distinct word.

    When the cache exceeds `max_bytes`, it evicts everything except the words from the latest call,
    which are mostly the frequent ones.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        return_type: pa.DataType,
        max_bytes: int = WORD_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], return_type)

    def of_distinct(self, words: pa.BinaryArray) -> pa.Array:
        """Return the result for each word. `words` must not contain duplicates."""
        # Build the hash table on the smaller side (requested words) and probe it with the cache.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null()] = np.flatnonzero(
            request_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = (
            pa.array(
                self._compute(decode_utf8(misses[i : i + WORDS_PER_STEP])),
                self._results.type,
            )
            for i in range(0, len(misses), WORDS_PER_STEP)
        )
        cache = pa.concat_arrays([self._words, misses]), pa.concat_arrays(
            [self._results, *computed]
        )
        results = cache[1].take(cache_indices)
        is_full = sum(array.nbytes for array in cache) > self._max_bytes
        self._words, self._results = (words, results) if is_full else cache
        return results

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        encoded = words.dictionary_encode()
        return self.of_distinct(encoded.dictionary).take(encoded.indices)
