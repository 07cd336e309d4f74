"""Tests for the batching helpers that bound Python worker memory."""

import pyarrow as pa

from wardlight.llm.batches import (
    SLICE_BYTES,
    WordCache,
    concat_groups,
    iter_slices,
    split_words,
)


def test_slices_are_size_bounded_and_preserve_texts_and_order():
    texts = [None, *(bytes([byte]) * (SLICE_BYTES // 2) for byte in range(5)), b""]
    slices = [batch.to_pylist() for batch in iter_slices(pa.array(texts, pa.binary()))]
    assert list(map(len, slices)) == [3, 2, 2]
    assert sum(slices, []) == [text or b"" for text in texts]


def test_split_and_concat_handle_sliced_arrays_and_invalid_utf8():
    words, offsets = split_words(pa.array([b"skipped", b" a\xff\tb", b"", b"c\n"])[1:])
    assert concat_groups(words, offsets).to_pylist() == [b"a\xffb", b"", b"c"]
    assert min(offsets[1:] - offsets[:-1]) >= 1


def test_word_cache_memoizes_and_keeps_latest_entries_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.append(words)
        return list(map(len, words))

    cache = WordCache(compute_lengths, pa.int64(), max_bytes=35)
    for words in (b"a bb a", b"bb ccc", b"ccc bb a"):
        assert cache(pa.array(words.split())).to_pylist() == list(
            map(len, words.split())
        )
    assert cache_misses == [["a", "bb"], ["ccc"], ["a"]]
