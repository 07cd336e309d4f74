"""Vectorized splitting of text batches into sentences of distinct lowercase words."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import run_start_mask
from wardlight.llm.batches import split_words, decode_utf8
from wardlight.llm.string_kernel import letters_of

# Sentences and words over these limits are split into consecutive chunks, not truncated.
SENTENCE_WORDS, WORD_CHARACTERS = 32, 64

_SPACED_LETTERS = re.compile(r"\b\w(?:[^\w\n]{1,2}\w\b){3,}")
_LONG_WORD = re.compile(rf"\S{{{WORD_CHARACTERS}}}")
# Cheap prefilter for these two rare cases: consecutive one-letter words, or a long word.
_NEEDS_NORMALIZATION = (
    rf"[ \t]\S[[:punct:]]?[ \t]+\S[[:punct:]]?[ \t]|\S{{{WORD_CHARACTERS}}}"
)
_FULL_STOP = b"."


def _normalize_word_spacing(text: str) -> bytes:
    joined = _SPACED_LETTERS.sub(lambda match: letters_of(match[0]), text)
    return _LONG_WORD.sub(r"\g<0> ", joined).encode()


def _normalize_texts(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Join spaced-out letters (`l i k e`), turn sentence endings into tokens and lowercase."""
    needs_normalization = pc.match_substring_regex(
        texts.view(pa.string()), _NEEDS_NORMALIZATION
    )
    normalized = pa.array(
        map(_normalize_word_spacing, decode_utf8(texts.filter(needs_normalization))),
        pa.binary(),
    )
    texts = pc.replace_substring(
        pc.replace_with_mask(texts, needs_normalization, normalized), ", ", " "
    )
    for delimiter in (". ", "! ", "? ", ".\n", "\n"):
        texts = pc.replace_substring(texts, delimiter, b" %s " % _FULL_STOP)
    return pc.ascii_lower(texts.view(pa.string())).view(pa.binary())


class Sentences:
    """Sparse sentence-word index for a batch of texts.

    Sentence `sentence[i]` contains the word at index `word[i]` of `vocabulary`. `text` maps each
    sentence to the index of its source text.
    """

    def __init__(self, texts: pa.BinaryArray) -> None:
        words, offsets = split_words(_normalize_texts(texts))
        encoded = words.dictionary_encode()
        self.texts = len(texts)
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        full_stop_id, empty_id = (
            pc.index(self.vocabulary, token).as_py() for token in (_FULL_STOP, b"")
        )
        is_boundary = word_ids == full_stop_id
        is_word = ~is_boundary & (word_ids != empty_id)
        is_boundary[offsets[:-1]] = True

        positions = np.arange(is_word.sum())
        sentence_starts = np.maximum.accumulate(
            np.where(run_start_mask(np.cumsum(is_boundary)[is_word]), positions, 0)
        )
        is_chunk_start = (positions - sentence_starts) % SENTENCE_WORDS == 0
        self.text = (
            np.searchsorted(offsets, np.flatnonzero(is_word)[is_chunk_start], "right")
            - 1
        )
        pairs = np.sort(np.cumsum(is_chunk_start) - 1 << 32 | word_ids[is_word])
        pairs = pairs[run_start_mask(pairs)]
        self.sentence = pairs >> 32
        self.word = pairs & 0xFFFFFFFF

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by vocabulary id, over the distinct words of each sentence."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def words_of(self, sentence_id: int) -> list[str]:
        """Return the distinct words of one sentence, normalized for the string kernel."""
        word_ids = self.word[
            slice(*np.searchsorted(self.sentence, (sentence_id, sentence_id + 1)))
        ]
        return sorted(map(letters_of, decode_utf8(self.vocabulary.take(word_ids))))

    def words_by_text(self) -> list[list[str]]:
        """Return the distinct words of each text, normalized for the string kernel."""
        normalized_words = np.array(
            list(map(letters_of, decode_utf8(self.vocabulary))), object
        )[self.word]
        split_indices = np.searchsorted(
            self.text[self.sentence], np.arange(1, self.texts)
        )
        return [
            list(set(words) - {""})
            for words in np.split(normalized_words, split_indices)
        ]
