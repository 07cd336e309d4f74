"""Detect license statements: find candidates by winnowing and verify them by local alignment.

Texts and templates are normalized to lowercase letters and digits. Winnowing (Schleimer, Wilkerson
and Aiken, 2003) keeps the minimum hash in every window of k-grams, so any 11-character substring
that a text shares with a template yields a shared fingerprint. An inverted index maps fingerprints
to templates and word positions. Where enough hits fall near one diagonal, the words of the text are
aligned with the template's in a band around that diagonal.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import to_code_points, find_sorted, window_hashes
from wardlight.llm.batches import map_texts, cache_per_worker, decode_utf8
from wardlight.llm.license_templates import TEMPLATES, Template

GRAM, WINDOW = 8, 4
# Maximum offset, in words, that insertions and deletions may cause between a text and its template.
ALIGNMENT_BAND = 12
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_COVERAGE = 0.7

# A lookup table on the leading bits rejects most of a text's fingerprints before the index search.
_PREFILTER_BITS = 22
_MATCH_TYPE = (
    "STRUCT<license: STRING, kind: STRING, start: BIGINT, end: BIGINT, coverage: DOUBLE, "
    "score: INT>"
)


class Match(NamedTuple):
    """A template found in `text[start:end]`; `coverage` is the fraction of its words that match."""

    license: str
    kind: str
    start: int
    end: int
    coverage: float
    score: int


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams that have the minimum hash in some window."""
    hashes = window_hashes(letters, GRAM)
    n_windows = max(len(hashes) - WINDOW + 1, 0)
    min_hashes = hashes[:n_windows]
    for offset in range(1, WINDOW):
        min_hashes = np.minimum(min_hashes, hashes[offset : offset + n_windows])
    is_min = np.zeros(len(hashes), bool)
    for offset in range(WINDOW):
        is_min[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == min_hashes
        )
    positions = np.flatnonzero(is_min)
    return positions, hashes[positions]


def banded_alignment(
    template: Sequence, words: Sequence, diagonal: int, band: int
) -> tuple[int, dict[int, int]]:
    """Find the best local alignment that keeps template word i within `band` of word i + diagonal.

    Returns the score and a mapping from each matched template position to its position in `words`.
    Uses the Smith-Waterman recurrence; each cell stores its traceback of matches as a linked list.
    """
    empty_cell = best = (0, None)
    prev_row: dict[int, tuple] = {}
    for i, template_word in enumerate(template):
        row: dict[int, tuple] = {}
        for j in range(
            max(i + diagonal - band, 0), min(i + diagonal + band + 1, len(words))
        ):
            score, path = prev_row.get(j - 1, empty_cell)
            is_match = words[j] == template_word
            cell = (
                (score + MATCH, (i, j, path)) if is_match else (score + MISMATCH, path)
            )
            for score, path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = score + GAP, path
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    alignment, path = {}, best[1]
    while path:
        i, word_idx, path = path
        alignment[i] = word_idx
    return best[0], alignment


class _NormalizedText:
    """A text's lowercased letters and digits, with their offsets in the original text."""

    def __init__(self, text: str, fold_table: np.ndarray) -> None:
        normalized = fold_table.take(to_code_points(text))
        self.offsets = np.flatnonzero(normalized != 0)
        self.letters = normalized.take(self.offsets).astype(np.uint64)

    def words(self) -> tuple[list[bytes], np.ndarray]:
        """Return the words and their bounds in `letters`: each start index, then the total length."""
        starts = np.flatnonzero(np.diff(self.offsets, prepend=-2) > 1)
        bounds = np.append(starts, len(self.letters))
        encoded = self.letters.astype("<u4").tobytes()
        return [
            encoded[start:end] for start, end in pairwise((4 * bounds).tolist())
        ], bounds


class _Scanner:
    """A license scanner backed by an inverted index of template fingerprints."""

    def __init__(
        self, templates: list[tuple[str, str, str, int]], min_coverage: float
    ) -> None:
        characters = map(chr, range(sys.maxunicode + 1))
        normalized = (
            ord(char.lower()[0]) if char.isalnum() else 0 for char in characters
        )
        self._folding = np.fromiter(normalized, np.uint32)
        self._min_coverage = min_coverage
        self._templates = []
        postings = []
        opening_hash_counts = []
        for template_id, (license_id, kind, raw_text, opening_chars) in enumerate(
            templates
        ):
            text = _NormalizedText(raw_text, self._folding)
            words, bounds = text.words()
            starts = text.offsets[bounds[:-1]]
            required_phrases = [
                range(*np.searchsorted(starts, match.span()))
                for match in re.finditer(r"\[[^\]]*\]", raw_text)
            ]
            opening_words = int(np.searchsorted(starts, opening_chars)) or len(words)
            self._templates.append(
                (license_id, kind, words, required_phrases, opening_words)
            )
            positions, hashes = winnow(text.letters)
            word_idx = np.searchsorted(bounds, positions, "right") - 1
            postings.append((hashes, np.full(len(hashes), template_id), word_idx))
            opening_hash_counts.append(
                np.count_nonzero(positions + GRAM <= bounds[opening_words])
            )
        hashes, template_ids, word_idx = map(np.concatenate, zip(*postings))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owner = template_ids[order]
        self._word = word_idx[order]
        # A changed word alters every overlapping k-gram, so far fewer fingerprints match than words.
        self._needed = np.maximum(np.array(opening_hash_counts) * min_coverage / 4, 1)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def _candidates(
        self, word_idx: np.ndarray, posting_idx: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template ID, diagonal, band) for each band with enough shared fingerprints."""
        template_ids = self._owner[posting_idx]
        for template_id in np.unique(template_ids).tolist():
            mask = template_ids == template_id
            diagonals, votes = np.unique(
                word_idx[mask] - self._word[posting_idx[mask]], return_counts=True
            )
            # Cap the band at the template's width to avoid aligning with an adjacent occurrence.
            band = min(ALIGNMENT_BAND, len(self._templates[template_id][2]) // 2)
            starts, ends = np.searchsorted(
                diagonals, (diagonals - band, diagonals + band + 1)
            )
            # Long templates get spurious votes on thousands of diagonals; prune these before looping.
            vote_cumsum = np.append(0, np.cumsum(votes))
            peaks = np.flatnonzero(
                vote_cumsum[ends] - vote_cumsum[starts] >= self._needed[template_id]
            )
            for peak in peaks[np.argsort(-votes[peaks], kind="stable")].tolist():
                band_slice = slice(starts[peak], ends[peak])
                if votes[peak] and votes[band_slice].sum() >= self._needed[template_id]:
                    votes[band_slice] = 0
                    yield template_id, int(diagonals[peak]), band

    def scan(self, raw_text: str) -> list[Match]:
        text = _NormalizedText(raw_text, self._folding)
        positions, hashes = winnow(text.letters)
        prefiltered = np.flatnonzero(
            self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        hit_idx, posting_idx = find_sorted(self._hashes, hashes[prefiltered])
        hit_counts = np.bincount(self._owner[posting_idx], minlength=len(self._needed))
        is_candidate = (hit_counts >= self._needed)[self._owner[posting_idx]]
        if not is_candidate.any():
            return []

        words, bounds = text.words()
        word_idx = (
            np.searchsorted(
                bounds, positions[prefiltered[hit_idx[is_candidate]]], "right"
            )
            - 1
        )
        matches = []
        for template_id, diagonal, band in self._candidates(
            word_idx, posting_idx[is_candidate]
        ):
            license_id, kind, template, required_phrases, opening_words = (
                self._templates[template_id]
            )
            band_words = set(
                words[max(diagonal - band, 0) : diagonal + len(template) + band]
            )
            if any(
                template[i] not in band_words
                for phrase in required_phrases
                for i in phrase
            ):
                continue
            score, alignment = banded_alignment(template, words, diagonal, band)
            coverage = len(alignment) / len(template)
            best_coverage = max(
                coverage, sum(i < opening_words for i in alignment) / opening_words
            )
            if best_coverage >= self._min_coverage and all(
                _is_contiguous_match(phrase, alignment) for phrase in required_phrases
            ):
                start = text.offsets[bounds[min(alignment.values())]]
                end = text.offsets[bounds[max(alignment.values()) + 1] - 1] + 1
                matches.append(
                    Match(license_id, kind, int(start), int(end), coverage, score)
                )
        return _resolve_overlaps(matches, len(raw_text))


def _is_contiguous_match(phrase: range, alignment: dict[int, int]) -> bool:
    """Return whether all words of a phrase match at consecutive positions."""
    return all(
        i in alignment and alignment[i] - alignment[phrase[0]] == i - phrase[0]
        for i in phrase
    )


def _resolve_overlaps(matches: list[Match], text_length: int) -> list[Match]:
    """Return non-overlapping matches in text order, preferring the highest alignment score."""
    covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m)):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m.start)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `matches` and their sorted, distinct `licenses` to every row, including duplicates.

    A match (see `Match`) contains at least `min_coverage` of the words of a template or its opening,
    in order, ignoring case, whitespace and punctuation. Coverage is always reported against the
    whole template, so a truncated license has lower coverage. Spans are zero-based, end-exclusive
    code point offsets. Overlapping matches are resolved by highest score, then highest coverage,
    then license name. Empty or null text has no matches. No shuffle is required.
    """
    min_length = min(
        (sum(map(str.isalnum, template.text)) for template in templates), default=0
    )
    if min_length < GRAM + WINDOW - 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            f"templates need {GRAM + WINDOW - 1} letters, and coverage is in (0, 1]"
        )
    template_tuples = list(map(tuple, templates))
    get_scanner = cache_per_worker(
        docs.sparkSession, _Scanner, template_tuples, min_coverage
    )
    matches = map_texts(
        F.col("text"),
        lambda texts: [get_scanner().scan(text) for text in decode_utf8(texts)],
        f"ARRAY<{_MATCH_TYPE}>",
    )
    return docs.withColumn("matches", matches).withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )
