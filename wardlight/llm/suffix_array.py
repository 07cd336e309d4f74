"""Suffix array construction and repeated substring detection over concatenated token streams."""

import numpy as np

from wardlight.llm.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Manber and Myers, 1993): suffixes that tie on their first `prefix_length`
    tokens are ordered by the rank of the remainder. Later passes skip uniquely ranked suffixes.
    """
    num_tokens = len(tokens)
    suffixes = np.argsort(tokens)
    # The extra entry is an end-of-stream sentinel with rank 0, so it sorts before any token.
    rank = np.zeros(num_tokens + 1, np.int64)
    unresolved = np.arange(num_tokens)
    keys = tokens[suffixes]
    prefix_length = 1
    while len(unresolved):
        is_run_start = run_start_mask(keys)
        rank[suffixes[unresolved]] = (
            np.maximum.accumulate(np.where(is_run_start, unresolved, 0)) + 1
        )
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = suffixes[unresolved]
        keys = (
            rank[tied] * (num_tokens + 1)
            + rank[np.minimum(tied + prefix_length, num_tokens)]
        )
        sort_order = np.argsort(keys)
        suffixes[unresolved], keys = tied[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffixes


def find_shared_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the substrings of `length` tokens that occur on at least `min_pages` pages.

    Returns one start offset and the distinct page count for each substring. `page_ids` gives each
    token's page and must be ascending. Suffixes with a common prefix are adjacent in the suffix
    array. A longer repeat is reported as a series of overlapping substrings.
    """
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= len(tokens)]
    suffixes = suffixes[page_ids[suffixes] == page_ids[suffixes + length - 1]]
    # Find the suffixes that share their first `length` tokens with the previous suffix.
    matching = np.arange(1, len(suffixes))
    for offset in range(length):
        current = tokens[suffixes[matching] + offset]
        previous = tokens[suffixes[matching - 1] + offset]
        matching = matching[current == previous]
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[matching] = False
    page_counts = count_distinct_pages(
        np.cumsum(is_run_start) - 1, page_ids[suffixes], int(is_run_start.sum())
    )
    return (
        suffixes[is_run_start][page_counts >= min_pages],
        page_counts[page_counts >= min_pages],
    )


def count_distinct_pages(
    substring_ids: np.ndarray, page_ids: np.ndarray, num_substrings: int
) -> np.ndarray:
    """Count distinct pages per substring, given the substring id and page id of each occurrence."""
    occurrences = np.sort(substring_ids << 32 | page_ids)
    return np.bincount(
        occurrences[run_start_mask(occurrences)] >> 32, minlength=num_substrings
    )
