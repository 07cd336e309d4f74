"""Small numpy building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np

# 2**64 over the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every range `start, ..., start + length - 1`, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose costs add up to `budget` at most, or that hold a single item."""
    total = np.cumsum(costs)
    start = 0
    while start < len(costs):
        allowed = total[start] - costs[start] + budget
        stop = max(start + 1, int(np.searchsorted(total, allowed, "right")))
        yield slice(start, stop)
        start = stop


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the bytes, which are read eight at a time."""
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hashed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        mixed = eights[at] << (64 - 8 * np.minimum(left, 8)).view(np.uint64)
        mixed += left.view(np.uint64) * GOLDEN_RATIO_64
        for _ in range(2):
            mixed ^= mixed >> 32
            mixed *= GOLDEN_RATIO_64
        return mixed ^ mixed >> 32

    hashes = hashed(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(np.ones_like(further), further)
    np.add.at(hashes, span, hashed(starts[span] + skipped, lengths[span] - skipped))
    return hashes


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive unsigned symbols."""
    hashes = np.zeros(max(len(symbols) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (index into `values`, index into the sorted `table`) at which the two are equal."""
    starts = np.searchsorted(table, values, "left")
    lengths = np.searchsorted(table, values, "right") - starts
    return np.repeat(np.arange(len(values)), lengths), concat_ranges(starts, lengths)


def to_code_points(text: str) -> np.ndarray:
    """The text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
