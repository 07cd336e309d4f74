"""A gap-weighted subsequence kernel, and a support vector machine on its Nyström features.

Word similarity is based on shared three-character subsequences, which need not be contiguous
(Lodhi et al., 2002). Each skipped character decays the weight of a match, so `idxiot` stays close
to `idiot`. Sentence similarity is the sum over all word pairs. The Nyström method (Williams and
Seeger, 2001) then needs only each word's similarity to a few hundred landmark words.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from wardlight.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_by_cost,
    to_code_points,
    concat_ranges,
    run_start_mask,
)

# Decay factor per skipped character, and the maximum gap between two matched characters.
DECAY = 0.5
MAX_GAP = 2
# Exponent applied to the normalized kernel to downweight weak matches.
DEGREE = 2

_CHARACTERS_PER_BATCH = 8192
_CODE_BITS, _GAP_BITS = 22, 3
_NON_ALPHANUMERIC = re.compile(r"[\W_]+")


def letters_of(word: str) -> str:
    """Lowercase the word and remove all non-alphanumeric characters."""
    return (word if word.isalnum() else _NON_ALPHANUMERIC.sub("", word)).lower()


def _build_subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse unit vectors of hashed subsequences, as (word id, hash code, weight) arrays."""
    padded_words = [f"^{letters_of(word)}$" for word in words]
    code_points = to_code_points("".join(padded_words)).astype(np.uint64)
    char_to_word = np.repeat(np.arange(len(words)), list(map(len, padded_words)))
    occurrences = []
    for first_gap, second_gap in product(range(MAX_GAP + 1), repeat=2):
        span = first_gap + second_gap + 2
        starts = np.flatnonzero(char_to_word[:-span] == char_to_word[span:])
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + first_gap + 1] << 21
            | code_points[starts + span]
        )
        hash_codes = (trigrams * GOLDEN_RATIO_64 >> 64 - _CODE_BITS).view(np.int64)
        occurrences.append(
            (char_to_word[starts] << _CODE_BITS | hash_codes) << _GAP_BITS | span - 2
        )
    sorted_occurrences = np.sort(np.concatenate(occurrences))
    is_run_start = run_start_mask(sorted_occurrences >> _GAP_BITS)
    decay_factors = DECAY ** np.arange(2**_GAP_BITS)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1,
        decay_factors[sorted_occurrences & 2**_GAP_BITS - 1],
    )
    entries = sorted_occurrences[is_run_start] >> _GAP_BITS
    word_ids = entries >> _CODE_BITS
    hash_codes = entries & 2**_CODE_BITS - 1
    return (
        word_ids,
        hash_codes,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    )


class Landmarks:
    """Landmark words for the kernel approximation, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        landmark_ids, hash_codes, weights = _build_subsequence_vectors(self.words)
        order = np.argsort(hash_codes, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._bounds = np.zeros(2**_CODE_BITS + 1, np.int32)
        np.add.at(self._bounds, hash_codes + 1, 1)
        np.cumsum(self._bounds, dtype=np.int32, out=self._bounds)

    def _kernel_steps(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for batch in chunk_by_cost(lengths + 2, _CHARACTERS_PER_BATCH):
            word_ids, hash_codes, weights = _build_subsequence_vectors(words[batch])
            starts = self._bounds[hash_codes]
            posting_counts = self._bounds[hash_codes + 1] - starts
            postings = concat_ranges(starts, posting_counts)
            flat_indices = (
                np.repeat(word_ids * len(self.words), posting_counts)
                + self._landmark[postings]
            )
            products = np.repeat(weights, posting_counts) * self._weight[postings]
            shape = batch.stop - batch.start, len(self.words)
            cosine = np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                shape
            )
            kernel = cosine.astype(float)
            for _ in range(DEGREE - 1):
                kernel *= cosine
            yield kernel

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values in [0, 1]."""
        return np.concatenate(
            [np.empty((0, len(self.words))), *self._kernel_steps(words)]
        )

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` without materializing the full matrix."""
        sums = (
            np.einsum("wl,l->w", batch, coefficients)
            for batch in self._kernel_steps(words)
        )
        return np.concatenate([np.empty(0), *sums])

    def sentence_kernel(self, sentences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix. Every sentence must be non-empty."""
        lengths = np.array(list(map(len, sentences)), np.int64)
        result = np.empty((len(sentences), len(self.words)), np.float32)
        for batch in chunk_by_cost(lengths, 4096):
            word_to_id: dict[str, int] = {}
            word_ids = [
                word_to_id.setdefault(w, len(word_to_id))
                for words in sentences[batch]
                for w in words
            ]
            word_kernels = self.kernel(list(word_to_id)).astype(np.float32)[word_ids]
            by_sentence = np.split(word_kernels, np.cumsum(lengths[batch])[:-1])
            result[batch] = [rows.sum(axis=0) for rows in by_sentence]
        return result

    def whitening(self) -> np.ndarray:
        """Return the landmark kernel's inverse square root, used to compute Nyström features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss on +1/-1 labels and return (weights, bias).

    Uses Newton's method on the primal (Keerthi and DeCoste, 2005): solve least squares on the rows
    that violate the margin, line search towards that solution, and repeat until the objective
    stops decreasing.
    """
    design_matrix = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return signs * (design_matrix @ params.astype(design_matrix.dtype))

    def objective(params: np.ndarray) -> float:
        return (
            penalty @ params**2
            + costs @ np.maximum(1 - compute_margins(params), 0) ** 2
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        violates_margin = compute_margins(weights) < 1
        sqrt_costs = np.sqrt(costs[violates_margin]).astype(design_matrix.dtype)
        scaled_x = design_matrix[violates_margin] * sqrt_costs[:, None]
        scaled_y = (sqrt_costs * signs[violates_margin]).astype(design_matrix.dtype)
        solution = np.linalg.solve(
            scaled_x.T @ scaled_x + np.diag(penalty), scaled_x.T @ scaled_y
        )
        best_weights = min(
            (weights + (solution - weights) / 2**n for n in range(8)), key=objective
        )
        if objective(best_weights) >= objective(weights) * (1 - 1e-5):
            return best_weights[:-1], float(best_weights[-1])
        weights = best_weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit class-balanced ridge logistic regression and return its weights, intercept last."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    positive_rate = labels.mean()
    sample_weights = np.where(labels, 0.5 / positive_rate, 0.5 / (1 - positive_rate))
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (sample_weights * (probs - labels)) + ridge * weights
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
