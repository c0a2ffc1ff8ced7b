"""A word-level support vector machine with a gap-weighted subsequence kernel and Nyström approximation.

Words are similar if they share character subsequences, including their start and end markers. Each skipped
character decays a subsequence's weight, which makes the kernel robust to inserted characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ablens.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    owners,
    reduce_lists,
    iter_text_chunks,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
FEATURE_BITS = 20

_START, _END = 2, 3
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 15


class EncodedWords:
    """A batch of words encoded as lowercase code points, each wrapped in start and end markers."""

    def __init__(self, words: pa.Array):
        words = pc.utf8_lower(words)
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self.bounds = lengths_to_bounds(pc.utf8_length(words).to_numpy() + 2)
        self.owners = owners(self.bounds)
        self.room = self.bounds[1:][self.owners] - np.arange(self.bounds[-1])
        self.points = np.zeros(self.bounds[-1], dtype=np.uint32)
        self.points[self.bounds[:-1]], self.points[self.bounds[1:] - 1] = _START, _END
        self.points[self.points == 0] = code_points

    def subsequences(
        self,
        lengths: tuple[int, ...] = SUBSEQUENCE_LENGTHS,
        max_skipped: int = MAX_SKIPPED,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each gap pattern, yield the hashed feature at each position, a within-word mask and the decay weight."""
        size, max_length = len(self.points), max(lengths)
        padded = np.pad(self.points, (0, max_length + max_skipped))
        mask_by_span = {
            span: self.room >= span
            for span in range(min(lengths), max_length + max_skipped + 1)
        }
        stack = [(self.points * _ODD_MULTIPLIER, 1, 1)]
        while stack:
            hashes, length, span = stack.pop()
            if length in lengths:
                yield hashes >> (32 - FEATURE_BITS), mask_by_span[span], DECAY ** (
                    span - length
                )
            if length < max_length:
                mixed = hashes ^ (hashes >> 15)
                for offset in range(span, length + max_skipped + 1):
                    stack.append(
                        (
                            (mixed + padded[offset : offset + size]) * _ODD_MULTIPLIER,
                            length + 1,
                            offset + 1,
                        )
                    )

    def feature_vectors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as ``features, values, bounds``. Their inner products define the kernel."""
        weighted_keys = [
            (self.owners[mask] << FEATURE_BITS | features[mask], weight)
            for features, mask, weight in self.subsequences()
        ]
        keys, inverse = np.unique(
            np.concatenate([keys for keys, _ in weighted_keys]), return_inverse=True
        )
        values = np.bincount(
            inverse,
            np.concatenate(
                [np.full(len(keys), weight) for keys, weight in weighted_keys]
            ),
        )
        word_indices = keys >> FEATURE_BITS
        values = values / np.sqrt(np.bincount(word_indices, values**2))[word_indices]
        return (
            keys & ((1 << FEATURE_BITS) - 1),
            values,
            np.searchsorted(word_indices, np.arange(len(self.bounds))),
        )


@dataclass(frozen=True)
class KernelSvm:
    """A kernel SVM whose landmark expansion is collapsed into one weight per subsequence feature.

    Scoring time is therefore linear in word length and independent of the number of landmarks.
    """

    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array, floor: float = -1.0) -> np.ndarray:
        """Return each word's decision value, clipped to a minimum of ``floor``."""
        margins = np.full(len(words), floor)
        upper_bounds = [
            self._ceilings(chunk) for chunk in iter_text_chunks([words], _CHUNK_BYTES)
        ]
        if len(
            candidate_indices := np.flatnonzero(
                np.concatenate([[], *upper_bounds]) > floor
            )
        ):
            exact_margins = [
                self._exact(chunk)
                for chunk in iter_text_chunks(
                    [words.take(candidate_indices)], _CHUNK_BYTES
                )
            ]
            margins[candidate_indices] = np.maximum(
                np.concatenate(exact_margins), floor
            )
        return margins

    def _exact(self, words: pa.Array) -> np.ndarray:
        features, values, bounds = EncodedWords(words).feature_vectors()
        return reduce_lists(np.add, self.weights[features] * values, bounds) + self.bias

    def _ceilings(self, words: pa.Array) -> np.ndarray:
        """Compute margin upper bounds without sorting: a vector's norm is smallest when no subsequence repeats."""
        encoded = EncodedWords(words)
        products, squares = np.zeros((2, len(encoded.points)), dtype=np.float32)
        for features, mask, weight in encoded.subsequences():
            values = mask * np.float32(weight)
            products += self.weights.take(features) * values
            squares += values * values
        dot_products, squared_norms = (
            reduce_lists(np.add, values, encoded.bounds)
            for values in (products, squares)
        )
        return np.maximum(dot_products, 0) / np.sqrt(squared_norms) + self.bias


def kernel(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the normalised kernel matrix between the words and the landmarks."""
    features, values, bounds = EncodedWords(landmarks).feature_vectors()
    unique_features, inverse = np.unique(features, return_inverse=True)
    landmark_matrix = np.zeros(
        (len(unique_features) + 1, len(landmarks)), dtype=np.float32
    )
    landmark_matrix[inverse, owners(bounds)] = values
    feature_to_row = np.full(1 << FEATURE_BITS, len(unique_features), dtype=np.int32)
    feature_to_row[unique_features] = np.arange(len(unique_features))

    features, values, bounds = EncodedWords(words).feature_vectors()
    rows, values = feature_to_row[features], values.astype(np.float32)
    return np.array(
        [
            values[start:end] @ landmark_matrix[rows[start:end]]
            for start, end in pairwise(bounds)
        ],
        np.float64,
    )


def fit_svm(
    words: pa.Array, labels: np.ndarray, sample_weights: np.ndarray, landmarks: pa.Array
) -> KernelSvm:
    """Fit an SVM in the Nyström feature space of the landmarks.

    Minimises the squared hinge loss using Newton's method. ``labels`` must be -1 or +1.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    inputs = np.column_stack(
        [kernel(words, landmarks) @ whitening, np.ones(len(words))]
    )

    support_mask = np.ones(len(words), dtype=np.bool_)
    for _ in range(30):
        weighted = inputs[support_mask].T * sample_weights[support_mask]
        solution = np.linalg.solve(
            weighted @ inputs[support_mask] + np.eye(inputs.shape[1]),
            weighted @ labels[support_mask],
        )
        previous_mask = support_mask
        support_mask = labels * (inputs @ solution) < 1
        if np.array_equal(previous_mask, support_mask):
            break

    features, values, bounds = EncodedWords(landmarks).feature_vectors()
    coefficients = whitening @ solution[:-1]
    weights = np.bincount(
        features, values * coefficients[owners(bounds)], minlength=1 << FEATURE_BITS
    )
    return KernelSvm(weights.astype(np.float32), float(solution[-1]))
