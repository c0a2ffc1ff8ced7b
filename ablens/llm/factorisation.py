"""A second-order factorisation machine over sparse rows (Rendle, 2010).

Each feature has a linear weight and a short latent factor vector; the dot product of two such vectors weights
their interaction. The sum over all pairs is half the difference between the square of the sum and the sum of
the squares, which takes time linear in a row's feature count.
"""

from dataclasses import dataclass

import numpy as np

from ablens.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    reduce_lists,
    sigmoid,
)

_BATCH_ROWS = 64
_MIN_STEPS = 200
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i holds the ``features`` and ``values`` between ``bounds[i]`` and ``bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in the given order."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        value_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[value_indices],
            self.values[value_indices],
            lengths_to_bounds(lengths),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return reduce_lists(
            np.add, weights.take(self.features) * self.values, self.bounds
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Row 0 of ``parameters`` holds the linear weights; each remaining row holds one latent factor dimension."""

    parameters: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the linear term plus all pairwise interactions for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss."""
        log_odds, sums = self._forward(rows)
        row_indices = owners(rows.bounds)
        num_features = self.parameters.shape[1]
        entry_grads = ((sigmoid(log_odds) - labels) / len(labels))[
            row_indices
        ] * rows.values
        self_interaction = (
            np.bincount(rows.features, entry_grads * rows.values, num_features)
            * self.parameters[1:]
        )
        factor_grads = [
            np.bincount(rows.features, entry_grads * total[row_indices], num_features)
            for total in sums
        ]
        return np.vstack(
            [
                np.bincount(rows.features, entry_grads, num_features),
                factor_grads - self_interaction,
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        weights = self.parameters[0]
        factors = self.parameters[1:]
        sums = np.array([rows.dot(factor) for factor in factors])
        sum_of_squares = SparseRows(rows.features, rows.values**2, rows.bounds).dot(
            (factors**2).sum(axis=0)
        )
        return rows.dot(weights) + ((sums**2).sum(axis=0) - sum_of_squares) / 2, sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    rank: int,
    epochs: int,
) -> FactorisationMachine:
    """Fit with Adam on shuffled mini-batches and a per-feature L2 penalty. With no training rows, log odds are 0."""
    parameters = np.zeros((1 + rank, len(l2_penalties)), dtype=np.float32)
    model = FactorisationMachine(parameters)
    rng = np.random.default_rng(0)
    if not len(labels):
        return model
    parameters[1:] = rng.normal(0, 0.01, parameters[1:].shape)
    effective_epochs = max(epochs, _MIN_STEPS * _BATCH_ROWS // len(labels) + 1)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(effective_epochs)]
    )
    batches = np.array_split(shuffled_indices, len(shuffled_indices) // _BATCH_ROWS)

    mean, variance = np.zeros((2, *parameters.shape), dtype=np.float32)
    for step, batch in enumerate(batches, 1):
        gradient = (
            model.gradient(rows.take(batch), labels[batch]) + l2_penalties * parameters
        ).astype(np.float32)
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        parameters -= step_size * mean / (np.sqrt(variance) + 1e-3)
    return model
