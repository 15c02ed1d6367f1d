"""A second-order factorization machine (Rendle, 2010) for sparse rows with binary labels.

Each feature has a weight and a short vector of latent factors. The interaction of two features is the dot product of
their vectors. The sum over all pairs is computed in linear time per row as (square of the sum - sum of squares) / 2.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix of ``n_rows`` rows in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.bincount(self.rows, entry_values, self.n_rows)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the selected rows, reindexed from zero."""
        starts = np.searchsorted(self.rows, row_indices.astype(self.rows.dtype))
        sizes = (
            np.searchsorted(self.rows, row_indices.astype(self.rows.dtype), "right")
            - starts
        )
        entry_indices = np.arange(sizes.sum()) + np.repeat(
            starts - np.cumsum(sizes) + sizes, sizes
        )
        rows = np.repeat(np.arange(len(row_indices)), sizes)
        return SparseRows(
            len(row_indices),
            rows,
            self.features[entry_indices].astype(np.intp),
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam on the summed log loss, with L2 regularization of weights and factors.

    Each step drops a ``dropout`` fraction of the entries to keep co-occurring features from co-adapting.
    """

    n_factors: int = 4
    n_steps: int = 400
    dropout: float = 0.5
    batch_size: int = 256
    learning_rate: float = 0.05
    weight_penalty: float = 0.02
    factor_penalty: float = 2.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: ``bias`` has one entry, ``weights`` one per feature and ``factors`` one row per factor."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(data)[0]

    def slopes(self, data: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, scaled_factors, factor_sums = self._forward(data)
        errors = (probabilities - labels) / data.n_rows
        weighted_errors = errors[data.rows] * data.values
        entry_gradients = [
            weighted_errors,
            *(
                weighted_errors * (total[data.rows] - term)
                for term, total in zip(scaled_factors, factor_sums)
            ),
        ]
        feature_gradients = np.array(
            [
                np.bincount(data.features, values, len(self.weights))
                for values in entry_gradients
            ]
        )
        return [errors.sum(keepdims=True), feature_gradients[0], feature_gradients[1:]]

    def _forward(
        self, data: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        scaled_factors = [
            factor[data.features] * data.values for factor in self.factors
        ]
        factor_sums = [data.totals(values) for values in scaled_factors]
        entry_terms = (
            self.weights[data.features] * data.values
            - sum(values**2 for values in scaled_factors) / 2
        )
        logits = (
            self.bias
            + data.totals(entry_terms)
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled_factors, factor_sums


def fit(
    data: SparseRows, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Train a factorization machine deterministically. With no training rows, it predicts about 0.5 for every row."""
    rng = np.random.default_rng(0)
    prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    parameters = [
        prior_log_odds,
        np.zeros(n_features),
        rng.normal(0, 0.05, (config.n_factors, n_features)),
    ]
    model = FactorizationMachine(*parameters)
    penalties = (0, config.weight_penalty, config.factor_penalty)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, config.n_steps + 1 if data.n_rows else 0):
        batch_indices = rng.choice(
            data.n_rows, min(config.batch_size, data.n_rows), replace=False
        )
        n_rows, *entries = data.take(batch_indices)
        keep_mask = rng.random(len(entries[0])) >= config.dropout
        gradients = model.slopes(
            SparseRows(n_rows, *(column[keep_mask] for column in entries)),
            labels[batch_indices],
        )
        step_size = (
            config.learning_rate
            * (1 - step / config.n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, penalty, first_moment, second_moment in zip(
            parameters, gradients, penalties, first_moments, second_moments
        ):
            gradient = gradient + penalty / data.n_rows * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
