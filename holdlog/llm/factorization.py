"""A factorization machine (Rendle, 2010) for binary classification over binary features.

The log odds of a row are the sum of a bias, a weight for each feature, and the dot product of the latent
vectors of each feature pair. The pairwise interactions are computed in linear time.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.1
# Fraction of features dropped in each step, so that co-occurring features also learn to predict on their own.
_DROPOUT = 0.25
# A feature that is uninformative on its own may still matter in an interaction.
_MIN_INTERACTION_SCALE = 0.1
# Adam decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine whose active features take their values from `scales`.

    Rows are L2-normalized for the interaction term, which would otherwise dominate the linear term in long rows.
    """

    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        packed_rows: np.ndarray,
        labels: np.ndarray,
        scales: np.ndarray,
        rank: int,
        steps: int,
        l2_penalty: float,
        seed: int,
    ) -> "FactorizationMachine":
        """Fit the model by minimizing the class-balanced logistic loss with L2 regularization.

        Rows are bit-packed, eight features per byte. Each Adam step samples equally many rows from both classes.
        """
        rng = np.random.default_rng(seed)
        model = cls(
            scales,
            np.zeros(1),
            np.zeros(len(scales)),
            rng.normal(0, 0.05, (len(scales), rank)),
        )
        parameters = (model.bias, model.weights, model.factors)
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
            )
            row_idx, feature_idx = _nonzero_indices(
                np.unpackbits(packed_rows[batch], axis=1)
            )
            active = np.flatnonzero(rng.random(len(row_idx)) >= _DROPOUT)
            gradients = model._gradients(
                row_idx[active],
                feature_idx[active],
                labels[batch],
                l2_penalty / len(labels),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - _SQUARE_DECAY**step) ** 0.5
                / (1 - _MEAN_DECAY**step)
            )
            for parameter, gradient, moment1, moment2 in zip(
                parameters, gradients, first_moments, second_moments
            ):
                moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
                moment2 += (1 - _SQUARE_DECAY) * (gradient**2 - moment2)
                parameter -= step_size * moment1 / (np.sqrt(moment2) + 1e-6)
        return model

    @property
    def pair_scales(self) -> np.ndarray:
        return np.maximum(self.scales, _MIN_INTERACTION_SCALE)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary feature matrix."""
        return self._forward(*_nonzero_indices(rows), len(rows))[0]

    def _forward(
        self, row_idx: np.ndarray, feature_idx: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, plus the per-row factor sums and squared norms needed for the gradients."""

        def sum_per_row(feature_values: np.ndarray) -> np.ndarray:
            return np.bincount(row_idx, feature_values.take(feature_idx), n_rows)

        factors = self.pair_scales * self.factors.T
        factor_sums = np.reshape(
            [sum_per_row(factor) for factor in factors], (len(factors), n_rows)
        )
        squared_norms = np.maximum(sum_per_row(self.pair_scales**2), 1)
        interactions = (
            (factor_sums**2).sum(axis=0) - sum_per_row((factors**2).sum(axis=0))
        ) / (2 * squared_norms)
        log_odds = self.bias + sum_per_row(self.scales * self.weights) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums, squared_norms

    def _gradients(
        self,
        row_idx: np.ndarray,
        feature_idx: np.ndarray,
        labels: np.ndarray,
        decay: float,
    ) -> list[np.ndarray]:
        def sum_per_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(feature_idx, row_values.take(row_idx), len(self.scales))

        probs, factor_sums, squared_norms = self._forward(
            row_idx, feature_idx, len(labels)
        )
        errors = (probs - labels) / len(labels)
        pair_errors = errors / squared_norms
        factors = self.pair_scales * self.factors.T
        all_terms = np.reshape(
            [sum_per_feature(pair_errors * sums) for sums in factor_sums], factors.shape
        )
        cross_terms = all_terms - sum_per_feature(pair_errors) * factors
        return [
            errors.sum(keepdims=True),
            self.scales * sum_per_feature(errors) + decay * self.weights,
            (self.pair_scales * cross_terms).T + decay * self.factors,
        ]


def _nonzero_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of the matrix's nonzero entries."""
    return np.divmod(np.flatnonzero(rows.astype(bool)), rows.shape[1])
