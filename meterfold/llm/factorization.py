"""A factorization machine over sets of features (Rendle, "Factorization Machines", 2010).

The log-odds of a set are a bias, plus a weight for each feature, plus the inner product of the
factors of each pair of features. Rows are passed as a flat array of feature ids with row offsets.
"""

from dataclasses import dataclass

import numpy as np

from meterfold.llm import arrays


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimizing logistic loss with proximal AdaGrad on random mini-batches.

    The linear weights are trained alone for ``steps`` steps, then jointly with the factors for
    another ``steps``, so the factors learn only what the linear terms cannot explain.
    ``factor_cost`` is the L2 penalty on the factors, relative to the loss summed over all rows.
    With ``factors=0`` the model is linear.
    """

    factors: int = 8
    steps: int = 800
    batch_size: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    factor_cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias``, a weight per feature and a ``factors`` row per latent dimension."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        l1_penalties: np.ndarray,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Fit the model to rows labeled 0 or 1, with a per-feature L1 penalty on the weights."""
        rng = np.random.default_rng(config.seed)
        sizes = np.diff(bounds)
        num_rows = max(len(labels), 1)
        prior_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
        bias = _AdaGrad(np.log([prior_odds]), config.weight_rate)
        weights = _AdaGrad(np.zeros(len(l1_penalties)), config.weight_rate)
        for num_factors in (0, config.factors):
            initial_factors = rng.normal(0, 0.001, (num_factors, len(l1_penalties)))
            factors = _AdaGrad(initial_factors, config.factor_rate)
            model = cls(bias.values, weights.values, factors.values)
            for _ in range(config.steps if len(labels) else 0):
                rows = rng.choice(
                    num_rows, min(config.batch_size, num_rows), replace=False
                )
                batch = features[
                    arrays.expand_ranges(bounds[rows], sizes[rows])
                ].astype(np.int64)
                gradients = model._gradients(
                    batch, arrays.sizes_to_bounds(sizes[rows]), labels[rows]
                )
                bias.step(gradients[0])
                weights.step(gradients[1], absolute_cost=l1_penalties / num_rows)
                factors.step(gradients[2], square_cost=config.factor_cost / num_rows)
        return model

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(features, bounds)[0]

    def _forward(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and per-row factor sums, whose squares give the pairwise terms."""
        unary_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        factor_sums = _row_sums(self.factors.take(features, axis=1), bounds)
        log_odds = (
            self.bias
            + _row_sums(unary_terms[features], bounds)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def _gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        probabilities, factor_sums = self._forward(features, bounds)
        errors = (probabilities - labels) / len(labels)
        sizes = np.diff(bounds)
        feature_sums = np.array(
            [
                np.bincount(features, np.repeat(row_terms, sizes), len(self.weights))
                for row_terms in (errors, *(factor_sums * errors))
            ]
        )
        return (
            errors.sum(),
            feature_sums[0],
            feature_sums[1:] - self.factors * feature_sums[0],
        )


class _AdaGrad:
    """Proximal AdaGrad optimizer that updates ``values`` in place, with optional L1/L2 penalties."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self.values = values
        self._rate = learning_rate
        self._squares = np.full_like(values, 1e-4)

    def step(
        self,
        gradient: np.ndarray,
        absolute_cost: np.ndarray | float = 0,
        square_cost: float = 0,
    ) -> None:
        self._squares += gradient**2
        step_sizes = self._rate / np.sqrt(self._squares)
        updated = self.values - step_sizes * gradient
        thresholded = np.maximum(np.abs(updated) - step_sizes * absolute_cost, 0)
        self.values[...] = np.copysign(thresholded, updated) / (
            1 + 2 * step_sizes * square_cost
        )


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1))
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums[..., nonempty_rows] = np.add.reduceat(values, bounds[nonempty_rows], axis=-1)
    return sums
