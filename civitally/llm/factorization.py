"""A second-order factorization machine on binary features (Rendle, ICDM 2010).

Each feature has a weight and a low-dimensional latent factor vector. Each pair of co-occurring
features adds the dot product of their vectors to the score, capturing interactions that a linear
model cannot express.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 256
_FACTOR_INIT_SCALE = 0.02


@dataclass(frozen=True)
class TrainingSettings:
    """AdaGrad hyperparameters, with L1 and group lasso penalties for sparse weights and factors.

    A penalty is the evidence, measured in training rows, that a weight or factor vector needs to
    move away from zero.
    """

    steps: int = 400
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 0.5
    factor_penalty: float = 2.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``bias``, plus a ``weights`` entry and a ``factors`` row per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rank: int, prior: float, seed: int
    ) -> "FactorizationMachine":
        """Initialise a model that predicts approximately ``prior`` for any input."""
        factors = np.random.default_rng(seed).normal(
            0, _FACTOR_INIT_SCALE, (num_features, rank)
        )
        return cls(np.log([prior / (1 - prior)]), np.zeros(num_features), factors)

    def flattened(self) -> np.ndarray:
        """Return all parameters as a flat vector."""
        return np.concatenate([self.bias, self.weights, self.factors.ravel()])

    def with_parameters(self, flat_params: np.ndarray) -> "FactorizationMachine":
        """Build a model of the same shape from a flat parameter vector."""
        bias, weights, factors = np.split(flat_params, [1, 1 + len(self.weights)])
        return FactorizationMachine(bias, weights, factors.reshape(self.factors.shape))

    def probability(self, features: np.ndarray) -> float:
        """Return the probability of label 1, given a row's distinct feature indices."""
        factors = self.factors[features]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return float(
            _sigmoid(self.bias[0] + self.weights[features].sum() + interactions)
        )

    def trained(
        self,
        rows: Sequence[np.ndarray],
        labels: np.ndarray,
        settings: TrainingSettings,
        seed: int,
    ) -> "FactorizationMachine":
        """Return a copy of the model trained further on these rows with logistic loss."""
        model = self.with_parameters(self.flattened())
        grad_sq_sums = self.with_parameters(np.full_like(self.flattened(), 1e-6))
        rng = np.random.default_rng(seed)
        for _ in range(settings.steps):
            batch = rng.choice(len(rows), min(len(rows), _BATCH_ROWS), replace=False)
            grad = model._gradient([rows[index] for index in batch], labels[batch])
            model._descend(grad, grad_sq_sums, settings, len(rows))
        return model

    def _gradient(
        self, rows: Sequence[np.ndarray], labels: np.ndarray
    ) -> "FactorizationMachine":
        x = np.zeros((len(rows), len(self.weights)), np.float32)
        x[
            np.repeat(np.arange(len(rows)), list(map(len, rows))), np.concatenate(rows)
        ] = 1
        linear_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        sums = x @ np.column_stack([linear_terms, self.factors]).astype(np.float32)
        logits = self.bias + sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2
        errors = (_sigmoid(logits) - labels) / len(rows)
        sums[:, 0] = 1
        grads = x.T @ (sums * errors[:, None]).astype(np.float32)
        factor_grads = grads[:, 1:] - self.factors * grads[:, :1]
        return FactorizationMachine(
            errors.sum(keepdims=True), grads[:, 0], factor_grads
        )

    def _descend(
        self,
        grad: "FactorizationMachine",
        grad_sq_sums: "FactorizationMachine",
        settings: TrainingSettings,
        num_rows: int,
    ) -> None:
        grad_sq_sums.bias[:] += np.square(grad.bias)
        self.bias[:] -= (
            settings.weight_rate / np.sqrt(grad_sq_sums.bias + 1) * grad.bias
        )

        grad_sq_sums.weights[:] += np.square(grad.weights)
        rate = settings.weight_rate / np.sqrt(grad_sq_sums.weights)
        updated = self.weights - rate * grad.weights
        self.weights[:] = updated * _shrinkage_factor(
            np.abs(updated), rate * settings.weight_penalty / num_rows
        )

        grad_sq_sums.factors[:] += np.square(grad.factors).sum(axis=1, keepdims=True)
        rate = settings.factor_rate / np.sqrt(grad_sq_sums.factors)
        updated = self.factors - rate * grad.factors
        norms = np.linalg.norm(updated, axis=1, keepdims=True)
        self.factors[:] = updated * _shrinkage_factor(
            norms, rate * settings.factor_penalty / num_rows
        )


def _shrinkage_factor(size: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the soft-thresholding factor that reduces ``size`` by ``threshold``, floored at 0."""
    return np.maximum(1 - threshold / np.maximum(size, 1e-12), 0)


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2
