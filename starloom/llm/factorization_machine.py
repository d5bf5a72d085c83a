"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent factor vector, and two features interact through the
dot product of their factors. The sum over all pairs equals half of "square of the sum minus sum of
the squares", so scoring an example is linear in its number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: (unique feature indices, values).
Example = tuple[np.ndarray, np.ndarray]


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, example: Example) -> float:
        return 0.5 + 0.5 * math.tanh(0.5 * self.logit(example))

    def logit(self, example: Example) -> float:
        features, values = example
        terms = self.factors.take(features, axis=0) * values[:, None]
        total = np.einsum("ij->j", terms)
        interactions = 0.5 * (total @ total - np.vdot(terms, terms))
        return self.bias + float(self.weights.take(features) @ values + interactions)

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        targets: Sequence[float],
        n_features: int,
        rank: int = 8,
        steps: int = 8000,
        learning_rate: float = 0.1,
        weight_decay: float = 1e-4,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimise logistic loss with AdaGrad, in 2 to 50 epochs totalling about ``steps`` updates.

        With no training examples, the model always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        # Column 0 holds the linear weights. Features absent from the training data stay at zero.
        params = np.zeros((n_features, 1 + rank), np.float32)
        for features, _ in examples:
            unseen = features[params[features, 1] == 0]
            params[unseen, 1:] = rng.normal(0, 0.01, (len(unseen), rank))
        grad_sq_sum = np.full_like(params, 0.1)
        bias_grad_sq_sum = 0.1
        bias = 0.0

        for _ in range(np.clip(steps // max(len(examples), 1), 2, 50)):
            for i in rng.permutation(len(examples)):
                features, values = examples[i]
                active_params = params.take(features, axis=0)
                submodel = cls(bias, active_params[:, 0], active_params[:, 1:])
                error = (
                    submodel.probability((np.arange(len(active_params)), values))
                    - targets[i]
                )

                partials = values @ active_params - active_params * values[:, None]
                partials[:, 0] = 1
                gradient = (
                    error * values[:, None] * partials + weight_decay * active_params
                )
                grad_sq_sum[features] = accumulated = (
                    grad_sq_sum.take(features, axis=0) + gradient**2
                )
                params[features] = active_params - learning_rate * gradient / np.sqrt(
                    accumulated
                )
                bias_grad_sq_sum += error**2
                bias -= learning_rate * error / math.sqrt(bias_grad_sq_sum)
        return cls(bias, params[:, 0].copy(), params[:, 1:].copy())
