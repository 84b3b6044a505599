"""Logistic regression with a custom quadratic penalty, which `pyspark.ml` does not support."""

from dataclasses import dataclass

import numpy as np

_LASSO, _RIDGE, _STEPS = 0.3, 0.02, 1000

# Label smoothing: the probability that a 0 label is a false negative. It stops the intercept from
# decreasing without bound on clean labels, which would suppress the weakest positives.
_OVERLOOKED = 0.01


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        """Return the transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def minus(self, other: "Sparse") -> "Sparse":
        """Subtract a matrix of the same shape."""
        keys = np.concatenate(
            [matrix.rows << 32 | matrix.columns for matrix in (self, other)]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return Sparse(
            *np.divmod(unique_keys[values != 0], 1 << 32),
            values[values != 0],
            self.shape
        )

    def gram(self) -> "Sparse":
        """Return the Gram matrix `X' X`. Intended for matrices with few nonzero columns."""
        active_columns, inverse = np.unique(self.columns, return_inverse=True)
        dense = np.zeros((self.shape[0], len(active_columns)))
        dense[self.rows, inverse] = self.values
        products = dense.T @ dense
        i, j = products.nonzero()
        return Sparse(
            active_columns[i],
            active_columns[j],
            products[i, j],
            (self.shape[1], self.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Sparse, labels: np.ndarray, penalty: Sparse
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept that minimise log loss + elastic net + `w' penalty w / 2`.

    Weights are constrained to be non-negative, so benign terms cannot offset abusive ones. Positive
    examples are weighted by the square root of the negative-to-positive ratio. The solver is
    accelerated projected gradient descent, with per-weight step sizes from a curvature bound.
    """
    sample_weights = np.where(labels, np.sqrt((~labels).sum() / labels.sum()), 1.0)
    targets = np.where(labels, 1.0, _OVERLOOKED)
    features_t = features.transposed()
    ones = np.ones(features.shape[1])
    sample_curvature = sample_weights * (features.times(ones) + 1) / 4
    penalty_curvature = np.bincount(penalty.rows, np.abs(penalty.values), len(ones))
    curvature = np.append(
        features_t.times(sample_curvature) + penalty_curvature + _RIDGE,
        sample_curvature.sum(),
    )
    params = lookahead = np.zeros(len(curvature))
    for step in range(_STEPS):
        weights = lookahead[:-1]
        errors = sample_weights * (
            sigmoid(features.times(weights) + lookahead[-1]) - targets
        )
        gradient = (
            features_t.times(errors)
            + penalty.times(weights)
            + _RIDGE * weights
            + _LASSO
        )
        next_params = lookahead - np.append(gradient, errors.sum()) / curvature
        next_params[:-1] = next_params[:-1].clip(min=0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
