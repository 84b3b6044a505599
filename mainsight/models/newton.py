"""Newton's method for linear models with non-quadratic losses, structured for Spark.

`evaluate_candidate` computes additive partial aggregates for any subset of a model's rows, and
`advance_search` runs one iteration from the totals over all rows. A search can therefore run in a
single task or be distributed across many.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from mainsight.models.linalg import (
    COLLINEARITY_TOLERANCE,
    compute_principal_axes,
    solve,
    to_matrices,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The next candidate is `weights + step * direction`; `loss` is the exact loss at `weights`.
SEARCH_STATE_SCHEMA = (
    "level double, axes array<array<double>>, weights array<double>, direction array<double>, "
    "step double, smoothing double, objective double, promised double, loss double, done boolean"
)

_MIN_STEP_SIZE = 1e-12


class Loss(NamedTuple):
    """A loss function and its convergence tolerances.

    `terms(residuals, level, smoothing)` returns, per row, the exact loss followed by the value,
    first derivative and second derivative of the surrogate objective being minimised.
    """

    terms: Callable[[np.ndarray, float, float], tuple[np.ndarray, ...]]
    needs_smoothing: bool
    relative_error: float
    absolute_error: float


def _huber_terms(
    residuals: np.ndarray, threshold: float, _: float
) -> tuple[np.ndarray, ...]:
    slope = np.clip(residuals, -threshold, threshold)
    loss = slope * (residuals - slope / 2)
    # Add a small curvature in the linear regions to keep the Hessian invertible.
    magnitude = np.maximum(np.abs(residuals), threshold)
    return (
        loss,
        loss,
        slope,
        np.where(magnitude > threshold, 1e-3 * threshold / magnitude, 1.0),
    )


def _pinball_terms(
    residuals: np.ndarray, quantile: float, smoothing: float
) -> tuple[np.ndarray, ...]:
    # Smooth the kink with a log barrier on the dual, adding at most smoothing / 2 to the mean loss.
    asymmetry = quantile - 0.5
    radius = np.hypot(residuals, smoothing)
    return (
        asymmetry * residuals + np.abs(residuals) / 2,
        asymmetry * residuals + (radius - smoothing * np.log(radius + smoothing)) / 2,
        asymmetry + residuals / (2 * (radius + smoothing)),
        smoothing / (2 * radius * (radius + smoothing)),
    )


HUBER = Loss(
    _huber_terms, needs_smoothing=False, relative_error=1e-3, absolute_error=1e-6
)
PINBALL = Loss(
    _pinball_terms, needs_smoothing=True, relative_error=1e-2, absolute_error=1e-3
)


def start(loss: Loss, factor: np.ndarray, level: float) -> dict:
    """Initialise the search state at the least-squares solution, using whitened feature axes."""
    model = solve(factor, 0.0)
    weights = np.r_[model["intercept"], model["coefficients"]]
    axes, variances, _ = compute_principal_axes(
        np.linalg.qr(factor, mode="r"), COLLINEARITY_TOLERANCE
    )
    smoothing = (
        max(np.sqrt(model["mse"]), loss.absolute_error) if loss.needs_smoothing else 0.0
    )
    return {
        "level": level,
        "axes": np.c_[np.eye(len(weights), 1), axes / np.sqrt(variances)].tolist(),
        "weights": weights,
        "direction": np.zeros_like(weights),
        "step": 1.0,
        "smoothing": smoothing,
        "objective": np.inf,
        "promised": 0.0,
        "loss": np.inf,
        "done": False,
    }


def _candidate_weights(state: dict) -> np.ndarray:
    return np.asarray(state["weights"]) + state["step"] * np.asarray(state["direction"])


def evaluate_candidate(loss: Loss, state: dict, rows: np.ndarray) -> np.ndarray:
    """Return the row count and the candidate's exact loss, objective, negative gradient and Hessian."""
    residuals = rows[:, -1] - rows[:, :-1] @ _candidate_weights(state)
    exact_loss, objective, slope, curvature = loss.terms(
        residuals, state["level"], state["smoothing"]
    )
    design = rows[:, :-1] @ np.asarray(state["axes"])
    hessian = (design.T * curvature) @ design
    return np.concatenate(
        [
            [len(rows), exact_loss.sum(), objective.sum()],
            slope @ design,
            hessian.ravel(),
        ]
    )


def advance_search(loss: Loss, state: dict, totals: np.ndarray) -> dict:
    """Accept or reject the evaluated candidate and choose the next one.

    Backtrack if the loss overflows. If it also overflows at the least-squares solution, terminate
    with that model and an infinite loss so that this search does not block the others.
    """
    n_rows, n_axes = totals[0], len(state["axes"][0])
    means = np.asarray(totals[1:]) / n_rows
    exact_loss = means[0]
    objective = means[1]
    neg_gradient = means[2 : 2 + n_axes]
    stalled = state["step"] < _MIN_STEP_SIZE
    if not np.isfinite(means).all():
        if stalled or not np.any(state["direction"]):
            return state | {"done": True}
        if np.isfinite(state["objective"]):
            return state | {"step": state["step"] / 4}
        return state | {"direction": np.zeros(len(state["weights"]))}
    if (
        objective > state["objective"] - state["step"] * state["promised"] / 100
        and not stalled
    ):
        return state | {"step": state["step"] / 4}

    hessian = means[2 + n_axes :].reshape(n_axes, n_axes)
    newton_step = np.linalg.solve(
        hessian + 1e-14 * np.trace(hessian) * np.eye(n_axes), neg_gradient
    )
    expected_decrease = neg_gradient @ newton_step
    loss_tolerance = loss.relative_error * exact_loss + loss.absolute_error
    smoothing_converged = state["smoothing"] <= loss_tolerance
    min_decrease = (
        state["smoothing"] / (50 * n_rows if smoothing_converged else 50)
        + 1e-6 * loss_tolerance
    )
    accepted = state | {
        "weights": _candidate_weights(state),
        "loss": exact_loss,
        "step": 1.0,
    }
    if expected_decrease > min_decrease and not stalled:
        direction = np.asarray(state["axes"]) @ newton_step
        return accepted | {
            "direction": direction,
            "objective": objective,
            "promised": expected_decrease,
        }
    if smoothing_converged:
        return accepted | {"done": True}
    return accepted | {
        "smoothing": max(state["smoothing"] / 6, 0.8 * loss_tolerance),
        "direction": np.zeros(len(state["weights"])),
        "objective": np.inf,
    }


def run_to_convergence(loss: Loss, state: dict, rows: np.ndarray) -> dict:
    """Iterate until the search terminates, given all of the model's rows."""
    while not state["done"]:
        state = advance_search(loss, state, evaluate_candidate(loss, state, rows))
    return state


def warm_start(loss: Loss, state: dict, sample: np.ndarray) -> dict:
    """Set a new search's first candidate to the optimum for a sample, without accepting it yet."""
    sample_state = run_to_convergence(loss, state, sample)
    direction = np.subtract(sample_state["weights"], state["weights"])
    return state | {"direction": direction, "smoothing": sample_state["smoothing"]}


def start_each(loss: Loss, factors: pa.Array, levels: pa.Array) -> pa.Array:
    """Apply `start` to each row of an Arrow batch."""
    return pa.array(
        [start(loss, *row) for row in zip(to_matrices(factors), levels.to_pylist())]
    )


def measure_each(loss: Loss, states: pa.Array, chunks: pa.Array) -> pa.Array:
    """Apply `evaluate_candidate` to each row of an Arrow batch."""
    return pa.array(
        [
            evaluate_candidate(loss, *row)
            for row in zip(states.to_pylist(), to_matrices(chunks))
        ]
    )


def advance_each(loss: Loss, states: pa.Array, totals: pa.Array) -> pa.Array:
    """Apply `advance_search` to each row of an Arrow batch."""
    return pa.array(
        [
            advance_search(loss, *row)
            for row in zip(states.to_pylist(), totals.to_pylist())
        ]
    )


def finish_each(loss: Loss, states: pa.Array, chunks: pa.Array) -> pa.Array:
    """Apply `run_to_convergence` to each row of an Arrow batch."""
    return pa.array(
        [
            run_to_convergence(loss, *row)
            for row in zip(states.to_pylist(), to_matrices(chunks))
        ]
    )


def head_start_each(loss: Loss, states: pa.Array, chunks: pa.Array) -> pa.Array:
    """Apply `warm_start` to each row of an Arrow batch."""
    rows = zip(states.to_pylist(), to_matrices(chunks))
    return pa.array([warm_start(loss, *row) for row in rows])
