"""Executor-side linear algebra on small per-group matrices.

A factor is any matrix with the same Gram matrix as a regression's rows [1, features..., target].
The data matrix is itself a factor, and stacking the factors of its partitions gives a factor of the
full dataset. QR decomposition compresses any factor to an R matrix with no more rows than columns.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A feature is treated as constant if its standard deviation is at most this fraction of its mean.
CONSTANT_FEATURE_TOLERANCE = 1e-9

# A component with less than this fraction of the largest variance is treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12


def to_matrices(
    column: pa.Array, group_ends: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return NumPy views of an Arrow matrix column, stacked per group if `group_ends` is given."""
    rows = column.flatten()
    values = rows.flatten().to_numpy()
    row_ends = np.cumsum(column.value_lengths().to_numpy())
    row_offsets = np.r_[0, row_ends if group_ends is None else row_ends[group_ends - 1]]
    value_offsets = np.r_[0, np.cumsum(rows.value_lengths().to_numpy())][row_offsets]
    return [
        values[start:stop].reshape(height, -1)
        for start, stop, height in zip(
            value_offsets, value_offsets[1:], np.diff(row_offsets)
        )
    ]


def from_matrices(matrices: Sequence[np.ndarray]) -> pa.Array:
    """Convert NumPy matrices to an Arrow column. This is the inverse of `to_matrices`."""
    heights, widths = np.array([matrix.shape for matrix in matrices]).T
    values = np.concatenate([matrix.ravel() for matrix in matrices])
    rows = pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(np.repeat(widths, heights))], values
    )
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(heights)], rows)


def shrink_factors(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Merge `n_rows` and `factor` by key, holding one batch in memory at a time.

    Each batch's last group is carried over to the next batch, so sorted input gives one row per key.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([*carryover, batch])
        indexed_keys = pa.table(rows.select(keys)).append_column(
            "row", pa.arange(0, rows.num_rows)
        )
        by_key = indexed_keys.group_by(keys, use_threads=False)
        groups = by_key.aggregate([("row", "list"), ("row", "max")])
        row_indices = groups.sort_by("row_max")["row_list"].combine_chunks()
        group_ends = np.cumsum(row_indices.value_lengths().to_numpy())
        rows = rows.take(row_indices.flatten())
        factors = [
            np.linalg.qr(stacked, mode="r")
            for stacked in to_matrices(rows["factor"], group_ends)
        ]
        counts = np.add.reduceat(rows["n_rows"].to_numpy(), np.r_[0, group_ends[:-1]])
        merged = pa.record_batch(
            [
                *rows.select(keys).take(group_ends - 1).columns,
                pa.array(counts),
                from_matrices(factors),
            ],
            schema=rows.schema,
        )
        carryover = [merged.slice(merged.num_rows - 1)]
        yield merged.slice(0, merged.num_rows - 1)
    yield from carryover


def compute_principal_axes(
    r_factor: np.ndarray, cutoff: float
) -> tuple[np.ndarray, ...]:
    """Compute the principal axes of the standardised features from a triangular factor.

    Returns the axes, the variance along each axis, and each axis's covariance with the target. Axes
    are columns of model weights (intercept first, in original units) that give uncorrelated,
    zero-mean scores. Constant features and axes below `cutoff` times the largest variance are dropped.
    """
    scaled = r_factor / r_factor[0, 0]
    means = scaled[0, 1:-1]
    centred = scaled[1:, 1:-1]
    target = scaled[1:, -1]
    std_devs = np.linalg.norm(centred, axis=0)
    non_constant = std_devs > CONSTANT_FEATURE_TOLERANCE * np.abs(means)
    standardised = centred[:, non_constant] / std_devs[non_constant]
    u, singular_values, vt = np.linalg.svd(standardised, full_matrices=False)
    axis_mask = singular_values**2 >= cutoff * singular_values.max(initial=0) ** 2
    slopes = np.zeros((len(means), axis_mask.sum()))
    slopes[non_constant] = vt[axis_mask].T / std_devs[non_constant, None]
    covariances = singular_values[axis_mask] * (target @ u[:, axis_mask])
    return (
        np.vstack([-means @ slopes, slopes]),
        singular_values[axis_mask] ** 2,
        covariances,
    )


def solve(factor: np.ndarray, penalty: float) -> dict:
    """Fit a least-squares model with a ridge `penalty` on the standardised coefficients.

    For rank-deficient problems, return the minimum-norm solution in standardised coefficients.
    """
    r_factor = np.linalg.qr(factor, mode="r")
    axes, variances, covariances = compute_principal_axes(
        r_factor, 0 if penalty else COLLINEARITY_TOLERANCE
    )
    weights = axes @ (covariances / (variances + penalty))
    target = r_factor[:, -1] / r_factor[0, 0]
    weights[0] += target[0]
    residual = target - r_factor[:, :-1] @ weights / r_factor[0, 0]
    return {
        "intercept": weights[0],
        "coefficients": weights[1:],
        "mse": residual @ residual,
        "variance": target[1:] @ target[1:],
    }


def solve_each(factors: pa.Array, penalties: pa.Array) -> pa.Array:
    """Apply `solve` to each row of an Arrow batch."""
    return pa.array(list(map(solve, to_matrices(factors), penalties.to_pylist())))
