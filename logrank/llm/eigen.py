"""The leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Counting
the sign changes of its Sturm sequence tells how many eigenvalues lie below a
number, so bisection finds each one. Inverse iteration gives the vectors; those
of eigenvalues that lie close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-3  # eigenvalues nearer than this share of the largest one form a cluster
STEPS = 4  # of inverse iteration


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the rotation ``q`` with ``q.T @ matrix @ q`` tridiagonal."""
    work, size = matrix.astype(np.float64), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = work[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        work[k + 1:] -= 2 * np.outer(mirror, mirror @ work[k + 1:])
        work[:, k + 1:] -= 2 * np.outer(work[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number of ``at``, how many eigenvalues are smaller."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    count, ratio = np.zeros(len(at), np.int64), np.ones(len(at))
    for k, entry in enumerate(diagonal):
        ratio = entry - at - (beside[k - 1] ** 2 / ratio if k else 0.0)
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        count += ratio < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each to the last bits."""
    size = len(diagonal)
    around = np.abs(np.concatenate((beside, [0.0]))) + np.abs(np.concatenate(([0.0], beside)))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    wanted = size - np.arange(count)  # so many lie below anything above the value
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_values(diagonal, beside, min(count, len(diagonal)))
    banded = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(banded).max() or 1.0
    start = np.random.default_rng(0).standard_normal((len(values), len(diagonal)))
    vectors = np.empty((len(diagonal), len(values)))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * scale:
            first = k
        # Just beside the eigenvalue, the shifted matrix can be solved and still singles it out.
        shifted = banded - (value + (k - first + 1) * 4 * np.finfo(np.float64).eps * scale) * np.eye(
            len(diagonal))
        vector = start[k]
        for _ in range(STEPS):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= vectors[:, first:k] @ (vectors[:, first:k].T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, q @ vectors
