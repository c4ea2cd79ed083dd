"""Compute the leading eigenpairs of a covariance matrix using only its products with tall-and-skinny matrices.

Uses Chebyshev-filtered subspace iteration. An oversampled block of trial vectors is multiplied by a Chebyshev
polynomial of the covariance, at one matrix product per degree. The polynomial stays within [-1, 1] on the unwanted
part of the spectrum and grows exponentially above it. The block is then re-orthonormalized with QR, and Rayleigh-Ritz
extracts the best approximate eigenpairs in its span. The residuals bound the error: each value is within its residual
of a true eigenvalue, and each vector's error is at most its residual divided by the spectral gap.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Maximum amplification of one direction over another. Far above this, the weaker one is lost to rounding error.
_MAX_GROWTH = 1e10
# Early Ritz values give inaccurate filter bounds, so the degree limit starts small and grows with each sweep.
_DEGREE_PER_SWEEP = 4
# Minimum gap between the last wanted eigenvalue and the damped interval, as a fraction of the spectrum below that value.
_MIN_MARGIN = 0.01
_SWEEPS_PER_WIDTH = 8


class Eigenpairs(NamedTuple):
    """Descending ``values``, their unit ``vectors`` as columns, and the covariance ``products`` ``C @ vectors``."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        """The L2 norm of ``C v - value * v`` for each pair."""
        return np.linalg.norm(self.products - self.vectors * self.values, axis=0)


def leading_eigenpairs(
    matmul: LinearOperator, dimension: int, wanted: int, spare: int, tolerance: float
) -> Eigenpairs:
    """Compute the top ``wanted`` eigenpairs, with residuals at most ``tolerance`` times the largest eigenvalue.

    The block is oversampled by ``spare`` columns. If an eigenvalue cluster extends past them and stalls convergence,
    the block size is doubled. This guarantees termination, since a block that spans the whole space is exact.
    """
    rng = np.random.default_rng(0)
    block = rng.standard_normal((dimension, wanted + spare))
    lower_bound = None
    for sweep in count(1):
        basis = np.linalg.qr(block).Q
        pairs = _rayleigh_ritz(basis, matmul(basis))
        abs_tolerance = tolerance * pairs.values[0]
        if (pairs.residuals[:wanted] <= abs_tolerance).all() or basis.shape[
            1
        ] == dimension:
            return Eigenpairs(*(field[..., :wanted] for field in pairs))
        if lower_bound is None:
            lower_bound = _estimate_min_eigenvalue(matmul, pairs)
        if pairs.values[-1] < lower_bound:
            lower_bound = max(pairs.values[-1] - pairs.residuals[-1], 0.0)
        block = _apply_spectral_filter(
            matmul, pairs, wanted, lower_bound, abs_tolerance, sweep * _DEGREE_PER_SWEEP
        )
        if sweep % _SWEEPS_PER_WIDTH == 0:
            block = np.hstack([block, rng.standard_normal(block.shape)])


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> Eigenpairs:
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return Eigenpairs(
        values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]
    )


def _estimate_min_eigenvalue(matmul: LinearOperator, pairs: Eigenpairs) -> float:
    """Estimate a lower bound on the smallest eigenvalue with one block Lanczos step.

    Zero would be safe, but the spectrum of nearly white data is a narrow band far above it. Damping the empty
    interval below that band as well would take several times as many matrix products.
    """
    extra_basis = np.linalg.qr(np.hstack([pairs.vectors, pairs.products])).Q[
        :, len(pairs.values) :
    ]
    extended = _rayleigh_ritz(
        np.hstack([pairs.vectors, extra_basis]),
        np.hstack([pairs.products, matmul(extra_basis)]),
    )
    return max(
        extended.values[-1]
        - np.linalg.norm(extended.products - extended.vectors * extended.values, 2),
        0.0,
    )


def _apply_spectral_filter(
    matmul: LinearOperator,
    pairs: Eigenpairs,
    wanted: int,
    lower_bound: float,
    abs_tolerance: float,
    max_degree: int,
) -> np.ndarray:
    """Damp the spectrum from ``lower_bound`` up to the smallest Ritz value. Converged leading pairs are locked."""
    values, residuals = pairs.values, pairs.residuals
    unconverged = np.flatnonzero(residuals[:wanted] > abs_tolerance)
    locked = pairs.vectors[:, : unconverged[0]]
    upper_bound = min(
        values[-1],
        values[wanted - 1] - _MIN_MARGIN * (values[wanted - 1] - lower_bound),
    )
    center = (upper_bound + lower_bound) / 2
    radius = max((upper_bound - lower_bound) / 2, abs_tolerance)

    growth_rates = np.arccosh(
        np.maximum((values[unconverged] - center) / radius, 1 + _MIN_MARGIN)
    )
    required_degree = math.ceil(
        (np.log(4 * residuals[unconverged] / abs_tolerance) / growth_rates).max()
    )
    degree = min(
        required_degree, max_degree, int(math.log(_MAX_GROWTH) / growth_rates[0])
    )

    def rescale_and_deflate(block: np.ndarray, products: np.ndarray) -> np.ndarray:
        rescaled = (products - center * block) / radius
        return rescaled - locked @ (locked.T @ rescaled)

    previous = pairs.vectors[:, unconverged[0] :]
    current = rescale_and_deflate(previous, pairs.products[:, unconverged[0] :])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * rescale_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked, current])
