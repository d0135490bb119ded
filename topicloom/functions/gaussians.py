"""Gaussian log-densities and memberships for one batch of points.

Results have one row per component and one column per point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from topicloom.functions.arrays import iter_row_chunks
from topicloom.mixture import Mixture

# Eigenvalues up to this fraction of a covariance's largest count as zero.
EIGENVALUE_CUTOFF = 1e6 * 2.0**-52
# The constant that floored training adds to every weighted density.
TRAINING_DENSITY_FLOOR = 2.0**-23
# Densities and posteriors below this are reported as 0.
MIN_REPORTED_VALUE = 1e-300

# Up to this width, it is cheapest to form all products of a point's coordinates.
MAX_NARROW_WIDTH = 8
# Multiplying out a quadratic form may cancel terms up to this size and still keep 11 digits.
MAX_CANCELLATION = 1e5
# A wider triangle is inverted by halves, so that matrix products do most of the work.
_MAX_SUBSTITUTION_WIDTH = 128
# exp() slows down tenfold where its result underflows.
_MIN_EXPONENT = -700.0
# Stands in for minus infinity, which a matrix product could turn into NaN.
_LOG_ZERO = -1e300


class GaussianComponents:
    """A model's components, factorised once and ready to be sent to tasks.

    Narrow, diagonal and tied models are multiplied out about one origin, so that one matrix
    product scores all components. The others, and ``sharp`` components, which are too tight for
    their distance from that origin, whiten the points one by one.

    With a ``cutoff``, directions of negligible variance are ignored: distance along them costs
    nothing, and the normalising constant still uses the full width.
    """

    def __init__(self, model: Mixture, cutoff: float) -> None:
        self.k, self.width = model.k, model.width
        narrow = model.width <= MAX_NARROW_WIDTH
        spreads = model.covariances if narrow else model.spreads
        self.whitening, log_determinants, ranks = _factorise_covariances(
            spreads, cutoff
        )
        self.ranks, log_determinants = np.resize(ranks, self.k), np.resize(
            log_determinants, self.k
        )
        self.log_constants = -0.5 * (model.width * np.log(2 * np.pi) + log_determinants)
        self.log_weights = np.full(model.k, _LOG_ZERO)
        np.log(model.weights, out=self.log_weights, where=model.weights > 0)
        self.origin = np.median(model.means, axis=0)
        offsets = model.means - self.origin
        whitening = self.whitening

        if whitening.ndim == 2:
            self._whitened_means = whitening * offsets
            linear = whitening * self._whitened_means
            diagonals = quadratic = whitening**2
        else:
            self._whitened_means = (whitening @ offsets[:, :, None])[:, :, 0]
            linear = (self._whitened_means[:, None] @ whitening)[:, 0]
            diagonals = np.einsum("kij,kij->kj", whitening, whitening)
            quadratic = None
            if narrow:
                quadratic = (whitening.mT @ whitening).reshape(model.k, -1)
            elif len(whitening) == 1:
                quadratic = np.ones_like(offsets)
        self.sharp = (offsets**2 * diagonals).sum(axis=1) > MAX_CANCELLATION
        self._one_by_one = np.flatnonzero(self.sharp | (quadratic is None))
        self._coefficients = None
        if quadratic is not None:
            constant = (linear * offsets).sum(axis=1, keepdims=True)
            self._coefficients = np.hstack([constant, -2 * linear, quadratic])

    def chunks(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Runs of points that are scored within the cache."""
        return iter_row_chunks(points, self.k + 2 * self.width)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Squared Mahalanobis distances from each component's mean."""
        distances = self._scaled_distances(points, 1.0, np.zeros(self.k))
        return distances.clip(0.0, np.inf, out=distances)

    def log_terms(self, points: np.ndarray) -> np.ndarray:
        """The natural log of each component's weight times density."""
        return self._scaled_distances(
            points, -0.5, self.log_constants + self.log_weights
        )

    def _scaled_distances(
        self, points: np.ndarray, scale: float, shift: np.ndarray
    ) -> np.ndarray:
        columns = to_homogeneous_coordinates(points, self.origin)
        if self._coefficients is None:
            result = np.empty((self.k, len(points)))
        else:
            coefficients = scale * self._coefficients
            coefficients[:, 0] += shift
            result = coefficients @ np.concatenate(
                [columns, self._products(columns[1:])]
            )
        for k in self._one_by_one:
            whitened = self._whiten(columns[1:], k)
            whitened -= self._whitened_means[k, :, None]
            result[k] = scale * np.einsum("in,in->n", whitened, whitened) + shift[k]
        return result

    def _products(self, columns: np.ndarray) -> np.ndarray:
        if self.width <= MAX_NARROW_WIDTH:
            return coordinate_products(columns)
        return (columns if self.whitening.ndim == 2 else self._whiten(columns, 0)) ** 2

    def _whiten(self, columns: np.ndarray, k: int) -> np.ndarray:
        whitening = self.whitening[k % len(self.whitening)]
        return (
            whitening[:, None] * columns if whitening.ndim == 1 else whitening @ columns
        )


def to_homogeneous_coordinates(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """One column per point: a 1, then its coordinates measured from ``origin``."""
    columns = np.empty((1 + len(origin), len(points)))
    columns[0] = 1.0
    np.subtract(points.T, origin[:, None], out=columns[1:])
    return columns


def coordinate_products(columns: np.ndarray) -> np.ndarray:
    """For points held as columns, the product of every ordered pair of their coordinates."""
    width, count = columns.shape
    return (columns[:, None] * columns[None]).reshape(width * width, count)


def _factorise_covariances(
    covariances: np.ndarray, cutoff: float
) -> tuple[np.ndarray, ...]:
    """Whitening matrices, log-determinants and ranks; pseudo-inverses where they are singular.

    Rows of variances in place of matrices give rows of whitening factors.
    """
    (k, width), diagonal = covariances.shape[:2], covariances.ndim == 2
    if not cutoff and not diagonal:
        try:
            roots = np.linalg.cholesky(covariances)
        except np.linalg.LinAlgError:
            cutoff = width * np.finfo(float).eps
        else:
            log_determinants = 2 * np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(
                axis=1
            )
            return _invert_lower_triangular(roots), log_determinants, np.full(k, width)
    variances, axes = (covariances, None) if diagonal else np.linalg.eigh(covariances)
    kept = variances > cutoff * np.abs(variances.max(axis=1, keepdims=True))
    variances = np.where(kept, variances, 1.0)
    factors = kept / np.sqrt(variances)
    whitening = factors if diagonal else factors[:, :, None] * axes.mT
    return whitening, np.log(variances).sum(axis=1), kept.sum(axis=1)


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    """Forward substitution. ``np.linalg.inv`` can deadlock in OpenBLAS once the JVM is forked."""
    inverses = np.zeros_like(lower)
    if lower.shape[1] > _MAX_SUBSTITUTION_WIDTH:
        half = lower.shape[1] // 2
        top = inverses[:, :half, :half] = _invert_lower_triangular(
            lower[:, :half, :half]
        )
        bottom = inverses[:, half:, half:] = _invert_lower_triangular(
            lower[:, half:, half:]
        )
        inverses[:, half:, :half] = -bottom @ lower[:, half:, :half] @ top
        return inverses
    for i in range(lower.shape[1]):
        inverses[:, i, :i] = -(lower[:, i, None, :i] @ inverses[:, :i, :i])[:, 0]
        inverses[:, i, i] = 1.0
        inverses[:, i] /= lower[:, i, i, None]
    return inverses


def scale_log_terms(
    log_terms: np.ndarray, floor: float = 0.0
) -> tuple[np.ndarray, ...]:
    """Terms scaled per point so that they cannot underflow, their totals, and the true log-totals.

    ``floor`` is added to every term first. ``log_terms`` is overwritten.
    """
    top = log_terms.max(axis=0)
    if floor:
        top = np.maximum(top, np.log(floor))
    terms = np.subtract(log_terms, top, out=log_terms)
    np.exp(terms.clip(_MIN_EXPONENT, 0.0, out=terms), out=terms)
    if floor:
        terms += np.exp(np.log(floor) - top)
    totals = terms.sum(axis=0)
    return terms, totals, top + np.log(totals)


def compute_responsibilities(
    log_terms: np.ndarray, floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Each term's share of its point's total, and the log of that total; see ``scaled_terms``."""
    terms, totals, log_totals = scale_log_terms(log_terms, floor)
    return np.divide(terms, totals, out=terms), log_totals


def exp_for_reporting(logs: np.ndarray) -> np.ndarray:
    """The exponential of log-densities. That of a tight, very wide topic can be infinite."""
    with np.errstate(over="ignore"):
        return zero_tiny_values(np.exp(np.maximum(logs, _MIN_EXPONENT)))


def zero_tiny_values(values: np.ndarray) -> np.ndarray:
    """Densities or posteriors with those too small to be meaningful set to 0."""
    return np.where(values < MIN_REPORTED_VALUE, 0.0, values)
