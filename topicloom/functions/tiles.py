"""The E-step for many low-dimensional mixtures at once, on spatially compact tiles of points.

Most topics of a map are far from any given tile. Bounds over the tile's bounding box identify the
components that contribute less than rounding error to every sum, and these are pruned.

The more points a map has, the smaller its tiles and the smoother the responsibilities within each.
A responsibility is then a polynomial up to rounding error, so its sum over the tile's points is a
weighted sum over a small Chebyshev grid (Trefethen, 2013). The approximation is checked for every
topic in every pass. If the check fails, finer grids are tried before falling back to evaluating
every point.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from numpy.polynomial.chebyshev import chebpts2, chebvander

from topicloom.functions.gaussians import (
    MAX_CANCELLATION,
    GaussianComponents,
    coordinate_products,
    scale_log_terms,
    to_homogeneous_coordinates,
)

TILE_ROWS = 4096
# Fraction of points at each end of each axis tiled separately, to keep the bounding boxes tight.
_OUTLIER_FRACTION = 0.003
# A term below this fraction of a total cannot change it in double precision.
_LOG_NEGLIGIBLE = np.log(2.0**-53)
# Log-terms up to this magnitude need no rescaling to avoid underflow or overflow.
_MAX_SAFE_EXPONENT = 600.0
_GRID_SIDES = (14, 20, 28, 40)
# Maximum relative contribution of a grid's highest-degree terms to a topic's mass.
_GRID_TOLERANCE = 1e-11
# Each mixture starts on the previous mixture's grid. A coarser grid is retried at this interval.
_RETRY_INTERVAL = 8


def split_into_tiles(points: np.ndarray) -> Iterator[np.ndarray]:
    """Partition the points into spatially compact tiles of at most ``TILE_ROWS`` rows."""
    low, high = np.quantile(
        points, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION], axis=0, method="nearest"
    )
    is_inlier = ((points >= low) & (points <= high)).all(axis=1)
    stack = [points[is_inlier], points[~is_inlier]]
    while stack:
        tile = stack.pop()
        if len(tile) > TILE_ROWS:
            split_index = TILE_ROWS * (-(-len(tile) // TILE_ROWS) // 2)
            order = tile[:, np.ptp(tile, axis=0).argmax()].argpartition(split_index)
            stack += np.split(tile[order], [split_index])
        elif len(tile):
            yield tile


class _QuadratureGrid:
    """Chebyshev nodes over a 2-D tile, weighted to reproduce polynomial sums over its points."""

    def __init__(
        self, offsets: np.ndarray, half_widths: np.ndarray, nodes_per_axis: int
    ) -> None:
        self._offsets = offsets
        self._reach = half_widths
        self._side = nodes_per_axis
        # A topic with less curvature than this over the box is too wide to fall between the nodes.
        self.largest_bend = (nodes_per_axis / 4) ** 2

    @cached_property
    def _rule(self) -> tuple[np.ndarray, np.ndarray]:
        """The nodes' quadratic features, and a weight matrix.

        The matrix stacks the quadrature-weighted features on top of the weights of the
        highest-degree terms, which are used to estimate the error.
        """
        nodes = chebpts2(self._side)
        degree = self._side - 1
        scaled = self._offsets / np.where(self._reach > 0, self._reach, 1.0)
        moments = chebvander(scaled[:, 0], degree).T @ chebvander(scaled[:, 1], degree)
        edge_factors = np.where(np.arange(self._side) % degree, 1.0, 0.5)
        to_series = (
            chebvander(nodes, degree).T
            * np.outer(edge_factors, edge_factors)
            * (2 / degree)
        )
        by_x = moments @ to_series
        by_y = moments.T @ to_series
        tail_weights = [np.outer(to_series[i], by_x[i]).ravel() for i in (-1, -2)]
        tail_weights += [np.outer(by_y[i], to_series[i]).ravel() for i in (-1, -2)]
        grid_points = np.stack(
            np.meshgrid(nodes, nodes, indexing="ij"), axis=-1
        ).reshape(-1, 2)
        features = _quadratic_features(grid_points * self._reach, np.zeros(2))
        return features, np.vstack(
            [features * (to_series.T @ by_x).ravel(), *tail_weights]
        )

    def sums(self, coefficients: np.ndarray, weights: np.ndarray) -> tuple | None:
        """Return a mixture's log-likelihood and tile moments, or None if the grid is too coarse."""
        features, weight_matrix = self._rule
        terms = coefficients @ features
        totals = np.exp(terms, out=terms).sum(axis=0)
        sums = terms @ (weight_matrix * (1 / totals)).T
        moments = sums[:, : len(features)]
        errors = sums[:, len(features) :]
        tolerances = _GRID_TOLERANCE * (moments[:, 0] + len(self._offsets) * weights)
        if (np.abs(errors) <= tolerances[:, None]).all():
            return weight_matrix[0] @ np.log(totals), moments
        return None


class TileMoments:
    """Callable that returns a tile's sufficient statistics for several mixtures as a flat array."""

    def __init__(
        self, mixtures: Sequence[GaussianComponents], means: Sequence[np.ndarray]
    ) -> None:
        self._means = np.concatenate(means)
        self._whitening = np.concatenate([mixture.whitening for mixture in mixtures])
        self._precisions = self._whitening.mT @ self._whitening
        self._log_weights = np.concatenate(
            [mixture.log_weights for mixture in mixtures]
        )
        self._weights = np.exp(self._log_weights)
        self._log_constants = np.concatenate(
            [mixture.log_constants for mixture in mixtures]
        )
        self._starts = np.cumsum([0, *(mixture.k for mixture in mixtures)])
        n_components, width = self._means.shape
        self.size = 1 + len(mixtures) + n_components * (1 + width + width**2)

    def per_mixture(self, sums: np.ndarray) -> Iterator[tuple]:
        """Unpack the flat statistics into one tuple per mixture.

        Each holds the row count, log-likelihood, means, mass, and the first and second moments
        about those means.
        """
        log_likelihoods, *moments = self._parts(sums)
        for log_likelihood, start, end in zip(
            log_likelihoods, self._starts, self._starts[1:]
        ):
            parts = (part[start:end] for part in (self._means, *moments))
            yield round(sums[0]), float(log_likelihood), *parts

    def _parts(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        n_components, width = self._means.shape
        moments = sums[len(self._starts) :].reshape(n_components, -1)
        return (
            sums[1 : len(self._starts)],
            moments[:, 0],
            *np.hsplit(moments[:, 1:], [width]),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.size)
        sums[0] = len(points)
        log_likelihoods, mass, first_moments, second_moments = self._parts(sums)
        low, high = points.min(axis=0), points.max(axis=0)
        centre = low / 2 + high / 2
        half_widths = high / 2 - low / 2
        active, coefficients, is_sharp, is_safe, curvatures = self._near(
            centre, half_widths
        )
        curvatures = np.where(is_safe & ~is_sharp, curvatures, np.inf)
        weights = self._weights[active]
        grid_sizes = [
            size
            for size in _GRID_SIDES
            if len(centre) == 2 and 2 * size**2 <= len(points)
        ]
        grids = [
            _QuadratureGrid(points - centre, half_widths, size) for size in grid_sizes
        ]
        level = 0
        features = _quadratic_features(points, centre)
        local_moments = np.empty_like(coefficients)
        boundaries = np.searchsorted(active, self._starts)
        for mixture_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            if mixture_index % _RETRY_INTERVAL == 0:
                level = max(level - 1, 0)
            grid_sums = None
            while not grid_sums and level < len(grids):
                if curvatures[start:end].max() <= grids[level].largest_bend:
                    grid_sums = grids[level].sums(
                        coefficients[start:end], weights[start:end]
                    )
                level += not grid_sums
            if grid_sums:
                log_likelihoods[mixture_index], local_moments[start:end] = grid_sums
                continue
            terms = coefficients[start:end] @ features
            # Sharp components would lose precision about the tile's centre, so use their own means.
            sharp_features = {}
            for row in np.flatnonzero(is_sharp[start:end]):
                component = active[start + row]
                sharp_features[row] = _quadratic_features(
                    points, self._means[component]
                )
                whitened = (
                    self._whitening[component]
                    @ sharp_features[row][1 : 1 + len(centre)]
                )
                log_peak = self._log_weights[component] + self._log_constants[component]
                terms[row] = log_peak - (whitened**2).sum(axis=0) / 2
            if is_safe[start:end].all():
                totals = np.exp(terms, out=terms).sum(axis=0)
                log_totals = np.log(totals)
            else:
                terms, totals, log_totals = scale_log_terms(terms)
            log_likelihoods[mixture_index] = log_totals.sum()
            local_moments[start:end] = terms @ (features * (1 / totals)).T
            for row, component_features in sharp_features.items():
                local_moments[start + row] = component_features @ (terms[row] / totals)

        shifts = np.where(is_sharp[:, None], 0.0, centre - self._means[active])
        local_mass, local_first, local_second = np.hsplit(
            local_moments, [1, 1 + len(centre)]
        )
        mass[active], first_moments[active] = (
            local_mass[:, 0],
            local_first + local_mass * shifts,
        )
        correction = (
            local_first[:, :, None] * shifts[:, None]
            + shifts[:, :, None] * first_moments[active][:, None]
        )
        second_moments[active] = local_second + correction.reshape(local_second.shape)
        return sums

    def _near(
        self, centre: np.ndarray, half_widths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the components with a non-negligible contribution within a bounding box.

        Returns their indices and, for each of them:

        * the coefficients of its log-term as a polynomial about the centre;
        * whether it is too sharp for that expansion to be accurate;
        * whether its term is safe from underflow and overflow throughout the box;
        * its curvature: a bound on the squared Mahalanobis distance from the centre to a corner.
        """
        offsets = centre - self._means
        abs_precisions = np.abs(self._precisions)
        whitened = np.einsum("kij,kj->ki", self._whitening, offsets)
        gradients = np.einsum("ki,kij->kj", whitened, self._whitening)
        dist_sq = np.einsum("ki,ki->k", whitened, whitened)
        linear_bound = np.abs(gradients) @ half_widths
        min_dist_sq = np.maximum(dist_sq - linear_bound, 0.0) ** 2 / np.maximum(
            dist_sq, np.finfo(float).tiny
        )
        curvatures = (
            abs_precisions.reshape(len(abs_precisions), -1)
            @ np.outer(half_widths, half_widths).ravel()
        )
        log_peaks = self._log_weights + self._log_constants
        min_log_terms = log_peaks - (dist_sq + 2 * linear_bound + curvatures) / 2
        min_log_totals = np.repeat(
            np.maximum.reduceat(min_log_terms, self._starts[:-1]), np.diff(self._starts)
        )
        # Prune on unweighted density, so that even a very low-weight component keeps all its mass.
        active = np.flatnonzero(
            ~(self._log_constants - min_dist_sq / 2 < min_log_totals + _LOG_NEGLIGIBLE)
        )
        quadratic = -self._precisions[active].reshape(len(active), -1) / 2
        coefficients = np.column_stack(
            [log_peaks[active] - dist_sq[active] / 2, -gradients[active], quadratic]
        )
        is_sharp = (
            np.einsum("ki,kii->k", offsets[active] ** 2, abs_precisions[active])
            > MAX_CANCELLATION
        )
        is_safe = (min_log_terms[active] > -_MAX_SAFE_EXPONENT) & (
            log_peaks[active] < _MAX_SAFE_EXPONENT
        )
        return active, coefficients, is_sharp, is_safe, curvatures[active]


def _quadratic_features(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return one column per point: a 1, its offsets from ``origin`` and their pairwise products."""
    coords = to_homogeneous_coordinates(points, origin)
    return np.concatenate([coords, coordinate_products(coords[1:])])
