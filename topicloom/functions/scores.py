"""Column expressions that score vectors with a mixture, using matrix products on Arrow batches."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.arrays import iter_row_chunks, to_lists, to_matrix
from topicloom.functions.gaussians import (
    EIGENVALUE_CUTOFF,
    TRAINING_DENSITY_FLOOR,
    GaussianComponents,
    compute_responsibilities,
    zero_tiny_values,
    exp_for_reporting,
)
from topicloom.mixture import Mixture

MEASURES = {
    # One value per component, in component order.
    "distances_sq": "array<double>",
    "log_densities": "array<double>",
    "densities": "array<double>",
    "posteriors": "array<double>",
    "floored_posteriors": "array<double>",
    # The component with the highest unweighted density.
    "component": "int",
    "log_density": "double",
    "density": "double",
    # The component with the highest weighted density.
    "weighted_component": "int",
    "posterior": "double",
    # The component with the smallest Mahalanobis distance.
    "nearest_component": "int",
    # The log-density of the whole mixture, and the entropy of the posteriors in nats.
    "log_likelihood": "double",
    "entropy": "double",
}

# Log-densities within this tolerance differ only by rounding error and are treated as tied.
_TIE_TOLERANCE = 1e-11


def score_mixture(
    features: Column | str,
    model: Mixture,
    measures: Sequence[str],
    *,
    cutoff: float = EIGENVALUE_CUTOFF,
    floor: float = TRAINING_DENSITY_FLOOR,
) -> Column:
    """Return a struct of the requested ``MEASURES`` for each vector.

    Components are compared in log space, so the best one is found even if all of a point's
    densities underflow. Ties go to the lowest component index. ``floor`` only affects
    ``floored_posteriors``.
    """
    measures = list(measures)
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )
    gaussians = GaussianComponents(model, cutoff)

    @F.arrow_udf(", ".join(f"{name} {MEASURES[name]}" for name in measures))
    def score_batch(vectors: pa.Array) -> pa.Array:
        chunk_scores = {name: [] for name in measures}
        for points in gaussians.chunks(to_matrix(vectors, gaussians.width)):
            scores = _LazyScores(gaussians, points, floor)
            for name in measures:
                chunk_scores[name].append(getattr(scores, name).T)
        columns = [to_lists(np.concatenate(chunk_scores[name])) for name in measures]
        return pa.StructArray.from_arrays(columns, measures)

    return score_batch(features)


def max_density_component(
    features: Column | str, model: Mixture, cutoff: float = EIGENVALUE_CUTOFF
) -> Column:
    """Return the component with the highest unweighted density; ties go to the lowest index."""
    return score_mixture(features, model, ["component"], cutoff=cutoff)["component"]


def mean_posteriors(
    flat_vectors: Column | str, model: Mixture, cutoff: float = EIGENVALUE_CUTOFF
) -> Column:
    """Average the posteriors of finite vectors concatenated in one array; null if it is empty."""
    gaussians = GaussianComponents(model, cutoff)

    @F.arrow_udf("array<double>")
    def average_batch(batch: pa.Array) -> pa.Array:
        matrix = np.asarray(batch.flatten(), dtype=float).reshape(-1, gaussians.width)
        counts = batch.value_lengths().fill_null(0).to_numpy() // gaussians.width
        row_ids = np.repeat(np.arange(len(batch)), counts)
        sums = np.zeros((len(batch), gaussians.k))
        for points, chunk_row_ids in zip(
            iter_row_chunks(matrix, gaussians.k), iter_row_chunks(row_ids, gaussians.k)
        ):
            posteriors = _LazyScores(
                gaussians, points, TRAINING_DENSITY_FLOOR
            ).posteriors
            rows, starts = np.unique(chunk_row_ids, return_index=True)
            sums[rows] += np.add.reduceat(posteriors, starts, axis=1).T
        return to_lists(sums / np.maximum(counts, 1)[:, None])

    return F.when(F.array_size(flat_vectors) > 0, average_batch(flat_vectors))


def _argmax_with_tolerance(values: np.ndarray) -> np.ndarray:
    return (
        (values >= values.max(axis=0) - _TIE_TOLERANCE).argmax(axis=0).astype(np.int32)
    )


class _LazyScores:
    """The ``MEASURES`` for a chunk of points, computed on demand."""

    def __init__(
        self, gaussians: GaussianComponents, points: np.ndarray, floor: float
    ) -> None:
        self._gaussians, self._floor = gaussians, floor
        self.distances_sq = gaussians.squared_distances(points)

    @cached_property
    def log_densities(self) -> np.ndarray:
        return self._gaussians.log_constants[:, None] - 0.5 * self.distances_sq

    @property
    def densities(self) -> np.ndarray:
        return exp_for_reporting(self.log_densities)

    @property
    def posteriors(self) -> np.ndarray:
        return zero_tiny_values(self._memberships[0])

    @property
    def floored_posteriors(self) -> np.ndarray:
        return zero_tiny_values(
            compute_responsibilities(self._log_terms(), self._floor)[0]
        )

    @property
    def component(self) -> np.ndarray:
        return _argmax_with_tolerance(self.log_densities)

    @property
    def log_density(self) -> np.ndarray:
        return self.log_densities.max(axis=0)

    @property
    def density(self) -> np.ndarray:
        return exp_for_reporting(self.log_density)

    @property
    def weighted_component(self) -> np.ndarray:
        return _argmax_with_tolerance(self._log_terms())

    @property
    def posterior(self) -> np.ndarray:
        return self._memberships[0].max(axis=0)

    @property
    def nearest_component(self) -> np.ndarray:
        return _argmax_with_tolerance(-self.distances_sq)

    @property
    def log_likelihood(self) -> np.ndarray:
        return self._memberships[1]

    @property
    def entropy(self) -> np.ndarray:
        responsibilities = self._memberships[0]
        return -(responsibilities * np.log(responsibilities)).sum(axis=0)

    @cached_property
    def _memberships(self) -> tuple[np.ndarray, np.ndarray]:
        return compute_responsibilities(self._log_terms())

    def _log_terms(self) -> np.ndarray:
        return self.log_densities + self._gaussians.log_weights[:, None]
