"""A single expectation-maximisation (EM) pass: compute weighted moments and update the model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_lists, to_matrix
from topicloom.functions.gaussians import (
    EIGENVALUE_CUTOFF,
    MAX_NARROW_WIDTH,
    TRAINING_DENSITY_FLOOR,
    GaussianComponents,
    coordinate_products,
    zero_tiny_values,
    scale_log_terms,
    to_homogeneous_coordinates,
)
from topicloom.functions.vectors import sum_vectors
from topicloom.mixture import (
    COVARIANCE_TYPES,
    MAX_MODEL_BYTES,
    Mixture,
    check_model_size,
)

# A component whose total responsibility is below this keeps its previous mean and covariance.
MIN_MASS = 1e-9
# Responsibilities below this fraction of a component's mass are lost to floating-point rounding.
_NEGLIGIBLE_THRESHOLD = 1e-20
# On large clusters, partial sums are pre-aggregated with one salt value (lane) per this many cores.
CORES_PER_LANE = 32

_MOMENTS_SCHEMA = (
    "component int, mass double, first array<double>, second array<double>, "
    "n_rows bigint, log_likelihood double"
)


@dataclass(frozen=True)
class EMSettings:
    """Update settings and stopping criteria for an EM fit.

    Attributes:
        covariance: ``full``, ``diag`` (variances only) or ``tied`` (one shared matrix).
        max_passes: Maximum number of EM passes.
        tolerance: Stop when the total log-likelihood changes by less than this; 0 disables it.
        tolerance_per_row: Added to ``tolerance`` for each row, as the total scales with row count.
        regularisation: Added to every variance after each update.
        floor: Added to every weighted density. Causes topics to merge where densities are small.
        cutoff: Densities ignore eigenvalues up to this fraction of a covariance's largest one.
        max_model_bytes: Maximum model size. A task needs about five times this much memory.
    """

    covariance: str = "full"
    max_passes: int = 10
    tolerance: float = 0.5
    tolerance_per_row: float = 0.0
    regularisation: float = 1e-6
    floor: float = 0.0
    cutoff: float = 0.0
    max_model_bytes: int = MAX_MODEL_BYTES

    def __post_init__(self) -> None:
        if self.covariance not in COVARIANCE_TYPES:
            raise ValueError(f"covariance must be one of {COVARIANCE_TYPES}")
        for name, value in vars(self).items():
            if name != "covariance" and not value >= 0:
                raise ValueError(f"{name} must not be negative")

    def check_size(self, k: int, width: int) -> None:
        """Raise if a model of this shape would be too large."""
        check_model_size(k, width, self.covariance, self.max_model_bytes)


# Disables early stopping, so the fit always runs max_passes passes.
FIXED_PASS_SETTINGS = EMSettings(tolerance=0.0)
# For 2-D word maps: the density floor prevents empty topics, so variances need no regularisation.
FLOORED_SETTINGS = EMSettings(
    regularisation=0.0, floor=TRAINING_DENSITY_FLOOR, cutoff=EIGENVALUE_CUTOFF
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Responsibility-weighted sums over points, taken relative to ``centres``.

    ``second`` holds a flattened matrix, or only its diagonal, per component. For a tied covariance
    it may hold a single matrix, summed over the components.
    """

    n_rows: int
    log_likelihood: float
    centres: np.ndarray
    mass: np.ndarray
    first: np.ndarray
    second: np.ndarray

    def update(self, model: Mixture, settings: EMSettings) -> Mixture:
        """Run the M-step and return the maximum-likelihood model for these moments."""
        if not self.n_rows:
            return model
        active = self.mass >= MIN_MASS
        mass = np.where(active, self.mass, np.inf)[:, None]
        shifts = self.first / mass
        weights = zero_tiny_values(self.mass / self.n_rows)
        means = np.where(active[:, None], self.centres + shifts, model.means)
        if settings.covariance == "diag":
            variances = (
                np.maximum(self.second / mass - shifts**2, 0.0)
                + settings.regularisation
            )
            if active.all() or model.spreads.ndim == 2:
                return Mixture(
                    weights,
                    means,
                    np.where(active[:, None], variances, model.variances),
                )
            covariances = variances[:, :, None] * np.eye(model.width)
        else:
            covariance_shape = -1, model.width, model.width
            if settings.covariance == "tied":
                scatter = (
                    self.second.sum(axis=0).reshape(covariance_shape)
                    - self.first.T @ shifts
                )
                covariances = scatter / self.n_rows
            else:
                second_moments = (self.second / mass).reshape(covariance_shape)
                covariances = second_moments - shifts[:, :, None] * shifts[:, None, :]
            covariances = (covariances + covariances.mT) / 2
            covariances += settings.regularisation * np.eye(model.width)
        if settings.covariance != "tied" and not active.all():
            covariances[~active] = model.covariances[~active]
        return Mixture(weights, means, covariances)


class ExpectationStep:
    """Compute the E-step for a batch of points as a flat array that can be summed across tasks.

    Points are centred on the model's origin, or on the component's own mean for sharp or
    high-dimensional components, so a large offset in the data causes no loss of precision.
    With ``centred=False`` the points are not centred.
    """

    def __init__(
        self, model: Mixture, settings: EMSettings, centred: bool = True
    ) -> None:
        k, width = model.k, model.width
        settings.check_size(k, width)
        self._covariance = settings.covariance
        self._floor = settings.floor
        self._gaussians = gaussians = GaussianComponents(model, settings.cutoff)
        unbatched = gaussians.sharp | (
            settings.covariance == "full" and width > MAX_NARROW_WIDTH
        )
        self._one_by_one = np.flatnonzero(unbatched)
        self._origin = gaussians.origin * centred
        self.centres = np.where(unbatched[:, None], model.means * centred, self._origin)
        shapes = {"full": (k, width**2), "diag": (k, width), "tied": (1, width**2)}
        self._second_shape = shapes[settings.covariance]
        self.size = 2 + k + k * width + int(np.prod(self._second_shape))

    def moments(self, sums: np.ndarray) -> Moments:
        """Unpack a flat array of sums into ``Moments`` whose sum arrays are views of the input."""
        k, width = self.centres.shape
        mass, first, second = np.split(sums[2:], [k, k + k * width])
        first = first.reshape(k, width)
        second = second.reshape(self._second_shape)
        return Moments(
            round(sums[0]), float(sums[1]), self.centres, mass, first, second
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.size)
        acc = self.moments(sums)
        sums[0] = len(points)
        for chunk in self._gaussians.chunks(points):
            terms, totals, log_totals = scale_log_terms(
                self._gaussians.log_terms(chunk), self._floor
            )
            sums[1] += log_totals.sum()
            for k in self._one_by_one:
                self._add_component(acc, chunk, terms[k] / totals, k)
                terms[k] = 0.0
            if len(self._one_by_one) < len(terms):
                self._add_together(acc, chunk, terms, totals)
        return sums

    def _add_together(
        self, acc: Moments, points: np.ndarray, terms: np.ndarray, totals: np.ndarray
    ) -> None:
        homogeneous = to_homogeneous_coordinates(points, self._origin)
        shifted = homogeneous[1:]
        if self._covariance == "tied":
            sums = terms @ (homogeneous / totals).T
            acc.second[0] += (
                (shifted * (terms.sum(axis=0) / totals)) @ shifted.T
            ).ravel()
        else:
            products = (
                shifted**2
                if self._covariance == "diag"
                else coordinate_products(shifted)
            )
            sums = terms @ (np.concatenate([homogeneous, products]) / totals).T
            acc.second[:] += sums[:, len(homogeneous) :]
        acc.mass[:] += sums[:, 0]
        acc.first[:] += sums[:, 1 : len(homogeneous)]

    def _add_component(
        self, acc: Moments, points: np.ndarray, share: np.ndarray, k: int
    ) -> None:
        mass = share.sum()
        acc.mass[k] += mass
        (indices,) = np.nonzero(share > _NEGLIGIBLE_THRESHOLD * max(mass, MIN_MASS))
        if len(indices) == 0:
            return
        sqrt_weights = np.sqrt(share[indices])
        weighted = (points[indices] - self.centres[k]) * sqrt_weights[:, None]
        acc.first[k] += sqrt_weights @ weighted
        if self._covariance == "diag":
            acc.second[k] += np.einsum("ni,ni->i", weighted, weighted)
        else:
            matrix_index = 0 if self._covariance == "tied" else k
            acc.second[matrix_index] += (weighted.T @ weighted).ravel()


class MomentAggregator:
    """Run the E-step as a DataFrame aggregation, for a single batch or streaming pass."""

    def __init__(
        self, model: Mixture, settings: EMSettings, centred: bool = True
    ) -> None:
        self._diagonal = settings.covariance == "diag"
        untied_settings = replace(
            settings, covariance="diag" if self._diagonal else "full"
        )
        self._expectation = ExpectationStep(model, untied_settings, centred)

    def aggregate(self, points: DataFrame) -> DataFrame:
        """Return one row of sums per component, shuffling only each task's partial sums."""
        expectation = self._expectation
        k, width = expectation.centres.shape

        def compute_partial_moments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_sums = (
                expectation(to_matrix(batch["features"], width)) for batch in batches
            )
            moments = expectation.moments(sum(batch_sums, np.zeros(expectation.size)))
            yield pa.record_batch(
                {
                    "component": np.arange(k, dtype=np.int32),
                    "mass": moments.mass,
                    "first": to_lists(moments.first),
                    "second": to_lists(moments.second),
                    "n_rows": np.full(k, moments.n_rows),
                    "log_likelihood": np.full(k, moments.log_likelihood),
                }
            )

        partials = points.select("features").mapInArrow(
            compute_partial_moments, _MOMENTS_SCHEMA
        )
        agg_exprs = [
            F.sum("mass").alias("mass"),
            sum_vectors("first", width).alias("first"),
            sum_vectors("second", width if self._diagonal else width**2).alias(
                "second"
            ),
            F.sum("n_rows").alias("n_rows"),
            F.sum("log_likelihood").alias("log_likelihood"),
        ]
        n_salts = points.sparkSession.sparkContext.defaultParallelism // CORES_PER_LANE
        if n_salts > 1 and not points.isStreaming:
            salted = partials.withColumn("lane", F.spark_partition_id() % n_salts)
            partials = salted.groupBy("component", "lane").agg(*agg_exprs)
        return partials.groupBy("component").agg(*agg_exprs)

    def collect(self, aggregated: DataFrame) -> Moments:
        """Collect the per-component output of ``aggregate`` to the driver as ``Moments``."""
        table = aggregated.toArrow().sort_by("component")
        if table.num_rows == 0:
            return self._expectation.moments(np.zeros(self._expectation.size))
        return Moments(
            n_rows=table["n_rows"][0].as_py(),
            log_likelihood=table["log_likelihood"][0].as_py(),
            centres=self._expectation.centres,
            mass=table["mass"].to_numpy(),
            first=to_matrix(table["first"]),
            second=to_matrix(table["second"]),
        )


def weighted_moments(
    points: DataFrame, model: Mixture, settings: EMSettings = EMSettings()
) -> DataFrame:
    """Compute one pass's sufficient statistics, uncentred so they are additive across tables.

    Each component's row holds its ``mass``, the weighted sum of points in ``first`` and the
    weighted sum of their outer products, in row-major order, in ``second``. ``n_rows`` and
    ``log_likelihood`` are repeated on every row.
    """
    return MomentAggregator(model, settings, centred=False).aggregate(points)


def em_step(
    points: DataFrame, model: Mixture, settings: EMSettings = EMSettings()
) -> Mixture:
    """Run one EM pass and return the updated model, with the covariance type in ``settings``."""
    aggregator = MomentAggregator(model, settings)
    return aggregator.collect(aggregator.aggregate(points)).update(model, settings)
