"""Fit mixtures by expectation-maximisation (Dempster, Laird and Rubin, 1977).

Each pass scans the cached points once without shuffling them. Every pass reads from the same
cache, so the query plan does not grow across iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.functions.gaussians import GaussianComponents, scale_log_terms
from topicloom.functions.tiles import TileMoments
from topicloom.mixture import Mixture
from topicloom.operators.blocks import PointBlocks, point_blocks
from topicloom.operators.moments import EMSettings, ExpectationStep, Moments

_MIN_TILED_TOPICS = 500
_MAX_TILED_WIDTH = 3
_FITS_PER_SCAN = 128


@dataclass
class FitState:
    """The training state of a mixture: its current model and per-pass metrics.

    ``log_likelihoods`` are recorded before each pass's update and ``largest_weights`` after it.
    """

    model: Mixture
    settings: EMSettings = EMSettings()
    n_rows: int = 0
    log_likelihoods: list[float] = field(default_factory=list)
    largest_weights: list[float] = field(default_factory=list)

    @property
    def passes(self) -> int:
        return len(self.log_likelihoods)

    @property
    def converged(self) -> bool:
        if self.passes < 2:
            return False
        tolerance = (
            self.settings.tolerance + self.settings.tolerance_per_row * self.n_rows
        )
        return abs(self.log_likelihoods[-1] - self.log_likelihoods[-2]) < tolerance

    @property
    def finished(self) -> bool:
        return self.converged or self.passes >= self.settings.max_passes

    def advance(self, moments: Moments) -> None:
        """Update the model from the moments of one pass."""
        self.model = moments.update(self.model, self.settings)
        self.n_rows = moments.n_rows
        self.log_likelihoods.append(moments.log_likelihood)
        self.largest_weights.append(float(self.model.weights.max()))

    def trace(self) -> pa.Table:
        """One row per pass: ``iteration`` from 0, ``log_likelihood`` and ``largest_weight``."""
        columns = {
            "iteration": np.arange(self.passes, dtype=np.int32),
            "log_likelihood": np.array(self.log_likelihoods),
            "largest_weight": np.array(self.largest_weights),
        }
        return pa.table(columns)


def run_fits(
    blocks: PointBlocks,
    fits: Sequence[FitState],
    *,
    grouped: bool = False,
    after_pass: Callable[[FitState], None] | None = None,
) -> None:
    """Run EM until every fit has finished, sharing each scan among the active fits.

    If ``grouped``, the fit at index i is trained only on the points in group i.
    """
    while active_indices := [
        index for index, fit in enumerate(fits) if not fit.finished
    ]:
        steps = [
            ExpectationStep(fits[i].model, fits[i].settings) for i in active_indices
        ]
        totals = blocks.sum(steps, active_indices if grouped else None)
        for index, step, sums in zip(active_indices, steps, totals):
            fits[index].advance(step.moments(sums))
            if after_pass:
                after_pass(fits[index])


def should_use_tiles(fits: Sequence[FitState]) -> bool:
    """Return whether the fits benefit from tiling.

    This requires low-dimensional data, many components in total, full covariances and no floor.
    """
    is_supported = all(
        fit.settings.covariance == "full" and not fit.settings.floor for fit in fits
    )
    has_enough_topics = sum(fit.model.k for fit in fits) >= _MIN_TILED_TOPICS
    return (
        is_supported and has_enough_topics and fits[0].model.width <= _MAX_TILED_WIDTH
    )


def run_fits_on_tiles(tiles: PointBlocks, fits: Sequence[FitState]) -> list[float]:
    """As ``run_fits`` and then ``final_log_likelihoods``, for fits that ``suit_tiles``."""

    def iter_moments(selected_fits: Sequence[FitState]) -> Iterator[Moments]:
        for offset in range(0, len(selected_fits), _FITS_PER_SCAN):
            batch = selected_fits[offset : offset + _FITS_PER_SCAN]
            mixtures = [
                GaussianComponents(fit.model, fit.settings.cutoff) for fit in batch
            ]
            step = TileMoments(mixtures, [fit.model.means for fit in batch])
            yield from (Moments(*sums) for sums in step.per_mixture(*tiles.sum([step])))

    while active_fits := [fit for fit in fits if not fit.finished]:
        for fit, moments in zip(active_fits, iter_moments(active_fits)):
            fit.advance(moments)
    return [moments.log_likelihood for moments in iter_moments(fits)]


def fit_mixtures(
    points: DataFrame,
    fits: Sequence[FitState],
    after_pass: Callable[[FitState], None] | None = None,
) -> None:
    """Run several fits, new or resumed, on the same points."""
    with point_blocks(points, fits[0].model.width) as blocks:
        run_fits(blocks, fits, after_pass=after_pass)


def fit_mixture(
    points: DataFrame, start: Mixture, settings: EMSettings = EMSettings()
) -> FitState:
    """Fit one mixture to the ``features`` of all points; see ``seeding`` for initial models."""
    fit = FitState(start, settings)
    fit_mixtures(points, [fit])
    return fit


class _LogLikelihood:
    size = 1

    def __init__(self, fit: FitState) -> None:
        self._gaussians = GaussianComponents(fit.model, fit.settings.cutoff)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        log_terms = map(self._gaussians.log_terms, self._gaussians.chunks(points))
        return np.array([sum(scale_log_terms(chunk)[2].sum() for chunk in log_terms)])


def compute_final_log_likelihoods(
    blocks: PointBlocks, fits: Sequence[FitState]
) -> list[float]:
    """Return each model's log-likelihood after its last update, with no floor applied."""
    return [
        float(total[0]) for total in blocks.sum([_LogLikelihood(fit) for fit in fits])
    ]
