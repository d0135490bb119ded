"""Gaussian mixture model parameters, validation, and conversion to and from tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from topicloom.functions.arrays import to_lists, to_matrix

MODEL_SCHEMA = (
    "component int, weight double, mean array<double>, covariance array<array<double>>"
)
MODEL_COLUMNS = ("component", "weight", "mean", "covariance")
COVARIANCE_TYPES = ("full", "diag", "tied")

# Models are sent to every task, so their size is capped. A fit can override the byte limit.
MAX_COMPONENTS = 4096
MAX_MODEL_BYTES = 2**30

INITIAL_VARIANCE = 10.0


def check_model_size(
    k: int, width: int, covariance: str = "full", max_bytes: int = MAX_MODEL_BYTES
) -> None:
    """Raise unless a model of ``k`` components and ``width`` dimensions can be sent to tasks."""
    if not 1 <= k <= MAX_COMPONENTS:
        raise ValueError(f"a model needs 1 to {MAX_COMPONENTS} components, not {k}")
    covariance_rows = {"full": k * width, "diag": k, "tied": width}[covariance]
    if not 0 < (size_bytes := 8 * width * (k + covariance_rows)) <= max_bytes:
        raise ValueError(
            f"{k} {covariance} covariances of width {width} take {size_bytes} bytes; "
            f"the model size is limited to {max_bytes}"
        )


def count_parameters(
    k: int | Column, width: int, covariance: str = "full"
) -> int | Column:
    """Return the number of free parameters in a mixture's weights, means and covariances."""
    n_triangular = width * (width + 1) // 2
    n_cov_params = {"full": k * n_triangular, "diag": k * width, "tied": n_triangular}[
        covariance
    ]
    return (k - 1) + k * width + n_cov_params


@dataclass(frozen=True, eq=False)
class Mixture:
    """A mixture of ``k`` Gaussians in ``width`` dimensions. A component's index is its topic ID.

    ``spreads`` stores the covariances in compact form: a stack of ``k`` matrices (full), a stack
    of one matrix shared by all components (tied), or ``k`` rows of variances (diagonal).
    """

    weights: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def __post_init__(self) -> None:
        k, width = self.means.shape
        check_model_size(k, width, "diag")
        valid_shapes = (k, width, width), (1, width, width), (k, width)
        if self.weights.shape != (k,) or self.spreads.shape not in valid_shapes:
            raise ValueError(
                "weights, means and covariances disagree in count or width"
            )
        if not all(
            np.isfinite(v).all() for v in (self.weights, self.means, self.spreads)
        ):
            raise ValueError("a model must hold finite numbers only")
        if self.weights.min() < 0 or abs(self.weights.sum() - 1) > 1e-6:
            raise ValueError("weights must not be negative and must sum to 1")

    @property
    def k(self) -> int:
        return self.means.shape[0]

    @property
    def width(self) -> int:
        return self.means.shape[1]

    @property
    def covariances(self) -> np.ndarray:
        """One covariance matrix per component, rebuilt on every access for diagonal models."""
        if self.spreads.ndim == 2:
            return self.spreads[:, :, None] * np.eye(self.width)
        return np.broadcast_to(self.spreads, (self.k, self.width, self.width))

    @property
    def variances(self) -> np.ndarray:
        """The diagonal of each component's covariance."""
        return (
            self.spreads
            if self.spreads.ndim == 2
            else self.covariances.diagonal(0, 1, 2)
        )

    @classmethod
    def from_means(
        cls, means: np.ndarray, variances: float | np.ndarray = INITIAL_VARIANCE
    ) -> Mixture:
        """Create a mixture with the given means, uniform weights and diagonal covariances.

        ``variances`` is a scalar, one value per dimension, or one per component and dimension.
        """
        means = np.asarray(means, dtype=float)
        return cls(
            np.ones(len(means)) / len(means), means, np.ones_like(means) * variances
        )

    @classmethod
    def from_table(cls, table: DataFrame, lenient: bool = False) -> Mixture:
        """Load and validate a model table. Weights default to uniform if they are all null.

        If ``lenient``, only the upper triangle of each covariance is read, and negative eigenvalues
        are allowed, since rounding a singular matrix can cause them. Scoring ignores those
        directions.
        """
        components_df = table.select(*MODEL_COLUMNS).limit(MAX_COMPONENTS + 1)
        return cls.from_arrow(components_df.toArrow(), lenient)

    @classmethod
    def from_arrow(cls, table: pa.Table, lenient: bool = False) -> Mixture:
        """Load and validate a model from an Arrow table. See ``from_table`` for details."""
        table = table.sort_by("component")
        k = table.num_rows
        if k == 0 or table["component"].to_pylist() != list(range(k)):
            raise ValueError(
                "a model's components must be numbered from 0 without gaps or repeats"
            )
        means = to_matrix(table["mean"])
        width = means.shape[1]
        if set(pc.list_value_length(table["covariance"]).to_pylist()) != {width}:
            raise ValueError(f"every covariance must be {width} by {width}")
        covariance_rows = to_matrix(pc.list_flatten(table["covariance"]), width)
        is_unweighted = table["weight"].null_count == k
        weights = np.full(k, 1 / k) if is_unweighted else table["weight"].to_numpy()
        covariances = covariance_rows.reshape(k, width, width)
        if lenient:
            return cls(
                weights,
                means,
                _collapse_tied_covariances(
                    np.triu(covariances) + np.triu(covariances, 1).mT
                ),
            )
        model = cls(weights, means, _collapse_tied_covariances(covariances))
        _validate_covariances(model.spreads)
        return model

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table in ``MODEL_SCHEMA`` with one row per component."""
        component_ids = np.arange(self.k, dtype=np.int32)
        columns = [
            component_ids,
            self.weights,
            to_lists(self.means),
            to_lists(self.covariances),
        ]
        return pa.table(columns, names=MODEL_COLUMNS)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame in ``MODEL_SCHEMA`` with one row per component."""
        return spark.createDataFrame(self.to_arrow())

    def separation(self) -> float:
        """Return the ratio of between-component variance to total variance."""
        between = self.weights @ ((self.means - self.weights @ self.means) ** 2).sum(
            axis=1
        )
        within = self.weights @ self.variances.sum(axis=1)
        return float(between / (between + within))

    def diagonal(self) -> Mixture:
        """Return the model with all off-diagonal covariance entries set to 0."""
        return Mixture(self.weights, self.means, self.variances)


def _collapse_tied_covariances(covariances: np.ndarray) -> np.ndarray:
    variances = covariances.diagonal(0, 1, 2)
    if np.count_nonzero(covariances) == np.count_nonzero(variances):
        return variances.copy()
    return (
        covariances[:1].copy() if (covariances == covariances[0]).all() else covariances
    )


def _validate_covariances(compact_covs: np.ndarray) -> None:
    covariances = (
        compact_covs if compact_covs.ndim == 3 else compact_covs.reshape(-1, 1, 1)
    )
    scale = np.abs(covariances).max(axis=(1, 2), keepdims=True)
    tolerance = 1e-9 * np.where(scale > 0, scale, 1.0)
    if (np.abs(covariances - covariances.mT) > tolerance).any():
        raise ValueError("covariances must be symmetric")
    try:
        np.linalg.cholesky(covariances + tolerance * np.eye(covariances.shape[1]))
    except np.linalg.LinAlgError as error:
        raise ValueError("covariances must be positive semi-definite") from error


def models_from_table(table: DataFrame, key: str) -> dict[object, Mixture]:
    """Load and validate one model for each distinct value of the ``key`` column."""
    max_rows = 4 * MAX_COMPONENTS
    rows = table.select(key, *MODEL_COLUMNS).limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        raise ValueError(f"more than {max_rows} components cannot be loaded together")
    names = sorted(rows[key].unique().to_pylist())
    return {
        name: Mixture.from_arrow(rows.filter(pc.field(key) == name)) for name in names
    }
