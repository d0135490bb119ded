"""Initialise a mixture from given means, k-means, random groups or existing labels."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_matrix
from topicloom.mixture import MAX_COMPONENTS, INITIAL_VARIANCE, Mixture
from topicloom.operators.kmeans import ClusterStats, fit_kmeans_on_sample
from topicloom.operators.sampling import DEFAULT_SEED, draw, sample_points
from topicloom.operators.vectors import diagonal_gaussians

# Keeps an initial covariance invertible when it is estimated from identical points.
_MIN_VARIANCE = 1e-6


def collect_means(means_df: DataFrame, k: int, width: int) -> np.ndarray:
    """Collect each ``mean`` in ``component`` order, validating their count and dimension."""
    table = (
        means_df.select("component", "mean").limit(k + 1).toArrow().sort_by("component")
    )
    if table["component"].to_pylist() != list(range(k)):
        raise ValueError(
            f"expected one starting mean for each component from 0 to {k - 1}"
        )
    return to_matrix(table["mean"], width)


def init_from_means(
    means_df: DataFrame, k: int, width: int, variance: float = INITIAL_VARIANCE
) -> Mixture:
    """Initialise equally weighted, spherical Gaussians from a DataFrame of means."""
    return Mixture.from_means(collect_means(means_df, k, width), variance)


def init_from_clusters(clusters: ClusterStats) -> Mixture:
    """Initialise one Gaussian per cluster from its mean, variances and share of the points.

    Each cluster is smoothed with one pseudo-observation of pooled variance, so that no component
    starts with zero variance or zero weight.
    """
    sizes = clusters.n_rows + 1
    pooled_variance = clusters.scatter.sum(axis=0) / clusters.n_rows.sum()
    variances = (clusters.scatter + pooled_variance) / sizes[:, None] + _MIN_VARIANCE
    return replace(
        Mixture.from_means(clusters.means, variances), weights=sizes / sizes.sum()
    )


def init_kmeans(
    points: DataFrame, k: int, ids: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> Mixture:
    """Initialise from k-means on a sample of the points. Suitable for data of any scale."""
    return init_from_clusters(fit_kmeans_on_sample(points, [k], ids, seed)[0])


def sample_random_groups(
    points: DataFrame,
    k: int,
    group_size: int = 10,
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample ``k * group_size`` rows and assign them round-robin to ``k`` ``component`` groups."""
    n_rows = points.count() if n_rows is None else n_rows
    if n_rows < k * group_size:
        raise ValueError(
            f"{k} groups of {group_size} need {k * group_size} rows, not {n_rows}"
        )
    sample = sample_points(points, k * group_size, ids, seed, n_rows)
    # The unpartitioned window is safe: the sample size does not depend on the input size.
    position = F.row_number().over(Window.orderBy("_lot")) - 1
    assigned = sample.withColumn("_lot", draw(ids, seed)).withColumn(
        "component", position % k
    )
    return assigned.drop("_lot")


def init_random_groups(
    points: DataFrame,
    k: int,
    group_size: int = 10,
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> Mixture:
    """Initialise equally weighted Gaussians from the means and variances of random groups.

    Groups come from ``sample_random_groups``. All components start near the global mean, so the
    fit converges more slowly than with k-means initialisation.
    """
    groups = sample_random_groups(
        points.select(*ids, "features"), k, group_size, ids, seed, n_rows
    )
    features = to_matrix(groups.toArrow().sort_by("component")["features"])
    features = features.reshape(k, group_size, -1)
    variances = np.maximum(features.var(axis=1), _MIN_VARIANCE)
    return Mixture.from_means(features.mean(axis=1), variances)


def init_from_labels(points: DataFrame, label: str) -> tuple[list, Mixture]:
    """Return the sorted non-null labels and equally weighted Gaussians centred on their means.

    All components use the variances of the whole dataset, including unlabelled rows.
    """
    groups = (
        diagonal_gaussians(points, [label])
        .limit(MAX_COMPONENTS + 2)
        .toArrow()
        .sort_by(label)
    )
    labels = groups[label].drop_null().to_pylist()
    if not labels:
        raise ValueError(f"no row has a {label} to start from")
    weights = groups["n_rows"].to_numpy() / groups["n_rows"].to_numpy().sum()
    means = to_matrix(groups["mean"])
    variances = weights @ (
        to_matrix(groups["variance"]) + (means - weights @ means) ** 2
    )
    return labels, Mixture.from_means(means[: len(labels)], variances + _MIN_VARIANCE)
