"""Naive single-machine reference implementations that share no code with the library."""

import json
import math
import re
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

DENSITY_FLOOR = 2.0**-23
EIGENVALUE_CUTOFF = 1e6 * 2.0**-52
_DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class Model(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def make_spherical_model(means, variance=10.0):
    k, dim = means.shape
    return Model(np.full(k, 1 / k), means, np.array([variance * np.eye(dim)] * k))


def distances_and_log_densities(points, model, cutoff=0.0):
    distances, constants = [], []
    for mean, covariance in zip(model.means, model.covariances):
        eigvals, eigvecs = np.linalg.eigh(covariance)
        mask = eigvals > cutoff * eigvals.max()
        distances.append(
            (((points - mean) @ eigvecs[:, mask]) ** 2) @ (1 / eigvals[mask])
        )
        constants.append(
            len(mean) * math.log(2 * math.pi) + np.log(eigvals[mask]).sum()
        )
    distances = np.array(distances).T
    return distances, -0.5 * (distances + constants)


def log_densities(points, model, cutoff=0.0):
    return distances_and_log_densities(points, model, cutoff)[1]


def posteriors(points, model, floor=0.0, cutoff=0.0):
    """Return the responsibilities (one row per point) and the per-point log-likelihoods."""
    with np.errstate(divide="ignore"):
        log_joint = log_densities(points, model, cutoff) + np.log(model.weights)
    if floor:
        log_joint = np.logaddexp(log_joint, math.log(floor))
    row_max = log_joint.max(axis=1)
    log_likelihoods = row_max + np.log(np.exp(log_joint - row_max[:, None]).sum(axis=1))
    return np.exp(log_joint - log_likelihoods[:, None]), log_likelihoods


def log_likelihood(points, model):
    return posteriors(points, model)[1].sum()


def run_em_iteration(points, model, kind="full", floor=0.0, ridge=1e-6, cutoff=0.0):
    responsibilities, log_likelihoods = posteriors(points, model, floor, cutoff)
    counts = responsibilities.sum(axis=0)
    identity = np.eye(points.shape[1])
    means = model.means.copy()
    covariances = model.covariances.copy()
    pooled = ridge * identity
    for k in np.flatnonzero(counts >= 1e-9):
        point_weights = np.where(
            responsibilities[:, k] > 1e-200, responsibilities[:, k], 0.0
        )
        means[k] = point_weights @ points / counts[k]
        scatter = (points - means[k]).T @ ((points - means[k]) * point_weights[:, None])
        pooled = pooled + scatter / len(points)
        covariances[k] = (
            scatter / counts[k] * (identity if kind == "diag" else 1) + ridge * identity
        )
    if kind == "tied":
        covariances[:] = pooled
    return Model(counts / len(points), means, covariances), log_likelihoods.sum()


def fit(points, model, passes=10, tolerance=0.5, **options):
    """Run EM and return all models, including the initial one, and each iteration's log-likelihood."""
    models, trace = [model], []
    while len(trace) < passes and not (
        len(trace) > 1 and abs(trace[-1] - trace[-2]) < tolerance
    ):
        model, total_log_likelihood = run_em_iteration(points, model, **options)
        models.append(model)
        trace.append(total_log_likelihood)
    return models, trace


def fit_single_gaussian(points):
    return run_em_iteration(points, make_spherical_model(points[:1]))[0]


def flatten_model(model):
    """Return (weight, mean_x, mean_y, cov_xx, cov_xy, cov_yy) for each component of a 2-D model."""
    return [(w, *m, c[0, 0], c[0, 1], c[1, 1]) for w, m, c in zip(*model)]


def distance_matrix(queries, points):
    squared = (
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ points.T
        + (points**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared, 0))


def nearest_neighbour_indices(points, k):
    """Return the indices of each point's k nearest other points, breaking ties by lowest index."""
    distances = distance_matrix(points, points).round(6)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]


def neighbour_preservation(vectors, positions, k=10):
    pairs = zip(
        nearest_neighbour_indices(vectors, k), nearest_neighbour_indices(positions, k)
    )
    return np.mean([len(set(a) & set(b)) / len(a) for a, b in pairs])


def pca_projection(points):
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def parse_line(line, dim):
    """Parse a line into ``(word, values)``, or return None if it is malformed."""
    word, *fields = line.split(",")
    if word and len(fields) == dim and all(map(_DECIMAL_PATTERN.fullmatch, fields)):
        values = list(map(float, fields))
        return (word, values) if all(map(math.isfinite, values)) else None
    return None


def tokenize(text):
    return [
        "".join(run)
        for is_alpha, run in groupby((text or "").lower(), str.isalpha)
        if is_alpha
    ]


def all_finite(values):
    return bool(values) and all(v is not None and math.isfinite(v) for v in values)


class VectorRows:
    """Valid rows, with their vectors stacked in ``matrix``. Index by name to get a column."""

    def __init__(self, rows, get_vector):
        self.rows = rows
        self.matrix = np.array([get_vector(row) for row in rows])

    def __getitem__(self, column):
        return [row[column] for row in self.rows]

    def current(self, load_id_col):
        """Return the latest vector for each non-empty word."""
        sort_keys = sorted(
            zip(self["exported_at"], self[load_id_col], range(len(self.rows)))
        )
        return {
            self.rows[i]["word"]: self.matrix[i]
            for *_, i in sort_keys
            if self.rows[i]["word"]
        }


class LocalTables:
    def __init__(self, data_dir):
        self._data_dir = data_dir

    def rows(self, name, **options):
        return pq.read_table(f"{self._data_dir}/{name}.parquet", **options).to_pylist()

    def model(self, name):
        return to_model(self.rows("mixtures", filters=[("model_name", "=", name)]))

    @cached_property
    def start(self):
        means = dict(
            json.loads(row["line"]).popitem() for row in self.rows("centre_lines")
        )
        return make_spherical_model(np.array([means[f"mean_{k}"] for k in range(41)]))

    @cached_property
    def points(self):
        rows = [
            row for row in self.rows("map_points") if all_finite([row["x"], row["y"]])
        ]
        return VectorRows(rows, lambda row: [row["x"], row["y"]])

    @cached_property
    def vectors(self):
        rows = [row for row in self.rows("word_vectors") if all_finite(row["features"])]
        return VectorRows(
            [row for row in rows if len(row["features"]) == 100],
            lambda r: r["features"],
        )

    @cached_property
    def layout(self):
        return self._good_lines("layout_lines", 2)

    @cached_property
    def wide_lines(self):
        return self._good_lines("vector_lines", 100)

    @cached_property
    def stories(self):
        """The tokens of each story's latest scrape, keyed by story ID."""
        scrapes = sorted(self.rows("stories"), key=lambda row: row["scraped_at"])
        return {row["story_id"]: tokenize(row["text"]) for row in scrapes}

    def _good_lines(self, name, dim):
        parsed_rows = [(row, parse_line(row["line"], dim)) for row in self.rows(name)]
        rows = [
            {**row, "word": parsed[0], "values": parsed[1]}
            for row, parsed in parsed_rows
            if parsed
        ]
        return VectorRows(rows, lambda row: row["values"])


def to_model(records):
    records = sorted(records, key=lambda record: record["component"])
    return Model(
        *(
            np.array([r[key] for r in records])
            for key in ("weight", "mean", "covariance")
        )
    )
