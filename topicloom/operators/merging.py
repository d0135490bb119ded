"""Merge overlapping topics and report how each merge changes the BIC.

This takes two scans regardless of the number of merges and does not shuffle the points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.scores import score_mixture
from topicloom.functions.vectors import rank_key
from topicloom.mixture import Mixture, count_parameters
from topicloom.operators.model_checks import topic_overlap
from topicloom.operators.selection import create_report_df

MIN_OVERLAP = 0.1

_MERGE_STEPS_SCHEMA = (
    "step int, component_a int, component_b int, overlap double, weight double, "
    "mean array<double>, covariance array<array<double>>, bic double, bic_change double"
)


@dataclass(frozen=True)
class MergeResult:
    """The merged model, the mapping from old to new component IDs, and one row per merge step."""

    model: Mixture
    successors: DataFrame
    steps: DataFrame


def merge_overlapping(
    points: DataFrame, model: Mixture, min_overlap: float = MIN_OVERLAP
) -> MergeResult:
    """Merge topic pairs in descending order of overlap, breaking ties by lowest component IDs.

    Each topic is merged at most once and the model is not refitted. A merge is applied and
    reported even if it increases the BIC.
    """
    pairs = _select_disjoint_pairs(topic_overlap(points, model), min_overlap)
    models = [model]
    new_indices = np.arange(model.k)
    merged_params = []
    for a, b, _ in pairs:
        target_index, removed_index = new_indices[a], new_indices[b]
        merged_model = merge_pair(models[-1], target_index, removed_index)
        models.append(merged_model)
        params = merged_model.weights, merged_model.means, merged_model.covariances
        merged_params.append([param[target_index].tolist() for param in params])
        new_indices[new_indices > removed_index] -= 1
        new_indices[b] = target_index

    merges = zip(
        pairs, merged_params, _compute_bic_history(points, models) if pairs else []
    )
    steps = [
        (step, *pair, *topic, *bic) for step, (pair, topic, bic) in enumerate(merges, 1)
    ]
    spark = points.sparkSession
    component_mapping = list(enumerate(new_indices.tolist()))
    return MergeResult(
        models[-1],
        create_report_df(
            spark, component_mapping, "old_component int, new_component int"
        ),
        create_report_df(spark, steps, _MERGE_STEPS_SCHEMA),
    )


def merge_pair(model: Mixture, a: int, b: int) -> Mixture:
    """Replace components ``a < b`` with a single moment-matched Gaussian at index ``a``."""
    weights, means, covariances = map(
        np.array, (model.weights, model.means, model.covariances)
    )
    pair = [a, b]
    total_weight = weights[pair].sum()
    relative_weights = weights[pair] / total_weight if total_weight else np.full(2, 0.5)
    mean_diff = means[a] - means[b]
    within_cov = np.tensordot(relative_weights, covariances[pair], 1)
    weights[a], means[a] = total_weight, relative_weights @ means[pair]
    covariances[a] = within_cov + relative_weights.prod() * np.outer(
        mean_diff, mean_diff
    )
    return Mixture(
        *(np.delete(param, b, axis=0) for param in (weights, means, covariances))
    )


def _select_disjoint_pairs(
    overlaps_df: DataFrame, min_overlap: float
) -> list[tuple[int, int, float]]:
    candidates_df = overlaps_df.filter(F.col("overlap") >= min_overlap)
    keyed_df = candidates_df.select(
        -rank_key("overlap", 9), "component_a", "component_b", "overlap"
    )
    pairs, paired_components = [], set()
    # Safe to collect: at most one row per topic pair, regardless of the number of points.
    for _, a, b, overlap in sorted(keyed_df.collect()):
        if paired_components.isdisjoint((a, b)):
            paired_components.update((a, b))
            pairs.append((a, b, overlap))
    return pairs


def _compute_bic_history(
    points: DataFrame, models: Sequence[Mixture]
) -> list[tuple[float, float]]:
    """Return the BIC of each model after the first, and its change from the previous model.

    Differences are summed per point because subtracting two large totals would lose precision.
    """
    scores = (
        score_mixture("features", m, ["log_likelihood"], cutoff=0.0) for m in models
    )
    scored_df = points.select(
        *(s["log_likelihood"].alias(f"model{i}") for i, s in enumerate(scores))
    )
    ll_deltas = (
        F.sum(F.col(after) - F.col(before))
        for before, after in pairwise(scored_df.columns)
    )
    n_rows, initial_ll, *ll_deltas = scored_df.agg(
        F.count("*"), F.sum("model0"), *ll_deltas
    ).first()
    if not n_rows:
        raise ValueError("merges cannot be judged without points")
    n_params = np.array([count_parameters(model.k, model.width) for model in models])
    bic_changes = np.diff(n_params) * math.log(n_rows) - 2 * np.array(ll_deltas)
    bic_history = n_params[0] * math.log(n_rows) - 2 * initial_ll + bic_changes.cumsum()
    return list(zip(bic_history.tolist(), bic_changes.tolist()))
