"""Test EM, initialisation and model selection on synthetic data with known results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.helpers import assert_same_rows, make_points_df, collect_rows
from topicloom.mixture import Mixture, count_parameters
from topicloom.operators import (
    blocks,
    grouped_em,
    moments,
    sampling,
    seeding,
    selection,
    vectors,
)
from topicloom.operators.em import FitState, fit_mixture, fit_mixtures
from topicloom.operators.moments import (
    FIXED_PASS_SETTINGS,
    FLOORED_SETTINGS,
    EMSettings,
    em_step,
)

CORNERS = np.array([[-1.0, -1], [-1, 1], [1, -1], [1, 1]])
SQUARES = np.vstack([CORNERS, CORNERS + 100])
CENTRES = np.array([[0.0, 0], [100, 100]])
UNREGULARISED_SETTINGS = EMSettings(regularisation=0.0)


@pytest.fixture(scope="module")
def planted():
    """Generate three Gaussian clusters with correlated features and weights 0.5, 0.3 and 0.2."""
    rng = np.random.default_rng(3)
    cluster_specs = [(1500, [0, 0], 0.8), (900, [20, 5], -0.6), (600, [5, 25], 0.3)]
    return np.vstack(
        [
            rng.normal(size=(n, 2)) @ [[1, shear], [0, 1]] + mean
            for n, mean, shear in cluster_specs
        ]
    )


def test_two_square_clusters_converge_in_three_iterations(spark):
    fit = fit_mixture(
        make_points_df(spark, SQUARES),
        Mixture.from_means(CENTRES),
        UNREGULARISED_SETTINGS,
    )
    assert fit.converged
    assert fit.log_likelihoods == pytest.approx([-39.468874, -28.248194, -28.248194])
    np.testing.assert_allclose(fit.model.covariances, [np.eye(2)] * 2, atol=1e-9)
    bic = count_parameters(2, 2) * math.log(8) - 2 * fit.log_likelihoods[-1]
    assert bic == pytest.approx(79.370245)


def test_density_floor_collapses_components_initialised_far_from_data(spark):
    initial_model = Mixture.from_means([[-1000, -1000], [1000, 1000]])
    fit = fit_mixture(
        make_points_df(spark, SQUARES),
        initial_model,
        replace(FLOORED_SETTINGS, max_passes=1),
    )
    assert fit.log_likelihoods == pytest.approx([-121.993904])
    np.testing.assert_allclose(fit.model.means, [[50, 50]] * 2)
    np.testing.assert_allclose(
        fit.model.covariances, [[[2501, 2500], [2500, 2501]]] * 2
    )


@pytest.mark.parametrize("offsets", [[[1e9], [1e9]], [[0], [1e9]]])
def test_em_step_is_numerically_stable_with_large_offsets(spark, offsets):
    points_df = make_points_df(spark, SQUARES + np.repeat(offsets, 4, axis=0))
    model = em_step(
        points_df, Mixture.from_means(CENTRES + offsets), UNREGULARISED_SETTINGS
    )
    np.testing.assert_allclose(model.covariances, [np.eye(2)] * 2, atol=1e-9)


def test_empty_component_keeps_parameters_and_empty_input_is_noop(spark):
    initial_model = Mixture.from_means(CENTRES * 10)
    points_df = make_points_df(spark, CORNERS)
    model = em_step(points_df, initial_model)
    assert model.weights.tolist() == [1.0, 0.0]
    assert (model.means[1] == 1000).all() and (
        model.covariances[1] == 10 * np.eye(2)
    ).all()
    assert em_step(points_df.limit(0), initial_model) is initial_model
    assert fit_mixture(points_df.limit(0), initial_model).model is initial_model


def test_executor_side_merge_and_split_scans_match_reference_fit(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "SCAN_BYTES", 1)
    initial_models = [
        bf.make_spherical_model(planted[::1000]),
        bf.make_spherical_model(planted[::1500]),
    ]
    fits = [
        FitState(Mixture(*model), replace(FIXED_PASS_SETTINGS, max_passes=2))
        for model in initial_models
    ]
    fit_mixtures(make_points_df(spark, planted).repartition(11), fits)
    for fit, initial_model in zip(fits, initial_models):
        history, trace = bf.fit(planted, initial_model, passes=2)
        assert fit.log_likelihoods == pytest.approx(trace, rel=1e-12)
        np.testing.assert_allclose(
            fit.model.covariances, history[-1].covariances, rtol=1e-9
        )


def test_multi_lane_aggregation_matches_reference_em_step(spark, planted, monkeypatch):
    monkeypatch.setattr(moments, "CORES_PER_LANE", 1)
    initial_model = bf.make_spherical_model(planted[::1000])
    model = em_step(
        make_points_df(spark, planted).repartition(7), Mixture(*initial_model)
    )
    np.testing.assert_allclose(
        model.covariances, bf.run_em_iteration(planted, initial_model)[0].covariances
    )


def test_fit_tolerates_cache_eviction(spark, planted):
    initial_model = bf.make_spherical_model(planted[::1000])
    fit = FitState(Mixture(*initial_model), replace(FIXED_PASS_SETTINGS, max_passes=3))
    fit_mixtures(
        make_points_df(spark, planted), [fit], lambda _: spark.catalog.clearCache()
    )
    assert fit.log_likelihoods == pytest.approx(
        bf.fit(planted, initial_model, 3, tolerance=0)[1]
    )


def test_fit_per_group_matches_reference_for_multi_task_and_small_groups(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(grouped_em, "GROUPS_PER_BATCH", 2)
    names = np.array(["hot", None, "warm", "rare"])
    groups = np.random.default_rng(0).choice(
        names, len(planted), p=[0.5, 0.25, 0.24, 0.01]
    )
    initial_model = bf.make_spherical_model(planted[::1200])
    expected = []
    for name in names:
        history, trace = bf.fit(planted[groups == name], initial_model, passes=4)
        expected += [
            (name, k, len(trace), *row) for k, row in enumerate(zip(*history[-1]))
        ]
    points_df = make_points_df(spark, planted, desk=groups)
    settings = EMSettings(max_passes=4)
    fitted_df = grouped_em.fit_per_group(
        points_df, "desk", Mixture(*initial_model), settings, task_cells=200
    )
    columns = ["desk", "component", "passes", "weight", "mean", "covariance"]
    assert_same_rows(fitted_df.select(*columns), expected)


def test_bic_recovers_true_clusters(spark, planted):
    result = selection.select_k_bic(
        make_points_df(spark, planted), range(1, 7), ids=["id"]
    )
    assert result.chosen == 3
    np.testing.assert_allclose(
        sorted(result.models[3].weights), [0.2, 0.3, 0.5], atol=0.005
    )


def test_tiny_densities_do_not_collapse_high_dimensional_components(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(900, 64)))
    initial_model = seeding.init_kmeans(points_df, 3, ["id"])
    fit = fit_mixture(
        points_df, initial_model, replace(UNREGULARISED_SETTINGS, max_passes=4)
    )
    assert (np.diff(fit.log_likelihoods) >= 0).all()
    assert (
        bf.distance_matrix(fit.model.means, fit.model.means)[
            np.triu_indices(3, 1)
        ].min()
        > 0.5
    )


def test_holdout_scores_are_null_for_an_empty_set(spark):
    initial_models = {"squares": Mixture.from_means(CENTRES)}
    report_df = selection.holdout_likelihood(
        make_points_df(spark, SQUARES), F.col("id") < 0, initial_models
    )
    assert_same_rows(report_df, [("squares", 0, 8, None, -39.468874 / 8)])


def test_sampling_is_independent_of_row_order_and_partitioning(spark, planted):
    points_df = make_points_df(spark, planted)
    sample = collect_rows(seeding.sample_random_groups(points_df, 5, 4, ["id"]))
    assert_same_rows(
        seeding.sample_random_groups(points_df.repartition(7), 5, 4, ["id"]), sample
    )
    assert sorted(
        collect_rows(seeding.sample_random_groups(points_df, 5, 4, ["id"], seed=1))
    ) != sorted(sample)
    with pytest.raises(ValueError, match="need 3010 rows"):
        seeding.sample_random_groups(points_df, 301, 10, ["id"])


@pytest.mark.parametrize(
    ("n_rows", "least", "most"),
    [(900, 900, 900), (20_000, 5000, 6000), (200_000, 19_000, 21_000)],
)
def test_sample_fraction_takes_ten_percent_with_minimum_size(
    spark, n_rows, least, most
):
    assert (
        least <= sampling.sample_fraction(spark.range(n_rows), ["id"]).count() <= most
    )


def test_group_mean_and_population_variance(spark):
    points_df = make_points_df(spark, [[0, 0], [2, 4]])
    assert_same_rows(vectors.vector_mean(points_df), [([1.0, 2.0],)])
    assert_same_rows(vectors.vector_variance(points_df), [([1.0, 4.0],)])


@pytest.mark.parametrize(
    "options", [{"covariance": "oval"}, {"max_passes": -1}, {"floor": math.nan}]
)
def test_invalid_settings_raise_value_error(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        EMSettings(**options)
