"""Test scoring against closed-form values and a brute-force reference for every code path."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.helpers import assert_same_rows, make_points_df
from topicloom.functions.gaussians import GaussianComponents, compute_responsibilities
from topicloom.mixture import COVARIANCE_TYPES, Mixture
from topicloom.operators import scoring
from topicloom.operators.moments import EMSettings, ExpectationStep

UNEQUAL_WEIGHT_MODEL = Mixture(
    np.array([0.9, 0.1]), np.array([[0.0], [2.0]]), np.ones((2, 1, 1))
)


def make_zero_mean_model(covariance):
    return Mixture(np.ones(1), np.zeros((1, 2)), np.array([covariance], dtype=float))


@st.composite
def models_and_points(draw):
    """Generate a model of varying dimension and covariance type, and points sampled from it.

    Some models include one distant component, with very low variance unless covariances are tied.
    """
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    k = draw(st.integers(1, 5))
    width = draw(st.sampled_from([1, 2, 8, 9, 20]))
    factors = rng.normal(size=(k, width, width))
    full_cov = factors @ factors.mT + np.eye(width)
    cov_type = draw(st.sampled_from(COVARIANCE_TYPES))
    covariances = {
        "full": full_cov,
        "diag": full_cov * np.eye(width),
        "tied": full_cov[[0] * k],
    }[cov_type]
    means = rng.normal(0, 3, (k, width))
    if draw(st.booleans()):
        means[0] += 1000
        covariances[0] *= 1 if cov_type == "tied" else 1e-4
    labels = rng.integers(k, size=200)
    noise = np.linalg.cholesky(covariances)[labels] @ rng.normal(size=(200, width, 1))
    weights = rng.dirichlet(np.full(k, 3.0))
    return bf.Model(weights, means, covariances), means[labels] + noise[..., 0]


@settings(deadline=None, derandomize=True, database=None)
@given(
    models_and_points(),
    st.sampled_from(COVARIANCE_TYPES),
    st.sampled_from([0.0, bf.DENSITY_FLOOR]),
)
def test_em_iteration_matches_brute_force(case, cov_type, floor):
    model, points = case
    posteriors, log_likelihoods = compute_responsibilities(
        GaussianComponents(Mixture(*model), 0.0).log_terms(points), floor
    )
    np.testing.assert_allclose(
        posteriors.T, bf.posteriors(points, model, floor)[0], atol=1e-8
    )

    em_settings = EMSettings(cov_type, floor=floor)
    e_step = ExpectationStep(Mixture(*model), em_settings)
    updated = e_step.moments(e_step(points[:70]) + e_step(points[70:])).update(
        Mixture(*model), em_settings
    )
    expected_model, expected_log_likelihood = bf.run_em_iteration(
        points, model, cov_type, floor
    )
    assert log_likelihoods.sum() == pytest.approx(expected_log_likelihood)
    for actual, expected in zip(
        (updated.weights, updated.means, updated.covariances), expected_model
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-8)


@pytest.mark.parametrize(
    ("covariance", "point", "expected"),
    [
        ([[1, 0], [0, 1]], [3, 4], (2, 25.0, -14.337877)),
        ([[2, 1], [1, 2]], [1, 1], (2, 0.666667, -2.720517)),
        ([[0, 0], [0, 4]], [5, 2], (1, 1.0, -3.031024)),
    ],
)
def test_log_density_matches_closed_form(spark, covariance, point, expected):
    scored_df = scoring.log_density(
        make_points_df(spark, [point]), make_zero_mean_model(covariance)
    )
    assert_same_rows(
        scored_df.select("kept_rank", "distance_sq", "log_density"), [expected], 1e-6
    )


def test_hard_assign_handles_weights_ties_and_underflow(spark):
    points_df = make_points_df(spark, [[1.2], [1.0], [100.0]])
    by_density_df = scoring.hard_assign(points_df, UNEQUAL_WEIGHT_MODEL).select(
        "id", "component", "density"
    )
    assert_same_rows(
        by_density_df, [(0, 1, 0.289692), (1, 0, 0.241971), (2, 1, 0.0)], 1e-5, 0.0
    )
    by_posterior_df = scoring.hard_assign(
        points_df, UNEQUAL_WEIGHT_MODEL, by="posterior"
    ).drop("features")
    assert_same_rows(
        by_posterior_df, [(0, 0, 0.857811), (1, 0, 0.9), (2, 1, 1.0)], 1e-6
    )


def test_density_floor_gives_outlier_uniform_responsibilities(spark):
    responsibilities_df = scoring.responsibilities(
        make_points_df(spark, [[1000.0]]), UNEQUAL_WEIGHT_MODEL
    )
    assert_same_rows(
        responsibilities_df.drop("id", "features"),
        [(0, 0.0, 0.5), (1, 1.0, 0.5)],
        absolute=0.0,
    )


def test_zero_weight_component_is_never_assigned(spark):
    model = Mixture(
        np.array([1.0, 0.0]),
        UNEQUAL_WEIGHT_MODEL.means,
        UNEQUAL_WEIGHT_MODEL.covariances,
    )
    assigned_df = scoring.hard_assign(
        make_points_df(spark, [[1e4]]), model, by="posterior"
    )
    assert_same_rows(assigned_df.select("component", "posterior"), [(0, 1.0)])


@pytest.mark.parametrize("vector", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_rejects_invalid_vectors(spark, vector):
    points_df = spark.createDataFrame([(vector,)], "features array<double>")
    with pytest.raises(PythonException, match="vectors"):
        scoring.add_soft_scores(points_df, make_zero_mean_model(np.eye(2))).collect()


def test_posteriors_match_mllib(spark):
    rng = np.random.default_rng(1)
    points_df = make_points_df(
        spark, rng.normal(size=(200, 2)) + rng.choice([0, 3], (200, 1))
    )
    vectors_df = points_df.withColumn("features", array_to_vector(F.col("features")))
    mllib_model = GaussianMixture(k=2, maxIter=3, seed=1).fit(vectors_df)
    means, covariances = zip(
        *((g.mean.toArray(), g.cov.toArray()) for g in mllib_model.gaussians)
    )
    model = Mixture(
        np.array(mllib_model.weights), np.array(means), np.array(covariances)
    )
    assert_same_rows(
        scoring.score_with_model(points_df, model, "posteriors").drop("features"),
        mllib_model.transform(vectors_df).select(
            "id", vector_to_array(F.col("probability"))
        ),
    )
