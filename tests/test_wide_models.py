"""Test models at sentence-embedding dimensions, and the model size limit."""

import numpy as np
import pytest

from tests import brute_force as bf
from tests.helpers import make_points_df, collect_rows
from topicloom.functions.gaussians import GaussianComponents, compute_responsibilities
from topicloom.jobs.word_topics import fit_word_topics
from topicloom.mixture import Mixture
from topicloom.operators.em import fit_mixture
from topicloom.operators.moments import EMSettings
from topicloom.operators.scoring import hard_assign
from topicloom.operators.seeding import init_from_labels, init_kmeans


def make_labelled_points(spark, k, width):
    rng = np.random.default_rng(0)
    labels = np.arange(4 * k) % k
    matrix = rng.normal(size=(k, width))[labels] + rng.normal(0, 0.1, (4 * k, width))
    return make_points_df(spark, matrix, label=labels).coalesce(1)


def test_tied_model_of_width_1536_stores_one_covariance_matrix(spark):
    points_df = make_labelled_points(spark, 10, 1536)
    _, initial_model = init_from_labels(points_df, "label")
    model = fit_mixture(points_df, initial_model, EMSettings("tied")).model
    assert initial_model.spreads.shape == (10, 1536) and model.spreads.shape == (
        1,
        1536,
        1536,
    )
    assigned_df = hard_assign(points_df, model, cutoff=0.0).select("label", "component")
    assert all(label == component for label, component in collect_rows(assigned_df))


def test_fits_41_full_covariance_topics_of_width_768(spark):
    points_df = make_labelled_points(spark, 41, 768)
    model = fit_mixture(
        points_df, init_kmeans(points_df, 41, ["id"]), EMSettings(max_passes=2)
    ).model
    assert model.spreads.shape == (41, 768, 768)
    np.testing.assert_allclose(model.weights, 1 / 41)


@pytest.mark.parametrize("shape", [(3, 150), (1, 150, 150), (3, 150, 150)])
@pytest.mark.parametrize("far", [0.0, 1e4])
def test_compact_covariance_scores_match_full_matrices(shape, far):
    rng = np.random.default_rng(0)
    factors = rng.normal(size=shape)
    means = rng.normal(0, 0.1, (3, 150))
    means[0] += far
    covariances = (
        1 + factors**2 / 9
        if len(shape) == 2
        else np.eye(150) + factors @ factors.mT / 900
    )
    model = Mixture(np.ones(3) / 3, means, covariances)
    points = means + rng.normal(size=(3, 150))
    posteriors, log_likelihoods = compute_responsibilities(
        GaussianComponents(model, 0.0).log_terms(points)
    )
    expected = bf.posteriors(points, bf.Model(model.weights, means, model.covariances))
    np.testing.assert_allclose(posteriors.T, expected[0], atol=1e-8)
    np.testing.assert_allclose(log_likelihoods, expected[1])
    assert Mixture.from_arrow(model.to_arrow()).spreads.shape == shape


def test_oversized_model_fails_fast(spark, tmp_path, output):
    with pytest.raises(ValueError, match="model size"):
        EMSettings().check_size(100, 1536)
    (tmp_path / "vectors.txt").write_text("a,1,2,3")
    low_limit_settings = EMSettings(max_model_bytes=100)
    with pytest.raises(ValueError, match="model size"):
        fit_word_topics(
            spark,
            f"{tmp_path}/vectors.txt",
            2,
            1,
            1,
            str(output),
            settings=low_limit_settings,
        )
    assert not output.exists()
