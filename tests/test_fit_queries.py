"""Test the fitting and model selection queries against a single-machine reference EM."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    read_text_lines,
)
from topicloom.plans import fits, models, starts, streams


def per_dimension_rows(model, *extra):
    return [
        (
            k,
            dim,
            model.weights[k],
            model.means[k, dim],
            model.covariances[k, dim, dim],
            *extra,
        )
        for k, dim in np.ndindex(model.means.shape)
    ]


def unflatten_model(df):
    rows = np.array(sorted(collect_rows(df)))
    return bf.Model(rows[:, 1], rows[:, 2:4], rows[:, [4, 5, 5, 6]].reshape(41, 2, 2))


def assert_saved_model_matches(path, model):
    for actual, expected in zip(bf.to_model(read_json_lines(path)), model):
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)


def read_saved_models(path, key):
    records = read_json_lines(path)
    return {
        n: bf.to_model([r for r in records if r[key] == n])
        for n in {r[key] for r in records}
    }


def test_word_topics_job_applies_density_floor_and_writes_all_outputs(
    spark, data_dir, local, output
):
    points = local.layout.matrix
    words = local.layout["word"]
    history, trace = bf.fit(
        points,
        local.start,
        50,
        floor=bf.DENSITY_FLOOR,
        ridge=0.0,
        cutoff=bf.EIGENVALUE_CUTOFF,
    )
    log_densities = bf.log_densities(points, history[-1], bf.EIGENVALUE_CUTOFF)
    densities = np.where(log_densities < math.log(1e-300), 0.0, np.exp(log_densities))
    expected = list(zip(words, log_densities.argmax(axis=1), densities.max(axis=1)))

    assert_same_rows(
        fits.word_topics_job(spark, data_dir, str(output)), expected, absolute=0.0
    )

    scores = [bf.parse_line(line, 41) for line in read_text_lines(output / "scores")]
    assert_same_rows(scores, zip(words, densities), 1e-6, absolute=0.0)
    topic_dirs = [output / f"topics/component={k}" for k in range(41)]
    assert all(path.is_dir() for path in topic_dirs)
    members = [
        (k, bf.parse_line(line, 1))
        for k in range(41)
        for line in read_text_lines(topic_dirs[k])
    ]
    assert_same_rows(
        [(word, k, value) for k, (word, [value]) in members], expected, absolute=0.0
    )
    assert [
        line["log_likelihood"] for line in read_json_lines(output / "trace")
    ] == pytest.approx(trace)
    snapshot_dirs = [output / f"history/iteration={i}" for i in range(len(history))]
    for path, model in [*zip(snapshot_dirs, history), (output / "model", history[-1])]:
        np.testing.assert_allclose(
            bf.flatten_model(bf.to_model(read_json_lines(path))),
            bf.flatten_model(model),
            1e-6,
        )


def test_wide_job_assignments_match_saved_model_without_collapse(
    spark, data_dir, local, output
):
    result = fits.word_topics_wide_job(spark, data_dir, str(output))

    lines = local.wide_lines
    model = bf.to_model(read_json_lines(output / "model"))
    log_densities = bf.log_densities(lines.matrix, model)
    keys = lines["file_name"], lines["line_no"], lines["word"]
    assert_same_rows(
        result,
        zip(*keys, log_densities.argmax(axis=1), log_densities.max(axis=1)),
        absolute=1e-6,
    )
    assert np.bincount(log_densities.argmax(axis=1)).max() <= len(log_densities) / 2
    assert model.weights.sum() == pytest.approx(1)
    assert (model.covariances == model.covariances.mT).all()
    assert np.linalg.eigvalsh(model.covariances).min() > 0
    baseline = bf.fit_single_gaussian(lines.matrix)
    assert bf.log_likelihood(lines.matrix, model) > bf.log_likelihood(
        lines.matrix, baseline
    )
    assert (
        len(read_text_lines(output / "scores"))
        == len(read_text_lines(output / "topics"))
        == len(log_densities)
    )


def test_em_step_full(spark, data_dir, local):
    model, _ = bf.run_em_iteration(local.vectors.matrix, local.model("wide41"))
    expected = [
        (k, i, j, model.weights[k], model.means[k, i], model.covariances[k, i, j])
        for k, i, j in np.ndindex(model.covariances.shape)
        if i <= j
    ]
    assert_same_rows(fits.em_step_full(spark, data_dir), expected)


def test_em_step_tied(spark, data_dir, local, output):
    model, _ = bf.run_em_iteration(local.vectors.matrix, local.model("wide41"), "tied")
    expected = [(i, j, value) for (i, j), value in np.ndenumerate(model.covariances[0])]
    assert_same_rows(fits.em_step_tied(spark, data_dir, str(output)), expected)
    for saved_param, expected_param in zip(bf.to_model(read_json_lines(output)), model):
        np.testing.assert_allclose(saved_param, expected_param, atol=1e-9)


def test_fit_mixture(spark, data_dir, local, output):
    history, trace = bf.fit(local.points.matrix, local.start)
    converged = abs(trace[-1] - trace[-2]) < 0.5
    expected = [
        (k, *row, len(trace), converged)
        for k, row in enumerate(bf.flatten_model(history[-1]))
    ]
    assert_same_rows(fits.fit_mixture(spark, data_dir, str(output)), expected)
    assert_saved_model_matches(output, history[-1])


def test_fit_mixture_wide(spark, data_dir, local, output):
    history, trace = bf.fit(local.vectors.matrix, local.model("wide41"))
    result = fits.fit_mixture_wide(spark, data_dir, str(output))
    assert_same_rows(result, per_dimension_rows(history[-1], len(trace)))
    assert_saved_model_matches(output / "model", history[-1])
    assert [
        line["log_likelihood"] for line in read_json_lines(output / "trace")
    ] == pytest.approx(trace)


def test_fit_normalized_diag(spark, data_dir, local):
    def l2_normalize(matrix):
        matrix = matrix[matrix.any(axis=1)]
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    initial_model = bf.make_spherical_model(
        l2_normalize(local.model("wide41").means), 0.01
    )
    history, trace = bf.fit(
        l2_normalize(local.vectors.matrix), initial_model, kind="diag"
    )
    expected = per_dimension_rows(history[-1], len(trace))
    assert_same_rows(fits.fit_normalized_diag(spark, data_dir), expected)


def test_fit_per_category(spark, data_dir, local):
    expected = []
    categories = np.array(local.points["category"])
    for category in set(categories):
        points = local.points.matrix[categories == category]
        history, trace = bf.fit(points, local.model("map5"))
        rows = enumerate(bf.flatten_model(history[-1]))
        expected += [(category, k, len(points), len(trace), *row) for k, row in rows]
    assert_same_rows(fits.fit_per_category(spark, data_dir), expected)


def test_fit_on_sample_mostly_agrees_with_full_fit(spark, data_dir, local, output):
    history, _ = bf.fit(local.points.matrix, local.start, tolerance=0)
    topics = bf.posteriors(local.points.matrix, history[-1])[0].argmax(axis=1)
    expected = set(zip(local.points["point_id"], local.points["word"], topics))
    actual = collect_rows(fits.fit_on_sample(spark, data_dir, str(output)))
    posteriors, _ = bf.posteriors(
        local.points.matrix, bf.to_model(read_json_lines(output))
    )
    assert_same_rows(
        actual,
        zip(local.points["point_id"], local.points["word"], posteriors.argmax(1)),
    )
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    assert len(expected & set(actual)) >= 0.8 * len(expected)


def test_fit_embeddings_tied(spark, data_dir, local):
    rows = [row for row in local.rows("embeddings") if bf.all_finite(row["embedding"])]
    width = np.bincount([len(row["embedding"]) for row in rows]).argmax()
    valid_rows = bf.VectorRows(
        [r for r in rows if len(r["embedding"]) == width], lambda r: r["embedding"]
    )
    labels = np.array(sorted(set(valid_rows["label"]) - {None}))
    means = [
        valid_rows.matrix[np.array(valid_rows["label"]) == label].mean(axis=0)
        for label in labels
    ]
    initial_model = bf.make_spherical_model(
        np.array(means), valid_rows.matrix.var(axis=0) + 1e-6
    )
    history, _ = bf.fit(valid_rows.matrix, initial_model, tolerance=0, kind="tied")
    posteriors, _ = bf.posteriors(valid_rows.matrix, history[-1])
    expected = zip(
        valid_rows["vec_id"], labels[posteriors.argmax(axis=1)], posteriors.max(axis=1)
    )
    assert_same_rows(fits.fit_embeddings_tied(spark, data_dir), expected)


def test_fit_trace(spark, data_dir, local):
    expected = []
    for floor in (bf.DENSITY_FLOOR, 0.0):
        history, trace = bf.fit(
            local.layout.matrix, local.start, tolerance=0, floor=floor
        )
        expected += [
            (floor > 0, i, trace[i], history[i + 1].weights.max()) for i in range(10)
        ]
    assert_same_rows(fits.fit_trace(spark, data_dir), expected)


def test_resumed_fit_matches_uninterrupted_fit(spark, data_dir, local):
    history, _ = bf.fit(local.points.matrix, local.start, tolerance=0)
    expected = [
        (i, k, *row)
        for i in range(11)
        for k, row in enumerate(bf.flatten_model(history[i]))
    ]
    assert_same_rows(fits.fit_resume_job(spark, data_dir), expected)


def test_fit_monthly_update(spark, data_dir, local):
    months = np.array([date(t.year, t.month, 1) for t in local.points["exported_at"]])
    expected = []
    previous_model = local.model("map41")
    for month in sorted(set(months)):
        model = bf.fit(
            local.points.matrix[months == month], previous_model, tolerance=0
        )[0][-1]
        mean_shifts = np.linalg.norm(model.means - previous_model.means, axis=1)
        expected += [
            (month, k, *row, mean_shifts[k])
            for k, row in enumerate(bf.flatten_model(model))
        ]
        previous_model = model
    assert_same_rows(fits.fit_monthly_update(spark, data_dir), expected)


def test_select_k_bic_report_matches_saved_models(spark, data_dir, local, output):
    result = models.select_k_bic(spark, data_dir, str(output))

    points = local.points.matrix
    saved_models = read_saved_models(output / "models", "k")
    assert {k: len(model.weights) for k, model in saved_models.items()} == {
        k: k for k in range(2, 101)
    }
    log_likelihoods = {
        k: bf.log_likelihood(points, model) for k, model in saved_models.items()
    }
    bic = {
        k: (6 * k - 1) * math.log(len(points)) - 2 * ll
        for k, ll in log_likelihoods.items()
    }
    best_k = min(bic, key=bic.get)
    expected = [
        (k, len(points), 6 * k - 1, log_likelihoods[k], bic[k], k == best_k)
        for k in bic
    ]
    assert_same_rows(result, expected)
    assert log_likelihoods[best_k] > bf.log_likelihood(
        points, bf.fit_single_gaussian(points)
    )


def test_select_covariance_bic(spark, data_dir, local):
    points = local.vectors.matrix
    initial_model = bf.make_spherical_model(local.model("wide41").means)
    rows = []
    for kind, n_params in {"full": 211190, "diag": 8240, "tied": 9190}.items():
        log_likelihood = bf.log_likelihood(
            points, bf.fit(points, initial_model, tolerance=0, kind=kind)[0][-1]
        )
        rows.append(
            (
                kind,
                n_params,
                log_likelihood,
                n_params * math.log(len(points)) - 2 * log_likelihood,
            )
        )
    min_bic = min(row[3] for row in rows)
    expected = [(*row, row[3] == min_bic) for row in rows]
    assert_same_rows(models.select_covariance_bic(spark, data_dir), expected)


def test_random_restarts_are_distinct_improve_likelihood_and_flag_best(
    spark, data_dir, local, output
):
    result = models.fit_random_restarts(spark, data_dir, str(output))

    points = local.points.matrix
    initial_models, fitted_models = (
        read_saved_models(output / name, "restart") for name in ("starts", "models")
    )
    initial_ll, final_ll = (
        [bf.log_likelihood(points, m[r]) for r in range(5)]
        for m in (initial_models, fitted_models)
    )
    expected = [
        (
            r,
            len(points),
            initial_ll[r],
            final_ll[r],
            fitted_models[r].weights.max(),
            r == np.argmax(final_ll),
        )
        for r in range(5)
    ]
    assert_same_rows(result, expected)
    assert len(set(initial_ll)) == 5 and (np.array(final_ll) > initial_ll).all()


def test_density_floor_collapses_high_dimensional_topics_for_any_init(
    spark, data_dir, local
):
    report = {
        row[:2]: row[3:]
        for row in collect_rows(models.diagnose_collapse(spark, data_dir))
    }
    points = local.vectors.matrix
    single_cluster_ll = bf.log_likelihood(
        points,
        bf.run_em_iteration(points, bf.make_spherical_model(points[:1]), "diag")[0],
    )
    for init_method in ("random", "kmeans"):
        assert report[init_method, True] == pytest.approx(
            (single_cluster_ll, 0.0), abs=1e-6, rel=1e-6
        )
        log_likelihood, separation = report[init_method, False]
        assert log_likelihood > single_cluster_ll and separation > 0.2


def test_holdout_likelihood(spark, data_dir, local):
    is_train = np.array(local.points["exported_at"]) < datetime(2025, 3, 1)
    train = local.points.matrix[is_train]
    test = local.points.matrix[~is_train]
    expected = []
    for name in ("map5", "map15", "map41"):
        model = bf.fit(train, local.model(name), tolerance=0)[0][-1]
        mean_log_likelihoods = [
            bf.log_likelihood(rows, model) / len(rows) for rows in (train, test)
        ]
        expected.append((name, len(train), len(test), *mean_log_likelihoods))
    assert_same_rows(models.holdout_likelihood(spark, data_dir), expected)


def test_online_fit_achieves_most_of_batch_likelihood_gain(spark, data_dir, local):
    model = unflatten_model(streams.stream_online_fit(spark, data_dir))
    points = local.points.matrix
    assert model.weights.sum() == pytest.approx(1)
    _, trace = bf.fit(points, local.start)
    assert bf.log_likelihood(points, model) - trace[0] > 0.5 * (trace[-1] - trace[0])


def test_sample_points_is_a_uniform_subset(spark, data_dir, local):
    sample = collect_rows(starts.sample_points(spark, data_dir))
    population = list(
        zip(*(local.points[c] for c in ("point_id", "category", "word", "x", "y")))
    )
    assert len(set(sample)) == 410 and set(sample) <= set(population)
    median = np.median(local.points["point_id"])
    assert 0.38 <= np.mean([row[0] < median for row in sample]) <= 0.62
    for category in set(local.points["category"]):
        sample_share, population_share = (
            np.mean([r[1] == category for r in rows]) for rows in (sample, population)
        )
        assert abs(sample_share - population_share) <= 0.08


def test_init_random_groups(spark, data_dir, local):
    groups = sorted(collect_rows(starts.init_random_groups(spark, data_dir)))
    points_by_id = dict(zip(local.points["point_id"], local.points.matrix))
    assert len({point_id for _, ids, *_ in groups for point_id in ids}) == 410
    expected = []
    for k, (_, ids, *_) in enumerate(groups):
        members = np.array([points_by_id[point_id] for point_id in ids]).reshape(10, 2)
        var_x, var_y = members.var(axis=0)
        expected.append(
            (k, sorted(ids), 1 / 41, *members.mean(axis=0), var_x, 0.0, var_y)
        )
    assert_same_rows(groups, expected)


def test_init_kmeans_outperforms_single_gaussian(spark, data_dir, local):
    model = unflatten_model(starts.init_kmeans(spark, data_dir))
    points = local.points.matrix
    assert model.weights.sum() == pytest.approx(1)
    assert bf.log_likelihood(points, model) > bf.log_likelihood(
        points, bf.fit_single_gaussian(points)
    )


def run_lloyd_iteration(points, centres):
    """Run one k-means iteration and return the input centres' report rows and the updated centres."""
    sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    cluster_masks = [sq_distances.argmin(axis=1) == k for k in range(len(centres))]
    rows = [
        (k, *centres[k], mask.sum(), sq_distances[mask, k].sum())
        for k, mask in enumerate(cluster_masks)
    ]
    updated_centres = [
        points[mask].mean(axis=0) if mask.any() else c
        for mask, c in zip(cluster_masks, centres)
    ]
    return rows, np.array(updated_centres)


def test_kmeans_refine(spark, data_dir, local, output):
    centres = local.start.means
    for _ in range(10):
        _, centres = run_lloyd_iteration(local.points.matrix, centres)
    expected, _ = run_lloyd_iteration(local.points.matrix, centres)
    assert_same_rows(starts.kmeans_refine(spark, data_dir, str(output)), expected)
    saved_centres = [
        line[f"mean_{k}"] for k, line in enumerate(read_json_lines(output))
    ]
    np.testing.assert_allclose(saved_centres, centres, atol=1e-9)


def test_kmeans_centres_job_writes_converged_distinct_centres(
    spark, data_dir, local, output
):
    result = starts.kmeans_centres_job(spark, data_dir, str(output))

    lines = read_json_lines(output / "means")
    centres = np.array([line[f"mean_{k}"] for k, line in enumerate(lines)])
    expected, updated_centres = run_lloyd_iteration(local.layout.matrix, centres)
    assert_same_rows(result, expected)
    assert len(np.unique(centres, axis=0)) == 41
    counts, costs = np.array(expected)[:, 3:].T
    assert counts @ ((updated_centres - centres) ** 2).sum(axis=1) < 0.05 * costs.sum()
