"""Test the 100-dimensional vector and sketch queries against a local brute-force reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    collect_rows,
    read_text_lines,
)
from topicloom.plans import scores, stories, words


def group_ranked_rows(df):
    """Group ``(key, rank, ...)`` rows by key, with each remaining column as a rank-ordered array."""
    rows_by_key = defaultdict(list)
    for key, rank, *rest in sorted(collect_rows(df)):
        rows_by_key[key].append(rest)
        assert rank == len(rows_by_key[key])
    return {
        key: list(map(np.array, zip(*entries))) for key, entries in rows_by_key.items()
    }


def check_neighbours(neighbours, ids, matrix, k):
    """Validate the structure and recall of the neighbour lists, and return their exact distances."""
    index_by_id = {key: index for index, key in enumerate(ids)}
    k = min(k, len(ids) - 1)
    exact_distances = {}
    recalls = []
    assert neighbours.keys() == index_by_id.keys()
    for key, (neighbour_ids, *_) in neighbours.items():
        assert len(set(neighbour_ids) - {key}) == len(neighbour_ids) == k
        distances = np.linalg.norm(matrix - matrix[index_by_id[key]], axis=1)
        exact_distances[key] = distances[
            [index_by_id[neighbour_id] for neighbour_id in neighbour_ids]
        ]
        assert (np.diff(exact_distances[key]) >= -1e-9).all()
        recalls.append(
            np.mean(exact_distances[key] <= np.partition(distances, k)[k] + 1e-9)
        )
    assert np.mean(recalls) >= 0.9
    return exact_distances


def expected_story_scores(local, lexicon):
    known_tokens = {
        story_id: [w for w in tokens if w in lexicon]
        for story_id, tokens in local.stories.items()
    }
    return {
        story_id: (np.mean([lexicon[word] for word in tokens], axis=0), len(tokens))
        for story_id, tokens in known_tokens.items()
        if tokens
    }


def test_mahalanobis(spark, data_dir, local):
    distances, _ = bf.distances_and_log_densities(
        local.vectors.matrix, local.model("wide41")
    )
    ids = local.vectors["vector_id"]
    expected = [(ids[i], k, value) for (i, k), value in np.ndenumerate(distances)]
    assert_same_rows(scores.mahalanobis(spark, data_dir), expected)


def test_log_density_singular(spark, data_dir, local):
    model = local.model("wide_singular")
    ids = local.vectors["vector_id"]
    distances, log_densities = bf.distances_and_log_densities(
        local.vectors.matrix, model, bf.EIGENVALUE_CUTOFF
    )
    ranks = [12, 40, 99, 100]
    expected = [
        (ids[i], k, ranks[k], distances[i, k], v)
        for (i, k), v in np.ndenumerate(log_densities)
    ]
    assert_same_rows(scores.log_density_singular(spark, data_dir), expected)


def test_hard_assign(spark, data_dir, local):
    vectors = local.vectors
    model = local.model("wide41")
    log_densities = bf.log_densities(vectors.matrix, model)
    posteriors = bf.posteriors(vectors.matrix, model)[0]
    assignments = (
        log_densities.argmax(axis=1),
        log_densities.max(axis=1),
        posteriors.argmax(axis=1),
        posteriors.max(axis=1),
    )
    expected = zip(vectors["vector_id"], vectors["word"], *assignments)
    assert_same_rows(scores.hard_assign(spark, data_dir), expected)


def test_topic_summary(spark, data_dir, local):
    vectors = local.vectors
    model = local.model("wide41")
    expected = []
    log_densities = bf.log_densities(vectors.matrix, model)
    posteriors = bf.posteriors(vectors.matrix, model)[0]
    for k in range(41):
        members = np.flatnonzero(log_densities.argmax(axis=1) == k)
        distinct_words = {vectors.rows[i]["word"] for i in members} - {None}
        counts = Counter(vectors.rows[i]["category"] for i in members)
        top_category = min(
            counts.keys() - {None}, key=lambda name: (-counts[name], name), default=None
        )
        mean_log_density = log_densities[members, k].mean() if len(members) else None
        expected.append(
            (
                k,
                len(members),
                len(distinct_words),
                mean_log_density,
                top_category,
                posteriors[:, k].sum(),
            )
        )
    assert_same_rows(words.topic_summary(spark, data_dir), expected)


def test_outlier_words(spark, data_dir, local):
    vectors = local.vectors
    model = local.model("wide41")
    ids = vectors["vector_id"]
    row_words = vectors["word"]
    _, log_likelihoods = bf.posteriors(vectors.matrix, model)
    nearest = bf.distances_and_log_densities(vectors.matrix, model)[0].argmin(axis=1)
    outliers = np.lexsort((ids, log_likelihoods.round(6)))[: math.ceil(len(ids) / 100)]
    expected = [
        (ids[i], rank, row_words[i], log_likelihoods[i], nearest[i])
        for rank, i in enumerate(outliers, 1)
    ]
    assert_same_rows(words.outlier_words(spark, data_dir), expected)


def test_score_quantiles_are_within_tolerance(spark, data_dir, local):
    log_densities = bf.log_densities(local.points.matrix, local.model("map41"))
    topics = log_densities.argmax(axis=1)
    row_words = np.array(local.points["word"])
    rows = collect_rows(words.topic_score_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == Counter(topics)
    for k, n_rows, n_words, *quantiles in rows:
        assert n_words == pytest.approx(
            len(set(row_words[topics == k]) - {None}), rel=0.05, abs=3
        )
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = (
                np.flatnonzero(
                    np.isclose(np.sort(log_densities[topics == k, k]), value, 1e-9, 0)
                )
                + 1
            )
            assert np.abs(ranks - probability * n_rows).min() <= 0.01 * n_rows + 1


def test_tag_stories_by_votes(spark, data_dir, local):
    latest_vectors = local.vectors.current("vector_id")
    log_densities = bf.log_densities(
        np.array(list(latest_vectors.values())), local.model("wide41")
    )
    topic_by_word = dict(zip(latest_vectors, log_densities.argmax(axis=1)))
    expected = []
    for story_id, tokens in local.stories.items():
        votes = Counter(topic_by_word[word] for word in tokens if word in topic_by_word)
        total = votes.total()
        expected += [
            (story_id, k, n, n / total) for k, n in votes.items() if 10 * n >= total
        ]
    assert_same_rows(stories.tag_stories_by_votes(spark, data_dir), expected)


def test_related_stories(spark, data_dir, local):
    latest_points = local.points.current("point_id")
    posteriors, _ = bf.posteriors(
        np.array(list(latest_points.values())), local.model("map41")
    )
    story_scores = expected_story_scores(local, dict(zip(latest_points, posteriors)))
    unit_vectors = np.array(
        [
            topic_mix / np.linalg.norm(topic_mix)
            for topic_mix, _ in story_scores.values()
        ]
    )
    neighbours = group_ranked_rows(stories.related_stories(spark, data_dir))
    for story_id, distances in check_neighbours(
        neighbours, list(story_scores), unit_vectors, 5
    ).items():
        np.testing.assert_allclose(
            neighbours[story_id][1], 1 - distances**2 / 2, atol=1e-10
        )


def test_trained_vectors_reflect_word_cooccurrence(spark, data_dir, local, output):
    rows = collect_rows(stories.train_word_vectors(spark, data_dir, str(output)))

    counts = Counter(word for tokens in local.stories.values() for word in tokens)
    assert sorted(row[:2] for row in rows) == sorted(
        c for c in counts.items() if c[1] >= 5
    )
    output_lines = read_text_lines(output / "vectors")
    assert_same_rows(
        [bf.parse_line(line, 100) for line in output_lines],
        [r[::2] for r in rows],
        0,
        0,
    )

    vectors = np.array([row[2] for row in rows])
    nearest = bf.nearest_neighbour_indices(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 10
    )
    doc_term = np.float32(
        [[r[0] in tokens for r in rows] for tokens in map(set, local.stories.values())]
    )
    cooccurrence = doc_term.T @ doc_term
    jaccard = cooccurrence / (
        doc_term.sum(axis=0) + doc_term.sum(axis=0)[:, None] - cooccurrence
    )
    assert np.take_along_axis(jaccard, nearest, axis=1).mean() > 1.2 * jaccard.mean()


@pytest.mark.parametrize(
    ("job", "folder", "width"),
    [
        (stories.story_topics_job, "vectors", 100),
        (stories.story_map_topics_job, "layout", 2),
    ],
)
def test_story_tags_are_consistent_with_saved_outputs(
    spark, data_dir, local, output, job, folder, width
):
    tags = group_ranked_rows(job(spark, data_dir, str(output)))

    vectors = dict(
        bf.parse_line(line, width) for line in read_text_lines(output / folder)
    )
    counts = Counter(word for tokens in local.stories.values() for word in tokens)
    assert vectors.keys() == {word for word, count in counts.items() if count >= 5}
    lexicon = dict(zip(*pq.read_table(output / "posteriors").to_pydict().values()))
    model = bf.to_model(read_json_lines(output / "model"))
    posteriors, _ = bf.posteriors(np.array([vectors[word] for word in lexicon]), model)
    np.testing.assert_allclose(list(lexicon.values()), posteriors, atol=1e-6)
    assert np.bincount(posteriors.argmax(axis=1)).max() <= len(vectors) / 2

    expected = expected_story_scores(local, lexicon)
    assert tags.keys() == expected.keys()
    for story_id, (topics, tag_scores, known_counts) in tags.items():
        topic_mix, count = expected[story_id]
        assert len(set(topics)) == 3 and set(known_counts) == {count}
        assert list(zip(-tag_scores, topics)) == sorted(zip(-tag_scores, topics))
        np.testing.assert_allclose(
            [tag_scores, tag_scores],
            [topic_mix[topics], np.sort(topic_mix)[:-4:-1]],
            atol=1e-9,
        )
