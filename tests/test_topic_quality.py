"""Test topic stability, merging, holdout accuracy and coherence against brute-force references."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, read_json_lines, make_points_df
from topicloom.mixture import Mixture
from topicloom.operators.sampling import draw_repeated_samples
from topicloom.operators.stability import compute_adjusted_rand_index
from topicloom.operators.topic_quality import compute_coherence, holdout_accuracy
from topicloom.plans import models, stories


def adjusted_rand_index(labels_a, labels_b):
    joint_pairs, pairs_a, pairs_b = (
        sum(math.comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected_index = pairs_a * pairs_b / math.comb(len(labels_a), 2)
    return (joint_pairs - expected_index) / ((pairs_a + pairs_b) / 2 - expected_index)


def test_stability_is_reproducible_from_reported_initial_samples(
    spark, data_dir, local
):
    rows = sorted(models.topic_stability(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(range(5), 2))
    init_ids = {r.restart_a: r.start_a for r in rows} | {
        r.restart_b: r.start_b for r in rows
    }
    assert len(set(map(tuple, init_ids.values()))) == 5

    points, labels = local.points.matrix, {}
    points_by_id = dict(zip(local.points["point_id"], points))
    for restart, ids in init_ids.items():
        assert len(set(ids)) == 410
        samples = np.array([points_by_id[i] for i in ids]).reshape(41, 10, 2)
        covariances = np.array(
            [np.diag(variances + 1e-6) for variances in samples.var(axis=1)]
        )
        initial_model = brute_force.Model(
            np.full(41, 1 / 41), samples.mean(axis=1), covariances
        )
        fitted_model = brute_force.fit(points, initial_model, tolerance=0)[0][-1]
        labels[restart] = (
            brute_force.log_densities(points, fitted_model).argmax(axis=1).tolist()
        )
    expected = [
        (
            a,
            b,
            init_ids[a],
            init_ids[b],
            len(points),
            adjusted_rand_index(labels[a], labels[b]),
        )
        for a, b in combinations(range(5), 2)
    ]
    assert_same_rows(rows, expected)


def test_adjusted_rand_index_ignores_relabelling_and_is_one_when_undefined(spark):
    labels = [[0, 0, 1, 1], [7, 7, 2, 2], [0, 1, 0, 1], [5, 5, 5, 5], [3, 3, 3, 3]]
    labels_df = spark.createDataFrame(zip(*labels), list("vwxyz"))
    nonzero_ari = {(0, 1): 1.0, (0, 2): -0.5, (1, 2): -0.5, (3, 4): 1.0}
    expected = [
        (*pair, 4, nonzero_ari.get(pair, 0.0)) for pair in combinations(range(5), 2)
    ]
    assert_same_rows(
        compute_adjusted_rand_index(labels_df, labels_df.columns), expected
    )


def test_repeated_samples_are_independent_of_partitioning(spark):
    points_df = spark.range(500)
    assert_same_rows(
        *(
            draw_repeated_samples(points_df.repartition(n), 20, 3, ["id"])
            for n in (2, 7)
        )
    )
    with pytest.raises(ValueError, match="cannot be drawn"):
        draw_repeated_samples(points_df, 501, 2, ["id"])


@pytest.mark.parametrize("least_overlap", [0.1, 0.001, 2.0])
def test_overlapping_topics_are_merged_by_moment_matching(
    spark, data_dir, local, output, least_overlap
):
    points = local.points.matrix
    model = local.model("map41")
    posteriors, _ = brute_force.posteriors(points, model)
    gram = posteriors.T @ posteriors
    squared_norms = np.where(gram.diagonal() < 1e-9, np.inf, gram.diagonal())
    overlaps = gram / np.sqrt(np.outer(squared_norms, squared_norms))
    topics = dict(enumerate(zip(*model)))
    merged_into = {}
    expected = []

    def build_current_model():
        return brute_force.Model(*map(np.array, zip(*topics.values())))

    def compute_bic():
        penalty = (6 * len(topics) - 1) * math.log(len(points))
        return penalty - 2 * brute_force.log_likelihood(points, build_current_model())

    for a, b in sorted(
        combinations(range(41), 2), key=lambda pair: -overlaps[pair].round(9)
    ):
        if overlaps[a, b] < least_overlap or a in merged_into or b in merged_into:
            continue
        bic_before, pair = compute_bic(), [topics[a], topics.pop(b)]
        weight = sum(w for w, _, _ in pair)
        mean = sum(w * m for w, m, _ in pair) / weight
        cov = sum(w * (c + np.outer(m - mean, m - mean)) for w, m, c in pair) / weight
        topics[a], merged_into[a], merged_into[b] = (weight, mean, cov), a, a
        merged_params = weight, *mean, cov[0, 0], cov[0, 1], cov[1, 1]
        expected.append(
            (
                len(expected) + 1,
                a,
                b,
                overlaps[a, b],
                *merged_params,
                compute_bic(),
                compute_bic() - bic_before,
            )
        )

    assert bool(expected) == (least_overlap < 1)
    merge_steps_df = models.merge_overlapping_topics(
        spark, data_dir, str(output), least_overlap
    )
    assert_same_rows(merge_steps_df, expected)
    assert all(
        map(
            np.allclose,
            brute_force.to_model(read_json_lines(output / "model")),
            build_current_model(),
        )
    )
    successors = [
        (old_id, list(topics).index(merged_into.get(old_id, old_id)))
        for old_id in range(41)
    ]
    assert_same_rows(spark.read.parquet(f"{output}/successors"), successors)


def test_holdout_accuracy_uses_time_based_split(spark, data_dir, local):
    word_positions = local.points.current("point_id")
    posteriors, _ = brute_force.posteriors(
        np.array(list(word_positions.values())), local.model("map41")
    )
    lexicon = dict(zip(word_positions, posteriors))
    scrapes = sorted(local.rows("stories"), key=lambda row: row["scraped_at"])
    train = defaultdict(Counter)
    test = defaultdict(Counter)
    for story_id, row in {row["story_id"]: row for row in scrapes}.items():
        token_posteriors = [
            lexicon[word] for word in local.stories[story_id] if word in lexicon
        ]
        if token_posteriors and row["category"] is not None and row["published_at"]:
            split = train if row["published_at"] < datetime(2025, 3, 1) else test
            split[np.mean(token_posteriors, axis=0).round(9).argmax()][
                row["category"]
            ] += 1

    def get_majority_category(counts):
        return min(
            counts, key=lambda category: (-counts[category], category), default=None
        )

    baseline = get_majority_category(sum(train.values(), Counter()))
    expected = []
    for topic in range(41):
        category, test_counts = get_majority_category(train[topic]), test[topic]
        accuracy = test_counts[category] / test_counts.total() if test_counts else None
        split_sizes = train[topic].total(), test_counts.total()
        expected.append(
            (
                topic,
                *split_sizes,
                category,
                test_counts[category],
                accuracy,
                test_counts[baseline],
            )
        )
    assert_same_rows(stories.tag_holdout_accuracy(spark, data_dir), expected)


def test_accuracy_with_tied_categories_and_untrained_topics(spark):
    topic_0_scores = [0.5, 0.5, 0.0]
    topic_1_scores = [0.0, 1.0, 0.0]
    rows = [
        (topic_0_scores, "a", True),
        (topic_0_scores, "B", True),
        (topic_0_scores, "a", False),
        (topic_0_scores, "B", False),
    ]
    rows += [
        (topic_0_scores, "B", False),
        (topic_0_scores, "c", False),
        (topic_1_scores, "B", False),
    ]
    scores_df = spark.createDataFrame(
        rows, "scores array<double>, category string, early boolean"
    )
    expected = [
        (0, 2, 4, "B", 2, 0.5, 2),
        (1, 0, 1, None, 0, 0.0, 1),
        (2, 0, 0, None, 0, None, 0),
    ]
    model = Mixture.from_means(np.eye(3))
    assert_same_rows(holdout_accuracy(scores_df, F.col("early"), model), expected)


def test_coherence_uses_top_words_by_document_frequency(spark, data_dir, local):
    word_positions = local.points.current("point_id")
    stories_by_word = defaultdict(set)
    for story_id, tokens in local.stories.items():
        for word in word_positions.keys() & tokens:
            stories_by_word[word].add(story_id)
    ranked_words = sorted(
        stories_by_word, key=lambda word: (-len(stories_by_word[word]), word)
    )
    points = np.array([word_positions[word] for word in ranked_words])
    topics = brute_force.log_densities(points, local.model("map41")).argmax(axis=1)

    def npmi(a, b):
        story_sets = (
            stories_by_word[a],
            stories_by_word[b],
            stories_by_word[a] & stories_by_word[b],
        )
        p_a, p_b, p_ab = (
            len(story_ids) / len(local.stories) for story_ids in story_sets
        )
        return (
            math.log(p_ab / (p_a * p_b)) / -math.log(p_ab)
            if 0 < p_ab < 1
            else 2 * p_ab - 1
        )

    expected = []
    for topic in range(41):
        top_words = [ranked_words[i] for i in np.flatnonzero(topics == topic)[:10]]
        scores = [npmi(a, b) for a, b in combinations(top_words, 2)]
        expected.append((topic, top_words, np.mean(scores) if scores else None))
    assert_same_rows(stories.topic_coherence(spark, data_dir), expected)


def test_coherence_of_words_that_always_or_never_cooccur(spark):
    model = Mixture.from_means(100.0 * np.arange(4)[:, None])
    words_df = make_points_df(
        spark, [[0], [0], [100], [100], [200], [300]], word=list("abcdef")
    )
    stories_df = spark.createDataFrame(
        [(1, "b a c c"), (2, "A B d e")], "story_id long, text string"
    )
    expected = [
        (0, ["a", "b"], 1.0),
        (1, ["c", "d"], -1.0),
        (2, ["e"], None),
        (3, [], None),
    ]
    assert_same_rows(compute_coherence(stories_df, words_df, model), expected)
