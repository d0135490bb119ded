"""Test that tagging all stories keeps shuffles small in row count and width without changing tags."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    find_plan_nodes,
    make_points_df,
    collect_rows,
)
from topicloom.mixture import Mixture
from topicloom.operators import tagging

REFERENCE_MODEL = bf.make_spherical_model(
    np.random.default_rng(0).normal(0, 3, (41, 2))
)
MODEL = Mixture(*REFERENCE_MODEL)
VOCABULARY = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
LONG_WORD = "é" * 50
WORDS = [
    *VOCABULARY[:300],
    *VOCABULARY[:100],
    *["eight"] * 8,
    *["nine"] * 9,
    *["the", None] * 90,
    LONG_WORD,
]
POINTS = np.random.default_rng(1).normal(0, 3, (len(WORDS), 2))
STORY_SCHEMA = "story_id bigint, text string"
# Large enough for three lexicon entries with this model.
SMALL_BYTE_LIMIT = 1600


@pytest.fixture(scope="module")
def vectors(spark):
    return make_points_df(spark, POINTS, word=WORDS)


@pytest.fixture(scope="module")
def large(vectors):
    return tagging.build_averaged_lexicon(vectors, MODEL, broadcast_bytes=0)


def expected_mean_posteriors():
    posteriors_by_word = defaultdict(list)
    for word, posteriors in zip(WORDS, bf.posteriors(POINTS, REFERENCE_MODEL)[0]):
        posteriors_by_word[word].append(posteriors)
    return {
        word: np.mean(posteriors, axis=0)
        for word, posteriors in posteriors_by_word.items()
    }


def expected_tags(texts):
    lexicon = expected_mean_posteriors()
    tokens_by_story = defaultdict(list)
    for story_id, text in texts:
        tokens_by_story[story_id] += re.findall(r"[^\W\d_]+", (text or "").lower())
    for story_id, words in tokens_by_story.items():
        posteriors = [lexicon[word] for word in words if word in lexicon]
        scores = np.mean(posteriors, axis=0) if posteriors else np.empty(0)
        top_topics = np.argsort(-scores.round(9), kind="stable")[:3]
        yield story_id, len(posteriors), len(words) - len(
            posteriors
        ), top_topics, scores[top_topics]


def make_default_texts():
    return [(i, f"The {word} of the nine {word}") for i, word in enumerate(VOCABULARY)]


def test_only_words_with_many_vectors_are_stored_as_posteriors(large):
    lexicon_df = large.words.table
    averaged_df = lexicon_df.filter("posteriors is not null").select(
        "word", "coordinates"
    )
    assert set(collect_rows(averaged_df)) == {
        ("nine", None),
        ("the", None),
        (None, None),
    }
    assert lexicon_df.selectExpr("max(size(coordinates))").first()[0] == 8 * MODEL.width
    assert_same_rows(large.table(), expected_mean_posteriors().items())


@pytest.mark.parametrize("features", [None, [1.0] * 4, [1.0, np.nan]])
def test_averaged_lexicon_rejects_invalid_vectors(spark, features):
    vectors = spark.createDataFrame(
        [("a", features)], "word string, features array<double>"
    )
    with pytest.raises(
        Exception, match="expected vectors of width 2|finite numbers only"
    ):
        tagging.build_averaged_lexicon(vectors, MODEL)


def test_only_rare_words_are_shuffled_and_texts_are_tokenised_once(spark, large):
    texts = make_default_texts()
    tags_df = tagging.tag_all_stories(
        spark.createDataFrame(texts, STORY_SCHEMA), large, 3, SMALL_BYTE_LIMIT
    )
    assert_same_rows(tags_df, expected_tags(texts))
    exchanges = find_plan_nodes(tags_df, "Exchange")
    shuffled_records = sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
    # Allow for the lexicon plus four rows per story: its rare word, that word's lookup result
    # and two partial sums.
    assert shuffled_records <= len(set(WORDS)) + 4 * len(texts) + 20
    assert not any("regexp_extract_all" in node.toString() for node in exchanges)


@pytest.mark.parametrize(
    "common_bytes", [None, 0, SMALL_BYTE_LIMIT, tagging.MAX_FREQUENT_WORDS_BYTES]
)
def test_edge_case_stories_get_same_tags_with_every_join_strategy(
    spark, vectors, large, common_bytes
):
    edge_cases = [
        (None, "eight"),
        (None, "the zzz"),
        (0, "eight aaa"),
        (0, "eight aaa"),
    ]
    edge_cases += [
        (-1, None),
        (-2, ""),
        (-3, "42"),
        (-4, "of zzz"),
        (-5, LONG_WORD),
        (-6, "the"),
    ]
    edge_cases += [(2**62 + i, word) for i, word in enumerate(VOCABULARY[:9])]
    texts = [*make_default_texts(), *edge_cases]
    stories_df = spark.createDataFrame(texts, STORY_SCHEMA)
    if common_bytes is None:
        tags_df = tagging.tag_all_stories(
            stories_df, tagging.build_averaged_lexicon(vectors, MODEL)
        )
    else:
        tags_df = tagging.tag_all_stories(stories_df, large, common_bytes=common_bytes)
    assert_same_rows(tags_df, expected_tags(texts))


def test_large_lexicon_handles_empty_input_and_unknown_words(spark, large):
    assert (
        collect_rows(
            tagging.tag_all_stories(spark.createDataFrame([], STORY_SCHEMA), large)
        )
        == []
    )
    unknown_words_df = spark.createDataFrame([(1, "zzz")], STORY_SCHEMA)
    assert collect_rows(tagging.tag_all_stories(unknown_words_df, large)) == [
        (1, 0, 1, [], [])
    ]


def test_score_stories_supports_averaged_lexicon(spark, large):
    scores_df = tagging.score_stories(
        spark.createDataFrame([(1, "the eight zzz")], STORY_SCHEMA), large
    )
    lexicon = expected_mean_posteriors()
    assert_same_rows(scores_df, [(1, 2, (lexicon["the"] + lexicon["eight"]) / 2)])
