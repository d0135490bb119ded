"""Test that words are counted within each story's row, without a (story, word) aggregation."""

import re

import pytest

from tests.helpers import assert_same_rows, get_physical_plan, make_points_df
from topicloom.mixture import Mixture
from topicloom.operators import story_reports, tagging

MODEL = Mixture.from_means([[1.0], [-1.0]], 1.0)


@pytest.fixture
def stories(spark):
    rows = [
        (1, "a", "River bank river zzz"),
        (2, "a", "42"),
        (3, "b", None),
        (4, None, "bank"),
    ]
    return spark.createDataFrame(rows, "story_id bigint, site string, text string")


@pytest.fixture
def words(spark):
    return make_points_df(spark, [[2.0], [-1.0]], word=["river", "bank"])


def has_story_word_aggregate(df):
    return re.search(r"Aggregate\(keys=\[story_id[^\]]* word#", get_physical_plan(df))


def test_vocabulary_and_coverage_avoid_story_word_aggregate(stories, words):
    vocabulary_df = story_reports.build_vocabulary(stories)
    coverage_df = story_reports.coverage_by_site(stories, words)
    assert not has_story_word_aggregate(vocabulary_df) and not has_story_word_aggregate(
        coverage_df
    )
    assert_same_rows(vocabulary_df, [("river", 2, 1), ("bank", 2, 2), ("zzz", 1, 1)])
    expected = [("a", 2, 1, 4, 3, 0.75, "zzz"), ("b", 1, 1, 0, 0, None, None)]
    assert_same_rows(coverage_df, [*expected, (None, 1, 0, 1, 1, 1.0, None)])


def test_tag_all_stories_avoids_story_word_aggregate(stories, words):
    tags_df = tagging.tag_all_stories(
        stories, tagging.build_averaged_lexicon(words, MODEL)
    )
    assert not has_story_word_aggregate(tags_df)
    expected = [(1, 3, 1, [0, 1]), (2, 0, 0, []), (3, 0, 0, []), (4, 1, 0, [1, 0])]
    assert_same_rows(tags_df.drop("scores"), expected)


def test_tag_by_votes_avoids_story_word_aggregate(stories, words):
    votes_df = tagging.tag_by_votes(stories, tagging.build_hard_lexicon(words, MODEL))
    assert not has_story_word_aggregate(votes_df)
    assert_same_rows(votes_df, [(1, 0, 2, 2 / 3), (1, 1, 1, 1 / 3), (4, 1, 1, 1.0)])


def test_large_lexicon_join_prunes_keys_other_than_story_id(stories, words):
    keys = ["story_id", "site"]
    stories = stories.replace(4, None, "story_id")
    large_lexicon = tagging.build_soft_lexicon(words, MODEL, broadcast_bytes=0)
    scores_df = tagging.score_stories(stories, large_lexicon, keys)
    (scoring_node,) = re.findall(r"MapInArrow.*", get_physical_plan(scores_df))
    assert "site" not in scoring_node
    broadcast_lexicon = tagging.build_soft_lexicon(words, MODEL)
    assert_same_rows(scores_df, tagging.score_stories(stories, broadcast_lexicon, keys))
