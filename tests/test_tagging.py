"""Test story tags against closed-form values, and fallbacks for vocabularies too large to broadcast."""

import itertools
import math

import numpy as np
import pytest

from tests import brute_force as bf
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    make_points_df,
    collect_rows,
    setting,
)
from topicloom.mixture import Mixture
from topicloom.operators import tagging
from topicloom.operators.lookup import LookupTable
from topicloom.operators.word2vec import SkipGramSettings, word_vectors
from topicloom.plans.stories_sql import STORY_TAGS
from topicloom.sources import tables


def test_story_score_is_mean_posterior_of_known_tokens(spark):
    model = Mixture.from_means([[0.5], [-0.5]], 1.0)
    words_df = make_points_df(
        spark, [[math.log(9)], [math.log(3 / 7)]], word=["river", "bank"]
    )
    texts = [
        (1, "River river bank zzz"),
        (2, "zzz"),
        (3, None),
        (4, "bank " * 25_000 + "river"),
    ]
    stories_df = spark.createDataFrame(texts, "story_id bigint, text string")
    tags_df = tagging.tag_documents(
        stories_df, tagging.build_soft_lexicon(words_df, model)
    )
    long_story_score = (0.7 * 25_000 + 0.1) / 25_001
    expected = [(1, 1, 0, 0.7, 3), (1, 2, 1, 0.3, 3)]
    expected += [
        (4, 1, 1, long_story_score, 25_001),
        (4, 2, 0, 1 - long_story_score, 25_001),
    ]
    assert_same_rows(tags_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_spreads_skewed_keys_across_partitions(spark, how):
    lookup_df = spark.createDataFrame(
        [(str(n), n) for n in range(0, 1000, 2)], "key string, value int"
    )
    keys = [*map(str, range(1500)), *["0"] * 1000, *["absent"] * 400, *[None] * 100]
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    joined_df = LookupTable(lookup_df, "key", 8, broadcast_bytes=10_000).join(
        skewed_df, how
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        key_partitions = collect_rows(
            joined_df.selectExpr("key", "spark_partition_id()")
        )
    assert len({partition_id for key, partition_id in key_partitions if key == "0"}) > 1


def test_tags_are_unchanged_when_lexicon_is_not_broadcast(spark, data_dir, duck):
    model = tables.load_saved_model(spark, data_dir, tables.MAP_MODEL)
    words_df = tables.load_latest_positions(spark, data_dir)
    lexicon = tagging.build_soft_lexicon(words_df, model, broadcast_bytes=10_000)
    stories_df = tagging.get_latest_stories(tables.read(spark, data_dir, "stories"))
    assert not lexicon.words.fits
    tags_df = tagging.tag_documents(stories_df, lexicon)
    plan = get_physical_plan(tags_df)
    assert_same_rows(tags_df, duck.execute(STORY_TAGS).fetchall())
    # Expected plan, top down: Python scoring, join, per-story word counts, a single tokenisation.
    tokenise_node = "Generate explode(array(sort_array(regexp_extract_all"
    expected_nodes = (
        "MapInArrow",
        "SortMergeJoin",
        "Generate inline(words",
        tokenise_node,
    )
    positions = [plan.index(node) for node in expected_nodes]
    assert positions == sorted(positions) and plan.count(expected_nodes[-1]) == 1
    assert "regexp_extract_all" not in get_physical_plan(
        tagging.find_evidence_words(stories_df, lexicon)
    )


def test_rare_words_are_trained_regardless_of_block_count(spark):
    rng = np.random.default_rng(0)
    suffixes = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=2)]
    zipf_probs = 1 / np.arange(1, 65) / (1 / np.arange(1, 65)).sum()
    texts = [
        [topic + suffix for suffix in rng.choice(suffixes, 30, p=zipf_probs)]
        for topic in "uvwxyz"
        for _ in range(40)
    ]
    rows = (
        [(" ".join(text),) for text in texts] + [("alone",)] * 5 + [("once",), (None,)]
    )
    stories_df = spark.createDataFrame(rows, "text string")

    def train(**options):
        settings = SkipGramSettings(row_contexts=200, **options)
        vector_rows = sorted(
            collect_rows(word_vectors(stories_df, width=16, settings=settings))
        )
        return map(np.array, zip(*vector_rows))

    words, counts, vectors = train(block_pairs=800)
    np.testing.assert_allclose(list(train())[2], vectors, atol=1e-3)
    assert (
        words[0] == "alone" and np.isfinite(vectors).all() and vectors.any(axis=1).all()
    )
    neighbours = bf.nearest_neighbour_indices(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 10
    )
    doc_term = np.float32([np.isin(words, text) for text in [*texts, ["alone"]]])
    cooccurrence = doc_term.T @ doc_term
    jaccard = cooccurrence / (
        doc_term.sum(axis=0) + doc_term.sum(axis=0)[:, None] - cooccurrence
    )
    rare_indices = np.flatnonzero(counts == 5)[1:]
    assert (
        np.take_along_axis(jaccard, neighbours, axis=1)[rare_indices].mean()
        > 3 * jaccard[rare_indices].mean()
    )
    topics = words.astype("U1")
    assert (
        len(rare_indices) > 10
        and (topics[neighbours[rare_indices]] == topics[rare_indices, None]).mean()
        > 0.95
    )
