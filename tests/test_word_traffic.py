"""Test the shuffle volume of word2vec training, using a synthetic vocabulary."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.helpers import assert_same_rows, cogrouped_rows, disk_use, collect_rows
from topicloom.operators import word2vec


def test_vectors_are_shuffled_to_one_batch_of_blocks_at_a_time(spark):
    words = [first + second for first in "abcde" for second in "abcdefgh"]
    texts = np.random.default_rng(0).choice(words, (50, 40))
    stories_df = spark.createDataFrame(
        [(" ".join(text),) for text in texts], "text string"
    )
    settings = word2vec.SkipGramSettings(epochs=1, block_pairs=300)
    with cogrouped_rows(spark) as row_counts:
        assert (
            word2vec.word_vectors(stories_df, width=4, settings=settings).count() == 40
        )
    assert max(vector_count.value for _, vector_count in row_counts) <= 3 * 40
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_cooccurrences_are_shuffled_as_arrays_and_fully_counted_in_long_story(spark):
    words = list("abcdefg")
    rng = np.random.default_rng(0)
    texts = [rng.choice(words, 2**18 + 9).tolist(), ["a", "rare", "b"], ["c"], [], None]
    expected = Counter({(word, word): 1.0 for word in words})
    for text in texts[:-1]:
        for offset, weight in (1, 1.0), (2, 0.5):
            for (a, b), count in Counter(zip(text, text[offset:])).items():
                expected[a, b] += weight * count
                expected[b, a] += weight * count
    vocabulary_df = spark.createDataFrame(
        [(word,) for word in [*words, "rare"]], "word string"
    )
    vocabulary_df = vocabulary_df.selectExpr(
        "word", "xxhash64(word) as id", "1000L as occurrences"
    )
    word_ids = dict(collect_rows(vocabulary_df.select("word", "id")))
    sentences_df = spark.createDataFrame(pa.table({"words": texts}))
    with cogrouped_rows(spark) as row_counts:
        contexts_df = word2vec.context_rows(
            sentences_df, vocabulary_df.filter("word != 'rare'"), 2, row_contexts=4
        )
    assert_same_rows(
        contexts_df.selectExpr(
            "id", "part", "inline(arrays_zip(contexts, counts))"
        ).filter("counts > 0"),
        [
            (word_ids[a], word_ids[b] % 2, word_ids[b], count)
            for (a, b), count in expected.items()
            if a != "rare"
        ],
    )
    assert row_counts[0][1].value < len(expected)


def make_random_scrapes(spark):
    words = [first + second for first in "abcde" for second in "abcdefgh"]
    texts = np.random.default_rng(0).choice(words, (50, 40))
    rows = [(story_id, 0, " ".join(text)) for story_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "story_id bigint, scraped_at bigint, text string"
    )


def test_blocks_run_in_separate_tasks_and_share_one_copy_of_vectors(spark, monkeypatch):
    staged_row_counts = []
    original_read = word2vec._off_shelf

    def read_spy(staged_df, position):
        staged_row_counts.append(staged_df.count())
        return original_read(staged_df, position)

    monkeypatch.setattr(word2vec, "_off_shelf", read_spy)
    settings = word2vec.SkipGramSettings(epochs=1, block_pairs=300)
    with disk_use(spark) as disk_snapshots:
        vectors_df = word2vec.word_vectors(
            make_random_scrapes(spark), width=4, settings=settings
        )
    assert staged_row_counts == [40] * 12
    assert max(snapshot["shelves"] for snapshot in disk_snapshots) == 1
    assert sum("/vectors-" in path for path in vectors_df.inputFiles()) == 6


def test_vectors_are_independent_of_counting_and_staging_batch_sizes(
    spark, monkeypatch
):
    def train():
        settings = word2vec.SkipGramSettings(epochs=1, row_contexts=25)
        return collect_rows(
            word2vec.word_vectors(
                make_random_scrapes(spark), width=4, settings=settings
            )
        )

    baseline = train()
    monkeypatch.setattr(word2vec, "MEETINGS_PER_TASK", 3000)
    monkeypatch.setattr(word2vec, "_BLOCKS_PER_SHELF", 2)
    assert_same_rows(train(), baseline, absolute=1e-5)
