"""Topic quality metrics: holdout accuracy against editorial categories, and NPMI coherence."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import get_story_tokens
from topicloom.mixture import Mixture
from topicloom.operators.ranking import top_n_per_group
from topicloom.operators.scoring import score_with_model, join_component_reports
from topicloom.operators.tagging import top_n_topics, explode_tokens
from topicloom.runtime import materialize

# Each of a topic's top words uses one bit of a bigint bitmask.
_MAX_TOP_WORDS = 63


def holdout_accuracy(
    scores: DataFrame, is_training: Column, model: Mixture
) -> DataFrame:
    """Label each topic with its most frequent training ``category`` and evaluate on the holdout set.

    ``scores`` is the output of ``tagging.score_stories``; each story is assigned to its main topic.
    ``n_baseline`` counts the test stories that a majority-class baseline would classify correctly.
    Ties between categories are broken by code point order.
    """
    topic = top_n_topics("scores", 1)[0]["component"].alias("component")
    counts = (
        scores.select(topic, "category", is_training.alias("trains"))
        .groupBy("component", "category")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_test"),
        )
    )
    counts = materialize(counts, "topic-categories")
    category = F.col("category")
    n_train = F.col("n_train")
    sort_key = F.when(n_train > 0, F.struct(-n_train, category))
    category_totals = counts.groupBy("category").agg(F.sum("n_train").alias("n_train"))
    baseline_category = category_totals.agg(F.min_by("category", sort_key)).first()[0]

    topics = counts.groupBy("component").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.min_by("category", sort_key).alias("category"),
        F.min_by("n_test", sort_key).alias("n_correct"),
        F.sum(F.when(category == F.lit(baseline_category), F.col("n_test"))).alias(
            "n_baseline"
        ),
    )
    topics = join_component_reports(model, topics).fillna(0)
    accuracy = F.try_divide("n_correct", "n_test").alias("accuracy")
    return topics.select(*topics.columns[:-1], accuracy, "n_baseline")


def compute_coherence(
    stories: DataFrame, words: DataFrame, model: Mixture, n: int = 10
) -> DataFrame:
    """Return each topic's top ``n`` ``words`` by document frequency and their ``coherence``.

    ``coherence`` is the mean normalised pointwise mutual information of the word pairs (Bouma,
    2009): -1 if they never co-occur, 1 if they always do, and null with fewer than two words. Each
    of the unique ``words`` is assigned to the topic with the highest unweighted density.
    """
    if not 2 <= n <= _MAX_TOP_WORDS:
        raise ValueError(f"a topic is judged by 2 to {_MAX_TOP_WORDS} words, not {n}")
    distinct_tokens = stories.select(
        "story_id", F.array_distinct(get_story_tokens(stories)).alias("tokens")
    )
    distinct_tokens = materialize(distinct_tokens, "distinct-tokens")
    doc_frequencies = explode_tokens(distinct_tokens, []).groupBy("word").count()
    corpus_words = words.select("word", "features").join(
        doc_frequencies.hint("merge"), "word"
    )
    corpus_words = score_with_model(corpus_words, model, "component").drop("features")
    top_words = materialize(
        top_n_per_group(corpus_words, ["component"], [F.desc("count"), "word"], n),
        "words",
    )

    # At most n words per topic are broadcast. Stories are grouped by a bitmask of the topic's words
    # they contain, which avoids generating word pairs per story.
    bitmasks = (
        explode_tokens(distinct_tokens)
        .join(F.broadcast(top_words), "word")
        .groupBy("story_id", "component")
        .agg(F.bit_or(F.expr("shiftleft(1L, rank - 1)")).alias("held"))
    )
    scores = _mean_npmi(
        bitmasks.groupBy("component", "held").count(), n, distinct_tokens.count()
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    word_lists = top_words.groupBy("component").agg(ranked_words.alias("words"))
    return join_component_reports(model, word_lists, scores).withColumn(
        "words", F.coalesce("words", F.array())
    )


def _mean_npmi(bitmask_counts: DataFrame, n: int, n_stories: int) -> DataFrame:
    """Compute each topic's mean NPMI from the story ``count`` per ``held`` word bitmask."""
    bit_pairs = [[a, b] for a, b in combinations(range(n), 2)]
    has_a, has_b = (F.getbit("held", F.col("bits")[side]) for side in (0, 1))
    count = F.col("count")
    pair_counts = (
        bitmask_counts.withColumn("bits", F.explode(F.lit(bit_pairs)))
        .groupBy("component", "bits")
        .agg(
            F.sum(count * has_a).alias("with_a"),
            F.sum(count * has_b).alias("with_b"),
            F.sum(count * has_a * has_b).alias("with_both"),
        )
    )
    joint_count = F.col("with_both")
    lift = joint_count / F.col("with_a") * n_stories / F.col("with_b")
    npmi = (
        F.when(joint_count == 0, -1.0)
        .when(joint_count == n_stories, 1.0)
        .otherwise(F.ln(lift) / F.ln(n_stories / joint_count))
    )
    return (
        pair_counts.filter("with_b > 0")
        .groupBy("component")
        .agg(F.avg(npmi).alias("coherence"))
    )
