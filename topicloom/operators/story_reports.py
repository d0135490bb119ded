"""Corpus reports: vocabulary, site topic profiles, weekly trends and topic co-occurrence.

``stories`` has one row per story, and ``scores`` is the output of ``tagging.score_stories``.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.vectors import rank_key
from topicloom.mixture import Mixture
from topicloom.operators.lookup import LookupTable
from topicloom.operators.neighbours import nearest_neighbours, neighbour_rows
from topicloom.operators.ranking import top_n_per_group
from topicloom.operators.scoring import score_with_model
from topicloom.operators.tagging import (
    TAGS_PER_STORY,
    top_n_topics,
    build_bag_of_words,
    explode_tokens,
    explode_word_counts,
)
from topicloom.operators.vectors import l2_normalize
from topicloom.runtime import materialize


def build_vocabulary(stories: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``occurrences`` and document frequency (``n_stories``)."""
    word_counts = explode_word_counts(stories, []).filter(F.col("word").isNotNull())
    return word_counts.groupBy("word").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("n_stories")
    )


def coverage_by_site(stories: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return each site's fraction of known tokens and its most frequent unknown word."""
    lookup = LookupTable(
        known_words.select("word", F.lit(True).alias("known")).distinct(), "word", 8
    )
    keys = ["story_id", "site"]
    indexed_words = F.posexplode_outer("words").alias("at", "counted")
    words = build_bag_of_words(stories, keys).select(*keys, indexed_words)
    words = words.select(*keys, "at", "counted.*").fillna(0, "count")
    # A story's known tokens all share one group. Count each story once, at its first word.
    unknown_word = F.when(F.col("known").isNull(), F.col("word")).alias("unknown")
    per_story = (
        lookup.join(words, "left")
        .groupBy("story_id", "site", unknown_word)
        .agg(
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_stories"),
            F.sum("count").alias("tokens"),
            F.sum(F.when(F.col("known"), F.col("count")).otherwise(0)).alias(
                "known_tokens"
            ),
        )
    )
    per_word = per_story.groupBy("site", "unknown").agg(
        F.sum("n_stories").alias("n_stories"),
        F.count_if(F.col("known_tokens") > 0).alias("tagged"),
        F.sum("tokens").alias("tokens"),
        F.sum("known_tokens").alias("known_tokens"),
    )
    sort_key = F.when(
        F.col("unknown").isNotNull(), F.struct(-F.col("tokens"), "unknown")
    )
    return per_word.groupBy("site").agg(
        F.sum("n_stories").alias("n_stories"),
        (F.sum("n_stories") - F.sum("tagged")).alias("untagged"),
        F.sum("tokens").alias("tokens"),
        F.sum("known_tokens").alias("known_tokens"),
        F.try_divide(F.sum("known_tokens"), F.sum("tokens")).alias("coverage"),
        F.min_by("unknown", sort_key).alias("top_unknown"),
    )


def topic_keywords(
    stories: DataFrame,
    words: DataFrame,
    model: Mixture,
    n: int = 10,
    threshold: float = 0.2,
) -> DataFrame:
    """Return each topic's top ``n`` words by ``mass`` (posterior times occurrences in the stories).

    A word is a candidate only for topics where its posterior is at least ``threshold``. Tokens are
    aggregated before joining to the unique ``words``, so the join is one-to-one.
    """
    counts = (
        explode_tokens(stories, [])
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    scored_words = score_with_model(
        words.join(counts.hint("merge"), "word"), model, "posteriors"
    )
    candidates = (
        scored_words.select(
            "word", "occurrences", F.posexplode("posteriors").alias("component", "p")
        )
        .filter(F.col("p") >= threshold)
        .withColumn("mass", F.col("p") * F.col("occurrences"))
    )
    top_words = top_n_per_group(
        candidates, ["component"], [rank_key("mass", 6).desc(), "word"], n
    )
    return top_words.select("component", "rank", "word", "occurrences", "mass")


def top_stories(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stories by ``score`` for each ``component``, ranked from 1."""
    order_by = [rank_key("score", 9).desc(), "story_id"]
    return top_n_per_group(_explode_scores(scores), ["component"], order_by, n)


def weekly_trends(scores: DataFrame) -> DataFrame:
    """Return each topic's mean score per week of ``published_at`` and its week-over-week change."""
    week = F.trunc(F.col("published_at").cast("date"), "week").alias("week")
    dated_scores = scores.filter(F.col("published_at").isNotNull()).select(
        week, "scores"
    )
    # The window input is small: one row per topic and calendar week.
    window = Window.partitionBy("component").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(window)) == 7
    share_change = F.when(is_consecutive, F.col("share") - F.lag("share").over(window))
    return _aggregate_topic_shares(dated_scores, "week").withColumn(
        "share_change", share_change
    )


def site_profiles(scores: DataFrame) -> DataFrame:
    """Return each topic's mean score per ``site`` and its ``excess`` over the corpus-wide mean."""
    site_shares = materialize(_aggregate_topic_shares(scores, "site"), "site-shares")
    weighted_mean = F.sum(F.col("share") * F.col("n_stories")) / F.sum("n_stories")
    # Safe to broadcast: one row per topic, regardless of corpus size.
    overall_shares = F.broadcast(
        site_shares.groupBy("component").agg(weighted_mean.alias("overall"))
    )
    excess = (F.col("share") - F.col("overall")).alias("excess")
    return site_shares.join(overall_shares, "component").select(
        *site_shares.columns, excess
    )


def topic_cooccurrence(scores: DataFrame) -> DataFrame:
    """Return ``n_stories`` and ``lift`` for each pair of topics tagged on the same story."""
    tags = F.sort_array(top_n_topics("scores", TAGS_PER_STORY)["component"])
    # Include self-pairs so that the same aggregation also yields each topic's story count.
    pairs = [
        F.struct(
            F.get("tags", a).alias("component_a"), F.get("tags", b).alias("component_b")
        )
        for a, b in combinations_with_replacement(range(TAGS_PER_STORY), 2)
    ]
    pair_counts = (
        scores.select(tags.alias("tags"))
        .select(F.posexplode(F.array(*pairs)).alias("at", "pair"))
        .groupBy("pair.component_a", "pair.component_b")
        .agg(
            F.count("*").alias("n_stories"),
            F.count_if(F.col("at") == 0).alias("first_of"),
        )
    )
    # The window input is small: one row per pair of topics.
    topic_count = F.max(
        F.when(F.col("component_a") == F.col("component_b"), F.col("n_stories"))
    )
    count_a, count_b = (
        topic_count.over(Window.partitionBy(side))
        for side in ("component_a", "component_b")
    )
    n_tagged = F.sum("first_of").over(Window.partitionBy())
    lift = (F.col("n_stories") / count_a * n_tagged / count_b).alias("lift")
    pair_lifts = pair_counts.select("component_a", "component_b", "n_stories", lift)
    return pair_lifts.filter(F.col("component_a") < F.col("component_b"))


def related_stories(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return each story's ``n`` nearest neighbours by cosine ``similarity`` of topic scores."""
    unit_vectors = l2_normalize(
        scores.select("story_id", "scores").toDF("id", "features")
    )
    # For unit vectors, cosine similarity decreases monotonically with Euclidean distance.
    return neighbour_rows(
        nearest_neighbours(materialize(unit_vectors, "topic-mixes"), n)
    ).select(
        F.col("id").alias("story_id"),
        "rank",
        F.col("neighbour_id").alias("other_id"),
        (1 - F.col("distance") ** 2 / 2).alias("similarity"),
    )


def _explode_scores(scores: DataFrame) -> DataFrame:
    exploded = scores.select(
        "*", F.posexplode_outer("scores").alias("component", "score")
    )
    return exploded.drop("scores")


def _aggregate_topic_shares(scores: DataFrame, group_column: str) -> DataFrame:
    grouped = _explode_scores(scores).groupBy(group_column, "component")
    return grouped.agg(F.count("*").alias("n_stories"), F.avg("score").alias("share"))
