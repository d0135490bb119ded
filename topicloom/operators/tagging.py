"""Tag stories with topics by aggregating the topics of their words.

A lexicon maps each known word to its model output. It is joined to each story's word counts
through a ``LookupTable``, so frequent words do not cause partition skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.arrays import iter_row_chunks, to_lists, to_matrix
from topicloom.functions.barriers import evaluate_once
from topicloom.functions.gaussians import (
    EIGENVALUE_CUTOFF,
    MAX_NARROW_WIDTH,
    GaussianComponents,
    compute_responsibilities,
)
from topicloom.functions.scores import mean_posteriors
from topicloom.functions.text import tokenize, get_story_tokens
from topicloom.functions.vectors import (
    divide_by_scalar,
    is_valid_vector,
    rank_key,
    sum_vectors,
)
from topicloom.mixture import Mixture
from topicloom.operators.lookup import (
    MAX_BROADCAST_BYTES,
    PROBE_SAMPLE_FRACTION,
    LookupTable,
)
from topicloom.operators.ranking import latest, top_n_per_group
from topicloom.operators.scoring import score_with_model
from topicloom.runtime import materialize

TAGS_PER_STORY = 3
# Size limit for the frequent words that are broadcast when the full lexicon is too large.
MAX_FREQUENT_WORDS_BYTES = 16 * 2**20

# Longer words are never treated as frequent, so limiting the word count also bounds the size.
_BYTES_PER_FREQUENT_WORD = 64
# Per-entry overhead of Spark's hash table.
_ENTRY_OVERHEAD_BYTES = 128
# Raw vectors are rescored for every story that uses the word, so only a few are worth storing.
_MAX_VECTORS_PER_WORD = 8


@dataclass(frozen=True)
class SoftLexicon:
    """A lookup of known words that provides their posteriors under ``model``.

    Entries in ``words`` store precomputed ``posteriors``. For a low-dimensional model they store
    the word's ``features`` instead, which are much smaller to transfer and cheap to score.
    """

    words: LookupTable
    model: Mixture
    cutoff: float

    @property
    def is_scored(self) -> bool:
        return "posteriors" in self.words.table.columns

    def table(self) -> DataFrame:
        """Return every known ``word`` with its ``posteriors``."""
        return self.scored(self.words.table)

    def scored(self, entries: DataFrame) -> DataFrame:
        """Add ``posteriors`` to rows containing entries of ``words``, unless already present."""
        if self.is_scored:
            return entries
        return score_with_model(
            entries, self.model, "posteriors", cutoff=self.cutoff
        ).drop("features")


class _CompactLexicon(SoftLexicon):
    """A lexicon where words with few vectors store ``coordinates`` and null ``posteriors`` until scored."""

    def scored(self, entries: DataFrame) -> DataFrame:
        mean = mean_posteriors("coordinates", self.model, self.cutoff)
        return entries.withColumn("posteriors", F.coalesce("posteriors", mean)).drop(
            "coordinates"
        )


def build_soft_lexicon(
    words: DataFrame,
    model: Mixture,
    cutoff: float = EIGENVALUE_CUTOFF,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> SoftLexicon:
    """Build a lexicon for soft tagging from unique words and their ``features``."""
    entries = words.select("word", "features")
    vector_length = model.width
    if model.width > MAX_NARROW_WIDTH:
        entries = score_with_model(entries, model, "posteriors", cutoff=cutoff).drop(
            "features"
        )
        vector_length = model.k
    return SoftLexicon(
        LookupTable(entries, "word", 8 * vector_length, broadcast_bytes), model, cutoff
    )


def build_averaged_lexicon(
    vectors: DataFrame,
    model: Mixture,
    cutoff: float = EIGENVALUE_CUTOFF,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> SoftLexicon:
    """Like ``build_soft_lexicon``, but average the posteriors over each word's multiple vectors.

    For a low-dimensional model, a few raw vectors are smaller than their mean posteriors, so
    scoring is deferred until use. Words with more vectors are partially aggregated before the
    shuffle to avoid skew.
    """
    entry_bytes = 8 * model.k
    max_vectors = min(_MAX_VECTORS_PER_WORD, model.k // model.width)
    if model.width > MAX_NARROW_WIDTH or not max_vectors:
        entries = _average_word_posteriors(vectors, model, cutoff)
        return SoftLexicon(
            LookupTable(entries, "word", entry_bytes, broadcast_bytes), model, cutoff
        )

    counts = vectors.groupBy("word").count().filter(F.col("count") > max_vectors)
    over_limit_words = LookupTable(
        counts, "word", 8, min(broadcast_bytes, MAX_FREQUENT_WORDS_BYTES)
    )
    # LookupTable salts hot keys using scalar columns only, so add a hash of the array as a salt.
    salted = vectors.select("word", "features", F.xxhash64("features").alias("_salt"))
    flagged = over_limit_words.join(salted, "left")
    can_defer = (
        F.isnull("count")
        & F.isnotnull("word")
        & is_valid_vector("features", model.width)
    )
    coordinates = F.flatten(F.collect_list("features")).alias("coordinates")
    deferred = flagged.filter(can_defer).groupBy("word").agg(coordinates)
    averaged = _average_word_posteriors(flagged.filter(~can_defer), model, cutoff)
    entries = deferred.unionByName(averaged, allowMissingColumns=True)
    return _CompactLexicon(
        LookupTable(entries, "word", entry_bytes, broadcast_bytes), model, cutoff
    )


def _average_word_posteriors(
    vectors: DataFrame, model: Mixture, cutoff: float
) -> DataFrame:
    scored = score_with_model(
        vectors.select("word", "features"), model, "posteriors", cutoff=cutoff
    )
    total = sum_vectors("posteriors", model.k).alias("total")
    sums = scored.groupBy("word").agg(total, F.count("*").alias("count"))
    return sums.select(
        "word", divide_by_scalar("total", F.col("count")).alias("posteriors")
    )


def build_hard_lexicon(
    words: DataFrame, model: Mixture, **options: float
) -> LookupTable:
    """Map each of the unique words to the ``component`` with the highest unweighted density."""
    assignments = score_with_model(words, model, "component", **options).select(
        "word", "component"
    )
    return LookupTable(assignments, "word", value_bytes=8)


def get_latest_stories(scrapes: DataFrame, *columns: str) -> DataFrame:
    """Return ``scraped_at``, ``text`` and any extra ``columns`` from each story's latest scrape."""
    projected = scrapes.select("story_id", "scraped_at", "text", *columns)
    return latest(projected, "story_id", ["scraped_at"])


def materialize_tokens(stories: DataFrame) -> DataFrame:
    """Materialize each ``story_id`` with its ``tokens``, for jobs that scan them more than once."""
    return materialize(
        stories.select("story_id", tokenize("text").alias("tokens")), "tokens"
    )


def explode_tokens(
    stories: DataFrame, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Return one row per token occurrence, with the story's ``keys`` and the ``word``."""
    return stories.select(*keys, F.explode(get_story_tokens(stories)).alias("word"))


def build_bag_of_words(
    stories: DataFrame, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Return each story's ``keys`` and distinct ``words``, as structs of ``word`` and ``count``.

    Tokens are sorted and run-length encoded within each row, so a task holds only one story's
    words in memory at a time.
    """

    def is_run_end(end: Column) -> Column:
        return ~F.get("_sorted", end - 1).eqNullSafe(F.get("_sorted", end))

    def to_word_count(end: Column, index: Column) -> Column:
        count = (end - F.coalesce(F.get("_ends", index - 1), F.lit(0))).cast("long")
        return F.struct(F.get("_sorted", end - 1).alias("word"), count.alias("count"))

    sorted_tokens = stories.select(
        *keys, evaluate_once(F.sort_array(get_story_tokens(stories))).alias("_sorted")
    )
    run_ends = F.filter(F.sequence(F.lit(0), F.array_size("_sorted")), is_run_end)
    return sorted_tokens.withColumn("_ends", run_ends).select(
        *keys, F.transform("_ends", to_word_count).alias("words")
    )


def explode_word_counts(
    stories: DataFrame, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Return one row per story and ``word`` with its ``count``; both are null if it has no tokens."""
    return build_bag_of_words(stories, keys).select(*keys, F.inline_outer("words"))


def join_known_words(
    stories: DataFrame, lexicon: LookupTable, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Return one row per story and known ``word``, with its ``count`` and lexicon entry."""
    probe = explode_word_counts(stories.sample(PROBE_SAMPLE_FRACTION, seed=0), keys)
    return lexicon.join(explode_word_counts(stories, keys), probe=probe)


def score_stories(
    stories: DataFrame, lexicon: SoftLexicon, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Return each story's number of ``known_tokens`` and their mean posteriors as ``scores``.

    Stories without known tokens are dropped. The first of ``keys`` uniquely identifies a story,
    and the rest are passed through.
    """
    story_key, *passthrough_keys = keys
    if lexicon.words.fits or not passthrough_keys:
        return _average_story_posteriors(
            join_known_words(stories, lexicon.words, keys), lexicon, keys
        )
    # A large lexicon needs a shuffle join. Rejoin the other keys later to avoid shuffling them per word.
    scores = score_stories(stories, lexicon, [story_key]).withColumnRenamed(
        story_key, "_story"
    )
    join_condition = F.col(story_key).eqNullSafe(F.col("_story"))
    return (
        stories.select(*keys).join(scores.hint("merge"), join_condition).drop("_story")
    )


def _average_story_posteriors(
    known_words: DataFrame, lexicon: SoftLexicon, keys: Sequence[str]
) -> DataFrame:
    if lexicon.is_scored:
        partials = lexicon.scored(known_words).withColumnRenamed(
            "count", "known_tokens"
        )
        total = sum_vectors("posteriors", lexicon.model.k, weight="known_tokens")
    else:
        if not lexicon.words.fits:
            # The shuffle join spreads each story across partitions. Repartition before scoring,
            # since low-dimensional features are much cheaper to shuffle than posteriors.
            known_words = known_words.repartition(keys[0]).sortWithinPartitions(keys[0])
        key_fields = [
            f"`{name}` {dtype}" for name, dtype in known_words.select(*keys).dtypes
        ]
        schema = ", ".join(
            [*key_fields, "known_tokens bigint", "posteriors array<double>"]
        )
        sum_posteriors = partial(
            _sum_posteriors_by_story, GaussianComponents(lexicon.model, lexicon.cutoff)
        )
        partials = known_words.select(*keys, "count", "features").mapInArrow(
            sum_posteriors, schema
        )
        total = sum_vectors("posteriors", lexicon.model.k)
    n_tokens = F.sum("known_tokens").alias("known_tokens")
    sums = partials.groupBy(*keys).agg(n_tokens, total.alias("scores"))
    return sums.withColumn("scores", divide_by_scalar("scores", F.col("known_tokens")))


def _sum_posteriors_by_story(
    gaussians: GaussianComponents, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum token counts and count-weighted posteriors over consecutive rows of the same story."""
    k = gaussians.k
    for batch in batches:
        story_ids = batch[0].to_numpy(zero_copy_only=False)
        counts = batch["count"].to_numpy()
        is_run_start = np.append(True, story_ids[1:] != story_ids[:-1])
        run_ids = is_run_start.cumsum() - 1
        sums = np.zeros((run_ids[-1] + 1, k))
        columns = to_matrix(batch["features"]), counts, run_ids
        for points, chunk_counts, chunk_run_ids in zip(
            *(iter_row_chunks(column, k) for column in columns)
        ):
            posteriors, _ = compute_responsibilities(gaussians.log_terms(points))
            unique_run_ids, run_starts = np.unique(chunk_run_ids, return_index=True)
            sums[unique_run_ids] += np.add.reduceat(
                posteriors * chunk_counts, run_starts, axis=1
            ).T
        run_keys = batch.drop_columns(["count", "features"]).filter(is_run_start)
        n_tokens = pa.array(np.add.reduceat(counts, np.flatnonzero(is_run_start)))
        with_counts = run_keys.append_column("known_tokens", n_tokens)
        yield with_counts.append_column("posteriors", to_lists(sums))


def top_n_topics(scores: Column | str, n: int, decimals: int = 9) -> Column:
    """Return the ``n`` highest scores as structs of ``rank``, ``component`` and ``score``.

    Scores are compared to ``decimals`` places, with ties broken by the lowest component.
    """
    sortable_scores = F.transform(
        scores,
        lambda score, topic: F.struct(
            -rank_key(score, decimals), topic.alias("component"), score.alias("score")
        ),
    )
    return F.transform(
        F.slice(F.sort_array(sortable_scores), 1, n),
        lambda entry, index: F.struct(
            (index + 1).alias("rank"),
            entry["component"].alias("component"),
            entry["score"].alias("score"),
        ),
    )


def tag_documents(
    stories: DataFrame,
    lexicon: SoftLexicon,
    keys: Sequence[str] = ("story_id",),
    n: int = TAGS_PER_STORY,
    decimals: int = 9,
) -> DataFrame:
    """Return each document's top ``n`` topics: ``rank``, ``component``, ``score``, ``known_tokens``."""
    tags = F.inline(top_n_topics("scores", n, decimals))
    return score_stories(stories, lexicon, keys).select(*keys, tags, "known_tokens")


def tag_all_stories(
    stories: DataFrame,
    lexicon: SoftLexicon,
    n: int = TAGS_PER_STORY,
    common_bytes: int = MAX_FREQUENT_WORDS_BYTES,
) -> DataFrame:
    """Return each story's known and unknown token counts and top ``n`` ``components`` and ``scores``.

    Both arrays are empty for a story without known tokens, such as one with null text.
    """
    k, count = lexicon.model.k, F.col("count")
    if not lexicon.is_scored:
        lexicon = replace(lexicon, words=LookupTable(lexicon.table(), "word", 8 * k))
    words = _join_posteriors(stories, lexicon, common_bytes).select(
        "story_id",
        # A story without tokens still needs a non-null weight for its zero vector.
        F.coalesce(count, F.lit(1)).alias("count"),
        F.coalesce(count, F.lit(0)).alias("tokens"),
        F.when(F.col("posteriors").isNotNull(), count).otherwise(0).alias("known"),
        F.coalesce("posteriors", F.array_repeat(F.lit(0.0), k)).alias("posteriors"),
    )
    sums = words.groupBy("story_id").agg(
        F.sum("known").alias("known_tokens"),
        F.sum(F.col("tokens") - F.col("known")).alias("unknown_tokens"),
        sum_vectors("posteriors", k, weight="count").alias("total"),
    )
    n_known = F.col("known_tokens")
    top_topics = F.when(
        n_known > 0, top_n_topics(divide_by_scalar("total", n_known), n)
    ).otherwise(F.array())
    return sums.withColumn("best", top_topics).select(
        "story_id",
        "known_tokens",
        "unknown_tokens",
        F.col("best.component").alias("components"),
        F.col("best.score").alias("scores"),
    )


def _join_posteriors(
    stories: DataFrame, lexicon: SoftLexicon, common_bytes: int
) -> DataFrame:
    """Like ``explode_word_counts``, but left join the ``posteriors`` of known words.

    For a large lexicon, only the most frequent words are broadcast. They account for most tokens,
    so only the rarer words go through a shuffle join.
    """
    if lexicon.words.fits:
        return explode_word_counts(stories).join(
            F.broadcast(lexicon.table()), "word", "left"
        )
    bag_of_words = materialize(build_bag_of_words(stories), "counted-words")
    probe = bag_of_words.sample(PROBE_SAMPLE_FRACTION, seed=0).select(
        F.explode("words.word").alias("word")
    )
    frequent_entries = F.broadcast(
        _select_frequent_entries(probe, lexicon, common_bytes)
    )
    words = bag_of_words.select("story_id", F.inline_outer("words")).filter(
        ~F.col("count").eqNullSafe(0)
    )
    rare_words = lexicon.words.join(
        words.join(frequent_entries, "word", "anti"), "left", probe
    )
    if "coordinates" in rare_words.columns:
        # Repartition by story before scoring, since coordinates are much smaller than posteriors.
        rare_words = rare_words.repartition("story_id")
    return words.join(frequent_entries, "word").unionByName(lexicon.scored(rare_words))


def _select_frequent_entries(
    probe: DataFrame, lexicon: SoftLexicon, max_bytes: int
) -> DataFrame:
    """Return the probe's most frequent words that fit in ``max_bytes``, with ``posteriors`` if known."""
    n = max_bytes // (
        8 * lexicon.model.k + _BYTES_PER_FREQUENT_WORD + _ENTRY_OVERHEAD_BYTES
    )
    counts = (
        probe.filter(F.octet_length("word") <= _BYTES_PER_FREQUENT_WORD)
        .groupBy("word")
        .count()
    )
    frequent_words = counts.orderBy(F.desc("count"), "word").limit(n).select("word")
    frequent_words = materialize(frequent_words, "common-words")
    known_entries = lexicon.scored(
        lexicon.words.table.join(F.broadcast(frequent_words), "word", "semi")
    )
    return materialize(
        frequent_words.join(F.broadcast(known_entries), "word", "left"),
        "common-entries",
    )


def tag_latest_versions(
    scrapes: DataFrame, lexicon: SoftLexicon, n: int = TAGS_PER_STORY
) -> DataFrame:
    """Return one row per story with its latest ``scraped_at`` and that version's ``tags``.

    ``tags`` is null for a story without known tokens. When upserted, such a row acts as a
    tombstone: it deletes the story's tags and prevents an older version from restoring them.
    """
    latest_versions = scrapes.groupBy("story_id").agg(
        F.max("scraped_at").alias("scraped_at")
    )
    scores = score_stories(get_latest_stories(scrapes), lexicon)
    tagged = scores.select("story_id", top_n_topics("scores", n).alias("tags"))
    return latest_versions.join(tagged.hint("merge"), "story_id", "left")


def tag_by_votes(
    stories: DataFrame, lexicon: LookupTable, min_share: float = 0.1
) -> DataFrame:
    """Return each story's topics that get at least ``min_share`` of its known tokens' ``votes``."""
    known_words = join_known_words(stories, lexicon)
    votes = known_words.groupBy("story_id", "component").agg(
        F.sum("count").alias("votes")
    )
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("story_id"))
    return votes.withColumn("share", share).filter(F.col("share") >= min_share)


def find_evidence_words(
    stories: DataFrame, lexicon: SoftLexicon, n: int = 5
) -> DataFrame:
    """Return each story's top ``n`` words by ``contribution`` to its main topic's score."""
    known_words = materialize(join_known_words(stories, lexicon.words), "known-words")
    topic = top_n_topics("scores", 1)[0]["component"].alias("component")
    main_topics = _average_story_posteriors(known_words, lexicon, ["story_id"]).select(
        "story_id", topic, "known_tokens"
    )
    mass = F.col("count") * F.col("posteriors")[F.col("component")]
    contributions = lexicon.scored(
        known_words.join(main_topics.hint("merge"), "story_id")
    ).select(
        "story_id",
        "component",
        "word",
        (mass / F.col("known_tokens")).alias("contribution"),
    )
    order_by = [rank_key("contribution", 9).desc(), "word"]
    top_words = top_n_per_group(contributions, ["story_id"], order_by, n)
    return top_words.select("story_id", "rank", "component", "word", "contribution")
