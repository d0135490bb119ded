"""Distributed skip-gram word vectors with negative sampling (Mikolov et al., 2013).

The loss depends on a corpus only through its word-context co-occurrence counts (Levy and Goldberg,
2014), so those are computed once. The loss is then minimised by alternating optimisation: in each
pass, blocks of words fetch their context vectors with a join and fit their own vectors. The counts
are symmetric, so the fitted vectors become the context vectors of the next pass.

Training is the same for every word at any scale, and no task holds more than one block. Blocks need
largely the same vectors, so several share a ``shelf``: a stored partition of their deduplicated
vectors. Each task reads its block's counts and vectors directly from storage, without a shuffle.
Blocks run in waves, and each wave's vector partitions are deleted before the next wave starts. Only
a fixed-size sample of noise word vectors is collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_lists, to_matrix
from topicloom.functions.skipgram import NegativeSampling
from topicloom.functions.text import get_story_tokens
from topicloom.functions.vectors import divide_by_scalar, sum_vectors
from topicloom.operators.cooccurrence import (
    MEETINGS_PER_TASK,
    context_rows,
    pile_among,
    pile_count,
)
from topicloom.operators.sampling import DEFAULT_SEED, draw
from topicloom.runtime import (
    Scratch,
    enable_shuffle_cleanup,
    materialize,
    session_setting,
)

MIN_OCCURRENCES = 5

_NUM_NOISE_WORDS = 1024
_PAIRS_PER_BATCH = 2**17
# Each counting wave scans the whole corpus, so the number of waves must not grow with corpus size.
_MAX_WAVES = 4
_BLOCKS_PER_SHELF = 16
# When this is enabled, Spark runs a union of single-partition DataFrames as one task.
_UNION_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"
_VECTOR_SCHEMA = "id bigint, occurrences bigint, features array<float>"


@dataclass(frozen=True)
class SkipGramSettings:
    """Settings for skip-gram training.

    Attributes:
        epochs: Number of epochs, each with one pass for words and one for contexts.
        window: Maximum distance between a word and its context. Closer contexts get more weight.
        negatives: Number of negative samples per observed context.
        subsampling: Corpus frequency above which a context is down-weighted, by the square root
            of this threshold divided by its frequency.
        block_pairs: Approximate maximum word-context pairs per task. Does not affect the result.
        row_contexts: Maximum contexts per row. A word with more is fitted to random subsets of
            its contexts, and the resulting vectors are averaged.
        block_vectors: Approximate maximum context vectors per task. Does not affect the result.
    """

    epochs: int = 2
    window: int = 5
    negatives: int = 5
    subsampling: float = 1e-3
    block_pairs: int = 2**25
    row_contexts: int = 2**16
    block_vectors: int = 2**21

    def most_pairs(self, n_words: int) -> int:
        """Return the maximum number of pairs per block.

        The number of vectors a block needs is bounded by its pair count and the vocabulary size.
        """
        if n_words <= self.block_vectors:
            return self.block_pairs
        return min(self.block_pairs, self.block_vectors)


def word_vectors(
    stories: DataFrame,
    width: int = 100,
    min_occurrences: int = MIN_OCCURRENCES,
    seed: int = DEFAULT_SEED,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train vectors and return each frequent ``word`` with its ``occurrences`` and ``features``.

    Stories are used in full, and context windows never cross story boundaries. The input is
    scanned several times.
    """
    sentences = stories.select(get_story_tokens(stories).alias("words"))
    counts = sentences.select(F.explode("words").alias("word")).groupBy("word").count()
    counts = counts.where(F.col("count") >= min_occurrences).toDF("word", "occurrences")
    vocabulary = materialize(counts.withColumn("id", F.xxhash64("word")), "vocabulary")
    n_words, n_tokens = vocabulary.agg(F.count("*"), F.sum("occurrences")).first()
    if not n_words:
        return counts.withColumn("features", F.lit(None).cast("array<double>"))

    def init_feature(position: Column) -> Column:
        return (F.xxhash64(F.lit(seed), "id", position) / 2.0**63).cast("float")

    initial_features = F.transform(
        F.sequence(F.lit(1), F.lit(width)), init_feature
    ).alias("features")
    vectors = vocabulary.select("id", "occurrences", initial_features)
    spark = stories.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_passes = 2 * settings.epochs
    with Scratch(spark) as scratch, enable_shuffle_cleanup(spark):
        contexts = _Contexts.of(sentences, vocabulary, n_tokens, settings, scratch)
        n_rows, n_pairs = contexts.rows.agg(
            F.count("*"), F.sum(F.size("counts"))
        ).first()
        n_blocks = pile_count(spark, n_pairs, settings.most_pairs(n_words))
        routes = scratch.store(
            _build_routing_table(contexts.rows, vocabulary, n_blocks, parallelism),
            "routes",
        )
        for pass_num in range(1, n_passes + 1):
            training_pass = _TrainingPass(
                vectors, settings.subsampling * n_tokens, settings.negatives, seed
            )
            store, fitted = materialize if pass_num == n_passes else scratch.store, []
            for first_block in range(0, n_blocks, parallelism):
                wave_routes = routes.where(
                    F.col("wave") == first_block // parallelism
                ).drop("wave")
                wave_vectors = scratch.store(
                    wave_routes.join(vectors.hint("merge"), "id"), "shelves", "shelf"
                )
                block_results = [
                    training_pass.run(
                        contexts.block(first_block + offset, n_blocks),
                        _off_shelf(wave_vectors, offset),
                    )
                    for offset in range(min(parallelism, n_blocks - first_block))
                ]
                with session_setting(spark, _UNION_PARTITIONING_CONF, "false"):
                    fitted.append(
                        store(
                            reduce(DataFrame.union, block_results),
                            f"vectors-{pass_num}",
                        )
                    )
                scratch.drop("shelves")
            scratch.drop(f"vectors-{pass_num - 1}")
            vectors = reduce(DataFrame.union, fitted)
            if n_rows > n_words:
                is_split = (
                    2 * settings.window * F.col("occurrences") > settings.row_contexts
                )
                mean = divide_by_scalar(
                    sum_vectors("features", width), F.count("*")
                ).cast("array<float>")
                parts_by_word = vectors.where(is_split).groupBy("id", "occurrences")
                means = store(
                    parts_by_word.agg(mean.alias("features")), f"vectors-{pass_num}"
                )
                vectors = vectors.where(~is_split).union(means)
    trained = vocabulary.join(vectors.drop("occurrences"), "id")
    return trained.select(
        "word", "occurrences", F.col("features").cast("array<double>")
    )


@dataclass(frozen=True)
class _Contexts:
    """The ``context_rows`` of a corpus, partitioned on disk by the ``pile`` bucket column."""

    rows: DataFrame
    piles: int

    @classmethod
    def of(
        cls,
        sentences: DataFrame,
        vocabulary: DataFrame,
        n_tokens: int,
        settings: SkipGramSettings,
        scratch: Scratch,
    ) -> "_Contexts":
        """Count co-occurrences and store them.

        A large corpus is processed in a few waves, each covering a subset of the words, because
        the intermediate context lists are larger than the aggregated counts.
        """
        spark = sentences.sparkSession
        window = settings.window
        n_cooccurrences = 2 * window * n_tokens
        wave_capacity = spark.sparkContext.defaultParallelism * MEETINGS_PER_TASK
        n_waves = min(math.ceil(n_cooccurrences / wave_capacity), _MAX_WAVES)
        n_buckets = pile_count(spark, n_cooccurrences // n_waves, MEETINGS_PER_TASK)
        stored = []
        for wave in range(n_waves):
            rows = context_rows(
                sentences, vocabulary, window, settings.row_contexts, wave, n_waves
            )
            rows = rows.withColumn("pile", pile_among(n_buckets))
            stored.append(scratch.store(rows, "contexts", "pile"))
        return cls(reduce(DataFrame.union, stored), n_buckets)

    def block(self, block_id: int, n_blocks: int) -> DataFrame:
        """Return the rows where ``pile_among(n_blocks)`` is ``block_id``, with partition pruning."""
        modulus = math.gcd(n_blocks, self.piles)
        pruned_rows = self.rows.where(F.col("pile") % modulus == block_id % modulus)
        return pruned_rows.where(pile_among(n_blocks) == block_id).drop("pile")


def _build_routing_table(
    rows: DataFrame, vocabulary: DataFrame, n_blocks: int, blocks_per_wave: int
) -> DataFrame:
    """Map each ``wave``, ``shelf`` and word ``id`` to ``readers``, a bitmask of blocks needing it."""
    offset = pile_among(n_blocks) % blocks_per_wave
    lookups = rows.select(
        F.floor(pile_among(n_blocks) / blocks_per_wave).alias("wave"),
        F.floor(offset / _BLOCKS_PER_SHELF).alias("shelf"),
        F.pow(2.0, offset % _BLOCKS_PER_SHELF).cast("int").alias("reader"),
        "contexts",
    ).withColumn("id", F.explode("contexts"))
    routes = lookups.groupBy("wave", "shelf", "id").agg(
        F.bit_or("reader").alias("readers")
    )
    return routes.join(vocabulary.select("id").hint("merge"), "id")


def _off_shelf(shelves: DataFrame, place: int) -> DataFrame:
    """Select the vectors needed by the block at offset ``place`` within its wave."""
    partition_id, reader_bit = divmod(place, _BLOCKS_PER_SHELF)
    is_needed = (F.col("shelf") == partition_id) & (
        F.bit_get("readers", F.lit(reader_bit)) == 1
    )
    return shelves.where(is_needed).select("id", "occurrences", "features")


class _TrainingPass:
    def __init__(
        self,
        vectors: DataFrame,
        subsampling_threshold: float,
        negatives: int,
        seed: int,
    ) -> None:
        """Draw the noise words by priority sampling (Duffield, Lund and Thorup, 2007)."""
        mass = F.least(
            F.col("occurrences"), F.sqrt(subsampling_threshold * F.col("occurrences"))
        )
        priority = (mass / F.greatest(draw(["id"], seed), F.lit(2.0**-64))).alias(
            "priority"
        )
        candidates = vectors.select("features", mass.alias("mass"), priority)
        noise = (
            candidates.orderBy(F.desc("priority")).limit(_NUM_NOISE_WORDS + 1).toArrow()
        )
        priority_threshold = noise["priority"].to_numpy()[_NUM_NOISE_WORDS:].sum()
        noise = noise[:_NUM_NOISE_WORDS]
        weights = np.maximum(noise["mass"].to_numpy(), priority_threshold)
        probabilities = weights / weights.sum()
        self._loss = NegativeSampling(
            to_matrix(noise["features"]), probabilities, negatives
        )
        self._frequent = subsampling_threshold

    def run(self, rows: DataFrame, block_vectors: DataFrame) -> DataFrame:
        """Fit one block's words in a single task, given the vectors they need."""
        # Spark converts a long run of null lists to Arrow far more slowly than one of empty lists.
        rows = rows.withColumn("features", F.array())
        block_vectors = block_vectors.withColumns(
            {"contexts": F.array(), "counts": F.array()}
        )
        block = rows.unionByName(block_vectors, allowMissingColumns=True).coalesce(1)
        return block.mapInArrow(self._fit_block, _VECTOR_SCHEMA)

    def _fit_block(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_batches, vector_batches = [], []
        for batch in batches:
            is_vector = batch["part"].is_null()
            word_batches.append(
                batch.drop_columns("features").filter(pc.invert(is_vector))
            )
            vector_batches.append(
                batch.select(["id", "occurrences", "features"]).filter(is_vector)
            )
        if word_batches := list(filter(len, word_batches)):
            yield from self._fit(
                *map(pa.Table.from_batches, (word_batches, vector_batches))
            ).to_batches()

    def _fit(self, words: pa.Table, block_vectors: pa.Table) -> pa.Table:
        """Fit a block in slices to avoid copying all of its vectors at once."""
        ids = pd.Index(block_vectors["id"].to_numpy())
        keep_probs = np.minimum(
            1.0, np.sqrt(self._frequent / block_vectors["occurrences"].to_numpy())
        )
        fitted = [block_vectors.select(["id", "occurrences", "features"])[:0]]
        for batch in words.to_batches():
            cumulative_pairs = pc.list_value_length(batch["counts"]).to_numpy().cumsum()
            starts = np.flatnonzero(
                np.diff(cumulative_pairs // _PAIRS_PER_BATCH, prepend=-1)
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                fitted += self._fit_run(
                    batch[start:end], ids, keep_probs, block_vectors["features"]
                )
        return pa.concat_tables(fitted, promote_options="permissive")

    def _fit_run(
        self,
        words: pa.RecordBatch,
        ids: pd.Index,
        keep_probs: np.ndarray,
        vectors: pa.ChunkedArray,
    ) -> list[pa.Table]:
        """Fit one slice, skipping out-of-vocabulary contexts and rows with no valid contexts."""
        context_indices = ids.get_indexer(words["contexts"].flatten().to_numpy())
        counts = words["counts"].flatten().to_numpy()
        is_valid = (context_indices >= 0) & (counts > 0)
        lengths = np.bincount(
            pc.list_parent_indices(words["counts"]).to_numpy()[is_valid]
        )
        if not lengths.any():
            return []
        words = pa.table(words.select(["id", "occurrences"])).take(
            np.flatnonzero(lengths)
        )
        word_indices = ids.get_indexer(words["id"].to_numpy())
        context_indices = context_indices[is_valid]
        unique_indices, local_indices = np.unique(
            np.append(word_indices, context_indices), return_inverse=True
        )
        fitted = self._loss.fit(
            _take_vectors(vectors, unique_indices),
            local_indices[: len(word_indices)],
            lengths[lengths > 0],
            local_indices[len(word_indices) :],
            counts[is_valid] * keep_probs[context_indices],
        )
        return [words.append_column("features", to_lists(fitted))]


def _take_vectors(vectors: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Return the vectors at ``indices``, which must be in ascending order.

    Avoids Arrow's ``take``, which would concatenate all the chunks first.
    """
    rows, offset = [], 0
    for chunk in filter(len, vectors.chunks):
        start, end = np.searchsorted(indices, [offset, offset + len(chunk)])
        rows.append(
            chunk.flatten()
            .to_numpy()
            .reshape(len(chunk), -1)[indices[start:end] - offset]
        )
        offset += len(chunk)
    return np.concatenate(rows)
