"""Resample sources to target weights by Poisson sampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.expressions import text_hash
from topicloom.operators.lookup import LookupTable
from topicloom.runtime import materialize

# Maximum number of copies of a document that a task generates in one chunk.
_COPIES_PER_CHUNK = 1024


def compute_sampling_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``weight`` and required sampling ``rate`` of each ``source``.

    A source's size is its document count, or the sum of ``size`` (such as a token count) if given.
    The target output size is ``epochs`` times the corpus size. If ``weights`` is not given, each
    source is weighted by its size to the power 1 / ``temperature``. Weights are normalised to sum
    to 1 over sources with a positive size. Sources missing from ``weights`` get a weight of 0.
    """
    values = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "weights and epochs must be finite and not negative; temperature positive"
        )
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    sizes_df = materialize(
        docs_df.groupBy("source").agg(F.sum(doc_size).alias("size")), "source-sizes"
    )
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sizes_df = sizes_df.withColumn(
        "weight", F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    )
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum("weight")).first()
    weight = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(weight * epochs * (total_size or 0.0), "size"), F.lit(0.0)
    )
    return sizes_df.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def mix_sources(docs_df: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row Poisson(``rate``) times using its source's rate, and randomise the order.

    Keeps all columns and adds or replaces two: ``copy``, the 1-based copy number, and
    ``shuffle_key``, by which the result is globally sorted. The copy count is the inverse Poisson
    CDF of a hash of the seed, id and text, so it is deterministic across partitionings and task
    retries. Texts are shuffled once into balanced partitions, regardless of source skew.

    A null source is treated as its own source, and null ids and texts are hashed like any other
    value. Rows with the same id, text and source get the same count. Sources without a rate are
    dropped. Empty input produces an empty result.
    """
    margin = 9 * F.sqrt("rate")
    bounds_df = rates_df.filter(F.col("rate") > 0).select(
        _source_join_key(),
        "rate",
        # Counts outside this range have a probability below 2**-53.
        F.greatest(F.floor(F.col("rate") - margin), F.lit(0)).alias("lowest"),
        F.ceil(F.col("rate") + margin + 25).alias("highest"),
    )
    rate_lookup = LookupTable(
        bounds_df.withColumn("mass", _accumulate_poisson_cdf(F.lit(0.0)).total),
        "source_key",
        32,
    )

    row_hash = F.xxhash64(F.lit(seed), "doc_id", text_hash())
    df = rate_lookup.join(
        docs_df.select(
            F.struct("*").alias("row"), _source_join_key(), row_hash.alias("draw")
        )
    )
    copy_count = _accumulate_poisson_cdf(
        _hash_to_uniform(F.col("draw")) * F.col("mass")
    ).passed
    df = df.select("row", "draw", copy_count.alias("count"))

    last_copy = F.col("count")
    chunk_start = F.col("first")
    chunk_starts = F.when(
        last_copy > 0, F.sequence(F.lit(1), last_copy, F.lit(_COPIES_PER_CHUNK))
    )
    chunks_df = df.withColumn("first", F.explode(chunk_starts))
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rate_lookup.table.filter(F.col("rate") > _COPIES_PER_CHUNK).isEmpty():
        chunks_df = chunks_df.repartition(num_partitions, "draw", "first")
    copy_number = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK - 1, last_copy))
    )
    copies_df = chunks_df.withColumn("copy", copy_number).select(
        "row", "copy", _hash_to_uniform(F.xxhash64("draw", "copy")).alias("shuffle_key")
    )

    # Keys are uniform, so equal-width ranges balance partitions without a global sort's sampling pass.
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    shuffled_df = copies_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")
    row = F.col("row").withField("copy", F.col("copy"))
    row = row.withField("shuffle_key", F.col("shuffle_key"))
    return shuffled_df.select(row.alias("row")).select("row.*")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.create_map(
        *(F.lit(item) for entry in named_weights.items() for item in entry)
    )
    source_weight = F.try_element_at(
        weight_map.cast("map<string, double>"), F.col("source")
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(source_weight, null_source_weight, F.lit(0.0))


def _source_join_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("source_key")


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)


def _accumulate_poisson_cdf(threshold: Column) -> Column:
    """Sum the Poisson probabilities of the counts from ``lowest`` to ``highest``.

    Probabilities are scaled relative to that of the lowest count to avoid underflow at large rates.
    Returns a struct with their ``total`` and ``passed``, the first count at which the cumulative
    sum exceeds ``threshold``.
    """

    def make_state(term: Column, total: Column, quantile: Column) -> Column:
        return F.struct(
            term.alias("term"), total.alias("total"), quantile.alias("passed")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        total = acc.total + acc.term
        quantile = F.when(total <= threshold, count + 1).otherwise(acc.passed)
        return make_state(acc.term * F.col("rate") / (count + 1), total, quantile)

    initial_state = make_state(F.lit(1.0), F.lit(0.0), F.col("lowest"))
    return F.aggregate(F.sequence("lowest", "highest"), initial_state, accumulate)
