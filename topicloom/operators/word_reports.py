"""Reports on the words in each topic. Inputs have ``word`` and ``features`` columns."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.vectors import rank_key, sum_vectors
from topicloom.mixture import Mixture
from topicloom.operators.ranking import add_global_rank, top_n_per_group
from topicloom.operators.scoring import score_with_model, join_component_reports
from topicloom.runtime import materialize

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A HyperLogLog sketch with 2^14 buckets has a standard error under 1%.
_SKETCH_BITS = 14


def top_words(words: DataFrame, model: Mixture, n: int = 10) -> DataFrame:
    """Return the top ``n`` words assigned to each topic, ranked by descending ``log_density``."""
    assigned = score_with_model(words, model, "component", "log_density")
    order_by = [rank_key("log_density", 9).desc(), "word"]
    ranked = top_n_per_group(assigned, ["component"], order_by, n)
    return ranked.select("component", "rank", "word", "log_density")


def summarize_topics(vectors: DataFrame, model: Mixture) -> DataFrame:
    """Return summary statistics for each topic.

    Includes the row count, distinct word count, mean log-density, top category and posterior mass.
    """
    score_cols = ("component", "log_density", "posteriors")
    scored = score_with_model(vectors, model, *score_cols).select(
        "word", "category", *score_cols
    )
    scored = materialize(scored, "scored-words")
    category_stats = scored.groupBy("component", "category").agg(
        F.count("*").alias("n_rows"), F.sum("log_density").alias("log_density")
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("n_rows"), "category")
    )
    topic_stats = category_stats.groupBy("component").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("log_density") / F.sum("n_rows")).alias("mean_log_density"),
        F.min_by("category", category_sort_key).alias("top_category"),
    )
    word_counts = scored.groupBy("component").agg(
        F.count_distinct("word").alias("n_words")
    )
    posteriors = scored.select(
        F.posexplode("posteriors").alias("component", "posterior")
    )
    masses = posteriors.groupBy("component").agg(F.sum("posterior").alias("mass"))
    summary = join_component_reports(model, topic_stats, word_counts, masses)
    return summary.fillna(0, ["n_rows", "n_words", "mass"]).select(
        "component", "n_rows", "n_words", "mean_log_density", "top_category", "mass"
    )


def find_multi_topic_words(
    points: DataFrame, model: Mixture, threshold: float = 0.2
) -> DataFrame:
    """Find words whose mean posterior is at least ``threshold`` in more than one topic.

    Returns one row per word and qualifying topic.
    """
    scored = score_with_model(points.filter(F.col("word") != ""), model, "posteriors")
    word_totals = scored.groupBy("word").agg(
        F.count("*").alias("n_points"), sum_vectors("posteriors", model.k).alias("sums")
    )
    posterior_sums = word_totals.select(
        "word", "n_points", F.posexplode_outer("sums").alias("component", "sum")
    )
    membership = (F.col("sum") / F.col("n_points")).alias("membership")
    word_topics = posterior_sums.filter(
        rank_key(membership, 9) >= round(threshold * 1e9)
    )
    # Each window partition has at most 1 / threshold rows.
    n_topics = (
        F.count("*").over(Window.partitionBy("word")).cast("int").alias("n_topics")
    )
    with_topic_counts = word_topics.select(
        "word", "component", membership, n_topics, "n_points"
    )
    return with_topic_counts.filter(F.col("n_topics") > 1)


def find_outliers(
    vectors: DataFrame, model: Mixture, id_column: str, fraction: float = 0.01
) -> DataFrame:
    """The ``share`` of rows, rounded up, with the lowest ``log_likelihood``, ranked from 1.

    A quantile sketch, widened by its error bound, picks the rows that need sorting.
    """
    scored = score_with_model(
        vectors, model, "log_likelihood", "nearest_component"
    ).drop("features")
    scored = materialize(
        scored.withColumn("_key", rank_key("log_likelihood", 6)), "scored-words"
    )
    quantile = min(1.0, fraction + 3 / _QUANTILE_ACCURACY)
    n_rows, upper_bound = scored.agg(
        F.count("*"), F.percentile_approx("_key", quantile, _QUANTILE_ACCURACY)
    ).first()
    ranked = add_global_rank(
        scored.filter(F.col("_key") <= F.lit(upper_bound)), ["_key", id_column]
    )
    return ranked.filter(
        F.col("rank") <= math.ceil(n_rows * Fraction(str(fraction)))
    ).drop("_key")


def estimate_score_quantiles(points: DataFrame, model: Mixture) -> DataFrame:
    """Return approximate log-density quantiles for each topic.

    Also includes the exact row count and the approximate distinct word count.
    """
    assigned = score_with_model(points, model, "component", "log_density")
    # The HLL sketch ignores empty strings, so hash the words to have them counted.
    word_hash = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
    topic_stats = assigned.groupBy("component").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(word_hash, _SKETCH_BITS)).alias(
            "n_words"
        ),
        F.percentile_approx("log_density", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
            "cuts"
        ),
    )
    quantiles = [
        F.col("cuts")[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])
    ]
    return topic_stats.select("component", "n_rows", "n_words", *quantiles)
