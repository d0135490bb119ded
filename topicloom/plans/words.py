"""Queries that report on the words in each topic."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.upserts import WordTopicTable, split_into_ordered_batches
from topicloom.operators import word_reports
from topicloom.runtime import new_output_path, ensure_min_partitions
from topicloom.sources import tables
from topicloom.sources.tables import EMBEDDING_MODEL, MAP_MODEL


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-density words assigned to each map topic."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return word_reports.top_words(tables.load_latest_positions(spark, data_dir), model)


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each embedding topic's size, words, goodness of fit and main category."""
    model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    return word_reports.summarize_topics(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)), model
    )


def multi_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that belong to more than one map topic."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return word_reports.find_multi_topic_words(
        ensure_min_partitions(tables.map_points(spark, data_dir)), model
    )


def outlier_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1% of embeddings with the lowest log-likelihood under the model."""
    model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    vectors = ensure_min_partitions(
        tables.word_vectors(spark, data_dir).select("vector_id", "word", "features")
    )
    outliers = word_reports.find_outliers(vectors, model, "vector_id")
    return outliers.select(
        "vector_id", "rank", "word", "log_likelihood", "nearest_component"
    )


def topic_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log-density quantiles and distinct word counts per map topic, to set thresholds."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return word_reports.estimate_score_quantiles(
        tables.map_points(spark, data_dir), model
    )


def word_topics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the map points in three batches into a table of each word's current topic."""
    output = output or new_output_path(spark, "word-topic-table")
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    table = WordTopicTable(spark, output, model)
    for batch in split_into_ordered_batches(
        tables.map_points(spark, data_dir), "point_id", 3
    ):
        table.load(batch)
    return table.read()
