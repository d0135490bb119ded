"""Queries that score words using the saved models."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.word_topics import publish_topic_members, score_with_saved_model
from topicloom.operators import scoring
from topicloom.runtime import new_output_path, ensure_min_partitions
from topicloom.sources import tables
from topicloom.sources.model_files import write_model
from topicloom.sources.score_files import read_topic_members
from topicloom.sources.tables import EMBEDDING_MODEL, MAP_MODEL


def mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared Mahalanobis distance from each embedding to each topic."""
    model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    distances = scoring.compute_mahalanobis(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)), model
    )
    return distances.select("vector_id", "component", "distance_sq")


def log_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-density and density of each map point under each topic."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    densities = scoring.compute_densities(
        ensure_min_partitions(tables.map_points(spark, data_dir)), model
    )
    return densities.select("point_id", "component", "log_density", "density")


def log_density_singular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embedding log-densities under topics with singular covariance matrices."""
    model = tables.load_saved_model(spark, data_dir, "wide_singular")
    densities = scoring.log_density(tables.word_vectors(spark, data_dir), model)
    return densities.select(
        "vector_id", "component", "kept_rank", "distance_sq", "log_density"
    )


def responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map point's topic posteriors, with and without the floor used in training."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    posteriors = scoring.responsibilities(
        ensure_min_partitions(tables.map_points(spark, data_dir)), model
    )
    return posteriors.select("point_id", "component", "posterior", "floored")


def soft_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of unweighted topic densities for each map point."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    scored = scoring.add_soft_scores(tables.map_points(spark, data_dir), model)
    return scored.select("point_id", "word", "scores")


def log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each category's points under the map model."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return scoring.log_likelihood(
        tables.map_points(spark, data_dir), model, ["category"]
    )


def hard_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a topic, both by maximum density and by maximum posterior."""
    model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    score_columns = ("component", "log_density", "weighted_component", "posterior")
    assigned = scoring.score_with_model(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)),
        model,
        *score_columns,
    )
    return assigned.select("vector_id", "word", *score_columns)


def topic_members(
    spark: SparkSession, data_dir: str, output: str | None = None, topic: int = 0
) -> DataFrame:
    """Write the map's words partitioned by topic, then read back the given topic's members."""
    output = output or new_output_path(spark, "topic-members")
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    points = tables.map_points(spark, data_dir)
    members_path = publish_topic_members(points, model, output)
    return read_topic_members(spark, members_path, topic)


def score_saved_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the layout files with a model loaded from a file, and read the scores back."""
    output = output or new_output_path(spark, "saved-model-scores")
    write_model(
        spark, tables.load_saved_model(spark, data_dir, MAP_MODEL), f"{output}/model"
    )
    layout_path = tables.export_as_text_files(spark, data_dir, "layout_lines")
    return score_with_saved_model(spark, layout_path, f"{output}/model", output)
