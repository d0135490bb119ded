"""Queries for model selection, comparison and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.word_topics import choose_topic_count
from topicloom.mixture import Mixture
from topicloom.operators import model_checks, selection
from topicloom.operators.merging import MIN_OVERLAP, merge_overlapping
from topicloom.operators.moments import FIXED_PASS_SETTINGS, EMSettings
from topicloom.operators.stability import restart_stability
from topicloom.plans.views import gaussian_columns
from topicloom.runtime import new_output_path, ensure_min_partitions, write_table
from topicloom.sources import tables
from topicloom.sources.model_files import write_model, write_models
from topicloom.sources.tables import EMBEDDING_MODEL, MAP_MODEL, MAP_WIDTH, NUM_TOPICS

TOPIC_COUNTS = range(2, 101)


def select_k_bic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the number of topics by BIC, fitting the map with every count from 2 to 100."""
    output = output or new_output_path(spark, "topic-counts")
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    result = selection.select_k_bic(points, TOPIC_COUNTS, ids=["point_id"])
    write_models(spark, result.models, "k", f"{output}/models")
    return write_table(result.report, f"{output}/bic")


def choose_topics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the layout files into 2 to 100 topics, selected by BIC, and return all candidates."""
    output = output or new_output_path(spark, "chosen-topics")
    layout_path = tables.export_as_text_files(spark, data_dir, "layout_lines")
    fits, assigned = choose_topic_count(
        spark, layout_path, TOPIC_COUNTS, output, width=MAP_WIDTH
    )
    return selection.describe_candidate_topics(fits, assigned).select(
        "k",
        "component",
        "weight",
        *gaussian_columns(),
        "n_rows",
        "bic",
        "chosen",
        "n_members",
    )


def select_covariance_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the embeddings with full, diagonal and tied covariances, and select among them by BIC."""
    initial_model = Mixture.from_means(
        tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL).means
    )
    vectors = ensure_min_partitions(tables.word_vectors(spark, data_dir))
    return selection.select_covariance_bic(
        vectors, initial_model, FIXED_PASS_SETTINGS
    ).report.drop("n_rows")


def fit_random_restarts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the map with five random restarts, flag the best, and report whether any collapsed."""
    output = output or new_output_path(spark, "restarts")
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    result = selection.select_restart(
        points, NUM_TOPICS, 5, FIXED_PASS_SETTINGS, ids=["point_id"]
    )
    write_models(spark, result.starts, "restart", f"{output}/starts")
    write_models(spark, result.models, "restart", f"{output}/models")
    return result.report


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between five random restarts on the map, using the adjusted Rand index."""
    return restart_stability(
        ensure_min_partitions(tables.map_points(spark, data_dir)),
        "point_id",
        NUM_TOPICS,
    )


def diagnose_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether random initialisation or the density floor collapses the embedding topics."""
    vectors = ensure_min_partitions(tables.word_vectors(spark, data_dir))
    return selection.diagnose_collapse(
        vectors, NUM_TOPICS, EMSettings("diag"), ["vector_id"]
    )


def holdout_likelihood(
    spark: SparkSession, data_dir: str, split_date: str = "2025-03-01"
) -> DataFrame:
    """Check three topic counts for overfitting: train before ``split_date``, score on the rest."""
    saved_models = tables.load_map_models(spark, data_dir)
    initial_models = {name: saved_models[name] for name in ("map5", "map15", MAP_MODEL)}
    is_training = F.col("exported_at") < F.lit(split_date).cast("timestamp_ntz")
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    return selection.holdout_likelihood(
        points, is_training, initial_models, FIXED_PASS_SETTINGS
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved map models by their log-likelihood and BIC on the current map."""
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    return selection.compare_models(points, tables.load_map_models(spark, data_dir))


def collapse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect saved map models that have one dominant cluster or empty topics."""
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    return model_checks.audit_collapse(points, tables.load_map_models(spark, data_dir))


def kmeans_mixture_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mixture's assignments of map points with nearest-centroid assignments."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return model_checks.kmeans_agreement(tables.map_points(spark, data_dir), model)


def topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the previous map model's topics to the current ones by how points are reassigned."""
    saved_models = tables.load_map_models(spark, data_dir)
    points = tables.map_points(spark, data_dir)
    return model_checks.topic_migration(
        points, saved_models["map41_old"], saved_models[MAP_MODEL]
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between map topics to find merge candidates."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    return model_checks.topic_overlap(tables.map_points(spark, data_dir), model)


def merge_overlapping_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Merge overlapping map topics, write the merged model, and return each merge step's BIC."""
    output = output or new_output_path(spark, "merged-topics")
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    merged = merge_overlapping(tables.map_points(spark, data_dir), model, min_overlap)
    write_model(spark, merged.model, f"{output}/model")
    merged.successors.write.parquet(f"{output}/successors")
    pair_cols = "component_a", "component_b", "overlap"
    return merged.steps.select(
        "step", *pair_cols, "weight", *gaussian_columns(), "bic", "bic_change"
    )
