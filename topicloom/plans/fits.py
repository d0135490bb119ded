"""Queries that fit mixture models to the word map and the embeddings."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.gaussians import TRAINING_DENSITY_FLOOR
from topicloom.jobs.training import (
    fit_with_history,
    compute_monthly_drift,
    refit_monthly,
)
from topicloom.jobs.word_topics import fit_word_topics
from topicloom.mixture import Mixture
from topicloom.operators import em, moments
from topicloom.operators.grouped_em import fit_per_group
from topicloom.operators.moments import (
    FIXED_PASS_SETTINGS,
    FLOORED_SETTINGS,
    EMSettings,
)
from topicloom.operators.sampling import sample_fraction
from topicloom.operators.scoring import hard_assign
from topicloom.operators.seeding import init_from_labels
from topicloom.operators.vectors import l2_normalize, filter_valid_vectors
from topicloom.plans.views import (
    explode_covariance,
    explode_dimensions,
    gaussian_columns,
)
from topicloom.runtime import new_output_path, ensure_min_partitions, write_table
from topicloom.sources import tables
from topicloom.sources.model_files import read_trace, write_model, write_trace
from topicloom.sources.tables import (
    EMBEDDING_MODEL,
    EMBEDDING_WIDTH,
    MAP_MODEL,
    MAP_WIDTH,
    NUM_TOPICS,
)
from topicloom.sources.vector_text import parse_vectors


def word_topics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the 2-D layout files from the stored initial means, training with a density floor."""
    output = output or new_output_path(spark, "word-topics")
    assignments = fit_word_topics(
        spark,
        tables.export_as_text_files(spark, data_dir, "layout_lines"),
        k=NUM_TOPICS,
        max_passes=50,
        samples_per_component=10,
        output=output,
        start=tables.export_as_text_files(spark, data_dir, "centre_lines"),
        settings=FLOORED_SETTINGS,
        width=MAP_WIDTH,
    )
    return assignments.select("word", "component", "density")


def word_topics_wide_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the embedding files directly, using k-means initialisation."""
    output = output or new_output_path(spark, "wide-word-topics")
    assignments = fit_word_topics(
        spark,
        tables.table_path(data_dir, "vector_lines"),
        k=NUM_TOPICS,
        max_passes=10,
        samples_per_component=10,
        output=output,
        width=EMBEDDING_WIDTH,
        input_format="parquet",
        keep_history=False,
    )
    return assignments.select(
        "file_name", "line_no", "word", "component", "log_density"
    )


def weighted_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncentred moments for one EM pass over the map, with a density floor."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    first_moment = F.col("first")
    second_moment = F.col("second")
    return moments.weighted_moments(
        tables.map_points(spark, data_dir), model, FLOORED_SETTINGS
    ).select(
        "component",
        "mass",
        first_moment[0].alias("sum_x"),
        first_moment[1].alias("sum_y"),
        second_moment[0].alias("sum_xx"),
        second_moment[1].alias("sum_xy"),
        second_moment[3].alias("sum_yy"),
        "log_likelihood",
    )


def em_step_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one EM step on the embedding model, with a full covariance per topic."""
    initial_model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    model = moments.em_step(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)), initial_model
    )
    return explode_covariance(model.to_table(spark)).filter(
        F.col("dim_i") <= F.col("dim_j")
    )


def em_step_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one EM step on the embedding model, with diagonal covariances."""
    initial_model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL).diagonal()
    model = moments.em_step(
        tables.word_vectors(spark, data_dir), initial_model, EMSettings("diag")
    )
    return explode_dimensions(model.to_table(spark))


def em_step_tied(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one EM step on the embedding model, and return the tied covariance of all topics."""
    output = output or new_output_path(spark, "tied-model")
    initial_model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    model = moments.em_step(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)),
        initial_model,
        EMSettings("tied"),
    )
    write_model(spark, model, output)
    covariance_entries = explode_covariance(
        model.to_table(spark).filter(F.col("component") == 0)
    )
    return covariance_entries.select("dim_i", "dim_j", "covariance")


def fit_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a full-covariance mixture to the map from the stored initial means."""
    output = output or new_output_path(spark, "map-model")
    initial_model = tables.load_initial_model(spark, data_dir)
    fit = em.fit_mixture(
        ensure_min_partitions(tables.map_points(spark, data_dir)), initial_model
    )
    write_model(spark, fit.model, output)
    return fit.model.to_table(spark).select(
        "component",
        "weight",
        *gaussian_columns(),
        F.lit(fit.passes).alias("passes"),
        F.lit(fit.converged).alias("converged"),
    )


def fit_mixture_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the saved embedding model to the current embeddings, with full covariances."""
    output = output or new_output_path(spark, "embedding-model")
    initial_model = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL)
    fit = em.fit_mixture(
        ensure_min_partitions(tables.word_vectors(spark, data_dir)), initial_model
    )
    write_model(spark, fit.model, f"{output}/model")
    write_trace(spark, fit, f"{output}/trace")
    return explode_dimensions(fit.model.to_table(spark)).withColumn(
        "passes", F.lit(fit.passes)
    )


def fit_normalized_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the L2-normalised embeddings, with diagonal covariances."""
    means = tables.load_saved_model(spark, data_dir, EMBEDDING_MODEL).means
    initial_model = Mixture.from_means(
        means / np.linalg.norm(means, axis=1, keepdims=True), 0.01
    )
    unit_vectors = l2_normalize(
        ensure_min_partitions(tables.word_vectors(spark, data_dir))
    ).filter(F.col("norm") > 0)
    fit = em.fit_mixture(unit_vectors, initial_model, EMSettings("diag"))
    return explode_dimensions(fit.model.to_table(spark)).withColumn(
        "passes", F.lit(fit.passes)
    )


def fit_per_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a separate five-topic mixture to the map points of each category."""
    output = output or new_output_path(spark, "category-models")
    initial_model = tables.load_saved_model(spark, data_dir, "map5")
    models = fit_per_group(
        tables.map_points(spark, data_dir), "category", initial_model
    )
    return write_table(models, output).select(
        "category", "component", "n_rows", "passes", "weight", *gaussian_columns()
    )


def fit_on_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on a 10% random sample of the map, then assign every point by posterior."""
    output = output or new_output_path(spark, "sample-model")
    points = tables.map_points(spark, data_dir)
    sample = sample_fraction(points, ["point_id"])
    model = em.fit_mixture(
        sample, tables.load_initial_model(spark, data_dir), FIXED_PASS_SETTINGS
    ).model
    write_model(spark, model, output)
    assigned = hard_assign(
        points, model, by="posterior", cutoff=FIXED_PASS_SETTINGS.cutoff
    )
    return assigned.select("point_id", "word", "component")


def fit_embeddings_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings of any dimension with a tied covariance, initialised from their labels."""
    embeddings = tables.read(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
    vectors = filter_valid_vectors(embeddings)
    labels, initial_model = init_from_labels(vectors, "label")
    settings = replace(FIXED_PASS_SETTINGS, covariance="tied")
    model = em.fit_mixture(vectors, initial_model, settings).model
    assigned = hard_assign(vectors, model, by="posterior", cutoff=settings.cutoff)
    label = F.lit(labels)[F.col("component")]
    return assigned.select("vec_id", label.alias("component"), "posterior")


def fit_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace ten EM passes over the layout with and without a density floor, to detect collapse."""
    output = output or new_output_path(spark, "traces")
    lines = ensure_min_partitions(tables.read(spark, data_dir, "layout_lines"))
    initial_model = tables.load_initial_model(spark, data_dir)
    fits = [
        em.FitState(initial_model, replace(FIXED_PASS_SETTINGS, floor=floor))
        for floor in (TRAINING_DENSITY_FLOOR, 0.0)
    ]
    em.fit_mixtures(parse_vectors(lines, MAP_WIDTH, on_bad="drop"), fits)
    for fit in fits:
        write_trace(spark, fit, f"{output}/floored={fit.settings.floor > 0}")
    return read_trace(spark, output).select(
        F.col("floored").cast("boolean"),
        "iteration",
        "log_likelihood",
        "largest_weight",
    )


def fit_resume_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the map for four passes, resume from the checkpoint up to ten, and return the history."""
    output = output or new_output_path(spark, "fit-history")
    points = ensure_min_partitions(tables.map_points(spark, data_dir))
    fit_with_history(
        points, output, passes=4, start=tables.load_initial_model(spark, data_dir)
    )
    history = fit_with_history(points, output, passes=10)
    return history.table().select(
        "iteration", "component", "weight", *gaussian_columns()
    )


def fit_monthly_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the map model month by month, and report each topic's drift."""
    output = output or new_output_path(spark, "monthly-models")
    initial_model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    monthly_drift = compute_monthly_drift(
        refit_monthly(tables.map_points(spark, data_dir), initial_model, output)
    )
    return monthly_drift.select(
        "month", "component", "weight", *gaussian_columns(), "moved"
    )
