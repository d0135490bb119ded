"""Queries for sampling and model initialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.preparation import find_starting_means
from topicloom.operators import sampling, seeding
from topicloom.operators.kmeans import refine_centres
from topicloom.plans.views import gaussian_columns, mean_columns
from topicloom.runtime import new_output_path, ensure_min_partitions
from topicloom.sources import tables
from topicloom.sources.model_files import write_seed_means
from topicloom.sources.tables import MAP_WIDTH, NUM_TOPICS

SAMPLES_PER_TOPIC = 10


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of map points, sized at ten per topic."""
    points = tables.map_points(spark, data_dir).select(
        "point_id", "category", "word", "x", "y"
    )
    return sampling.sample_points(points, NUM_TOPICS * SAMPLES_PER_TOPIC, ["point_id"])


def init_random_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each topic from the mean and variances of ten randomly sampled points."""
    points = tables.map_points(spark, data_dir)
    groups = seeding.sample_random_groups(
        points, NUM_TOPICS, SAMPLES_PER_TOPIC, ["point_id"]
    )
    return groups.groupBy("component").agg(
        F.sort_array(F.collect_list("point_id")).alias("point_ids"),
        F.lit(1 / NUM_TOPICS).alias("weight"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("x").alias("cov_xx"),
        F.lit(0.0).alias("cov_xy"),
        F.var_pop("y").alias("cov_yy"),
    )


def init_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a model by running k-means on a sample of the map points."""
    model = seeding.init_kmeans(
        tables.map_points(spark, data_dir), NUM_TOPICS, ["point_id"]
    )
    return model.to_table(spark).select("component", "weight", *gaussian_columns())


def kmeans_refine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refine the stored initial means with ten k-means iterations over all map points."""
    output = output or new_output_path(spark, "refined-means")
    initial_means = tables.load_initial_model(spark, data_dir).means
    clusters = refine_centres(
        ensure_min_partitions(tables.map_points(spark, data_dir)),
        initial_means,
        passes=10,
    )
    write_seed_means(spark, clusters.centres, output)
    return clusters.to_table(spark).select(
        "component", *mean_columns(), "n_rows", "cost"
    )


def kmeans_centres_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute initial means with k-means on a sample of the layout data, and write them out."""
    output = output or new_output_path(spark, "starting-means")
    layout_path = tables.export_as_text_files(spark, data_dir, "layout_lines")
    centres = find_starting_means(
        spark, layout_path, NUM_TOPICS, output, width=MAP_WIDTH
    )
    return centres.select("component", *mean_columns(), "n_rows", "cost")
