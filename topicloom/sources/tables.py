"""Schemas and loaders for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.mixture import Mixture, models_from_table
from topicloom.operators.seeding import init_from_means
from topicloom.operators.vectors import (
    get_latest_vectors,
    filter_valid_points,
    filter_valid_vectors,
)
from topicloom.runtime import new_scratch_path
from topicloom.sources.model_files import parse_seed_means

NUM_TOPICS = 41
MAP_WIDTH = 2
EMBEDDING_WIDTH = 100

# Names of the current saved models for the 2-D map and the embeddings.
MAP_MODEL = "map41"
EMBEDDING_MODEL = "wide41"

_LINES_SCHEMA = "file_name string, line_no bigint, category string, line string"
SCHEMAS = {
    "stories": (
        "story_id bigint, site string, category string, published_at timestamp_ntz, "
        "scraped_at timestamp_ntz, text string"
    ),
    "map_points": (
        "point_id bigint, category string, word string, x double, y double, "
        "exported_at timestamp_ntz"
    ),
    "word_vectors": (
        "vector_id bigint, category string, word string, features array<float>, "
        "exported_at timestamp_ntz"
    ),
    "layout_lines": _LINES_SCHEMA,
    "vector_lines": _LINES_SCHEMA,
    "run_lines": "run_id bigint, file_name string, line_no bigint, line string",
    "centre_lines": "line_no bigint, line string",
    "mixtures": (
        "gaussian_id bigint, model_name string, component int, weight double, "
        "mean array<double>, covariance array<array<double>>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def export_as_text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table's ``line`` column for jobs that read text files, and return the directory."""
    output_dir = new_scratch_path(spark, name)
    read(spark, data_dir, name).select("line").write.text(output_dir)
    return output_dir


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map points with finite coordinates, adding the coordinates as ``features``."""
    return filter_valid_points(read(spark, data_dir, "map_points"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the word vectors that have exactly ``EMBEDDING_WIDTH`` finite values."""
    return filter_valid_vectors(read(spark, data_dir, "word_vectors"), EMBEDDING_WIDTH)


def load_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid map position of each word as ``features``."""
    return get_latest_vectors(map_points(spark, data_dir), "point_id")


def load_latest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid embedding of each word as ``features``."""
    return get_latest_vectors(word_vectors(spark, data_dir), "vector_id")


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> Mixture:
    """Load a saved model by name."""
    return Mixture.from_table(
        read(spark, data_dir, "mixtures").filter(F.col("model_name") == name)
    )


def load_map_models(spark: SparkSession, data_dir: str) -> dict[str, Mixture]:
    """Load all saved models of the 2-D map, keyed by name."""
    components_df = read(spark, data_dir, "mixtures").filter(
        F.size("mean") == MAP_WIDTH
    )
    return models_from_table(components_df, "model_name")


def load_initial_model(spark: SparkSession, data_dir: str) -> Mixture:
    """Build the default initial model for the map: spherical Gaussians at the stored seed means."""
    seeds_df = parse_seed_means(read(spark, data_dir, "centre_lines"))
    return init_from_means(seeds_df, NUM_TOPICS, MAP_WIDTH)
