"""Queries that parse, validate, export and summarize vectors."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import vectors
from topicloom.operators.line_audit import audit_files
from topicloom.runtime import new_output_path, ensure_min_partitions, write_table
from topicloom.sources import tables, vector_text
from topicloom.sources.tables import EMBEDDING_WIDTH, MAP_WIDTH


def read_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the layout files as typed vectors, inferring the width and dropping invalid lines."""
    layout_path = tables.export_as_text_files(spark, data_dir, "layout_lines")
    return vector_text.read_vector_text(spark, layout_path, on_bad="drop")


def parse_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse embedding lines into a typed table. Quarantine invalid lines, or fail if ``strict``."""
    output = output or new_output_path(spark, "vectors")
    lines = ensure_min_partitions(
        tables.read(spark, data_dir, "vector_lines").drop("category")
    )
    if strict:
        return write_table(
            vector_text.parse_vectors(lines, EMBEDDING_WIDTH, "error"), output
        )
    return vector_text.quarantine_bad_lines(lines, EMBEDDING_WIDTH, output)


def vector_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by validation status, and duplicate words, in each layout and embedding file."""
    layout_audit = audit_files(
        ensure_min_partitions(tables.read(spark, data_dir, "layout_lines")), MAP_WIDTH
    )
    embedding_audit = audit_files(
        ensure_min_partitions(tables.read(spark, data_dir, "vector_lines")),
        EMBEDDING_WIDTH,
    )
    return layout_audit.unionByName(embedding_audit)


def write_vector_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the embeddings as text lines, quarantining invalid rows, and read the export back."""
    output = output or new_output_path(spark, "vector-export")
    embeddings = tables.read(spark, data_dir, "word_vectors")
    rejection_reason = vector_text.vector_rejection_reason(EMBEDDING_WIDTH)
    valid_embeddings = vector_text.quarantine_invalid_rows(
        embeddings, rejection_reason, f"{output}/quarantine"
    )
    path = f"{output}/vectors"
    vector_text.write_vector_text(ensure_min_partitions(valid_embeddings), path)
    return vector_text.read_vector_text(spark, path, EMBEDDING_WIDTH, element="float")


def select_features(
    spark: SparkSession, data_dir: str, positions: tuple[int, ...] = (0, 1)
) -> DataFrame:
    """Build features-only training vectors from the selected embedding dimensions."""
    return vectors.select_features(tables.word_vectors(spark, data_dir), positions)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every embedding to unit length."""
    normalized = vectors.l2_normalize(tables.word_vectors(spark, data_dir))
    return normalized.select("vector_id", "word", "norm", "features")


def vector_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count embeddings by category and width to detect ragged or non-finite vectors."""
    return vectors.profile_vectors(
        tables.read(spark, data_dir, "word_vectors"), ["category"]
    )


def vector_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each embedding dimension per category."""
    return vectors.vector_mean_variance(
        tables.word_vectors(spark, data_dir), ["category"]
    )
