"""Schemas and readers for the corpus tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources import files
from topicloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Files in this size range benefit from parallelism, but are often a single unsplittable row group.
_REPARTITION_SIZE_RANGE = range(2**20, 2**27)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a single small file."""
    docs = read(spark, data_dir, "documents")
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, "documents"))
    if size_bytes in _REPARTITION_SIZE_RANGE and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
