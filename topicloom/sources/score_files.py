"""Read and write scored words as text: soft scores, or topic members partitioned by topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.sources import files
from topicloom.sources.vector_text import (
    read_vector_text,
    format_vector_line,
    write_vector_text,
)


def write_soft_scores(
    scored_df: DataFrame, path: str, scores_col: str = "scores"
) -> None:
    """Write one ``word,p0,p1,...`` line per row."""
    write_vector_text(scored_df, path, scores_col)


def read_soft_scores(spark: SparkSession, path: str, k: int) -> DataFrame:
    """Read each line as a ``word`` and its ``k`` ``scores``."""
    return read_vector_text(spark, path, k).withColumnRenamed("features", "scores")


def write_topic_members(assignments_df: DataFrame, path: str, k: int) -> None:
    """Write ``word,density`` lines to a ``component=<topic>`` partition per topic, even if empty.

    Rebalancing splits a skewed topic across tasks and avoids many small files for the others.
    """
    lines_df = assignments_df.select(
        "component", format_vector_line(F.col("density").cast("string"))
    )
    lines_df.hint("rebalance", "component").write.partitionBy("component").text(path)
    spark = assignments_df.sparkSession
    for topic in set(range(k)) - set(
        files.list_partition_numbers(spark, path, "component")
    ):
        files.make_dirs(spark, f"{path}/component={topic}")


def read_topic_members(spark: SparkSession, path: str, topic: int) -> DataFrame:
    """Read one topic's ``word`` and ``density`` without listing or scanning other partitions."""
    members_df = read_vector_text(spark, f"{path}/component={topic}", 1)
    return members_df.select("word", F.col("features")[0].alias("density"))
