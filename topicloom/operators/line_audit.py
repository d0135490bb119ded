"""Report data quality issues in vector files before they are used for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.sources.vector_text import validate_lines

_LINE_KINDS = ("blank", "wrong_width", "no_word", "bad_number", "good")


def audit_files(lines_df: DataFrame, width: int) -> DataFrame:
    """Count lines by validation result, and words duplicated among valid lines, per file."""
    is_valid = F.col("reason").isNull()
    counts_df = (
        validate_lines(lines_df, width)
        .groupBy(
            "file_name",
            F.coalesce("reason", F.lit("good")).alias("verdict"),
            F.when(is_valid, F.col("word")).alias("good_word"),
        )
        .count()
    )
    count = F.col("count")
    return counts_df.groupBy(F.lit(width).alias("width"), "file_name").agg(
        F.sum(count).alias("n_lines"),
        *[
            F.sum(F.when(F.col("verdict") == v, count).otherwise(0)).alias(v)
            for v in _LINE_KINDS
        ],
        F.count_if(F.col("good_word").isNotNull() & (count > 1)).alias(
            "repeated_words"
        ),
    )
