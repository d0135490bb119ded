"""Read and write the ``word,v1,...,vd`` text format: UTF-8, no header and no quoting.

Word vectors, 2-D layouts, soft scores and topic members all use this format.
"""

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.barriers import evaluate_once
from topicloom.functions.decimals import (
    DECIMAL_CHARS_PATTERN,
    format_decimals,
    parse_decimals,
)
from topicloom.functions.text import is_blank
from topicloom.functions.vectors import all_finite, is_valid_vector
from topicloom.runtime import ensure_min_partitions, write_table
from topicloom.sources.text_lines import numbered_lines


def read_lines(spark: SparkSession, path: str, input_format: str = "text") -> DataFrame:
    """Read text as ``file_name``, ``line_no`` and ``line``, or a table with a ``line`` column."""
    if input_format != "text":
        return ensure_min_partitions(spark.read.format(input_format).load(path))
    return ensure_min_partitions(numbered_lines(spark, path).drop("file_path"))


def with_line_id(vectors_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` hash for sampling that is independent of file splits and file names."""
    hash_cols = [
        name for name in ("line_no", "word", "features") if name in vectors_df.columns
    ]
    return vectors_df.withColumn("line_id", F.xxhash64(*hash_cols))


def infer_vector_width(lines_df: DataFrame) -> int:
    """Return the most common vector width among numeric lines, preferring the smaller on ties."""
    most_common = _most_common_width(lines_df)
    if most_common is None:
        raise ValueError("the input holds no word vector line")
    return most_common["width"]


def _most_common_width(lines_df: DataFrame) -> Row | None:
    numeric_df = lines_df.filter(_values_text().rlike(DECIMAL_CHARS_PATTERN))
    counts_df = (
        numeric_df.groupBy(_value_count().alias("width")).count().filter("width > 0")
    )
    return counts_df.orderBy(F.desc("count"), "width").first()


def validate_lines(
    lines_df: DataFrame, width: int, element: str = "double"
) -> DataFrame:
    """Add ``word`` and ``features``, plus the first matching ``reason`` for invalid lines.

    The reasons are ``blank``, ``wrong_width``, ``no_word`` and ``bad_number``.
    """
    values = evaluate_once(parse_decimals(_values_text(), width, element))
    reason = (
        F.when(is_valid_vector("features", width) & (F.col("word") != ""), None)
        .when(is_blank("line"), "blank")
        .when(_value_count() != width, "wrong_width")
        .when(F.col("word") == "", "no_word")
        .otherwise("bad_number")
    )
    parsed_df = lines_df.select(
        "*", _word_column().alias("word"), values.alias("features")
    )
    return parsed_df.withColumn("reason", reason)


def _word_column() -> Column:
    return F.substring_index("line", ",", 1)


def _values_text() -> Column:
    return F.substr("line", F.length(_word_column()) + 2)


def _value_count() -> Column:
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))


def parse_vectors(
    lines_df: DataFrame, width: int, on_bad: str = "error", element: str = "double"
) -> DataFrame:
    """Replace ``line`` with ``word`` and ``features``. ``on_bad`` is ``error`` or ``drop``."""
    if on_bad not in ("error", "drop"):
        raise ValueError(f"on_bad must be 'error' or 'drop', not {on_bad!r}")
    validated_df = validate_lines(lines_df, width, element)
    if on_bad == "error":
        error_context = F.to_json(F.struct("reason", *lines_df.columns))
        error = F.raise_error(F.concat(F.lit("bad vector line: "), error_context))
        validated_df = validated_df.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), error)
        )
    return validated_df.filter(F.col("reason").isNull()).drop("line", "reason")


def quarantine_bad_lines(lines_df: DataFrame, width: int, path: str) -> DataFrame:
    """Parse lines once into a Parquet table at ``path`` and return the valid, typed vectors.

    Valid rows go to the ``status=good`` partition. Invalid lines go to ``status=quarantine`` with
    their ``reason`` and the other input columns, such as file name and line number.
    """
    return _good_lines(_write_validated_lines(validate_lines(lines_df, width), path))


def parse_vectors_for_model(lines_df: DataFrame, width: int, path: str) -> DataFrame:
    """Like ``quarantine_bad_lines``, but raise if the vectors do not match the model's ``width``.

    A mismatch means that numeric lines of a single other width outnumber the valid lines. Counts
    are observed during the write, and the quarantine is read only if they are inconclusive.
    """
    observation = Observation()
    is_wrong_width = F.col("reason") == "wrong_width"
    validated_df = validate_lines(lines_df, width).observe(
        observation,
        F.count_if(F.isnull("reason")).alias("good"),
        F.count_if(is_wrong_width).alias("misfits"),
    )
    stored_df = _write_validated_lines(validated_df, path)
    if observation.get["misfits"] > observation.get["good"]:
        most_common = _most_common_width(
            stored_df.filter((F.col("status") == "quarantine") & is_wrong_width)
        )
        if most_common and most_common["count"] > observation.get["good"]:
            raise ValueError(
                f"the model has width {width}, but the vectors have {most_common['width']}"
            )
    return _good_lines(stored_df)


def _write_validated_lines(validated_df: DataFrame, path: str) -> DataFrame:
    is_invalid = F.col("reason").isNotNull()
    output_df = validated_df.withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "features": F.when(~is_invalid, F.col("features")),
            "status": F.when(is_invalid, "quarantine").otherwise("good"),
        }
    )
    return write_table(output_df, path, partition_by="status")


def _good_lines(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(F.col("status") == "good").drop("line", "reason", "status")


def read_vector_text(
    spark: SparkSession,
    path: str,
    width: int | None = None,
    on_bad: str = "error",
    element: str = "double",
) -> DataFrame:
    """Read text files as ``word`` and ``features``. ``width`` defaults to the most common one."""
    lines_df = ensure_min_partitions(
        spark.read.text(path).selectExpr("_metadata.file_name", "value as line")
    )
    return parse_vectors(
        lines_df, width or infer_vector_width(lines_df), on_bad, element
    ).drop("file_name")


def write_vector_text(
    vectors_df: DataFrame, path: str, values_col: str = "features"
) -> None:
    """Write each ``word`` with its ``values_col``. Fails on words the format cannot represent."""
    vectors_df.select(format_vector_line(format_decimals(values_col))).write.text(path)


def format_vector_line(formatted_values: Column) -> Column:
    """Concatenate the ``word`` column and its formatted values into an output line."""
    reason = word_rejection_reason()
    error = F.raise_error(F.concat(F.lit("a word cannot be written: "), reason))
    line = F.concat_ws(",", "word", formatted_values)
    return F.when(reason.isNull(), line).otherwise(error).alias("value")


def word_rejection_reason() -> Column:
    """Return the reason ``word`` cannot be written, or null if it is valid."""
    word = F.col("word")
    has_separator = word.contains(",") | word.contains("\r") | word.contains("\n")
    return F.when(word.isNull() | (word == ""), "no_word").when(
        has_separator, "separator_in_word"
    )


def vector_rejection_reason(width: int) -> Column:
    """Return the reason ``word`` or ``features`` cannot be written, or null if both are valid."""
    is_wrong_width = ~F.array_size("features").eqNullSafe(width)
    features_reason = F.when(is_wrong_width, "wrong_width").when(
        ~all_finite("features"), "bad_number"
    )
    return F.coalesce(word_rejection_reason(), features_reason)


def quarantine_invalid_rows(df: DataFrame, reason: Column, path: str) -> DataFrame:
    """Write rows with a non-null ``reason`` to ``path``, adding that column; return the rest."""
    df.filter(reason.isNotNull()).withColumn("reason", reason).write.parquet(path)
    return df.filter(reason.isNull())
