"""Read, write and parse training run files as ``run_id, file_name, line_no, line`` rows."""

import uuid
from collections.abc import Iterable
from functools import partial
from itertools import groupby

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.barriers import evaluate_once
from topicloom.functions.text import is_blank
from topicloom.functions.vectors import is_finite, is_valid_vector
from topicloom.sources import files
from topicloom.sources.text_lines import numbered_lines

# File names and log line format of a training run.
FINAL_MODEL_FILE = "model_params.json"
SNAPSHOT_FILE_PATTERN = r"^iteration(0|[1-9][0-9]*)_params\.json\z"
LOG_FILE = "log_likelihoods.txt"
LOG_LINE_PATTERN = r"^Iteration [0-9]+ log_likelihood:([0-9eE+\-. ]+)\z"
LOG_ITERATION_PATTERN = r"^Iteration (0|[1-9][0-9]*) "

_GAUSSIANS_SCHEMA = (
    "array<struct<mean: array<double>, covariance: array<array<double>>, seal: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_run_file() -> Column:
    """Check if ``file_name`` is a final model, a log, or a snapshot numbered up to nine digits."""
    is_snapshot = _extract_iteration("file_name", SNAPSHOT_FILE_PATTERN) < 10**9
    return F.col("file_name").isin(FINAL_MODEL_FILE, LOG_FILE) | is_snapshot.eqNullSafe(
        True
    )


def _extract_iteration(col_name: str, pattern: str) -> Column:
    return F.regexp_extract(col_name, pattern, 1).try_cast("int")


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all run files under ``root``, using the directory name as ``run_id``."""
    run_id = F.element_at(F.split("file_path", "/"), -2).alias("run_id")
    input_path = root if files.is_empty(spark, root) else f"{root}/*"
    return numbered_lines(spark, input_path).select(
        run_id, "file_name", "line_no", "line"
    )


def write_run_folders(run_lines_df: DataFrame, root: str) -> None:
    """Write the models and logs to ``<root>/<run_id>/<file_name>``. ``root`` must not exist.

    Spark's writer cannot set file names, so tasks write the files directly. Each file is renamed
    into place only once it is complete, which makes failed or retried tasks safe.
    """
    spark = run_lines_df.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(f"{root} exists already")
    files.make_dirs(spark, root)
    lines_df = run_lines_df.filter(is_run_file()).repartition("run_id", "file_name")
    lines_df = lines_df.sortWithinPartitions("run_id", "file_name", "line_no")
    write_partition = partial(_write_files, files.qualify_path(spark, root))
    lines_df.select("run_id", "file_name", "line").foreachPartition(write_partition)


def _write_files(root_uri: str, rows: Iterable[Row]) -> None:
    fs, root = FileSystem.from_uri(root_uri)
    for (run_id, file_name), file_rows in groupby(rows, lambda row: row[:2]):
        fs.create_dir(f"{root}/{run_id}")
        # Readers skip file names that start with an underscore.
        temp_path = f"{root}/{run_id}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=2**16) as stream:
            for row in file_rows:
                stream.write(f"{row.line}\n".encode())
        fs.move(temp_path, f"{root}/{run_id}/{file_name}")


def parse_model_lines(run_lines_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse the lines of model files into ``component``, ``mean`` and ``covariance``.

    ``iteration`` is null for a final model. ``good`` is true if the line is a complete JSON object
    holding a finite 2-D Gaussian. Blank lines are dropped, or kept as invalid with ``keep_blank``.
    """
    file_name = F.col("file_name")
    lines_df = run_lines_df.filter(
        (file_name == FINAL_MODEL_FILE) | file_name.rlike(SNAPSHOT_FILE_PATTERN)
    )
    # The JSON parser ignores anything after the first value. Wrap the line in an array with a
    # trailing sentinel element, which is only reached if the line is a complete value. The
    # sentinel holds the line's own hash, so the line cannot forge it.
    line_hash = F.sha2("line", 256)
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(',{"seal":"'), line_hash, F.lit('"}]')
    )
    parsed_array = F.from_json(wrapped_json, _GAUSSIANS_SCHEMA, _STRICT_JSON_OPTIONS)
    lines_df = lines_df if keep_blank else lines_df.filter(~is_blank("line"))
    parsed_df = lines_df.withColumn("_list", evaluate_once(parsed_array))
    gaussian = F.get("_list", 0)
    mean = gaussian["mean"]
    covariance = gaussian["covariance"]
    is_valid = F.get("_list", 1)["seal"].eqNullSafe(line_hash) & (
        F.size(covariance) == 2
    )
    for vector in (mean, F.get(covariance, 0), F.get(covariance, 1)):
        is_valid &= is_valid_vector(vector, 2)
    return parsed_df.select(
        *run_lines_df.columns,
        _extract_iteration("file_name", SNAPSHOT_FILE_PATTERN).alias("iteration"),
        F.col("line_no").try_cast("int").alias("component"),
        mean.alias("mean"),
        covariance.alias("covariance"),
        is_valid.alias("good"),
    )


def parse_log_lines(run_lines_df: DataFrame) -> DataFrame:
    """Every line of a log with its ``iteration``, and its ``log_likelihood`` unless it is bad."""
    log_likelihood = F.regexp_extract("line", LOG_LINE_PATTERN, 1).try_cast("double")
    return run_lines_df.filter(F.col("file_name") == LOG_FILE).select(
        "run_id",
        "line_no",
        _extract_iteration("line", LOG_ITERATION_PATTERN).alias("iteration"),
        F.when(is_finite(log_likelihood), log_likelihood).alias("log_likelihood"),
    )
