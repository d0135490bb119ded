"""Jobs that process the model and log files of earlier 2-D training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import is_blank
from topicloom.mixture import MAX_COMPONENTS
from topicloom.operators import runs
from topicloom.operators.maps import model_ellipses
from topicloom.runtime import cached, write_table
from topicloom.sources import files, run_files
from topicloom.sources.tables import table_path


def import_runs(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load the run folders under ``root``, each named by its run ID, and return their history.

    Under ``output``, writes every model and log line to ``run_lines.parquet`` (the input of the
    other run queries), invalid model lines to ``quarantine`` and one row per snapshot to
    ``history``. Empty files produce no rows.
    """
    raw_lines = run_files.read_run_folders(spark, root).filter(run_files.is_run_file())
    raw_lines = raw_lines.withColumn("run_id", F.col("run_id").cast("bigint"))
    run_lines = write_table(raw_lines, table_path(output, "run_lines"))
    with cached(
        run_files.parse_model_lines(run_lines, keep_blank=True).drop("covariance")
    ) as lines:
        lines.filter(~F.col("good")).select(*run_lines.columns).write.parquet(
            f"{output}/quarantine"
        )
        history = runs.snapshot_history(lines, run_files.parse_log_lines(run_lines))
        return write_table(history, f"{output}/history")


def export_latest_model(run_lines: DataFrame, path: str) -> int | None:
    """Export the latest finished run's model file in its original form and return its ``run_id``.

    If no run has finished, writes nothing and returns None.
    """
    run_id = runs.get_latest_finished_run(run_files.parse_model_lines(run_lines))
    if run_id is None:
        return None
    is_final_model = (F.col("run_id") == run_id) & (
        F.col("file_name") == run_files.FINAL_MODEL_FILE
    )
    lines = (
        run_lines.filter(is_final_model & ~is_blank("line"))
        .orderBy("line_no")
        .take(MAX_COMPONENTS + 1)
    )
    if len(lines) > MAX_COMPONENTS:
        raise ValueError(
            f"the model of run {run_id} has over {MAX_COMPONENTS} components"
        )
    files.write_file(run_lines.sparkSession, path, (row.line for row in lines))
    return run_id


def write_ellipses(run_lines: DataFrame, output: str) -> DataFrame:
    """Write the topics of every snapshot to ``ellipses``, and invalid lines to ``quarantine``."""
    with cached(
        run_files.parse_model_lines(run_lines).filter(F.col("iteration").isNotNull())
    ) as lines:
        lines.filter(~F.col("good")).select(*run_lines.columns).write.parquet(
            f"{output}/quarantine"
        )
        ellipses = model_ellipses(
            lines.filter("good"), "run_id", "iteration", "component"
        )
        return write_table(ellipses, f"{output}/ellipses")


def write_models(run_lines: DataFrame, output: str) -> DataFrame:
    """Write each run's last complete model to ``models``, and list the ``incomplete`` files."""
    with cached(run_files.parse_model_lines(run_lines).drop("line")) as lines:
        models, incomplete = runs.recover_models(lines)
        incomplete.write.parquet(f"{output}/incomplete")
        return write_table(models, f"{output}/models")


def review_runs(run_lines: DataFrame, output: str) -> None:
    """Write the ellipses, models and ``convergence`` report for all runs."""
    write_ellipses(run_lines, output)
    write_models(run_lines, output)
    runs.convergence_report(run_files.parse_log_lines(run_lines)).write.parquet(
        f"{output}/convergence"
    )
