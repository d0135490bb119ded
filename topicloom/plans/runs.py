"""Queries over the output files of previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.runs import (
    export_latest_model,
    import_runs,
    write_ellipses,
    write_models,
)
from topicloom.jobs.word_topics import assign_with_saved_model
from topicloom.operators import runs
from topicloom.plans.views import gaussian_columns
from topicloom.runtime import new_output_path, new_scratch_path, ensure_min_partitions
from topicloom.sources import run_files, tables

_SCORED_LINES_SCHEMA = (
    "file_name string, line_no bigint, word string, run_id bigint, component int, "
    "log_density double"
)


def import_run_folders_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import run folders into tables, and return each snapshot's status, likelihood and drift."""
    runs_dir = new_scratch_path(spark, "run-folders")
    run_files.write_run_folders(tables.read(spark, data_dir, "run_lines"), runs_dir)
    return import_runs(
        spark, runs_dir, output or new_output_path(spark, "imported-runs")
    )


def score_legacy_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the layout files with the latest completed run's model file, which has no weights."""
    output = output or new_output_path(spark, "legacy-model-scores")
    model_file = f"{output}/{run_files.FINAL_MODEL_FILE}"
    run_id = export_latest_model(tables.read(spark, data_dir, "run_lines"), model_file)
    if run_id is None:
        return spark.createDataFrame([], _SCORED_LINES_SCHEMA)
    layout_path = tables.table_path(data_dir, "layout_lines")
    assigned = assign_with_saved_model(
        spark, layout_path, model_file, output, "parquet"
    )
    run_id_col = F.lit(run_id).cast("bigint").alias("run_id")
    return assigned.select(
        "file_name", "line_no", "word", run_id_col, "component", "log_density"
    )


def snapshot_ellipses_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one ellipse per run, iteration and topic, and quarantine malformed lines."""
    output = output or new_output_path(spark, "snapshot-ellipses")
    return write_ellipses(
        ensure_min_partitions(tables.read(spark, data_dir, "run_lines")), output
    )


def recover_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's last complete model to a typed table, and list the incomplete files."""
    output = output or new_output_path(spark, "recovered-models")
    models = write_models(
        ensure_min_partitions(tables.read(spark, data_dir, "run_lines")), output
    )
    return models.select("run_id", "component", "file_name", *gaussian_columns())


def run_convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's logged progress and whether its log-likelihood ever decreased."""
    return runs.convergence_report(
        run_files.parse_log_lines(tables.read(spark, data_dir, "run_lines"))
    )
