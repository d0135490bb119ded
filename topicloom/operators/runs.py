"""Recover models and training history from the output files of previous runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.operators.lookup import LookupTable
from topicloom.sources.run_files import FINAL_MODEL_FILE

# Logs are processed in chunks of this many lines, so a very long log is spread across tasks.
LOG_LINES_PER_CHUNK = 100_000


def recover_models(model_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each run's latest complete model, and a report of the incomplete files.

    ``model_lines`` is the output of ``run_files.parse_model_lines``. A run's initial snapshot
    determines its component count. A file is complete if it has exactly one valid line per
    component and nothing else. The final model is used if it is complete, falling back to the
    latest complete snapshot. The files do not store weights, so ``weight`` is null.
    """
    model_files = _summarize_model_files(model_lines)
    name = F.col("file_name")
    # Snapshot numbers are not zero-padded, so a longer file name means a later iteration.
    recency = F.when(
        F.col("sound"), F.struct(name == FINAL_MODEL_FILE, F.length(name), name)
    )
    by_line_count = model_files.groupBy(
        "run_id", F.col("n_lines").alias("expected_lines")
    ).agg(F.max_by(name, recency).alias("chosen"), F.min("iteration").alias("earliest"))
    runs = LookupTable(
        by_line_count.filter(F.col("earliest") == 0), "run_id", value_bytes=64
    )

    is_complete = F.col("sound") & F.col("n_lines").eqNullSafe(F.col("expected_lines"))
    incomplete_files = runs.join(model_files, "left").filter(~is_complete)
    models = runs.join(model_lines).filter(name == F.col("chosen"))
    weight = F.lit(None).cast("double").alias("weight")
    return (
        models.select("run_id", "file_name", "component", weight, "mean", "covariance"),
        incomplete_files.select(
            "run_id", "file_name", "n_lines", "bad_lines", "expected_lines"
        ),
    )


def _summarize_model_files(model_lines: DataFrame) -> DataFrame:
    """Count each file's lines. A file is ``sound`` if all its lines are valid and contiguous."""
    n_lines = F.count("*")
    bad_lines = F.count_if(~F.col("good"))
    is_contiguous = (F.min("line_no") == 0) & (F.max("line_no") == n_lines - 1)
    return model_lines.groupBy("run_id", "file_name", "iteration").agg(
        n_lines.alias("n_lines"),
        bad_lines.alias("bad_lines"),
        (is_contiguous & (bad_lines == 0)).alias("sound"),
    )


def get_latest_finished_run(model_lines: DataFrame) -> int | None:
    """Return the highest ``run_id`` with a complete final model, or None if there is none.

    ``model_lines`` is the output of ``run_files.parse_model_lines``.
    """
    is_final = F.col("file_name") == FINAL_MODEL_FILE
    model_files = _summarize_model_files(
        model_lines.filter(is_final | (F.col("iteration") == 0))
    )
    runs = model_files.groupBy("run_id").agg(
        F.max(F.when(~is_final, F.col("n_lines"))).alias("expected_lines"),
        F.max(F.when(is_final & F.col("sound"), F.col("n_lines"))).alias("final_lines"),
    )
    return runs.filter("final_lines = expected_lines").agg(F.max("run_id")).first()[0]


def snapshot_history(model_lines: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Report the line counts, logged log-likelihood and largest mean shift of each run's snapshots.

    ``model_lines`` is the output of ``run_files.parse_model_lines``. ``first_bad`` is the position
    of the first invalid line. The last valid log line for each iteration is used. ``largest_move``
    is the maximum distance a mean moved since the immediately preceding iteration, among the
    components that are valid in both.
    """
    is_valid = F.col("good")
    iteration = F.col("iteration")
    x, y = (F.when(is_valid, F.get("mean", axis)) for axis in (0, 1))
    coordinates = model_lines.filter(iteration.isNotNull()).select(
        "run_id", "iteration", "line_no", "good", x.alias("x"), y.alias("y")
    )
    # Each window partition holds one component of one run, with one row per pass.
    window = Window.partitionBy("run_id", "line_no").orderBy("iteration")
    distance = F.hypot(*(F.col(axis) - F.lag(axis).over(window) for axis in "xy"))
    mean_shift = F.when(F.lag("iteration").over(window) == iteration - 1, distance)
    snapshots = (
        coordinates.withColumn("moved", mean_shift)
        .groupBy("run_id", "iteration")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_valid).alias("n_good"),
            F.min(F.when(~is_valid, F.col("line_no"))).alias("first_bad"),
            F.max("moved").alias("largest_move"),
        )
    )
    logged = log_lines.filter(F.col("log_likelihood").isNotNull()).groupBy(
        "run_id", "iteration"
    )
    logged = logged.agg(F.max_by("log_likelihood", "line_no").alias("log_likelihood"))
    history = snapshots.join(logged.hint("merge"), ["run_id", "iteration"], "left")
    return history.select(*snapshots.columns[:-1], "log_likelihood", "largest_move")


def convergence_report(
    log_lines: DataFrame, stretch_lines: int = LOG_LINES_PER_CHUNK
) -> DataFrame:
    """Summarise each run's convergence from its log.

    Reports the valid and invalid line counts, the first and last log-likelihood, its last change
    and the number of times it decreased.
    """
    log_likelihood = F.col("log_likelihood")
    line_summaries = log_lines.select(
        "run_id",
        "line_no",
        F.floor(F.col("line_no") / stretch_lines).alias("stretch"),
        log_likelihood.isNotNull().cast("long").alias("passes"),
        log_likelihood.isNull().cast("long").alias("bad_lines"),
        log_likelihood.alias("first_value"),
        log_likelihood.alias("last_value"),
        F.lit(None).cast("double").alias("last_change"),
        F.lit(0).alias("falls"),
    )
    chunk_summaries = _merge_log_summaries(
        line_summaries, ["run_id", "stretch"], "line_no"
    )
    return _merge_log_summaries(chunk_summaries, ["run_id"], "stretch")


def _merge_log_summaries(
    summaries: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Merge the summaries of consecutive log chunks into one summary per group."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delta = F.col("first_value") - F.last("last_value", ignorenulls=True).over(window)
    sort_key = F.when(F.col("passes") > 0, F.col(order_by))
    return (
        summaries.withColumn("step", delta)
        .groupBy(*keys)
        .agg(
            F.sum("passes").alias("passes"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min_by("first_value", sort_key).alias("first_value"),
            F.max_by("last_value", sort_key).alias("last_value"),
            F.max_by(F.coalesce("last_change", "step"), sort_key).alias("last_change"),
            (F.sum("falls") + F.count_if(F.col("step") < 0)).alias("falls"),
        )
    )
