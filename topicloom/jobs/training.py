"""Training jobs that checkpoint to an output folder and resume from it after an interruption."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.vectors import euclidean_norm
from topicloom.mixture import Mixture
from topicloom.operators.em import FitState, fit_mixture, fit_mixtures
from topicloom.operators.moments import FIXED_PASS_SETTINGS, EMSettings
from topicloom.runtime import new_scratch_path, ensure_min_partitions
from topicloom.sources import files
from topicloom.sources.model_files import ModelHistory


def fit_with_history(
    points: DataFrame,
    output: str,
    passes: int,
    start: Mixture | None = None,
    settings: EMSettings = FIXED_PASS_SETTINGS,
) -> ModelHistory:
    """Fit for a total of ``passes`` passes, saving a snapshot to ``output`` after each.

    If snapshots already exist, resumes from the last complete one and ``start`` is not required.
    """
    history = ModelHistory(points.sparkSession, output)
    last_pass = history.last_number()
    if last_pass is not None:
        start = history.last_model()
    elif start is not None:
        last_pass = 0
        history.write(last_pass, start)
    else:
        raise ValueError(
            f"{output} holds no snapshot to resume from, and no start was given"
        )
    fit_state = FitState(
        start, replace(settings, max_passes=max(passes - last_pass, 0))
    )
    fit_mixtures(
        points,
        [fit_state],
        lambda fit: history.write(last_pass + fit.passes, fit.model),
    )
    return history


def refit_monthly(
    points: DataFrame,
    start: Mixture,
    output: str,
    settings: EMSettings = FIXED_PASS_SETTINGS,
) -> ModelHistory:
    """Fit each month of ``exported_at``, warm-starting from the previous month's model.

    Models are saved as ``month=yyyymm``, and ``start`` as month 0. Months up to and including the
    last saved one are skipped.
    """
    spark = points.sparkSession
    history = ModelHistory(spark, output, label="month")
    history.write(0, start)
    last_month = history.last_number()
    model = history.last_model() if last_month else start

    # Partition by month once, so that each fit reads only its own rows instead of the whole table.
    staging_path = new_scratch_path(spark, "months")
    month_col = (F.year("exported_at") * 100 + F.month("exported_at")).alias("month")
    pending = points.select(month_col, "features").filter(F.col("month") > last_month)
    pending.write.partitionBy("month").parquet(staging_path)
    for month in files.list_partition_numbers(spark, staging_path, "month"):
        month_df = spark.read.schema(pending.drop("month").schema).parquet(
            f"{staging_path}/month={month}"
        )
        model = fit_mixture(ensure_min_partitions(month_df), model, settings).model
        history.write(month, model)
    return history


def compute_monthly_drift(history: ModelHistory) -> DataFrame:
    """Return the ``refit_monthly`` models with the distance each mean ``moved`` per ``month``."""
    prev_mean = F.lag("mean").over(Window.partitionBy("component").orderBy("month"))
    drift = euclidean_norm(F.zip_with("mean", "before", lambda curr, prev: curr - prev))
    month_start = F.make_date(
        F.floor(F.col("month") / 100), F.col("month") % 100, F.lit(1)
    )
    monthly_models = (
        history.table().withColumn("before", prev_mean).filter(F.col("month") > 0)
    )
    return monthly_models.withColumns({"moved": drift, "month": month_start}).drop(
        "before"
    )
