"""Update a model from a stream of map points, or monitor it for drift.

Batches are idempotent: one replayed after a restart publishes the same result and double-counts
no points.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.functions.gaussians import TRAINING_DENSITY_FLOOR
from topicloom.functions.vectors import is_finite
from topicloom.mixture import MODEL_SCHEMA, Mixture
from topicloom.operators.blocks import point_blocks
from topicloom.operators.moments import EMSettings, ExpectationStep, MomentAggregator
from topicloom.operators.scoring import score_with_model
from topicloom.operators.vectors import filter_valid_points
from topicloom.sources.versions import VersionStore

_PUBLISHED_SCHEMA = f"{MODEL_SCHEMA}, mass double"
# Pseudo-count for the initial model, so that a tiny first batch cannot leave a topic empty.
_INIT_ROWS_PER_COMPONENT = 2


def running_em_step(
    points: DataFrame, model: Mixture, output: str, settings: EMSettings = EMSettings()
) -> list[DataStreamWriter]:
    """After each batch, publish the result of one EM step from ``model`` over all points so far.

    State is bounded to one row of sufficient statistics per component.
    """
    aggregator = MomentAggregator(model, settings)
    model_store = _model_store(points.sparkSession, output)

    def publish_batch(sums_df: DataFrame, batch_id: int) -> None:
        moments = aggregator.collect(sums_df)
        _publish_model(
            model_store, batch_id, moments.update(model, settings), moments.mass
        )

    totals_df = aggregator.aggregate(filter_valid_points(points))
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return [writer.option("checkpointLocation", f"{output}/checkpoint")]


def online_fit(
    points: DataFrame,
    start: Mixture,
    output: str,
    settings: EMSettings = EMSettings(max_passes=3),
    memory_rows: float = math.inf,
) -> list[DataStreamWriter]:
    """Train with incremental EM (Neal and Hinton, 1998), publishing a model after each batch.

    Each batch runs ``settings.max_passes`` iterations. Each iteration pools the batch's statistics
    with those of all earlier points, as summarized by the last published model. The weight of
    earlier points is capped at ``memory_rows`` rows, so a finite value lets the model track drift.
    """
    spark = points.sparkSession
    model_store = _model_store(spark, output)

    def fit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if model_store.get(batch_id):
            return
        prior_model = start
        prior_mass = _INIT_ROWS_PER_COMPONENT * start.k
        if previous_version := model_store.get(batch_id - 1):
            table = (
                spark.read.schema(_PUBLISHED_SCHEMA)
                .parquet(previous_version.path)
                .toArrow()
            )
            prior_model = Mixture.from_arrow(table)
            prior_mass = table["mass"].to_numpy().sum()
        model, total_mass = prior_model, prior_mass
        with point_blocks(batch_df, start.width) as blocks:
            for _ in range(settings.max_passes):
                e_step = ExpectationStep(model, settings)
                moments = e_step.moments(*blocks.sum([e_step]))
                total_mass = min(prior_mass, memory_rows) + moments.n_rows
                model = blend_models(
                    prior_model,
                    moments.update(model, settings),
                    moments.n_rows / total_mass,
                )
        _publish_model(model_store, batch_id, model, total_mass * model.weights)

    writer = filter_valid_points(points).writeStream.foreachBatch(fit_batch)
    return [writer.option("checkpointLocation", f"{output}/checkpoint")]


def read_published_model(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``running_em_step`` or ``online_fit`` model, with per-component ``mass``."""
    return spark.read.schema(_PUBLISHED_SCHEMA).parquet(
        _model_store(spark, output).current_path()
    )


def _model_store(spark: SparkSession, output: str) -> VersionStore:
    return VersionStore(spark, f"{output}/models", "batch")


def _publish_model(
    model_store: VersionStore, batch_id: int, model: Mixture, mass: np.ndarray
) -> None:
    model_df = model_store.spark.createDataFrame(
        model.to_arrow().append_column("mass", [mass])
    )
    model_store.publish(model_df.coalesce(1).write.parquet, batch_id)


def blend_models(old: Mixture, new: Mixture, step_size: float) -> Mixture:
    """Interpolate two models' sufficient statistics, giving ``new`` a weight of ``step_size``."""
    weights = (1 - step_size) * old.weights + step_size * new.weights
    new_fraction = (step_size * new.weights / np.where(weights > 0, weights, 1.0))[
        :, None, None
    ]
    mean_deltas = (new.means - old.means)[:, :, None]
    within_cov = (1 - new_fraction) * old.covariances + new_fraction * new.covariances
    between_cov = new_fraction * (1 - new_fraction) * (mean_deltas * mean_deltas.mT)
    return Mixture(
        weights,
        old.means + (new_fraction * mean_deltas)[:, :, 0],
        within_cov + between_cov,
    )


def watch_drift(
    points: DataFrame, model: Mixture, output: str, period_days: int = 7
) -> list[DataStreamWriter]:
    """After each batch, publish model fit metrics over sliding windows starting at each midnight.

    State is one row per day with no watermark, so late data is never dropped. Windows are rolled
    up from the daily aggregates, which avoids duplicating each point into every window.
    """
    is_valid = F.coalesce(is_finite("x") & is_finite("y"), F.lit(False))
    features = F.when(is_valid, F.array("x", "y")).otherwise(F.lit([0.0, 0.0]))
    scored_df = score_with_model(
        points.withColumn("features", features), model, "log_likelihood"
    )
    log_likelihood = F.when(is_valid, F.col("log_likelihood"))
    daily_df = scored_df.groupBy(F.col("exported_at").cast("date").alias("day")).agg(
        F.count_if(is_valid).alias("n_rows"),
        F.count_if(~is_valid).alias("n_bad"),
        F.sum(log_likelihood).alias("log_likelihood"),
        F.count_if(log_likelihood < math.log(TRAINING_DENSITY_FLOOR)).alias(
            "n_unexplained"
        ),
    )
    report_store = VersionStore(points.sparkSession, f"{output}/periods")
    writer = daily_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, _: report_store.publish(
            _aggregate_by_period(totals_df, period_days).write.parquet
        )
    )
    return [writer.option("checkpointLocation", f"{output}/checkpoint")]


def read_drift_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest report published by ``watch_drift``."""
    return spark.read.parquet(VersionStore(spark, f"{output}/periods").current_path())


def _aggregate_by_period(daily_df: DataFrame, period_days: int) -> DataFrame:
    exploded_df = daily_df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.lit(period_days - 1)))
    )
    return exploded_df.groupBy(F.date_sub("day", "back").alias("period_start")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bad").alias("n_bad"),
        F.try_divide(F.sum("log_likelihood"), F.sum("n_rows")).alias(
            "mean_log_likelihood"
        ),
        F.sum("n_unexplained").alias("n_unexplained"),
    )
