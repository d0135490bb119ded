"""Model selection by BIC (Schwarz, 1978), random restarts and held-out likelihood.

All candidates share each scan of the points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions.gaussians import TRAINING_DENSITY_FLOOR
from topicloom.mixture import COVARIANCE_TYPES, Mixture, count_parameters
from topicloom.operators.blocks import point_blocks, point_tiles
from topicloom.operators.em import (
    FitState,
    compute_final_log_likelihoods,
    run_fits,
    run_fits_on_tiles,
    should_use_tiles,
)
from topicloom.operators.kmeans import fit_kmeans_on_sample
from topicloom.operators.moments import EMSettings
from topicloom.operators.sampling import DEFAULT_SEED, sample_points
from topicloom.operators.scoring import score_with_models
from topicloom.operators.seeding import (
    init_from_clusters,
    init_kmeans,
    init_random_groups,
)
from topicloom.runtime import cached


@dataclass(frozen=True)
class SelectionResult:
    """Each candidate's initial and fitted model, the selected key and a comparison report."""

    starts: dict[object, Mixture]
    models: dict[object, Mixture]
    chosen: object
    report: DataFrame


def select_k_bic(
    points: DataFrame,
    k_values: Sequence[int],
    settings: EMSettings = EMSettings(),
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> SelectionResult:
    """Fit a model for each topic count ``k`` from k-means centres and select the lowest BIC."""
    if first_row := points.select(F.size("features")).first():
        settings.check_size(max(k_values), first_row[0])
    clusters = fit_kmeans_on_sample(points, k_values, ids, seed, tolerance=0.01)
    fits = {
        k: FitState(init_from_clusters(stats), settings)
        for k, stats in zip(k_values, clusters)
    }
    return _select_by_bic(points, fits, "k", "int")


def describe_candidate_topics(
    selection: SelectionResult, assignments: DataFrame
) -> DataFrame:
    """Return every component of each ``select_k_bic`` candidate, joined to its report row.

    ``n_members`` counts the component's rows in ``assignments``, and is null for candidates that
    were not selected.
    """
    fitted = pa.concat_tables(
        model.to_arrow().append_column("k", pa.array([k] * model.k, pa.int32()))
        for k, model in selection.models.items()
    )
    sizes = assignments.groupBy("component").agg(F.count("*").alias("n_members"))
    # Safe to broadcast: the report has one row per k, and sizes has one per selected topic.
    topics = assignments.sparkSession.createDataFrame(fitted).join(
        F.broadcast(selection.report), "k"
    )
    topics = topics.join(F.broadcast(sizes), "component", "left")
    n_members = F.when(F.col("chosen"), F.coalesce("n_members", F.lit(0)))
    return topics.withColumn("n_members", n_members)


def select_covariance_bic(
    points: DataFrame, start: Mixture, settings: EMSettings = EMSettings()
) -> SelectionResult:
    """Fit each ``covariance_type`` from the same initial model and select the lowest BIC."""
    fits = {
        kind: FitState(start, replace(settings, covariance=kind))
        for kind in COVARIANCE_TYPES
    }
    return _select_by_bic(points, fits, "covariance_type", "string")


def select_restart(
    points: DataFrame,
    k: int,
    restarts: int,
    settings: EMSettings = EMSettings(),
    group_size: int = 10,
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> SelectionResult:
    """Fit from several random initialisations and select the highest log-likelihood.

    A ``largest_weight`` near 1 in the report indicates a fit that collapsed into one cluster.
    """
    n_rows = points.count()
    n_pool = min(n_rows, restarts * k * group_size)
    # Sample a pool large enough for all restarts in one scan, then subsample it for each restart.
    with cached(
        sample_points(points.select(*ids, "features"), n_pool, ids, seed, n_rows)
    ) as pool:
        initial_models = {
            restart: init_random_groups(
                pool, k, group_size, ids, seed + 1 + restart, n_pool
            )
            for restart in range(restarts)
        }
    fits = {
        restart: FitState(model, settings) for restart, model in initial_models.items()
    }
    scores = _fit_and_score(points, fits)
    best_key = max(scores, key=scores.get)
    rows = [
        (
            key,
            n_rows,
            fit.log_likelihoods[0],
            scores[key],
            fit.largest_weights[-1],
            key == best_key,
        )
        for key, fit in fits.items()
    ]
    schema = (
        "restart int, n_rows bigint, start_log_likelihood double, log_likelihood double, "
        "largest_weight double, chosen boolean"
    )
    return SelectionResult(
        initial_models,
        _extract_models(fits),
        best_key,
        create_report_df(points.sparkSession, rows, schema),
    )


def diagnose_collapse(
    points: DataFrame,
    k: int,
    settings: EMSettings = EMSettings(),
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit each combination of initialisation and density floor to find which causes collapse.

    ``separation`` is the between-component fraction of the fitted mixture's total variance. It
    is near 0 when all topics have collapsed into a single cluster.
    """
    n_rows = points.count()
    initial_models = {
        "random": init_random_groups(
            points, k, max(1, min(10, n_rows // k)), ids, seed, n_rows
        ),
        "kmeans": init_kmeans(points, k, ids, seed),
    }
    fits = {
        (name, floor > 0): FitState(model, replace(settings, floor=floor))
        for name, model in initial_models.items()
        for floor in (TRAINING_DENSITY_FLOOR, 0.0)
    }
    scores = _fit_and_score(points, fits)
    rows = [
        (*key, fit.passes, scores[key], fit.model.separation())
        for key, fit in fits.items()
    ]
    schema = "start string, floored boolean, passes int, log_likelihood double, separation double"
    return create_report_df(points.sparkSession, rows, schema)


def holdout_likelihood(
    points: DataFrame,
    is_training: Column,
    initial_models: dict[str, Mixture],
    settings: EMSettings = EMSettings(),
) -> DataFrame:
    """Fit each model on the training split and report its mean train and test log-likelihood."""
    fits = {name: FitState(model, settings) for name, model in initial_models.items()}
    train_totals = _fit_and_score(points.filter(is_training), fits)
    test_points = points.filter(~is_training.eqNullSafe(True))
    n_test = test_points.count()
    test_totals = _fit_and_score(test_points, fits)
    rows = [
        (name, fit.n_rows, n_test, train_totals[name], test_totals[name])
        for name, fit in fits.items()
    ]
    schema = (
        "model_name string, n_train bigint, n_test bigint, train double, test double"
    )
    return create_report_df(points.sparkSession, rows, schema).select(
        "model_name",
        "n_train",
        "n_test",
        F.try_divide("train", "n_train").alias("train_score"),
        F.try_divide("test", "n_test").alias("test_score"),
    )


def compare_models(points: DataFrame, models: dict[str, Mixture]) -> DataFrame:
    """Rank saved full-covariance models by their BIC on the points, without refitting."""
    width = next(iter(models.values())).width
    totals = (
        score_with_models(points.select("features"), models, "log_likelihood")
        .groupBy("model_name", "k")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("log_likelihood").alias("log_likelihood"),
        )
    )
    bic = count_parameters(F.col("k"), width) * F.ln("n_rows") - 2 * F.col(
        "log_likelihood"
    )
    # The unpartitioned window is safe: there is only one row per model.
    rank = F.row_number().over(Window.orderBy("bic", "model_name"))
    return totals.withColumn("bic", bic).withColumn("rank", rank)


def _select_by_bic(
    points: DataFrame, fits: dict, key_col: str, key_type: str
) -> SelectionResult:
    initial_models = _extract_models(fits)
    scores = _fit_and_score(points, fits)
    n_params, bic = {}, {}
    for key, fit in fits.items():
        n_params[key] = count_parameters(
            fit.model.k, fit.model.width, fit.settings.covariance
        )
        bic[key] = n_params[key] * math.log(max(fit.n_rows, 1)) - 2 * scores[key]
    best_key = min(fits, key=lambda key: (bic[key], n_params[key]))
    rows = [
        (key, fit.n_rows, n_params[key], scores[key], bic[key], key == best_key)
        for key, fit in fits.items()
    ]
    schema = (
        f"{key_col} {key_type}, n_rows bigint, n_params int, log_likelihood double, bic double, "
        "chosen boolean"
    )
    return SelectionResult(
        initial_models,
        _extract_models(fits),
        best_key,
        create_report_df(points.sparkSession, rows, schema),
    )


def _fit_and_score(points: DataFrame, fits: dict) -> dict[object, float]:
    """Run any unfinished fits, then return each model's total log-likelihood on the points."""
    candidates = list(fits.values())
    if should_use_tiles(candidates):
        with point_tiles(points, candidates[0].model.width) as tiles:
            return dict(zip(fits, run_fits_on_tiles(tiles, candidates)))
    with point_blocks(points, candidates[0].model.width) as blocks:
        run_fits(blocks, candidates)
        return dict(zip(fits, compute_final_log_likelihoods(blocks, candidates)))


def _extract_models(fits: dict) -> dict[object, Mixture]:
    return {key: fit.model for key, fit in fits.items()}


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a report DataFrame from a small, possibly empty, sequence of rows."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return spark.createDataFrame(pa.table(columns) if rows else [], schema)
