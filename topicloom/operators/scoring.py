"""Score a DataFrame of points against a mixture model without shuffling the points.

Input ``features`` must be finite and match the model's dimension. Input columns are preserved.
Keyword options (``cutoff``, ``floor``) are passed through to ``score_mixture``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.barriers import evaluate_once
from topicloom.functions.gaussians import EIGENVALUE_CUTOFF, GaussianComponents
from topicloom.functions.scores import score_mixture
from topicloom.mixture import Mixture


def score_with_model(
    points: DataFrame, model: Mixture, *measures: str, **options: float
) -> DataFrame:
    """Add one column per measure, all from a single evaluation of the model."""
    scores = score_mixture("features", model, measures, **options)
    return points.withColumn("_scores", evaluate_once(scores)).select(
        *points.columns, "_scores.*"
    )


def score_with_models(
    points: DataFrame, models: dict[str, Mixture], *measures: str, **options: float
) -> DataFrame:
    """Return one row per point and ``model_name``, with the model's ``k`` and the measures."""
    scores = [
        score_mixture("features", model, measures, **options)
        for model in models.values()
    ]
    scored = points.select(
        "*", F.posexplode_outer(F.array(*scores)).alias("_model", "_scores")
    )
    model_name = F.lit(list(models))[F.col("_model")].alias("model_name")
    k = F.lit([model.k for model in models.values()])[F.col("_model")].alias("k")
    return scored.select(*points.columns, model_name, k, "_scores.*")


def join_component_reports(model: Mixture, *reports: DataFrame) -> DataFrame:
    """Left-join reports onto all component ids, leaving nulls for missing components.

    Each report must have at most one row per ``component``.
    """
    component_ids = reports[0].sparkSession.range(model.k, numPartitions=1)
    joined = component_ids.select(F.col("id").cast("int").alias("component"))
    for report in reports:
        joined = joined.join(F.broadcast(report), "component", "left")
    return joined


def _score_per_component(
    points: DataFrame, model: Mixture, aliases: dict[str, str], **options: float
) -> DataFrame:
    """Explode array measures into one row per point and ``component``.

    ``aliases`` maps each measure to its output column name.
    """
    (first_measure, first_alias), *remaining = aliases.items()
    scored = score_with_model(points, model, *aliases, **options)
    exploded = scored.select(
        "*", F.posexplode(first_measure).alias("component", first_alias)
    )
    elements = [
        F.col(measure)[F.col("component")].alias(name) for measure, name in remaining
    ]
    return exploded.select(*points.columns, "component", first_alias, *elements)


def compute_mahalanobis(
    points: DataFrame, model: Mixture, **options: float
) -> DataFrame:
    """Compute the squared Mahalanobis distance (``distance_sq``) per point and component."""
    return _score_per_component(
        points, model, {"distances_sq": "distance_sq"}, **options
    )


def log_density(
    points: DataFrame, model: Mixture, cutoff: float = EIGENVALUE_CUTOFF
) -> DataFrame:
    """Compute the unweighted ``log_density`` and ``distance_sq`` per point and component.

    ``kept_rank`` is the rank of the component's covariance after applying the eigenvalue cutoff.
    """
    gaussians = GaussianComponents(model, cutoff)
    component = F.col("component")
    log_constant = F.lit(gaussians.log_constants.tolist())[component]
    return compute_mahalanobis(points, model, cutoff=cutoff).select(
        "*",
        F.lit(gaussians.ranks.tolist())[component].alias("kept_rank"),
        (log_constant - 0.5 * F.col("distance_sq")).alias("log_density"),
    )


def compute_densities(points: DataFrame, model: Mixture, **options: float) -> DataFrame:
    """Compute the unweighted ``density`` and always-finite ``log_density`` per point and component."""
    aliases = {"log_densities": "log_density", "densities": "density"}
    return _score_per_component(points, model, aliases, **options)


def responsibilities(points: DataFrame, model: Mixture, **options: float) -> DataFrame:
    """Compute the ``posterior`` per point and component.

    ``floored`` is the posterior used when training with a density floor.
    """
    aliases = {"posteriors": "posterior", "floored_posteriors": "floored"}
    return _score_per_component(points, model, aliases, **options)


def add_soft_scores(points: DataFrame, model: Mixture, **options: float) -> DataFrame:
    """Add ``scores``: the point's unweighted, unnormalised densities in component order."""
    scored = score_with_model(points, model, "densities", **options)
    return scored.withColumnRenamed("densities", "scores")


def hard_assign(
    points: DataFrame, model: Mixture, by: str = "density", **options: float
) -> DataFrame:
    """Assign each point to its highest-scoring ``component``.

    ``by="density"`` ignores the mixture weights and also adds ``log_density`` and ``density``.
    ``by="posterior"`` uses the weights and also adds ``posterior``.
    """
    if by == "density":
        return score_with_model(
            points, model, "component", "log_density", "density", **options
        )
    if by == "posterior":
        scored = score_with_model(
            points, model, "weighted_component", "posterior", **options
        )
        return scored.withColumnRenamed("weighted_component", "component")
    raise ValueError(f"by must be 'density' or 'posterior', not {by!r}")


def log_likelihood(
    points: DataFrame, model: Mixture, by: Sequence[str] = (), **options: float
) -> DataFrame:
    """How well a model fits each group: its ``n_rows`` and their summed ``log_likelihood``."""
    scored = score_with_model(
        points.select(*by, "features"), model, "log_likelihood", **options
    )
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.sum("log_likelihood").alias("log_likelihood")
    )
