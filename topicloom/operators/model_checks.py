"""Model diagnostics: collapse, topic overlap and agreement with other clusterings.

Points are pre-aggregated per component before any shuffle, so the number of rows in each window
depends only on the models, not on the input size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_lists, to_matrix
from topicloom.functions.gaussians import (
    EIGENVALUE_CUTOFF,
    TRAINING_DENSITY_FLOOR,
    GaussianComponents,
    compute_responsibilities,
)
from topicloom.functions.scores import max_density_component
from topicloom.functions.vectors import sum_vectors
from topicloom.mixture import Mixture
from topicloom.operators.kmeans import nearest_centre
from topicloom.operators.moments import MIN_MASS
from topicloom.operators.scoring import score_with_models, join_component_reports

# Posteriors below this are zeroed: their products would underflow, which is slow and adds nothing.
_MIN_FACTOR = 1e-150


def audit_collapse(points: DataFrame, models: dict[str, Mixture]) -> DataFrame:
    """Report each model's empty topic count, largest topic share and mean posterior entropy.

    ``below_floor`` counts the points whose weighted densities are all below the training floor.
    Training with the floor would spread these points evenly across all topics.
    """
    measures = ("weighted_component", "posterior", "log_likelihood", "entropy")
    max_log_term = F.col("log_likelihood") + F.ln("posterior")
    topic_stats = (
        score_with_models(points.select("features"), models, *measures)
        .groupBy("model_name", "k", "weighted_component")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("entropy").alias("entropy"),
            F.count_if(max_log_term < math.log(TRAINING_DENSITY_FLOOR)).alias(
                "below_floor"
            ),
        )
    )
    largest_share = F.max("n_rows") / F.sum("n_rows")
    return topic_stats.groupBy("model_name").agg(
        (F.max("k") - F.count("*")).cast("int").alias("empty_topics"),
        largest_share.alias("largest_share"),
        (largest_share > 0.5).alias("collapsed"),
        (F.sum("entropy") / F.sum("n_rows")).alias("mean_entropy"),
        F.sum("below_floor").alias("below_floor"),
    )


def kmeans_agreement(points: DataFrame, model: Mixture) -> DataFrame:
    """Count the points assigned to each component by density, by nearest mean and by both."""
    assignments = points.select(
        max_density_component("features", model).alias("densest"),
        nearest_centre("features", model.means).alias("nearest"),
    )
    pair_counts = assignments.groupBy("densest", "nearest").count()
    assigned_components = F.array_distinct(F.array("densest", "nearest"))
    exploded = pair_counts.withColumn("component", F.explode(assigned_components))
    is_densest, is_nearest = (
        F.col(name) == F.col("component") for name in ("densest", "nearest")
    )
    counts = exploded.groupBy("component").agg(
        F.sum(F.when(is_densest, F.col("count"))).alias("n_mixture"),
        F.sum(F.when(is_nearest, F.col("count"))).alias("n_nearest"),
        F.sum(F.when(is_densest & is_nearest, F.col("count"))).alias("n_both"),
    )
    union_size = F.col("n_mixture") + F.col("n_nearest") - F.col("n_both")
    counts = join_component_reports(model, counts).fillna(0)
    return counts.withColumn("jaccard", F.try_divide("n_both", union_size))


def topic_migration(
    points: DataFrame, old_model: Mixture, new_model: Mixture
) -> DataFrame:
    """Count the points that move from each old topic to each new topic.

    ``successor`` flags the new topic that receives the most points from each old topic.
    """
    transitions = points.select(
        max_density_component("features", old_model).alias("old_component"),
        max_density_component("features", new_model).alias("new_component"),
    )
    counts = transitions.groupBy("old_component", "new_component").agg(
        F.count("*").alias("n_rows")
    )
    window = Window.partitionBy("old_component")
    rank = F.row_number().over(window.orderBy(F.desc("n_rows"), "new_component"))
    return counts.withColumns(
        {
            "share": F.col("n_rows") / F.sum("n_rows").over(window),
            "successor": rank == 1,
        }
    )


def topic_overlap(points: DataFrame, model: Mixture) -> DataFrame:
    """Compute the dot product and cosine similarity (``overlap``) of each topic pair's posteriors.

    Each task aggregates its points into one k-by-k matrix, which avoids generating a row per point
    and topic pair.
    """
    gaussians = GaussianComponents(model, EIGENVALUE_CUTOFF)

    def compute_partial_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((gaussians.k, gaussians.k))
        for batch in batches:
            for chunk in gaussians.chunks(
                to_matrix(batch["features"], gaussians.width)
            ):
                posteriors, _ = compute_responsibilities(gaussians.log_terms(chunk))
                posteriors[posteriors < _MIN_FACTOR] = 0.0
                products += posteriors @ posteriors.T
        components = np.arange(gaussians.k, dtype=np.int32)
        yield pa.record_batch(
            {"component_a": components, "products": to_lists(products)}
        )

    pairs = (
        points.select("features")
        .mapInArrow(compute_partial_products, "component_a int, products array<double>")
        .groupBy("component_a")
        .agg(sum_vectors("products", model.k).alias("products"))
        .select(
            "component_a", F.posexplode("products").alias("component_b", "shared_mass")
        )
    )
    diag = F.max(
        F.when(F.col("component_a") == F.col("component_b"), F.col("shared_mass"))
    )
    diag_a, diag_b = (
        diag.over(Window.partitionBy(key)) for key in ("component_a", "component_b")
    )
    cosine = F.least(F.col("shared_mass") / F.sqrt(diag_a * diag_b), F.lit(1.0))
    overlap = F.when(F.least(diag_a, diag_b) >= MIN_MASS, cosine).otherwise(0.0)
    return pairs.withColumn("overlap", overlap).filter(
        F.col("component_a") < F.col("component_b")
    )
