"""Measure clustering stability across fits with the adjusted Rand index (Hubert and Arabie, 1985)."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_matrix
from topicloom.functions.scores import max_density_component
from topicloom.mixture import Mixture
from topicloom.operators.em import FitState, fit_mixtures
from topicloom.operators.moments import FIXED_PASS_SETTINGS, EMSettings
from topicloom.operators.sampling import DEFAULT_SEED, draw_repeated_samples
from topicloom.operators.selection import create_report_df


def restart_stability(
    points: DataFrame,
    id_column: str,
    k: int,
    restarts: int = 5,
    settings: EMSettings = FIXED_PASS_SETTINGS,
    group_size: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit from several random initialisations and compare the max-density assignments pairwise.

    ``start_a`` and ``start_b`` list the sampled ids in order. Each group of ``group_size``
    consecutive ids initialises one topic's mean and variances. All fits share each scan of the
    points.
    """
    if restarts < 2:
        raise ValueError("stability takes at least two restarts")
    keyed_points = points.select(F.col(id_column).alias("id"), "features")
    samples = draw_repeated_samples(
        keyed_points, k * group_size, restarts, ["id"], seed
    ).toArrow()
    samples = samples.sort_by([("sample", "ascending"), ("rank", "ascending")])
    initial_models = [
        Mixture.from_means(
            groups.mean(axis=1), groups.var(axis=1) + settings.regularisation
        )
        for groups in to_matrix(samples["features"]).reshape(
            restarts, k, group_size, -1
        )
    ]
    fits = [FitState(initial_model, settings) for initial_model in initial_models]
    fit_mixtures(points, fits)

    topic_columns = {
        f"topic{restart}": max_density_component("features", fit.model, settings.cutoff)
        for restart, fit in enumerate(fits)
    }
    pairs = compute_adjusted_rand_index(
        points.select("features").withColumns(topic_columns), list(topic_columns)
    )
    sample_ids = list(
        enumerate(samples["id"].to_numpy().reshape(restarts, -1).tolist())
    )
    id_type = dict(keyed_points.dtypes)["id"]
    for side in "ab":
        ids_df = create_report_df(
            points.sparkSession,
            sample_ids,
            f"{side} int, start_{side} array<{id_type}>",
        )
        pairs = pairs.join(F.broadcast(ids_df), side).withColumnRenamed(
            side, f"restart_{side}"
        )
    return pairs.select(
        "restart_a", "restart_b", "start_a", "start_b", "n_rows", "adjusted_rand"
    )


def compute_adjusted_rand_index(
    df: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and ``adjusted_rand`` per pair of label columns at positions ``a`` < ``b``.

    The index is 1 for identical clusterings, even where the formula is undefined, and about 0 for
    independent ones. Partial aggregation ensures that only contingency table counts are shuffled.
    """
    label_pairs = [
        F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.col(label_a).alias("label_a"),
            F.col(label_b).alias("label_b"),
        )
        for (a, label_a), (b, label_b) in combinations(enumerate(label_columns), 2)
    ]
    contingency = (
        df.select(F.inline(F.array(*label_pairs)))
        .groupBy("a", "b", "label_a", "label_b")
        .count()
    )
    # Count row pairs as doubles, since a bigint overflows at about three billion rows.
    cell_count = F.col("count").cast("double")
    marginals = {
        f"size_{side}": F.sum(cell_count).over(
            Window.partitionBy("a", "b", f"label_{side}")
        )
        for side in "ab"
    }
    joint_pairs, pairs_a, pairs_b = (
        F.sum(cell_count * (group_size - 1))
        for group_size in (cell_count, F.col("size_a"), F.col("size_b"))
    )
    total_pairs = F.sum(cell_count) * (F.sum(cell_count) - 1)
    ari = F.try_divide(
        2 * (joint_pairs * total_pairs - pairs_a * pairs_b),
        pairs_a * (total_pairs - pairs_b) + pairs_b * (total_pairs - pairs_a),
    )
    return (
        contingency.withColumns(marginals)
        .groupBy("a", "b")
        .agg(
            F.sum("count").alias("n_rows"),
            F.coalesce(ari, F.lit(1.0)).alias("adjusted_rand"),
        )
    )
