"""Validation, projection and statistics for DataFrames with a ``features`` array column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_lists, to_matrix
from topicloom.functions.barriers import evaluate_once
from topicloom.functions.vectors import all_finite, is_finite, is_valid_vector
from topicloom.operators.ranking import latest


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep rows with finite ``x`` and ``y``, and assemble the two into a ``features`` column."""
    return points.filter(is_finite("x") & is_finite("y")).withColumn(
        "features", F.array("x", "y")
    )


def filter_valid_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Keep rows with exactly ``width`` features, all finite. Defaults to the most common width."""
    return vectors.filter(
        is_valid_vector("features", width or get_most_common_width(vectors))
    )


def get_most_common_width(vectors: DataFrame) -> int:
    """Return the most common width among all-finite vectors, breaking ties by the smallest."""
    by_width = vectors.filter(all_finite("features")).groupBy(
        F.size("features").alias("width")
    )
    most_common = by_width.count().orderBy(F.desc("count"), "width").first()
    if most_common is None:
        raise ValueError("the input holds no finite vector")
    return most_common["width"]


def get_latest_vectors(exports: DataFrame, load_id_column: str) -> DataFrame:
    """Return the latest ``features`` per non-empty ``word``, breaking ties by the highest load id."""
    word_exports = exports.filter(F.col("word") != "").select(
        "word", "exported_at", load_id_column, "features"
    )
    return latest(word_exports, "word", ["exported_at", load_id_column]).select(
        "word", "features"
    )


def select_features(
    vectors: DataFrame, positions: Sequence[int] | None = None
) -> DataFrame:
    """Select only ``features``, as doubles for training: the given ``positions`` in order, or all."""
    features = F.col("features")
    if positions is not None:
        features = F.array(*[features[position] for position in positions])
    return vectors.select(features.cast("array<double>").alias("features"))


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to unit length and add the original ``norm``. Zero vectors are unchanged."""

    @F.arrow_udf("norm double, features array<double>")
    def normalise(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        norms = np.linalg.norm(matrix, axis=1)
        scaled = matrix / np.where(norms > 0, norms, 1.0)[:, None]
        return pa.StructArray.from_arrays(
            [norms, to_lists(scaled)], ["norm", "features"]
        )

    other_columns = [column for column in vectors.columns if column != "features"]
    return vectors.withColumn("_scaled", evaluate_once(normalise("features"))).select(
        *other_columns, "_scaled.*"
    )


def profile_vectors(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, non-finite vectors, zero vectors and distinct words per group and ``width``.

    A null array has width -1. Use this to detect ragged or malformed input before fitting.
    """
    width = F.coalesce(F.array_size("features"), F.lit(-1))
    has_non_finite = (width > 0) & ~all_finite("features")
    is_zero = (
        all_finite("features")
        & (F.array_min("features") == 0)
        & (F.array_max("features") == 0)
    )
    return vectors.groupBy(*by, width.alias("width")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_non_finite).alias("n_not_finite"),
        F.count_if(is_zero).alias("n_zero"),
        F.count_distinct("word").alias("n_words"),
    )


def vector_mean_variance(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a diagonal Gaussian per group: the ``mean`` and population ``variance`` of each ``dim``."""
    values = vectors.select(*by, F.posexplode("features").alias("dim", "value"))
    return values.groupBy(*by, "dim").agg(
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )


def diagonal_gaussians(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``vector_mean_variance``, but return one row per group with array columns."""
    dims = F.sort_array(F.collect_list(F.struct("dim", "mean", "variance"))).alias(
        "dims"
    )
    group_stats = vector_mean_variance(vectors, by).groupBy(*by, "n_rows").agg(dims)
    return group_stats.select(*by, "n_rows", "dims.mean", "dims.variance")


def vector_mean(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``mean`` vector."""
    return diagonal_gaussians(vectors, by).select(*by, "mean")


def vector_variance(vectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's element-wise population ``variance`` vector."""
    return diagonal_gaussians(vectors, by).select(*by, "variance")
