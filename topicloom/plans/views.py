"""Helpers that flatten model tables into scalar columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_columns() -> list[Column]:
    """Flatten a 2-D ``mean`` into ``mean_x`` and ``mean_y``."""
    return [F.col("mean")[0].alias("mean_x"), F.col("mean")[1].alias("mean_y")]


def gaussian_columns() -> list[Column]:
    """Flatten a 2-D ``mean`` and ``covariance`` into ``mean_x, mean_y, cov_xx, cov_xy, cov_yy``."""
    covariance = F.col("covariance")
    return [
        *mean_columns(),
        covariance[0][0].alias("cov_xx"),
        covariance[0][1].alias("cov_xy"),
        covariance[1][1].alias("cov_yy"),
    ]


def explode_dimensions(model: DataFrame) -> DataFrame:
    """Return the ``weight``, ``mean`` and ``variance`` for each ``component`` and ``dim``."""
    dim = F.col("dim")
    return model.select("*", F.posexplode("mean").alias("dim", "value")).select(
        "component",
        "dim",
        "weight",
        F.col("value").alias("mean"),
        F.col("covariance")[dim][dim].alias("variance"),
    )


def explode_covariance(model: DataFrame) -> DataFrame:
    """Return one row per covariance entry, with the component's weight and mean at ``dim_i``."""
    matrix_rows = model.select("*", F.posexplode("covariance").alias("dim_i", "row"))
    matrix_entries = matrix_rows.select(
        "component",
        "dim_i",
        "weight",
        F.col("mean")[F.col("dim_i")].alias("mean"),
        F.posexplode("row").alias("dim_j", "covariance"),
    )
    return matrix_entries.select(
        "component", "dim_i", "dim_j", "weight", "mean", "covariance"
    )
