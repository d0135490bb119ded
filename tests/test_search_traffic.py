"""Test the shuffle and collect volume of nearest-neighbour searches and their graphs."""

import numpy as np
import pytest

from tests.helpers import make_points_df
from topicloom.operators.kmeans import compute_cell_centres


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected during a test."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return sizes


def test_many_cell_sums_are_collected_once_not_per_task(spark, collected_bytes):
    matrix = np.random.default_rng(0).normal(size=(400, 200))
    (centroids,) = compute_cell_centres(
        make_points_df(spark, matrix).repartition(4), 400, 400, seed=1
    )
    np.testing.assert_allclose(centroids, np.unique(matrix, axis=0))
    assert max(collected_bytes) < 3 * matrix.nbytes
