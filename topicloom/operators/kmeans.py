"""Lloyd's k-means from given initial centres. Several sets of centres can share each scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.arrays import iter_row_chunks, to_lists, to_matrix
from topicloom.operators.blocks import PointBlocks, point_blocks
from topicloom.operators.sampling import (
    DEFAULT_SEED,
    draw,
    sample_points,
    sample_fraction,
)
from topicloom.runtime import cached

# Centres are sent to every task, so their size is capped at 2^23 coordinates (64 MB).
MAX_CENTRE_CELLS = 2**23
_CANDIDATES_PER_CENTRE = 40
_ROWS_PER_CELL_CENTRE = 200
# The number of centres and the number of tasks can both grow with the input, so partial sums
# above this size are merged on the executors before being collected.
_MAX_COLLECT_BYTES = 2**20


@dataclass(frozen=True, eq=False)
class ClusterStats:
    """Per-cluster point counts and sums of offsets and squared offsets from the centre."""

    centres: np.ndarray
    n_rows: np.ndarray
    offsets: np.ndarray
    squares: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its current centre if the cluster is empty."""
        return self.centres + self.offsets / np.maximum(self.n_rows, 1)[:, None]

    @property
    def scatter(self) -> np.ndarray:
        """The sum of squared deviations from the cluster mean, per cluster and dimension."""
        return np.maximum(
            self.squares - self.offsets * (self.means - self.centres), 0.0
        )

    def settled(self, tolerance: float) -> bool:
        """Return whether the next update's relative cost reduction is at most ``tolerance``."""
        cost_reduction = (self.offsets * (self.means - self.centres)).sum()
        return cost_reduction <= tolerance * self.squares.sum()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return each ``component``'s centre (``mean``), ``n_rows`` and squared-error ``cost``."""
        columns = {
            "component": np.arange(len(self.centres), dtype=np.int32),
            "mean": to_lists(self.centres),
            "n_rows": self.n_rows,
            "cost": self.squares.sum(axis=1),
        }
        return spark.createDataFrame(pa.table(columns))


class Centres:
    """Cluster centres to send to tasks. Calling it on points returns flattened cluster sums."""

    def __init__(self, centres: np.ndarray) -> None:
        if centres.size > MAX_CENTRE_CELLS:
            raise ValueError(
                f"centres of shape {centres.shape} are too large to send to tasks"
            )
        self.positions = centres
        self.k, self.width = centres.shape
        self.size = self.k + 2 * centres.size
        self._origin = np.median(centres, axis=0)
        self._shifted = centres - self._origin
        self._lengths = (self._shifted**2).sum(axis=1)

    def relative_distances(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from points (rows) to centres, minus a per-point constant."""
        distances = (2 * (self._origin - points)) @ self._shifted.T
        distances += self._lengths
        return distances

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, breaking ties by lowest index."""
        chunks = map(self.relative_distances, iter_row_chunks(points, self.k))
        return np.concatenate([distances.argmin(axis=1) for distances in chunks])

    def __call__(self, points: np.ndarray) -> np.ndarray:
        labels = self.nearest(points)
        offsets = (points - self.positions[labels]).ravel()
        flat_indices = (labels[:, None] * self.width + np.arange(self.width)).ravel()
        sums = [
            np.bincount(flat_indices, values, self.positions.size)
            for values in (offsets, offsets**2)
        ]
        return np.concatenate([np.bincount(labels, minlength=self.k), *sums])

    def clusters(self, sums: np.ndarray) -> ClusterStats:
        """Unpack a flat array of sums into ``ClusterStats``."""
        offsets, squares = sums[self.k :].reshape(2, self.k, self.width)
        return ClusterStats(
            self.positions, sums[: self.k].astype(np.int64), offsets, squares
        )


def nearest_centre(features: Column | str, positions: np.ndarray) -> Column:
    """Return the index of the nearest centre by Euclidean distance, or the lowest index on ties."""
    centres = Centres(positions)

    @F.arrow_udf("int")
    def nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(centres.nearest(to_matrix(vectors, centres.width)), pa.int32())

    return nearest(features)


def run_lloyd(
    blocks: PointBlocks,
    initial_centres: Sequence[np.ndarray],
    max_moves: int,
    tolerance: float = 0.0,
) -> list[ClusterStats]:
    """Run up to ``max_moves`` Lloyd iterations per set of centres and return the final clusters."""

    def compute_cluster_stats(centre_sets: Sequence[np.ndarray]) -> list[ClusterStats]:
        statistics = [Centres(centres) for centres in centre_sets]
        totals = blocks.sum(statistics, collected_bytes=_MAX_COLLECT_BYTES)
        return list(map(Centres.clusters, statistics, totals))

    results = compute_cluster_stats(initial_centres)
    for _ in range(max_moves):
        unconverged = [
            i for i, stats in enumerate(results) if not stats.settled(tolerance)
        ]
        for index, stats in zip(
            unconverged, compute_cluster_stats([results[i].means for i in unconverged])
        ):
            results[index] = stats
    return results


def refine_centres(points: DataFrame, centres: np.ndarray, passes: int) -> ClusterStats:
    """Return cluster statistics after ``passes`` iterations; 0 evaluates the given centres."""
    with point_blocks(points, centres.shape[1]) as blocks:
        return run_lloyd(blocks, [centres], passes)[0]


def fit_kmeans_on_sample(
    points: DataFrame,
    k_values: Sequence[int],
    id_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    max_moves: int = 20,
    tolerance: float = 0.002,
) -> list[ClusterStats]:
    """Fit k-means on a 10% random sample of the points for each k in ``k_values``.

    Duplicate centres occur only if there are fewer than k distinct points.
    """
    with cached(
        sample_fraction(points.select(*id_cols, "features"), id_cols, seed)
    ) as sample_df:
        candidates = sample_points(
            sample_df, _CANDIDATES_PER_CENTRE * max(k_values), id_cols, seed + 1
        )
        candidates = to_matrix(candidates.toArrow()["features"])
        if len(candidates) == 0:
            raise ValueError("k-means needs at least one point")
        initial_centres = _init_kmeans_plus_plus(
            candidates, max(k_values), np.random.default_rng(seed)
        )
        with point_blocks(sample_df, candidates.shape[1]) as blocks:
            return run_lloyd(
                blocks, [initial_centres[:k] for k in k_values], max_moves, tolerance
            )


def compute_cell_centres(
    points: DataFrame, n_cells: int, n_rows: int, seed: int, n_clusterings: int = 1
) -> list[np.ndarray]:
    """Return centres for ``n_clusterings`` different clusterings of up to ``n_cells`` cells each.

    ``points`` must have an ``id`` column. Centres are initialised at random points, so dense
    regions get more cells and cell sizes stay balanced.
    """
    points = points.select("id", "features")
    width = len(points.first()["features"])
    n_cells = min(n_cells, MAX_CENTRE_CELLS // (n_clusterings * width))
    candidates_df = sample_points(points, n_clusterings * n_cells, ["id"], seed, n_rows)
    candidates = to_matrix(candidates_df.toArrow()["features"])
    initial_centres = [
        candidates[i : i + n_cells] for i in range(0, len(candidates), n_cells)
    ]
    sample_df = points.filter(
        draw(["id"], seed) <= _ROWS_PER_CELL_CENTRE * n_cells / n_rows
    )
    with point_blocks(sample_df, width) as blocks:
        results = run_lloyd(blocks, initial_centres, max_moves=2, tolerance=0.005)
    return [np.unique(stats.means, axis=0) for stats in results]


def order_by_cell_locality(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each ``cell`` a row range, ordered so that adjacent ranges are spatially close.

    Adds ``cell_start`` and ``cell_size``, the offset and length of that range, to every row.
    """
    # Safe to collect: one row per cell, and there are no more cells than centres.
    counts = dict(df.groupBy("cell").count().collect())
    order = _order_by_spanning_tree(centres)
    sizes = np.array([counts.get(cell, 0) for cell in order])
    cell_ranges = pa.table(
        {"cell": order, "cell_start": sizes.cumsum() - sizes, "cell_size": sizes}
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(cell_ranges)), "cell")


def _order_by_spanning_tree(positions: np.ndarray) -> list[int]:
    """Return centre indices in Prim's algorithm visit order, which keeps clusters contiguous."""
    centres, order = Centres(positions), [0]
    min_distances = np.full(centres.k, np.inf)
    unvisited = np.arange(1, centres.k)
    while len(unvisited):
        last_visited = positions[order[-1], None]
        distances = centres.relative_distances(last_visited)[0]
        min_distances = np.minimum(min_distances, distances - distances[order[-1]])
        order.append(int(unvisited[min_distances[unvisited].argmin()]))
        unvisited = unvisited[unvisited != order[-1]]
    return order


def _init_kmeans_plus_plus(
    candidates: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select ``k`` initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    The first n centres are also a valid initialisation for n clusters.
    """

    def squared_distances_to(index: int) -> np.ndarray:
        offsets = candidates - candidates[index]
        return np.einsum("ni,ni->n", offsets, offsets)

    centre_indices, costs = [0], squared_distances_to(0)
    while len(centre_indices) < k:
        probabilities = costs / costs.sum() if costs.any() else None
        trials = rng.choice(len(candidates), 2 + int(math.log(k)), p=probabilities)
        trial_costs = np.array(
            [np.minimum(costs, squared_distances_to(index)) for index in trials]
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        centre_indices.append(trials[best_trial])
        costs = trial_costs[best_trial]
    return candidates[centre_indices]
