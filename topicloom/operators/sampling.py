"""Reproducible uniform sampling.

Rows are sampled by a seeded hash of ``ids``, the columns that form a unique key, so a given seed
selects the same rows regardless of ordering or partitioning. Without ids, rows are sampled by
position, which is reproducible only for the same files and splits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.ranking import top_n_per_group

DEFAULT_SEED = 12345


def draw(ids: Sequence[str], seed: int) -> Column:
    """Return a hash-based pseudorandom value for each row, uniform between 0 and 1."""
    key_cols = ids or [F.monotonically_increasing_id()]
    return F.xxhash64(F.lit(seed), *key_cols) / 2.0**64 + 0.5


def sample_points(
    points: DataFrame,
    size: int,
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows (or all, if fewer) without replacement, in random order.

    A pre-filter oversamples ``size`` by ten standard deviations, which keeps the final sort small
    for any number of partitions. Pass ``n_rows`` if it is known, to skip the count.
    """
    n_rows = points.count() if n_rows is None else n_rows
    fraction = _oversampling_fraction(size, n_rows)
    candidates = points.withColumn("_lot", draw(ids, seed)).filter(
        F.col("_lot") <= fraction
    )
    return candidates.orderBy("_lot", *ids).limit(size).drop("_lot")


def draw_repeated_samples(
    points: DataFrame,
    size: int,
    n_samples: int,
    ids: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw independent samples of exactly ``size`` rows each, using one count and one scan.

    ``sample`` is the 0-based sample index and ``rank`` is the draw order within it. Raises
    ``ValueError`` if there are fewer than ``size`` rows.
    """
    n_rows = points.count()
    if n_rows < size:
        raise ValueError(f"a sample of {size} rows cannot be drawn from {n_rows}")
    random_keys = F.array(*(draw(ids, seed + sample) for sample in range(n_samples)))
    candidates = points.select("*", F.posexplode(random_keys).alias("sample", "_lot"))
    candidates = candidates.filter(
        F.col("_lot") <= _oversampling_fraction(size, n_rows)
    )
    return top_n_per_group(candidates, ["sample"], ["_lot", *ids], size).drop("_lot")


def _oversampling_fraction(size: int, n_rows: int) -> float:
    return (size + 10 * math.sqrt(size) + 50) / max(n_rows, 1)


def sample_fraction(
    points: DataFrame,
    ids: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    fraction: float = 0.1,
    min_rows: int = 5000,
) -> DataFrame:
    """Sample about ``fraction`` of the rows, but at least ``min_rows`` (or all, if fewer)."""
    n_rows = max(points.count(), 1)
    min_fraction = (min_rows + 10 * math.sqrt(min_rows)) / n_rows
    return points.filter(draw(ids, seed) <= max(fraction, min_fraction))
