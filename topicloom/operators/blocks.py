"""Cache training points as dense blocks and sum statistics over them with tree aggregation."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from topicloom.functions.arrays import to_matrix
from topicloom.functions.tiles import TILE_ROWS, split_into_tiles
from topicloom.runtime import cached, compute_num_tasks

# Approximate number of partial results merged by one task or by the final collect.
FAN_IN = 64
# Size limits for the statistics computed in one scan and for the results collected from it.
SCAN_BYTES = 32 * 2**20
MAX_COLLECT_BYTES = 128 * 2**20
# Approximate number of points a task buffers before splitting them into tiles.
_TILING_BUFFER_SIZE = 2**21

# Point blocks and partial sums are both stored as raw doubles with an integer tag.
_BLOCK_SCHEMA = StructType().add("tag", IntegerType()).add("doubles", BinaryType())


class Statistic(Protocol):
    """A function from points to ``size`` values that are additive across partitions."""

    size: int

    def __call__(self, points: np.ndarray) -> np.ndarray: ...


class PointBlocks:
    """Points packed into one row per Arrow batch to avoid per-point conversion on each pass."""

    def __init__(self, blocks_df: DataFrame, width: int) -> None:
        self._blocks = blocks_df
        self._partitions = blocks_df.rdd.getNumPartitions()
        self.width = width

    def sum(
        self,
        statistics: Sequence[Statistic],
        groups: Sequence[int] | None = None,
        collected_bytes: int | None = None,
    ) -> list[np.ndarray]:
        """Sum each statistic over all points, or over its corresponding group in ``groups``.

        Statistics are batched into shared scans of up to ``SCAN_BYTES``. Partial sums are merged
        on the executors until they fit in ``collected_bytes`` or only the totals remain.
        """
        totals = [np.zeros(statistic.size) for statistic in statistics]
        for indices in _group_statistics_by_scan(statistics):
            work = defaultdict(dict)
            for index in indices:
                work[groups[index] if groups else 0][index] = statistics[index]
            partials_df = self._blocks.mapInArrow(
                partial(_compute_partial_sums, work, self.width), _BLOCK_SCHEMA
            )
            partial_bytes = sum(totals[index].nbytes for index in indices)
            merged_df = self._merge(
                partials_df, (collected_bytes or MAX_COLLECT_BYTES) // partial_bytes
            )
            for index, sums in _unpack_blocks(merged_df.toArrow().to_batches()):
                totals[index] += sums
        return totals

    def _merge(self, partials_df: DataFrame, max_partitions: int) -> DataFrame:
        """Tree-aggregate partial sums on the executors until few enough remain to collect."""
        n_partitions = self._partitions
        while n_partitions > max(1, min(FAN_IN, max_partitions)):
            n_partitions = math.ceil(n_partitions / FAN_IN)
            shuffled_df = partials_df.repartition(n_partitions, F.spark_partition_id())
            partials_df = shuffled_df.mapInArrow(
                lambda batches: _sum_by_tag(_unpack_blocks(batches)), _BLOCK_SCHEMA
            )
        return partials_df


@contextmanager
def point_blocks(
    points: DataFrame, width: int, group: str | None = None
) -> Iterator[PointBlocks]:
    """Cache ``features`` for repeated passes, optionally tagged by an integer ``group`` column."""
    tag = F.col(group) if group else F.lit(0)
    tagged_df = points.select(tag.cast("int").alias("tag"), "features")
    with cached(
        tagged_df.mapInArrow(partial(_pack_blocks, width), _BLOCK_SCHEMA)
    ) as blocks_df:
        yield PointBlocks(blocks_df, width)


@contextmanager
def point_tiles(points: DataFrame, width: int) -> Iterator[PointBlocks]:
    """Cache points like ``point_blocks``, but grouped into spatially compact tiles.

    With more than one tile per core, points are range-partitioned evenly on the first coordinate.
    Tiles therefore shrink as point density grows, regardless of the number of tasks.
    """
    spark = points.sparkSession
    n_rows = points.count()
    if n_rows > TILE_ROWS * spark.sparkContext.defaultParallelism:
        n_partitions = compute_num_tasks(spark, n_rows, _TILING_BUFFER_SIZE // 2)
        # Break ties by source partition ID so that duplicate points stay spread across tasks.
        salted_df = points.select("features", F.spark_partition_id().alias("origin"))
        points = salted_df.repartitionByRange(
            n_partitions, F.get("features", 0), "origin"
        )
    tiles_df = points.select("features").mapInArrow(
        partial(_pack_tiles, width), _BLOCK_SCHEMA
    )
    with cached(tiles_df) as blocks_df:
        yield PointBlocks(blocks_df, width)


def _group_statistics_by_scan(statistics: Sequence[Statistic]) -> Iterator[list[int]]:
    indices, used_bytes = [], 0
    for index, statistic in enumerate(statistics):
        if indices and used_bytes + 8 * statistic.size > SCAN_BYTES:
            yield indices
            indices, used_bytes = [], 0
        indices.append(index)
        used_bytes += 8 * statistic.size
    if indices:
        yield indices


def _to_record_batch(arrays: dict[int, np.ndarray]) -> pa.RecordBatch:
    doubles = pa.array([array.tobytes() for array in arrays.values()], pa.binary())
    return pa.record_batch(
        {"tag": pa.array(list(arrays), pa.int32()), "doubles": doubles}
    )


def _pack_blocks(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = np.argsort(batch["tag"].to_numpy(), kind="stable")
        tags, starts = np.unique(batch["tag"].to_numpy()[order], return_index=True)
        blocks = np.split(to_matrix(batch["features"], width)[order], starts[1:])
        yield _to_record_batch(dict(zip(tags.tolist(), blocks)))


def _pack_tiles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(to_matrix(batch["features"], width))
            n_buffered += len(batch)
            if n_buffered >= _TILING_BUFFER_SIZE:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield np.concatenate(buffer)

    return (
        _to_record_batch({0: tile})
        for chunk in iter_chunks()
        for tile in split_into_tiles(chunk)
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for tag, doubles in zip(batch["tag"].to_pylist(), batch["doubles"]):
            yield tag, np.frombuffer(doubles.as_buffer())


def _sum_by_tag(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for tag, partial_sum in partial_sums:
        totals[tag] = totals.get(tag, 0.0) + partial_sum
    yield _to_record_batch(totals)


def _compute_partial_sums(
    work: dict[int, dict[int, Statistic]], width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _sum_by_tag(
        (index, statistic(doubles.reshape(-1, width)))
        for group, doubles in _unpack_blocks(batches)
        for index, statistic in work.get(group, {}).items()
    )
