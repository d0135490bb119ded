"""Deduplication, top-N and global ranking operators that stay distributed under key skew."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.runtime import materialize

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def latest(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, using map-side partial aggregation."""
    value_cols = [column for column in df.columns if column != key]
    deduped = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduped.select(key, "_row.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task shuffles
    only its local top ``n`` rows per group.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= n)


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` without moving all rows to a single partition.

    Rows are range-partitioned and sorted, then each partition's ranks are offset by the total row
    count of the preceding partitions.
    """
    numbered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        numbered.withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )
    numbered = numbered.withColumn("_range", F.shiftright("_id", _POSITION_BITS))
    sizes = numbered.groupBy("_range").count().toArrow().sort_by("_range")
    counts = sizes["count"].to_numpy()
    offsets = pa.table(
        {"_range": sizes["_range"], "_start": np.cumsum(counts) - counts + 1}
    )
    # Safe to broadcast: one row per shuffle partition, regardless of the input size.
    offsets = F.broadcast(df.sparkSession.createDataFrame(offsets))
    rank = F.col("_start") + F.col("_id").bitwiseAND(2**_POSITION_BITS - 1)
    return numbered.join(offsets, "_range").select(*df.columns, rank.alias("rank"))
