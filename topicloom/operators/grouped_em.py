"""Fit a separate mixture per group, handling high group cardinality and skewed group sizes."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import to_matrix
from topicloom.mixture import MODEL_SCHEMA, Mixture
from topicloom.operators.blocks import SCAN_BYTES, point_blocks
from topicloom.operators.em import FitState, run_fits
from topicloom.operators.lookup import LookupTable
from topicloom.operators.moments import EMSettings, ExpectationStep
from topicloom.operators.ranking import add_global_rank
from topicloom.runtime import materialize

# Groups with up to this many coordinates (512 KB) are fitted in a single task.
MAX_CELLS_PER_TASK = 2**16
# Larger groups are fitted in batches of at most this size to limit the models sent to each task.
GROUPS_PER_BATCH = 10_000

_FIT_SCHEMA = f"{MODEL_SCHEMA}, n_rows bigint, passes int, converged boolean"


def fit_per_group(
    points: DataFrame,
    group: str,
    start: Mixture,
    settings: EMSettings = EMSettings(),
    task_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Return each group's fitted components, with its ``n_rows``, ``passes`` and ``converged``.

    Null keys form their own group, and each group converges independently. Small groups are
    shuffled once and run all their passes within one task. Large groups stay distributed and
    share one scan per pass.
    """
    points = points.select(group, "features")
    large_groups_df = (
        points.groupBy(group).count().filter(F.col("count") * start.width > task_cells)
    )
    large_groups_df = materialize(large_groups_df.select(group), "large-groups")
    n_large = large_groups_df.count()
    if not n_large:
        return _fit_small_groups(points, group, start, settings)

    group_ids_df = add_global_rank(large_groups_df, [group]).select(
        group, (F.col("rank") - 1).alias("_number")
    )
    # Build a null-safe join key so that the null group matches too.
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")
    ).alias("_key")
    group_id_lookup = LookupTable(
        group_ids_df.select(join_key, "_number"), "_key", value_bytes=8
    )
    batch_size = max(
        1,
        min(
            GROUPS_PER_BATCH, SCAN_BYTES // (8 * ExpectationStep(start, settings).size)
        ),
    )
    batched_df = group_id_lookup.join(points.select("*", join_key), "left").withColumns(
        {
            "_batch": F.floor(F.col("_number") / batch_size),
            "_slot": F.col("_number") % batch_size,
        }
    )
    if n_large > batch_size:
        batched_df = materialize(batched_df, "group-batches", partition_by="_batch")

    small_group_points_df = batched_df.filter(F.col("_batch").isNull()).select(
        *points.columns
    )
    models_df = _fit_small_groups(small_group_points_df, group, start, settings)
    for batch_id, offset in enumerate(range(0, n_large, batch_size)):
        batch_df = batched_df.filter(F.col("_batch") == batch_id)
        fitted_df = _fit_large_groups(
            batch_df, range(offset, min(offset + batch_size, n_large)), start, settings
        )
        models_df = models_df.unionByName(
            fitted_df.join(group_ids_df, "_number").drop("_number")
        )
    return models_df


def _fit_large_groups(
    batch_df: DataFrame, group_ids: range, start: Mixture, settings: EMSettings
) -> DataFrame:
    fits = [FitState(start, settings) for _ in group_ids]
    with point_blocks(
        batch_df.sortWithinPartitions("_slot"), start.width, "_slot"
    ) as blocks:
        run_fits(blocks, fits, grouped=True)
    models = pa.concat_tables(
        _fit_to_arrow(fit, "_number", pa.scalar(i)) for i, fit in zip(group_ids, fits)
    )
    return materialize(batch_df.sparkSession.createDataFrame(models), "group-models")


def _fit_small_groups(
    points: DataFrame, group: str, start: Mixture, settings: EMSettings
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        features = to_matrix(table["features"], start.width)
        fit = FitState(start, settings)
        while not fit.finished:
            step = ExpectationStep(fit.model, settings)
            fit.advance(step.moments(step(features)))
        return _fit_to_arrow(fit, group, table[group][0])

    schema = f"`{group}` {points.schema[group].dataType.simpleString()}, {_FIT_SCHEMA}"
    return points.groupBy(group).applyInArrow(fit_group, schema)


def _fit_to_arrow(fit: FitState, key: str, value: pa.Scalar) -> pa.Table:
    k = fit.model.k
    return (
        fit.model.to_arrow()
        .add_column(0, key, pa.repeat(value, k))
        .append_column("n_rows", pa.repeat(fit.n_rows, k))
        .append_column("passes", pa.repeat(pa.scalar(fit.passes, pa.int32()), k))
        .append_column("converged", pa.repeat(fit.converged, k))
    )
