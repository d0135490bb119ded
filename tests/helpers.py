"""Test helpers for building small DataFrames, reading job output and comparing rows."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, PandasCogroupedOps

from topicloom.functions.arrays import to_lists
from topicloom.runtime import new_scratch_path


def make_points_df(spark, matrix, **columns):
    """Build a DataFrame with ``id``, ``features`` and any extra columns."""
    matrix = np.asarray(matrix, dtype=float)
    table = pa.table(
        {"id": np.arange(len(matrix)), "features": to_lists(matrix), **columns}
    )
    return spark.createDataFrame(table)


def collect_rows(result):
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [
        tuple(v.tolist() if hasattr(v, "tolist") else v for v in row) for row in result
    ]


def assert_same_rows(actual, expected, relative=1e-7, absolute=1e-9):
    """Assert that the rows match, ignoring order and comparing floats within the tolerances."""

    def sort_key(row):
        exact_keys = [(v is None, v) for v in row if not isinstance(v, (float, list))]
        return exact_keys, [v for v in row if isinstance(v, (float, list))]

    def is_close(a, b):
        if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
            return len(a) == len(b) and all(map(is_close, a, b))
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
        return a == b

    actual, expected = sorted(collect_rows(actual), key=sort_key), sorted(
        collect_rows(expected), key=sort_key
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    diffs = [(a, b) for a, b in zip(actual, expected) if not is_close(a, b)]
    assert (
        not diffs
    ), f"{len(diffs)} rows differ; the first is {diffs[0][0]}, not {diffs[0][1]}"


def read_text_lines(directory):
    """Read the lines of all data files under a directory."""
    paths = [p for p in sorted(Path(directory).rglob("[!._]*")) if p.is_file()]
    return [
        line for path in paths for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def read_json_lines(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


@contextmanager
def setting(spark, name, value):
    """Set a Spark session config for the duration of the block, then unset it."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df, name):
    """Return the nodes named ``name`` in the DataFrame's executed plan, with their metrics."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == name:
            matches.append(node)
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return matches


def count_rows_read(spark, action):
    """Run an action and return the number of input records read by its tasks."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def cogrouped_rows(spark):
    """Yield a list of (left, right) row count accumulators, one pair per cogroup in the block."""
    counters = []
    original_apply = PandasCogroupedOps.applyInArrow

    def patched_apply(cogrouped, func, schema):
        left_count = spark.sparkContext.accumulator(0)
        right_count = spark.sparkContext.accumulator(0)
        counters.append((left_count, right_count))

        def count_and_apply(left, right):
            left_count.add(left.num_rows)
            right_count.add(right.num_rows)
            return func(left, right)

        return original_apply(cogrouped, count_and_apply, schema)

    with mock.patch.object(PandasCogroupedOps, "applyInArrow", patched_apply):
        yield counters


@contextmanager
def disk_use(spark):
    """Snapshot the block's disk usage after each Parquet write and on exit.

    Each snapshot counts the scratch tables by name, and the ``shuffles`` whose files still exist.
    """
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_artifacts():
        files = [
            path.name
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ]
        tables = {tuple(path.name.rsplit("-", 1)) for path in scratch_dir.glob("*")}
        return tables | {("shuffles", name.split("_")[1]) for name in files}

    baseline = list_artifacts()
    snapshots = []
    original_parquet = DataFrameWriter.parquet

    def take_snapshot():
        snapshots.append(Counter(name for name, _ in list_artifacts() - baseline))

    def patched_parquet(*args, **kwargs):
        original_parquet(*args, **kwargs)
        take_snapshot()

    with mock.patch.object(DataFrameWriter, "parquet", patched_parquet):
        yield snapshots
    take_snapshot()
