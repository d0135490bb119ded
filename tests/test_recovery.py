"""Test failure recovery and idempotency of batch and streaming jobs."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.helpers import assert_same_rows, make_points_df
from topicloom.jobs import training
from topicloom.jobs.upserts import StoryTagTable
from topicloom.mixture import Mixture
from topicloom.operators.moments import EMSettings
from topicloom.operators.tagging import build_hard_lexicon, build_soft_lexicon
from topicloom.sources import files
from topicloom.sources.upsert_table import UpsertTable
from topicloom.streaming import lines, models, stories
from topicloom.streaming.replay import run_available

INITIAL_MODEL = bf.make_spherical_model(np.array([[0.0, 0.0], [9.0, 0.0]]))
MODEL = Mixture(*INITIAL_MODEL)
POINTS = (
    np.random.default_rng(0).normal(0, 2, (60, 2))
    + INITIAL_MODEL.means[np.arange(60) % 2]
)
SCRAPE_SCHEMA = "story_id bigint, scraped_at timestamp_ntz, text string"


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_stream_with_replays(spark, tmp_path, schema, batches, job):
    """Run each micro-batch twice to simulate a crash between its writes and its checkpoint commit."""
    for batch_id, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
        run_available(job(stream_df))
        commit_files = [
            *tmp_path.rglob(f"commits/{batch_id}"),
            *tmp_path.rglob(f"commits/.{batch_id}.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        run_available(job(stream_df))


@pytest.fixture
def words(spark):
    return make_points_df(spark, [[-50, 0], [50, 0]], word=["left", "right"])


def test_resumed_fit_ignores_partial_snapshot_and_skips_completed_iterations(
    spark, tmp_path
):
    points_df = make_points_df(spark, POINTS)
    output = str(tmp_path)
    training.fit_with_history(points_df, output, 2, MODEL)
    # Simulate the partial output of a job that crashed while writing its third snapshot.
    (tmp_path / "iteration=3/attempt=a0").mkdir(parents=True)
    (tmp_path / "iteration=3/attempt=a0/model.json").write_text('{"component":0,"wei')
    mtimes_before = get_modification_times(tmp_path)

    history = training.fit_with_history(points_df, output, 4)
    mtimes_after = get_modification_times(tmp_path)
    training.fit_with_history(points_df, output, 4)

    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_modification_times(tmp_path).items()
    )
    expected_history, _ = bf.fit(POINTS, INITIAL_MODEL, passes=4, tolerance=0)
    expected = [
        (i, k, model.means[k])
        for i, model in enumerate(expected_history)
        for k in (0, 1)
    ]
    assert_same_rows(history.table().select("iteration", "component", "mean"), expected)


def test_monthly_refit_resumes_from_first_unwritten_month(spark, tmp_path):
    exported_at = F.when(F.col("id") < 30, date(2024, 12, 31)).otherwise(
        date(2025, 2, 1)
    )
    points_df = make_points_df(spark, POINTS).withColumn("exported_at", exported_at)
    settings = EMSettings(max_passes=1)
    training.refit_monthly(points_df.filter("id < 30"), MODEL, str(tmp_path), settings)
    mtimes_before = get_modification_times(tmp_path)
    history = training.refit_monthly(points_df, MODEL, str(tmp_path), settings)
    assert mtimes_before.items() < get_modification_times(tmp_path).items()
    expected, _ = bf.run_em_iteration(
        POINTS[30:], bf.run_em_iteration(POINTS[:30], INITIAL_MODEL)[0]
    )
    np.testing.assert_allclose(history.last_model().means, expected.means)


def test_upsert_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, version int")

    def raise_os_error(*_):
        raise OSError("disk lost")

    table = UpsertTable(spark, str(tmp_path), "key", ["version"])
    table.merge(make_batch(("a", 5), ("b", 1), ("b", 2)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_file", raise_os_error)
        table.merge(make_batch(("a", 9)))
    assert_same_rows(table.read(), [("a", 5), ("b", 2)])
    for _ in range(3):
        table.merge(make_batch(("a", 4), ("b", 3), ("c", 1)))
        assert_same_rows(table.read(), [("a", 5), ("b", 3), ("c", 1)])
    assert files.list_partition_numbers(spark, f"{tmp_path}/full", "version") == [0, 2]


def test_streamed_lines_are_appended_exactly_once(spark, tmp_path):
    batches = [[("a,0,0",), ("cut,1",)], [("a,0,0",), ("b,9,0",)]]
    job = partial(lines.score_lines, model=MODEL, output=str(tmp_path))
    run_stream_with_replays(spark, tmp_path, "line string", batches, job)
    stored_df = spark.read.parquet(f"{tmp_path}/lines")
    assigned_df = stored_df.filter("status = 'good'").select("word", "component")
    assert_same_rows(assigned_df, [("a", 0), ("a", 0), ("b", 1)])
    quarantine_df = stored_df.filter("status = 'quarantine'").select("line", "reason")
    assert_same_rows(quarantine_df, [("cut,1", "wrong_width")])


def test_running_statistics_do_not_double_count_on_replay(spark, tmp_path):
    batches = [POINTS[:25].tolist(), [*POINTS[25:].tolist(), [None, 1.0]]]
    job = partial(models.running_em_step, model=MODEL, output=str(tmp_path))
    run_stream_with_replays(spark, tmp_path, "x double, y double", batches, job)
    expected = [
        (k, *row, 60 * row[0])
        for k, row in enumerate(zip(*bf.run_em_iteration(POINTS, INITIAL_MODEL)[0]))
    ]
    assert_same_rows(models.read_published_model(spark, str(tmp_path)), expected)


def test_online_fit_accumulates_each_batch_exactly_once(spark, tmp_path):
    batches = [POINTS[:25], POINTS[25:]]
    job = partial(models.online_fit, start=MODEL, output=str(tmp_path))
    run_stream_with_replays(
        spark, tmp_path, "x double, y double", [b.tolist() for b in batches], job
    )

    def compute_sufficient_stats(model, n_rows):
        mass = n_rows * model.weights
        second_moments = (
            model.covariances + model.means[:, :, None] * model.means[:, None]
        )
        return mass, mass * model.means.T, mass * second_moments.T

    model, prior_stats = INITIAL_MODEL, compute_sufficient_stats(INITIAL_MODEL, 4)
    for batch in batches:
        for _ in range(3):
            batch_stats = compute_sufficient_stats(
                bf.run_em_iteration(batch, model)[0], len(batch)
            )
            mass, linear_sums, outer_sums = map(np.add, prior_stats, batch_stats)
            means = (linear_sums / mass).T
            covariances = (outer_sums / mass).T - means[:, :, None] * means[:, None]
            model = bf.Model(mass / mass.sum(), means, covariances)
        prior_stats = mass, linear_sums, outer_sums
    expected = [(k, *row) for k, row in enumerate(zip(*model, mass))]
    assert_same_rows(models.read_published_model(spark, str(tmp_path)), expected)


def test_late_arriving_point_updates_its_windows(spark, tmp_path):
    batches = [[(day(20), 0.0, 0.0), (day(2), None, 0.0)], [(day(1), 500.0, 0.0)]]
    job = partial(models.watch_drift, model=MODEL, output=str(tmp_path), period_days=2)
    schema = "exported_at timestamp_ntz, x double, y double"
    run_stream_with_replays(spark, tmp_path, schema, batches, job)
    report_df = models.read_drift_report(spark, str(tmp_path))
    counts_df = report_df.select(
        F.day("period_start"), "n_rows", "n_bad", "n_unexplained"
    )
    expected = [(31, 1, 0, 1), (1, 1, 1, 1), (2, 0, 1, 0), (19, 1, 0, 0), (20, 1, 0, 0)]
    assert_same_rows(counts_df, expected)


def test_out_of_order_scrape_does_not_restore_stale_tags(spark, tmp_path, words):
    batches = [
        [
            (1, day(5), None),
            (2, day(5), "left"),
            (3, day(1), "left"),
            (4, day(1), "left"),
        ],
        [
            (1, day(1), "left"),
            (2, day(1), "right"),
            (3, day(5), "right"),
            (4, day(5), "unknown"),
        ],
    ]
    table = StoryTagTable(spark, f"{tmp_path}/tags", build_soft_lexicon(words, MODEL))
    job = partial(
        stories.tag_arriving_stories, table=table, checkpoint=f"{tmp_path}/checkpoint"
    )
    run_stream_with_replays(spark, tmp_path, SCRAPE_SCHEMA, batches, job)
    top_topics_df = table.read().filter("rank = 1").select("story_id", "component")
    assert_same_rows(top_topics_df, [(2, 0), (3, 1)])


def test_mention_counts_deduplicate_redelivered_scrapes(spark, tmp_path, words):
    duplicate_scrape = (1, day(1), "left left right")
    batches = [
        [duplicate_scrape, duplicate_scrape],
        [duplicate_scrape, (1, day(2), "left"), (2, day(1), "Left")],
    ]
    lexicon = build_hard_lexicon(words, MODEL)
    job = partial(stories.count_mentions, lexicon=lexicon, output=str(tmp_path))
    run_stream_with_replays(spark, tmp_path, SCRAPE_SCHEMA, batches, job)
    counts_df = stories.read_mention_counts(spark, str(tmp_path)).withColumn(
        "day", F.day("day")
    )
    assert_same_rows(counts_df, [(1, 0, 3, 2), (1, 1, 1, 1), (2, 0, 1, 1)])
