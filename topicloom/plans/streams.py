"""Queries that replay a table through a streaming job and return the job's final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.upserts import StoryTagTable
from topicloom.operators.tagging import build_hard_lexicon
from topicloom.plans.stories import build_map_lexicon
from topicloom.plans.views import gaussian_columns
from topicloom.runtime import cached, new_output_path
from topicloom.sources import tables
from topicloom.sources.tables import MAP_MODEL
from topicloom.streaming import lines, models, stories
from topicloom.streaming.replay import replay_as_stream


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "map_points").select("exported_at", "x", "y")


def _read_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "stories").select(
        "story_id", "scraped_at", "text"
    )


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign words to topics from a stream of layout lines, appending each line exactly once."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    output = new_output_path(spark, "scored-lines")
    layout_lines = tables.read(spark, data_dir, "layout_lines").drop("category")
    replay_as_stream(
        layout_lines, partial(lines.score_lines, model=model, output=output)
    )
    schema = (
        "file_name string, line_no bigint, word string, density double, component int"
    )
    scored_lines = spark.read.schema(f"{schema}, status string").parquet(
        f"{output}/lines"
    )
    valid_lines = scored_lines.filter("status = 'good'")
    return valid_lines.select("file_name", "line_no", "word", "component", "density")


def stream_em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running topic statistics over a stream of points and return the updated model."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    output = new_output_path(spark, "running-model")
    replay_as_stream(
        _read_points(spark, data_dir),
        partial(models.running_em_step, model=model, output=output),
    )
    updated_model = models.read_published_model(spark, output)
    return updated_model.select("component", "mass", "weight", *gaussian_columns())


def stream_online_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the map topics incrementally on a stream of points and return the latest model."""
    initial_model = tables.load_initial_model(spark, data_dir)
    output = new_output_path(spark, "online-model")
    replay_as_stream(
        _read_points(spark, data_dir),
        partial(models.online_fit, start=initial_model, output=output),
    )
    fitted_model = models.read_published_model(spark, output)
    return fitted_model.select("component", "weight", *gaussian_columns())


def stream_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor map model drift on a stream of points over seven-day sliding windows."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    output = new_output_path(spark, "model-drift")
    replay_as_stream(
        _read_points(spark, data_dir),
        partial(models.watch_drift, model=model, output=output),
    )
    return models.read_drift_report(spark, output)


def stream_tag_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert story tags from a stream of scrapes. Only a newer scrape replaces existing tags."""
    output = new_output_path(spark, "streamed-tags")
    table = StoryTagTable(spark, f"{output}/tags", build_map_lexicon(spark, data_dir))
    job = partial(
        stories.tag_arriving_stories, table=table, checkpoint=f"{output}/checkpoint"
    )
    replay_as_stream(_read_scrapes(spark, data_dir), job)
    return table.read()


def stream_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each topic's words in deduplicated scrapes."""
    model = tables.load_saved_model(spark, data_dir, MAP_MODEL)
    lexicon = build_hard_lexicon(tables.load_latest_positions(spark, data_dir), model)
    output = new_output_path(spark, "topic-mentions")
    job = partial(stories.count_mentions, lexicon=lexicon, output=output)
    with cached(lexicon.table):
        replay_as_stream(_read_scrapes(spark, data_dir), job)
    return stories.read_mention_counts(spark, output)
