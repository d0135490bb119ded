"""Command-line interface. Run with ``python -m topicloom <job> ...`` or ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from topicloom.jobs import preparation
from topicloom.jobs.runs import import_runs, review_runs
from topicloom.jobs.story_topics import story_topics, tag_with_saved_model
from topicloom.jobs.word_topics import (
    assign_with_saved_model,
    choose_topic_count,
    score_with_saved_model,
    fit_word_topics,
)
from topicloom.mixture import COVARIANCE_TYPES
from topicloom.operators.moments import FLOORED_SETTINGS, EMSettings
from topicloom.sources.run_files import read_run_folders


def _word_vectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn word vectors from a Parquet table of scraped stories."""
    preparation.learn_word_vectors(
        spark.read.parquet(args.stories), args.output, args.width
    )


def _layout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a 2-D t-SNE embedding of word vector files."""
    preparation.lay_out_vectors(spark, args.vectors, args.output)


def _starting_means(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute initial means by running k-means on a sample of word vector files."""
    preparation.find_starting_means(spark, args.vectors, args.topics, args.output)


def _word_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster word vector files into topics, and write the scores, topic folders and model."""
    settings = replace(
        FLOORED_SETTINGS if args.floored else EMSettings(), covariance=args.covariance
    )
    fit_args = args.topics, args.passes, args.samples
    fit_word_topics(
        spark, args.vectors, *fit_args, args.output, start=args.start, settings=settings
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score word vector files with a saved model."""
    score_with_saved_model(spark, args.vectors, args.model, args.output)


def _assign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write scores and topic folders for word vector files using a saved model (legacy or current)."""
    assign_with_saved_model(spark, args.vectors, args.model, args.output)


def _story_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the end-to-end topic tagging pipeline on a Parquet table of scraped stories."""
    scrapes_df = spark.read.parquet(args.stories)
    story_topics(scrapes_df, args.output, args.topics, args.width, on_map=args.on_map)


def _tag_stories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tag a Parquet table of scraped stories with saved word vectors and their model."""
    tag_with_saved_model(
        spark.read.parquet(args.stories), args.vectors, args.model, args.output
    )


def _topic_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit each topic count in a range to word vector files, and cluster with the best model by BIC."""
    topic_counts = range(args.fewest, args.most + 1)
    settings = EMSettings(args.covariance, args.passes)
    choose_topic_count(spark, args.vectors, topic_counts, args.output, settings)


def _import_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the numbered folders of earlier 2-D runs into line and history tables."""
    import_runs(spark, args.runs, args.output)


def _review_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the models, ellipses and convergence of earlier 2-D runs, each in its own folder."""
    review_runs(read_run_folders(spark, args.runs), args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicloom")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, **arg_types: type
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, arg_type in arg_types.items():
            job_parser.add_argument(arg_name, type=arg_type)
        job_parser.add_argument("output", help="a folder that holds no earlier result")
        job_parser.set_defaults(run=handler)
        return job_parser

    vectors_parser = add_job("word-vectors", _word_vectors, stories=str)
    add_job("layout", _layout, vectors=str)
    add_job("starting-means", _starting_means, vectors=str, topics=int)
    fit_parser = add_job(
        "word-topics", _word_topics, vectors=str, topics=int, passes=int, samples=int
    )
    add_job("score", _score, vectors=str, model=str)
    add_job("assign", _assign, vectors=str, model=str)
    story_parser = add_job("story-topics", _story_topics, stories=str, topics=int)
    add_job("tag-stories", _tag_stories, stories=str, vectors=str, model=str)
    sweep_parser = add_job(
        "topic-count", _topic_count, vectors=str, fewest=int, most=int
    )
    sweep_parser.add_argument(
        "--passes", type=int, default=10, help="the most passes of each fit"
    )
    add_job("import-runs", _import_runs, runs=str)
    add_job("review-runs", _review_runs, runs=str)
    for job_parser in (fit_parser, sweep_parser):
        job_parser.add_argument(
            "--covariance", choices=COVARIANCE_TYPES, default="full"
        )
    for job_parser in (vectors_parser, story_parser):
        job_parser.add_argument(
            "--width", type=int, default=100, help="the length of a word vector"
        )
    story_parser.add_argument(
        "--on-map", action="store_true", help="cluster a t-SNE map of the vectors"
    )
    fit_parser.add_argument(
        "--start",
        default="kmeans",
        help="kmeans, random (that many samples per topic) or the path of a starting-means file",
    )
    fit_parser.add_argument(
        "--floored", action="store_true", help="train with the floor; for 2-D maps"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exceptions propagate, so failures exit with a non-zero status."""
    args = _parser().parse_args(argv)
    args.run(SparkSession.builder.appName("topicloom").getOrCreate(), args)
