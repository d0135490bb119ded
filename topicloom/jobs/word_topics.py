"""Cluster word vector files into topics, or score them with a saved model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.gaussians import EIGENVALUE_CUTOFF
from topicloom.mixture import Mixture
from topicloom.operators.em import FitState, fit_mixtures
from topicloom.operators.moments import EMSettings
from topicloom.operators.sampling import DEFAULT_SEED
from topicloom.operators.scoring import score_with_model, add_soft_scores
from topicloom.operators.seeding import init_from_means, init_kmeans, init_random_groups
from topicloom.operators.selection import SelectionResult, select_k_bic
from topicloom.runtime import write_table
from topicloom.sources.model_files import (
    ModelHistory,
    load_model,
    read_seed_means,
    write_model,
    write_trace,
)
from topicloom.sources.score_files import (
    read_soft_scores,
    write_soft_scores,
    write_topic_members,
)
from topicloom.sources.vector_text import (
    infer_vector_width,
    quarantine_bad_lines,
    read_lines,
    quarantine_invalid_rows,
    parse_vectors_for_model,
    with_line_id,
    word_rejection_reason,
)
from topicloom.sources.versions import VersionStore


def fit_word_topics(
    spark: SparkSession,
    input_path: str,
    k: int,
    max_passes: int,
    samples_per_component: int,
    output: str,
    *,
    start: str = "kmeans",
    settings: EMSettings = EMSettings(),
    width: int | None = None,
    input_format: str = "text",
    keep_history: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` topics to ``word,v1,...`` lines and return each valid line's topic.

    ``start`` is ``kmeans``, ``random`` (groups of ``samples_per_component`` lines) or the path to
    a file of initial means. ``width`` defaults to the most common width. Writes to ``output``:

    * ``lines/``: the parsed vectors and the quarantined invalid lines;
    * ``history/``: the initial model and a snapshot after each pass;
    * ``model/`` and ``trace/``: the final model and each pass's log-likelihood;
    * ``scores/``: each word with its ``k`` unweighted densities;
    * ``topics/``: one folder of ``word,density`` lines per topic;
    * ``assignments/``: the returned table, with ``component``, ``log_density`` and ``density``.
    """
    lines = read_lines(spark, input_path, input_format)
    width = width or infer_vector_width(lines)
    settings.check_size(k, width)
    vectors = quarantine_bad_lines(lines, width, f"{output}/lines")
    keyed_vectors = with_line_id(vectors)
    if start == "kmeans":
        model = init_kmeans(keyed_vectors, k, ["line_id"], seed)
    elif start == "random":
        model = init_random_groups(
            keyed_vectors, k, samples_per_component, ["line_id"], seed
        )
    else:
        model = init_from_means(read_seed_means(spark, start), k, width)

    fit = FitState(model, replace(settings, max_passes=max_passes))
    save_snapshot = (
        ModelHistory(spark, f"{output}/history").record if keep_history else None
    )
    if save_snapshot:
        save_snapshot(fit)
    fit_mixtures(vectors, [fit], after_pass=save_snapshot)
    if fit.passes and not fit.n_rows:
        raise ValueError(f"{input_path} holds no good line of width {width}")
    write_model(spark, fit.model, f"{output}/model")
    write_trace(spark, fit, f"{output}/trace")
    return _write_scores(vectors, fit.model, settings.cutoff, output)


def choose_topic_count(
    spark: SparkSession,
    input_path: str,
    k_values: Sequence[int],
    output: str,
    settings: EMSettings = EMSettings(),
    width: int | None = None,
) -> tuple[SelectionResult, DataFrame]:
    """Fit one model per topic count; return all fits and each line's topic under the best model.

    Under ``output``, writes the BIC curve to ``report/``. For the model with the lowest BIC, writes
    ``lines/``, ``model/``, ``scores/``, ``topics/`` and ``assignments/`` as in ``fit_word_topics``.
    """
    if not k_values or min(k_values) < 1:
        raise ValueError("give at least one topic count, and none below 1")
    lines = read_lines(spark, input_path)
    vectors = quarantine_bad_lines(
        lines, width or infer_vector_width(lines), f"{output}/lines"
    )
    selection = select_k_bic(with_line_id(vectors), k_values, settings, ["line_id"])
    selection.report.write.parquet(f"{output}/report")
    model = selection.models[selection.chosen]
    write_model(spark, model, f"{output}/model")
    return selection, _write_scores(vectors, model, settings.cutoff, output)


def score_with_saved_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    input_format: str = "text",
) -> DataFrame:
    """Write each valid line's soft scores to ``<output>/scores``, then read and return them."""
    model = load_model(spark, model_path)
    lines = read_lines(spark, input_path, input_format)
    vectors = parse_vectors_for_model(lines, model.width, f"{output}/lines")
    write_soft_scores(add_soft_scores(vectors, model), f"{output}/scores")
    return read_soft_scores(spark, f"{output}/scores", model.k)


def assign_with_saved_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    input_format: str = "text",
) -> DataFrame:
    """Return each valid line's topic under a saved model, which may omit weights and topic numbers.

    Writes ``lines/``, ``scores/``, ``topics/`` and ``assignments/`` to ``output`` as in
    ``fit_word_topics``.
    """
    model = load_model(spark, model_path)
    lines = read_lines(spark, input_path, input_format)
    vectors = parse_vectors_for_model(lines, model.width, f"{output}/lines")
    return _write_scores(vectors, model, EIGENVALUE_CUTOFF, output)


def publish_topic_members(points: DataFrame, model: Mixture, output: str) -> str:
    """Write every word to its topic's folder, and return the parent path of those folders.

    Each run publishes a new version under ``output`` that fully replaces the previous one.
    Words that the file format cannot represent are written to the version's ``quarantine``.
    """

    def write_version(version_path: str) -> None:
        valid_points = quarantine_invalid_rows(
            points, word_rejection_reason(), f"{version_path}/quarantine"
        )
        assignments = score_with_model(valid_points, model, "component", "density")
        write_topic_members(assignments, f"{version_path}/topics", model.k)

    VersionStore(points.sparkSession, output).publish(write_version)
    return get_current_topics_path(points.sparkSession, output)


def get_current_topics_path(spark: SparkSession, output: str) -> str:
    """Return the topics path of the latest version completed by ``publish_topic_members``."""
    return f"{VersionStore(spark, output).current_path()}/topics"


def _write_scores(
    vectors: DataFrame, model: Mixture, cutoff: float, output: str
) -> DataFrame:
    write_soft_scores(
        add_soft_scores(vectors, model, cutoff=cutoff), f"{output}/scores"
    )
    assignments = score_with_model(
        vectors, model, "component", "log_density", "density", cutoff=cutoff
    )
    assignments = write_table(assignments.drop("features"), f"{output}/assignments")
    write_topic_members(assignments, f"{output}/topics", model.k)
    return assignments
