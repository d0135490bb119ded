"""Read and write models, seed means and training history as JSON Lines."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import is_blank
from topicloom.mixture import (
    MAX_COMPONENTS,
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    Mixture,
    models_from_table,
)
from topicloom.operators.em import FitState
from topicloom.sources import files
from topicloom.sources.versions import VersionStore


def write_model(spark: SparkSession, model: Mixture, folder: str) -> None:
    """Write ``model.json`` with one line per component: its weight, mean and covariance."""
    _write_json_lines(spark, f"{folder}/model.json", _iter_component_records(model))


def write_models(
    spark: SparkSession, models: dict[object, Mixture], key: str, folder: str
) -> None:
    """Write multiple models to ``models.json``, identified by the field named by ``key``."""
    records = [
        {key: name, **record}
        for name, model in models.items()
        for record in _iter_component_records(model)
    ]
    _write_json_lines(spark, f"{folder}/models.json", records)


def read_models(
    spark: SparkSession, path: str, key: str, key_type: str
) -> dict[object, Mixture]:
    """Load and validate the models saved by ``write_models``."""
    reader = spark.read.schema(f"{key} {key_type}, {MODEL_SCHEMA}").option(
        "mode", "FAILFAST"
    )
    return models_from_table(reader.json(path), key)


def read_model(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read saved components, including any partition columns. Fails on truncated lines."""
    return (
        spark.read.schema(MODEL_SCHEMA).options(mode="FAILFAST", **options).json(path)
    )


def read_unnumbered_model(spark: SparkSession, path: str) -> DataFrame:
    """Read one file of means and covariances, numbering components by line. Weights are null."""
    lines = F.posexplode(F.split("value", r"\r?\n")).alias("component", "line")
    numbered_df = (
        spark.read.text(path, wholetext=True).select(lines).filter(~is_blank("line"))
    )
    parsed = F.from_json("line", MODEL_SCHEMA, {"mode": "FAILFAST"}).alias("parsed")
    return numbered_df.select("component", parsed).select(
        "component", "parsed.weight", "parsed.mean", "parsed.covariance"
    )


def load_model(spark: SparkSession, path: str) -> Mixture:
    """Load and validate a saved model, using line order if it has no component numbers."""
    components = (
        read_model(spark, path)
        .select(*MODEL_COLUMNS)
        .limit(MAX_COMPONENTS + 1)
        .toArrow()
    )
    if components["component"].null_count == components.num_rows:
        return Mixture.from_table(read_unnumbered_model(spark, path), lenient=True)
    return Mixture.from_arrow(components)


def write_seed_means(spark: SparkSession, means: np.ndarray, folder: str) -> None:
    """Write ``means.json``, where line i is ``{"mean_<i>": [...]}``."""
    records = [
        {f"mean_{component}": mean} for component, mean in enumerate(means.tolist())
    ]
    _write_json_lines(spark, f"{folder}/means.json", records)


def parse_seed_means(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``component`` and ``mean``. Both are null if it is malformed."""
    entries = F.explode_outer(F.from_json("line", "map<string, array<double>>"))
    component = F.regexp_extract("name", r"^mean_([0-9]+)\z", 1).try_cast("int")
    entries_df = lines_df.filter(~is_blank("line")).select(
        entries.alias("name", "mean")
    )
    return entries_df.select(component.alias("component"), "mean")


def read_seed_means(spark: SparkSession, path: str) -> DataFrame:
    """The ``component`` and ``mean`` of every line of a starting-means file."""
    return parse_seed_means(spark.read.text(path).toDF("line"))


def write_trace(spark: SparkSession, fit_state: FitState, folder: str) -> None:
    """Write ``trace.json`` with each iteration's number, log-likelihood and largest weight."""
    _write_json_lines(spark, f"{folder}/trace.json", fit_state.trace().to_pylist())


def read_trace(spark: SparkSession, path: str) -> DataFrame:
    """Read saved training traces, including any partition columns."""
    schema = "iteration int, log_likelihood double, largest_weight double"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


class ModelHistory:
    """Versioned model snapshots. Partially written snapshots are never visible to readers."""

    def __init__(
        self, spark: SparkSession, root: str, label: str = "iteration"
    ) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, root, label)

    def write(self, version_number: int, model: Mixture) -> None:
        """Save a snapshot unless that version already exists."""
        self._versions.publish(
            lambda folder: write_model(self._spark, model, folder), version_number
        )

    def record(self, fit_state: FitState) -> None:
        """Save the fit's current model, versioned by the number of completed iterations."""
        self.write(fit_state.passes, fit_state.model)

    def last_number(self) -> int | None:
        """Return the version number of the latest complete snapshot, or None if there is none."""
        latest = self._versions.latest()
        return latest.number if latest else None

    def last_model(self) -> Mixture:
        """Load the latest complete snapshot."""
        return load_model(self._spark, self._versions.current_path())

    def table(self) -> DataFrame:
        """Read all complete snapshots, with the version number in a column named by ``label``."""
        paths = [version.path for version in self._versions.newest_first()]
        return read_model(self._spark, paths, basePath=self._versions.root).drop(
            "attempt"
        )


def _iter_component_records(model: Mixture) -> Iterator[dict]:
    """Yield components lazily, as a high-dimensional model is far larger as text than as arrays."""
    covariances = (
        map(np.diag, model.spreads) if model.spreads.ndim == 2 else model.covariances
    )
    for k, values in enumerate(zip(model.weights, model.means, covariances)):
        yield dict(zip(MODEL_COLUMNS, (k, *(value.tolist() for value in values))))


def _write_json_lines(spark: SparkSession, path: str, records: Iterable[dict]) -> None:
    files.write_file(
        spark, path, (json.dumps(record, separators=(",", ":")) for record in records)
    )
